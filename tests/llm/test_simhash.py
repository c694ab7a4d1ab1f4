"""Tests for SimHash near-deduplication."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tellerlake.llm.golay import compute_lsh_keys, find_nearby_codewords
from tellerlake.llm.jobs import read_table, simhash_groups
from tellerlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import ODD_TEXTS, documents, generate_prose, split_words
from tests.support import row_multiset


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def expected_fingerprint(text):
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return {frozenset(component) for component in component_by_node.values()}


def close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    group_ids = {}
    for group in components(fingerprints, close_pairs(fingerprints)):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_golay_code_is_perfect():
    words = np.arange(2**23)
    nearest_codewords = np.concatenate(
        [find_nearby_codewords(chunk)[:, 0] for chunk in np.split(words, 16)]
    )
    assert np.bincount(nearest_codewords).tolist() == [2048] * 4096


@pytest.mark.parametrize(
    "errors", [counts for counts in product(range(5), repeat=3) if sum(counts) <= 4]
)
def test_fingerprints_within_hamming_distance_four_share_lsh_key(errors):
    rng = random.Random(str(errors))
    segments = (range(22), range(22, 43), range(43, 64))
    pairs = []
    for _ in range(1500):
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for bits, count in zip(segments, errors)
            for bit in rng.sample(bits, count)
        )
        pairs.append(
            (to_signed_int64(fingerprint), to_signed_int64(fingerprint ^ flip_mask))
        )
    keys_by_fingerprint = {}
    for key, fingerprint in zip(
        *(array.tolist() for array in compute_lsh_keys(np.array(pairs).ravel()))
    ):
        keys_by_fingerprint.setdefault(fingerprint, set()).add(key)
    assert all(keys_by_fingerprint[a] & keys_by_fingerprint[b] for a, b in pairs)


@pytest.mark.parametrize(("distance", "block_rows"), [(4, 2048), (4, 16), (2, 2048)])
def test_connected_components_match_brute_force_including_split_buckets(
    spark, distance, block_rows
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
        for centre in centres
        for _ in range(250)
    }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(df, distance, block_rows).distinct().collect()
    assert components(fingerprints, edges) == components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_single_shingle_simhash_equals_spark_xxhash64(spark):
    text = lit(" Two\tWÖRDS ")
    assert spark.range(1).select(simhash(text) == xxhash64(lit("two wÖrds"))).first()[0]


@pytest.fixture(scope="module")
def odd_corpus():
    article = generate_prose(1, 1500)
    near_duplicates = [(10 + i, f"{article} and {i} more") for i in range(12)]
    unrelated = [(100 + seed, generate_prose(seed)) for seed in range(2, 12)]
    duplicates = [(200 + i, "the same short text") for i in range(40)]
    edge_cases = [
        *enumerate(ODD_TEXTS, 300),
        (None, article),
        (None, "only without an id"),
        (400, generate_prose(0, 70_000)),
    ]
    return (
        near_duplicates
        + unrelated
        + duplicates
        + edge_cases
        + unrelated[:2]
        + [(102, "another text with a used id")]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force(spark, odd_corpus):
    expected = Counter(
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_groups(odd_corpus)
    )
    assert (
        row_multiset(find_near_duplicate_groups(documents(spark, odd_corpus)))
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 10})
        > 1
    )


def test_keeps_exactly_one_row_per_group(spark, odd_corpus):
    docs_df = documents(spark, odd_corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [10, 102, *range(102, 112), 200, 300, 303, 304, 305, None, 400]
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_groups(empty_df, max_distance=5)


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    )
    assert row_multiset(simhash_groups(spark, sample_dir)) == expected

"""Near-duplicate detection using SimHash, with Golay-code LSH keys to find candidate pairs.

Identical fingerprints are deduplicated before the search. Distinct fingerprints are joined on their
LSH keys and verified by Hamming distance, and the resulting edges are grouped into connected components.
There are no false negatives: pairs within four bits always share a key, and bucket size is not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tellerlake.functions import ColumnOrName
from tellerlake.llm.expressions import (
    ROW_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from tellerlake.llm.golay import MAX_DISTANCE, compute_lsh_keys
from tellerlake.operators.components import connected_components
from tellerlake.operators.skew import HotKeys, salted_join, num_shuffle_partitions
from tellerlake.sources.folders import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_SAMPLED_ROWS_PER_BLOCK = 32


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates. Only
    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a null or
    blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprint_udf(text_or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Every input row is returned, including duplicates, and other columns are ignored. Null and blank
    texts have fingerprint 0 and are matched normally. A row with a null id can connect other rows but
    never supplies the component id, which is null only if all ids in the group are null. Empty input
    produces empty output.

    Returns:
        The id, the ``fingerprint``, and ``component_id``: the smallest id in the group.
    """
    hashed = materialize(
        docs.select(
            col(id_col).alias("id"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    components = _assign_component_ids(hashed, max_distance).drop("first_id")
    labelled = salted_join(
        hashed,
        components,
        ["fingerprint"],
        hot=HotKeys.find_in_stored(hashed, ["fingerprint"]),
    )
    return labelled.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group as defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text, and
    arbitrarily if both id and text are equal. Null and blank texts form one group. Other columns
    pass through unchanged regardless of their names. Empty input produces empty output.
    """
    text = col(text_col)
    rank = struct(
        col(id_col).isNull().alias("no_id"),
        col(id_col).alias("id"),
        xxhash64(text).alias("text"),
    )
    hashed = materialize(
        docs.select(rank.alias("id"), simhash(text, shingle_words).alias("fingerprint"))
    )
    components = _assign_component_ids(hashed, max_distance)
    keep_keys = components.filter(col("first_id") == col("component_id")).select(
        to_json("first_id").alias("key")
    )
    # Duplicate rows are combined map-side. A flat join key, unlike a struct, lets the join reuse that shuffle.
    deduplicated = (
        pack_columns(docs, key=to_json(rank))
        .groupBy("key")
        .agg(first(ROW_COLUMN).alias(ROW_COLUMN))
    )
    return unpack_columns(deduplicated.join(keep_keys, "key", "left_semi"))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = 2048
) -> DataFrame:
    """Build edges (``one``, ``other``) that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    The edges have the same connected components as the full set of matching pairs. The self-join on
    LSH keys runs within sorted partitions, because a regular join would emit every pair in a group
    of near duplicates. Here a bucket of n fingerprints produces fewer than n edges.

    Args:
        block_rows: Buckets larger than this are split into blocks, and each pair of blocks gets its own task.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    n_partitions = num_shuffle_partitions(fingerprints.sparkSession)
    keyed_df = _explode_lsh_keys(
        fingerprints.select("fingerprint").repartition(n_partitions, "fingerprint")
    )
    hot_buckets = _find_hot_buckets(fingerprints, block_rows)
    if not hot_buckets.isEmpty():
        keyed_df = _split_buckets(keyed_df, hot_buckets)
    buckets = keyed_df.repartition(n_partitions, "key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        partial(_link_buckets, max_distance=max_distance), "one bigint, other bigint"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _assign_component_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum id (``first_id``) and its group's (``component_id``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    connected = connected_components(
        build_fingerprint_edges(distinct, max_distance), "one", "other"
    )
    # Most fingerprints have no edges, so only compute component ids for the connected ones.
    roots = connected.select(col("component").alias("node"), "component").distinct()
    members = materialize(
        connected.unionByName(roots)
        .toDF("fingerprint", "component")
        .join(distinct, "fingerprint")
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labelled = salted_join(
        members,
        component_ids,
        ["component"],
        hot=HotKeys.find_in_stored(members, ["component"]),
    )
    all_fingerprints = distinct.join(
        labelled.select("fingerprint", "component_id"), "fingerprint", "left"
    )
    return all_fingerprints.withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _explode_lsh_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(compute_lsh_keys(batch["fingerprint"].to_numpy())),
                names=["key", "fingerprint"],
            )

    return fingerprints.mapInArrow(explode_batches, "key bigint, fingerprint bigint")


def _find_hot_buckets(fingerprints: DataFrame, block_rows: int) -> DataFrame:
    """Return each hot bucket's ``key`` and number of ``blocks``. Sampling affects partitioning, not correctness."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_BLOCK / block_rows)
    sample_df = _explode_lsh_keys(
        fingerprints.select("fingerprint").sample(fraction, seed=1)
    )
    n_blocks = ceil(count("*") / (fraction * block_rows)).alias("blocks")
    return materialize(
        sample_df.groupBy("key")
        .agg(n_blocks)
        .filter(col("blocks") > 1)
        .hint("rebalance")
    )


def _split_buckets(df: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Assign a separate key to each pair of blocks in a hot bucket. Any two rows in the bucket still share a key."""
    n_blocks = coalesce("blocks", lit(1))
    paired_df = df.join(hot_buckets, "key", "left").withColumn(
        "partner", explode(sequence(lit(0), n_blocks - 1))
    )
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    pair_key = xxhash64(
        "key", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return paired_df.select(
        when(n_blocks > 1, pair_key).otherwise(col("key")).alias("key"), "fingerprint"
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Stream edges from rows sorted by key, buffering only one batch and the trailing incomplete bucket."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _find_spanning_edges(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _find_spanning_edges(keys, fingerprints, max_distance)


def _find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs that share a key, and connect each fingerprint to the smallest in its component."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    remaining_in_bucket = (
        np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    )
    indices = np.arange(len(keys))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        [distinct[has_parent], distinct[roots[has_parent]]], names=["one", "other"]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge union-find sets in place. On entry and exit, ``roots`` maps each node to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

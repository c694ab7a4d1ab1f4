"""Tests for SentencePiece segmentation sampling, using exhaustive enumeration and round-trip checks."""

import math
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from tellerlake.llm.jobs import (
    PIECE_MODEL,
    load_vocabulary,
    read_table,
    sampled_segmentations,
)
from tellerlake.llm.segmentation import decode, sample_segmentations
from tests.llm.support import ODD_TEXTS, documents, generate_prose


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return load_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_MODEL))


def all_segmentations(vocabulary, text, alpha):
    """Map every segmentation of the text to its probability. All characters must be in the vocabulary."""
    piece_to_id = {
        vocabulary.surfaces[i].as_py(): i for i in vocabulary.text_ids.tolist()
    }

    def enumerate_paths(suffix):
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in enumerate_paths(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    log_weights = alpha * vocabulary.log_probabilities
    weights = {
        path: math.exp(log_weights[list(path)].sum())
        for path in enumerate_paths(f" {text}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def samples_by_id(spark, vocabulary, rows, **options):
    samples = defaultdict(list)
    for row in sample_segmentations(
        documents(spark, rows), vocabulary, **options
    ).collect():
        samples[row.doc_id].append(row)
    return samples


def test_returns_each_segmentation_once_when_samples_exceed_available(
    spark, vocabulary
):
    expected = all_segmentations(vocabulary, "the  cat", 0.5)
    rows = samples_by_id(
        spark, vocabulary, [(1, "the  cat")], samples=len(expected) + 5, alpha=0.5
    )[1]
    assert [row.sample_no for row in rows] == list(range(1, len(expected) + 1))
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in rows} == {0.0}


def test_samples_without_replacement_with_unbiased_inclusion_scores(spark, vocabulary):
    n_trials = 12_000
    probs = all_segmentations(vocabulary, "an ox", 0.3)
    samples = samples_by_id(
        spark,
        vocabulary,
        [(doc_id, "an ox") for doc_id in range(n_trials)],
        samples=3,
        alpha=0.3,
    ).values()
    first_counts, second_counts = (
        Counter(tuple(rows[rank].ids) for rows in samples) for rank in (0, 1)
    )
    estimates = Counter()
    for row in (row for rows in samples for row in rows):
        estimates[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n_trials
        )
    for path, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_path, first_prob in probs.items()
            if first_path != path
        )
        assert first_counts[path] / n_trials == pytest.approx(prob, abs=0.015)
        assert second_counts[path] / n_trials == pytest.approx(second_prob, abs=0.015)
        assert estimates[path] == pytest.approx(prob, abs=0.015)


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [
        *ODD_TEXTS,
        "▁literal <s> <0x41>",
        "  spaces" + " " * 40,
        "漢字𠮷" * 700,
        "x" * 5000,
        generate_prose(1, 300_000),
    ]
    docs_df = documents(spark, enumerate(texts))
    encoded_df = sample_segmentations(docs_df, vocabulary, samples=3)
    rows = encoded_df.withColumn("decoded", decode("ids", vocabulary)).collect()
    assert all(
        row.round_trip
        and row.decoded == library.decode(row.ids) == (texts[row.doc_id] or "")
        for row in rows
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(rows)
    assert [tuple(row)[:5] for row in rows if not texts[row.doc_id]] == [
        (0, 1, [], 0.0, 0.0),
        (1, 1, [], 0.0, 0.0),
    ]
    assert Counter(row.doc_id for row in rows)[len(texts) - 1] == 3
    assert all(
        math.isfinite(row.log_probability) and row.log_inclusion <= 0 for row in rows
    )


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    text = generate_prose(1)
    single_doc_samples = samples_by_id(spark, vocabulary, [(1, text)])
    batch_rows = [
        (None, text),
        (None, text),
        (1, text),
        (2, text),
        *((seed, generate_prose(seed)) for seed in range(3, 30)),
    ]
    batch_samples = samples_by_id(spark, vocabulary, batch_rows)
    assert (
        single_doc_samples[1]
        == batch_samples[1]
        != samples_by_id(spark, vocabulary, [(1, text)], seed=5)[1]
    )
    assert batch_samples[1][0].ids != batch_samples[2][0].ids
    assert batch_samples[None][:2] == batch_samples[None][2:]
    assert samples_by_id(spark, vocabulary, []) == {}
    assert [row.ids for row in samples_by_id(spark, vocabulary, [(1, None)])[1]] == [[]]


def test_decode_handles_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [
        [1, *hello_ids, 2],
        [],
        None,
        [*hello_ids, None],
        [-1],
        [10**6],
        [*hello_ids, lead_byte_id],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "ids array<bigint>"
    ).coalesce(1)
    actual = [text for (text,) in df.select(decode("ids", vocabulary)).collect()]
    assert actual == ["Hello", "", None, None, None, None, "Hello�"]


def test_sample_documents_decode_with_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = sampled_segmentations(spark, data_dir).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    assert all(library.decode(row.ids) == texts[row.doc_id] for row in rows)

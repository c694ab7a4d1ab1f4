"""Tests for FracMinHash (scaled MinHash) sketches."""

import pytest
from xxhash import xxh64_intdigest

from tellerlake.llm.fingerprints import (
    Sketcher,
    containment,
    estimate_corpus_containment,
    merge,
    sketch_to_hex,
)
from tests.llm.support import ODD_TEXTS, documents, generate_prose, split_words
from tests.support import row_multiset

BOOK = generate_prose(1, 100_000)
CHAPTER = " ".join(split_words(BOOK)[60_000:62_000])


def expected_sketch(text, scale):
    words = split_words((text or "").lower())
    shingles = {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }
    return sorted(
        value
        for shingle in shingles
        if (value := xxh64_intdigest(shingle.encode(), 42) >> 1) < 2**63 / scale
    )


def compute_sketches(spark, sketcher=Sketcher(), **texts):
    df = spark.createDataFrame(
        [tuple(texts.values())], ", ".join(f"{name} string" for name in texts)
    )
    return df.select(*(sketcher.sketch(name).alias(name) for name in texts))


@pytest.mark.parametrize("scale", [1, 8])
def test_sketch_contains_all_hashes_below_threshold(spark, scale):
    texts = [
        *ODD_TEXTS,
        "Five words in a row",
        "again " * 500,
        generate_prose(2),
        generate_prose(2),
        BOOK,
    ]
    sketches_df = documents(spark, enumerate(texts)).select(
        "doc_id", Sketcher(scale).sketch("text").alias("sketch")
    )
    for doc_id, sketch, sketch_hex in sketches_df.withColumn(
        "text", sketch_to_hex("sketch")
    ).collect():
        assert sketch == expected_sketch(texts[doc_id], scale)
        assert sketch_hex == "".join(f"{value:016x}" for value in sketch)


def test_containment_between_documents_of_very_different_sizes(spark):
    half_overlap = f"{CHAPTER} {generate_prose(3, 2000)}"
    sketches_df = compute_sketches(
        spark,
        book=BOOK,
        chapter=CHAPTER,
        half=half_overlap,
        other=generate_prose(4),
        blank=None,
    )
    pairs = [
        ("chapter", "book"),
        ("book", "chapter"),
        ("half", "book"),
        ("other", "book"),
    ]
    pairs += [("blank", "book"), ("book", "blank"), ("blank", "blank")]
    actual = sketches_df.select(*(containment(*pair) for pair in pairs)).first()
    assert list(actual) == [
        1,
        pytest.approx(0.02, abs=0.005),
        pytest.approx(0.5, abs=0.07),
        0,
        0,
        0,
        1,
    ]


def test_merges_and_downsamples_sketches_without_source_text(spark):
    left = generate_prose(5, 900)
    right = generate_prose(5, 400) + generate_prose(6, 900)
    (merged,) = (
        compute_sketches(spark, one=left, other=right)
        .select(Sketcher(32).thin(merge("one", "other")))
        .first()
    )
    assert merged == sorted({*expected_sketch(left, 32), *expected_sketch(right, 32)})


@pytest.mark.usefixtures("as_on_a_cluster")
def test_estimates_corpus_containment(spark):
    corpus_df = documents(
        spark,
        [(1, "a b c d e f"), (2, "b c d e f g"), (2, "b c d e f g"), (None, None)],
    )
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e x"),
        (2, "A b c d e x"),
        (3, None),
        (None, "new"),
        (None, "a b c d e"),
    ]
    docs_df = documents(spark, rows)
    empty_df = documents(spark, [])
    exact_sketcher = Sketcher(scale=1)
    actual = set(
        row_multiset(estimate_corpus_containment(docs_df, corpus_df, exact_sketcher))
    )
    assert actual == {(1, 3, 1.0), (2, 2, 0.5), (3, 0, 0.0), (None, 2, 0.5)}
    assert row_multiset(
        estimate_corpus_containment(docs_df, empty_df, exact_sketcher).select(
            "containment"
        )
    ) == {(0.0,): 4}
    assert estimate_corpus_containment(empty_df, corpus_df).isEmpty()

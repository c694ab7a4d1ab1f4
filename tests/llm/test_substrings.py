"""Tests for substring deduplication."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from tellerlake.llm.jobs import repeated_passage_report
from tellerlake.llm.substrings import count_min_estimates, remove_repeated_passages
from tests.llm.support import ODD_TEXTS, documents, generate_prose, split_words
from tests.specifications import specification
from tests.support import row_multiset, get_physical_plan


def expected_cleaned_rows(rows, width):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] or 0, (row[1] or "").encode())
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if (window := tuple(words[start : start + width])) in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        yield doc_id, len(words), len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(1).integers(0, 2**31, 200_000).astype(np.uint32)
    hashes[:5000] = hashes[5000:10_000]
    estimates = count_min_estimates(hashes, np.ones(len(hashes), np.uint32))
    assert estimates[:10_000].min() >= 2 and estimates.min() == 1
    assert (estimates[10_000:] > 1).mean() < 0.02


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [
        (2, "x\n a  b\tc y\n\nz a b c\n"),
        (1, "a b c"),
        (3, "a b c"),
        (4, "A b c"),
        (5, "p p p p p"),
    ]
    assert sorted(
        map(
            tuple,
            remove_repeated_passages(documents(spark, rows), window_words=3).collect(),
        )
    ) == [
        (1, "a b c", 3, 0, []),
        (2, "x\n y\n\nz", 9, 6, [(1, 4), (6, 9)]),
        (3, "", 3, 3, [(0, 3)]),
        (4, "A b c", 3, 0, []),
        (5, "p", 5, 4, [(1, 5)]),
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(5, {}), (5, {"block_bytes": 20_000, "shard_bytes": 3000}), (20, {}), (1, {})],
)
def test_matches_brute_force_with_edge_case_rows(spark, width, sizes):
    rng = random.Random(1)
    passage = generate_prose(0, 60)
    rows = [
        (doc_id, " ".join(rng.choices("abcdé", k=rng.randrange(60))))
        for doc_id in range(-50, 50)
    ]
    rows += [
        (
            2**62 + seed,
            f"{generate_prose(seed, 30)}\n{passage} {generate_prose(-seed, 9)}",
        )
        for seed in range(1, 40)
    ]
    rows += [
        *enumerate(ODD_TEXTS, 100),
        (None, passage),
        (None, passage),
        (7, passage[20:]),
        *rows[:3],
    ]
    rows.append((200, generate_prose(99, 120_000) + " " + passage))
    cleaned_rows = remove_repeated_passages(
        documents(spark, rows), window_words=width, **sizes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in cleaned_rows
    )
    assert actual == Counter(expected_cleaned_rows(rows, width))
    assert [row.text for row in cleaned_rows if row.doc_id == 100] == [None]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keeps_one_intact_copy_of_rows_duplicated_across_blocks(spark):
    rows = [
        (7, generate_prose(1)),
        (None, generate_prose(1)),
        (9, generate_prose(1)),
    ] * 200 + [(8, generate_prose(1, 60)), (1, generate_prose(2))]
    cleaned_df = remove_repeated_passages(documents(spark, rows), block_bytes=1000)
    assert row_multiset(cleaned_df.drop("text", "removed_spans")) == Counter(
        row[:3] for row in expected_cleaned_rows(rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short"), (None, None)]])
def test_input_without_full_window_is_unchanged(spark, rows):
    assert row_multiset(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    ) == Counter(rows)


def test_report_matches_sql_specification_and_scans_input_once(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(
            connection.sql(specification("repeated_passage_report")).fetchall()
        )
    report_df = repeated_passage_report(spark, sample_dir)
    assert row_multiset(report_df) == expected
    assert (
        get_physical_plan(report_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )

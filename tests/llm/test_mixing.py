"""Tests for resampling sources to target mixture weights."""

from collections import Counter

import pytest

from tellerlake.llm.expressions import word_count
from tellerlake.llm.jobs import read_table, source_mix
from tellerlake.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.llm.support import documents, split_words
from tests.support import row_multiset, get_physical_plan

SCHEMA = "doc_id bigint, source string, text string"
CYCLIC_WEIGHTS = cyclic_weights([5, 2, 1])


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget, uncapped = sum(sizes.values()) - sum(targets.values()), [
            name for name in sizes if name not in targets
        ]
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := [
                source for source in uncapped if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        targets |= {source: 3 * sizes[source] for source in over_cap}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_redistributes_excess_from_capped_sources_and_meets_targets(spark):
    doc_counts = {
        "B": 10,
        "a": 3000,
        "b": 900,
        "é": 560,
        "￿": 300,
        "\U0001f600": 700,
        None: 400,
    }
    rows = [
        (source, "four words of text")
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    docs_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    mixed_rows = mix_sources(docs_df, CYCLIC_WEIGHTS, word_count("text")).collect()

    expected = expected_targets(
        {source: 4 * count for source, count in doc_counts.items()}
    )
    assert (
        sum(expected[source] == 12 * doc_counts[source] for source in doc_counts) >= 2
    )
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(expected)
    sampled_sizes = {
        source: 4 * count
        for source, count in Counter(row.source for row in mixed_rows).items()
    }
    assert sampled_sizes == pytest.approx(expected, rel=0.1)
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert all(
        abs(copy_counts[row.doc_id] - row.target / row.source_size) < 1
        for row in mixed_rows
    )
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, "ab"[doc_id % 2], "w") for doc_id in range(400)], SCHEMA
    )

    def sample_rows(df, seed):
        return row_multiset(
            mix_sources(df, CYCLIC_WEIGHTS, word_count("text"), seed=seed).select(
                "doc_id", "copy_no"
            )
        )

    assert (
        sample_rows(docs_df, 1)
        == sample_rows(docs_df.repartition(7), 1)
        != sample_rows(docs_df, 2)
    )


def test_handles_edge_case_rows(spark):
    long_text = "w " * 300_000
    rows = [(None, "a", "x y")] * 2 + [
        (1, "a", None),
        (2, "a", long_text),
        (3, "blank", ""),
        (4, None, "z"),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    mixed_df = mix_sources(
        docs_df,
        named_weights({"a": 1, "blank": 1}),
        word_count("text"),
        budget_share=9,
        max_epochs=2,
    )
    assert [name.lower() for name in mixed_df.drop("source_size").columns] == [
        name.lower() for name in docs_df.columns
    ]
    assert row_multiset(mixed_df.select("doc_id", "size", "key")) == {
        (None, 2, "theirs"): 4,
        (1, 0, "theirs"): 2,
        (2, 300_000, "theirs"): 2,
    }
    assert mix_sources(
        documents(spark, [], SCHEMA), CYCLIC_WEIGHTS, word_count("text")
    ).isEmpty()


def test_plan_has_no_hash_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        mix_sources(
            read_table(spark, sample_dir, "documents"),
            CYCLIC_WEIGHTS,
            word_count("text"),
        )
    )
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_report_includes_every_document(spark, sample_dir):
    docs_by_id = {
        row.doc_id: row for row in read_table(spark, sample_dir, "documents").collect()
    }
    source_sizes = Counter()
    for doc in docs_by_id.values():
        source_sizes[doc.source] += len(split_words(doc.text))
    targets = expected_targets(source_sizes)
    report_rows = source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report_rows) == sorted(docs_by_id)
    for row in report_rows:
        doc = docs_by_id[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(doc.text)),
            source_sizes[doc.source],
        )
        assert (
            row.target == pytest.approx(targets[doc.source])
            and row.taken == row.copies * row.size <= 3 * row.size
        )

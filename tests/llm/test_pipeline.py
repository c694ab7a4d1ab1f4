"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tellerlake.llm.jobs import load_vocabulary
from tellerlake.llm.segmentation import decode
from tellerlake.sources.folders import materialize
from tests.llm.support import ODD_TEXTS, documents, generate_prose, split_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "Subscribe to the newsletter."

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def stage_results(spark, docs_df):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs_df := materialize(stage(spark, docs_df, "unused")))


def test_each_stage_processes_previous_stage_output(spark):
    articles = {seed: generate_prose(seed) for seed in range(40)} | {
        40: generate_prose(40, 30_000)
    }
    rows = [
        (seed, f"{text}\n{FOOTER}", "en", ["a", "b", None][seed % 3], None)
        for seed, text in articles.items()
    ]
    rows += [
        (50, articles[1].upper().capitalize(), None, "c", 0),
        (51, articles[40] + " More.", None, "c", 0),
        rows[2],
    ]
    rows += [(None, generate_prose(99), None, None, None)]
    low_quality_rows = [
        (60 + seed, " | ".join(split_words(generate_prose(seed))), "en", "a", 1)
        for seed in range(8)
    ]
    low_quality_rows += [(70, text, None, None, None) for text in ODD_TEXTS]
    docs_df = documents(spark, rows + low_quality_rows, SCHEMA)

    *intermediate_dfs, encoded_df = stage_results(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    filtered_rows, cleaned_rows, deduplicated_rows, mixed_rows = (
        df.collect() for df in intermediate_dfs
    )
    assert all(set(row[5:]) == {"theirs"} for row in mixed_rows)

    assert Counter(row[:5] for row in filtered_rows) == Counter(rows)
    assert Counter((row.doc_id, row.text) for row in cleaned_rows) == Counter(
        (doc_id, text.removesuffix(f"\n{FOOTER}")) for doc_id, text, *_ in rows
    )
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*articles, None]
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(mixed_rows) <= set(deduplicated_rows) and {
        copy_counts[seed] for seed in range(0, 40, 3)
    } == {3}
    decoded_rows = encoded_df.select(
        "doc_id", decode("ids", load_vocabulary())
    ).collect()
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (row.doc_id, row.text) for row in mixed_rows * 2
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs_df = documents(
        spark, [(None, text, None, None, None) for text in ODD_TEXTS * 2], SCHEMA
    )
    counts = [
        stage(spark, docs_df, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 12, 4, 12, 20]


def test_each_stage_handles_empty_corpus(spark):
    assert all(
        df.isEmpty() for df in stage_results(spark, documents(spark, [], SCHEMA))
    )


def test_pipeline_output_round_trips_on_sample_corpus(spark, data_root):
    assert corpus_pipeline.run(spark, str(data_root / "sf0.001")).select(
        "round_trip"
    ).distinct().collect() == [(True,)]

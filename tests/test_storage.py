"""Tests for atomic table commits and write durability."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, nullif

from tellerlake.sources.folders import input_digests, materialize, scratch_folder
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import GOLD, Warehouse
from tests.support import row_multiset, make_df, get_physical_plan, session_settings


@pytest.fixture
def table(warehouse):
    return warehouse.table(GOLD, "numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert ids(snapshot_df) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(10, 20).filter(assert_true(col("id") < 19).isNull()))
    assert ids(table.read()) == [0, 1, 2]


def test_new_versions_and_tags_are_visible_to_other_readers(spark, table):
    reader = Table(table.folder)
    assert not reader.exists()
    table.append(spark.range(2), batch_id=0)
    table.append(spark.range(1), batch_id=1)
    assert (ids(reader.read()), reader.latest().tags) == ([0, 0, 1], {"batch_id": 1})


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    numbers_df = spark.range(10).withColumn("part", nullif(col("id") % 4, lit(3)))
    table.replace(numbers_df.filter("id < 8"), "part")
    table.replace_partitions(numbers_df.filter("id = 8"), "part", [0, 1])
    assert (
        row_multiset(table.read())
        == row_multiset(spark.table("bank_gold.numbers"))
        == row_multiset(numbers_df.filter("id IN (2, 3, 6, 7, 8)"))
    )


def test_partition_pruning_applies_across_appends(spark, table):
    for _ in range(2):
        table.append(spark.range(6).withColumn("part", col("id") % 3), "part")
    for df in (table.read(), spark.table("bank_gold.numbers")):
        assert ids(df.filter("part = 1")) == [1, 1, 4, 4]
        assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
            df.filter("part = 1")
        )


@pytest.mark.parametrize("width", [4, 32])
def test_file_count_is_independent_of_shuffle_partitions(spark, table, width):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(width)}):
        table.replace(
            spark.range(3000, numPartitions=width).withColumn("part", col("id") % 3),
            "part",
        )
    assert len(list(Path(table.folder.path).rglob("part-*"))) == 3


def test_version_pointer_cannot_be_overwritten(table):
    table.folder.create_text("pointer", "first")
    with pytest.raises(FileExistsError):
        table.folder.create_text("pointer", "second")
    assert table.folder.read_text("pointer") == "first"


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_round_trip_preserves_precision_and_special_characters(
    spark, tmp_path, file_format
):
    rows = [
        ("2025-03-09T02:30:00.000001", -999_999_999_999.99, '\t"é\\\xa0'),
        (None, 0.1, ""),
        (None, None, None),
    ]
    df = make_df(spark, "moment timestamp_ntz, amount double, text string", rows)
    assert row_multiset(
        Warehouse(spark, str(tmp_path), file_format).write_table(GOLD, "odd", df)
    ) == row_multiset(df)


def test_catalog_reflects_each_commit_across_sessions(spark, table):
    reader_session = spark.newSession()
    numbers_df = spark.range(4).withColumn("part", col("id") % 2)
    table.replace(numbers_df, "part")
    assert ids(reader_session.table("bank_gold.numbers")) == [0, 1, 2, 3]
    table.append(numbers_df.filter("id = 3"), "part")
    assert ids(reader_session.table("bank_gold.numbers")) == [0, 1, 2, 3, 3]
    table.replace(numbers_df.limit(0), "part")
    assert ids(reader_session.table("bank_gold.numbers")) == []
    assert reader_session.table("bank_gold.numbers").dtypes == numbers_df.dtypes


def test_input_digest_detects_new_and_modified_files(spark, tmp_path):
    def compute_digest():
        return input_digests({"lines": spark.read.text(str(tmp_path))})["lines"]

    digests = []
    for file_name, text in [
        ("a [1]+100%.txt", "x"),
        ("b.txt", "x"),
        ("b.txt", "longer"),
    ]:
        (tmp_path / file_name).write_text(text)
        digests += [compute_digest(), compute_digest()]
    assert digests[::2] == digests[1::2] and len(set(digests)) == 3


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark, "trial").path.startswith(checkpoint_dir)
    assert {
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    } == {True}

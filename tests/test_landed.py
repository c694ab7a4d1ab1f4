"""An incrementally loaded table always matches a full refresh from the same feed."""

import os
from datetime import datetime

import pytest

from tellerlake.incremental.landed import Backlog, publish_incremental
from tellerlake.sources.warehouse import SILVER
from tests.support import row_multiset, count_files_scanned, make_df, stopping_at

SCHEMA = "customer_id bigint, product_id bigint, landed_at timestamp_ntz"
RUNS = [datetime(2025, 1, day) for day in (1, 2, 3)]
FIRST, SECOND, THIRD = (run.isoformat() for run in RUNS)
EARLIER = [(1, 10, FIRST), (1, 10, FIRST), (2, None, FIRST)]


@pytest.mark.parametrize(
    ("earlier_now", "is_kept"),
    [
        pytest.param(EARLIER[::-1], True, id="reordered"),
        pytest.param(EARLIER[2:], False, id="withdrawn"),
        pytest.param([*EARLIER, (3, 30, FIRST)], False, id="backdated"),
        pytest.param(
            [(1, 11, FIRST), (1, 11, FIRST), EARLIER[2]], False, id="corrected"
        ),
        pytest.param([*EARLIER[:2], (None, 2, FIRST)], False, id="null_moved"),
    ],
)
def test_reuses_existing_files_only_if_rows_are_unchanged(
    spark, warehouse, earlier_now, is_kept
):
    table = warehouse.table(SILVER, "landed_rows")
    publish_incremental(table, make_df(spark, SCHEMA, EARLIER), RUNS[0], table.stage)
    (initial_folder,) = table.latest().contents.folders
    feed_df = make_df(spark, SCHEMA, [*earlier_now, (1, 10, SECOND)])
    with stopping_at("landed_rows"):
        publish_incremental(table, feed_df, RUNS[1], table.stage)
    for _ in range(2):
        publish_incremental(table, feed_df, RUNS[1], table.stage)
        assert row_multiset(table.read()) == row_multiset(feed_df)
    assert (initial_folder in table.latest().contents.folders) == is_kept


def test_compacts_table_when_max_writes_is_exceeded(spark, warehouse):
    table = warehouse.table(SILVER, "landed_rows")
    rows = [(1, 10, FIRST), (2, 20, SECOND), (3, 30, THIRD)]
    folder_counts = []
    for row_count, run_ts in enumerate(RUNS, 1):
        feed_df = make_df(spark, SCHEMA, rows[:row_count])
        publish_incremental(table, feed_df, run_ts, table.stage, max_writes=2)
        assert row_multiset(table.read()) == row_multiset(feed_df)
        folder_counts.append(len(table.latest().contents.folders))
    assert folder_counts == [1, 2, 1]


def write_delivery(spark, folder, rows, mtime=0):
    make_df(spark, SCHEMA, rows).write.parquet(str(folder))
    for file in folder.iterdir():
        os.utime(file, (mtime, mtime))
    return spark.read.parquet(f"{folder.parent}/*")


@pytest.mark.parametrize("is_backlog", [False, True])
@pytest.mark.parametrize(
    ("names", "written"),
    [
        pytest.param("abcd", (5, 5, 5, 5), id="by_name"),
        pytest.param("bcad", (1, 2, 3, 3), id="by_time"),
    ],
)
def test_incremental_run_scans_only_new_files(
    spark, tmp_path, warehouse, is_backlog, names, written
):
    table = warehouse.table(SILVER, "landed_rows")
    scanned_file_counts = []
    for name, mtime, run_ts in zip(names, written, (FIRST, SECOND, THIRD, THIRD)):
        feed_df = write_delivery(
            spark,
            tmp_path / "the feed" / name,
            [(1, None, run_ts), (1, None, run_ts), (2, 20, None)],
            mtime,
        )

    def stage_spy(df):
        scanned_file_counts.append(count_files_scanned(df))
        return table.stage(df)

    backlog = Backlog(feed_df, RUNS) if is_backlog else None
    for run_ts in RUNS:
        landed_df = feed_df.filter(f"landed_at <= '{run_ts}'")
        publish_incremental(table, landed_df, run_ts, stage_spy, backlog=backlog)
        assert row_multiset(table.read()) == row_multiset(landed_df)
    assert scanned_file_counts[1:] == [1, 2]


def test_loads_file_that_arrives_during_backlog_processing(spark, tmp_path, warehouse):
    table = warehouse.table(SILVER, "landed_rows")
    feed_df = write_delivery(spark, tmp_path / "feed" / "a", EARLIER)
    backlog = Backlog(feed_df, RUNS)
    for run_ts in RUNS[:2]:
        publish_incremental(table, feed_df, run_ts, table.stage, backlog=backlog)
        assert row_multiset(table.read()) == row_multiset(feed_df)
    feed_df = write_delivery(
        spark, tmp_path / "feed" / "b", [(3, 30, FIRST), (4, 40, THIRD), (5, 50, None)]
    )
    publish_incremental(table, feed_df, RUNS[2], table.stage, backlog=backlog)
    assert row_multiset(table.read()) == row_multiset(feed_df)

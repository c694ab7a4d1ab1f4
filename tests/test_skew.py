"""Test that skew-aware operators match the standard operators and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from tellerlake.operators.joins import point_in_time_join
from tellerlake.operators.ordered import (
    SlicedWindow,
    preceding_max,
    next_row,
    previous_row,
    number_duplicates,
    preceding_sum,
)
from tellerlake.operators.skew import (
    HOT_ROWS_SETTING,
    HotKeys,
    repartition_unless_skewed,
    repeat_rows,
    salted_join,
    with_group_totals,
)
from tests.support import row_multiset, make_df, session_settings


@pytest.fixture(autouse=True)
def wide_shuffles(spark):
    conf = {
        HOT_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 7 and the null key each account for a third of the rows."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") % 500)
    return spark.range(9000, numPartitions=12).select(
        key.alias("key"), "id", nullif(F.hash("id") % 50, lit(0)).alias("value")
    )


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_only_keys_above_skew_threshold_are_hot(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert {
        key
        for (key,) in skewed.filter(hot_keys.include(["key"])).select("key").collect()
    } == {7, None}
    assert not HotKeys.find(skewed, ["id"])
    assert not HotKeys.find(skewed.limit(0), ["key"])


def test_hot_key_detection_handles_multiple_key_sets_and_skips_min_rows_for_stored_data(
    spark, skewed
):
    hot_keys, hot_ids = HotKeys.find_each(skewed, [["key"], ["id"]])
    assert len(hot_keys.pieces) == 2 and not hot_ids
    with session_settings(spark, {HOT_ROWS_SETTING: "1000000"}):
        assert not HotKeys.find(skewed, ["key"])
        assert (
            HotKeys.find_in_stored(skewed, ["key"]).pieces.keys()
            == hot_keys.pieces.keys()
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    int_key_df = make_df(
        spark,
        "key int, label string",
        [(7, "a"), (7, "b"), (1, "c"), (None, "d"), (9999, "e")],
    )
    joined_df = salted_join(skewed, int_key_df, ["key"], how)
    assert row_multiset(joined_df) == row_multiset(skewed.join(int_key_df, "key", how))
    assert largest_task_share(joined_df) < 0.2


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(9000, numPartitions=24).select(lit(7).alias("key"))
    assert (
        largest_task_share(
            salted_join(duplicates_df, make_df(spark, "key int", [(7,)]), ["key"])
        )
        < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_point_in_time_join_distributes_hot_key_versions(spark, skewed, how):
    valid_from = col("id") % 2 * 10
    versions_df = skewed.withColumns(
        {"valid_from": valid_from, "valid_to": when(valid_from == 0, 5)}
    )
    event_rows = [
        (7, 0),
        (7, 0),
        (7, 5),
        (7, 99),
        (7, None),
        (1, 3),
        (9999, 3),
        (None, 3),
    ]
    events_df = make_df(spark, "key int, moment int", event_rows)
    hot_keys = HotKeys.find(versions_df, ["key"])
    baseline_df = point_in_time_join(
        events_df, versions_df, "key", "moment", {"version": "id"}, how
    )
    skew_aware_df = point_in_time_join(
        events_df,
        versions_df,
        "key",
        "moment",
        {"version": "id"},
        how,
        crowded=hot_keys,
    )
    assert skew_aware_df.dtypes == baseline_df.dtypes and row_multiset(
        skew_aware_df
    ) == row_multiset(baseline_df)
    assert (
        largest_task_share(skew_aware_df) < 0.2 < 0.9 < largest_task_share(baseline_df)
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("keys", [["key"], [], ["id"]])
def test_sliced_window_matches_standard_window(skewed, keys):
    sliced_df = SlicedWindow(skewed, keys, ["value", "id"]).add(
        skewed,
        total=preceding_sum("value"),
        peak=preceding_max("id"),
        before=previous_row("value"),
        after=next_row("id"),
    )
    window = Window.partitionBy(*keys).orderBy("value", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("id").over(preceding_window),
        lag(struct("value")).over(window),
        lead(struct("id")).over(window),
    )
    assert row_multiset(sliced_df) == row_multiset(expected_df)
    assert largest_task_share(sliced_df) < 0.2


def test_sliced_window_handles_thousands_of_shuffle_partitions(spark, skewed):
    conf = {
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, conf):
        ranked_df = SlicedWindow(skewed, [], ["id"]).add(
            skewed, rank=preceding_sum(lit(1))
        )
        assert sorted(
            row.rank for row in ranked_df.collect() if row.rank == row.id
        ) == list(range(9000))


def test_previous_row_skips_slices_emptied_by_filter(skewed):
    sparse_df = skewed.filter(col("id") % 999 == 0)
    lagged_df = SlicedWindow(skewed, ["key"], ["id"]).add(
        sparse_df, before=previous_row("id")
    )
    assert {row.id: row.before and row.before.id for row in lagged_df.collect()} == {
        0: None
    } | {n: n - 999 for n in range(999, 9000, 999)}


def test_number_duplicates_distributes_large_groups(skewed):
    duplicates_df = skewed.select(
        "key", when(col("key") != 7, col("value")).alias("value")
    )
    numbered_df = number_duplicates(duplicates_df, "key", ["value"])
    assert row_multiset(numbered_df) == row_multiset(
        duplicates_df.select(
            "*", row_number().over(Window.partitionBy("key").orderBy("value"))
        )
    )
    assert largest_task_share(numbered_df) < 0.15


def test_group_totals_match_with_and_without_hot_keys(skewed):
    non_null_key_df = skewed.dropna(subset="key")
    aggs = {"rows": count("*"), "least": F.min("value")}
    skew_aware_df = with_group_totals(non_null_key_df, ["key"], aggs)
    assert row_multiset(skew_aware_df) == row_multiset(
        with_group_totals(non_null_key_df, ["key"], aggs, HotKeys({}, 0))
    )
    assert largest_task_share(skew_aware_df) < 0.2


def test_repartition_unless_skewed_keeps_hot_keys_distributed(skewed):
    assert largest_task_share(repartition_unless_skewed(skewed, ["key"])) < 0.2


def test_repeat_rows_emits_numbered_copies(spark):
    counts_df = make_df(
        spark, "name string, copies bigint", [("none", 0), ("one", 1), ("many", 201)]
    )
    assert sorted(row_multiset(repeat_rows(counts_df, "copies")).elements()) == [
        *(("many", n) for n in range(1, 202)),
        ("one", 1),
    ]

"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tellerlake import Settings
from tellerlake.functions import dates, keys, money, text
from tellerlake.functions.aggregates import (
    activity_flag,
    conditional_sum,
    distinct_list,
)
from tellerlake.functions.dates import DayRange
from tests.support import make_df, session_settings


def evaluate_expression(spark, dtype, values, expression):
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return [result for (result,) in df.select(expression("value")).collect()]


def test_trimming_removes_only_outer_spaces(spark):
    assert evaluate_expression(
        spark, "string", [" É b ", "\tA\xa0", "", None], text.folded
    ) == ["é b", "\ta\xa0", "", None]


def test_phone_normalization_strips_punctuation_and_one_country_code(spark):
    # The phone numbers are synthetic.
    expected = {
        "+63 917-000": "0917000",
        "(63) 63917": "063917",
        "0917": "0917",
        "917+1": "917+1",
        "+1 555": "+1555",
        "n/a": None,
    }
    actual = evaluate_expression(
        spark,
        "string",
        expected,
        lambda raw: text.localize_phone(text.clean_phone(raw)),
    )
    assert actual == list(expected.values())


def test_surrogate_keys_match_known_hashes(spark):
    end_of_day_ts = dates.timestamp_literal(datetime(2025, 9, 22, 23, 59, 59, 900_000))
    keys_df = spark.range(1).select(
        keys.surrogate_key(lit(10), lit(1), lit("Credit Card")),
        keys.surrogate_key(lit(100), dates.second_stamp(end_of_day_ts)),
        keys.time_key(dates.second_of_day(end_of_day_ts)),
    )
    assert tuple(keys_df.first()) == (
        "68d6c6e4fb82decfa08cb99ed42a4205",
        "15123fd9d1a4c2000a8aad2ff22a03a4",
        "9eb00221d882cdb5f920819f765bae61",
    )


def test_surrogate_key_distinguishes_null_positions(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), (None, None)]
    )
    assert df.select(keys.surrogate_key("a", "b")).dropna().distinct().count() == 4


def test_date_keys_cover_exactly_the_calendar_range(spark):
    days = ["2009-12-31", "2010-01-01", "2099-12-30", "2099-12-31", None]
    assert evaluate_expression(spark, "date", days, keys.date_key) == [
        None,
        20100101,
        20991230,
        None,
        None,
    ]
    assert evaluate_expression(spark, "bigint", [20240229, None], keys.date_of_key) == [
        date(2024, 2, 29),
        None,
    ]


def test_dst_gap_and_pre_epoch_timestamps_are_truncated_without_shifting(spark):
    timestamps = ["2024-03-10T02:30:05.25", "1969-12-31T23:59:59.9"]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        truncated = evaluate_expression(
            spark, "timestamp_ntz", timestamps, dates.whole_seconds
        )
        assert truncated == [
            datetime(2024, 3, 10, 2, 30, 5),
            datetime(1969, 12, 31, 23, 59, 59),
        ]
        assert evaluate_expression(
            spark, "timestamp_ntz", timestamps, dates.second_stamp
        ) == ["20240310023005", "19691231235959"]


@pytest.mark.parametrize(
    "amount", ["0.1", "-0.07", "999999999999.99", "-999999999999.99"]
)
def test_money_sums_are_exact_beyond_int64_cents(spark, amount):
    assert (
        spark.range(200_000).agg(money.money_sum(lit(float(amount)))).first()[0]
        == Decimal(amount) * 200_000
    )


def test_whole_units_rounds_half_away_from_zero(spark):
    assert evaluate_expression(
        spark, "decimal(28,2)", [90.5, -90.5, 2.49], money.whole_units
    ) == [91, -91, 2]


def test_aggregates_return_defaults_for_all_null_input(spark):
    nulls_df = make_df(spark, "kind string, amount double", [(None, None)])
    result_df = nulls_df.agg(
        distinct_list("kind"),
        conditional_sum("amount", lit(True)),
        money.money_sum("amount"),
        activity_flag(F.sum("amount")),
    )
    assert tuple(result_df.first()) == ("", 0, 0, False)


def test_settings_derive_date_ranges():
    assert Settings().window == DayRange(date(2025, 6, 25), date(2025, 9, 22))
    assert Settings().closed_months == DayRange(date(2024, 1, 1), date(2025, 8, 31))
    assert Settings(business_date=date(2025, 9, 30)).closed_months.last == date(
        2025, 9, 30
    )
    with pytest.raises(ValueError, match="window_days"):
        Settings(window_days=0)

"""Repeat contact rates and last-touch enrollment attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lit,
    max_by,
    unix_date,
    when,
)

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.functions.dates import month_start
from tellerlake.functions.text import folded
from tellerlake.models.vocabulary import CHANNELS
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.skew import HotKeys, salted_join


def normalize_channel() -> Column:
    """Return the normalized interaction type if it is a known channel, otherwise null."""
    return when(folded("interaction_type").isin(*CHANNELS), folded("interaction_type"))


def repeat_contact_rate(
    interactions: DataFrame, as_of: date, within_days: int = 7
) -> DataFrame:
    """Compute the share of customer contact days followed by another within ``within_days``, by month and channel."""
    contacts = (
        drop_missing(interactions, "customer_id")
        .filter(col("interaction_date") <= as_of)
        .select(
            "customer_id",
            "interaction_date",
            coalesce(normalize_channel(), lit("other")).alias("channel"),
        )
        .distinct()
    )
    lookahead = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("interaction_date"))
        .rangeBetween(1, within_days)
    )
    return (
        contacts.withColumn("repeated", count("*").over(lookahead) > 0)
        .groupBy(month_start("interaction_date").alias("month_start"), "channel")
        .agg(
            count("*").alias("contacts"),
            count_if("repeated").alias("repeated_contacts"),
        )
        .withColumn("repeat_rate", col("repeated_contacts") / col("contacts"))
    )


def enrollment_attribution(
    enrollments: DataFrame, interactions: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return each holder's first enrollment per account, with the contact count and last touch in the lookback window.

    Contacts are pre-aggregated by day, and dates are binned by ``lookback_days`` for the range join. Each
    enrollment joins at most two bins of its customer's daily rows, regardless of contact volume.
    """
    valid_rows = drop_missing(
        enrollments, "product_id", "customer_id", "enrollment_date"
    )
    openings = valid_rows.groupBy("product_id", "customer_id").agg(
        F.min("enrollment_date").alias("enrollment_date")
    )

    def date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / lookback_days)

    # Sort in reverse so that the maximum position selects the alphabetically first channel.
    channels = lit(sorted(CHANNELS, reverse=True))
    touches = (
        interactions.select(
            "customer_id",
            "interaction_date",
            array_position(channels, folded("interaction_type")).alias("channel_no"),
        )
        .filter(col("channel_no") > 0)
        .groupBy("customer_id", "interaction_date")
        .agg(
            count("*").alias("touches"),
            F.max("channel_no").cast("int").alias("channel_no"),
        )
        .withColumn(
            "block",
            explode(
                array(date_bin("interaction_date"), date_bin("interaction_date") + 1)
            ),
        )
    )
    keys = ["customer_id", "block"]
    in_range = datediff("enrollment_date", "interaction_date").between(
        0, lookback_days - 1
    )
    hot = HotKeys.find(
        valid_rows.withColumn("block", date_bin("enrollment_date")), keys
    )
    joined = salted_join(
        openings.withColumn("block", date_bin("enrollment_date")),
        touches,
        keys,
        "left",
        in_range,
        hot,
    )

    last_channel = max_by("channel_no", "interaction_date")
    return joined.groupBy("product_id", "customer_id", "enrollment_date").agg(
        zero_if_null(F.sum("touches")).alias("touches"),
        F.max("interaction_date").alias("last_touch_date"),
        coalesce(get(channels, last_channel - 1), lit("none")).alias("channel"),
    )

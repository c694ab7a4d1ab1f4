"""Account balance, credit utilization and dormancy reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    max_by,
    when,
)

from tellerlake.functions.aggregates import conditional_sum
from tellerlake.functions.dates import DayRange, day_of, month_sequence
from tellerlake.functions.money import cents, to_decimal_amount, from_cents
from tellerlake.functions.text import folded
from tellerlake.models.events import activity_events, filter_balance_rows, latest_entry
from tellerlake.models.vocabulary import CREDIT_CARD
from tellerlake.operators.rows import drop_missing, drop_zero_amounts
from tellerlake.operators.skew import HotKeys, salted_join


def get_current_balances(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each account's latest balance on or before ``as_of``."""
    balance_rows = filter_balance_rows(transactions).filter(
        day_of("transaction_date") <= as_of
    )
    return (
        balance_rows.groupBy("product_id")
        .agg(latest_entry().alias("latest"))
        .select(
            "product_id",
            col("latest.closing_balance").alias("balance"),
            col("latest.transaction_date").alias("balance_ts"),
            "latest.transaction_id",
        )
    )


def compute_net_positions(
    enrollments: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute deposits, debts and net position per customer.

    Joint balances are split evenly in whole cents, with the remainder allocated to the smallest customer ID.
    """
    valid_enrollments = drop_missing(enrollments, "product_id", "customer_id")
    holdings = valid_enrollments.select("product_id", "customer_id").distinct()
    balances = get_current_balances(transactions, as_of).select(
        "product_id", cents("balance").alias("cents")
    )
    accounts = (
        holdings.groupBy("product_id")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .join(balances, "product_id", "left")
    )
    remainder = when(
        col("customer_id") == col("first_holder"), col("cents") % col("holders")
    ).otherwise(0)
    share = (expr("cents DIV holders") + remainder).cast("decimal(18,0)")
    deposits = conditional_sum(share, share > 0)
    debts = conditional_sum(-share, share < 0)
    shares = salted_join(
        holdings,
        accounts,
        ["product_id"],
        hot=HotKeys.find(valid_enrollments, ["product_id"]),
    )
    return shares.groupBy("customer_id").agg(
        count("*").alias("accounts"),
        count_if(col("holders") > 1).alias("joint_accounts"),
        count_if(col("cents").isNull()).alias("accounts_without_balance"),
        from_cents(deposits).alias("deposits"),
        from_cents(debts).alias("debts"),
        from_cents(deposits - debts).alias("net_position"),
    )


def credit_utilization(
    enrollments: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute each credit card's outstanding balance and utilization of its highest recorded limit."""
    cards = (
        drop_missing(enrollments, "product_id")
        .filter(folded("product_type") == CREDIT_CARD)
        .groupBy("product_id")
        .agg(F.max("limit_amount").alias("limit"))
    )
    owed = when(col("balance") < 0, -col("balance")).otherwise(0.0)
    positive_limit = when(col("limit") > 0, col("limit"))
    return cards.join(
        get_current_balances(transactions, as_of), "product_id", "left"
    ).select(
        "product_id",
        to_decimal_amount("limit").alias("credit_limit"),
        "balance_ts",
        to_decimal_amount(owed).alias("owed"),
        (owed / positive_limit).alias("utilization"),
        (owed > positive_limit).alias("over_limit"),
    )


def compute_monthly_balances(
    transactions: DataFrame, date_range: DayRange
) -> DataFrame:
    """Compute the closing, minimum and average daily balance per account and month.

    Each balance carries forward until the account's next balance date. These intervals are split at
    month boundaries and weighted by length, which avoids generating rows for inactive days.
    """
    # Transactions before the first month only contribute the opening balance.
    balance_date = greatest(day_of("transaction_date"), lit(date_range.first))
    daily_balances = (
        filter_balance_rows(transactions)
        .filter(day_of("transaction_date") <= date_range.last)
        .groupBy("product_id", balance_date.alias("day"))
        .agg(latest_entry()["closing_balance"].alias("balance"))
    )
    next_day = lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    intervals = daily_balances.withColumn(
        "until", coalesce(date_sub(next_day, 1), lit(date_range.last))
    )
    monthly_intervals = intervals.withColumn(
        "month_start", explode(month_sequence(col("day"), col("until")))
    )
    num_days = (
        datediff(
            least("until", last_day("month_start")), greatest("day", "month_start")
        )
        + 1
    )
    return monthly_intervals.groupBy("product_id", "month_start").agg(
        F.sum(num_days).cast("int").alias("balance_days"),
        to_decimal_amount(max_by("balance", "day")).alias("month_end_balance"),
        to_decimal_amount(F.min("balance")).alias("min_daily_balance"),
        (F.sum(cents("balance") * num_days) / (F.sum(num_days) * 100)).alias(
            "average_daily_balance"
        ),
    )


def dormant_accounts(
    enrollments: DataFrame,
    transactions: DataFrame,
    interactions: DataFrame,
    window: DayRange,
    idle_days: int = 365,
) -> DataFrame:
    """Return holders of accounts unused for at least ``idle_days``, flagging those who are active elsewhere."""
    valid_rows = drop_missing(enrollments, "product_id", "customer_id")
    holdings = valid_rows.groupBy("product_id", "customer_id").agg(
        F.min("enrollment_date").alias("enrolled")
    )
    last_use = (
        drop_zero_amounts(transactions, "transaction_amount")
        .filter(day_of("transaction_date") <= window.last)
        .groupBy("product_id")
        .agg(day_of(F.max("transaction_date")).alias("last_used"))
    )
    idle_since = coalesce("last_used", "enrolled")
    idle = salted_join(
        holdings,
        last_use,
        ["product_id"],
        "left",
        hot=HotKeys.find(valid_rows, ["product_id"]),
    ).select(
        "product_id",
        "customer_id",
        idle_since.alias("idle_since"),
        datediff(lit(window.last), idle_since).alias("idle_days"),
        col("last_used").isNull().alias("never_used"),
    )
    recent_events = activity_events(transactions, interactions).filter(
        window.contains("day")
    )
    active = (
        recent_events.select("customer_id")
        .distinct()
        .withColumn("holder_active", lit(True))
    )
    dormant = idle.filter(col("idle_days") >= idle_days)
    flagged = salted_join(
        dormant,
        active,
        ["customer_id"],
        "left",
        hot=HotKeys.find(valid_rows, ["customer_id"]),
    )
    return flagged.fillna({"holder_active": False})

"""Data quality expectations for the raw feeds, with violations reported by source system identifiers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tellerlake.functions.dates import day_of
from tellerlake.quality import checks
from tellerlake.sources.feeds import CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS


@dataclass(frozen=True)
class FeedExpectations:
    """Data quality expectations for a single feed.

    Attributes:
        record_id: Column that identifies a record in the source system.
        record_date: Column holding the record's date, which must not be in the future.
        required: Columns that must not be null.
        arrival: Column used to measure feed freshness.
        other_dates: Additional columns that must not contain future dates.
    """

    record_id: str
    record_date: str
    required: tuple[str, ...]
    arrival: str = "landed_at"
    other_dates: tuple[str, ...] = ()
    warn_after: timedelta = timedelta(hours=12)
    error_after: timedelta = timedelta(hours=48)

    def missing_values(self, feed_df: DataFrame) -> DataFrame:
        """Return one row per null in a required column."""
        violations_df = checks.check_not_null(feed_df, self.required)
        return violations_df.select(
            *self._located(), day_of(self.record_date).alias("record_date")
        )

    def future_dates(self, feed_df: DataFrame, as_of: date) -> DataFrame:
        """Return one row per column value dated after ``as_of``."""
        violations_df = checks.check_no_future_dates(
            feed_df, [self.record_date, *self.other_dates], as_of
        )
        return violations_df.select(*self._located(), "value_date", "days_ahead")

    def freshness(self, feed_df: DataFrame, now: datetime) -> DataFrame:
        """Return the age and freshness grade of the feed's latest row."""
        return checks.check_freshness(
            feed_df, self.arrival, now, self.warn_after, self.error_after
        )

    def _located(self) -> list[Column]:
        return [
            col("column_name"),
            col(self.record_id).alias("record_id"),
            col("customer_id"),
        ]


# The two full extracts have no load timestamp, so their latest record date is used as a proxy.
EXPECTATIONS = {
    CUSTOMERS: FeedExpectations(
        record_id="customer_id",
        record_date="signup_date",
        required=("customer_id",),
        arrival="signup_date",
        other_dates=("date_of_birth",),
    ),
    ENROLLMENTS: FeedExpectations(
        record_id="product_id",
        record_date="enrollment_date",
        required=("product_id", "customer_id", "enrollment_date"),
        arrival="enrollment_date",
    ),
    TRANSACTIONS: FeedExpectations(
        record_id="transaction_id",
        record_date="transaction_date",
        required=("transaction_id", "customer_id", "product_id", "transaction_date"),
    ),
    INTERACTIONS: FeedExpectations(
        record_id="interaction_id",
        record_date="interaction_date",
        required=("interaction_id", "customer_id", "interaction_date"),
    ),
}

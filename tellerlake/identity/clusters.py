"""Identity clusters: customer ids transitively linked by shared emails and mobile numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
    unix_date,
    when,
)

from tellerlake.functions.aggregates import activity_flag, zero_if_null
from tellerlake.functions.dates import DayRange
from tellerlake.functions.money import money_sum, total_or_zero
from tellerlake.models.events import is_contact
from tellerlake.operators.components import connected_components
from tellerlake.operators.joins import attach_metrics
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.skew import HotKeys, salted_join, with_group_totals


def valid_email_or_null() -> Column:
    """Return the staged email, or null for a placeholder (any value without ``@``)."""
    return when(col("email").contains("@"), col("email"))


def valid_mobile_or_null() -> Column:
    """Return the staged mobile number if it is complete and not all zeros, otherwise null."""
    return when(col("mobile").rlike(r"^0(?!0{10})\d{10}$"), col("mobile"))


def build_identity_clusters(staged_customers: DataFrame) -> DataFrame:
    """Assign each customer id a ``cluster_id`` (the smallest id in its cluster) and a ``cluster_size``.

    Customers who share an email or mobile number are linked only to the smallest id among them,
    so the edge count stays linear even for a branch address shared by millions.
    """
    customers = drop_missing(staged_customers, "customer_id")
    contact_detail = explode(
        array(valid_email_or_null(), valid_mobile_or_null())
    ).alias("detail")
    contact_details = drop_missing(
        customers.select("customer_id", contact_detail), "detail"
    )
    edges = with_group_totals(
        contact_details, ["detail"], {"first_user": F.min("customer_id")}
    )
    components = connected_components(edges, "customer_id", "first_user").toDF(
        "customer_id", "cluster_id"
    )

    customer_ids = customers.select("customer_id").distinct()
    cluster_id = coalesce("cluster_id", "customer_id")
    members = customer_ids.join(components, "customer_id", "left").withColumn(
        "cluster_id", cluster_id
    )
    hot_keys = HotKeys.find(components, ["cluster_id"])
    return with_group_totals(
        members, ["cluster_id"], {"cluster_size": count("*")}, hot_keys
    )


def build_cluster_profiles(
    clusters: DataFrame,
    staged_customers: DataFrame,
    enrollments: DataFrame,
    events: DataFrame,
    window: DayRange,
) -> DataFrame:
    """Build one profile per cluster, aggregating accounts and activity across its customer ids.

    Customers and events are pre-aggregated to one row per id, so duplicate rows cause no join fan-out.
    """
    # The minimum of this struct selects the latest signup, breaking ties by email in code-point order.
    email_rank = struct(
        col("signup_date").isNull().alias("undated"),
        (-unix_date("signup_date")).alias("age"),
        "email",
    )
    identities = staged_customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"),
        F.min(when(valid_email_or_null().isNotNull(), email_rank)).alias("email_rank"),
    )
    in_window = window.contains("day")
    activity = events.groupBy("customer_id").agg(
        count_if(in_window & ~is_contact()).alias("movements"),
        count_if(in_window & is_contact()).alias("contacts"),
        money_sum("amount").alias("value"),
    )
    cluster_metrics = (
        attach_metrics(
            clusters,
            [identities, activity],
            "customer_id",
            zero=["movements", "contacts"],
        )
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            F.min("signup_date").alias("first_signup_date"),
            F.min("email_rank")["email"].alias("email"),
            F.sum("movements").alias("txn_count_90d"),
            F.sum("contacts").alias("interactions_90d"),
            total_or_zero(F.sum("value")).alias("lifetime_value"),
        )
    )
    cluster_products = salted_join(
        enrollments.select("customer_id", "product_id"), clusters, ["customer_id"]
    )
    account_counts = cluster_products.groupBy("cluster_id").agg(
        count_distinct("product_id").alias("accounts")
    )
    return cluster_metrics.join(account_counts, "cluster_id", "left").select(
        "cluster_id",
        "cluster_size",
        "first_signup_date",
        "email",
        zero_if_null("accounts").alias("accounts"),
        "txn_count_90d",
        "interactions_90d",
        activity_flag("txn_count_90d", "interactions_90d").alias("is_active90"),
        "lifetime_value",
    )

"""Exact and fuzzy matching of customers on their personal details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    trim,
)

from tellerlake.functions.keys import surrogate_key
from tellerlake.functions.text import folded, has_text
from tellerlake.models.vocabulary import UNKNOWN_BIRTH_DATE
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.similarity import find_similar_pairs
from tellerlake.operators.skew import HotKeys, salted_join


def derive_unified_customer_key(customers: DataFrame) -> DataFrame:
    """Derive each row's ``unified_key`` from name, email and birth date, and count the distinct ids sharing it."""
    key = surrogate_key(
        folded("first_name"), folded("last_name"), folded("email"), "date_of_birth"
    )
    customer_keys = customers.select("customer_id", key.alias("unified_key"))
    id_counts = customer_keys.groupBy("unified_key").agg(
        count_distinct("customer_id").alias("ids_sharing")
    )
    return salted_join(customer_keys, id_counts, ["unified_key"])


def find_duplicate_pairs(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all id pairs with the same known birth date and a name edit distance of at most ``max_edits``.

    Distinct names are matched first, and customer ids are joined only to the matches.
    """
    has_match_fields = (
        (col("date_of_birth") != UNKNOWN_BIRTH_DATE)
        & has_text("first_name")
        & has_text("last_name")
    )
    full_name = lower(concat_ws(" ", trim("first_name"), trim("last_name")))
    candidates = (
        drop_missing(customers, "customer_id")
        .filter(has_match_fields)
        .select("customer_id", "date_of_birth", full_name.alias("name"))
    )
    distinct_candidates = candidates.distinct()
    match_keys = ["date_of_birth", "name"]

    duplicate_keys = (
        distinct_candidates.groupBy(*match_keys).count().filter(col("count") > 1)
    )
    exact_matches = duplicate_keys.select(
        *match_keys, col("name").alias("other_name"), lit(0).alias("distance")
    )
    similar_names = find_similar_pairs(candidates, ["date_of_birth"], "name", max_edits)
    fuzzy_matches = similar_names.withColumnsRenamed(
        {"text_a": "name", "text_b": "other_name"}
    )

    hot_keys = HotKeys.find(candidates, match_keys)
    # Hint a sort-merge join: names compress so well that Spark's file-size estimate would broadcast all customers.
    customer_ids = distinct_candidates.hint("merge")
    left_matches = salted_join(
        customer_ids, exact_matches.unionByName(fuzzy_matches), match_keys, hot=hot_keys
    ).select(
        col("customer_id").alias("other_id"),
        "date_of_birth",
        col("other_name").alias("name"),
        "distance",
    )
    pairs = salted_join(
        customer_ids,
        left_matches,
        match_keys,
        condition=col("customer_id") != col("other_id"),
        hot=hot_keys,
    )
    min_id = least("customer_id", "other_id").alias("customer_id_a")
    max_id = greatest("customer_id", "other_id").alias("customer_id_b")
    return pairs.groupBy(min_id, max_id).agg(F.min("distance").alias("distance"))

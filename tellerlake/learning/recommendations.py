"""Next-product recommendations using naive Bayes over the product types a customer already holds.

A product type's score is its log prior (the log of the fraction of customers holding it), plus a
weight for each held type it co-occurs with. Customers with the same basket get the same offers, so
scoring is done once per distinct basket.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    md5,
    row_number,
    sequence,
    size,
    to_json,
)

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.operators.ordered import SlicedWindow, preceding_sum
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import salted_join

# Smoothing pseudocount that shrinks rates among a type's holders towards the overall rate.
_PRIOR_HOLDERS = 20


class Recommender(NamedTuple):
    """A fitted recommendation model.

    Attributes:
        types: Every ``product_type`` with its ``prior`` score and popularity ``rank``.
        weights: The weight that holding ``held_type`` adds to the score of ``product_type``.
    """

    types: DataFrame
    weights: DataFrame


def fit_recommender(baskets: DataFrame) -> Recommender:
    """Fit priors and weights from product type frequencies and co-occurrence counts."""
    n_holders, n_holdings = baskets.agg(
        count("*"), zero_if_null(F.sum(size("basket")))
    ).first()
    counts = (
        baskets.select(explode("basket").alias("product_type"))
        .groupBy("product_type")
        .count()
    )
    with_sort_key = counts.withColumn("rarity", -col("count"))
    ranked = SlicedWindow(with_sort_key, [], ["rarity", "product_type"]).add(
        with_sort_key, ahead=preceding_sum(lit(1))
    )
    prior = log(col("count") / max(n_holders, 1)).alias("prior")

    cooccurrences = (
        baskets.groupBy("basket")
        .agg(count("*").alias("holders"))
        .withColumn("held_type", explode("basket"))
        # Repartition to spread the pairs of a very large basket across tasks.
        .repartition("basket", "held_type")
        .withColumn("product_type", explode(array_remove("basket", col("held_type"))))
        .groupBy("held_type", "product_type")
        .agg(F.sum("holders").alias("both"))
    )
    weight = log1p(col("both") / col("count") * n_holders / _PRIOR_HOLDERS)
    return Recommender(
        ranked.select("product_type", prior, (col("ahead") + 1).alias("rank")),
        cooccurrences.join(counts, "product_type").select(
            "held_type", "product_type", prior, weight.alias("weight")
        ),
    )


def recommend(baskets: DataFrame, model: Recommender, offers: int = 3) -> DataFrame:
    """Return each customer's top-scoring product types, excluding those they already hold.

    A type with no weights is scored on popularity alone, and weights are never negative. Candidates
    can therefore be limited to the types with a weight plus the few most popular ones.
    """
    customers = baskets.withColumn("basket_key", md5(to_json("basket")))
    distinct_baskets = customers.select("basket_key", "basket").distinct()
    held_types = distinct_baskets.select(
        "basket_key", explode("basket").alias("held_type")
    )
    top_ranks = distinct_baskets.select(
        "basket_key", explode(sequence(lit(1), size("basket") + offers)).alias("rank")
    )
    candidates = union_all(
        [
            held_types.join(model.weights, "held_type"),
            salted_join(top_ranks, model.types, ["rank"]),
            held_types.select(
                "basket_key",
                col("held_type").alias("product_type"),
                lit(True).alias("owned"),
            ),
        ]
    )
    # Round the scores so that floating-point summation order does not affect tie-breaking.
    scored = (
        candidates.groupBy("basket_key", "product_type")
        .agg(
            F.round(F.max("prior") + zero_if_null(F.sum("weight")), 9).alias("score"),
            count("owned").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    position = row_number().over(
        Window.partitionBy("basket_key").orderBy(desc("score"), "product_type")
    )
    top_offers = scored.withColumn("position", position).filter(
        col("position") <= offers
    )
    customer_offers = salted_join(customers.drop("basket"), top_offers, ["basket_key"])
    return customer_offers.select("customer_id", "position", "product_type", "score")


def flag_accepted_offers(offers: DataFrame, later_holdings: DataFrame) -> DataFrame:
    """Add a ``taken`` flag for whether the customer later enrolled in the offered product type."""
    join_keys = ["customer_id", "product_type"]
    enrollments = later_holdings.select(*join_keys, lit(True).alias("taken")).distinct()
    return offers.join(enrollments, join_keys, "left").select(
        *offers.columns, col("taken").isNotNull().alias("taken")
    )


def offer_backtest(offers: DataFrame) -> DataFrame:
    """Compute the offer count, accepted count and take rate for each position."""
    return offers.groupBy("position").agg(
        count("*").alias("offers"),
        count_if("taken").alias("taken"),
        avg(col("taken").cast("int")).alias("take_rate"),
    )

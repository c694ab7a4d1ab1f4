"""Behavioural customer segmentation using k-means on a year of activity."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
)

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.functions.dates import DayRange
from tellerlake.functions.money import money_sum
from tellerlake.models.events import is_contact
from tellerlake.operators.rows import constant_rows

FEATURE_COLUMNS = ("txn_count", "interaction_count", "mean_amount", "recency_days")

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def build_customer_features(events: DataFrame, period: DayRange) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) features for the period."""
    mean_amount = try_divide(money_sum(F.abs("amount")).cast("double"), count("amount"))
    return (
        events.filter(period.contains("day"))
        .groupBy("customer_id")
        .agg(
            count("amount").alias("txn_count"),
            count_if(is_contact()).alias("interaction_count"),
            zero_if_null(mean_amount).alias("mean_amount"),
            datediff(lit(period.last), F.max("day")).alias("recency_days"),
        )
    )


def fit_segments(features: DataFrame, n_segments: int = 5, seed: int = 7) -> DataFrame:
    """Fit k-means on standardized log features and return each segment's ``centre`` and scaling parameters."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = features.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    )
    n_customers, means, stddevs = stats.first()
    # K-means can't be fitted when all customers have identical features, so default to one segment.
    centroids = [np.zeros(len(FEATURE_COLUMNS))] if n_customers else []
    if any(stddevs):
        vectors = features.select(
            array_to_vector(array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        centroids = (
            KMeans(k=n_segments, seed=seed, maxIter=60, tol=0.01)
            .fit(vectors)
            .clusterCenters()
        )
    # Sort by the first feature, txn_count, so that segment 0 is the least active in every run.
    rows = [
        {
            "segment": segment_id,
            "centre": centroid,
            "means": means,
            "deviations": stddevs,
        }
        for segment_id, centroid in enumerate(
            sorted(centroid.tolist() for centroid in centroids)
        )
    ]
    return constant_rows(features.sparkSession, rows, _MODEL_SCHEMA)


def assign_segments(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid. Also works for customers not seen in training."""
    candidates = []
    for segment in segments.collect():
        scaled_features = _standardize_features(segment.means, segment.deviations)
        distance = sum(
            (coordinate - centre) ** 2
            for coordinate, centre in zip(scaled_features, segment.centre)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment.segment).alias("segment"))
        )
    nearest = array_min(
        array(*candidates).cast("array<struct<distance double, segment int>>")
    )
    return features.withColumn("segment", nearest["segment"])


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]

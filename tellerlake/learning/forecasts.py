"""Churn and spend forecasts for the next activity window.

Each training example has a customer's features as of an earlier cutoff and a label from the next
window. All training windows end by the scoring cutoff, which prevents leakage of future data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from tellerlake.functions.dates import DayRange
from tellerlake.functions.money import credit, debit, money_sum
from tellerlake.models.events import is_contact

log = logging.getLogger(__name__)

Model = GeneralizedLinearRegressionModel

_L2_REG_PARAM = 0.003
_FEATURE_WINDOWS = 2


def build_feature_snapshots(
    events: DataFrame, horizon: DayRange, history_start: date
) -> DataFrame:
    """Build point-in-time customer features and labels for the scoring and training cutoffs in one scan.

    Args:
        horizon: The date range to forecast. The scoring cutoff is the day before it starts.
        history_start: The first day with complete feed data. Training cutoffs step back one window at
            a time while both feature windows fit in the history. There is always at least one.

    Returns:
        One row per customer and ``windows_back``, which is 0 at the scoring cutoff. Only the ``next_``
        columns use data from after the row's cutoff.
    """
    window_days = horizon.days
    cutoff = horizon.previous().last
    training_windows = max(
        1, DayRange(history_start, cutoff).days // window_days - _FEATURE_WINDOWS
    )
    events_with_age = (
        events.filter(col("day") <= horizon.last)
        .withColumn("windows_back", explode(lit(list(range(training_windows + 1)))))
        .withColumn(
            "age", datediff(lit(cutoff), "day") - col("windows_back") * window_days
        )
    )

    age, amount = col("age"), col("amount")
    is_past, is_future = age >= 0, age < 0
    is_recent = is_past & (age < window_days / 3)
    is_current = is_past & (age < window_days)
    is_previous = age.between(window_days, 2 * window_days - 1)
    return (
        events_with_age.filter(age >= -window_days)
        .groupBy("customer_id", "windows_back")
        .agg(
            F.min(when(is_past, age)).alias("days_idle"),
            F.max(when(is_current | is_previous, age)).alias("days_observed"),
            count_if(is_recent & ~is_contact()).alias("recent_movements"),
            count_if(is_current & ~is_contact()).alias("movements"),
            count_if(is_previous & ~is_contact()).alias("previous_movements"),
            count_if(is_recent & is_contact()).alias("recent_contacts"),
            count_if(is_current & is_contact()).alias("contacts"),
            money_sum(debit(when(is_current, amount))).alias("spend"),
            money_sum(debit(when(is_previous, amount))).alias("previous_spend"),
            money_sum(credit(when(is_current, amount))).alias("income"),
            avg(when(is_past & (amount < 0), log1p(-amount))).alias("usual_debit"),
            count_if(is_future).alias("next_events"),
            money_sum(debit(when(is_future, amount))).alias("next_spend"),
        )
        .filter(col("days_idle").isNotNull())
        .withColumn("idleness", least(col("days_idle") / window_days, lit(2.0)))
    )


def train_churn(snapshots: DataFrame) -> Model:
    """Fit a logistic regression churn model on the training snapshots."""
    return _churn_task().fit(snapshots)


def score_churn(snapshots: DataFrame, model: Model) -> DataFrame:
    """Return the churn probability and actual outcome for each customer active at the cutoff."""
    predictions = _churn_task().score(snapshots, model)
    return predictions.select(
        "customer_id",
        col("prediction").alias("churn_probability"),
        (col("label") == 1).alias("churned"),
    )


def churn_backtest(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC, the mean predicted probability and the observed churn rate."""
    labelled = scores.withColumn("label", col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("customers"),
        avg("label").alias("churn_rate"),
        avg("churn_probability").alias("mean_probability"),
        lit(auc).alias("area_under_roc"),
    )


def train_spend(snapshots: DataFrame) -> Model:
    """Fit a linear regression model of next-window log spend on the training snapshots."""
    return _spend_task().fit(snapshots)


def score_spend(snapshots: DataFrame, model: Model) -> DataFrame:
    """Return the predicted typical spend and actual spend for each customer with a debit by the cutoff."""
    predictions = _spend_task().score(snapshots, model)
    forecast = expm1(greatest("prediction", lit(0.0)))
    return predictions.select(
        "customer_id",
        forecast.alias("predicted_spend"),
        col("next_spend").alias("actual_spend"),
    )


def spend_backtest(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSLE of the forecasts and of a baseline that always predicts the mean log spend."""
    log_actual = log1p("actual_spend")
    return forecasts.agg(
        count("*").alias("customers"),
        sqrt(avg((log1p("predicted_spend") - log_actual) ** 2)).alias("log_error"),
        stddev_pop(log_actual).alias("baseline_log_error"),
    )


@dataclass(frozen=True)
class _PredictionTask:
    """The population filter, features, label and distribution family of a GLM."""

    population: Column
    features: list[Column]
    label: Column
    family: str

    def fit(self, snapshots: DataFrame) -> Model:
        """Fit the GLM. IRLS runs one aggregation per iteration and needs far fewer than gradient descent."""
        train_df = (
            self._examples(snapshots)
            .filter(col("windows_back") > 0)
            .select("features", "label")
        )
        if train_df.isEmpty():
            log.warning(
                "no earlier window to learn from; every customer gets the same forecast"
            )
            zero_vector = array_to_vector(array_repeat(lit(0.0), len(self.features)))
            train_df = snapshots.sparkSession.range(2).select(
                zero_vector.alias("features"), col("id").cast("double").alias("label")
            )
        return GeneralizedLinearRegression(
            family=self.family, regParam=_L2_REG_PARAM, tol=1e-4
        ).fit(train_df)

    def score(self, snapshots: DataFrame, model: Model) -> DataFrame:
        """Return the population at the scoring cutoff with ``prediction`` and ``label`` columns."""
        return model.transform(
            self._examples(snapshots).filter(col("windows_back") == 0)
        )

    def _examples(self, snapshots: DataFrame) -> DataFrame:
        vector = array_to_vector(array(*self.features))
        return snapshots.filter(self.population).withColumns(
            {"features": vector, "label": self.label.cast("double")}
        )


def _churn_task() -> _PredictionTask:
    count_cols = [
        "days_idle",
        "days_observed",
        "recent_movements",
        "movements",
        "previous_movements",
        "recent_contacts",
        "contacts",
    ]
    # Inactivity is a stronger churn signal for customers who used to transact frequently.
    missed_movements = col("idleness") * col("movements")
    contact_ratio = col("contacts") / (col("contacts") + col("movements"))
    features = [
        *map(log1p, [*count_cols, missed_movements]),
        col("idleness"),
        contact_ratio,
    ]
    return _PredictionTask(
        col("idleness") < 1, features, col("next_events") == 0, "binomial"
    )


def _spend_task() -> _PredictionTask:
    volume_cols = [
        "recent_movements",
        "movements",
        "previous_movements",
        "spend",
        "previous_spend",
        "income",
    ]
    total_movements = col("movements") + col("previous_movements")
    features = [
        *map(log1p, [*volume_cols, total_movements, col("idleness") * total_movements]),
        col("idleness"),
        sqrt("idleness"),
        col("usual_debit"),
    ]
    return _PredictionTask(
        col("usual_debit").isNotNull(), features, log1p("next_spend"), "gaussian"
    )

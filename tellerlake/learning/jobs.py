"""Jobs that train a model, save it, and score with the saved copy.

The forecasts are backtests: training data ends where the activity window begins, and predictions are
compared with that window's actuals. To forecast the upcoming window, set the business date to its last day.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.analytics.products import build_baskets, normalize_holdings
from tellerlake.functions.dates import DayRange
from tellerlake.learning import anomalies, forecasts, recommendations, segments
from tellerlake.learning.registry import load_model, save_model
from tellerlake.models.events import activity_events, movements
from tellerlake.session import run_concurrently
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.folders import materialize
from tellerlake.sources.warehouse import AUDIT, GOLD, MODELS, Warehouse


def churn_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a model to predict which active customers churn in the next window, and backtest the scores."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    events = activity_events(feeds.transactions, feeds.interactions)
    snapshots = materialize(
        forecasts.build_feature_snapshots(
            events, settings.window, settings.report_start
        )
    )
    save_model(warehouse, "churn", forecasts.train_churn(snapshots))
    scores = forecasts.score_churn(
        snapshots, load_model(warehouse, "churn", forecasts.Model)
    )
    return _store_with_backtest(
        warehouse, "churn_scores", scores, forecasts.churn_backtest
    )


def future_spend_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a model to predict each customer's spend in the next window, and backtest the forecast."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    events = movements(Feeds(spark, data_dir).transactions)
    snapshots = materialize(
        forecasts.build_feature_snapshots(
            events, settings.window, settings.report_start
        )
    )
    save_model(warehouse, "spend", forecasts.train_spend(snapshots))
    scores = forecasts.score_spend(
        snapshots, load_model(warehouse, "spend", forecasts.Model)
    )
    return _store_with_backtest(
        warehouse, "spend_forecasts", scores, forecasts.spend_backtest
    )


def customer_segmentation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customers into five behavioural segments using a year of transactions and contacts."""
    feeds = Feeds(spark, data_dir)
    year = DayRange.trailing(settings.business_date, 365)
    features = materialize(
        segments.build_customer_features(
            activity_events(feeds.transactions, feeds.interactions), year
        )
    )
    model = Warehouse(spark, settings.warehouse_dir).write_table(
        MODELS, "segments", segments.fit_segments(features)
    )
    return segments.assign_segments(features, model)


def next_product_recommendation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a recommender on prior year-end holdings, and backtest its offers against this year's enrollments."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    year_to_date = DayRange(
        date(settings.business_date.year, 1, 1), settings.business_date
    )
    holdings = normalize_holdings(Feeds(spark, data_dir).enrollments)
    baskets = materialize(
        build_baskets(holdings.filter(col("enrollment_date") < year_to_date.first))
    )

    model_tables = recommendations.fit_recommender(baskets)._asdict()
    saved_tables = run_concurrently(
        spark,
        (
            partial(warehouse.write_table, MODELS, f"recommender_{name}", df)
            for name, df in model_tables.items()
        ),
    )
    offers = recommendations.recommend(
        baskets, recommendations.Recommender(*saved_tables)
    )
    flagged_offers = recommendations.flag_accepted_offers(
        offers, holdings.filter(year_to_date.contains("enrollment_date"))
    )
    return _store_with_backtest(
        warehouse, "product_offers", flagged_offers, recommendations.offer_backtest
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit per-customer baselines for amount, hour and frequency, and compute each transaction's anomaly score."""
    transactions = Feeds(spark, data_dir).transactions
    warehouse = Warehouse(spark, settings.warehouse_dir)
    baselines = warehouse.write_table(
        MODELS, "customer_habits", anomalies.fit_baselines(transactions)
    )
    return anomalies.score_transactions(transactions, baselines)


def _store_with_backtest(
    warehouse: Warehouse,
    name: str,
    scores: DataFrame,
    backtest: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    saved_scores = warehouse.write_table(GOLD, name, scores)
    warehouse.table(AUDIT, f"{name}_backtest").replace(backtest(saved_scores))
    return saved_scores

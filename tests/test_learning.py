"""Tests for model accuracy on held-out data, temporal leakage and inference from persisted models."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tellerlake import Settings
from tellerlake.learning import jobs
from tellerlake.learning.forecasts import build_feature_snapshots
from tellerlake.learning.recommendations import fit_recommender, recommend
from tellerlake.learning.segments import FEATURE_COLUMNS, assign_segments
from tellerlake.sources.feeds import ENROLLMENTS, INTERACTIONS, TRANSACTIONS
from tellerlake.sources.warehouse import AUDIT, MODELS
from tests.awkward import generate_edge_case_feeds
from tests.small_bank import FEEDS, LOAD_TS
from tests.specifications import specification
from tests.support import row_multiset, connect, make_df, write_feeds


@pytest.fixture
def settings(warehouse):
    return Settings(warehouse_dir=warehouse.root.path)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def per_customer(data_dir, agg_expr, population_filter):
    events_sql = specification("activity_events")
    query = f"SELECT customer_id, {agg_expr} FROM ({events_sql}) GROUP BY 1 HAVING bool_or({population_filter})"
    return dict(connect(data_dir).sql(query).fetchall())


def test_churn_scores_meet_auc_and_calibration_thresholds(
    spark, data_dir, warehouse, settings
):
    scores = jobs.churn_prediction(spark, data_dir, settings).collect()
    churn_expr = "count(*) FILTER (day BETWEEN '2025-06-25' AND '2025-09-22') = 0"
    assert {row.customer_id: row.churned for row in scores} == per_customer(
        data_dir, churn_expr, "day BETWEEN '2025-03-27' AND '2025-06-24'"
    )

    probabilities = np.array([row.churn_probability for row in scores])
    churned = np.array([row.churned for row in scores])
    auc = (
        np.sign(probabilities[churned, None] - probabilities[~churned]).mean() + 1
    ) / 2
    assert auc >= 0.72 and abs(probabilities.mean() - churned.mean()) <= 0.08
    assert warehouse.table(
        AUDIT, "churn_scores_backtest"
    ).read().first().area_under_roc == pytest.approx(auc, abs=0.01)


def test_spend_forecasts_outperform_mean_baseline(spark, data_dir, warehouse, settings):
    forecasts = jobs.future_spend_prediction(spark, data_dir, settings).collect()
    spend_expr = "coalesce(sum(-amount) FILTER (amount < 0 AND day BETWEEN '2025-06-25' AND '2025-09-22'), 0)"
    assert {row.customer_id: row.actual_spend for row in forecasts} == per_customer(
        data_dir, spend_expr, "amount < 0 AND day <= '2025-06-24'"
    )

    predicted, actual = np.log1p(
        np.array([row[1:] for row in forecasts], dtype=float)
    ).T
    rmsle = np.sqrt(np.mean((predicted - actual) ** 2))
    assert predicted.min() >= 0 and rmsle <= 0.85 * actual.std()
    assert warehouse.table(
        AUDIT, "spend_forecasts_backtest"
    ).read().first().log_error == pytest.approx(rmsle)


def exact_metrics(data_dir):
    year_filter = "day BETWEEN '2024-09-23' AND '2025-09-22'"
    metrics_expr = f"""(
        count(amount) FILTER ({year_filter}), count(*) FILTER (is_contact AND {year_filter}),
        coalesce(avg(abs(amount)) FILTER ({year_filter}), 0), DATE '2025-09-22' - max(day) FILTER ({year_filter})
    )"""
    return per_customer(data_dir, metrics_expr, year_filter)


def test_segments_are_compact_and_reproducible_from_persisted_model(
    spark, data_dir, warehouse, settings
):
    segments_df = jobs.customer_segmentation(spark, data_dir, settings)
    rows = segments_df.collect()
    assert {row.customer_id: pytest.approx(row[1:5]) for row in rows} == exact_metrics(
        data_dir
    )

    log_features = np.log1p([[row[name] for name in FEATURE_COLUMNS] for row in rows])
    labels = np.array([row.segment for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95

    subset_df = segments_df.filter("txn_count > 50")
    assert row_multiset(
        assign_segments(
            subset_df.drop("segment"), warehouse.table(MODELS, "segments").read()
        )
    ) == row_multiset(subset_df)


def test_edge_case_customers_with_identical_features_share_a_segment(
    spark, awkward_dir
):
    rows = jobs.customer_segmentation(spark, awkward_dir).collect()
    assert {row.customer_id: pytest.approx(row[1:5]) for row in rows} == exact_metrics(
        awkward_dir
    )
    assert len({row[1:5] for row in rows}) == len({row[1:] for row in rows})


def check_offers(offers, data_dir):
    """Validate every product holder's offers and return hit counts for the model and a popularity baseline."""
    holdings, future_enrollments = {}, set()
    for customer_id, product_type, is_held in connect(data_dir).sql("""
        SELECT customer_id, lower(trim(product_type, ' ')) AS kind, enrollment_date <= '2024-12-31'
        FROM product_enrollments WHERE customer_id IS NOT NULL AND kind <> '' AND enrollment_date <= '2025-09-22'
    """).fetchall():
        if is_held:
            holdings.setdefault(customer_id, set()).add(product_type)
        else:
            future_enrollments.add((customer_id, product_type))
    holder_counts = Counter(
        product_type
        for product_types in holdings.values()
        for product_type in product_types
    )
    types_by_popularity = sorted(
        holder_counts,
        key=lambda product_type: (-holder_counts[product_type], product_type),
    )

    offers_by_customer = {customer_id: [] for customer_id in holdings}
    for offer in sorted(offers):
        assert offer.taken == (
            (offer.customer_id, offer.product_type) in future_enrollments
        ) and math.isfinite(offer.score)
        offers_by_customer[offer.customer_id].append(offer)
    baseline_hits = 0
    for customer_id, customer_offers in offers_by_customer.items():
        candidates = [
            product_type
            for product_type in types_by_popularity
            if product_type not in holdings[customer_id]
        ]
        assert [offer.position for offer in customer_offers] == [1, 2, 3][
            : len(candidates)
        ]
        assert len(
            {offer.product_type for offer in customer_offers} & set(candidates)
        ) == len(customer_offers)
        assert [offer.score for offer in customer_offers] == sorted(
            (offer.score for offer in customer_offers), reverse=True
        )
        baseline_hits += sum(
            (customer_id, product_type) in future_enrollments
            for product_type in candidates[:3]
        )
    return sum(offer.taken for offer in offers), baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    model_hits, baseline_hits = check_offers(
        jobs.next_product_recommendation(spark, data_dir).collect(), data_dir
    )
    assert model_hits > baseline_hits


def test_recommends_rare_product_to_holders_of_co_occurring_product(spark):
    basket_expr = "if(id = 0, array('mooring'), if(id < 9, array('mooring', 'yacht'), array('savings')))"
    baskets_df = spark.range(20_000).selectExpr(
        "id AS customer_id", f"{basket_expr} AS basket"
    )
    model = fit_recommender(baskets_df)
    assert {row[:2] for row in model.weights.collect()} == {
        ("mooring", "yacht"),
        ("yacht", "mooring"),
    }
    offers_df = recommend(baskets_df, model).filter(
        "product_type = 'yacht' AND customer_id IN (0, 9)"
    )
    scores = dict(offers_df.select("customer_id", "score").collect())
    assert scores[0] > scores[9] + 5


@pytest.mark.parametrize(
    ("history_start", "windows"),
    [(date(2024, 1, 1), 4), (date(2022, 1, 1), 12), (date(2025, 6, 1), 1)],
)
def test_feature_snapshots_cover_every_complete_window(spark, history_start, windows):
    events_df = make_df(
        spark, "customer_id bigint, day date, amount double", [(1, "2020-01-01", -5.0)]
    )
    snapshots = (
        build_feature_snapshots(events_df, Settings().window, history_start)
        .select("windows_back")
        .collect()
    )
    assert sorted(windows_back for (windows_back,) in snapshots) == list(
        range(windows + 1)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommendations_are_valid_with_few_candidate_products(spark, awkward_dir):
    check_offers(
        jobs.next_product_recommendation(spark, awkward_dir).collect(), awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (jobs.churn_prediction, "2025-06-24"),
        (jobs.future_spend_prediction, "2025-06-24"),
        (jobs.next_product_recommendation, "2024-12-31"),
    ],
)
def test_future_and_undated_rows_do_not_leak_into_predictions(
    spark, tmp_path, job, cutoff
):
    feeds = generate_edge_case_feeds(seed=3)
    date_indexes = {TRANSACTIONS: 5, INTERACTIONS: 3, ENROLLMENTS: 3}
    historical_feeds = {
        name: [
            row
            for row in feeds[name]
            if row[date_index] and row[date_index][:10] <= cutoff
        ]
        for name, date_index in date_indexes.items()
    }
    with_future, without_future = (
        {
            row[:-2]: row[-2]
            for row in job(spark, write_feeds(tmp_path / label, **tables)).collect()
        }
        for label, tables in (("all", feeds), ("past", historical_feeds))
    )
    assert without_future and all(map(math.isfinite, without_future.values()))
    assert with_future == pytest.approx(without_future)


@pytest.mark.parametrize(
    "job",
    [
        jobs.churn_prediction,
        jobs.future_spend_prediction,
        jobs.customer_segmentation,
        jobs.next_product_recommendation,
        jobs.transaction_anomaly_scores,
    ],
)
def test_models_handle_empty_and_minimal_training_data(spark, tmp_path, job):
    assert job(spark, write_feeds(tmp_path / "empty")).isEmpty()
    one_debit = {
        TRANSACTIONS: [(1, 1, 1, -5.0, 0.0, "2025-06-01 12:00:00", "settled", LOAD_TS)]
    }
    for label, feeds in (("one_debit", one_debit), ("small_bank", FEEDS)):
        float_values = [
            value
            for row in job(spark, write_feeds(tmp_path / label, **feeds)).collect()
            for value in row
            if isinstance(value, float)
        ]
        assert all(map(math.isfinite, float_values))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_every_edge_case_transaction_has_an_anomaly_score(spark, awkward_dir):
    scores = jobs.transaction_anomaly_scores(spark, awkward_dir).collect()
    assert Counter(row.transaction_id for row in scores) == Counter(
        row[0] for row in generate_edge_case_feeds(seed=1)[TRANSACTIONS]
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores)


def test_injected_anomalies_score_highest_against_customer_baselines(spark, tmp_path):
    # Synthetic baselines: even customer IDs make small daytime payments, odd IDs make large nighttime ones.
    rng = random.Random(1)

    def make_payment(transaction_id, customer_id, day_offset, amount=None, hour=None):
        amount = amount or (5000 if customer_id % 2 else 20)
        hour = hour or (1 if customer_id % 2 else 13)
        transaction_ts = datetime(2025, 1, 1, hour, rng.randrange(60)) + timedelta(
            days=day_offset
        )
        return (
            transaction_id,
            customer_id,
            customer_id,
            -round(amount * rng.uniform(0.8, 1.2), 2),
            0.0,
            str(transaction_ts),
            "settled",
            LOAD_TS,
        )

    normal_payments = [
        make_payment(0, customer_id, day_offset)
        for customer_id in range(20)
        for day_offset in range(100)
    ]
    anomalies = [
        make_payment(1, 0, 101, amount=5000),
        make_payment(2, 2, 101, hour=1),
        *(make_payment(3, 4, 101) for _ in range(12)),
    ]
    scores = jobs.transaction_anomaly_scores(
        spark, write_feeds(tmp_path, transaction_history=normal_payments + anomalies)
    ).collect()
    top_scores = sorted(scores, key=lambda row: -row.anomaly_score)[: len(anomalies)]
    assert {(row.transaction_id, row.main_reason) for row in top_scores} == {
        (1, "amount"),
        (2, "hour"),
        (3, "pace"),
    }

"""Check approximate aggregates against exact results and evaluate models on holdout data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.comparison import query
from tests.extracts import Extract
from tiffin.analytics.customers import approx_distinct_customers
from tiffin.analytics.operations import (
    approx_delivery_quantiles,
    courier_rating_adjusted,
)
from tiffin.definitions import with_common_ctes
from tiffin.models.abuse import bonus_abuse_detection
from tiffin.models.cancellation import cancellation_risk_model
from tiffin.models.delivery_time import delivery_time_model
from tiffin.models.demand import restaurant_demand_forecast
from tiffin.models.recommendations import (
    rank_restaurants,
    recommend,
    restaurant_recommendations,
    build_interactions,
)
from tiffin.models.segments import RFM_COLUMNS, customer_segments, segment_customers
from tiffin.session import run_concurrently
from tiffin.sources import feeds

TRIPS_SQL = """(
    SELECT *, epoch_us(delivery_ts - order_ts) / 1e6 AS took FROM staged_deliveries WHERE delivery_ts >= order_ts
)"""


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return f"{data_dir}/sf0.1"


def fetch_expected_rows(source_dir: str, sql: str) -> list[tuple]:
    return query(source_dir, with_common_ctes(sql)).fetchall()


def read_quality_report(spark, model_dir):
    return spark.read.parquet(f"{model_dir}/quality/*").first()


def test_approx_distinct_customers_within_five_percent(spark, large):
    exact = fetch_expected_rows(
        large,
        """SELECT restaurant_key, date_trunc('month', date)::DATE AS first_day, count(*), count(DISTINCT user_key)
           FROM closed_orders WHERE restaurant_key IS NOT NULL AND user_key IS NOT NULL GROUP BY CUBE (1, 2)""",
    )
    estimates = {
        row[1:3]: row for row in approx_distinct_customers(spark, large).collect()
    }
    assert len(estimates) == len(exact)
    for restaurant, month, order_count, customer_count in exact:
        assert estimates[restaurant, month].orders_count == order_count
        assert abs(estimates[restaurant, month].customers - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_approx_delivery_quantiles_within_half_percent_rank_error(spark, large):
    exact = fetch_expected_rows(
        large,
        f"SELECT date_trunc('month', order_ts)::DATE, hour(order_ts), list(took) FROM {TRIPS_SQL} GROUP BY 1, 2",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_delivery_quantiles(spark, large).collect()
    }
    assert len(estimates) == len(exact)
    for month, hour, durations in exact:
        count, *quantiles = estimates[month, hour]
        assert count == len(durations)
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = max(math.floor((prob - 0.005) * count), 1)
            high = min(math.ceil((prob + 0.005) * count) + 1, count)
            assert sorted(durations)[low - 1] <= estimate <= sorted(durations)[high - 1]


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    ratings_sql = "SELECT courier_key, restaurant_key, rate FROM loaded_deliveries JOIN loaded_orders USING (order_key)"
    rows = fetch_expected_rows(source_dir, ratings_sql)
    ratings = pd.DataFrame(rows, columns=["courier", "restaurant", "rate"])
    design = pd.get_dummies(ratings[["courier", "restaurant"]], dtype=float)
    mean = ratings.rate.mean()
    solution = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (ratings.rate - mean),
    )
    effects = dict(zip(design.columns, solution))
    raw_stats = ratings.groupby("courier").rate.agg(["size", "mean"])

    result = courier_rating_adjusted(spark, source_dir).collect()
    assert len(result) == len(raw_stats)
    for courier, *metrics in result:
        assert metrics == pytest.approx(
            [*raw_stats.loc[courier], mean + effects[f"courier_{courier}"]], abs=1e-6
        )


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, large, tmp_path
):
    scores = cancellation_risk_model(spark, large, str(tmp_path)).toPandas()
    holdout_sql = """SELECT _id, final_status = 'CANCELLED' FROM latest_orders
                  WHERE final_status IN ('CLOSED', 'CANCELLED')
                  AND list_min([entry.dttm FOR entry IN statuses IF entry.status = 'OPEN']) >= DATE '2024-04-01'"""
    assert sorted(zip(scores.order_key, scores.cancelled)) == sorted(
        fetch_expected_rows(large, holdout_sql)
    )
    positives = scores.cancelled.sum()
    auc = (
        scores.cancel_probability.rank()[scores.cancelled].mean() - (positives + 1) / 2
    ) / (len(scores) - positives)
    assert auc >= 0.65
    assert scores.cancel_probability.between(0, 1).all()
    assert scores.cancel_probability.mean() == pytest.approx(
        scores.cancelled.mean(), abs=0.03
    )
    assert read_quality_report(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_delivery_time_model_beats_median_baseline(spark, large, tmp_path):
    predictions = delivery_time_model(spark, large, str(tmp_path)).toPandas()
    is_training = "order_ts < DATE '2024-04-01'"
    [(median, holdout_count)] = fetch_expected_rows(
        large,
        f"SELECT median(took / 60) FILTER ({is_training}), count(*) FILTER (NOT {is_training}) FROM {TRIPS_SQL}",
    )
    mae = (
        (predictions.actual_minutes - predictions.predicted_minutes)
        .abs()
        .mean(skipna=False)
    )
    assert len(predictions) == holdout_count
    assert mae <= 0.85 * (predictions.actual_minutes - median).abs().mean()
    assert read_quality_report(spark, tmp_path).mean_absolute_error == pytest.approx(
        mae
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_seasonal_naive_baseline(
    spark, data_dir, scale, tmp_path
):
    source_dir = f"{data_dir}/{scale}"
    start = date(2024, 4, 1)
    days = fetch_expected_rows(
        source_dir,
        "SELECT restaurant_key, date::DATE, count(*) FROM closed_orders GROUP BY 1, 2",
    )
    counts = defaultdict(
        int, {(restaurant, day): order_count for restaurant, day, order_count in days}
    )
    rows = restaurant_demand_forecast(spark, source_dir, str(tmp_path)).collect()
    assert len(rows) == 14 * len(
        {
            restaurant
            for restaurant, day, _ in days
            if restaurant is not None and day < start
        }
    )
    assert all(row.actual_orders == counts[row[:2]] for row in rows)

    naive_sse = sum(
        (actual - counts[key, start - timedelta(7 - day.weekday())]) ** 2
        for key, day, actual, _ in rows
    )
    assert (
        sum((row.actual_orders - row.forecast_orders) ** 2 for row in rows)
        <= 0.85 * naive_sse
    )
    assert sum(row.forecast_orders for row in rows) == pytest.approx(
        sum(row.actual_orders for row in rows), rel=0.25
    )
    assert read_quality_report(spark, tmp_path).baseline_error == naive_sse


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    customers = customer_segments(spark, f"{data_dir}/{scale}").toPandas()
    log_features = np.log1p(customers[list(RFM_COLUMNS)].to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(customers.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[customers.segment == segment].mean(0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == customers.segment
    ).mean() >= 0.95
    assert ((points - centroids[customers.segment]) ** 2).sum() <= 0.38 * (
        points**2
    ).sum()


@pytest.mark.parametrize("count", [0, 3])
def test_segmentation_model_is_saved_for_empty_or_constant_input(
    spark, tmp_path, count
):
    customers = spark.range(count).selectExpr(
        "id AS user_key", *(f"5 AS {name}" for name in RFM_COLUMNS)
    )
    assert [
        row.segment
        for row in segment_customers(customers, str(tmp_path), restarts=1).collect()
    ] == [0] * count
    assert list(tmp_path.glob("model-*/stages/*KMeans*"))


def test_recommends_unvisited_restaurants_when_most_are_already_visited(spark):
    orders = [("guest", f"r{n:02}") for n in range(20)] + [
        (f"u{n}", f"r{n:02}") for n in range(30)
    ]
    visits = build_interactions(
        spark.createDataFrame(orders, "user_key string, restaurant_key string")
    )
    recs = (
        recommend(visits, rank_restaurants(visits), ranks_at_once=4)
        .where("user_key = 'guest'")
        .orderBy("place")
    )
    assert [row.restaurant_key for row in recs.collect()] == [
        "r20",
        "r21",
        "r22",
        "r23",
        "r24",
    ]


def test_recommendations_exclude_visited_restaurants_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    source_dir = f"{data_dir}/sf0.01"
    orders = fetch_expected_rows(
        source_dir,
        "SELECT user_key, restaurant_key, date < DATE '2024-04-01' FROM closed_orders",
    )
    orders = pd.DataFrame(orders, columns=["user", "restaurant", "training"]).dropna()
    visited = orders[orders.training].groupby("user").restaurant.agg(set)
    holdout = orders[~orders.training].groupby("user").restaurant.agg(set)
    popular = (
        orders[orders.training]
        .groupby("restaurant")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    result = (
        restaurant_recommendations(spark, source_dir, str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    assert set(result.user_key) == set(visited.index)
    hits = baseline_hits = 0
    for user, recs in result.groupby("user_key"):
        candidates = [
            restaurant for restaurant in popular if restaurant not in visited[user]
        ]
        assert list(recs.place) == list(range(1, min(5, len(candidates)) + 1))
        assert recs.restaurant_key.is_unique and set(recs.restaurant_key) <= set(
            candidates
        )
        assert recs.score.is_monotonic_decreasing
        hits += bool(set(recs.restaurant_key) & holdout.get(user, set()))
        baseline_hits += bool(set(candidates[:5]) & holdout.get(user, set()))
    assert hits >= 1.3 * baseline_hits
    metrics = read_quality_report(spark, tmp_path)
    assert metrics.hit_rate / metrics.baseline_hit_rate == pytest.approx(
        hits / baseline_hits
    )


def test_injected_abusive_account_ranks_first_for_review(spark, data_dir, tmp_path):
    # Synthetic fraud ring: several accounts share a device; points are earned on refunded orders, then overspent.
    extract = Extract(f"{data_dir}/sf0.01")
    for i in range(6):
        extract.user(f"ring{i}", "Ring", f"ring{i}", device="one-phone")
        extract.add(feeds.BONUS_USERS, id=90_000 + i, order_user_id="ring0")
        extract.order(f"refund{i}", "ring0", "r1", "CANCELLED", "2024-04-02")
        extract.payment(
            f"refund{i}", "2024-04-02", ("p1", 1, 5_000, 4_000, 500), account=90_000
        )
    ranked = (
        bonus_abuse_detection(spark, extract.write(tmp_path))
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked[0].account_id == 90_000
    assert {"refunded_points", "device_sharers", "deepest_overdraft"} <= set(
        ranked[0].reasons.split(",")
    )
    assert (ranked[-1].abuse_score, ranked[-1].reasons) == (0, "")


def test_models_handle_empty_training_set(spark, tmp_path):
    extract = Extract()
    extract.order(
        "o1",
        None,
        None,
        "CLOSED",
        "2024-04-02 01:00:00",
        earlier=[("OPEN", "2024-04-02")],
        cost=None,
    )
    extract.order("o2", "u1", "r1", "CLOSED", "2024-04-02 01:00:00")
    extract.delivery(
        "d1", "o1", None, "2024-04-02 01:00:00", delivery_ts="2024-04-02 01:00:00"
    )
    source_dir = extract.write(tmp_path)
    expected_counts = {
        cancellation_risk_model: 1,
        delivery_time_model: 1,
        customer_segments: 1,
        restaurant_demand_forecast: 0,
        restaurant_recommendations: 0,
        bonus_abuse_detection: 0,
    }

    def check_job(job, expected_count: int) -> None:
        rows = job(spark, source_dir).collect()
        assert len(rows) == expected_count and all(
            math.isfinite(row[-1]) for row in rows
        )

    run_concurrently(
        spark, *(partial(check_job, *case) for case in expected_counts.items())
    )

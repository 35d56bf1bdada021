"""Forecast daily closed orders per restaurant for the coming weeks.

Most restaurants have too few orders to estimate their own weekly seasonality, so a forecast is the
restaurant's smoothed daily level multiplied by a weekday factor pooled across all restaurants.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.models import DEFAULT_SPLIT, report_quality
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import records
from tiffin.workspace import cut_lineage, make_scratch_path


def daily_orders(order_versions: DataFrame) -> DataFrame:
    """Count closed `orders` per restaurant and `day`. Days without orders are omitted."""
    orders = records.closed_orders(order_versions, "restaurant_key")
    return orders.groupBy(
        "restaurant_key", F.col("date").cast("date").alias("day")
    ).agg(F.count("*").alias("orders"))


def forecast_demand(
    daily: DataFrame, start: date, horizon_days: int = 14, half_life_weeks: float = 4.0
) -> DataFrame:
    """Return daily `forecast_orders` for `horizon_days` from `start`, for each restaurant with earlier orders."""
    # Decay weights by whole weeks so that smoothing is not biased towards any weekday.
    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    history = daily.filter(F.col("day") < start).withColumn(
        "weighted", F.col("orders") * F.pow(decay, weeks_ago)
    )

    by_weekday = dict(
        history.groupBy(F.weekday("day")).agg(F.sum("weighted")).collect()
    )
    weekday_factors = [
        7 * by_weekday.get(weekday, 0.0) / (sum(by_weekday.values()) or 1.0)
        for weekday in range(7)
    ]

    # Total weight of all days since the restaurant's first week, including days without orders.
    total_weight = 7 * (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    levels = history.groupBy("restaurant_key").agg(
        (F.sum("weighted") / total_weight).alias("level")
    )
    future = levels.withColumn(
        "forecast_date",
        F.explode(F.lit([start + timedelta(day) for day in range(horizon_days)])),
    )
    forecast = F.col("level") * F.get(
        F.lit(weekday_factors), F.weekday("forecast_date")
    )
    return future.select(
        "restaurant_key", "forecast_date", forecast.alias("forecast_orders")
    )


def restaurant_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Return two weeks of forecasts and actuals from `split`. The seasonal naive baseline repeats the prior week."""
    output_dir = location or make_scratch_path(spark, "demand")
    start = split.date()
    daily = cut_lineage(
        daily_orders(Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS))
    )
    join_keys = ["restaurant_key", "forecast_date"]
    with_actuals = (
        forecast_demand(daily, start)
        .join(daily.toDF(*join_keys, "actual_orders"), join_keys, "left")
        .fillna(0)
    )
    forecasts = write_table(
        with_actuals.select(*join_keys, "actual_orders", "forecast_orders"),
        f"{output_dir}/forecasts",
    )

    last_week = daily.filter(
        F.col("day").between(start - timedelta(7), start - timedelta(1))
    )
    with_baseline = forecasts.withColumn("weekday", F.weekday("forecast_date")).join(
        last_week.withColumn("weekday", F.weekday("day")),
        ["restaurant_key", "weekday"],
        "left",
    )
    metrics = with_baseline.selectExpr(
        "sum(pow(actual_orders - forecast_orders, 2)) AS squared_error",
        "sum(pow(actual_orders - zeroifnull(orders), 2)) AS baseline_error",
        "sum(forecast_orders) AS forecast_total",
        "sum(actual_orders) AS actual_total",
    )
    report_quality(metrics, output_dir)
    return forecasts

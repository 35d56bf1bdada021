"""Predict delivery duration from the features available at courier handover."""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.models import DEFAULT_SPLIT, report_quality
from tiffin.models.linear import FactorModel
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import records
from tiffin.workspace import cut_lineage, make_scratch_path

MODEL = FactorModel(
    factors=("courier_id", "street", "half_hour"),
    numbers=(),
    shrinkage=3,
    prior_labels=(math.log1p(20), math.log1p(40)),
)


def build_trip_features(delivery_feed: DataFrame) -> DataFrame:
    """Return each completed delivery with its duration and the features available at handover."""
    return records.trips(delivery_feed, "courier_id", "address").select(
        "delivery_id",
        "order_ts",
        (F.col("seconds") / 60).alias("actual_minutes"),
        "courier_id",
        F.trim(F.lower(F.regexp_replace("address", r"[0-9,\s]+", " "))).alias("street"),
        F.expr(
            "CAST(2 * hour(order_ts) + minute(order_ts) div 30 AS string) AS half_hour"
        ),
    )


def predict_delivery_times(
    delivery_feed: DataFrame, split: datetime, output_dir: str
) -> DataFrame:
    """Fit on deliveries ordered before `split`, and predict on the holdout set.

    Courier, street and traffic have multiplicative effects on trip time, so the model is linear in log
    duration. The log transform also keeps multi-hour outliers from dominating the fit.
    """
    trips = cut_lineage(build_trip_features(delivery_feed))
    in_training = F.col("order_ts") < literal(split)
    train_df = trips.filter(in_training).withColumn("label", F.log1p("actual_minutes"))
    model_path = MODEL.fit(train_df, LinearRegression(), output_dir)

    minutes = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_minutes")
    scored = MODEL.score(trips.filter(~in_training), model_path).select(
        "delivery_id", "actual_minutes", minutes
    )
    predictions = write_table(scored, f"{output_dir}/predictions")
    median_minutes = train_df.agg(F.percentile_approx("actual_minutes", 0.5)).first()[0]
    metrics = predictions.agg(
        F.count("*").alias("predicted_deliveries"),
        F.avg(F.abs(F.col("actual_minutes") - F.col("predicted_minutes"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("actual_minutes") - F.lit(median_minutes))).alias(
            "baseline_error"
        ),
    )
    report_quality(metrics, output_dir)
    return predictions


def delivery_time_model(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Return the predicted and actual duration of each delivery ordered at or after `split`."""
    feed = Sources.parquet(spark, source_dir).read(feeds.DELIVERY_FEED)
    return predict_delivery_times(
        feed, split, location or make_scratch_path(spark, "delivery-time")
    )

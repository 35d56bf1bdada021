"""Predict an order's cancellation risk from the features available when it is opened."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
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
    factors=("restaurant_key", "user_key", "opening_hour"),
    numbers=("log_cost", "log_items"),
    shrinkage=25,
    prior_labels=(0.0, 1.0),
)


def finished_orders(order_versions: DataFrame) -> DataFrame:
    """Return closed and cancelled orders with their opening time, features and outcome."""
    is_finished = F.col("final_status").isin(records.CLOSED, records.CANCELLED)
    finished = records.get_latest_versions(order_versions).filter(is_finished)
    with_open_time = finished.withColumn(
        "opened", records.get_earliest_status_time(records.OPEN)
    ).dropna(subset="opened")
    # Impute a missing cost from the line items, and treat a negative cost as a sign error.
    line_totals = F.transform(
        "order_items", lambda item: item["price"].cast("double") * item["quantity"]
    )
    items_total = F.aggregate(
        F.array_compact(line_totals), F.lit(0.0), lambda acc, x: acc + x
    )
    return with_open_time.select(
        F.col("_id").alias("order_key"),
        "opened",
        (F.col("final_status") == records.CANCELLED).alias("cancelled"),
        F.col("restaurant.id").alias("restaurant_key"),
        F.col("user.id").alias("user_key"),
        F.hour("opened").cast("string").alias("opening_hour"),
        F.log1p(
            F.abs(F.coalesce(F.col("cost").cast("double"), items_total, F.lit(0.0)))
        ).alias("log_cost"),
        F.log1p(F.coalesce(F.array_size("order_items"), F.lit(1))).alias("log_items"),
    )


def score_cancellations(
    order_versions: DataFrame, split: datetime, output_dir: str
) -> DataFrame:
    """Fit a logistic regression on orders opened before `split`, and score the holdout set."""
    orders = cut_lineage(
        finished_orders(order_versions).withColumn(
            "label", F.col("cancelled").cast("double")
        )
    )
    in_training = F.col("opened") < literal(split)
    model_path = MODEL.fit(orders.filter(in_training), LogisticRegression(), output_dir)

    probability = vector_to_array("probability")[1].alias("cancel_probability")
    scored = MODEL.score(orders.filter(~in_training), model_path).select(
        "order_key", "cancelled", probability
    )
    scores = write_table(scored, f"{output_dir}/scores")
    labelled = scores.withColumn("label", F.col("cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(
        labelled
    )
    metrics = labelled.agg(
        F.count("*").alias("scored_orders"),
        F.lit(auc).alias("area_under_roc"),
        F.avg("label").alias("cancelled_share"),
        F.avg("cancel_probability").alias("mean_probability"),
    )
    report_quality(metrics, output_dir)
    return scores


def cancellation_risk_model(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order opened at or after `split`."""
    orders = Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS)
    return score_cancellations(
        orders, split, location or make_scratch_path(spark, "cancellation")
    )

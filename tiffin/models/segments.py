"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import total
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import records
from tiffin.workspace import cut_lineage, make_scratch_path, make_unique_path

RFM_COLUMNS = ("recency_days", "orders_count", "spent")


def compute_rfm(order_versions: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since last order, order count and spend from closed orders before `today`."""
    orders = records.closed_orders(order_versions, "user_key").withColumn(
        "day", F.col("date").cast("date")
    )
    return (
        orders.filter((F.col("cost") >= 0) & (F.col("day") < today))
        .groupBy("user_key")
        .agg(
            F.datediff(F.lit(today), F.max("day")).alias("recency_days"),
            F.count("*").alias("orders_count"),
            total(F.sum("cost")).alias("spent"),
        )
    )


def segment_customers(
    customers: DataFrame, output_dir: str, num_segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Assign each customer a `segment` using k-means on log-transformed, standardized RFM features.

    K-means can converge to a poor local optimum, so the best of `restarts` runs is saved along with the scaler.
    """
    log_features = {f"log_{name}": F.log1p(name) for name in RFM_COLUMNS}
    features_df = cut_lineage(customers.withColumns(log_features))
    # If there are no customers, the saved model has a single centroid at the origin.
    origin = features_df.sparkSession.range(1).withColumns(
        dict.fromkeys(log_features, F.lit(0.0))
    )
    train_df = origin if features_df.isEmpty() else features_df

    assembler = VectorAssembler(inputCols=list(log_features), outputCol="measures")
    scaler = StandardScaler(withMean=True, inputCol="measures", outputCol="features")
    preprocessor = Pipeline(stages=[assembler, scaler]).fit(train_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        # Spark's block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=5e-3,
            solver="row",
            predictionCol="segment",
        )
        return kmeans.fit(preprocessor.transform(train_df))

    models = run_concurrently(
        features_df.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(restarts)),
    )
    model_path = make_unique_path(output_dir, "model")
    PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    ).save(model_path)
    assignments = (
        PipelineModel.load(model_path)
        .transform(features_df)
        .select(*customers.columns, "segment")
    )
    return write_table(assignments, f"{output_dir}/assignments")


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    today: date = date(2024, 5, 1),
) -> DataFrame:
    """Compute each customer's RFM features from orders before `today`, and assign one of four segments."""
    customers = compute_rfm(
        Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS), today
    )
    return segment_customers(
        customers, location or make_scratch_path(spark, "segments")
    )

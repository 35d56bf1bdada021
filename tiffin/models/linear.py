"""Linear models with target encoding for categorical features of any cardinality, such as users or streets.

Each level is encoded as the difference between its mean training label and the global mean, shrunk towards 0
for rare levels. The level statistics are stored in a lookup table, so the fitted model has one coefficient
per factor regardless of cardinality. Null and unseen levels fall back to the global mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup, union_by_name
from tiffin.workspace import cut_lineage, make_unique_path


@dataclass(frozen=True)
class FactorModel:
    """A model that predicts `label` from string columns (`factors`) and non-null numeric columns (`numbers`).

    Each level is smoothed with `shrinkage` pseudo-observations at the global mean. `prior_labels` are added as
    training rows with all-zero features, so that a model can be fitted even on an empty training set.
    """

    factors: Sequence[str]
    numbers: Sequence[str]
    shrinkage: float
    prior_labels: Sequence[float]

    def fit(self, train_df: DataFrame, estimator: Estimator, output_dir: str) -> str:
        """Fit the model, save it to a new subdirectory of `output_dir`, and return its path."""
        spark = train_df.sparkSession
        path = make_unique_path(output_dir, "model")
        row_count, global_mean = train_df.agg(
            F.count("*"), F.zeroifnull(F.avg("label"))
        ).first()
        centred = train_df.withColumn("excess", F.col("label") - global_mean)
        by_level = centred.unpivot(
            "excess", list(self.factors), "factor", "level"
        ).groupBy("factor", "level")
        level_stats = by_level.agg(
            F.count("*").alias("level_rows"), F.sum("excess").alias("level_excess")
        )
        level_stats.write.parquet(f"{path}/levels")

        # Use leave-one-out encoding for training rows to avoid target leakage.
        encoded = self._describe(
            centred,
            path,
            f"(level_excess - excess) / (level_rows - 1 + {self.shrinkage})",
        )
        priors = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.prior_labels))).alias("label")
        )
        feature_cols = [*(f"{factor}_effect" for factor in self.factors), *self.numbers]
        examples = cut_lineage(
            union_by_name([encoded.select(*feature_cols, "label"), priors]).fillna(0)
        )

        regularized = estimator.setParams(
            regParam=0.1 / (row_count + 1), standardization=False
        )
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        Pipeline(stages=[assembler, regularized]).fit(examples).save(f"{path}/weights")
        return path

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Score `df` with the model saved at `path`, adding the model's output columns."""
        encoded = self._describe(
            df, path, f"level_excess / (level_rows + {self.shrinkage})"
        )
        return PipelineModel.load(f"{path}/weights").transform(encoded)

    def _describe(self, df: DataFrame, path: str, effect_sql: str) -> DataFrame:
        level_stats = df.sparkSession.read.parquet(f"{path}/levels")
        for factor in self.factors:
            stats = (
                level_stats.filter(F.col("factor") == factor)
                .withColumnRenamed("level", factor)
                .drop("factor")
            )
            df = lookup(df, stats, [factor], "left").withColumn(
                f"{factor}_effect", F.zeroifnull(F.expr(effect_sql))
            )
            df = df.drop("level_rows", "level_excess")
        return df

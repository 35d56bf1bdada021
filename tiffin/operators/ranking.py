"""Top-N rows per group.

Spark plans a `row_number` filter as a window group limit on both sides of the shuffle, so a map task emits at
most N rows per key, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this would cause a straggler task if shuffled to a single partition.
HOT_KEY_ROWS = 10_000
_SAMPLE_ONE_IN = 100


def top_per_group(
    rows: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`."""
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def latest_per_key(
    rows: DataFrame, key: Sequence[str | Column], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the `order` columns."""
    return top_per_group(rows, key, [F.desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def has_hot_keys(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key exceeds `HOT_KEY_ROWS` rows, or keys average more than two rows.

    This is a sample-based estimate, intended for choosing a query plan.
    """
    key_hashes = rows.select(
        F.xxhash64(*key).alias("key"),
        (F.rand(0) * _SAMPLE_ONE_IN < 1).alias("is_drawn"),
    )
    is_sampled_key = F.pmod("key", F.lit(_SAMPLE_ONE_IN)) == 0
    sampled = key_hashes.filter(F.col("is_drawn") | is_sampled_key).groupBy("key")
    key_counts = sampled.agg(
        (F.count_if("is_drawn") * _SAMPLE_ONE_IN).alias("estimated"),
        F.count("*").alias("seen"),
    )
    exceeds_threshold = (F.max("estimated") > HOT_KEY_ROWS) | (
        F.avg(F.when(is_sampled_key, F.col("seen"))) > 2
    )
    return bool(key_counts.agg(exceeds_threshold).first()[0])

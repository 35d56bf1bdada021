"""JDBC source for reading feeds from a relational database."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.feeds import (
    BONUS_OUTBOX,
    BONUS_RANKS,
    BONUS_USERS,
    Feed,
    Reader,
    Sources,
)

# Source table name for each feed in the bonus system.
BONUS_TABLES = MappingProxyType(
    {BONUS_RANKS: "ranks", BONUS_USERS: "users", BONUS_OUTBOX: "outbox"}
)


def database_sources(
    spark: SparkSession,
    options: Mapping[str, str],
    tables: Mapping[Feed, str] = BONUS_TABLES,
) -> Sources:
    """Create sources that read each feed from its table in a single database."""
    readers = {
        feed: relational_reader(spark, feed, {**options, "dbtable": name})
        for feed, name in tables.items()
    }
    return Sources(spark, readers)


def relational_reader(
    spark: SparkSession, feed: Feed, options: Mapping[str, str], connections: int = 8
) -> Reader:
    """Create an incremental reader that loads ids above the cursor with a partitioned JDBC read.

    `options` are Spark JDBC options and must include `url` and `dbtable`. The upper bound is fixed before
    the partitions are read, so a concurrent insert cannot advance the cursor past unread rows.
    """

    def load_jdbc(**overrides: str | int) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"preferTimestampNTZ": "true", **options, **overrides})
            .load()
        )

    def read(after: int, limit: int | None = None) -> DataFrame:
        cursor_col = feed.cursor
        new_ids_query = f"SELECT {cursor_col} FROM {options['dbtable']} WHERE {cursor_col} > {int(after)}"
        if limit is not None:
            new_ids_query += f" ORDER BY {cursor_col} LIMIT {int(limit)}"
        bounds_query = f"(SELECT min({cursor_col}) AS low_id, max({cursor_col}) AS high_id FROM ({new_ids_query}) unread) bounds"
        min_id, max_id = load_jdbc(dbtable=bounds_query).first()
        if max_id is None:
            df = load_jdbc().limit(0)
        else:
            partitioned_df = load_jdbc(
                partitionColumn=cursor_col,
                lowerBound=min_id,
                upperBound=max_id + 1,
                numPartitions=connections,
            )
            df = partitioned_df.filter(F.col(cursor_col).between(min_id, max_id))
        return df.select(
            *(F.col(name).cast(spark_type) for name, spark_type in feed.columns.items())
        )

    return read

"""Pipelines that maintain standalone keyed or SCD2 tables outside the warehouse and plan size-limited batches."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY
from tiffin.functions.times import literal
from tiffin.operators import history
from tiffin.operators.batches import get_batch_end, next_batch, compute_batch_boundaries
from tiffin.operators.joins import union_by_name
from tiffin.operators.merge import insert_if_absent, upsert
from tiffin.operators.quality import valid_rows
from tiffin.operators.running import last_before, total_before, with_running_aggregates
from tiffin.plans import DEFAULT_CUTOVER
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Feed, Sources
from tiffin.tables import Table
from tiffin.warehouse import records
from tiffin.workspace import cut_lineage, make_scratch_path


def upsert_by_key(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Backfill an orders table, upsert all changes since `cutover`, and return each order with its merge action."""
    versions = (
        Sources.parquet(spark, source_dir)
        .read(feeds.ORDER_DOCS)
        .withColumnRenamed("_id", "order_key")
    )
    schema = f"id bigint, order_key string, final_status string, cost {MONEY}, update_ts timestamp_ntz"
    table = Table(spark, make_scratch_path(spark, "orders"), schema, key=["order_key"])
    in_batch = F.col("update_ts") >= literal(cutover)

    upsert(table, versions.filter(~in_batch), order=["update_ts", "read_seq"])
    before_merge = table.read().select(
        "id", F.struct("final_status", "cost").alias("old")
    )
    upsert(table, versions.filter(in_batch), order=["update_ts", "read_seq"])

    action = (
        F.when(F.isnull("old"), "inserted")
        .when(~in_batch, "untouched")
        .when(F.struct("final_status", "cost") == F.col("old"), "restamped")
        .otherwise("changed")
    )
    return (
        table.read()
        .join(before_merge, "id", "left")
        .select(
            "*", F.col("old.final_status").alias("old_status"), action.alias("action")
        )
        .drop("id", "old")
    )


def surrogate_keys(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Assign consecutive surrogate keys to orders, in business key order, in a backfill and an incremental load."""
    sources = Sources.parquet(spark, source_dir)
    table = Table(
        spark,
        make_scratch_path(spark, "order-keys"),
        "order_key string, id bigint, batch_no int",
    )
    for batch_no, snapshot in enumerate((sources.as_of(cutover), sources), start=1):
        keys = snapshot.read(feeds.ORDER_DOCS).selectExpr(
            "_id AS order_key", f"{batch_no} AS batch_no"
        )
        insert_if_absent(table, keys, ["order_key"])
    return table.read()


def closing_log(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Build an append-only log of order closing events from two full snapshots, inserting each event only once."""
    sources = Sources.parquet(spark, source_dir)
    schema = (
        "id bigint, order_key string, status string, ts timestamp_ntz, batch_no int"
    )
    table = Table(spark, make_scratch_path(spark, "closings"), schema)
    key = ["order_key", "status", "ts"]
    for batch_no, snapshot in enumerate((sources.as_of(cutover), sources), start=1):
        events = records.extract_closing_statuses(
            records.get_latest_versions(snapshot.read(feeds.ORDER_DOCS))
        ).dropna()
        insert_if_absent(
            table, events.select(*key, F.lit(batch_no).alias("batch_no")), key
        )
    return table.read()


def scd2_on_change(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the SCD2 name history of each restaurant from all its document versions."""
    versions = records.deduplicate_versions(
        Sources.parquet(spark, source_dir).read(feeds.RESTAURANT_DOCS)
    )
    names = valid_rows(records.build_restaurant_records(versions)).withColumnRenamed(
        "restaurant_key", "restaurant_id"
    )
    table = _create_history_table(
        spark, location, "restaurant_id", "restaurant_name string"
    )
    history.merge_changed_versions(
        table, names, ["restaurant_id"], "active_from", tracked=["restaurant_name"]
    )
    return table.read().drop("id")


def scd2_always(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the SCD2 name and price history of each product, with one row per menu version."""
    versions = records.deduplicate_versions(
        Sources.parquet(spark, source_dir).read(feeds.RESTAURANT_DOCS)
    )
    products = valid_rows(records.build_product_records(versions)).withColumnRenamed(
        "product_key", "product_id"
    )
    attributes = f"product_name string, product_price {MONEY}, restaurant_key string"
    table = _create_history_table(spark, location, "product_id", attributes)
    history.merge_every_version(
        table, products, ["product_id"], "active_from", records.PRODUCT_PRECEDENCE
    )
    return table.read().drop("id")


def topk_next_batch(
    spark: SparkSession,
    source_dir: str,
    cursor: datetime = datetime(2024, 2, 1),
    limits: Sequence[int] = (1, 100, 10_000),
) -> DataFrame:
    """Return the next batch of order versions after `cursor` for each batch size in `limits`."""
    backlog = Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS, after=cursor)
    versions = backlog.selectExpr("read_seq", "_id AS object_id", "update_ts")
    # Every smaller batch is a prefix of the largest, so compute that one once.
    largest_batch = cut_lineage(
        next_batch(versions, "update_ts", max(limits), "read_seq").distinct()
    )

    def build_batch(limit: int) -> DataFrame:
        batch_end = literal(
            get_batch_end(largest_batch, "update_ts", limit, "read_seq")
        ).cast("timestamp_ntz")
        batch = largest_batch.filter(F.col("update_ts") <= batch_end)
        return batch.select(
            F.lit(limit).alias("batch_limit"), "*", batch_end.alias("next_cursor")
        )

    return union_by_name(
        run_concurrently(spark, *(partial(build_batch, limit) for limit in limits))
    )


def drain_document_backlog(
    spark: SparkSession, source_dir: str, max_limit: int = 10_000, min_batches: int = 20
) -> DataFrame:
    """Plan the sequence of size-limited batches needed to process each document collection's backlog.

    A collection's batch size is `max_limit`, reduced if necessary to spread the backlog over `min_batches` runs.
    """
    sources = Sources.parquet(spark, source_dir)

    def plan_batches(feed: Feed) -> DataFrame:
        version_counts = (
            sources.read(feed)
            .groupBy("update_ts")
            .agg(F.count_distinct("read_seq").alias("size"))
        )
        sizes = cut_lineage(version_counts)
        total_rows = sizes.agg(F.sum("size")).first()[0] or 0
        limit = max(1, min(max_limit, -(-total_rows // min_batches)))
        return compute_batch_boundaries(sizes, "update_ts", limit).withColumn(
            "source_table", F.lit(feed.name)
        )

    bounds = cut_lineage(
        union_by_name(
            run_concurrently(
                spark, *(partial(plan_batches, feed) for feed in feeds.ORDER_SYSTEM)
            )
        )
    )
    batches = with_running_aggregates(
        bounds,
        ["source_table"],
        ["drained"],
        earlier=total_before(F.lit(1)),
        previous=last_before(F.struct("update_ts", "drained")),
    )
    return batches.select(
        "source_table",
        (F.col("earlier") + 1).cast("int").alias("batch_no"),
        F.coalesce("previous.update_ts", literal(feeds.START_OF_HISTORY)).alias(
            "cursor_before"
        ),
        F.col("update_ts").alias("cursor_after"),
        (F.col("drained") - F.zeroifnull("previous.drained")).alias("versions"),
    )


def _create_history_table(
    spark: SparkSession, location: str | None, key: str, attributes: str
) -> Table:
    schema = f"id bigint, {key} string, active_from timestamp_ntz, {attributes}, active_to timestamp_ntz"
    return Table(
        spark,
        location or make_scratch_path(spark, "history"),
        schema,
        [key, "active_from"],
    )

"""Pipelines that initialise the warehouse and load its staging layer."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.json_values import TEXT
from tiffin.functions.times import literal
from tiffin.operators.joins import union_by_name
from tiffin.operators.merge import (
    INSERTED,
    REJECTED,
    SKIPPED,
    UNCHANGED,
    UPDATED,
    last_id,
)
from tiffin.operators.payloads import parse_payloads, read_fields
from tiffin.plans import DEFAULT_CUTOVER
from tiffin.sources import feeds
from tiffin.sources.feeds import Feed, Sources
from tiffin.sources.relational import BONUS_TABLES, database_sources
from tiffin.warehouse import detail, jobs, layout, staging
from tiffin.warehouse.store import Cursor, LoadReport, Warehouse


def init_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts per table after a repeated setup, which preserves data, and a reset, which clears it."""
    warehouse = Warehouse(spark)

    def build_row_markers(marker_col: str) -> list[DataFrame]:
        return [
            warehouse.read(spec).select(
                F.lit(index).alias("table_no"), F.lit(True).alias(marker_col)
            )
            for index, spec in enumerate(layout.ALL_TABLES)
        ]

    warehouse.set_up()
    staging.stage_feed(warehouse, Sources.parquet(spark, source_dir), feeds.BONUS_RANKS)
    warehouse.set_up()
    setup_markers = build_row_markers("after_setup")
    jobs.reset(warehouse)
    tables_df = _create_literal_df(
        spark,
        [
            dict(table_no=index, layer=spec.layer, table_name=spec.name)
            for index, spec in enumerate(layout.ALL_TABLES)
        ],
    )
    counts_df = (
        union_by_name([*setup_markers, *build_row_markers("after_reset")])
        .groupBy("table_no")
        .agg(
            F.count("after_setup").alias("rows_after_setup"),
            F.count("after_reset").alias("rows_after_reset"),
        )
    )
    return tables_df.join(counts_df, "table_no", "left").fillna(0).drop("table_no")


def stg_bonus_ranks(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_limit: int = 1,
) -> DataFrame:
    """Stage all loyalty ranks in batches of `batch_limit` rows and return them."""
    warehouse = Warehouse(spark, location)
    staging.drain(
        warehouse, Sources.parquet(spark, source_dir), feeds.BONUS_RANKS, batch_limit
    )
    return warehouse.read(layout.STG_RANKS)


def stg_bonus_users(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stage and return the loyalty accounts."""
    warehouse = Warehouse(spark, location)
    staging.stage_feed(warehouse, Sources.parquet(spark, source_dir), feeds.BONUS_USERS)
    return warehouse.read(layout.STG_ACCOUNTS)


def stg_bonus_events(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Stage and return the event log with its raw payloads."""
    return _backfill_and_catch_up(
        spark, source_dir, location, feeds.BONUS_OUTBOX, cutover
    )


def stg_order_users(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Stage and return user documents, with the login parsed from the stored JSON."""
    staged_df = _backfill_and_catch_up(
        spark, source_dir, location, feeds.USER_DOCS, cutover
    )
    return _parse_staged_fields(staged_df, "login string", "document.login")


def stg_order_restaurants(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Stage and return restaurant documents, with name and menu size parsed from the stored JSON."""
    staged_df = _backfill_and_catch_up(
        spark, source_dir, location, feeds.RESTAURANT_DOCS, cutover
    )
    schema = "name string, menu array<struct<_id string>>"
    return _parse_staged_fields(
        staged_df, schema, "document.name", "array_size(document.menu) AS menu_size"
    )


def stg_order_orders(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Stage and return order documents, with final status, date and status count parsed from the stored JSON."""
    return _parse_staged_fields(
        _backfill_and_catch_up(spark, source_dir, location, feeds.ORDER_DOCS, cutover),
        "final_status string, date string, statuses array<struct<status string>>",
        "document.final_status",
        "document.date AS date_text",
        "array_size(document.statuses) AS status_count",
    )


def stg_couriers(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Stage and return couriers, with the name parsed from the stored JSON."""
    staged_df = _backfill_and_catch_up(
        spark, source_dir, location, feeds.COURIER_FEED, cutover
    )
    parsed_df = read_fields(parse_payloads(staged_df, "object_value"), {"name": TEXT})
    return parsed_df.selectExpr(
        "object_id", "_feed_offset AS feed_offset", "object_value", "name", "updated_at"
    )


def stg_deliveries(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Stage and return deliveries."""
    staged_df = _backfill_and_catch_up(
        spark, source_dir, location, feeds.DELIVERY_FEED, cutover
    )
    return staged_df.selectExpr(
        "object_id",
        "_feed_offset AS feed_offset",
        "object_ts",
        "object_value",
        "updated_at",
    )


def landed_documents(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stage all three document collections and return the union of their rows."""
    warehouse = Warehouse(spark, location)
    reports = staging.stage(
        warehouse, Sources.parquet(spark, source_dir), feeds.ORDER_SYSTEM
    )
    staged_df = union_by_name(
        warehouse.read(report.table).withColumn("source_table", F.lit(feed.name))
        for feed, report in zip(feeds.ORDER_SYSTEM, reports)
    )
    return staged_df.select("source_table", "object_id", "object_value", "update_ts")


def staged_order_delta(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Return the delta of staged orders after the catch-up load, read from the cursor left by the backfill."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    spec = layout.STG_ORDERS
    backfill = staging.stage_feed(warehouse, sources.as_of(cutover), feeds.ORDER_DOCS)
    cursor = Cursor(
        "update_ts", backfill.after, {spec.name: warehouse.table(spec).last_write()}
    )
    staging.stage_feed(warehouse, sources, feeds.ORDER_DOCS)
    return detail.read_since_cursor(warehouse, spec, cursor).select(
        "object_id", "object_value", "update_ts"
    )


def upsert_audit_stamp(
    spark: SparkSession,
    source_dir: str,
    cutover: datetime = DEFAULT_CUTOVER,
    first_load_ts: datetime = datetime(2024, 3, 1, 0, 15),
    second_load_ts: datetime = datetime(2024, 5, 2, 0, 15, 0, 250_000),
) -> DataFrame:
    """Return each delivery's audit timestamp after two loads, flagging rows an incremental read would reprocess."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    table = warehouse.table(layout.STG_DELIVERIES)
    staging.stage_feed(
        warehouse, sources.as_of(cutover), feeds.DELIVERY_FEED, clock=first_load_ts
    )
    in_first_load = F.col("id") <= last_id(table)
    staging.stage_feed(warehouse, sources, feeds.DELIVERY_FEED, clock=second_load_ts)
    in_delta = F.col("updated_at") > literal(first_load_ts)
    return table.read().select(
        "object_id",
        F.col("_feed_offset").alias("feed_offset"),
        "updated_at",
        (in_first_load & in_delta).alias("restamped"),
        in_delta.alias("in_delta"),
    )


def stage_bonus_system(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
    database: Mapping[str, str] | None = None,
    tables: Mapping[Feed, str] = BONUS_TABLES,
) -> DataFrame:
    """Return the run log of the three bonus feeds across a backfill, a catch-up load and a no-op rerun.

    If `database` provides JDBC options, read its `tables` instead of the Parquet extracts.
    """
    sources = (
        database_sources(spark, database, tables)
        if database
        else Sources.parquet(spark, source_dir)
    )

    def get_metrics(report: LoadReport) -> dict:
        return {"rejected_rows": report.counts[REJECTED]}

    run_log = _build_run_log(
        sources, location, cutover, feeds.BONUS_SYSTEM, get_metrics
    )
    return run_log.withColumnRenamed("cursor", "last_loaded_id")


def stage_order_system(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Return the run log of the three document feeds across a backfill, a catch-up load and a no-op rerun."""

    def get_metrics(report: LoadReport) -> dict:
        counts = report.counts
        return {
            "inserted_rows": counts[INSERTED],
            "updated_rows": counts[UPDATED] + counts[UNCHANGED],
        }

    run_log = _build_run_log(
        Sources.parquet(spark, source_dir),
        location,
        cutover,
        feeds.ORDER_SYSTEM,
        get_metrics,
    )
    return run_log.withColumnsRenamed(
        {"read_rows": "read_versions", "cursor": "last_loaded_ts"}
    )


def stage_delivery_system(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Return the run log of the two paginated feeds across a backfill, a catch-up load and a no-op rerun."""

    def get_metrics(report: LoadReport) -> dict:
        return {"dropped_rows": report.counts[REJECTED] + report.counts[SKIPPED]}

    run_log = _build_run_log(
        Sources.parquet(spark, source_dir),
        location,
        cutover,
        feeds.DELIVERY_SYSTEM,
        get_metrics,
    )
    return run_log.withColumnRenamed("cursor", "last_loaded_offset")


def _backfill_and_catch_up(
    spark: SparkSession,
    source_dir: str,
    location: str | None,
    feed: Feed,
    cutover: datetime,
) -> DataFrame:
    warehouse = Warehouse(spark, location)
    sources = Sources.parquet(spark, source_dir)
    for run_sources in (sources.as_of(cutover), sources):
        staging.stage_feed(warehouse, run_sources, feed)
    return warehouse.read(staging.LOADS[feed].spec)


def _parse_staged_fields(
    staged_df: DataFrame, schema: str, *expressions: str
) -> DataFrame:
    parsed_df = staged_df.withColumn("document", F.from_json("object_value", schema))
    return parsed_df.selectExpr("object_id", "object_value", "update_ts", *expressions)


def _build_run_log(
    sources: Sources,
    location: str | None,
    cutover: datetime,
    system_feeds: Sequence[Feed],
    get_metrics: Callable[[LoadReport], dict],
) -> DataFrame:
    """Return one row per run and feed: distinct rows read, `get_metrics` output, rows stored and cursor value."""
    spark = sources.spark
    location = Warehouse(spark, location).location
    entries, read_dfs, stored_dfs = [], [], []
    for run_no, run_sources in enumerate(
        (sources.as_of(cutover), sources, sources), start=1
    ):
        warehouse = Warehouse(spark, location)
        for feed, report in zip(
            system_feeds, staging.stage(warehouse, run_sources, system_feeds)
        ):
            entries.append(
                {
                    "run_no": run_no,
                    "source_table": feed.name,
                    **get_metrics(report),
                    "cursor": report.after,
                }
            )
            key_exprs = (f"{run_no} AS run_no", f"'{feed.name}' AS source_table")
            batch_df = run_sources.read(feed, report.before).filter(
                F.col(feed.cursor) <= literal(report.after)
            )
            read_dfs.append(
                batch_df.selectExpr(*key_exprs, f"{feed.position} AS position")
            )
            stored_dfs.append(warehouse.read(report.table).selectExpr(*key_exprs))

    join_keys = ["run_no", "source_table"]
    run_log = _create_literal_df(spark, entries)
    metric_cols = run_log.drop(*join_keys, "cursor").columns
    for df, name in (
        (union_by_name(read_dfs).distinct(), "read_rows"),
        (union_by_name(stored_dfs), "stored_rows"),
    ):
        run_log = run_log.join(
            df.groupBy(*join_keys).agg(F.count("*").alias(name)), join_keys, "left"
        ).fillna({name: 0})
    return run_log.select(
        F.col("run_no").cast("int"),
        "source_table",
        "read_rows",
        *metric_cols,
        "stored_rows",
        "cursor",
    )


def _create_literal_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a small DataFrame from literal rows, casting integers to bigint."""

    def to_literal_col(name: str, value):
        return (
            literal(value).cast("bigint") if isinstance(value, int) else literal(value)
        ).alias(name)

    structs = (
        F.struct(*(to_literal_col(name, value) for name, value in row.items()))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))

"""Pipelines that load the detail layer and simulate recovery from crashes and late-arriving dimensions."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.json_values import Repairs
from tiffin.operators.history import is_open
from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.merge import last_id
from tiffin.plans import DEFAULT_CUTOVER
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import detail, jobs, layout, mappings, repairs, staging
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.star import StoredStarSchema
from tiffin.warehouse.store import Cursor, Warehouse


def dm_users(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the user dimension."""
    return _load_and_read(spark, source_dir, location, layout.USERS)


def users_after_catch_up(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Backfill the user dimension, then load it incrementally from the saved cursors."""
    return _load_and_read(spark, source_dir, location, layout.USERS, cutover)


def dm_restaurants(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Backfill and incrementally load the restaurant dimension. A rename between loads adds an SCD2 version."""
    return _load_and_read(spark, source_dir, location, layout.RESTAURANTS, cutover)


def dm_timestamps(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the time dimension, with one row for each second in which an order was closed or cancelled."""
    return _load_and_read(spark, source_dir, location, layout.TIMESTAMPS)


def dm_couriers(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the courier dimension."""
    return _load_and_read(spark, source_dir, location, layout.COURIERS)


def dm_products(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Backfill and incrementally load the product dimension. Every menu update adds new SCD2 versions."""
    return _load_and_read(spark, source_dir, location, layout.PRODUCTS, cutover).select(
        "id",
        "product_id",
        "product_name",
        "product_price",
        "restaurant_key",
        "active_from",
        "active_to",
    )


def current_products(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Run `dm_products` and return the current version of each product, which new sales would reference."""
    return (
        dm_products(spark, source_dir, location, cutover)
        .filter(is_open())
        .drop("active_to")
    )


def product_restaurant_links(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Join each product version to the restaurant version that was current when it was loaded."""
    warehouse = _run_loads(spark, source_dir, location, layout.PRODUCTS, cutover)
    joined = lookup(
        warehouse.read(layout.PRODUCTS),
        StoredStarSchema(warehouse).restaurants,
        ["restaurant_id"],
    )
    return joined.select(
        "product_id", "active_from", "restaurant_key", "restaurant_name", "name_since"
    )


def dm_orders(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the order dimension and return it with foreign keys resolved to business keys."""
    orders = _load_and_read(spark, source_dir, location, layout.ORDERS)
    return orders.select(
        "id", "order_key", "order_status", "user_key", "restaurant_key", "order_ts"
    )


def order_lookup_outcomes(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Return each valid order with the dimensions whose surrogate key lookup failed (empty for loaded orders)."""
    warehouse = _run_loads(spark, source_dir, location, layout.ORDERS)
    loaded = warehouse.read(layout.ORDERS).selectExpr("order_key", "'' AS missing")
    pending = detail.get_pending_table(warehouse, layout.ORDERS).read()
    return loaded.unionByName(
        pending.select("order_key", F.array_join("missing", ",").alias("missing"))
    )


def dm_deliveries(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load deliveries and return them with foreign keys resolved to business keys."""
    deliveries = _load_and_read(spark, source_dir, location, layout.DELIVERIES)
    return deliveries.select(
        "id", "origin_id", "order_key", "courier_key", "order_ts", "tip_sum", "rate"
    )


def fct_product_sales(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the sales fact table and return it with foreign keys resolved to business keys."""
    return mappings.read_sale_records(
        _run_loads(spark, source_dir, location, layout.SALES)
    )


def load_detail_layer(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load all eight detail tables and return an audit of their stored, pending and orphaned rows."""
    warehouse = Warehouse(spark, location)
    jobs.load_tables(
        warehouse, Sources.parquet(spark, source_dir), *layout.DETAIL_TABLES
    )
    return jobs.audit_detail_tables(warehouse)


class SimulatedCrash(Exception):
    """Raised to abort a load between writing its rows and saving its cursor."""


class CrashBeforeCursorWarehouse(Warehouse):
    """A warehouse whose loads crash after writing their rows but before saving their cursor."""

    def save_cursor(self, spec: TableSpec, cursor: Cursor) -> None:
        raise SimulatedCrash(spec.name)


def restart_delivery_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash the delivery extract before its cursor is saved, restart it, and return the staged deliveries."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    with suppress(SimulatedCrash):
        staging.stage_feed(
            CrashBeforeCursorWarehouse(spark, warehouse.location),
            sources,
            feeds.DELIVERY_FEED,
        )
    staging.stage_feed(warehouse, sources, feeds.DELIVERY_FEED)
    staged = warehouse.read(layout.STG_DELIVERIES)
    return staged.selectExpr(
        "id", "object_id", "_feed_offset AS feed_offset", "object_ts"
    )


def restart_sales_load(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Crash the second sales batch before its cursor is saved, restart it, and return the sales fact table."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    jobs.load_tables(
        warehouse, sources.as_of(cutover, only=[feeds.BONUS_OUTBOX]), layout.SALES
    )
    in_first_batch = F.col("id") <= last_id(warehouse.table(layout.SALES))

    staging.stage_feed(warehouse, sources, feeds.BONUS_OUTBOX)
    with suppress(SimulatedCrash):
        detail.load_table(
            CrashBeforeCursorWarehouse(spark, warehouse.location), layout.SALES
        )
    restarted = Warehouse(spark, warehouse.location)
    detail.load_table(restarted, layout.SALES)

    batch_no = F.when(in_first_batch, 1).otherwise(2).alias("batch_no")
    sales = mappings.read_sale_records(restarted)
    return sales.select(
        "id", "event_id", "item_pos", "order_key", "product_key", "total_sum", batch_no
    )


def late_dimension_retry(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Simulate late-arriving couriers and report which run loaded each delivery, or which dimension it still lacks."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    jobs.load_tables(
        warehouse, sources.as_of(cutover, only=[feeds.COURIER_FEED]), layout.DELIVERIES
    )
    in_first_run = F.col("id") <= last_id(warehouse.table(layout.DELIVERIES))

    jobs.load_tables(warehouse, sources, layout.COURIERS)
    detail.load_table(warehouse, layout.DELIVERIES)

    loaded = mappings.with_business_keys(
        warehouse, warehouse.read(layout.DELIVERIES), [mappings.COURIER_FK]
    )
    pending = detail.get_pending_table(warehouse, layout.DELIVERIES).read()
    return union_by_name(
        [
            loaded.select(
                "origin_id",
                "courier_key",
                F.when(in_first_run, 1).otherwise(2).alias("loaded_in_run"),
            ),
            pending.selectExpr(
                "delivery_key AS origin_id", "courier_key", "missing[0] AS missing"
            ),
        ]
    )


def replay_repaired_rows(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    rules: Repairs = repairs.STANDARD_REPAIRS,
) -> DataFrame:
    """Replay rejected or pending deliveries and sales with common payload errors repaired; report their new states."""
    warehouse = Warehouse(spark, location)
    specs = repairs.REPAIRABLE_TABLES
    jobs.load_tables(warehouse, Sources.parquet(spark, source_dir), *specs)
    deliveries, sales = run_concurrently(
        spark, *(partial(repairs.replay, warehouse, spec, rules) for spec in specs)
    )

    def build_report(
        spec: TableSpec, transitions: DataFrame, key: str, position: str, amount: str
    ) -> DataFrame:
        return transitions.selectExpr(
            f"'{spec.name}' AS table_name",
            f"string({key}) AS source_key",
            f"{position} AS item_pos",
            "old_state",
            "new_state",
            f"if(new_state = '{repairs.LOADED}', order_key, NULL) AS order_key",
            f"if(new_state = '{repairs.LOADED}', {amount}, NULL) AS amount",
        )

    return build_report(
        layout.DELIVERIES, deliveries, "delivery_key", "0", "tip_sum"
    ).unionByName(
        build_report(layout.SALES, sales, "event_id", "item_pos", "total_sum")
    )


def _run_loads(
    spark: SparkSession,
    source_dir: str,
    location: str | None,
    spec: TableSpec,
    cutover: datetime | None = None,
) -> Warehouse:
    """Load a table and its parent tables. If `cutover` is set, backfill up to it and then load incrementally."""
    warehouse = Warehouse(spark, location)
    sources = Sources.parquet(spark, source_dir)
    if cutover:
        jobs.load_tables(warehouse, sources.as_of(cutover), spec)
    jobs.load_tables(warehouse, sources, spec)
    return warehouse


def _load_and_read(
    spark: SparkSession,
    source_dir: str,
    location: str | None,
    spec: TableSpec,
    cutover: datetime | None = None,
) -> DataFrame:
    warehouse = _run_loads(spark, source_dir, location, spec, cutover)
    return mappings.with_business_keys(
        warehouse, warehouse.read(spec), mappings.LOADS[spec].references
    )

"""Pipelines that produce the settlement report, the courier report and the sales export."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import sum_or_zero
from tiffin.operators.joins import union_by_name
from tiffin.operators.merge import REJECTED
from tiffin.operators.quality import ConstraintViolation
from tiffin.plans import DEFAULT_CUTOVER
from tiffin.session import run_concurrently
from tiffin.sources.feeds import Sources
from tiffin.warehouse import jobs, layout, mappings, marts
from tiffin.warehouse.export import export_sales
from tiffin.warehouse.layout import COURIER_REPORT, SETTLEMENT_REPORT, TableSpec
from tiffin.warehouse.marts import STANDARD_TARIFF, Tariff
from tiffin.warehouse.star import SourceStar, StoredStarSchema
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import make_scratch_path

log = logging.getLogger(__name__)

_CONTROL_TOTAL_COLUMNS = ("orders_count", "orders_total_sum", "restaurant_reward_sum")


def settlement_report(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return daily payouts per restaurant, including both published and quarantined rows."""
    warehouse = Warehouse(spark, location)
    jobs.load_tables(warehouse, Sources.parquet(spark, source_dir), layout.SALES)
    marts.refresh_reports(warehouse, tariff=tariff, specs=[SETTLEMENT_REPORT])
    return _read_published_and_quarantined(warehouse, SETTLEMENT_REPORT)


def courier_payments_report(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return monthly payouts per courier, including both published and quarantined rows."""
    warehouse = Warehouse(spark, location)
    jobs.load_tables(
        warehouse, Sources.parquet(spark, source_dir), *layout.DETAIL_TABLES
    )
    marts.refresh_reports(warehouse, tariff=tariff, specs=[COURIER_REPORT])
    report = _read_published_and_quarantined(warehouse, COURIER_REPORT)
    report_with_keys = mappings.with_business_keys(
        warehouse, report, [mappings.COURIER_FK]
    )
    return report_with_keys.select("courier_key", *report.drop("courier_id").columns)


def warehouse_end_to_end(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load all eight feeds through the staging, detail and report layers, and return all payouts."""
    warehouse = Warehouse(spark, location)
    jobs.run_warehouse(warehouse, Sources.parquet(spark, source_dir))
    return marts.get_payouts(warehouse)


def warehouse_successive_runs(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Return daily settlements per restaurant version after a backfill and a catch-up load.

    Rows where `is_current` is false are excluded from the default report because the restaurant was renamed.
    """
    location = Warehouse(spark, location).location
    sources = Sources.parquet(spark, source_dir)
    for run_sources in (sources.as_of(cutover), sources):
        warehouse = Warehouse(spark, location)
        jobs.load_tables(warehouse, run_sources, layout.SALES)
        marts.refresh_reports(warehouse, specs=[SETTLEMENT_REPORT])
    version_cols = ("restaurant_key", "name_since", "restaurant_name")
    by_day = StoredStarSchema(warehouse).settled_orders.groupBy(
        *version_cols, "is_current", marts.settlement_date()
    )
    settlements = by_day.agg(*marts.build_settlement_measures()).select(
        *version_cols, "settlement_date", *_CONTROL_TOTAL_COLUMNS, "is_current"
    )
    return settlements.withColumnsRenamed(
        {"restaurant_key": "restaurant_id", "name_since": "active_from"}
    )


def refresh_marts(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Return control totals for both reports, refreshed first from the model as of `cutover`, then the full model."""
    warehouse = Warehouse(spark, location)
    sources = Sources.parquet(spark, source_dir)
    cutover_warehouse = Warehouse(spark)
    run_concurrently(
        spark,
        partial(
            jobs.load_tables,
            cutover_warehouse,
            sources.as_of(cutover),
            *layout.DETAIL_TABLES
        ),
        partial(jobs.load_tables, warehouse, sources, *layout.DETAIL_TABLES),
    )
    reward_cols = {
        SETTLEMENT_REPORT: "restaurant_reward_sum",
        COURIER_REPORT: "courier_reward_sum",
    }
    return union_by_name(
        warehouse.read(spec).agg(
            F.lit(refresh_no).alias("refresh_no"),
            F.lit(spec.name.removeprefix("dm_")).alias("report"),
            F.count("*").alias("published_rows"),
            F.lit(counts[REJECTED]).cast("bigint").alias("quarantined_rows"),
            sum_or_zero(reward_cols[spec]).alias("reward_total"),
        )
        for refresh_no, source_warehouse in enumerate(
            (cutover_warehouse, warehouse), start=1
        )
        for spec, counts in marts.refresh_reports(
            warehouse, StoredStarSchema(source_warehouse)
        ).items()
    )


def refreshed_settlements(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Return the settlement report after overwriting its `cutover` version and quarantining invalid rows."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    for run_sources in (sources.as_of(cutover), sources):
        marts.refresh_reports(
            warehouse, SourceStar(run_sources), specs=[SETTLEMENT_REPORT]
        )
    return warehouse.read(SETTLEMENT_REPORT)


def full_refresh_rollback(
    spark: SparkSession, source_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Return the settlement report after a strict refresh, which keeps the previous version if any row is invalid."""
    warehouse = Warehouse(spark)
    sources = Sources.parquet(spark, source_dir)
    cutover_df, full_df = (
        marts.settlements(SourceStar(run_sources))
        for run_sources in (sources.as_of(cutover), sources)
    )
    marts.publish_report(
        warehouse, SETTLEMENT_REPORT, cutover_df, on_violation="quarantine"
    )
    try:
        marts.publish_report(warehouse, SETTLEMENT_REPORT, full_df, on_violation="fail")
    except ConstraintViolation as exc:
        log.warning("The settlement report was not refreshed. %s", exc)
    report = warehouse.table(SETTLEMENT_REPORT)
    generation = F.lit(report.last_write()).alias("generation")
    return report.read().select(
        "restaurant_id", "settlement_date", *_CONTROL_TOTAL_COLUMNS, generation
    )


def export_sales_wide(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Export denormalised sales partitioned by month, and read the export back."""
    return export_sales(
        SourceStar.parquet(spark, source_dir),
        location or make_scratch_path(spark, "sales"),
    )


def _read_published_and_quarantined(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    published_df = warehouse.read(spec).withColumn("published", F.lit(True))
    quarantined_df = (
        warehouse.quarantine(spec)
        .records(spec.schema)
        .withColumn("published", F.lit(False))
    )
    return union_by_name([published_df, quarantined_df]).drop("id", "reasons")

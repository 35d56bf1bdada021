"""Cross-layer jobs: the end-to-end pipeline, integrity audit, maintenance and reset."""

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import union_by_name
from tiffin.operators.quality import (
    OnViolation,
    check_reference,
    flag_violations,
    is_valid,
    require_unique,
)
from tiffin.session import run_concurrently, side_by_side
from tiffin.sources.feeds import ALL_FEEDS, Feed, Sources
from tiffin.tables import Table
from tiffin.warehouse import detail, layout, mappings, marts, staging
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.store import LoadReport, Warehouse


def load_tables(
    warehouse: Warehouse, sources: Sources, *specs: TableSpec
) -> list[LoadReport]:
    """Stage the required feeds and load the given detail tables and their parents in dependency order."""
    required_specs = detail.with_parents(specs)
    required_feeds = dict.fromkeys(mappings.LOADS[spec].feed for spec in required_specs)
    return _stage_and_load(
        warehouse, sources, required_feeds, required_specs, "quarantine"
    )


def run_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    tariff: marts.Tariff = marts.STANDARD_TARIFF,
    history: marts.HistoryMode = "current",
    on_violation: OnViolation = "quarantine",
) -> list[LoadReport]:
    """Incrementally load new source data through all three layers.

    Safe to rerun after an interruption. Nothing is written if there is no new data.
    """
    warehouse.set_up()
    reports = _stage_and_load(
        warehouse, sources, ALL_FEEDS, layout.DETAIL_TABLES, on_violation
    )
    marts.refresh_outdated_reports(warehouse, tariff, history, on_violation)
    compact(warehouse)
    return reports


def _stage_and_load(
    warehouse: Warehouse,
    sources: Sources,
    feeds: Iterable[Feed],
    specs: Iterable[TableSpec],
    on_violation: OnViolation,
) -> list[LoadReport]:
    stage_feed = partial(
        staging.stage_feed, warehouse, sources, on_violation=on_violation
    )
    with side_by_side(warehouse.spark) as submit:
        extracts = {feed: submit(stage_feed, feed) for feed in feeds}
        detail_reports = detail.load_detail(
            warehouse, specs, on_violation, extracts=extracts
        )
    return [extract.result() for extract in extracts.values()] + detail_reports


def audit_detail_tables(warehouse: Warehouse) -> DataFrame:
    """Count each detail table's stored, pending and orphaned rows. Raises if a unique key has duplicates."""
    checks = (
        partial(require_unique, warehouse.read(spec), spec.key)
        for spec in layout.DETAIL_TABLES
    )
    run_concurrently(warehouse.spark, *checks)

    def count_rows(spec: TableSpec) -> DataFrame:
        stored_df = flag_violations(warehouse.read(spec), {})
        for column, parent in spec.parents.items():
            stored_df = check_reference(
                stored_df, column, warehouse.read(parent), "id", column
            )
        pending_df = detail.get_pending_table(warehouse, spec).read()
        flags_df = union_by_name(
            [
                stored_df.select(is_valid().alias("intact")),
                pending_df.select(F.lit(True).alias("waits")),
            ]
        )
        return flags_df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("intact").alias("stored_rows"),
            F.count("waits").alias("waiting_rows"),
            F.count_if(~F.col("intact")).alias("dangling_rows"),
        )

    return union_by_name(map(count_rows, layout.DETAIL_TABLES))


def count_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by table and reason."""
    reasons_df = union_by_name(
        warehouse.quarantine(spec)
        .read()
        .select(F.lit(spec.name).alias("table_name"), "reasons")
        for spec in (
            *layout.STAGING_TABLES,
            *layout.DETAIL_TABLES,
            *layout.REPORT_TABLES,
        )
    )
    exploded_df = reasons_df.select("table_name", F.explode("reasons").alias("reason"))
    return exploded_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("rejected_rows")
    )


def compact(
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = layout.ALL_TABLES,
    force: bool = False,
) -> None:
    """Compact the tables and auxiliary tables that meet the compaction thresholds, or all of them with `force`.

    Loads into these tables must not run concurrently.
    """
    thresholds = {"min_writes": 1, "min_share": 0} if force else {}
    for table in iter_tables_with_auxiliaries(warehouse, specs):
        table.compact(**thresholds)


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the folders that can be expired once all active readers have finished."""
    tables = iter_tables_with_auxiliaries(warehouse, layout.ALL_TABLES)
    return [folder for table in tables for folder in table.superseded_folders()]


def reset(warehouse: Warehouse) -> None:
    """Truncate all tables, including quarantine and pending tables. Old files remain until they are expired."""
    # Clear the cursors first so that, if the reset is interrupted, loads reprocess rows instead of skipping them.
    cursor_specs = layout.CURSORS.values()
    run_concurrently(
        warehouse.spark, *(warehouse.table(spec).clear for spec in cursor_specs)
    )
    tables = iter_tables_with_auxiliaries(warehouse, layout.ALL_TABLES)
    run_concurrently(
        warehouse.spark, *(table.clear for table in tables if not table.is_blank())
    )
    warehouse.set_up()


def iter_tables_with_auxiliaries(
    warehouse: Warehouse, specs: Iterable[TableSpec]
) -> Iterator[Table]:
    """Yield each table, followed by its quarantine table and, for detail tables, its pending table."""
    for spec in specs:
        yield warehouse.table(spec)
        yield warehouse.quarantine(spec).table
        if spec in layout.DETAIL_TABLES:
            yield detail.get_pending_table(warehouse, spec)

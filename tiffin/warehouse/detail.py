"""The detail layer: dimensions and facts with surrogate keys, loaded incrementally from staging.

Every record ends up in one of three states. It is *rejected* if it fails validation, *pending* if a parent
row is missing (it is retried once the parent arrives), and otherwise *loaded*. Loaded rows are never deleted
and their ids never change. All writes are idempotent, and the cursor is saved last.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.joins import lookup, bloom_prefilter, union_by_name
from tiffin.operators.merge import (
    OUTCOME,
    REJECTED,
    UNCHANGED,
    WAITING,
    Batch,
    last_id,
    match,
    settle,
)
from tiffin.operators.quality import VIOLATIONS, OnViolation, is_valid, require_valid
from tiffin.operators.ranking import latest_per_key
from tiffin.session import labelled, run_concurrently, side_by_side
from tiffin.sources.feeds import Feed
from tiffin.tables import Table
from tiffin.warehouse import layout
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.mappings import LOADS, ORDER, TIMESTAMP_FK, DetailLoad, ForeignKey
from tiffin.warehouse.store import Cursor, LoadReport, Warehouse
from tiffin.workspace import Scratch


def get_pending_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the table of pending records for `spec`. Its `missing` column lists the unresolved foreign keys."""
    load = LOADS[spec]
    schema = (
        "".join(f"`{column.name}` {column.type}, " for column in load.record)
        + "missing array<string>"
    )
    return Table(
        warehouse.spark, warehouse.path(spec, "_waiting"), schema, load.identity
    )


def read_since_cursor(
    warehouse: Warehouse, staging_spec: TableSpec, cursor: Cursor
) -> DataFrame:
    """Read rows staged since the cursor was saved, including late arrivals below its value. Skips older folders."""
    return warehouse.table(staging_spec).read(after_write=cursor.write_of(staging_spec))


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    on_violation: OnViolation = "quarantine",
    parent_loads: Sequence[Future] = (),
) -> LoadReport:
    """Incrementally load one table from newly staged rows and pending records whose parents have arrived."""
    load = LOADS[spec]
    with labelled(warehouse.spark, f"load {spec.name}"):
        cursor = warehouse.read_cursor(spec, load.start)
        staging_writes = _get_new_writes(warehouse, [load.staged], cursor)
        if not staging_writes:
            _wait_for(parent_loads)
            if not _get_new_writes(warehouse, spec.parents.values(), cursor):
                return LoadReport(spec, cursor.value, cursor.value, Counter())
        staged_df = read_since_cursor(warehouse, load.staged, cursor)
        counts, next_cursor = apply_rows(
            warehouse, spec, staged_df, cursor, on_violation, parent_loads
        )
        warehouse.save_cursor(
            spec, next_cursor._replace(writes={**next_cursor.writes, **staging_writes})
        )
    return LoadReport(spec, cursor.value, next_cursor.value, counts)


def apply_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    staged_df: DataFrame,
    cursor: Cursor,
    on_violation: OnViolation = "quarantine",
    parent_loads: Sequence[Future] = (),
) -> tuple[Counter, Cursor]:
    """Load the given staged rows and retry pending records whose parents have been written since `cursor`.

    Returns the record counts by outcome and the cursor to save. Rows are parsed immediately, but their
    foreign keys are resolved only after `parent_loads` have succeeded.
    """
    load = LOADS[spec]
    table = warehouse.table(spec)
    pending_table = get_pending_table(warehouse, spec)
    with Scratch(warehouse.spark) as scratch, side_by_side(warehouse.spark) as submit:
        watermark = submit(
            lambda: staged_df.agg(
                F.greatest(F.max(cursor.column), literal(cursor.value))
            ).first()[0]
        )
        # Materialise the records: lookups and key range sampling reread them, which is cheaper than reparsing.
        records_df = scratch.keep(load.extract(staged_df))
        _wait_for(parent_loads)
        if on_violation == "fail":
            require_valid(records_df, spec.name)
        parent_writes = _get_new_writes(warehouse, spec.parents.values(), cursor)
        released_df = None
        if not pending_table.is_blank():
            released_df = scratch.keep(
                _find_released_records(warehouse, load, staged_df, cursor)
            )
            records_df = union_by_name(
                [
                    records_df,
                    released_df.filter("retried")
                    .drop("retried")
                    .withColumn(VIOLATIONS, F.lit("")),
                ]
            )
        dropped_fks = (
            _references_to_drop_on_first_load(load) if table.is_blank() else []
        )
        classified_df = _prune_columns(
            _classify_records(warehouse, load, records_df, dropped_fks), load, table
        )
        batch = settle(classified_df, spec.key, last_id(table), scratch)

        write_tasks = [partial(batch.store_in, table)]
        if batch.counts[REJECTED]:
            rejected_df = batch.having(REJECTED).select(records_df.columns)
            write_tasks.append(
                partial(warehouse.quarantine(spec).add, rejected_df, load.identity)
            )
        write_pending = partial(
            _update_pending,
            pending_table,
            _restore_business_keys(warehouse, batch.having(WAITING), dropped_fks),
            released_df,
        )
        if batch.counts[WAITING] and released_df is None:
            write_tasks.append(write_pending)
        run_concurrently(warehouse.spark, *write_tasks)
        if released_df is not None:
            # Remove retried records from the pending table only after they have been written successfully.
            write_pending()
    return batch.counts, Cursor(
        cursor.column, watermark.result(), {**cursor.writes, **parent_writes}
    )


def reprocess_records(
    warehouse: Warehouse, spec: TableSpec, records: DataFrame, scratch: Scratch
) -> Batch:
    """Reload corrected versions of rejected or pending records without advancing any cursor.

    Each record ends up in exactly one of the target, quarantine and pending tables.
    """
    load = LOADS[spec]
    table = warehouse.table(spec)
    quarantine = warehouse.quarantine(spec)
    records = scratch.keep(records)
    batch = settle(
        _classify_records(warehouse, load, records, sparse=True),
        spec.key,
        last_id(table),
        scratch,
    )
    # Write each record to its new table before removing it from the old one, so an interruption loses no data.
    batch.store_in(table)
    quarantine.add(batch.having(REJECTED).select(records.columns), load.identity)
    _update_pending(
        get_pending_table(warehouse, spec), batch.having(WAITING), released=records
    )
    quarantine.remove(records.filter(is_valid()), load.identity)
    return batch


def _wait_for(futures: Iterable[Future]) -> None:
    for future in futures:
        future.result()


def _get_new_writes(
    warehouse: Warehouse, specs: Iterable[TableSpec], cursor: Cursor
) -> dict[str, int]:
    """Return the latest write id of each non-empty table written since the cursor was saved."""
    non_empty_specs = (spec for spec in specs if not warehouse.table(spec).is_blank())
    latest_writes = {
        spec: warehouse.table(spec).last_write() for spec in non_empty_specs
    }
    return {
        spec.name: write_id
        for spec, write_id in latest_writes.items()
        if write_id > cursor.write_of(spec)
    }


def _find_released_records(
    warehouse: Warehouse, load: DetailLoad, staged_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Return pending records that are superseded by a newly staged row, or else `retried` because a parent arrived.

    Some records stay pending indefinitely, so they are joined only to new parent rows, avoiding a full lookup.
    """
    restaged_df = staged_df.selectExpr(
        f"{load.staged.key[0]} AS {load.identity[0]}", "true AS replaced"
    )
    pending_df = lookup(
        get_pending_table(warehouse, load.spec).read(),
        restaged_df,
        load.identity[:1],
        "left",
    )
    has_new_parent = F.lit(False)
    for fk in load.references:
        new_parents_df = warehouse.table(fk.parent).read(
            after_write=cursor.write_of(fk.parent)
        )
        pending_df = lookup(pending_df, fk.ids(new_parents_df), [fk.key], "left")
        has_new_parent |= F.array_contains("missing", fk.name) & F.isnotnull(
            fk.surrogate
        )
    released_df = pending_df.filter(F.isnotnull("replaced") | has_new_parent)
    return released_df.select(
        *(column.name for column in load.record), F.isnull("replaced").alias("retried")
    )


def _update_pending(
    waiting: Table, records: DataFrame, released: DataFrame | None
) -> None:
    """Upsert `records` into the pending table and delete `released` records not among them, in a single write."""
    changes_df = records.withColumn("missing", F.split("missing", ",")).select(
        waiting.schema.names
    )
    if released is None:
        changes_df = changes_df.hint("rebalance")
    else:
        changes_df = latest_per_key(
            union_by_name([changes_df, released.select(waiting.key)]),
            waiting.key,
            ["missing"],
        )
    waiting.upsert(changes_df, delete_if="missing IS NULL")


def _lookup_order(load: DetailLoad) -> list[ForeignKey]:
    """Return the foreign keys in join order, with timestamps and orders last.

    Those dimensions have about one row per record, so their business keys are the most expensive to restore.
    """
    return sorted(load.references, key=lambda fk: fk in (ORDER, TIMESTAMP_FK))


def _references_to_drop_on_first_load(load: DetailLoad) -> list[ForeignKey]:
    """Return the foreign keys whose business keys can be dropped once resolved.

    Restoring them for pending records is cheaper than carrying them through the remaining joins.
    """
    return _lookup_order(load)[:-1]


def _restore_business_keys(
    warehouse: Warehouse, records: DataFrame, dropped_fks: Sequence[ForeignKey]
) -> DataFrame:
    """Restore the business keys of `dropped_fks` by joining to the parent tables on the surrogate key."""
    restored_df = records
    for fk in dropped_fks:
        keys_df = (
            warehouse.read(fk.parent)
            .select("id", fk.parent_key)
            .toDF(fk.surrogate, "_key")
        )
        restored_df = lookup(
            restored_df,
            bloom_prefilter(keys_df, records, [fk.surrogate]),
            [fk.surrogate],
            "left",
        )
        restored_df = restored_df.withColumn(fk.key, F.coalesce(fk.key, "_key")).drop(
            "_key"
        )
    return restored_df


def _classify_records(
    warehouse: Warehouse,
    load: DetailLoad,
    rows: DataFrame,
    dropped_fks: Sequence[ForeignKey] = (),
    sparse: bool = False,
) -> DataFrame:
    """Resolve foreign keys and assign each record an outcome.

    In valid records, the business keys of `dropped_fks` are set to null once resolved.
    """
    table = warehouse.table(load.spec)
    resolved_df = rows
    for fk in _lookup_order(load):
        parent_table = warehouse.table(fk.parent)
        key_columns = [fk.parent_key]
        # After the first load, batches are small relative to the dimensions, so filter those to the batch's keys.
        batch_keys_df = rows.select(fk.key).toDF(*key_columns)
        parent_df = (
            parent_table.read()
            if table.is_blank()
            else parent_table.find(batch_keys_df, key_columns, sparse)
        )
        resolved_df = lookup(resolved_df, fk.ids(parent_df), [fk.key], "left")
        if fk in dropped_fks:
            needs_business_key = F.isnull(fk.surrogate) | ~is_valid()
            resolved_df = resolved_df.withColumn(
                fk.key, F.when(needs_business_key, F.col(fk.key))
            )

    missing_fks = (F.when(F.isnull(fk.surrogate), fk.name) for fk in load.references)
    target_columns = {
        target: F.col(source) for source, target in load.stored_as.items()
    }
    resolved_df = resolved_df.withColumns(
        {"missing": F.concat_ws(",", *missing_fks), **target_columns}
    )
    classified_df = resolved_df.withColumn(
        OUTCOME, F.when(~is_valid(), REJECTED).when(F.col("missing") != "", WAITING)
    )
    if load.match_versions:
        versions_df = load.match_versions(
            warehouse, classified_df.filter(F.isnull(OUTCOME))
        )
        return union_by_name([versions_df, classified_df.filter(F.isnotnull(OUTCOME))])
    overwrite = "never" if load.spec.append_only else "always"
    keys_df = rows.filter(is_valid()).withColumns(target_columns)
    return match(
        classified_df, table, load.spec.key, overwrite, keys=keys_df, sparse=sparse
    )


def _prune_columns(
    classified_df: DataFrame, load: DetailLoad, table: Table
) -> DataFrame:
    """Null out the columns that each record's outcome does not require.

    Only rejected and pending records retain columns outside the table schema, such as business keys. Unchanged
    records (e.g. after a restart) are only counted, so they retain just the table key and their outcome.
    """
    is_rejected_or_pending = F.col(OUTCOME).isin(REJECTED, WAITING)
    extra_columns = (
        column.name for column in load.record if column.name not in table.schema.names
    )
    keep_when = {
        name: F.col(OUTCOME) != UNCHANGED
        for name in classified_df.columns
        if name not in (*load.spec.key, OUTCOME)
    }
    keep_when |= dict.fromkeys(extra_columns, is_rejected_or_pending)
    return classified_df.withColumns(
        {name: F.when(condition, F.col(name)) for name, condition in keep_when.items()}
    )


def with_parents(specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the given tables and their transitive parents, in dependency order."""
    required_specs = set(specs)
    for spec in reversed(layout.DETAIL_TABLES):
        if spec in required_specs:
            required_specs.update(spec.parents.values())
    return [spec for spec in layout.DETAIL_TABLES if spec in required_specs]


def load_detail(
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = layout.DETAIL_TABLES,
    on_violation: OnViolation = "quarantine",
    extracts: Mapping[Feed, Future] | None = None,
) -> list[LoadReport]:
    """Load detail tables concurrently. Each load waits for its parents, and for its feed if that is in `extracts`.

    A failed load aborts its downstream loads; independent loads finish before the error is raised.
    """

    def run_load(spec: TableSpec, parent_loads: list[Future]) -> LoadReport:
        if extract := (extracts or {}).get(LOADS[spec].feed):
            extract.result()
        return load_table(warehouse, spec, on_violation, parent_loads)

    futures: dict[TableSpec, Future] = {}
    with side_by_side(warehouse.spark) as submit:
        for spec in sorted(specs, key=layout.DETAIL_TABLES.index):
            futures[spec] = submit(
                run_load,
                spec,
                [
                    futures[parent]
                    for parent in with_parents([spec])
                    if parent in futures
                ],
            )
    return [future.result() for future in futures.values()]

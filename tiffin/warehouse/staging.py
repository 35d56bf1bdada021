"""Staging layer: incremental loads of the eight feeds, with one row per source key.

Each load reads the rows after its cursor in a single source read, writes the accepted and rejected rows, and saves
the cursor last. If it is interrupted, the next run rereads the same rows and overwrites them idempotently.
The initial load of a document collection also scans it to sample keys for partitioning.
A relational feed with repeatable reads, such as a file extract, is rescanned instead of being materialised first.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.joins import lookup
from tiffin.operators.merge import (
    INSERTED,
    OUTCOME,
    REJECTED,
    SKIPPED,
    Batch,
    last_id,
    match,
    settle,
    materialise_latest,
    materialise_batch,
)
from tiffin.operators.payloads import draft_canonical, finish_canonical
from tiffin.operators.quality import VIOLATIONS, OnViolation, is_valid, require_valid
from tiffin.operators.ranking import latest_per_key
from tiffin.session import labelled, run_concurrently
from tiffin.sources import feeds
from tiffin.sources.documents import DOCUMENT, with_document
from tiffin.sources.feeds import CursorValue, Feed, Sources
from tiffin.tables import Table
from tiffin.warehouse import layout, records
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.store import Cursor, LoadReport, Warehouse
from tiffin.workspace import Scratch


@dataclass(frozen=True)
class StagingLoad(ABC):
    """Staging strategy for one feed. `batch_limit` is the number of rows or pages read by a limited run."""

    feed: Feed
    spec: TableSpec
    batch_limit: int | None = None

    @abstractmethod
    def classify(
        self, rows: DataFrame, table: Table, scratch: Scratch, repeatable: bool = False
    ) -> Batch:
        """Assign a load outcome to each row and compute the maximum cursor value."""

    def rejects(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `classify` would reject."""
        return rows.limit(0)

    def stored_form(self, changes: DataFrame, clock: datetime) -> DataFrame:
        """Prepare the inserted and updated rows for writing to the table."""
        return changes

    def _keep_latest(
        self,
        versions: DataFrame,
        table: Table,
        key: list[str],
        order: list[str],
        scratch: Scratch,
    ) -> Batch:
        """Keep the latest version per key for an empty table, where any version would be an insert."""
        return materialise_latest(
            match(versions, table, key, "never"),
            key,
            order,
            0,
            scratch,
            self.feed.cursor,
        )

    def _keep_if_newer(
        self,
        latest_df: DataFrame,
        table: Table,
        order: list[str],
        scratch: Scratch,
        keys: DataFrame | None = None,
    ) -> Batch:
        if keys is None:
            latest_df = scratch.keep(latest_df)
        matched_df = match(latest_df, table, table.key, "if_newer", order, keys)
        return settle(matched_df, table.key, last_id(table), scratch, self.feed.cursor)


class _RelationalLoad(StagingLoad):
    """Stages rows under their source IDs, so no lookup against the target table is needed."""

    def classify(
        self, rows: DataFrame, table: Table, scratch: Scratch, repeatable: bool = False
    ) -> Batch:
        outcome = F.when(is_valid(), INSERTED).otherwise(REJECTED)
        return materialise_batch(
            self.spec.check(rows).withColumn(OUTCOME, outcome),
            scratch,
            self.feed.cursor,
            repeatable,
        )

    def rejects(self, rows: DataFrame) -> DataFrame:
        return self.spec.check(rows).filter(~is_valid())

    def stored_form(self, changes: DataFrame, clock: datetime) -> DataFrame:
        # Sources deliver ID ranges, so sorting within partitions is enough for data skipping via Parquet statistics.
        return changes.sortWithinPartitions("id")


class _DocumentLoad(StagingLoad):
    """Stages the latest version of each document in full as a JSON string. Documents are never rejected."""

    def classify(
        self, rows: DataFrame, table: Table, scratch: Scratch, repeatable: bool = False
    ) -> Batch:
        order = ["update_ts", "_read_seq"]
        if table.is_blank():
            return self._keep_latest(
                serialize_documents(rows, self.feed), table, table.key, order, scratch
            )
        # Passing the keys separately lets deduplication and matching against stored documents share one shuffle.
        rows = scratch.keep(rows)
        latest_df = serialize_documents(records.get_latest_versions(rows), self.feed)
        return self._keep_if_newer(
            latest_df, table, order, scratch, rows.selectExpr("_id AS object_id")
        )


@dataclass(frozen=True, kw_only=True)
class _PaginatedLoad(StagingLoad):
    """Stages the latest accepted payload for each key as canonical JSON, with the load timestamp."""

    read_items: Callable[[DataFrame], DataFrame]

    def classify(
        self, rows: DataFrame, table: Table, scratch: Scratch, repeatable: bool = False
    ) -> Batch:
        is_dropped = F.isnotnull(OUTCOME)
        # Preserve decimal points so that staging does not turn a rating of 4.0 into a valid integer.
        items = draft_canonical(
            self.read_items(rows), "payload", "object_value", keep_points=True
        ).withColumns(
            {
                "payload": F.when(is_dropped, F.col("payload")),
                "_feed_offset": F.col("feed_offset"),
            }
        )
        # Give each dropped row its own deduplication key, so it is counted and cannot supersede an accepted row.
        items = items.withColumn(
            "_dropped_at", F.when(is_dropped, F.col("feed_offset"))
        )
        dedup_key = ["object_id", "_dropped_at"]
        order = ["_feed_offset"]
        if table.is_blank():
            # Materialise the items because sampling rescans them, and rereading is cheaper than reparsing.
            return self._keep_latest(
                scratch.keep(items), table, dedup_key, order, scratch
            )
        return self._keep_if_newer(
            latest_per_key(items, dedup_key, order).drop("_dropped_at"),
            table,
            order,
            scratch,
        )

    def rejects(self, rows: DataFrame) -> DataFrame:
        return self.read_items(rows).filter(~is_valid())

    def stored_form(self, changes: DataFrame, clock: datetime) -> DataFrame:
        return finish_canonical(changes, "object_value", keep_points=True).withColumn(
            "updated_at", literal(clock)
        )


def serialize_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each document to JSON, alongside its key and update timestamp."""
    return with_document(documents, feed).selectExpr(
        "_id AS object_id",
        f"{DOCUMENT} AS object_value",
        "update_ts",
        "read_seq AS _read_seq",
    )


def _prepare_courier_items(feed: DataFrame) -> DataFrame:
    items = records.parse_courier_items(feed).withColumn(
        OUTCOME, F.when(~is_valid(), REJECTED)
    )
    return items.withColumnRenamed("_id", "object_id")


def _prepare_delivery_items(feed: DataFrame) -> DataFrame:
    outcome = F.when(~is_valid(), REJECTED).when(~records.in_delivery_window(), SKIPPED)
    items = records.parse_delivery_items(feed).withColumn(OUTCOME, outcome)
    return items.withColumnsRenamed(
        {"delivery_id": "object_id", "order_ts": "object_ts"}
    )


LOADS = {
    load.feed: load
    for load in (
        _RelationalLoad(feeds.BONUS_RANKS, layout.STG_RANKS, batch_limit=1),
        _RelationalLoad(feeds.BONUS_USERS, layout.STG_ACCOUNTS),
        _RelationalLoad(feeds.BONUS_OUTBOX, layout.STG_EVENTS),
        _DocumentLoad(feeds.USER_DOCS, layout.STG_USERS, batch_limit=10_000),
        _DocumentLoad(
            feeds.RESTAURANT_DOCS, layout.STG_RESTAURANTS, batch_limit=10_000
        ),
        _DocumentLoad(feeds.ORDER_DOCS, layout.STG_ORDERS, batch_limit=10_000),
        _PaginatedLoad(
            feeds.COURIER_FEED,
            layout.STG_COURIERS,
            batch_limit=5,
            read_items=_prepare_courier_items,
        ),
        _PaginatedLoad(
            feeds.DELIVERY_FEED,
            layout.STG_DELIVERIES,
            batch_limit=50,
            read_items=_prepare_delivery_items,
        ),
    )
}


def stage_batch(
    warehouse: Warehouse,
    feed: Feed,
    rows: DataFrame,
    clock: datetime | None = None,
    on_violation: OnViolation = "quarantine",
    repeatable: bool = False,
) -> tuple[Counter, CursorValue | None]:
    """Stage a batch that may contain late or duplicate rows. Return the outcome counts and maximum cursor value.

    `clock` is the load timestamp for tables that record one, and defaults to the current UTC time.
    Set `repeatable` if every scan of `rows` is guaranteed to return the same data.
    """
    load = LOADS[feed]
    table = warehouse.table(load.spec)
    clock = clock or datetime.now(UTC).replace(tzinfo=None)
    with Scratch(warehouse.spark) as scratch:
        batch = load.classify(rows, table, scratch, repeatable)
        write_tasks = []
        if batch.counts[REJECTED]:
            rejected_df = batch.having(REJECTED).select(*feed.columns, VIOLATIONS)
            if on_violation == "fail":
                require_valid(rejected_df, load.spec.name)
            write_tasks.append(
                lambda: warehouse.quarantine(load.spec).add(
                    rejected_df, [feed.position]
                )
            )
        if batch.has_changes:
            write_tasks.append(
                lambda: batch.store_in(table, partial(load.stored_form, clock=clock))
            )
        run_concurrently(warehouse.spark, *write_tasks)
    return batch.counts, batch.reached


def get_staging_cursor(warehouse: Warehouse, feed: Feed) -> Cursor:
    """Return the feed's staging cursor (its high-water mark)."""
    return warehouse.read_cursor(LOADS[feed].spec, Cursor(feed.cursor, feed.start))


def stage_feed(
    warehouse: Warehouse,
    sources: Sources,
    feed: Feed,
    limit: int | None = None,
    clock: datetime | None = None,
    on_violation: OnViolation = "quarantine",
) -> LoadReport:
    """Run one incremental load of the rows after the feed's cursor, subject to `limit` as applied by `Sources.read`."""
    spec = LOADS[feed].spec
    with labelled(warehouse.spark, f"stage {feed.name}"):
        cursor = get_staging_cursor(warehouse, feed)
        rows = sources.read(feed, cursor.value, limit)
        counts, max_cursor_value = stage_batch(
            warehouse, feed, rows, clock, on_violation, feed in sources.repeatable
        )
        if max_cursor_value is None:
            return LoadReport(spec, cursor.value, cursor.value, counts)
        warehouse.save_cursor(spec, cursor._replace(value=max_cursor_value))
    return LoadReport(spec, cursor.value, max_cursor_value, counts)


def resync(warehouse: Warehouse, sources: Sources, feed: Feed) -> LoadReport:
    """Reconcile a full document collection with staging, loading the latest version of missing or stale documents.

    A timestamp cursor misses late-arriving documents. The next detail load processes the backfilled ones as usual.
    """
    spec = LOADS[feed].spec
    with labelled(warehouse.spark, f"resync {feed.name}"):
        cursor = get_staging_cursor(warehouse, feed)
        staged_df = warehouse.read(spec).selectExpr(
            "object_id AS _id", "struct(update_ts, _read_seq) AS staged"
        )
        joined_df = lookup(sources.read(feed), staged_df, ["_id"], "left")
        backfill_df = joined_df.filter(
            "staged IS NULL OR struct(update_ts, read_seq AS _read_seq) > staged"
        )
        counts, max_cursor_value = stage_batch(
            warehouse, feed, backfill_df.drop("staged")
        )
        new_cursor_value = max(cursor.value, max_cursor_value or cursor.value)
        if counts:
            warehouse.save_cursor(spec, cursor._replace(value=new_cursor_value))
    return LoadReport(spec, cursor.value, new_cursor_value, counts)


def stage(
    warehouse: Warehouse,
    sources: Sources,
    selected_feeds: Iterable[Feed] = feeds.ALL_FEEDS,
    limited: bool = False,
    on_violation: OnViolation = "quarantine",
) -> list[LoadReport]:
    """Run one incremental load per feed, concurrently. With `limited`, each load is capped at its batch limit."""
    run_load = partial(stage_feed, warehouse, sources, on_violation=on_violation)
    load_tasks = [
        partial(run_load, feed, LOADS[feed].batch_limit if limited else None)
        for feed in selected_feeds
    ]
    return run_concurrently(warehouse.spark, *load_tasks)


def drain(
    warehouse: Warehouse, sources: Sources, feed: Feed, limit: int | None = None
) -> list[LoadReport]:
    """Stage batches until the feed has no new rows. `limit` defaults to the feed's batch limit."""
    reports = []
    while (
        report := stage_feed(warehouse, sources, feed, limit or LOADS[feed].batch_limit)
    ).counts:
        reports.append(report)
    return reports

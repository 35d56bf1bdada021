"""Access to a warehouse's tables, cursors, and rejected and pending rows.

All state is persisted in storage. `Warehouse` objects are stateless, so every job can start in a new process.
"""

import json
from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.quality import Quarantine
from tiffin.session import configure, run_concurrently
from tiffin.sources.feeds import CursorValue
from tiffin.tables import WRITE_NO, Table
from tiffin.warehouse import layout
from tiffin.warehouse.layout import TableSpec
from tiffin.workspace import make_scratch_path

# Maps each cursor column to the workflow settings key that stores its value.
_SETTING_NAMES = {
    "id": "last_loaded_id",
    "feed_offset": "last_loaded_offset",
    "update_ts": "last_loaded_ts",
    "updated_at": "last_loaded_ts",
}


class Cursor(NamedTuple):
    """Load progress: the high-water mark `value` of `column` and the last write number read from each input table."""

    column: str
    value: CursorValue
    writes: Mapping[str, int] = MappingProxyType({})

    def write_of(self, spec: TableSpec) -> int:
        """Return the last write number the load has read from a table, or 0 if none."""
        return self.writes.get(spec.name, 0)


class LoadReport(NamedTuple):
    """Summary of a load run: cursor values before and after, and row counts by outcome."""

    table: TableSpec
    before: CursorValue
    after: CursorValue
    counts: Counter


class Warehouse:
    """A warehouse rooted at `location`. Defaults to a new, empty warehouse in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = configure(spark)
        self.location = (location or make_scratch_path(spark, "warehouse")).rstrip("/")

    def path(self, spec: TableSpec, suffix: str = "") -> str:
        """Return the directory of a table, or of its auxiliary table if `suffix` is given."""
        return f"{self.location}/{spec.layer}/{spec.name}{suffix}"

    def table(self, spec: TableSpec) -> Table:
        """Return a table handle for reading and writing."""
        return Table(
            self.spark,
            self.path(spec),
            spec.schema,
            () if spec.append_only else spec.key,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a snapshot of a table. Later writes do not affect the DataFrame."""
        return self.table(spec).read()

    def quarantine(self, spec: TableSpec) -> Quarantine:
        """Return the quarantine for rows rejected while loading a table."""
        return Quarantine(self.spark, self.path(spec, "_rejected"))

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location. A warehouse reset changes the path, so the stream starts over too."""
        last_reset = self.table(layout.CURSORS[layout.STAGING]).last_clear()
        return f"{self.location}/checkpoints/{max(last_reset, 1)}/{name}"

    def set_up(self) -> None:
        """Create any missing tables, preserving existing data."""
        run_concurrently(
            self.spark, *(self.table(spec).create for spec in layout.ALL_TABLES)
        )

    def register_views(self) -> None:
        """Register a snapshot of each table as the Spark SQL temporary view `<layer>_<table>`."""
        for spec in layout.ALL_TABLES:
            self.read(spec).createOrReplaceTempView(f"{spec.layer}_{spec.name}")

    def read_cursor(self, spec: TableSpec, initial_cursor: Cursor) -> Cursor:
        """Return the saved cursor for a table's load, or `initial_cursor` if the load has not run yet."""
        cursor_table = self.table(layout.CURSORS[spec.layer])
        if cursor_table.is_blank():
            return initial_cursor
        saved_row = (
            cursor_table.revisions()
            .filter(F.col("workflow_key") == spec.name)
            .orderBy(F.desc(WRITE_NO))
            .first()
        )
        if saved_row is None:
            return initial_cursor
        settings = json.loads(saved_row.workflow_settings)
        value = settings[_SETTING_NAMES[initial_cursor.column]]
        if isinstance(initial_cursor.value, datetime):
            value = datetime.fromisoformat(value)
        return Cursor(
            initial_cursor.column, value, settings.get("last_writes_seen", {})
        )

    def save_cursor(self, spec: TableSpec, cursor: Cursor) -> None:
        """Upsert a load's cursor. Call this only after all rows up to the cursor have been written."""
        settings = {_SETTING_NAMES[cursor.column]: cursor.value}
        if cursor.writes:
            settings["last_writes_seen"] = dict(cursor.writes)
        cursor_df = self.spark.range(1, numPartitions=1).select(
            F.lit(layout.ALL_TABLES.index(spec) + 1).alias("id"),
            F.lit(spec.name).alias("workflow_key"),
            F.lit(json.dumps(settings, default=str)).alias("workflow_settings"),
        )
        self.table(layout.CURSORS[spec.layer]).upsert(cursor_df)

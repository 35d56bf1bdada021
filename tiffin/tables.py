"""Merge-on-read tables stored as numbered Parquet folders.

Parquet files are immutable, so each write goes to a new folder and is committed once Spark creates its
`_SUCCESS` marker. Readers therefore never see failed or partial writes, and the cost of a write depends
on the size of the batch rather than the table. Files are never deleted.

Concurrent jobs must not write to the same key of a table.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tiffin.operators.joins import (
    in_batch_values,
    narrow_to,
    bloom_prefilter,
    in_batch_range,
)
from tiffin.operators.ranking import latest_per_key
from tiffin.workspace import COMPACT_WRITE_OPTIONS, list_dir, exists, get_size_bytes

WRITE_NO = "_write_no"
_DELETED = "_deleted"

# Folder kinds: schema only, full snapshot, delta on top of earlier folders, and compacted deltas.
_EMPTY = "empty"
_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"


class _Folder(NamedTuple):
    """A folder named `<number>-<kind>-<id>[-<note>]`. Compacted deltas have the kind `folded<first number>`."""

    number: int
    first_number: int
    kind: str
    note: str
    path: str


class Table:
    """A Parquet table that supports upserts with one row per `key`, or is append-only if it has no key.

    `partition` must be one of the key columns. It lets `find` prune partitions that do not occur in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition = partition
        self._schema = schema

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self._schema)
            if isinstance(self._schema, str)
            else self._schema
        )

    def last_write(self) -> int:
        """Return the latest write number. Numbering starts at 1."""
        return next((folder.number for folder in self._newest_first()), 0)

    def last_clear(self) -> int:
        """Return the number of the write that created or last truncated the table, or 0 if there is none."""
        empty_folders = (
            folder
            for folder in self._listed()
            if folder.kind == _EMPTY and self._is_finished(folder)
        )
        return max((folder.number for folder in empty_folders), default=0)

    def note(self) -> str:
        """Return the alphanumeric note committed with the latest write. Does not trigger a Spark job."""
        return next((folder.note for folder in self._newest_first()), "")

    def is_blank(self) -> bool:
        """Return whether the table has had no writes since it was created or cleared. Does not trigger a Spark job."""
        return next((folder.kind for folder in self._newest_first()), _EMPTY) == _EMPTY

    def read(self, after_write: int = 0) -> DataFrame:
        """Return the current rows, optionally only those with a write number greater than `after_write`."""
        folders = [
            folder for folder in self._live_folders() if folder.number > after_write
        ]
        df = self._still_current(self._scan(folders), folders)
        if after_write:
            df = df.filter(F.col(WRITE_NO) > after_write)
        return df.select(self.schema.names)

    def find(
        self, batch_df: DataFrame, on: Sequence[str], sparse: bool = False
    ) -> DataFrame:
        """Return the current rows that match `batch_df` on the join keys `on`.

        The table is filtered before its writes are merged, so looking up a small batch does not shuffle it.
        Set `sparse` for a possibly large batch with widely scattered keys, to apply a Bloom filter during the scan.
        """
        folders = self._live_folders()
        if not folders:
            return self.read()
        matched_df = self._scan_matching(folders, batch_df, on, sparse)
        if len(folders) > 1 and set(on) <= set(self.key):
            # A lookup on key columns returns every version of a matched row, so deduplicating the matches is enough.
            return (
                latest_per_key(matched_df, self.key, [WRITE_NO])
                .filter(F.isnull(_DELETED))
                .select(self.schema.names)
            )
        return self._still_current(matched_df, folders).select(self.schema.names)

    def revisions(self) -> DataFrame:
        """Return all row versions since the last compaction, including superseded ones, with their write numbers."""
        return (
            self._scan(self._live_folders()).filter(F.isnull(_DELETED)).drop(_DELETED)
        )

    def find_revisions(self, batch_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Like `find`, but also return the row versions superseded since the last compaction."""
        return (
            self._scan_matching(self._live_folders(), batch_df, on)
            .filter(F.isnull(_DELETED))
            .select(self.schema.names)
        )

    def create(self) -> None:
        """Create an empty table with the schema if it does not exist."""
        if not self.last_write():
            self.clear()

    def clear(self) -> None:
        """Truncate the table."""
        self._write(self._scan([]), _EMPTY)

    def replace(self, rows: DataFrame, note: str = "") -> None:
        """Atomically overwrite the table with `rows`. Readers see the previous data until the write commits."""
        self._write(self._declared(rows), _FULL, note)

    def append(self, rows: DataFrame, note: str = "") -> None:
        """Append `rows` to a table without a key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert.")
        self._write(self._declared(rows), _CHANGES, note)

    def upsert(self, rows: DataFrame, delete_if: str = "false", note: str = "") -> None:
        """Insert or update `rows` by key. Keys must be unique within `rows`.

        Rows matching the SQL predicate `delete_if` are written as tombstones that delete their key.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append.")
        self._write(
            self._declared(rows, f"CASE WHEN {delete_if} THEN true END AS {_DELETED}"),
            _CHANGES,
            note,
        )

    def compact(self, min_writes: int = 16, min_share: float = 0.1) -> bool:
        """Merge the newer folders into one once there are over `min_writes` folders. Unsafe with concurrent writes.

        A folder is only rewritten if the later folders total at least `min_share` of its size. This bounds the
        number of folders and keeps the rewrite cost proportional to the volume of new data.
        """
        folders = self._live_folders()
        if len(folders) <= min_writes:
            return False
        sizes = [get_size_bytes(self.spark, folder.path) for folder in folders]
        eligible_indices = (
            i
            for i in range(len(sizes) - 1)
            if sum(sizes[i + 1 :]) >= min_share * sizes[i]
        )
        if (start := next(eligible_indices, None)) is None:
            return False
        df = self._last_written(self._scan(folders[start:]), folders[start:])
        kind = f"{_FOLDED}{folders[start].first_number}" if start else _FULL
        # Compaction does not change the data, so the new folder reuses the latest write's number and note.
        self._save(
            df if start else df.filter(F.isnull(_DELETED)),
            folders[-1].number,
            kind,
            folders[-1].note,
        )
        return True

    def copy_to(
        self, target: "Table", change: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Copy only the current rows, with all columns, to a new table, applying the optional `change` transform.

        Write numbers and the table's note are preserved, so readers and loads can resume on the copy.
        """
        if folders := self._live_folders():
            df = self._still_current(self._scan(folders), folders)
            target._save(
                change(df) if change else df,
                folders[-1].number,
                _FULL,
                folders[-1].note,
            )
        elif write_no := self.last_write():
            target._save(self._scan([]), write_no, _EMPTY, "")

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer use, which the storage retention policy can expire."""
        committed = [
            folder
            for folder in self._listed()
            if folder.kind != _EMPTY and self._is_finished(folder)
        ]
        return sorted(
            folder.path for folder in set(committed) - set(self._live_folders())
        )

    def _listed(self) -> Iterator[_Folder]:
        for name in list_dir(self.spark, self.path):
            if match := re.fullmatch(r"(\d+)-([a-z]+)(\d*)-\w+-?(\w*)", name):
                number, kind, compacted_from, note = match.groups()
                first_number = (
                    int(compacted_from or number) if kind in (_CHANGES, _FOLDED) else 0
                )
                yield _Folder(
                    int(number), first_number, kind, note, f"{self.path}/{name}"
                )

    def _is_finished(self, folder: _Folder) -> bool:
        return exists(self.spark, f"{folder.path}/_SUCCESS")

    def _newest_first(self) -> Iterator[_Folder]:
        """Yield the table's active folders, newest first. Superseded folders are skipped without being accessed."""
        superseded_from = math.inf
        for folder in sorted(
            self._listed(), key=lambda folder: (-folder.number, folder.first_number)
        ):
            if folder.number < superseded_from and self._is_finished(folder):
                yield folder
                # Concurrent writers of different keys may share a write number.
                if folder.kind != _CHANGES:
                    superseded_from = folder.first_number

    def _live_folders(self) -> list[_Folder]:
        return [folder for folder in self._newest_first() if folder.kind != _EMPTY][
            ::-1
        ]

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        metadata_fields = [
            StructField(WRITE_NO, LongType()),
            StructField(_DELETED, BooleanType()),
        ]
        schema = StructType(self.schema.fields + metadata_fields)
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        # Without this option, partition discovery rejects partitions under multiple base paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", "true"
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _scan_matching(
        self,
        folders: Sequence[_Folder],
        batch_df: DataFrame,
        on: Sequence[str],
        sparse: bool = False,
    ) -> DataFrame:
        # Ids, timestamps and most document keys increase over time, so a range filter skips most of a large table.
        predicate = (
            in_batch_values(batch_df, self.partition)
            if self.partition in on
            else in_batch_range(batch_df, on)
        )
        df = self._scan(folders).filter(predicate)
        return narrow_to(
            bloom_prefilter(df, batch_df, on) if sparse else df,
            batch_df,
            on,
            unique=set(on) == set(self.key),
        )

    def _still_current(self, rows: DataFrame, folders: Sequence[_Folder]) -> DataFrame:
        return self._last_written(rows, folders).filter(F.isnull(_DELETED))

    def _last_written(self, rows: DataFrame, folders: Sequence[_Folder]) -> DataFrame:
        """Drop the `rows` superseded by later writes in `folders`, reading only those writes' keys and numbers."""
        if not self.key or len(folders) < 2:
            return rows
        later_keys_df = (
            self._scan(folders[1:]).select(*self.key, WRITE_NO).alias("later")
        )
        key_condition = " AND ".join(
            f"later.`{name}` <=> stored.`{name}`" for name in self.key
        )
        is_superseded = F.expr(
            f"{key_condition} AND later.{WRITE_NO} > stored.{WRITE_NO}"
        )
        return rows.alias("stored").join(later_keys_df, is_superseded, "left_anti")

    def _declared(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        cast_exprs = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        return rows.selectExpr(*cast_exprs, *extra_exprs)

    def _write(self, rows: DataFrame, kind: str, note: str = "") -> None:
        write_no = self.last_write() + 1
        self._save(
            rows.withColumn(WRITE_NO, F.expr(f"bigint({write_no})")),
            write_no,
            kind,
            note,
        )

    def _save(self, rows: DataFrame, write_no: int, kind: str, note: str) -> None:
        folder_name = "-".join(
            filter(None, (f"{write_no:010d}", kind, uuid.uuid4().hex[:12], note))
        )
        writer = (
            rows.hint("rebalance", self.partition) if self.partition else rows
        ).write.options(**COMPACT_WRITE_OPTIONS)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{folder_name}", partitionBy=self.partition)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()

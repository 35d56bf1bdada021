"""Merge a batch into a table with surrogate ids.

A merge has three steps: `match` determines each row's outcome, `settle` materialises the outcomes and
assigns ids to new rows, and `Batch.store_in` writes them. `upsert` and `insert_if_absent` run all three.
Each is idempotent: merging the same batch again leaves the same rows and ids.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.ranking import has_hot_keys, latest_per_key
from tiffin.tables import Table
from tiffin.workspace import Scratch

OUTCOME = "_outcome"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
REJECTED = "rejected"
SKIPPED = "skipped"
WAITING = "waiting"

# Controls when an incoming row overwrites the existing row with the same key.
OverwriteMode = Literal["always", "if_newer", "never"]


@dataclass(frozen=True)
class Batch:
    """Rows with their final merge outcomes, readable until the scratch directory is closed.

    `counts` holds row counts by outcome. `reached` is the high-water mark of the cursor column, if any.
    Unless the rows supplied their own ids, `numbered` includes the assigned ids and `last_id` is the highest.
    """

    rows: DataFrame
    counts: Counter
    reached: Any = None
    last_id: int | None = None
    numbered: DataFrame | None = None

    def having(self, *outcomes: str) -> DataFrame:
        """Return the rows with any of the given outcomes."""
        return self.rows.filter(F.col(OUTCOME).isin(*outcomes)).drop(OUTCOME)

    def changes(self) -> DataFrame:
        """Return the inserted and updated rows with their ids."""
        rows = self.rows if self.numbered is None else self.numbered
        return rows.filter(F.col(OUTCOME).isin(INSERTED, UPDATED)).drop(OUTCOME)

    @property
    def has_changes(self) -> bool:
        return self.counts[INSERTED] + self.counts[UPDATED] > 0

    def store_in(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Apply `transform` to the inserted and updated rows, if any, and write them to `table`."""
        if self.has_changes:
            (table.upsert if table.key else table.append)(
                transform(self.changes()), note=str(self.last_id or "")
            )


def last_id(table: Table) -> int:
    """Return the highest surrogate id assigned so far, or 0 if there is none.

    Batches record it in their write's note, so the table is scanned only if it was last written another way.
    """
    if recorded_id := table.note():
        return int(recorded_id)
    return 0 if table.is_blank() else table.revisions().agg(F.max("id")).first()[0] or 0


def match(
    rows: DataFrame,
    table: Table,
    key: Sequence[str],
    overwrite: OverwriteMode,
    order: Sequence[str] = (),
    keys: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Look up the existing `id` for each row's key, and assign an outcome to rows that lack one.

    Those rows must be unique on `key`. Only the table's id, key and `order` columns are read. If `rows` is
    expensive to compute, pass a cheaper DataFrame with all its keys as `keys`. For `sparse`, see `Table.find`.
    """
    prior_outcome = OUTCOME if OUTCOME in rows.columns else "NULL"
    if table.is_blank():
        return rows.withColumns(
            {
                "id": F.expr("bigint(NULL)"),
                OUTCOME: F.expr(f"coalesce({prior_outcome}, '{INSERTED}')"),
            }
        )
    version = f"struct({', '.join(order)})" if overwrite == "if_newer" else "0"
    should_update = {
        "always": "true",
        "never": "false",
        "if_newer": f"{version} > _stored_version",
    }[overwrite]
    outcome = f"CASE WHEN id IS NULL THEN '{INSERTED}' WHEN {should_update} THEN '{UPDATED}' ELSE '{UNCHANGED}' END"
    target_rows = table.find(rows if keys is None else keys, key, sparse)
    existing = target_rows.selectExpr(*key, "id", f"{version} AS _stored_version")
    # Rows that already have an outcome may skew the join: all invalid payloads have a null key.
    joined = (
        lookup(rows, existing, key, "left")
        if OUTCOME in rows.columns
        else rows.join(existing, list(key), "left")
    )
    return joined.withColumn(
        OUTCOME, F.expr(f"coalesce({prior_outcome}, {outcome})")
    ).drop("_stored_version")


def materialise_batch(
    df: DataFrame,
    scratch: Scratch,
    cursor: str | None = None,
    deterministic: bool = False,
) -> Batch:
    """Materialise the rows so that their outcomes cannot change, and count the outcomes in the same pass.

    If `df` is `deterministic` (identical on every scan), it is counted without being materialised.
    """
    outcomes = (INSERTED, UPDATED, UNCHANGED, REJECTED, SKIPPED, WAITING)
    observation = Observation()
    counts = (
        F.count_if(F.col(OUTCOME) == outcome).alias(outcome) for outcome in outcomes
    )
    max_cursor = (
        F.max(cursor or F.lit(None).cast("int")).cast("string").alias("reached")
    )
    if deterministic:
        batch_df = df
        metrics = df.agg(max_cursor, *counts).first().asDict()
    else:
        batch_df = scratch.keep(df.observe(observation, max_cursor, *counts))
        metrics = dict(observation.get)
    if (watermark := metrics.pop("reached")) is not None:
        watermark = (
            datetime.fromisoformat(watermark) if ":" in watermark else int(watermark)
        )
    return Batch(batch_df, +Counter(metrics), watermark)


def settle(
    matched: DataFrame,
    key: Sequence[str],
    after_id: int,
    scratch: Scratch,
    cursor: str | None = None,
) -> Batch:
    """Count the outcomes and assign consecutive ids after `after_id` to the inserted rows, in `key` order.

    Ids depend only on the data, not its partitioning. Each task numbers and materialises its own key range,
    so a later retry cannot change an id. The numbers are then offset by the counts of the preceding ranges.
    """
    # Salt rejected, skipped and waiting rows: they may all have the same or a null key and would skew one partition.
    salt = F.when(
        F.col(OUTCOME).isin(REJECTED, SKIPPED, WAITING), F.xxhash64(*matched.columns)
    )
    return _assign_ids(
        matched.repartitionByRange(*key, salt), key, after_id, scratch, cursor
    )


def materialise_latest(
    versions: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    after_id: int,
    scratch: Scratch,
    cursor: str | None = None,
) -> Batch:
    """Like `settle`, but keep only each key's latest row by `order`. Deduplication and id assignment share a shuffle.

    The versions are first sampled for skew. Sampling affects partitioning, but never a row's outcome or id.
    """
    if has_hot_keys(versions, key):
        # All versions of a key land in one range partition, so deduplicate map-side first when keys are skewed.
        versions = latest_per_key(versions, key, order)
    return _assign_ids(
        latest_per_key(versions.repartitionByRange(*key), key, order),
        key,
        after_id,
        scratch,
        cursor,
    )


def _assign_ids(
    partitioned: DataFrame,
    key: Sequence[str],
    after_id: int,
    scratch: Scratch,
    cursor: str | None,
) -> Batch:
    is_new = F.col(OUTCOME) == INSERTED
    temp_cols = {
        "_task": F.spark_partition_id(),
        "_slot": F.when(is_new, F.monotonically_increasing_id()),
    }
    batch = materialise_batch(
        partitioned.sortWithinPartitions(*key).withColumns(temp_cols), scratch, cursor
    )

    rows = batch.rows
    if batch.counts[INSERTED]:
        # One row per range partition, so the size is bounded by the number of shuffle partitions.
        stats = rows.groupBy("_task").agg(
            F.count("_slot").alias("new_rows"), F.max("_slot").alias("last_slot")
        )
        offset = (
            F.sum("new_rows").over(Window.orderBy("_task"))
            + after_id
            - F.col("last_slot")
        )
        rows = rows.join(
            F.broadcast(stats.coalesce(1).select("_task", offset.alias("_shift"))),
            "_task",
            "left",
        )
        rows = rows.withColumn("id", F.coalesce(F.col("_slot") + F.col("_shift"), "id"))
    with_ids = rows.drop(*temp_cols, "_shift")
    max_id = after_id + batch.counts[INSERTED]
    return replace(
        batch, rows=batch.rows.drop(*temp_cols), numbered=with_ids, last_id=max_id
    )


def write_matched(table: Table, matched: DataFrame, key: Sequence[str] = ()) -> Counter:
    """Assign ids in `key` order (default: the table's key), write the changes and return row counts by outcome."""
    with Scratch(table.spark) as scratch:
        batch = settle(matched, key or table.key, last_id(table), scratch)
        batch.store_in(table)
    return batch.counts


def upsert(
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    overwrite: OverwriteMode = "always",
) -> Counter:
    """Upsert the latest row by `order` for each table key. Existing keys retain their ids."""
    latest = latest_per_key(rows, table.key, order)
    return write_matched(
        table, match(latest, table, table.key, overwrite, order, keys=rows)
    )


def insert_if_absent(table: Table, rows: DataFrame, key: Sequence[str]) -> Counter:
    """Insert one row for each key that is not already in the table."""
    return write_matched(
        table,
        match(rows.dropDuplicates(list(key)), table, key, "never", keys=rows),
        key,
    )


def keep_newest(table: Table, rows: DataFrame, order: Sequence[str]) -> None:
    """Upsert into a table without surrogate ids. A late-arriving row never overwrites a newer one."""
    candidates = (
        rows if table.is_blank() else union_by_name([rows, table.find(rows, table.key)])
    )
    table.upsert(latest_per_key(candidates, table.key, order))


def replace_groups(table: Table, rows: DataFrame, groups: DataFrame) -> None:
    """Replace the contents of the given groups with `rows` in a single write. Other groups are unaffected."""
    changes = rows.withColumn("_kept", F.lit(True))
    if not table.is_blank():
        tombstones = table.find(groups, groups.columns).selectExpr(
            *table.key, "false AS _kept"
        )
        changes = latest_per_key(
            union_by_name([changes, tombstones]), table.key, ["_kept"]
        )
    table.upsert(changes, delete_if="NOT _kept")

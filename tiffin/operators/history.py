"""Slowly changing dimensions (SCD Type 2): one row per version, valid over [`active_from`, `active_to`)."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.merge import INSERTED, OUTCOME, UNCHANGED, UPDATED, write_matched
from tiffin.operators.running import with_adjacent_value
from tiffin.tables import Table

# Sentinel `active_to` value for the current (open) version.
OPEN_END = datetime(2099, 12, 31)


def is_open() -> Column:
    """Return a predicate that matches the current version of each key."""
    return F.col("active_to") == literal(OPEN_END)


def close_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set `active_to` to the start of the key's next version, or to `OPEN_END` if there is none."""
    with_end = with_adjacent_value(
        versions, key, "active_from", F.col("active_from"), "active_to", following=True
    )
    return with_end.withColumn("active_to", F.coalesce("active_to", literal(OPEN_END)))


def drop_unchanged(
    versions: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Keep each key's first version and any version whose tracked columns differ from the previous one."""
    tracked_values = F.struct(*tracked)
    with_previous = with_adjacent_value(
        versions, key, "active_from", tracked_values, "_previous"
    )
    return with_previous.filter(~tracked_values.eqNullSafe(F.col("_previous"))).drop(
        "_previous"
    )


def merge_changed_versions(
    table: Table,
    versions: DataFrame,
    key: Sequence[str],
    time_col: str,
    tracked: Sequence[str],
) -> Counter:
    """Merge the versions that change a tracked column, and return row counts by outcome."""
    matched = match_changed_versions(
        table, versions.withColumnRenamed(time_col, "active_from"), key, tracked
    )
    return write_matched(table, matched)


def merge_every_version(
    table: Table,
    versions: DataFrame,
    key: Sequence[str],
    time_col: str,
    precedence: Sequence[str] = (),
) -> Counter:
    """Merge every version, including unchanged ones, and return row counts by outcome."""
    matched = match_every_version(
        table, versions.withColumnRenamed(time_col, "active_from"), key, precedence
    )
    return write_matched(table, matched)


def match_changed_versions(
    table: Table, versions: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return the rows that `merge_changed_versions` inserts, updates or leaves unchanged, with their outcomes.

    Closed rows are immutable, so versions older than their key's current row are ignored.
    """
    current = table.find(versions, key).filter(is_open())
    current_starts = current.selectExpr(*key, "active_from AS _opened")
    recent = lookup(versions, current_starts, key, "left").filter(
        "_opened IS NULL OR active_from >= _opened"
    )
    return _with_outcomes(
        table,
        drop_unchanged(
            _overlay_versions(table, current, recent, key, ()), key, tracked
        ),
        key,
    )


def match_every_version(
    table: Table,
    versions: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `merge_every_version` inserts, updates or leaves unchanged, with their outcomes.

    Late-arriving versions are inserted into the history. Ties on key and time go to the greatest `precedence`
    values. Existing rows are ranked too; pass them as `existing` if those columns must be looked up first.
    """
    earliest = versions.groupBy(*key).agg(F.min("active_from").alias("_earliest"))
    affected = lookup(
        table.find(versions, key) if existing is None else existing, earliest, key
    )
    affected = affected.filter(is_open() | (F.col("active_to") > F.col("_earliest")))
    return _with_outcomes(
        table, _overlay_versions(table, affected, versions, key, precedence), key
    )


def _attribute_columns(table: Table, key: Sequence[str]) -> list[str]:
    return [
        name
        for name in table.schema.names
        if name not in {"id", "active_from", "active_to", *key}
    ]


def _overlay_versions(
    table: Table,
    existing: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Deduplicate existing and incoming versions by key and start time, retaining any existing id and old values."""
    attributes = _attribute_columns(table, key)
    with_old_values = existing.withColumn("_former", F.struct(*attributes, "active_to"))
    rank = F.struct(*precedence, F.isnull("_former").alias("_incoming"))
    deduplicated = (
        union_by_name([with_old_values, versions.drop("id")])
        .groupBy(*key, "active_from")
        .agg(
            F.max("id").alias("id"),
            F.max("_former").alias("_former"),
            F.max_by(F.struct(*attributes), rank).alias("_values"),
        )
    )
    return deduplicated.select(*key, "active_from", "id", "_former", "_values.*")


def _with_outcomes(table: Table, versions: DataFrame, key: Sequence[str]) -> DataFrame:
    is_unchanged = F.struct(*_attribute_columns(table, key), "active_to").eqNullSafe(
        F.col("_former")
    )
    outcome = (
        F.when(F.isnull("id"), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return close_versions(versions, key).withColumn(OUTCOME, outcome).drop("_former")

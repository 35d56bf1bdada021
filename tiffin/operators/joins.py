"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import time_slot
from tiffin.operators.running import last_before, with_running_aggregates

# Key types that round-trip losslessly through a cast to string.
_EXACT_AS_TEXT = {"string", "smallint", "int", "bigint", "date", "timestamp_ntz"}

# Bloom filter size in 64-bit words. The false positive rate is about 10% at three million keys.
_FILTER_WORDS = 1 << 18


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, parent: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a `parent` with one row per key.

    Spark broadcasts a small parent. Otherwise adaptive query execution splits skewed partitions, but only if
    both sides come directly from a shuffle, which a parent just grouped by the join key does not. Also joining
    on a hash of the key forces that shuffle. The hash is not a column, so it adds no shuffle data.
    """
    row_keys = [f"`{name}`" for name in on]
    parent_keys = [f"`_parent_{name}`" for name in on]
    # Align the key types, since equal values of different types hash differently.
    cast_keys = (
        f"try_cast({key} AS {rows.schema[name].dataType.simpleString()})"
        for name, key in zip(on, parent_keys)
    )
    conditions = [
        *map(" = ".join, zip(row_keys, parent_keys)),
        f"hash({', '.join(row_keys)}) = hash({', '.join(cast_keys)})",
    ]
    renamed = parent.withColumnsRenamed({name: f"_parent_{name}" for name in on})
    joined = rows.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *(f"_parent_{name}" for name in on)
    )
    return joined.selectExpr(*row_keys, f"* EXCEPT ({', '.join(row_keys)})")


def join_children(parent: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join `parent` to `rows` via inner and anti joins, as Spark cannot split a left join's skewed right side."""
    unmatched_parents = parent.join(rows.select(*on).distinct(), list(on), "left_anti")
    return union_by_name([lookup(rows, parent, on), unmatched_parents])


def narrow_to(
    existing: DataFrame, batch: DataFrame, on: Sequence[str], unique: bool = False
) -> DataFrame:
    """Semi-join `existing` to the batch's keys. A small batch requires no shuffle of `existing`.

    Set `unique` to skip skew handling when the existing keys are known to be unique or nearly so.
    """
    keys = batch.select(*on).distinct()
    return (
        existing.join(keys, list(on), "left_semi")
        if unique
        else lookup(existing, keys, on, "left_semi")
    )


def bloom_prefilter(
    existing: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `existing` to the batch's keys without shuffling it. The result may include false positives.

    Only a bounded-size Bloom filter is broadcast. Larger batches leave more false positives for an exact join.
    """
    cast_keys = (
        f"try_cast(`{name}` AS {existing.schema[name].dataType.simpleString()})"
        for name in on
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_idx = f"pmod({key_hash}, {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom = batch.groupBy(F.expr(word_idx).alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return existing.join(
        F.broadcast(bloom),
        F.expr(f"{word_idx} = _word AND ({mask}) & ~_bits = 0"),
        "left_semi",
    )


def in_batch_range(batch: DataFrame, columns: Sequence[str]) -> Column:
    """Build a range predicate from the batch's minimum and maximum in each column. Runs one small job.

    Unlike a join, the predicate is pushed down to the scan, where Parquet statistics enable file skipping.
    """
    dtypes = {
        name: dtype
        for name, dtype in batch.select(*columns).dtypes
        if dtype in _EXACT_AS_TEXT
    }
    if not dtypes:
        return F.lit(True)
    bounds = batch.agg(
        *(
            F.array(F.min(name), F.max(name)).cast("array<string>").alias(name)
            for name in dtypes
        )
    ).first()
    ranges = (
        F.col(name).between(*(F.lit(bound).cast(dtype) for bound in bounds[name]))
        for name, dtype in dtypes.items()
    )
    return reduce(and_, ranges)


def in_batch_values(batch: DataFrame, column: str) -> Column:
    """Build an IN predicate from the batch's values in a low-cardinality column, e.g. a date. Runs one small job."""
    values = batch.agg(
        F.sort_array(F.collect_set(column)).cast("array<string>")
    ).first()[0]
    return F.col(column).isin(
        [F.lit(value).cast(batch.schema[column].dataType) for value in values]
    )


def join_as_of(
    rows: DataFrame, versions: DataFrame, on: Sequence[str], at: str, since: str
) -> DataFrame:
    """As-of join each row to the latest version of its key with `since` at or before the row's `at`.

    Unmatched rows get nulls. The inputs are unioned and sorted, and versions are forward-filled,
    which avoids pairing a row with every version of its key.
    """
    attributes = [name for name in versions.columns if name not in on]
    version_rows = versions.select(
        *on, F.col(since).alias("_at"), F.struct(*attributes).alias("_version")
    )
    # Versions have a null `_spread`, so they sort first. The hash salts rows that share a key and time.
    probes = rows.select(
        "*", F.col(at).alias("_at"), F.xxhash64(*rows.columns).alias("_spread")
    )
    matched = with_running_aggregates(
        union_by_name([probes, version_rows]),
        on,
        ["_at", "_spread"],
        _match=last_before(F.col("_version")),
    )
    return matched.filter(F.isnull("_version")).select(*rows.columns, "_match.*")


def join_within(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    reach: timedelta,
) -> DataFrame:
    """Range join rows that share a key and whose timestamps are at most `reach` apart.

    Only rows in the same or adjacent time buckets are compared, so the cost scales with the number of
    matches rather than quadratically with the rows per key.
    """
    left_bucket = time_slot(left_time, reach)
    probes = left.withColumn(
        "_slot", F.explode(F.sequence(left_bucket - 1, left_bucket + 1))
    )
    pairs = probes.join(
        right.withColumn("_slot", time_slot(right_time, reach)), [*on, "_slot"]
    )
    return pairs.filter(
        F.abs(F.col(left_time) - F.col(right_time)) <= F.lit(reach)
    ).drop("_slot")

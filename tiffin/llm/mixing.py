"""Weighted source mixing with exact word budgets, using only built-in Spark functions.

Each source is repeated for as many full epochs as fit in its budget. To fill the remainder, its documents are sorted
by hash into a deterministic random order and truncated where the cumulative word count reaches the remaining budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.frames import (
    join_results,
    prepare,
    unused_column_name,
    materialize,
    text_or_empty,
    with_fields,
)
from tiffin.llm.words import WHITE_SPACE, word_count

Weights = Mapping[str | None, float] | Sequence[float]

_RANGES_PER_PARTITION = 4


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each document's `size` in words, its `source_size` and `target`, and the number of words `taken` from it.

    The total budget, `share` times the corpus size, is split across sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources by weight. The words taken
    from a source sum to its rounded target. `weights` is either a mapping from source to weight, defaulting to 0, or a
    sequence that is assigned cyclically to the sources in name order.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0. Every row is kept and counted,
    even with a null or duplicate ID. Results are independent of partitioning, except for tie-breaking between rows with
    the same source, ID and text. The four columns replace any existing columns of the same name.
    """
    planned, plan_col = _with_plan_column(
        docs, weights, share, max_epochs, seed, text, source, doc_id
    )
    return with_fields(planned, F.col(plan_col)).drop(plan_col)


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Build the corpus described by `plan_mix`, with the columns of `docs` and one row each time a document is sampled.

    At most one row per source is truncated to meet the budget. Documents with no words are never sampled.
    """
    planned, plan_col = _with_plan_column(
        docs, weights, share, max_epochs, seed, text, source, doc_id
    )
    size = F.col(plan_col)["size"]
    taken = F.col(plan_col)["taken"]
    remaining_col = unused_column_name(docs, "left")
    exploded = planned.filter(taken > 0).withColumn(
        remaining_col, F.explode(F.sequence(taken, F.lit(1), -size))
    )
    words = F.split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    truncated = F.array_join(F.slice(words, 1, F.col(remaining_col).cast("int")), "")
    return exploded.withColumn(
        text, F.when(F.col(remaining_col) < size, truncated).otherwise(F.col(text))
    ).drop(plan_col, remaining_col)


def _with_plan_column(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    seed: int,
    text: str,
    source: str,
    doc_id: str,
) -> tuple[DataFrame, str]:
    """Add a struct column with each document's sampling plan, and return the DataFrame and the column's name."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(share, max_epochs, *weight_values) < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor its share and epochs may be negative."
        )
    key_col, doc_col, range_col, plan_col = (
        unused_column_name(docs, name) for name in ("key", "own", "stretch", "plan")
    )

    # Hashes are uniform, so equal-width hash ranges split a source of any size into balanced, ordered buckets. Unlike
    # sampled range boundaries, these are deterministic across task retries.
    num_ranges = _RANGES_PER_PARTITION * int(
        prepare(docs.sparkSession).conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = F.xxhash64(F.lit(seed), doc_id, text)
    range_key = F.struct(
        F.col(source).alias("source"),
        F.shiftright(sort_key, 64 - num_ranges.bit_length()).alias("range"),
    )
    size = word_count(text_or_empty(text))

    range_sizes = docs.groupBy(range_key.alias("key")).agg(F.sum(size).alias("size"))
    range_offsets = _compute_range_offsets(
        materialize(range_sizes, "mix-ranges"), weights, share, max_epochs
    )
    preceding_rows = (
        Window.partitionBy(key_col)
        .orderBy(f"{doc_col}.order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = docs.withColumns(
        {
            key_col: range_key,
            doc_col: F.struct(sort_key.alias("order"), size.alias("size")),
        }
    )
    with_offsets = keyed.withColumn(
        plan_col, F.zeroifnull(F.sum(f"{doc_col}.size").over(preceding_rows))
    )
    # The join key matches the window's partition key, so the documents are shuffled only once.
    joined = with_offsets.join(
        range_offsets.select(
            F.col("key").alias(key_col), F.struct("*").alias(range_col)
        ),
        key_col,
        "left",
    ).drop(key_col)

    size = F.col(f"{doc_col}.size")
    source_size = F.col(f"{range_col}.source_size")
    target = F.col(f"{range_col}.target")
    budget = F.round(target).cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    remaining_budget = (
        budget % epoch_size - F.col(f"{range_col}.before") - F.col(plan_col)
    )
    taken = F.call_function("div", budget, epoch_size) * size + F.least(
        F.greatest(remaining_budget, F.lit(0)), size
    )
    return (
        joined.withColumn(
            plan_col, F.struct(size, source_size, target, taken.alias("taken"))
        ).drop(doc_col, range_col),
        plan_col,
    )


def _compute_range_offsets(
    range_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return each hash range's word offset within its source (`before`), along with the source's size and target."""
    sources = range_sizes.groupBy(F.col("key.source").alias("key")).agg(
        F.sum("size").alias("source_size")
    )
    preceding_rows = (
        Window.partitionBy("key.source")
        .orderBy("key.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = range_sizes.select(
        "key", F.zeroifnull(F.sum("size").over(preceding_rows)).alias("before")
    )
    return materialize(
        join_results(
            offsets,
            F.col("key.source"),
            _compute_targets(sources, weights, share, max_epochs),
        ),
        "mix-budgets",
    )


def _compute_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by closed-form water-filling. The sort runs in one task, but has only one row per source.

    Sources saturate in order of capacity-to-weight ratio. Assuming that all sources before a given one are saturated
    gives a candidate level (words per unit of weight) for the rest. The true level is the maximum of these candidates.
    """
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("key").eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        position = F.row_number().over(Window.orderBy(F.asc_nulls_last("key"))) - 1
        weight = F.lit([float(weight) for weight in weights])[position % len(weights)]
    capacity = F.col("source_size") * float(max_epochs)
    saturation_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "key"
    )
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(all_rows) * float(
        share
    ) - F.zeroifnull(F.sum(capacity).over(preceding_rows))
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_budget, remaining_weight)
    ).otherwise(0.0)
    levels = sources.withColumn("weight", weight).withColumn("level", level)
    target = F.least(capacity, F.col("weight") * F.max("level").over(all_rows))
    return levels.select("key", "source_size", target.alias("target"))

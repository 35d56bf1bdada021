"""Size-limited batching on a cursor column. Rows with the same cursor value always stay in one batch.

The next read starts strictly after the saved cursor value, so splitting a tie would skip its remaining rows.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.running import total_before, with_running_aggregates
from tiffin.workspace import cut_lineage

# Pickle the per-block functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_batch_end(df: DataFrame, cursor: str, limit: int, id_col: str):
    """Return the cursor value of the `limit`-th oldest row, the maximum if there are fewer rows, or None if empty.

    Rows are deduplicated on `cursor` and `id_col`. No task keeps more than `limit` values.
    """
    oldest = (
        df.select(*dict.fromkeys([cursor, id_col]))
        .distinct()
        .select(cursor)
        .orderBy(cursor)
        .limit(limit)
    )
    return oldest.agg(F.max(cursor)).first()[0]


def next_batch(df: DataFrame, cursor: str, limit: int, id_col: str) -> DataFrame:
    """Return the `limit` oldest rows, including ties on the last cursor value."""
    return df.where(F.col(cursor) <= literal(get_batch_end(df, cursor, limit, id_col)))


def compute_batch_boundaries(
    sizes: DataFrame, cursor: str, limit: int, batches_per_block: int = 100
) -> DataFrame:
    """Compute the batch boundaries that repeated `next_batch` calls would produce over the whole input.

    `sizes` has one row per `cursor` value, with its row count in `size`. The result has one row per
    batch, with its last cursor value and the cumulative row count in `drained`.

    Each batch starts where the previous one ended, forming a chain. To distribute the traversal, the chain is
    split into blocks of `batches_per_block * limit` rows, each with at most `limit` entry points. Entry points
    are mapped to their exits in parallel, the compressed chain is solved recursively, and each block is then
    traversed from its actual entry point. No task holds more than `batches_per_block * limit` rows.
    """
    row_end = F.col("before") + F.col("size")
    with_offsets = with_running_aggregates(
        sizes, [], [cursor], before=total_before(F.col("size"))
    )
    total_rows = sizes.agg(F.sum("size")).first()[0] or 0
    nodes = with_offsets.select(
        cursor,
        "before",
        row_end.alias("drained"),
        F.least(row_end + limit, F.lit(total_rows)).alias("target"),
    )
    chain = _traverse_chain(
        nodes.drop(cursor),
        min(limit, total_rows),
        limit * batches_per_block,
        batches_per_block,
        total_rows,
    )
    return nodes.join(chain, "drained", "left_semi").select(cursor, "drained")


def _traverse_chain(
    nodes: DataFrame, limit: int, block_size: int, growth_factor: int, total_rows: int
) -> DataFrame:
    """Return the nodes on the chain that starts at row number `limit`.

    A node covers the row numbers in (`before`, `drained`] and points to row number `target`.
    """
    blocks = nodes.withColumn("block", F.expr(f"(drained - 1) div {block_size}"))

    def compress_block(block: pd.DataFrame) -> pd.DataFrame:
        return _compress_paths(limit, block)

    if total_rows <= block_size:
        flagged = blocks.withColumn(
            "is_entry", F.lit(limit).between(F.col("before") + 1, F.col("drained"))
        )
    else:
        blocks = cut_lineage(blocks)
        compressed = blocks.groupBy("block").applyInPandas(compress_block, nodes.schema)
        entries = _traverse_chain(
            compressed, limit, block_size * growth_factor, growth_factor, total_rows
        ).withColumn("is_entry", F.lit(True))
        flagged = blocks.join(entries, "drained", "left").fillna({"is_entry": False})
    return flagged.groupBy("block").applyInPandas(_traverse_block, "drained bigint")


def _find_successors(block: pd.DataFrame) -> np.ndarray:
    """Return each node's successor index in a sorted block, or its own index if the chain exits or ends there."""
    successors = np.searchsorted(block["drained"], block["target"])
    return np.where(successors < len(block), successors, np.arange(len(block)))


def _compress_paths(limit: int, block: pd.DataFrame) -> pd.DataFrame:
    """Return the block's possible entry nodes, each pointing directly to the row where its chain exits the block."""
    block = block.sort_values("drained")
    exit_idx = _find_successors(block)
    while not np.array_equal(exit_idx, exit_idx[exit_idx]):
        exit_idx = exit_idx[exit_idx]
    block["target"] = block["target"].to_numpy()[exit_idx]
    return block.loc[
        block["before"] < block["before"].iloc[0] + limit,
        ["before", "drained", "target"],
    ]


def _traverse_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("drained")
    successors = _find_successors(block)
    visited = list(np.flatnonzero(block["is_entry"])[:1])
    while visited and successors[visited[-1]] != visited[-1]:
        visited.append(successors[visited[-1]])
    return block.iloc[visited][["drained"]]

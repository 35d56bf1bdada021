"""Cosine nearest-neighbour search using one vantage-point tree per shard.

Vectors are hash-partitioned into shards, so dense clusters and heavily duplicated vectors cannot cause skew. Queries
are hash-partitioned into blocks. Each task searches one shard for one block, and Spark keeps the top k per query.

Cross joining all shards and blocks at once would fill the disks with replicated data, so pairs are scheduled in
round-robin waves. Each wave shuffles about twice the larger side, materializes its top k and frees its shuffle files.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.frames import materialize, materialize_sequentially
from tiffin.llm.vantage_tree import VantageTree

# Number of vector components a task holds per shard and per query block: 8 MB each.
SHARD_VALUES = 1 << 20

# Default to exact search. The recall lost with a larger factor depends on the data, so the caller must opt in.
RELAXATION = 1.0

# Limit rows per file, since Parquet would otherwise buffer 100 rows before its first size check.
_TREES_PER_FILE = 4

_INDEX_SCHEMA = "dimension int, shard long, ids array<long>, vectors array<double>, vantages array<long>, radii array<double>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = SHARD_VALUES,
    leaf_size: int = 64,
) -> DataFrame:
    """Build a vector index as a DataFrame with one tree per row, which can be saved and reused across searches.

    Ids must be integers. Rows with a null id are skipped, as are vectors that are null, empty, zero, or contain a null
    or non-finite component. Rows are deduplicated; different vectors with the same id are separate candidates.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must hold at least two vectors.")

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(
            shard["id"].to_numpy(),
            _to_matrix(shard["vector"], key[0].as_py()),
            leaf_size,
        )
        arrays = {name: [values.ravel()] for name, values in vars(tree).items()}
        return pa.table({"dimension": [key[0]], "shard": [key[1]], **arrays})

    sharded_df = _assign_partitions(
        _filter_valid_vectors(df, id_col, vector_col), shard_values, "shard"
    )
    trees_df = sharded_df.groupBy("dimension", "shard").applyInArrow(
        build_tree, _INDEX_SCHEMA
    )
    return materialize_sequentially(
        [trees_df], "vector-index", rows_per_file=_TREES_PER_FILE
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and cosine `score` (double).

    A `relaxation` of 1 is exact search; larger values prune more and may miss neighbours. Ties go to the smaller id. A
    query is compared only with vectors of the same dimension, excluding its own id, and returns all of them if there
    are fewer than `k`. Queries are filtered and deduplicated like indexed rows; different vectors with the same id
    share one result list. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1.")

    def search_shard(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _MATCH_SCHEMA.empty_table()
        dimension = key[0].as_py()
        query_ids = block["id"].to_numpy()
        ids, vantages, radii = (
            shard[name][0].values.to_numpy() for name in ("ids", "vantages", "radii")
        )
        tree = VantageTree(
            ids, _to_matrix(shard["vectors"], dimension), vantages, radii
        )
        top_k = tree.search(
            query_ids, _to_matrix(block["vector"], dimension), k, relaxation
        )
        valid_idx = np.nonzero(np.isfinite(top_k.scores))
        return pa.table(
            [query_ids[valid_idx[0]], top_k.ids[valid_idx], top_k.scores[valid_idx]],
            schema=_MATCH_SCHEMA,
        )

    blocks_df = materialize(
        _assign_partitions(
            _filter_valid_vectors(queries_df, id_col, vector_col), block_values, "block"
        ),
        "vector-queries",
    )
    n_shards = _aggregate_by_dimension(index_df, F.max("shard") + 1)
    n_blocks = _aggregate_by_dimension(blocks_df, F.max("block") + 1)
    waves = max(
        (
            min(n_shards[dim], n_blocks[dim])
            for dim in n_shards.keys() & n_blocks.keys()
        ),
        default=1,
    )

    def search_wave(wave: int) -> DataFrame:
        def replicate_and_group(
            df: DataFrame,
            partition_col: str,
            other_col: str,
            other_counts: dict[int, int],
        ) -> GroupedData:
            df = df.withColumn(
                other_col,
                F.explode(
                    partners(
                        F.col(partition_col),
                        _lookup_by_dimension(other_counts),
                        wave,
                        waves,
                    )
                ),
            )
            # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
            return df.toDF(*df.columns).groupBy("dimension", "shard", "block")

        cogrouped = replicate_and_group(index_df, "shard", "block", n_blocks).cogroup(
            replicate_and_group(blocks_df, "block", "shard", n_shards)
        )
        return _select_top_k(
            cogrouped.applyInArrow(search_shard, from_arrow_schema(_MATCH_SCHEMA)), k
        )

    return _select_top_k(
        materialize_sequentially(map(search_wave, range(waves)), "neighbours"), k
    )


def partners(
    partition_id: Column, other_count: Column, wave: int, waves: int
) -> Column:
    """Return the other side's partition ids paired with `partition_id` in `wave`. Each pair is in exactly one wave."""
    first_id = F.pmod(wave - partition_id, F.lit(waves))
    return F.when(
        first_id < other_count, F.sequence(first_id, other_count - 1, F.lit(waves))
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.isnotnull(value) & (F.abs(value) < float("inf"))

    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_valid = (
        F.isnotnull("id")
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda value: value != 0)
    )
    return typed_df.where(is_valid).withColumn("dimension", F.size("vector"))


def _assign_partitions(
    vectors_df: DataFrame, values_per_partition: int, partition_col: str
) -> DataFrame:
    """Deduplicate rows and assign hash partitions per dimension. For sizing, a vector counts as at least 32 values."""
    n_partitions = _aggregate_by_dimension(
        vectors_df,
        F.ceil(F.sum(F.greatest("dimension", F.lit(32))) / values_per_partition),
    )
    return vectors_df.distinct().withColumn(
        partition_col,
        F.pmod(F.xxhash64("id", "vector"), _lookup_by_dimension(n_partitions)),
    )


def _aggregate_by_dimension(df: DataFrame, agg_expr: Column) -> dict[int, int]:
    """Collect `agg_expr` per vector dimension. The result is small, as a table usually has only one dimension."""
    return dict(df.groupBy("dimension").agg(agg_expr).collect())


def _lookup_by_dimension(values_by_dimension: dict[int, int]) -> Column:
    map_args = (F.lit(value) for pair in values_by_dimension.items() for value in pair)
    return F.create_map(*map_args).cast("map<int, long>")[F.col("dimension")]


def _to_matrix(list_array: pa.ChunkedArray, dimension: int) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(-1, dimension)

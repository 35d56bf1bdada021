"""Find candidate groups of texts that share a PartEnum signature, without enumerating pairs.

Each text is identified by its hash, `node`. Texts with the same signature form a bucket, identified by its smallest
node, the `pivot`. Buckets with the same pivot merge into one candidate group, so near-duplicates that share hundreds of
signatures share only a few groups. Prefix filtering then prunes each text from as many of its largest buckets as the
scheme allows, which removes candidates that share only boilerplate.

A corpus has about as many signatures as words, and nearly all are unique, so they are shuffled as packed arrays, one
per batch and shard. A shard covers a range of positions in one band, so a text sends many signatures to each of a few
shards. Hot signatures that would skew a shard are detected up front and resolved map-side.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.hash_arrays import FrequentEntries
from tiffin.llm.partenum import PartEnum
from tiffin.llm.shingles import ShingleSets
from tiffin.llm.words import as_binary, as_lists, offsets, run_starts
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch

# The number of signatures that one task matches at a time.
SIGNATURES_PER_SHARD = 1_600_000

# Sample one in this many texts to detect hot signatures and bands. This affects work distribution, not the result.
_PROBE_SAMPLE_INTERVAL = 16

_MAX_CACHED_TEXTS = 1 << 19

# `count` is the number of a text's buckets with this `pivot` and `crowding` (log2-scale bucket size), in its own band
# or the one `below`. A row with a null pivot instead holds the text's `size` and its negated count of prunable buckets.
_COUNTS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "below": pa.bool_(),
        "crowding": pa.int32(),
        "pivot": pa.int64(),
        "count": pa.int64(),
        "size": pa.int64(),
    }
)

# `nodes` is run-length encoded: `runs` gives the number of consecutive `signatures` that belong to each node.
_ARRAY_DTYPES = {"signatures": np.int32, "nodes": np.int64, "runs": np.int32}
_SHARDED_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        *_COUNTS_SCHEMA,
        *((name, pa.binary()) for name in _ARRAY_DTYPES),
    ]
)


def find_candidate_groups(
    texts_df: DataFrame, scheme: PartEnum, width: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return shingle set sizes (`node`, `size`) and candidate groups (`pivot`, `node`) for (`node`, `text`) rows.

    Any two similar sets are guaranteed to share at least one pivot.
    """
    sample_df = scratch.keep(
        texts_df.where(F.pmod("node", F.lit(_PROBE_SAMPLE_INTERVAL)) == 0)
    )
    shards_per_band = _estimate_shards_per_band(sample_df, scheme, width)
    hot_signatures = FrequentEntries(
        scratch.keep(_find_hot_signatures(sample_df, scheme, width)), ["count", "pivot"]
    )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _iter_distinct_shingle_sets(batches, width):
            for table in _shard_signatures(
                nodes, sets, scheme, hot_signatures, shards_per_band
            ):
                yield from _align_to_schema(table, _SHARDED_SCHEMA).to_batches()

    sharded_df = texts_df.mapInArrow(shard_batches, from_arrow_schema(_SHARDED_SCHEMA))
    counts_df = scratch.keep(
        sharded_df.groupBy("shard").applyInArrow(
            _match, from_arrow_schema(_COUNTS_SCHEMA)
        )
    )
    bucket_size_window = Window.partitionBy("node", "below").orderBy(
        F.desc_nulls_first("crowding"), "pivot"
    )
    filtered_df = counts_df.withColumn(
        "beyond_spare", F.sum("count").over(bucket_size_window)
    ).where("beyond_spare > 0")
    members_df = scratch.keep(filtered_df.select("pivot", "node").distinct())
    shared_pivots_df = members_df.groupBy("pivot").count().where("count > 1")
    sizes_df = (
        counts_df.where("pivot IS NULL AND NOT below").select("node", "size").distinct()
    )
    return scratch.keep(sizes_df), scratch.keep(
        lookup(members_df, shared_pivots_df, ["pivot"], "left_semi")
    )


def _iter_distinct_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ShingleSets]]:
    """Yield each batch's nodes and shingle sets, skipping texts this task has seen recently.

    Deduplication is best-effort: a missed duplicate only scales all of that text's counts by the same factor.
    """
    seen = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_TEXTS:
            seen.clear()
        unseen_rows = {
            node: row
            for row, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(unseen_rows)
        if unseen_rows:
            yield np.array(list(unseen_rows)), ShingleSets.of(
                batch["text"].take(list(unseen_rows.values())), width
            )


def _estimate_shards_per_band(
    sample_df: DataFrame, scheme: PartEnum, width: int
) -> np.ndarray:
    """Estimate how many shards each band needs to limit shard size and use every shuffle partition."""

    def count_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_distinct_shingle_sets(batches, width):
            for signatures in (
                scheme.signatures(sets, below) for below in (False, True)
            ):
                counts = np.bincount(signatures.bands[signatures.rows])
                yield pa.record_batch(
                    {
                        "band": np.arange(len(counts)),
                        "count": counts * _PROBE_SAMPLE_INTERVAL,
                    }
                )

    signatures_per_band = np.ones(scheme.band_count())
    for band, count in (
        sample_df.mapInArrow(count_signatures, "band long, count long")
        .groupBy("band")
        .sum("count")
        .collect()
    ):
        signatures_per_band[band] += count
    n_partitions = int(sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return np.ceil(
        signatures_per_band
        / min(SIGNATURES_PER_SHARD, signatures_per_band.sum() / n_partitions)
    ).astype(int)


def _find_hot_signatures(
    sample_df: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return signatures that repeat within a single batch of sampled texts, with an estimated `count` and a `pivot`."""

    def find_repeated_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _iter_distinct_shingle_sets(batches, width):
            band_signatures = [
                scheme.signatures(sets, below) for below in (False, True)
            ]
            table = pa.concat_tables(
                pa.table({"hash": signatures.values, "node": nodes[signatures.rows]})
                for signatures in band_signatures
            )
            buckets = table.group_by("hash", use_threads=False).aggregate(
                [("node", "count"), ("node", "min")]
            )
            yield from buckets.filter(pc.greater(buckets["node_count"], 1)).to_batches()

    buckets = sample_df.mapInArrow(
        find_repeated_signatures, "hash long, node_count long, node_min long"
    ).groupBy("hash")
    return buckets.agg(
        (F.sum("node_count") * _PROBE_SAMPLE_INTERVAL).alias("count"),
        F.min("node_min").alias("pivot"),
    )


def _shard_signatures(
    nodes: np.ndarray,
    sets: ShingleSets,
    scheme: PartEnum,
    hot_signatures: FrequentEntries,
    shards_per_band: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield a batch's signatures packed by shard, along with map-side counts, which can pass through any shard."""
    shard_offsets = offsets(shards_per_band)
    n_shards = shards_per_band.sum()
    chunks = []
    for below in (False, True):
        signatures = scheme.signatures(sets, below)
        below_flags = np.full(len(nodes), below)
        prunable_counts = {
            "node": nodes,
            "below": below_flags,
            "count": -signatures.spare,
            "size": sets.sizes,
        }
        yield pa.table({"shard": nodes % n_shards, **prunable_counts})
        hot_idx, counts, pivots = hot_signatures.matches(signatures.values)
        hot_counts = _count_collisions(
            nodes[signatures.rows[hot_idx]],
            below_flags[signatures.rows[hot_idx]],
            counts,
            pivots,
        )
        yield hot_counts.append_column(
            "shard",
            [
                (hot_counts["node"].to_numpy() * 3 + hot_counts["pivot"].to_numpy())
                % n_shards
            ],
        )

        n_signatures = np.diff(
            np.searchsorted(
                signatures.rows, np.arange(len(nodes) + 1, dtype=signatures.rows.dtype)
            )
        )
        shard_in_band = (
            signatures.positions
            * np.repeat(shards_per_band[signatures.bands].astype(float), n_signatures)
        ).astype(np.int32)
        # 31 bits make a signature nearly unique within its shard; a hash collision only adds a false-positive candidate.
        values = signatures.values.astype(np.int32) & -2 | below
        rows, shard_in_band, values = (
            np.delete(column, hot_idx)
            for column in (signatures.rows, shard_in_band, values)
        )
        starts = np.flatnonzero(run_starts(rows, shard_in_band))
        shard_ids = (
            shard_offsets[signatures.bands[rows[starts]]] + shard_in_band[starts]
        )
        chunks.append(
            (shard_ids, nodes[rows[starts]], np.diff(starts, append=len(rows)), values)
        )

    shard_ids, run_nodes, run_lengths, values = map(np.concatenate, zip(*chunks))
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    shard_starts = np.flatnonzero(run_starts(shard_ids[order]))
    counts, values = (
        np.diff(shard_starts, append=len(order)),
        as_lists(values, run_lengths).take(order).flatten().to_numpy(),
    )
    packed = {
        "signatures": as_binary(
            values, np.add.reduceat(run_lengths[order], shard_starts)
        ),
        "nodes": as_binary(run_nodes[order], counts),
        "runs": as_binary(run_lengths[order].astype(np.int32), counts),
    }
    yield pa.table({"shard": shard_ids[order[shard_starts]], **packed})


def _match(shard: pa.Table) -> pa.Table:
    """Count collisions in the shard's buckets that contain multiple distinct texts, and pass map-side counts through."""
    arrays = (
        np.frombuffer(b"".join(shard[name].drop_null().to_pylist()), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    )
    signatures, run_nodes, run_lengths = arrays
    nodes = np.repeat(run_nodes, run_lengths)
    sort_keys = signatures.astype(np.int64)
    sort_keys <<= 32
    sort_keys |= np.arange(len(nodes))
    sort_keys.sort()
    is_first = run_starts(sort_keys >> 33)
    sort_keys = sort_keys[~(is_first & np.roll(is_first, -1))]
    nodes = nodes[sort_keys & 0xFFFFFFFF]
    bucket_starts = np.flatnonzero(run_starts(sort_keys >> 33))
    bucket_sizes = np.diff(bucket_starts, append=len(nodes))
    pivots = np.minimum.reduceat(nodes, bucket_starts)
    is_collision = np.repeat(
        pivots != np.maximum.reduceat(nodes, bucket_starts), bucket_sizes
    )
    columns = (
        nodes,
        sort_keys >> 32 & 1 == 1,
        np.repeat(bucket_sizes, bucket_sizes),
        np.repeat(pivots, bucket_sizes),
    )
    passthrough = (
        shard.select(_COUNTS_SCHEMA.names)
        .filter(shard["node"].is_valid())
        .cast(_COUNTS_SCHEMA)
    )
    return pa.concat_tables(
        [
            passthrough,
            _align_to_schema(
                _count_collisions(*(column[is_collision] for column in columns)),
                _COUNTS_SCHEMA,
            ),
        ]
    )


def _count_collisions(
    nodes: np.ndarray, below: np.ndarray, bucket_sizes: np.ndarray, pivots: np.ndarray
) -> pa.Table:
    buckets = pa.table(
        {
            "node": nodes,
            "below": below,
            "crowding": np.frexp(bucket_sizes)[1],
            "pivot": pivots,
        }
    )
    counts = buckets.group_by(buckets.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "count"})


def _align_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Reorder the table's columns to match `schema`, filling missing columns with nulls."""
    return pa.concat_tables([schema.empty_table(), table], promote_options="default")

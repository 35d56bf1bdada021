"""Aggregate counts by hash across a corpus and return to each block of texts the sums for its hashes.

A corpus has nearly as many distinct n-grams as words, so one row per n-gram would be many times larger than the text.
Hashes are shuffled as arrays instead, one per block and shard, where a shard is a hash range. Each block pre-aggregates
its counts, so hot keys cause no skew. Sums are returned without their hashes, in the order that the block sent them.
"""

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.words import as_binary, as_lists, offsets, run_starts

# The number of hashes that one task aggregates at a time.
SHARD_HASHES = 1_000_000

# Counts are packed into one byte each. This sentinel means that the count is the next entry in `large`.
_OVERFLOW_MARKER = 255

_PACKED_SCHEMA = "block long, model long, shard long, small binary, large array<long>"
_COUNT_STAT_COLUMNS = ("once", "twice", "thrice", "four_times", "ever", "total")

# Takes a block and a range for the hash's top byte. Returns the matching hashes and one array per count type.
CountFunction = Callable[[dict, range], tuple[np.ndarray, Sequence[np.ndarray]]]


def sum_counts_by_hash(
    blocks: DataFrame,
    count: CountFunction,
    hashes: int,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Return packed sums for `blocks` (block, model) over one of `num_passes` hash ranges.

    `hashes` is an upper bound on the number of hashes in the blocks.

    Two hashes that differ only in the lowest bit are partners, and a block receives the sums of each hash's partner.
    Exactly one block owns each hash and also receives that hash's sum for the first count type. Each row includes
    statistics on its owned sums: how many equal 1 to 4 (`once` to `four_times`), how many are positive (`ever`), and
    their `total`.
    """
    num_shards = max(1, -(-hashes // (SHARD_HASHES * num_passes)))
    top_byte_range = range(
        256 * pass_index // num_passes, 256 * (pass_index + 1) // num_passes
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_loaded_objects()
        for block in (block for batch in batches for block in batch.to_pylist()):
            keys, counts = count(block, top_byte_range)
            if len(keys):
                order, group_starts = grouped(keys)
                keys = keys.take(order.take(group_starts))
                counts = np.stack(_sum_by_group(counts, order, group_starts), axis=1)
                shard_ids = ((keys >> 32) * (num_shards * num_passes) >> 32).astype(
                    np.int64
                ) + pass_index
                starts = np.flatnonzero(run_starts(shard_ids))
                sizes = np.diff(starts, append=len(keys))
                id_columns = {
                    name: np.full(len(starts), block[name])
                    for name in ("block", "model")
                }
                payload = {
                    "shard": shard_ids[starts],
                    **_pack_counts(counts, sizes),
                    "keys": as_binary(keys, sizes),
                }
                yield pa.record_batch(id_columns | payload)

    sharded = blocks.mapInArrow(route_to_shards, f"{_PACKED_SCHEMA}, keys binary")
    return sharded.groupBy("shard").applyInArrow(
        _aggregate_shard,
        ", ".join([_PACKED_SCHEMA, *(f"{name} long" for name in _COUNT_STAT_COLUMNS)]),
    )


def unpack_block_sums(
    packed_sums: pa.Table, num_distinct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's owned sums (first count type only) and partner sums, in the order of its distinct hashes."""
    values = _unpack_counts(packed_sums.sort_by("shard")).reshape(num_distinct, -1).T
    return values[0], values[1:]


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the unsigned hashes, and the start offset of each group of equal hashes."""
    packed_keys, index_bits = _sort_with_positions(keys)
    packed_keys &= (1 << index_bits) - 1
    order = packed_keys.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order.take(permutation)
        sorted_keys = sorted_keys.take(permutation)
    return order, np.flatnonzero(run_starts(sorted_keys))


def assign_group_ids(order: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash, given the output of `grouped`."""
    group_ids = np.empty(len(order), np.int64)
    increments = np.zeros(len(order), np.int64)
    increments[group_starts[1:]] = 1
    group_ids[order] = np.cumsum(increments, out=increments)
    return group_ids


@cache
def _freeze_loaded_objects() -> None:
    """Exclude imported libraries from the garbage collection that a Python worker runs after each short task."""
    gc.collect()
    gc.freeze()


def _sort_with_positions(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Replace the low bits of each hash with its index. Return the sorted values and the number of index bits."""
    # Sorting the high bits packed with the index is much faster than `argsort`, and leaves the hashes nearly sorted.
    index_bits = len(keys).bit_length()
    packed_keys = keys & np.uint64((1 << 64) - (1 << index_bits))
    packed_keys |= np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    return packed_keys, index_bits


def _find_repeated_or_paired(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes with a duplicate or partner in `keys`. May include rare false positives."""
    packed_keys, index_bits = _sort_with_positions(keys)
    same_prefix = np.zeros(len(keys) + 1, bool)
    same_prefix[1:-1] = packed_keys[1:] ^ packed_keys[:-1] < 1 << index_bits
    return (
        packed_keys.take(np.flatnonzero(same_prefix[1:] | same_prefix[:-1])).view(
            np.int64
        )
        & (1 << index_bits) - 1
    )


def _sum_by_group(
    counts: Sequence[np.ndarray], order: np.ndarray, group_starts: np.ndarray
) -> list[np.ndarray]:
    """Sum each count array over the groups from `grouped`, downcasting to the smallest dtype that fits."""
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[group_starts] = False
    duplicates = np.flatnonzero(is_duplicate)
    sums = []
    first_idx = order.take(group_starts)
    duplicate_idx = order.take(duplicates)
    group_ids = duplicates - np.arange(1, len(duplicates) + 1)
    for values in counts:
        group_sums = values.take(first_idx).astype(np.int64)
        np.add.at(group_sums, group_ids, values.take(duplicate_idx).astype(np.int64))
        sums.append(group_sums.astype(np.min_scalar_type(group_sums.max(initial=0))))
    return sums


def _aggregate_shard(shard: pa.Table) -> pa.Table:
    key_buffers = shard["keys"].to_pylist()
    keys = np.frombuffer(b"".join(key_buffers), np.uint64)
    sizes = np.fromiter(map(len, key_buffers), np.int64) // 8
    # Most hashes have no duplicate or partner. Their source block owns them and gets its count back unchanged.
    counts = _unpack_counts(shard).reshape(len(keys), -1).T
    shared_idx = _find_repeated_or_paired(keys)
    order, group_starts = grouped(keys.take(shared_idx))
    order = shared_idx.take(order)
    owner_idx = order.take(group_starts)
    sums = _sum_by_group(counts, order, group_starts)
    results = np.zeros((1 + len(sums), len(keys)), np.result_type(counts, *sums))
    results[0] = counts[0]
    results[0, shared_idx] = 0
    results[0, owner_idx] = sums[0]

    pair_starts = np.flatnonzero(~run_starts(keys.take(owner_idx) >> 1)) - 1
    partner_groups = np.full(len(owner_idx), -1)
    partner_groups[pair_starts], partner_groups[pair_starts + 1] = (
        pair_starts + 1,
        pair_starts,
    )
    partner_groups = np.repeat(partner_groups, np.diff(group_starts, append=len(order)))
    paired_idx = np.flatnonzero(partner_groups >= 0)
    target_idx = order.take(paired_idx)
    partner_groups = partner_groups.take(paired_idx)
    for partner_sums, group_sums in zip(results[1:], sums):
        partner_sums[target_idx] = group_sums.take(partner_groups)
    results = np.stack(list(results), axis=1)

    owned_sums = results[:, 0].copy()
    starts = offsets(sizes)[:-1]
    stat_inputs = (
        *(owned_sums == frequency for frequency in (1, 2, 3, 4)),
        owned_sums > 0,
        owned_sums,
    )
    stats = {
        name: np.add.reduceat(values, starts, dtype=np.int64)
        for name, values in zip(_COUNT_STAT_COLUMNS, stat_inputs)
    }
    return pa.table(
        {name: shard[name] for name in ("block", "model", "shard")}
        | _pack_counts(results, sizes)
        | stats
    )


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Pack `counts` in chunks of `sizes` rows. Most counts fit in one byte; the rest overflow into `large`."""
    values = counts.ravel()
    sizes = sizes * counts.shape[1]
    overflow_idx = np.flatnonzero(values >= _OVERFLOW_MARKER)
    return {
        "small": as_binary(
            np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8), sizes
        ),
        "large": as_lists(
            values[overflow_idx].astype(np.int64),
            np.diff(np.searchsorted(overflow_idx, offsets(sizes))),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    small = np.frombuffer(b"".join(rows["small"].to_pylist()), np.uint8)
    large = rows["large"].combine_chunks().flatten().to_numpy()
    values = small.astype(np.min_scalar_type(large.max(initial=0)))
    values[small == _OVERFLOW_MARKER] = large
    return values

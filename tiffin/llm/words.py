"""Vectorized tokenization of Arrow batches. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.shapes import compute_word_shapes

WHITE_SPACE = r"\x20\x09-\x0D"

# The seed used by Spark's `xxhash64`, so that hashes computed in Python match those computed in Spark SQL.
_SPARK_SEED = 42

# `word_hashes` hashes words up to this length in vectorized 8-byte chunks. Longer words are hashed individually.
_SHORT_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(9)], np.uint64
).view(np.int64)


@dataclass
class Words:
    """Dictionary-encoded words in text order: `codes` index into `distinct`; `counts` holds each text's word count."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize non-null texts. `lower` lowercases A-Z only."""
        data, _, lengths, counts = _locate_words(
            pc.ascii_lower(texts) if lower else texts
        )
        buffers = [
            None,
            pa.py_buffer(offsets(lengths)),
            pa.py_buffer(data.translate(None, b" \t\n\v\f\r")),
        ]
        encoded = (
            pa.Array.from_buffers(pa.large_string(), len(lengths), buffers)
            .cast(texts.type)
            .dictionary_encode()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return self._hashes

    def shapes(self) -> np.ndarray:
        """Return the shape of each distinct word."""
        return compute_word_shapes(self.distinct)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, matching Spark's `xxhash64`."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings, repeat(_SPARK_SEED)), np.uint64
    ).view(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in order, and the word count of each text.

    Faster than `Words`, but the hashes are not compatible with `hash_strings`.
    """
    data, starts, lengths, counts = _locate_words(texts)
    windows = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths * 0x5851F42D4C957F2D
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = hash_strings(
        pa.array(
            [data[start : start + length] for start, length in spans], pa.large_binary()
        )
    )
    return hashes, counts


def _locate_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, each word's start offset and length, and each text's word count."""
    texts = texts.cast(pa.large_binary())
    _, offset_buf, data_buf = texts.buffers()
    bounds = (
        np.frombuffer(offset_buf, np.int64, len(texts) + 1, 8 * texts.offset)
        if len(texts)
        else np.zeros(1, np.int64)
    )
    data = bytes(memoryview(data_buf or b"")[bounds[0] : bounds[-1]])
    bounds = bounds - bounds[0]
    byte_values = np.frombuffer(data, np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    np.logical_and(
        byte_values != 0x20, byte_values - 0x09 > 0x0D - 0x09, out=in_word[1:-1]
    )
    mid_word = in_word[:-1] & in_word[1:]
    mid_word[bounds] = False
    starts = np.flatnonzero(in_word[1:] ^ mid_word)
    return (
        data,
        starts,
        np.flatnonzero(in_word[:-1] ^ mid_word) - starts,
        np.diff(np.searchsorted(starts, bounds)),
    )


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_positions(counts: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(counts.sum()) - np.repeat(offsets(counts)[:-1], counts)


def earlier(
    values: np.ndarray, counts: np.ndarray, lag: int, fill_value: int
) -> np.ndarray:
    """Shift values by `lag` positions within each run, padding the start of the run with `fill_value`."""
    shifted = np.roll(values, lag)
    starts = offsets(counts)[:-1]
    for position in range(lag):
        shifted[starts[counts > position] + position] = fill_value
    return shifted


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum of each run as a float, or 0 for an empty run."""
    sums = np.zeros(len(counts))
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets(counts)[:-1][non_empty], dtype=np.float64
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return is_start


def as_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group the values into one Arrow list per run."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(counts), pa.int32()), pa.array(values)
    )


def as_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each run into a binary value, which Spark copies in bulk rather than element by element."""
    byte_offsets = pa.array(offsets(counts) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def count_words(texts: DataFrame, lower: bool = False) -> DataFrame:
    """Return the `count` of each `word` per group, given rows with an integer `group` and a `text`."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"], lower)
            groups = np.repeat(batch["group"].to_numpy().astype(np.int64), words.counts)
            packed_keys, counts = np.unique(
                groups << 32 | words.codes, return_counts=True
            )
            word_strings = words.distinct.take(packed_keys & 0xFFFFFFFF)
            yield pa.record_batch(
                {"group": packed_keys >> 32, "word": word_strings, "count": counts}
            )

    partial_counts = texts.mapInArrow(
        count_per_batch, "group long, word string, count long"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))

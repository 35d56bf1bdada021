"""Byte-level byte-pair encoding (BPE) and decoding from a rank table, vectorized over padded matrices.

The distinct pieces of a batch are bucketed by length. At each step, every row of a bucket's matrix merges its leftmost
lowest-rank pair, looked up in a hash table. The matrix then shrinks by one column and finished rows are dropped.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import prepare, text_or_empty, with_fields
from tiffin.llm.words import as_lists, offsets, mix64

# The standard pre-tokenization pattern for byte-level BPE. It splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256)
_NO_RANK = np.iinfo(np.int32).max


class PairRanks:
    """An open-addressing hash table that maps a pair of adjacent tokens to the rank of their concatenation."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._mask = (4 << len(merges).bit_length()) - 1
        self._pairs = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_RANK, np.int32)
        initial_slots = (
            mix64(np.array([pair for pair, _ in merges], np.int64)) & self._mask
        )
        for (pair, rank), slot in zip(merges, initial_slots.tolist()):
            while self._pairs[slot] >= 0:
                slot = (slot + 1) & self._mask
            self._pairs[slot], self._ranks[slot] = pair, rank

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `_NO_RANK` if it cannot be merged."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = mix64(pairs) & self._mask
        pending = np.arange(len(pairs))
        while len(pending):
            stored_pairs = self._pairs[slots[pending]]
            pending = pending[(stored_pairs >= 0) & (stored_pairs != pairs[pending])]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots].reshape(left.shape)


class ByteBpe:
    """A byte-level BPE tokenizer whose token ids are their ranks. The vocabulary must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = PairRanks(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        matches = [self._pattern.findall(text) for text in texts.to_pylist()]
        pieces = (
            pa.array(chain.from_iterable(matches), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets(np.fromiter(map(len, matches), int))), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        starts = pa.array(
            offsets(pc.list_value_length(ids).fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                starts, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary becomes one token, even if merging would not produce it."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _WIDTHS[-1]
        token_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (vocab_ids >= 0, (vocab_ids < 0) & ~is_long, (vocab_ids < 0) & is_long),
        )
        encoded = [
            as_lists(vocab_ids[token_idx], np.ones(len(token_idx), int)),
            self._merge_pieces(pieces.take(short_idx)),
            pa.array(
                [
                    self._merge_long(piece)
                    for piece in pieces.take(long_idx).to_pylist()
                ],
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([token_idx, short_idx, long_idx]))
        )

    def _merge_pieces(self, pieces: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        starts = offsets(lengths)
        ids = self._byte_ids[
            np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        buckets = np.searchsorted(_WIDTHS, lengths)
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(lengths[rows].max() + 1)
            data_mask = columns < lengths[rows, None]
            flat_idx = (starts[rows, None] + columns)[data_mask]
            matrix = np.full(data_mask.shape, _NO_RANK, np.int32)
            matrix[data_mask] = ids[flat_idx]
            ids[flat_idx] = self._merge_matrix(matrix)[data_mask]
        is_token = ids != _NO_RANK
        return as_lists(ids[is_token], np.diff(offsets(is_token)[starts]))

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. Rows end with at least one `_NO_RANK` pad, also the sentinel at index -1."""
        merged = np.full_like(ids, _NO_RANK)
        source_rows = np.arange(len(ids))
        ranks = self._pair_ranks.of(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            merge_idx = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), merge_idx]
            can_merge, width = min_ranks != _NO_RANK, ids.shape[1]
            merged[source_rows[~can_merge], :width] = ids[~can_merge]
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_idx[:, None] + 1
            )
            source_rows, merge_idx, min_ranks = (
                source_rows[can_merge],
                merge_idx[can_merge],
                min_ranks[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(merge_idx), width - 1)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(merge_idx))
            ids[rows, merge_idx] = min_ranks
            ranks[rows, merge_idx] = self._pair_ranks.of(
                min_ranks, ids[rows, merge_idx + 1]
            )
            ranks[rows, merge_idx - 1] = self._pair_ranks.of(
                ids[rows, merge_idx - 1], min_ranks
            )
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode an oversized piece in chunks to avoid quadratic time, then re-merge across the chunk boundaries.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. A boundary is therefore
        resolved once re-encoding a window around it leaves the window's first and last tokens unchanged.
        """

        @cache
        def reencode(window: tuple[int, ...]) -> list[int]:
            return self._merge_pieces(
                self.decode(pa.array([window]))
            ).values.to_pylist()

        chunks = [
            piece[start : start + _WIDTHS[-1]]
            for start in range(0, len(piece), _WIDTHS[-1])
        ]
        ids, *remaining_chunks = self._merge_pieces(
            pa.array(chunks, pa.binary())
        ).to_pylist()
        for chunk_ids in remaining_chunks:
            radius = 1
            while True:
                radius *= 2
                reencoded = reencode((*ids[-radius:], *chunk_ids[:radius]))
                is_left_stable = radius >= len(ids) or reencoded[0] == ids[-radius]
                if is_left_stable and (
                    radius >= len(chunk_ids) or reencoded[-1] == chunk_ids[radius - 1]
                ):
                    break
            ids[-radius:] = reencoded + chunk_ids[radius:]
        return ids


def encode(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """Tokenize each full text into a `token_ids` column, replacing any existing column of that name.

    Null and empty texts produce empty arrays, and there are no special tokens. All rows are preserved without a
    shuffle, and only the tokenizer is sent to the executors. Runtime is linear in text length, even for one long word.
    """
    prepare(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.encode, batches)

    return docs.withColumn("token_ids", encode_batches(text_or_empty(text)))


def decode(df: DataFrame, tokenizer: ByteBpe, ids: str = "token_ids") -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing column of that name.

    The result is null if the array is null or has a null or unknown id. It is binary because ids may end mid-character.
    """
    prepare(df.sparkSession)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    return df.withColumn("decoded", decode_batches(ids))


def encode_and_decode(
    docs: DataFrame, tokenizer: ByteBpe, text: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single UDF, using one Python process per task instead of two."""
    prepare(docs.sparkSession)

    @F.arrow_udf("struct<token_ids array<int>, decoded binary>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(tokenizer.encode, batches):
            yield pa.StructArray.from_arrays(
                [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
            )

    return with_fields(docs, round_trip(text_or_empty(text)))

"""Tokenize a corpus once and store it as blocks that are reused for model counting and text scoring.

A block holds the texts in a batch that share a language and one half of the duplicate groups. It stores the hash and
shape of each distinct word and a word code per position. Word strings are stored separately, and only until a
vocabulary is selected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.words import Words, as_lists, offsets, run_starts
from tiffin.workspace import ScratchPartitions, Scratch

# Bytes of text per pass of a step. Every pass scans all blocks, so beyond `MAX_PASSES` the passes get larger instead.
PASS_BYTES = 64 << 20
MAX_PASSES = 8

# Bytes of text per vocabulary shard and per block-reading task, respectively.
SHARD_BYTES = 16 << 20
_TASK_BYTES = 64 << 20

# Reserved codes in every block. Each text is padded with two start tokens and an end token. Singletons (words that
# occur once in a block) are listed last, in order of appearance, so they can all share one code.
START, _END, _SINGLE, _FIRST_WORD = range(4)

_VOCABULARY_PART = -1

# A row is either a block or a shard of its vocabulary: words (`spellings`) and frequencies (`times`) in counted texts.
_ROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("block", "half", "positions", "counted_texts", "shard"), pa.int64()
        ),
        **dict.fromkeys(("lang", "spellings"), pa.string()),
        **dict.fromkeys(("keys", "groups", "measures"), pa.list_(pa.int64())),
        **dict.fromkeys(("words", "shapes", "codes", "weights", "times"), pa.binary()),
    }
)

# Maps texts and their words to an integer matrix with one row per measure and one column per text.
MeasureFn = Callable[[pa.Array, Words], np.ndarray]


@dataclass
class BlockWords:
    """The equivalent of `Words` for a stored block, which has no word strings."""

    block: dict
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: dict) -> "BlockWords":
        """Build from a block's `words`, `shapes` and `codes`."""
        codes = padded_codes(block)
        return cls(
            block,
            codes[codes > _END],
            np.diff(np.flatnonzero(codes == _END), prepend=-1) - 3,
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return np.frombuffer(self.block["words"], np.int64)

    def shapes(self) -> np.ndarray:
        """Return the shape of each distinct word."""
        return decompress_ints(self.block["shapes"])


class WordBlocks:
    """Tokenized blocks built from the output of `distinct_texts`, stored in `part_count` partitions.

    A block lists the `keys`, `groups` and `measures` of its texts. Only the representative text of each duplicate
    group is counted: `weights` is 1 at the words and end tokens of those texts.
    """

    def __init__(
        self,
        texts: DataFrame,
        scratch: Scratch,
        measure_fn: MeasureFn | None = None,
        turn_bytes: int = PASS_BYTES,
    ):
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self._turns = min(MAX_PASSES, total_bytes // turn_bytes + 1)
        self.tasks = max(
            2 * texts.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _TASK_BYTES,
        )
        self.part_count = self.turns(0.6)
        self.parts = ScratchPartitions(
            scratch,
            F.coalesce(
                F.pmod("block", F.lit(self.part_count)), F.lit(_VOCABULARY_PART)
            ),
        )
        self.parts.add(
            _split_into_blocks(
                texts.coalesce(self.tasks), measure_fn, total_bytes // SHARD_BYTES + 1
            )
        )

    def turns(self, disk_factor: float) -> int:
        """Return the pass count for a step needing `disk_factor` times the usual disk space (1 for a small corpus)."""
        return 1 + round((self._turns - 1) * disk_factor)

    def read(self) -> DataFrame:
        """Return one row per block."""
        return self.parts.read().where("block IS NOT NULL").coalesce(self.tasks)

    def spellings(self) -> DataFrame:
        """Return vocabulary rows (`lang`, `shard`, `spellings`, `times`). A word always maps to the same shard."""
        return self.parts.read(_VOCABULARY_PART).select(
            "lang", "shard", "spellings", "times"
        )

    def drop_spellings(self) -> None:
        """Drop the vocabulary partition to free disk space."""
        self.parts.drop(_VOCABULARY_PART)


def frequent_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return each candidate `word` for the top `limit` of its integer `group`, with its total `count`.

    Words are ranked by descending count, then lexicographically. Every word is counted, and each shard returns its
    own top `limit`.
    """

    def get_top_words(shard: pa.Table) -> pa.Table:
        words = Words.of(shard["spellings"].combine_chunks())
        partial_counts = np.frombuffer(b"".join(shard["times"].to_pylist()), np.int32)
        counts = np.bincount(words.codes, partial_counts).astype(np.int64)
        groups = pa.repeat(shard["group"][0], len(counts))
        word_counts = pa.table(
            {"group": groups, "word": words.distinct, "count": counts}
        )
        candidates = word_counts.filter(counts >= np.sort(counts)[-limit:][0])
        return candidates.sort_by([("count", "descending"), ("word", "ascending")])[
            :limit
        ]

    return vocabulary.groupBy("group", "shard").applyInArrow(
        get_top_words, "group long, word string, count long"
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the blocks in Arrow batches as dicts."""
    return (block for batch in batches for block in batch.to_pylist())


def padded_codes(block: dict) -> np.ndarray:
    """Return each token's index into the block's `words`, including start and end tokens."""
    codes = decompress_ints(block["codes"]).astype(np.intp)
    vocab_size = len(block["words"]) // 8
    singleton_positions = np.flatnonzero(codes == _SINGLE)
    codes[singleton_positions] = np.arange(
        vocab_size - len(singleton_positions), vocab_size
    )
    return codes


def compress_ints(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a byte-width header followed by zstd-compressed byte planes."""
    downcast = values.astype(np.min_scalar_type(values.max()), order="C").ravel()
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(planes), 1
    )


def decompress_ints(packed: bytes) -> np.ndarray:
    """Decode integers encoded by `compress_ints`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = planes[-1].astype(f"u{packed[0]}")
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def _split_into_blocks(
    texts: DataFrame, measure_fn: MeasureFn | None, num_shards: int
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(run_starts(batch["kind"].to_numpy()))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                chunk = batch[start:end]
                words = Words.of(chunk["text"])
                is_counted = chunk["key"].to_numpy() == chunk["group"].to_numpy()
                measures = (
                    measure_fn(chunk["text"], words).ravel() if measure_fn else None
                )
                rows = [
                    _build_block(chunk, words, is_counted) | {"measures": measures},
                    *_shard_vocabulary(words, is_counted, num_shards),
                ]
                yield pa.RecordBatch.from_pylist(
                    [row | {"lang": chunk["lang"][0].as_py()} for row in rows],
                    _ROW_SCHEMA,
                )

    half = F.col("group").bitwiseAND(1)
    keyed = texts.select(
        "key",
        "group",
        "lang",
        "text",
        half.alias("half"),
        F.xxhash64("lang", half).alias("kind"),
    )
    return keyed.sortWithinPartitions("kind").mapInArrow(
        tokenize_batches, from_arrow_schema(_ROW_SCHEMA)
    )


def _build_block(texts: pa.RecordBatch, words: Words, is_counted: np.ndarray) -> dict:
    frequencies = np.bincount(words.codes)
    # Assign the smallest codes to the most frequent words for better compression.
    repeated = np.flatnonzero(frequencies > 1)
    repeated = repeated[np.argsort(-frequencies[repeated], kind="stable")]
    word_codes = np.full(len(frequencies), _SINGLE, np.int32)
    word_codes[repeated] = np.arange(len(repeated)) + _FIRST_WORD
    unpadded = word_codes.take(words.codes)
    vocab_order = np.concatenate([repeated, words.codes[unpadded == _SINGLE]])

    bounds = offsets(words.counts + 3)
    codes = np.full(bounds[-1], -1, np.int32)
    codes[bounds[:-1]], codes[bounds[:-1] + 1], codes[bounds[1:] - 1] = (
        START,
        START,
        _END,
    )
    codes[codes < 0] = unpadded
    return {
        "block": texts["key"][0].as_py(),
        "half": texts["half"][0].as_py(),
        "positions": len(codes),
        "counted_texts": int(is_counted.sum()),
        "keys": texts["key"].to_numpy(),
        "groups": texts["group"].to_numpy(),
        "words": np.concatenate(
            [np.arange(_FIRST_WORD), words.hashes()[vocab_order]]
        ).tobytes(),
        "shapes": compress_ints(
            np.concatenate([np.arange(_FIRST_WORD), words.shapes()[vocab_order]])
        ),
        "codes": compress_ints(codes),
        "weights": compress_ints(
            (np.repeat(is_counted, words.counts + 3) & (codes != START)).view(np.uint8)
        ),
    }


def _shard_vocabulary(
    words: Words, is_counted: np.ndarray, num_shards: int
) -> Iterator[dict]:
    """Hash-partition the distinct words of the counted texts, yielding a row of space-separated words per shard."""
    frequencies = np.bincount(words.codes[np.repeat(is_counted, words.counts)])
    codes = np.flatnonzero(frequencies)
    shard_ids = (words.hashes()[codes] % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    codes = codes[np.argsort(shard_ids, kind="stable")]
    sizes = np.bincount(shard_ids)
    shard_words = pc.binary_join(
        as_lists(words.distinct.take(codes).cast(pa.string()), sizes), " "
    ).cast(pa.binary())
    for shard, shard_frequencies in enumerate(
        np.split(frequencies[codes].astype(np.int32), offsets(sizes)[1:-1])
    ):
        if len(shard_frequencies):
            yield {
                "shard": shard,
                "spellings": shard_words[shard].as_py(),
                "times": shard_frequencies.tobytes(),
            }

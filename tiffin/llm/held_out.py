"""Held-out perplexity under full-vocabulary modified Kneser-Ney trigram models.

A full-vocabulary model overfits its training texts, so each language's duplicate groups are split into two folds (the
`half` column) and each fold is scored by the model trained on the other. No word or n-gram is pruned; all are
identified by 64-bit hashes.

Texts are tokenized once, into blocks of a single language and fold. For each order from trigrams down to unigrams,
`block_sums` aggregates the block counts and returns the opposite fold's totals to each block. The block that owns an
n-gram counts it towards the next lower order. On a large corpus each step runs in multiple passes, so only part of
its shuffle data is on disk at any time.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.block_sums import (
    assign_group_ids,
    grouped,
    unpack_block_sums,
    sum_counts_by_hash,
)
from tiffin.llm.frames import setting
from tiffin.llm.kneser_ney import discounts_from_counts
from tiffin.llm.word_blocks import (
    START,
    PASS_BYTES,
    WordBlocks,
    compress_ints,
    decompress_ints,
    padded_codes,
)
from tiffin.llm.words import mix64
from tiffin.operators.joins import lookup, union_by_name
from tiffin.workspace import ScratchPartitions, Scratch

# The vocabulary is open, so every hash is a possible word. If all unseen words shared one unknown token, each would be
# as likely as a rare known word, and gibberish would barely be penalized.
HASH_SPACE_SIZE = 2.0**64

# Relative disk pressure per n-gram order, when aggregating counts and when updating blocks with the sums. Blocks grow
# with each order processed and leave less free space, but a block has far fewer distinct unigrams than bigrams.
_AGGREGATION_SIZE_FACTORS = {3: 0.6, 2: 1.0, 1: 0.4}
_UPDATE_SIZE_FACTORS = {2: 1.6, 1: 1.0}

# A block is one row of up to a few megabytes. By default Spark batches thousands of rows in a repeatedly copied buffer.
_BLOCKS_PER_READ_BATCH = 2

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A block trains its `model` and is scored by its `scorer`. `weights` holds each position's contribution to the next
# order; at the unigram stage, it holds each distinct word's contribution.
_BLOCK_SCHEMA = (
    "block long, model long, scorer long, half long, language long, keys array<long>, "
    "words binary, codes binary, weights binary, trigrams binary, bigrams binary"
)
_SUM_COLUMNS = {3: "trigrams", 2: "bigrams"}


def compute_word_perplexities(
    texts: DataFrame, scratch: Scratch, turn_bytes: int = PASS_BYTES
) -> DataFrame:
    """Return the `word_perplexity` and scoring `model` for each `key` in the output of `distinct_texts`.

    An out-of-vocabulary word gets only its share of the discounted probability mass. A model with no training texts
    assigns every text a perplexity of `HASH_SPACE_SIZE`. `turn_bytes` affects disk usage but not the result.
    """
    return compute_block_perplexities(
        WordBlocks(texts, scratch, turn_bytes=turn_bytes), scratch
    )


def compute_block_perplexities(corpus: WordBlocks, scratch: Scratch) -> DataFrame:
    """Like `compute_word_perplexities`, but for an already tokenized corpus. Consumes the corpus's blocks."""
    with setting(
        scratch.spark,
        "spark.sql.parquet.columnarReaderBatchSize",
        str(_BLOCKS_PER_READ_BATCH),
    ):
        return _materialize_perplexities(corpus, scratch)


def _materialize_perplexities(corpus: WordBlocks, scratch: Scratch) -> DataFrame:
    def create_partitions(count: int) -> ScratchPartitions:
        return ScratchPartitions(scratch, F.pmod("block", F.lit(count)))

    corpus.drop_spellings()
    blocks = corpus.parts
    num_parts = corpus.part_count
    model_stats = []
    scores = []
    num_positions = blocks.read().agg(F.sum("positions")).first()[0] or 0
    for n in (3, 2, 1):
        num_passes = corpus.turns(_AGGREGATION_SIZE_FACTORS[n])
        next_num_parts = corpus.turns(_UPDATE_SIZE_FACTORS.get(n - 1, 0))
        sums = create_partitions(num_parts)
        updated_blocks = create_partitions(next_num_parts)
        for pass_index in range(num_passes):
            input_df = (
                _with_model_columns(blocks.read())
                .drop("keys", *_SUM_COLUMNS.values())
                .coalesce(corpus.tasks)
            )
            input_df = input_df if n > 1 else input_df.drop("codes")
            sums.add(
                sum_counts_by_hash(
                    input_df,
                    partial(_count_ngrams, n),
                    num_positions,
                    pass_index,
                    num_passes,
                ).coalesce(corpus.tasks)
            )
        model_stats.append(
            scratch.keep(
                _compute_model_stats(sums.read().coalesce(corpus.tasks), n).coalesce(
                    corpus.tasks
                )
            )
        )
        if n == 1:
            agg_exprs = (
                F.first(name, ignorenulls=True).alias(name)
                for name in ("order1", "order2", "order3")
            )
            stats_df = scratch.keep(
                union_by_name(model_stats)
                .groupBy("scorer")
                .agg(*agg_exprs)
                .coalesce(corpus.tasks)
            )
        for blocks_df, sums_df in zip(
            map(_with_model_columns, blocks.drain(num_parts)),
            sums.drain(num_parts),
            strict=True,
        ):
            sums_df = (
                sums_df.select("block", "shard", "small", "large")
                .coalesce(corpus.tasks)
                .groupBy("block")
            )
            if n > 1:
                cogrouped = blocks_df.groupBy("block").cogroup(sums_df)
                updated_blocks.add(
                    cogrouped.applyInArrow(
                        _make_block_updater(n), _BLOCK_SCHEMA
                    ).coalesce(corpus.tasks)
                )
                continue
            scorers_df = lookup(
                blocks_df.select("block", "scorer"), stats_df, ["scorer"], "left"
            )
            cogrouped = (
                blocks_df.join(scorers_df.drop("scorer"), "block")
                .groupBy("block")
                .cogroup(sums_df)
            )
            scored_df = cogrouped.applyInArrow(
                _score_block, "key long, model long, word_perplexity double"
            )
            scores.append(scratch.keep(scored_df.coalesce(corpus.tasks)))
        blocks, num_parts = updated_blocks, next_num_parts
    return union_by_name(scores)


def _with_model_columns(blocks: DataFrame) -> DataFrame:
    """Conform blocks to `_BLOCK_SCHEMA`, adding the columns that are missing before their first update."""
    if "model" in blocks.columns:
        return blocks
    return blocks.select(
        "block",
        F.xxhash64("lang", "half").alias("model"),
        F.xxhash64("lang", 1 - F.col("half")).alias("scorer"),
        "half",
        F.xxhash64("lang").alias("language"),
        *("keys", "words", "codes", "weights"),
        *(F.lit(b"").alias(name) for name in _SUM_COLUMNS.values()),
    )


def _word_hashes(block: dict) -> np.ndarray:
    """Return a language-specific hash for each word in the block."""
    # Multiply before the XOR, or the Spanish word "de" and the German word "es" would collide.
    hashes = (np.frombuffer(block["words"], np.uint64) * _HASH_MULTIPLIER).view(
        np.int64
    )
    return mix64(hashes ^ block["language"]).view(np.uint64)


def _rolling_hash(tokens: np.ndarray, n: int, multiplier: int) -> np.ndarray:
    """Compute the polynomial hash of the n tokens ending at each position, wrapping around at the start."""
    hashes = tokens
    for _ in range(1, n):
        prev_hashes = hashes
        hashes = np.empty_like(tokens)
        np.multiply(prev_hashes[:-1], multiplier, out=hashes[1:])
        np.multiply(prev_hashes[-1:], multiplier, out=hashes[:1])
        hashes += tokens
    return hashes


def _highest_bytes(word_hashes: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Compute the high byte of each n-gram hash separately, so a pass fully hashes only the n-grams in its range."""
    return _rolling_hash(
        (word_hashes >> 56).astype(np.uint8).take(codes), n, _HASH_MULTIPLIER & 0xFF
    )


def _finalize_hashes(
    block: dict, hashes: np.ndarray, high_bytes: np.ndarray
) -> np.ndarray:
    """Set each hash's high byte from `high_bytes` and its lowest bit to the block's fold."""
    hashes |= 1
    hashes ^= 1 - block["half"]
    hashes = hashes.astype("<u8", copy=False)
    hashes.view(np.uint8)[7::8] = high_bytes
    return hashes


def _unigram_hashes(block: dict) -> np.ndarray:
    return _word_hashes(block) >> 1 << 1 | block["half"]


def _ngram_hashes(block: dict, codes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each position, or of each distinct word when n = 1."""
    if n == 1:
        return _unigram_hashes(block)
    hashes = _word_hashes(block)
    return _finalize_hashes(
        block,
        _rolling_hash(hashes.take(codes), n, _HASH_MULTIPLIER),
        _highest_bytes(hashes, codes, n),
    )


def _indices_in_range(high_bytes: np.ndarray, wanted: range) -> np.ndarray:
    return np.flatnonzero((high_bytes >= wanted[0]) & (high_bytes <= wanted[-1]))


def _count_ngrams(
    n: int, block: dict, wanted: range
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash and adjusted count of each n-gram whose hash has its high byte in `wanted`.

    For n < 3, also return how many words follow it once, twice and three or more times, and the sum of their counts
    in excess of three.
    """
    if n == 1:
        word_hashes = _unigram_hashes(block)
        indices = _indices_in_range(word_hashes >> 56, wanted)
        return word_hashes.take(indices), [
            counts.take(indices)
            for counts in decompress_ints(block["weights"]).reshape(
                -1, len(word_hashes)
            )
        ]
    word_hashes, codes, weights = (
        _word_hashes(block),
        padded_codes(block),
        decompress_ints(block["weights"]),
    )
    high_bytes = _highest_bytes(word_hashes, codes, n)
    indices = _indices_in_range(high_bytes, wanted)
    raw_counts = weights.take(indices)
    ngram_hashes = word_hashes.take(codes.take(indices - (n - 1)))
    for offset in reversed(range(n - 1)):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes.take(codes.take(indices - offset))
    ngram_hashes = _finalize_hashes(block, ngram_hashes, high_bytes.take(indices))
    if n == 3:
        return ngram_hashes, [raw_counts]
    # Lower orders use continuation counts, but a bigram that starts a text has no predecessor and keeps its raw count.
    adjusted = np.where(codes.take(indices - 1) == START, raw_counts, raw_counts > 0)
    next_weights = np.roll(weights, -1).take(indices)
    return ngram_hashes, [
        adjusted,
        next_weights == 1,
        next_weights == 2,
        next_weights > 2,
        np.maximum(next_weights, 3) - 3,
    ]


def _count_unigrams(
    codes: np.ndarray, weights: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Compute the `_count_ngrams` statistics for every distinct word in a block from its bigram weights."""
    next_weights = np.roll(weights, -1)
    bin_ids = 4 * codes + np.minimum(next_weights, 3).astype(np.uint8)
    successor_counts = (
        np.bincount(bin_ids, minlength=4 * vocab_size).reshape(-1, 4).T[1:]
    )
    excess_indices = np.flatnonzero(next_weights > 3)
    adjusted = np.bincount(
        codes.take(np.flatnonzero(weights > 0)), minlength=vocab_size
    )
    return np.stack(
        [
            adjusted,
            *successor_counts,
            np.bincount(
                codes[excess_indices], next_weights[excess_indices] - 3, vocab_size
            ).astype(np.int64),
        ]
    )


def _compute_model_stats(answers: DataFrame, n: int) -> DataFrame:
    """Compute each model's order-n discounts, counts of counts (1, 2, 3+) and total count, keyed by `scorer`."""
    counts_of_counts = dict(
        enumerate(map(F.sum, ("once", "twice", "thrice", "four_times")), start=1)
    )
    tallies = F.array(
        counts_of_counts[1],
        counts_of_counts[2],
        F.sum("ever") - counts_of_counts[1] - counts_of_counts[2],
        F.sum("total"),
    )
    order_stats = F.struct(
        discounts_from_counts(counts_of_counts), tallies.alias("tallies")
    )
    return answers.groupBy(F.col("model").alias("scorer")).agg(
        order_stats.alias(f"order{n}")
    )


def _make_block_updater(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a UDF that adds the opposite fold's n-gram sums to a block and sets its weights to its owned counts."""

    def update_block(rows: pa.Table, answers: pa.Table) -> pa.Table:
        (block,) = rows.to_pylist()
        codes = padded_codes(block)
        sort_order, group_starts = grouped(_ngram_hashes(block, codes, n))
        owned_counts, sums = unpack_block_sums(answers, len(group_starts))
        weights = np.zeros(len(sort_order), owned_counts.dtype)
        weights[sort_order.take(group_starts)] = owned_counts
        if n == 2:
            weights = _count_unigrams(codes, weights, len(block["words"]) // 8)
        return pa.Table.from_pylist(
            [
                block
                | {
                    "weights": compress_ints(weights),
                    _SUM_COLUMNS[n]: compress_ints(sums),
                }
            ]
        )

    return update_block


def _score_block(rows: pa.Table, answers: pa.Table) -> pa.Table:
    (block,) = rows.to_pylist()
    codes = padded_codes(block)
    probability = np.full(len(codes), 1 / HASH_SPACE_SIZE)
    for n in (1, 2, 3) if block["order1"] else ():
        sort_order, group_starts = grouped(_ngram_hashes(block, codes, n))
        ngram_ids = assign_group_ids(sort_order, group_starts)
        discounts = np.array([0, *block[f"order{n}"]["discounts"]])
        sums = (
            decompress_ints(block[_SUM_COLUMNS[n]]).reshape(-1, len(group_starts))
            if n > 1
            else unpack_block_sums(answers, len(group_starts))[1]
        )
        if n == 1:
            ngram_ids = ngram_ids.take(codes)
            context_stats = np.array(block["order1"]["tallies"])[:, None]
            context_ids = 0
        discounted_counts = sums[0] - discounts.take(
            np.minimum(sums[0], 3).astype(np.intp)
        )
        backoff_mass = sum(map(np.multiply, discounts[1:], context_stats))
        # An unseen context backs off entirely to the lower order.
        is_unseen = context_stats[3] == 0
        probability *= (backoff_mass + is_unseen).take(context_ids)
        probability += discounted_counts.take(ngram_ids)
        probability /= (context_stats[3] + is_unseen).take(context_ids)
        if n < 3:
            context_stats = sums[1:].astype(np.float64, order="C")
            context_ids = np.roll(ngram_ids, 1)
            context_stats[3] += (
                context_stats[0] + 2 * context_stats[1] + 3 * context_stats[2]
            )

    text_starts = np.flatnonzero(codes == START)[::2]
    log_probs = np.add.reduceat(
        np.where(codes == START, 0, np.log10(probability)), text_starts
    )
    perplexities = 10 ** (-log_probs / (np.diff(text_starts, append=len(codes)) - 2))
    return pa.table(
        {
            "key": block["keys"],
            "model": [block["scorer"]] * len(text_starts),
            "word_perplexity": perplexities,
        }
    )

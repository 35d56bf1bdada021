"""Quality filtering: count-based heuristics reject short and repetitive texts, and perplexity bounds filter the rest.

High perplexity indicates unnatural word order for the language. Low perplexity indicates text more uniform than prose,
such as menus, all-caps text and lists of codes. The bounds are derived from each language's quartiles rather than
dropping a fixed fraction, so a clean corpus loses almost nothing.

Gibberish and wrong-language text can have the structure of prose, so a second perplexity is computed over the full
vocabulary. It has only an upper bound, because a valid text that shares passages with others scores very low.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.block_sums import grouped
from tiffin.llm.copies import distinct_texts, text_key
from tiffin.llm.frames import (
    join_results,
    unused_column_name,
    materialize,
    stored_steps,
)
from tiffin.llm.held_out import compute_block_perplexities
from tiffin.llm.kneser_ney import KneserNey
from tiffin.llm.word_blocks import BlockWords, WordBlocks, iter_blocks
from tiffin.llm.words import Words, run_ids, mix64, run_sums
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Bounds extend BAND_WIDTH interquartile ranges of log perplexity beyond the quartiles, and by at least MIN_BAND_FACTOR.
BAND_WIDTH = 3.0
MIN_BAND_FACTOR = 2.0

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess_quality(
    docs: DataFrame,
    model: KneserNey | None = None,
    band_width: float = BAND_WIDTH,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add quality metrics for each full text and a `kept` flag, replacing any columns with the same names.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one),
    `n_repeat_words` (words in repeated trigrams) and `perplexity`. `base_failed` flags texts that are too short or too
    repetitive. The remaining texts determine their language's `min_perplexity` and `max_perplexity`, and are kept if
    they fall within those bounds (inclusive). If no `model` is given, one is fitted on all of `docs`.

    A kept text's `word_perplexity` must also be at most `max_word_perplexity`. It comes from a full-vocabulary model
    fitted on the other half of the language's texts in `docs`; the bound uses the quartiles of that model's scores.

    Null and empty texts have no words and fail. A null language is treated as a separate language, and a language whose
    texts all fail has no bounds. Every row is returned and assessed by its text and language regardless of id, so
    duplicates get identical results. A group of duplicates and near-duplicates counts once in the models and bounds.
    """
    verdicts_df = _compute_verdicts(docs, model, band_width, text, lang)
    return join_results(docs, text_key(text, lang), verdicts_df)


def filter_by_quality(
    docs: DataFrame,
    model: KneserNey | None = None,
    band_width: float = BAND_WIDTH,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows that `assess_quality` flags as `kept`, with only their original columns."""
    flag_col = unused_column_name(docs, "kept")
    passed_df = (
        _compute_verdicts(docs, model, band_width, text, lang)
        .filter("kept")
        .select("key", F.col("kept").alias(flag_col))
    )
    return join_results(docs, text_key(text, lang), passed_df, "inner").drop(flag_col)


def _compute_verdicts(
    docs: DataFrame, model: KneserNey | None, band_width: float, text: str, lang: str
) -> DataFrame:
    with stored_steps(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        # Release the deduplication scratch space before the full-vocabulary counts need it.
        with Scratch(docs.sparkSession) as dedup_scratch:
            blocks = WordBlocks(
                distinct_texts(docs, text, lang, dedup_scratch),
                scratch,
                _compute_text_counts,
            )
        with Scratch(docs.sparkSession) as metrics_scratch:
            metrics_df = scratch.keep(
                _compute_metrics(
                    blocks, model or KneserNey.counted_in(blocks), metrics_scratch
                )
            )
        metrics_df = materialize(
            metrics_df.join(compute_block_perplexities(blocks, scratch), "key"),
            "quality",
        )

    base_passed_df = metrics_df.filter("NOT base_failed")
    word_bounds_df = materialize(
        _compute_outlier_bounds(
            base_passed_df, "word_perplexity", "model", band_width
        ).drop("min_word_perplexity"),
        "word-limits",
    )
    # Safe to broadcast: one row per language, and the model has at most 256 languages.
    joined_df = metrics_df.join(
        F.broadcast(
            _compute_outlier_bounds(
                base_passed_df, "perplexity", "language", band_width
            )
        ),
        "language",
        "left",
    )
    joined_df = lookup(joined_df, word_bounds_df, ["model"], "left")
    in_bounds = F.col("perplexity").between(
        F.col("min_perplexity"), F.col("max_perplexity")
    )
    passes_checks = (
        ~F.col("base_failed")
        & in_bounds
        & (F.col("word_perplexity") <= F.col("max_word_perplexity"))
    )
    return joined_df.select(
        "key",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_checks.alias("kept"),
        joined_df.colRegex("`.*perplexity`"),
    )


def _compute_metrics(
    blocks: WordBlocks, model: KneserNey, scratch: Scratch
) -> DataFrame:
    scorer = model.scorer

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            languages = np.full(len(block["keys"]), block["language"])
            key_columns = {
                "key": block["keys"],
                "group": block["groups"],
                "language": languages,
            }
            counts = dict(
                zip(
                    _COUNT_COLUMNS,
                    np.reshape(block["measures"], (len(_COUNT_COLUMNS), -1)),
                )
            )
            yield pa.record_batch(
                key_columns | counts | scorer.score(BlockWords.of(block), languages)
            )

    language = model.language("lang").alias("language")
    blocks_df = blocks.read().select(
        "keys", "groups", language, "measures", "words", "shapes", "codes"
    )
    schema_fields = [
        *(f"{name} long" for name in ("key", "group", "language", *_COUNT_COLUMNS)),
        scorer.COLUMNS,
    ]
    metrics_df = model.with_tails(
        scratch.keep(blocks_df.mapInArrow(score_batches, ", ".join(schema_fields)))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    perplexity = F.pow(F.lit(10), -F.col("log_probability") / (n_words + 1))
    return metrics_df.withColumns(
        {"base_failed": base_failed, "perplexity": perplexity}
    )


def _compute_outlier_bounds(
    metrics_df: DataFrame, metric_col: str, model: str, width: float
) -> DataFrame:
    deduped_df = metrics_df.groupBy(model, "group").agg(
        F.min_by(metric_col, "key").alias("perplexity")
    )
    # Rounding limits cardinality to a few thousand values, so exact quartiles stay cheap at any row count.
    quartiles = F.percentile(F.round(F.log10("perplexity"), 3), [0.25, 0.75])
    margin = F.greatest(
        (quartiles[1] - quartiles[0]) * width, F.lit(math.log10(MIN_BAND_FACTOR))
    )
    return deduped_df.groupBy(model).agg(
        F.pow(F.lit(10), quartiles[0] - margin).alias(f"min_{metric_col}"),
        F.pow(F.lit(10), quartiles[1] + margin).alias(f"max_{metric_col}"),
    )


def _compute_text_counts(texts: pa.Array, words: Words) -> np.ndarray:
    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return run_sums(word_values, words.counts).astype(np.int64)

    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(
            pc.utf8_length(words.distinct).to_numpy().take(words.codes)
        ),
        "n_symbols": np.fromiter(
            (len(text) - len(text.translate(None, SYMBOLS)) for text in encoded),
            np.int64,
        ),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, encoded), np.int64),
        "n_repeat_words": sum_per_text(_in_repeated_trigrams(words)),
    }
    return np.stack([counts[name] for name in _COUNT_COLUMNS])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_trigrams(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    text_ids = run_ids(words.counts).astype(np.int64)
    codes = words.codes.astype(np.int64)
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = (
        mix64(text_ids << 32 | codes)[:-2] ^ (codes[1:-1] << 32 | codes[2:])
    )[trigram_starts]
    order, group_starts = grouped(mix64(trigram_hashes).view(np.uint64))
    is_group_start = np.zeros(len(order), bool)
    is_group_start[group_starts] = True
    repeated_starts = trigram_starts[
        order[~is_group_start | ~np.roll(is_group_start, -1)]
    ]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask

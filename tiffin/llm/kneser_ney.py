"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), fitted per language with Spark.

Each language's most frequent words get their own token IDs, and all other words map to word-shape tokens. The model
therefore learns the structure of a language's text rather than its topics. N-grams are not pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.copies import distinct_texts, select_group_representatives, text_key
from tiffin.llm.frames import materialize, stored_steps
from tiffin.llm.hash_arrays import MAX_FREQUENT_ENTRIES, FrequentEntries, find
from tiffin.llm.saved_arrays import load_arrays, save_arrays
from tiffin.llm.shapes import NUM_SHAPES
from tiffin.llm.word_blocks import BlockWords, WordBlocks, iter_blocks, frequent_words
from tiffin.llm.words import Words, as_lists, earlier, offsets, run_starts, run_sums
from tiffin.operators.joins import lookup, union_by_name
from tiffin.workspace import Scratch

ORDER = 3

# A much larger vocabulary memorises heavily duplicated texts, which is only safe when scoring held-out data.
VOCABULARY_SIZE = 100

# Token 0 pads the unused positions of a lower-order n-gram or a context.
_START, _END, _FIRST_SHAPE = 1, 2, 3
_FIRST_WORD_ID = _FIRST_SHAPE + NUM_SHAPES
_TOKEN_BITS = 55
_MAX_LANGUAGES = 255

# Approximate number of n-grams a task aggregates before emitting partial counts.
_NGRAMS_PER_BATCH = 2_000_000


@dataclass
class NgramEncoder:
    """Encodes words as token IDs, and n-grams as collision-free hashes by bit-packing the language and token IDs."""

    order: int
    vocabulary_size: int
    word_hashes: np.ndarray
    word_tokens: np.ndarray

    @property
    def bits(self) -> int:
        """The number of bits per token."""
        return _TOKEN_BITS // self.order

    @property
    def outcomes(self) -> range:
        """The token IDs that can be predicted."""
        return range(_END, _FIRST_WORD_ID + self.vocabulary_size)

    def masks(self, n: int) -> tuple[int, int]:
        """Return the bitmasks that reduce a hash to its n-token suffix and to that suffix's context."""
        ngram_mask = -1 << _TOKEN_BITS | (1 << n * self.bits) - 1
        return ngram_mask, ngram_mask & -1 << self.bits

    def tokens(self, words: Words | BlockWords, language_ids: np.ndarray) -> np.ndarray:
        """Return the token IDs of all texts: one per word, plus an end-of-text token per text."""
        # If all texts share a language, only the distinct words need to be looked up.
        if len(np.unique(language_ids)) == 1:
            keys = words.hashes() ^ language_ids[0]
            shapes = words.shapes()
            codes = words.codes
        else:
            keys = words.hashes()[words.codes] ^ np.repeat(language_ids, words.counts)
            shapes = words.shapes()[words.codes]
            codes = slice(None)
        is_frequent, tokens = find(keys, self.word_hashes, self.word_tokens)
        tokens = np.where(is_frequent, tokens, _FIRST_SHAPE + shapes).astype(np.int64)[
            codes
        ]
        return np.insert(tokens, offsets(words.counts)[1:], _END)

    def grams(self, words: Words | BlockWords, language_ids: np.ndarray) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        tokens = self.tokens(words, language_ids)
        lengths = words.counts + 1
        hashes = np.repeat(language_ids, lengths) << _TOKEN_BITS | tokens
        for lag in range(1, self.order):
            hashes |= earlier(tokens, lengths, lag, _START) << lag * self.bits
        return hashes


@dataclass
class HeadScorer:
    """Scores texts on the executors using the head of the model: its most frequent entries, which are broadcast."""

    alphabet: NgramEncoder
    head: FrequentEntries

    COLUMNS = "log_probability double, tail array<long>"

    @classmethod
    def of(
        cls, encoder: NgramEncoder, entries: DataFrame, head_entries: int
    ) -> "HeadScorer":
        """Build a scorer that broadcasts at most `head_entries` of a model's entries."""
        return cls(encoder, FrequentEntries(entries, ["mass", "total"], head_entries))

    def score(self, words: Words | BlockWords, language_ids: np.ndarray) -> dict:
        """Return, per text, the log10 probability of the n-grams found in the head and the hashes of the rest.

        An n-gram's suffixes and contexts are at least as frequent as the n-gram, so if it is in the head, they are too.
        """
        hashes = self.alphabet.grams(words, language_ids)
        lengths = words.counts + 1
        unique_hashes, inverse = _unique_with_inverse(hashes)
        in_head, probability = self._probabilities(unique_hashes, self.alphabet.order)
        in_tail = ~in_head.take(inverse)
        return {
            "log_probability": run_sums(
                np.where(in_head, np.log10(probability), 0)[inverse], lengths
            ),
            "tail": as_lists(hashes[in_tail], run_sums(in_tail, lengths).astype(int)),
        }

    def _probabilities(
        self, ngrams: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each n-gram is in the head, and its probability. Shared suffixes are looked up only once."""
        if n == 1:
            probability = np.full(len(ngrams), 1 / len(self.alphabet.outcomes))
        else:
            suffixes, inverse = _unique_with_inverse(
                ngrams & self.alphabet.masks(n - 1)[0]
            )
            probability = self._probabilities(suffixes, n - 1)[1][inverse]
        in_head, discounted_count, _ = self.head.find(ngrams)
        has_context, backoff_mass, total = self.head.find(
            ngrams & self.alphabet.masks(n)[1]
        )
        return in_head, np.divide(
            discounted_count + backoff_mass * probability,
            total,
            out=probability,
            where=has_context,
        )


@dataclass
class KneserNey:
    """A fitted Kneser-Ney model.

    `entries` has one row per n-gram, where `mass` is its discounted count, and one row per context, with the `total`
    count of its n-grams and the `mass` discounted from them. Lower orders use continuation counts.
    """

    languages: list[str]
    entries: DataFrame
    scorer: HeadScorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        order: int = ORDER,
        vocabulary_size: int = VOCABULARY_SIZE,
        head_entries: int = MAX_FREQUENT_ENTRIES,
    ) -> "KneserNey":
        """Fit on one full text per group of exact and near duplicates in a language. Null text is treated as empty.

        The 255 languages with the most groups each get a model; the rest share one with the null language. At most
        256 vocabularies of `vocabulary_size` words, and `head_entries` entries, are therefore collected and broadcast.
        """
        with stored_steps(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
            texts = select_group_representatives(
                distinct_texts(docs, text, lang, scratch)
            )
            return cls.counted_on(texts, order, vocabulary_size, head_entries)

    @classmethod
    def counted_on(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        vocabulary_size: int = VOCABULARY_SIZE,
        head_entries: int = MAX_FREQUENT_ENTRIES,
    ) -> "KneserNey":
        """Like `fit`, but for already deduplicated rows with a `lang` column and a non-null `text` column."""
        texts = docs.withColumns(
            dict.fromkeys(("key", "group"), text_key("text", "lang"))
        )
        with stored_steps(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
            blocks = WordBlocks(
                texts.withColumn("lang", F.col("lang").cast("string")), scratch
            )
            return cls.counted_in(blocks, order, vocabulary_size, head_entries)

    @classmethod
    def counted_in(
        cls,
        blocks: WordBlocks,
        order: int = ORDER,
        vocabulary_size: int = VOCABULARY_SIZE,
        head_entries: int = MAX_FREQUENT_ENTRIES,
    ) -> "KneserNey":
        """Like `fit`, but for already tokenised texts whose word spellings are still available."""
        if order < 1 or _FIRST_WORD_ID + vocabulary_size > 1 << _TOKEN_BITS // order:
            raise ValueError(
                f"{order} tokens out of {vocabulary_size} do not fit into {_TOKEN_BITS} bits."
            )
        blocks_df = blocks.read()
        with stored_steps(blocks_df.sparkSession), Scratch(
            blocks_df.sparkSession
        ) as scratch:
            by_language = blocks_df.filter(
                "lang IS NOT NULL AND counted_texts > 0"
            ).groupBy("lang")
            by_language = by_language.agg(F.sum("counted_texts").alias("count"))
            languages = [
                row.lang
                for row in by_language.orderBy(F.desc("count"), "lang").take(
                    _MAX_LANGUAGES
                )
            ]
            language_id = _language_id(languages, "lang").alias("group")
            word_counts = frequent_words(
                blocks.spellings().select("*", language_id), vocabulary_size
            )
            encoder = _build_encoder(word_counts, order, vocabulary_size)
            ngram_counts = scratch.keep(
                _count_ngrams(blocks_df.select("*", language_id), encoder)
            )
            adjusted_counts = scratch.keep(
                _compute_adjusted_counts(ngram_counts, encoder)
            )
            entries = materialize(
                _apply_discounts(adjusted_counts, encoder), "ngram-model"
            )
        return cls(languages, entries, HeadScorer.of(encoder, entries, head_entries))

    def save(self, path: str) -> None:
        """Write the model to a new directory, so that a model fitted on trusted texts can score later crawls.

        The encoder is written last, so a partially saved model cannot be loaded.
        """
        encoder = self.scorer.alphabet
        self.entries.write.parquet(f"{path}/entries")
        save_arrays(
            self.entries.sparkSession,
            f"{path}/alphabet",
            languages=pa.array(self.languages, pa.string()),
            sizes=[encoder.order, encoder.vocabulary_size],
            hashes=encoder.word_hashes,
            tokens=encoder.word_tokens,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, head_entries: int = MAX_FREQUENT_ENTRIES
    ) -> "KneserNey":
        """Load a saved model, which gives the same scores as the original. Its entries remain backed by `path`."""
        arrays = load_arrays(spark, f"{path}/alphabet")
        entries = spark.read.parquet(f"{path}/entries")
        encoder = NgramEncoder(
            *arrays["sizes"].to_pylist(),
            arrays["hashes"].to_numpy(),
            arrays["tokens"].to_numpy(),
        )
        return cls(
            arrays["languages"].to_pylist(),
            entries,
            HeadScorer.of(encoder, entries, head_entries),
        )

    def language(self, lang: str) -> Column:
        """Return the language ID that selects the model for each row."""
        return _language_id(self.languages, lang)

    def with_tails(self, scored: DataFrame) -> DataFrame:
        """Add tail n-gram scores to `log_probability` in materialized `HeadScorer.score` rows with a unique `key`."""
        encoder = self.scorer.alphabet
        tails = scored.select("key", F.explode("tail").alias("gram"))
        ngrams = (
            tails.select("gram")
            .distinct()
            .withColumns({"settled": F.lit(0.0), "open": F.lit(1.0)})
        )
        for n in range(encoder.order, 0, -1):
            for mask, columns in zip(
                encoder.masks(n), (["mass AS kept"], ["mass AS freed", "total"])
            ):
                entries = self.entries.filter(F.col("n") == n).filter(
                    F.isnotnull("total") == ("total" in columns)
                )
                ngrams = ngrams.withColumn("hash", F.col("gram").bitwiseAND(mask))
                ngrams = lookup(
                    ngrams, entries.selectExpr("hash", *columns), ["hash"], "left"
                )
            ngrams = ngrams.selectExpr(
                "gram",
                "settled + open * coalesce(kept / total, 0) AS settled",
                "open * coalesce(freed / total, 1) AS open",
            )
        ngrams = ngrams.select(
            "gram",
            F.log10(F.col("settled") + F.col("open") / len(encoder.outcomes)).alias(
                "rest"
            ),
        )
        tail_scores = (
            lookup(tails, ngrams, ["gram"])
            .groupBy("key")
            .agg(F.sum("rest").alias("rest"))
        )
        total = F.col("log_probability") + F.zeroifnull("rest")
        return (
            scored.drop("tail")
            .join(tail_scores, "key", "left")
            .withColumn("log_probability", total)
            .drop("rest")
        )


def _language_id(languages: list[str], lang: str) -> Column:
    return F.zeroifnull(
        F.array_position(
            F.lit(languages).cast("array<string>"), F.col(lang).cast("string")
        )
    )


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices. Deduplicates first, so only unique hashes are sorted."""
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_hashes, inverse.take(encoded.indices.to_numpy())


def _build_encoder(
    word_counts: DataFrame, order: int, vocabulary_size: int
) -> NgramEncoder:
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("count"), "word")
    )
    ranked = word_counts.select(
        F.xxhash64("word").bitwiseXOR(F.col("group")).alias("hash"), rank.alias("place")
    )
    top_words = (
        ranked.filter(F.col("place") <= vocabulary_size).toArrow().sort_by("hash")
    )
    return NgramEncoder(
        order,
        vocabulary_size,
        top_words["hash"].to_numpy(),
        top_words["place"].to_numpy() + _FIRST_WORD_ID - 1,
    )


def _count_ngrams(blocks: DataFrame, encoder: NgramEncoder) -> DataFrame:
    def iter_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for block in iter_blocks(batches):
            words = BlockWords.of(block)
            is_representative = np.equal(block["keys"], block["groups"])
            hashes = encoder.grams(
                words, np.full(len(is_representative), block["group"])
            )
            buffer.append(hashes[np.repeat(is_representative, words.counts + 1)])
            if sum(map(len, buffer)) >= _NGRAMS_PER_BATCH:
                yield np.concatenate(buffer)
                buffer.clear()
        if buffer:
            yield np.concatenate(buffer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = counts = np.zeros(0, np.int64)
        for ngrams in iter_ngram_batches(batches):
            if len(hashes) >= _NGRAMS_PER_BATCH:
                yield pa.record_batch({"hash": hashes, "count": counts})
                hashes, counts = hashes[:0], counts[:0]
            hashes, counts = map(
                np.concatenate,
                zip((hashes, counts), np.unique(ngrams, return_counts=True)),
            )
            sort_order = np.argsort(hashes, kind="stable")
            group_starts = np.flatnonzero(run_starts(hashes[sort_order]))
            hashes = hashes[sort_order[group_starts]]
            counts = np.add.reduceat(counts[sort_order], group_starts)
        yield pa.record_batch({"hash": hashes, "count": counts})

    blocks = blocks.select("group", "keys", "groups", "words", "shapes", "codes")
    return (
        blocks.mapInArrow(count_partition, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )


def _compute_adjusted_counts(
    ngram_counts: DataFrame, encoder: NgramEncoder
) -> DataFrame:
    """Compute `adjusted` counts for all orders. Text-initial n-grams have no predecessor and keep their raw counts."""
    counts_by_order = [
        ngram_counts.withColumns(
            {"adjusted": F.col("count"), "n": F.lit(encoder.order)}
        )
    ]
    for n in range(encoder.order - 1, 0, -1):
        first_token = F.shiftright("hash", (n - 1) * encoder.bits).bitwiseAND(
            (1 << encoder.bits) - 1
        )
        suffixes = counts_by_order[-1].groupBy(
            F.col("hash").bitwiseAND(encoder.masks(n)[0]).alias("hash")
        )
        suffixes = suffixes.agg(
            F.sum("count").alias("count"), F.count("*").alias("adjusted")
        )
        adjusted = F.when(first_token == _START, F.col("count")).otherwise(
            F.col("adjusted")
        )
        counts_by_order.append(
            suffixes.withColumns({"adjusted": adjusted, "n": F.lit(n)})
        )
    return union_by_name(counts_by_order)


def estimate_discounts(count_col: str) -> Column:
    """Estimate the three `discounts` by aggregating one order's n-grams. Use 0.5, 1 and 1.5 if counts are too sparse."""
    return discounts_from_counts(
        {k: F.count_if(F.col(count_col) == k) for k in (1, 2, 3, 4)}
    )


def discounts_from_counts(count_of_counts: dict[int, Column]) -> Column:
    """Like `estimate_discounts`, but given the number of n-grams with each count from 1 to 4."""
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimated = F.array(
        *(
            k
            - (k + 1) * ratio * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
            for k in (1, 2, 3)
        )
    )
    is_valid = (F.least(*count_of_counts.values()) > 0) & (F.array_min(estimated) > 0)
    return (
        F.when(is_valid, estimated).otherwise(F.lit([0.5, 1.0, 1.5])).alias("discounts")
    )


def discount_of(count_col: str) -> Column:
    """Select the element of `discounts` that applies to each row's count."""
    return F.element_at("discounts", F.least(count_col, F.lit(3)).cast("int"))


def _apply_discounts(ngrams: DataFrame, encoder: NgramEncoder) -> DataFrame:
    """Discount the adjusted counts and return the model's n-gram and context entries."""
    ngrams = ngrams.withColumn("language", F.shiftright("hash", _TOKEN_BITS))
    discounts = estimate_discounts("adjusted")
    discount = discount_of("adjusted")
    # Small enough to broadcast: one row per order for each of at most 256 languages.
    ngrams = ngrams.join(
        F.broadcast(ngrams.groupBy("language", "n").agg(discounts)), ["language", "n"]
    )
    masks = F.array(
        *(F.lit(encoder.masks(n)[1]).cast("long") for n in range(1, encoder.order + 1))
    )
    contexts = ngrams.groupBy(
        "n", F.col("hash").bitwiseAND(F.element_at(masks, F.col("n"))).alias("hash")
    ).agg(
        F.sum("count").alias("count"),
        F.sum(discount).alias("mass"),
        F.sum("adjusted").cast("double").alias("total"),
    )
    return union_by_name(
        [
            contexts,
            ngrams.select(
                "n", "hash", "count", (F.col("adjusted") - discount).alias("mass")
            ),
        ]
    )

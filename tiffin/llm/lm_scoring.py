"""Text scoring with a log-bilinear language model trained on the whole corpus.

The network predicts units. The end-of-text token and each frequent word have a dedicated unit. All other words are
hashed by suffix into the remaining units, whose probability is split by word count, with one share reserved for
out-of-vocabulary words. This keeps the network size fixed while the model covers every word in the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.frames import (
    join_results,
    row_key,
    materialize,
    stored_steps,
    text_or_empty,
)
from tiffin.llm.hash_arrays import MAX_FREQUENT_ENTRIES, FrequentEntries
from tiffin.llm.log_bilinear import LogBilinear
from tiffin.llm.saved_arrays import load_arrays, save_arrays
from tiffin.llm.words import (
    Words,
    as_lists,
    count_words,
    hash_strings,
    offsets,
    run_sums,
)
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch

_SUFFIX_CHARS = 3

# Cumulative percentages of an epoch's texts at which weights are averaged across tasks. Early rounds are short
# because replicas diverge when they start from untrained weights.
_AVERAGING_SCHEDULE = (0, 5, 25, 100)


@dataclass
class UnitVocabulary:
    """Maps slots (frequent words, suffix buckets, then end-of-text) to unit IDs, assigned by descending mass."""

    frequent: pa.Array
    of_slot: np.ndarray
    masses: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        """Return the unit IDs of all texts: one per word, plus an end-of-text unit per text."""
        suffixes = pc.utf8_slice_codeunits(
            words.distinct, -_SUFFIX_CHARS
        ).dictionary_encode()
        suffix_slots = len(self.frequent) + hash_strings(suffixes.dictionary) % (
            len(self.of_slot) - len(self.frequent) - 1
        )
        word_slots = pc.index_in(words.distinct, self.frequent).fill_null(-1).to_numpy()
        units = self.of_slot[
            np.where(
                word_slots >= 0, word_slots, suffix_slots[suffixes.indices.to_numpy()]
            )
        ]
        return np.insert(
            units[words.codes], offsets(words.counts)[1:], self.of_slot[-1]
        )


@dataclass
class LanguageModel:
    """A fitted language model. `vocabulary` is a materialized table of each `word` with its `hash` and `count`."""

    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    units: UnitVocabulary
    network: LogBilinear

    def save(self, path: str) -> None:
        """Write the model to a new directory, so that scores are comparable across jobs.

        The network is written last, so a partially saved model cannot be loaded.
        """
        network = self.network
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        save_arrays(
            self.vocabulary.sparkSession,
            f"{path}/network",
            counts=[self.texts, self.tokens, self.distinct_tokens],
            sizes=[len(network.prior), network.context, network.width],
            prior=network.prior.ravel(),
            weights=network.weights,
            **vars(self.units),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model, which gives the same scores as the original. Its vocabulary remains backed by `path`."""
        arrays = load_arrays(spark, f"{path}/network")
        side, context, width = arrays["sizes"].to_pylist()
        units = UnitVocabulary(
            arrays["frequent"],
            arrays["of_slot"].to_numpy(),
            arrays["masses"].to_numpy(),
        )
        network = LogBilinear(
            arrays["prior"].to_numpy().reshape(side, -1),
            context,
            width,
            arrays["weights"].to_numpy(),
        )
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            *arrays["counts"].to_pylist(),
            units,
            network,
        )


def fit(
    docs: DataFrame,
    text: str = "text",
    side: int = 64,
    context: int = 3,
    width: int = 16,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of every text. Tokens are the ASCII-lowercased words, plus an end-of-text token.

    The network has `side` squared units, embeddings of dimension `width`, and a window of `context` preceding tokens.
    Each task trains a replica on its partition and Spark averages them, so the weights depend slightly on partitioning.
    Null text is treated as empty, and rows are not deduplicated. Empty input gives a uniform distribution over units.
    """
    if side < 2 or context < 1 or width < 2:
        raise ValueError(
            "A network needs a side and a width of at least 2, and some context."
        )
    texts = docs.select(F.lit(0).alias("group"), text_or_empty(text).alias("text"))
    with stored_steps(docs.sparkSession):
        word_counts = count_words(texts, lower=True).select(
            "word", F.xxhash64("word").alias("hash"), "count"
        )
        vocabulary = materialize(word_counts, "vocabulary")
        num_texts = texts.count()
        num_words, num_distinct = vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        units = _build_unit_vocabulary(vocabulary, num_texts, side * side)
        network = LogBilinear.untrained(
            (units.masses / units.masses.sum()).reshape(side, side),
            context,
            width,
            seed,
        )
        for epoch in range(epochs):
            bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "text"), F.lit(100))
            for start, end in pairwise(_AVERAGING_SCHEDULE):
                network = _train_and_average(
                    network,
                    units,
                    texts.filter(bucket.between(start, end - 1)),
                    (seed, epoch, start),
                )
    return LanguageModel(
        vocabulary,
        num_texts,
        num_words + num_texts,
        num_distinct + (num_texts > 0),
        units,
        network,
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    doc_id: str = "doc_id",
    head_entries: int = MAX_FREQUENT_ENTRIES,
) -> DataFrame:
    """Add `score`, the log10 probability of each full text, and related metrics, replacing columns of the same name.

    The metrics are `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the log10 probability under a
    unigram model with add-one smoothing. At most `head_entries` frequent-word counts are broadcast; the rest are joined.

    Null and empty texts have only the end-of-text token. Every row is kept and scored on its own text, regardless of ID.
    """
    units = model.units
    network = model.network
    head = FrequentEntries(model.vocabulary, ["count"], head_entries)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"], lower=True)
            unit_ids = units.of(words)
            lengths = words.counts + 1
            hashes = words.hashes()
            log_prob_per_mass = network.log_probabilities(
                network.histories(unit_ids, lengths), unit_ids
            )
            log_prob_per_mass -= np.log(units.masses)[unit_ids]
            in_head, counts = head.find(hashes)
            num_in_head = run_sums(in_head[words.codes], words.counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_tokens": lengths,
                    "per_mass": run_sums(log_prob_per_mass, lengths) / np.log(10),
                    "known": num_in_head,
                    "mass": run_sums(np.log10(counts + 1)[words.codes], words.counts),
                    "tail": as_lists(
                        hashes[words.codes[~in_head[words.codes]]],
                        words.counts - num_in_head,
                    ),
                }
            )

    key = row_key(doc_id, text)
    texts = docs.select(key.alias("key"), text_or_empty(text).alias("text"))
    score_schema = (
        "n_tokens long, per_mass double, known long, mass double, tail array<long>"
    )
    with stored_steps(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        head_scores = texts.mapInArrow(
            score_partition, f"{texts.select('key').schema.toDDL()}, {score_schema}"
        )
        return join_results(
            docs,
            key,
            materialize(
                _with_tail_scores(
                    scratch.keep(head_scores.dropDuplicates(["key"])), model
                ),
                "scores",
            ),
        )


def _build_unit_vocabulary(
    vocabulary: DataFrame, num_texts: int, num_units: int
) -> UnitVocabulary:
    """Assign words to units. A unit's mass is the sum of its words' add-one counts, plus one for a suffix bucket."""
    top_words = (
        vocabulary.orderBy(F.desc("count"), "word")
        .limit((num_units - 1) * 3 // 4)
        .toArrow()
    )
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    bucket_masses = np.ones(num_units - len(words) - 1)
    bucket = F.pmod(
        F.xxhash64(F.right("word", F.lit(_SUFFIX_CHARS))), F.lit(len(bucket_masses))
    )
    for bucket_id, mass in (
        vocabulary.groupBy(bucket).agg(F.sum(F.col("count") + 1)).collect()
    ):
        bucket_masses[bucket_id] += mass
    np.subtract.at(
        bucket_masses,
        hash_strings(pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS))
        % len(bucket_masses),
        counts + 1,
    )
    masses = np.concatenate([counts + 1, bucket_masses, [num_texts + 1]])
    sort_order = np.argsort(-masses, kind="stable")
    return UnitVocabulary(
        words, np.argsort(sort_order).astype(np.int32), masses[sort_order]
    )


def _train_and_average(
    network: LogBilinear, units: UnitVocabulary, texts: DataFrame, seed: tuple[int, ...]
) -> LogBilinear:
    """Train one replica of the network per partition and return their average, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(network, weights=network.weights.copy())
        grad_sq_sums = np.ones_like(network.weights)
        num_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in batches:
            words = Words.of(batch["text"], lower=True)
            unit_ids = units.of(words)
            replica.train(
                replica.histories(unit_ids, words.counts + 1),
                unit_ids,
                grad_sq_sums,
                rng,
            )
            num_tokens += len(unit_ids)
        if num_tokens:
            weight_rows = replica.weights.reshape(-1, network.width)
            metadata = {
                "row": np.arange(len(weight_rows)),
                "tokens": np.full(len(weight_rows), num_tokens),
            }
            yield pa.record_batch(metadata | dict(zip(weight_cols, weight_rows.T)))

    weight_cols = [f"w{i}" for i in range(network.width)]
    replicas = texts.mapInArrow(
        train_partition,
        ", ".join(
            ["row long, tokens long", *(f"{name} float" for name in weight_cols)]
        ),
    )
    weighted_means = (
        (F.sum(F.col(name).cast("double") * F.col("tokens")) / F.sum("tokens")).alias(
            name
        )
        for name in weight_cols
    )
    averaged = replicas.groupBy("row").agg(*weighted_means).toArrow().sort_by("row")
    weights = (
        np.column_stack([averaged[name].to_numpy() for name in weight_cols])
        .astype(np.float32)
        .ravel()
    )
    return replace(network, weights=weights) if len(weights) else network


def _with_tail_scores(head_scores: DataFrame, model: LanguageModel) -> DataFrame:
    tails = lookup(
        head_scores.select("key", F.explode("tail").alias("hash")),
        model.vocabulary,
        ["hash"],
    )
    tail_scores = tails.groupBy("key").agg(
        F.count("*").alias("rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_mass"),
    )
    log_mass = (
        F.col("mass") + F.zeroifnull("rare_mass") + float(np.log10(model.texts + 1))
    )
    return head_scores.join(tail_scores, "key", "left").select(
        "key",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare") + int(model.texts > 0)).alias("n_known"),
        (
            log_mass
            - F.col("n_tokens")
            * float(np.log10(model.tokens + model.distinct_tokens + 1))
        ).alias("base_score"),
        (log_mass + F.col("per_mass")).alias("score"),
    )

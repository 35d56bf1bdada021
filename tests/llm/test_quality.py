"""The low-quality texts in these tests are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tiffin.llm import block_sums, jobs, quality
from tiffin.llm.copies import distinct_texts
from tiffin.llm.held_out import compute_word_perplexities
from tiffin.llm.kneser_ney import KneserNey
from tiffin.llm.words import Words
from tiffin.operators.joins import union_by_name
from tiffin.workspace import Scratch


def compute_reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    word_chars, n_symbols = sum(len(word.decode()) for word in words), sum(
        map(text.count, "#*$%&|<>")
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of an interpolated modified Kneser-Ney trigram model."""

    def __init__(self, sequences: list[list[int]], n_outcomes: int):
        raw_counts = Counter(
            ngram[start:]
            for sequence in sequences
            for ngram in self.grams(sequence)
            for start in range(3)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.outcomes = n_outcomes
        self.following = defaultdict(dict)
        self.discounts = {}
        for ngram, count in raw_counts.items():
            self.following[ngram[:-1]][ngram[-1]] = (
                count
                if len(ngram) == 3 or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
        for context_length in range(3):
            counts_per_context = [
                token_counts
                for context, token_counts in self.following.items()
                if len(context) == context_length
            ]
            n = Counter(
                count
                for token_counts in counts_per_context
                for count in token_counts.values()
            )
            can_estimate = all(n[count] for count in (1, 2, 3, 4))
            estimated = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[context_length] = [
                0,
                *(estimated if min(estimated) > 0 else (0.5, 1, 1.5)),
            ]

    @staticmethod
    def grams(sequence: list[int]) -> list[tuple]:
        return list(zip(["<s>", "<s>", *sequence], ["<s>", *sequence], sequence))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.outcomes
        )
        token_counts = self.following.get(ngram[:-1])
        discounts = self.discounts[len(ngram) - 1]
        if not token_counts:
            return lower_order_prob
        count, discount_mass = token_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in token_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(token_counts.values())


def test_counts_match_reference(scattered):
    rng = random.Random(9)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "é#|", "\n", "A\t", "c "], k=rng.randint(0, 150))
        )
        for _ in range(200)
    ]
    docs = make_edge_case_documents(
        scattered,
        [*texts, generate_text(1, 49), generate_text(1, 50), "a b c a b c", "a a a a"],
    )
    rows = quality.assess_quality(
        with_conflicting_columns(docs, "kept", "n_words", "language")
    ).collect()
    assert len(rows) == docs.count() and preserves_extra_columns(rows)
    for row in rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == compute_reference_counts(row.text)
        assert (
            row.kept is not None
            and not (row.kept and row.base_failed)
            and row.perplexity >= 1
        )


@pytest.mark.parametrize("head_entries", [10**6, 400, 0])
def test_perplexities_match_reference_regardless_of_broadcast_size(spark, head_entries):
    training = [generate_text(seed, 200) for seed in range(40)]
    unseen = [generate_text(50, 60), generate_text(51, 60, "de"), "A1 $$ " * 9, ""]
    german_docs = documents(
        spark, [generate_text(seed, 100, "de") for seed in range(9)], "de"
    )
    model = KneserNey.fit(
        documents(spark, training).union(german_docs),
        vocabulary_size=60,
        head_entries=head_entries,
    )
    alphabet = model.scorer.alphabet

    def tokenize(text: str) -> list[int]:
        return alphabet.tokens(Words.of(pa.array([text])), np.array([1])).tolist()

    reference = ReferenceKneserNey(
        list(map(tokenize, training)), len(alphabet.outcomes)
    )
    context = tokenize(training[0])[:2]
    assert sum(
        reference.probability((*context, token)) for token in alphabet.outcomes
    ) == pytest.approx(1)
    assert (
        model.languages == ["en", "de"]
        and min(head_entries, 300) <= model.scorer.head.size <= head_entries
    )
    for row in quality.assess_quality(
        documents(spark, training[:3] + unseen), model
    ).collect():
        log_probs = [
            math.log(reference.probability(ngram))
            for ngram in reference.grams(tokenize(row.text))
        ]
        assert row.perplexity == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs)), rel=1e-9
        )


def test_rejects_texts_outside_per_language_perplexity_bounds(spark):
    rng = random.Random(10)
    english, german = (
        [generate_text(seed, 300, lang) for seed in range(150)] for lang in ("en", "de")
    )
    menu = " | ".join(f"item{number}" for number in range(400))
    noise = " ".join(
        "".join(rng.choices("aZ9;$.é", k=rng.randint(1, 24))) for _ in range(80)
    )
    random_words = " ".join(
        rng.sample(
            sorted({word for word in " ".join(english).split() if len(word) < 6}), 80
        )
    )
    docs = documents(spark, [*english, menu, noise]).union(
        documents(spark, german, "de")
    )
    rows = quality.assess_quality(docs).collect()
    assert {row.text for row in rows if row.perplexity < row.min_perplexity} == {
        menu,
        noise,
    }
    assert (
        len({(row.lang, row.min_perplexity) for row in rows})
        == len({row.min_perplexity for row in rows})
        == 2
    )

    unseen = documents(
        spark, [random_words, *(generate_text(seed, 300) for seed in range(200, 230))]
    )
    rejected = quality.assess_quality(unseen, KneserNey.fit(docs)).filter("NOT kept")
    assert rejected.selectExpr("text", "perplexity > max_perplexity").collect() == [
        (random_words, True)
    ]

    docs = with_conflicting_columns(docs.union(docs.filter("doc_id = 0")), "kept")
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row.text for row in filtered.collect()) == Counter(
        [*english, *german, english[0], german[0]]
    )


def test_large_duplicate_group_is_weighted_as_one_text(spark):
    # The menu is synthetic boilerplate.
    menu = " | ".join(f"item{number}" for number in range(400))
    texts = [*(generate_text(seed, 300, "de") for seed in range(60)), menu]
    duplicates_by_lang = {
        "alone": [],
        "copied": [texts[0]] * 30,
        "nearly copied": [f"{menu} | more{n}" for n in range(30)],
    }
    docs = union_by_name(
        documents(spark, texts + duplicates, lang)
        for lang, duplicates in duplicates_by_lang.items()
    )
    rows = quality.assess_quality(docs).collect()
    bounds = {row.lang: (row.min_perplexity, row.max_perplexity) for row in rows}
    assert bounds["copied"] == pytest.approx(bounds["alone"])
    assert bounds["nearly copied"] == pytest.approx(bounds["alone"], rel=0.02)
    assert len(rows) == docs.count() and all(
        row.kept != row.text.startswith(menu) for row in rows
    )


def test_rejects_prose_like_gibberish_and_mislabelled_languages(spark):
    # The low-quality texts are synthetic: prose whose longer words are replaced by random letters, and mislabelled prose.
    rng = random.Random(11)

    def garble(text: str) -> str:
        return re.sub(
            "[a-z]{5,}",
            lambda match: "".join(rng.choices(string.ascii_lowercase, k=len(match[0]))),
            text,
        )

    clean = [generate_text(seed, 300) for seed in range(150)]
    low_quality = [
        *(garble(generate_text(seed, 300)) for seed in range(200, 205)),
        *(generate_text(seed, 300, "de") for seed in range(2)),
    ]
    near_duplicates = [
        f"{low_quality[0]} {word}" for word in ("th", "an", "er", "on", "re", "ed")
    ]
    assert {
        row.text
        for row in quality.filter_by_quality(
            documents(spark, clean + low_quality + near_duplicates)
        ).collect()
    } == set(clean)


def test_counts_are_isolated_per_language_even_when_words_match_language_codes(spark):
    rows = [
        (0, "es", "de", 0),
        (1, "de", "es", 1),
        (2, "de", "ja", 2),
        (3, "de", "so", 3),
    ]
    distinct_docs = spark.createDataFrame(
        rows, "key long, lang string, text string, group long"
    ).coalesce(1)
    with Scratch(spark) as scratch:
        perplexities = {
            row.key: row.word_perplexity
            for row in compute_word_perplexities(distinct_docs, scratch).collect()
        }
    assert perplexities[1] == pytest.approx(perplexities[3], rel=1e-9)


def test_word_perplexities_match_reference_with_own_group_held_out(spark):
    texts = [
        *(generate_text(seed, 200) for seed in range(30)),
        *(f"{generate_text(0, 200)} end{n}" for n in range(6)),
        "",
        "one",
    ]
    with Scratch(spark) as scratch:
        docs = documents(spark, texts * 2).union(
            documents(spark, [generate_text(0, 60, "de")], None)
        )
        distinct_docs = distinct_texts(docs, "text", "lang", scratch)
        rows = distinct_docs.filter("lang = 'en'").collect()
        perplexities = {
            row.key: row.word_perplexity
            for row in compute_word_perplexities(distinct_docs, scratch).collect()
        }
    assert (
        len(rows) == len(texts) and len({row.group for row in rows}) == len(texts) - 6
    )
    for fold in (0, 1):
        training_sequences = [
            [*row.text.split(), "</s>"]
            for row in rows
            if row.key == row.group and row.group % 2 != fold
        ]
        reference = ReferenceKneserNey(training_sequences, 2**64)
        for row in (row for row in rows if row.group % 2 == fold):
            log_probs = [
                math.log(reference.probability(ngram))
                for ngram in reference.grams([*row.text.split(), "</s>"])
            ]
            assert perplexities.pop(row.key) == pytest.approx(
                math.exp(-sum(log_probs) / len(log_probs)), rel=1e-9
            )
    assert list(perplexities.values()) == pytest.approx([2**64])


def test_word_perplexities_match_reference_across_multiple_passes_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(block_sums, "SHARD_HASHES", 500)
    texts = [
        *(generate_text(seed, 200) for seed in range(30)),
        "a b " * 400,
        "b a " * 300,
        "",
        "one",
    ]
    rows = [(key, "en", text, key) for key, text in enumerate(texts)]
    distinct_docs = spark.createDataFrame(
        rows, "key long, lang string, text string, group long"
    ).coalesce(3)
    with Scratch(spark) as scratch:
        scored_rows = compute_word_perplexities(
            distinct_docs, scratch, turn_bytes=len("".join(texts)) - 1
        ).collect()
    references = [
        ReferenceKneserNey([[*text.split(), "</s>"] for text in texts[fold::2]], 2**64)
        for fold in (1, 0)
    ]
    assert sorted(row.key for row in scored_rows) == list(range(len(texts)))
    for row in scored_rows:
        reference = references[row.key % 2]
        log_probs = [
            math.log(reference.probability(ngram))
            for ngram in reference.grams([*texts[row.key].split(), "</s>"])
        ]
        assert row.word_perplexity == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs)), rel=1e-9
        )


def test_only_duplicated_texts_are_written_to_scratch(spark):
    texts = [generate_text(seed, 100) for seed in range(20)]
    with Scratch(spark) as scratch:
        distinct_docs = distinct_texts(
            documents(spark, [*texts, texts[0]]), "text", "lang", scratch
        )
        assert sorted(row.text for row in distinct_docs.collect()) == sorted(texts)
        stored = (
            spark.read.schema("text string")
            .parquet(*distinct_docs.inputFiles())
            .dropna()
        )
        assert [row.text for row in stored.collect()] == texts[:1]


def test_distinct_texts_are_scanned_only_for_sizing_and_word_splitting(
    spark, monkeypatch
):
    texts = [generate_text(seed, 100) for seed in range(20)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def fake_distinct_texts(docs, *_):
        distinct_docs = docs.selectExpr(
            "xxhash64(text, lang) AS key", "lang", "text"
        ).selectExpr("*", "key AS group")
        return distinct_docs.coalesce(1).mapInArrow(count_rows, distinct_docs.schema)

    monkeypatch.setattr(quality, "distinct_texts", fake_distinct_texts)
    assert len(
        quality.assess_quality(documents(spark, texts))
        .filter("kept IS NOT NULL")
        .collect()
    ) == len(texts)
    assert rows_read.value == 2 * len(texts)


def test_sharded_vocabulary_keeps_most_frequent_words_with_lexicographic_tie_break(
    spark, monkeypatch
):
    monkeypatch.setattr("tiffin.llm.word_blocks.SHARD_BYTES", 500)
    texts = [*(generate_text(seed, 40) for seed in range(12)), "é z Z " * 9, ""]
    alphabet = KneserNey.counted_on(
        documents(spark, texts), vocabulary_size=70
    ).scorer.alphabet
    word_counts = Counter(" ".join(texts).split())
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:70]
    tokens = alphabet.tokens(Words.of(pa.array([" ".join(top_words)])), np.array([1]))
    assert tokens[:-1].tolist() == list(alphabet.outcomes[-70:])


@pytest.mark.parametrize("texts", [20, 0])
def test_model_save_and_load_preserves_scores(spark, tmp_path, texts):
    def snapshot_model(model: KneserNey) -> dict:
        scores = model.scorer.score(
            Words.of(
                pa.array([generate_text(0, 100), generate_text(50, 60, "de"), ""])
            ),
            np.array([1, 0, 1]),
        )
        return {
            "languages": model.languages,
            "entries": set(model.entries.collect()),
            **pa.table(scores).to_pydict(),
        }

    model = KneserNey.fit(
        documents(spark, [generate_text(seed, 100) for seed in range(texts)]),
        order=2,
        vocabulary_size=30,
    )
    model.save(f"{tmp_path}/model")
    assert snapshot_model(
        KneserNey.load(spark.newSession(), f"{tmp_path}/model")
    ) == snapshot_model(model)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []


def test_report_agrees_with_held_out_labels(spark, data_dir):
    labels = dict(
        fetch_sql_rows(f"{data_dir}/sf0.1", "SELECT doc_id, quality FROM labels")
    )
    rows = [
        row
        for row in jobs.quality_report(spark, f"{data_dir}/sf0.1").collect()
        if not row.base_failed
    ]
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.35

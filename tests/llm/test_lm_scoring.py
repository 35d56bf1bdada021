import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tiffin.llm import jobs, lm_scoring
from tiffin.llm.log_bilinear import LogBilinear
from tiffin.llm.words import Words


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def assert_baseline_is_exact(rows: list, texts: list, train_texts: list) -> None:
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for row, text in zip(rows, texts):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0


def make_random_network() -> LogBilinear:
    rng = np.random.default_rng(11)
    network = LogBilinear.untrained(
        rng.dirichlet(np.ones(16)).reshape(4, 4), context=2, width=5, seed=0
    )
    network.weights = rng.normal(0, 0.5, len(network.weights))
    return network


def test_unit_probabilities_sum_to_one():
    for history in ([16, 16], [3, 7]):
        log_probs = make_random_network().log_probabilities(
            np.tile(history, (16, 1)), np.arange(16)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_contrastive_loss_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(12)
    histories = rng.integers(17, size=(6, 2))
    units = rng.integers(16, size=6)
    noise = rng.integers(16, size=(2, 3))

    def compute_loss(weights: np.ndarray) -> float:
        (input_embeddings, position_weights, output_embeddings), total = (
            np.split(weights.reshape(-1, 5), [17, 27]),
            0,
        )
        for i, (history, unit) in enumerate(zip(histories, units)):
            logits = output_embeddings @ [
                *(input_embeddings[history].ravel() @ position_weights)[:-1],
                1,
            ] - math.log(3)
            for sample, sign in [
                (unit, -1),
                *((noise_sample, 1) for noise_sample in noise[i // 3]),
            ]:
                total += np.logaddexp(0, sign * logits[[sample // 4, 4 + sample]]).sum()
        return total

    steps = np.eye(len(network.weights)) * 1e-6
    numerical_gradient = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-6
        for step in steps
    ]
    assert network.gradient(histories, units, noise) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_edge_case_scores_are_independent_of_broadcast_size(scattered):
    train_texts = [generate_text(seed, 100) for seed in range(30)] + [None, "One"]
    model = lm_scoring.fit(documents(scattered, train_texts), side=6)
    docs = make_edge_case_documents(scattered, train_texts[:3])
    scores = []
    for head_entries in (10**6, 50, 0):
        rows = lm_scoring.score(
            with_conflicting_columns(docs, "score"), model, head_entries=head_entries
        ).collect()
        assert len(rows) == docs.count() and preserves_extra_columns(rows)
        assert_baseline_is_exact(rows, [row.text for row in rows], train_texts)
        scores.append({row.text: row.score for row in rows})
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(
        scores[0]
    )

    # Vocabulary words account for all of a unit's mass, except for one out-of-vocabulary word per shared unit.
    vocabulary = model.vocabulary.toArrow().combine_chunks()
    units = model.units.of(Words.of(vocabulary["word"].chunk(0)))[::2]
    residual_mass = model.units.masses - np.bincount(
        units, vocabulary["count"].to_numpy() + 1, 36
    )
    assert Counter(residual_mass.tolist()) == {0: 26, 1: 9, len(train_texts) + 1: 1}


def test_model_learns_word_order(spark):
    rng = random.Random(13)

    def generate_random_walk() -> list[str]:
        return [
            f"w{position % 30}"
            for position in np.cumsum([rng.randrange(30), *rng.choices((1, 2), k=199)])
        ]

    model = lm_scoring.fit(
        documents(spark, [" ".join(generate_random_walk()) for _ in range(2_000)]),
        side=8,
        epochs=2,
    )
    held_out = generate_random_walk()
    texts = [" ".join(held_out), " ".join(rng.sample(held_out, len(held_out)))]
    ordered, shuffled = (
        lm_scoring.score(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert shuffled.score < ordered.base_score < 2 * ordered.score


def test_saved_model_preserves_scores_and_cannot_be_overwritten(spark, tmp_path):
    docs = documents(spark, [generate_text(0, 100), generate_text(50, 60, "de"), None])
    model = lm_scoring.fit(
        documents(spark, [generate_text(seed, 100) for seed in range(20)]),
        side=6,
        context=2,
        width=8,
    )
    model.save(f"{tmp_path}/model")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        model.save(f"{tmp_path}/model")
    loaded_model = lm_scoring.LanguageModel.load(spark, f"{tmp_path}/model")
    assert sorted(lm_scoring.score(docs, loaded_model).collect()) == sorted(
        lm_scoring.score(docs, model).collect()
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = lm_scoring.fit(documents(spark, []), side=4)
    row = lm_scoring.score(documents(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0,
        pytest.approx(-3 * math.log10(16)),
    )
    assert lm_scoring.score(documents(spark, []), model).collect() == []


def test_scoring_job_outperforms_baseline_on_held_out_texts(spark, data_dir):
    texts = dict(
        fetch_sql_rows(f"{data_dir}/sf0.01", "SELECT doc_id, text FROM documents")
    )
    rows = jobs.language_model_scores(spark, f"{data_dir}/sf0.01").collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    held_out = [row for row in rows if row.held_out]
    assert_baseline_is_exact(rows, [texts[row.doc_id] for row in rows], train_texts)
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tiffin.llm import jobs, mixing


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_reference_targets(
    source_sizes: dict, weights: dict, share: float, max_epochs: float
) -> dict:
    capped_targets, caps = {}, {
        source: max_epochs * n_words for source, n_words in source_sizes.items()
    }
    while True:
        uncapped_weights = {
            source: weights[source]
            for source in source_sizes
            if source not in capped_targets
        }
        words_per_weight = (
            share * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / (sum(uncapped_weights.values()) or 1)
        newly_capped = {
            source: caps[source]
            for source in uncapped_weights
            if words_per_weight * uncapped_weights[source] > caps[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(rows: list, weights, share: float, max_epochs: float) -> None:
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % (row.size or 1) > 0
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    if not isinstance(weights, dict):
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sources)
        }
    targets = compute_reference_targets(
        source_sizes,
        {source: weights.get(source, 0) for source in sources},
        share,
        max_epochs,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= max_epochs * row.size
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5001
        and truncated_docs[source] <= 1
        for source in sources
    )


@pytest.mark.parametrize(
    "weights, share, max_epochs",
    [((3, 1, 2), 1.5, 2), ({"s0": 1, "s2": 5, None: 1}, 0.02, 3), ((1,), 9, 2)],
)
def test_each_source_meets_target_word_count(scattered, weights, share, max_epochs):
    docs = make_edge_case_documents(
        scattered, [generate_text(seed, 5 + seed) for seed in range(90)]
    )
    rows = mixing.plan_mix(
        with_conflicting_columns(docs, "size", "Target"), weights, share, max_epochs
    ).collect()
    assert len(rows) == docs.count() and preserves_extra_columns(rows)
    assert all(row.size == size(row.text) for row in rows)
    assert_meets_targets(rows, weights, share, max_epochs)


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    texts = [generate_text(seed, 20) for seed in range(120)]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")

    def collect_plan(docs, seed=0):
        return sorted(mixing.plan_mix(docs, (1,), 0.5, seed=seed).collect())

    docs = documents(spark, texts)
    assert (
        collect_plan(documents(other_session, texts).repartition(7))
        == collect_plan(docs)
        != collect_plan(docs, seed=1)
    )


def test_mixed_corpus_matches_planned_word_counts(spark):
    docs = with_conflicting_columns(
        make_edge_case_documents(
            spark, [" \n" + generate_text(seed, 30) for seed in range(40)]
        ),
        "taken",
    )
    mixed_df = mixing.mix(docs, **jobs.MIX)
    planned_counts = Counter()
    actual_counts = Counter()
    original_texts = [row.text for row in docs.collect() if row.text]
    for row in mixing.plan_mix(docs, **jobs.MIX).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += size(row.text)
        assert row.taken == "mine" and any(
            text.startswith(row.text) for text in original_texts
        )
    assert mixed_df.columns == docs.columns and actual_counts == +planned_counts


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(documents(spark, []), (1,)).collect() == []


def test_source_mix_job_runs_without_python_udfs(spark, data_dir, capsys):
    report_df = jobs.source_mix(spark, f"{data_dir}/sf0.01")
    assert_meets_targets(report_df.collect(), **jobs.MIX)
    report_df.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)

import math
from itertools import chain, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import fetch_sql_rows, with_conflicting_columns
from tiffin.llm import jobs, neighbours
from tiffin.llm.vantage_tree import VantageTree

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def cosine_similarity(a, b) -> float:
        return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))

    results = []
    for query_id, query in queries:
        candidates = [
            (-cosine_similarity(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(results)


def test_search_is_exact_when_relaxation_is_one(scattered):
    rng = np.random.default_rng(4)
    vectors = list(enumerate(rng.normal(size=(700, 4)).tolist()))
    vectors += [(n, vectors[0][1]) for n in range(700, 1000)] + [
        (1000, [1.0, 2.0]),
        (1001, [-2.0, -3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan, 1.0, 1.0, 1.0],
        [-math.inf, 1.0, 1.0, 1.0],
    ]
    edge_case_rows = [
        *((2000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, vectors[10][1]),
        *vectors[:40],
    ]
    vectors_df = with_conflicting_columns(
        scattered.createDataFrame(vectors + edge_case_rows, VECTORS_SCHEMA),
        "id",
        "vector",
        "shard",
        "score",
    )
    index = neighbours.build_index(vectors_df, shard_values=8_000, leaf_size=4)
    actual = sorted(
        neighbours.search(
            index, vectors_df.filter("vec_id % 10 = 0"), 5, 1, block_values=1_500
        ).collect()
    )
    expected = brute_force_knn(vectors, vectors[::10], 5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )
    shard_sizes = [len(row.ids) for row in index.filter("dimension = 4").collect()]
    assert sum(shard_sizes) == 1000 and max(shard_sizes) < 300


def test_default_search_has_full_recall_on_low_rank_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = list(
        enumerate((rng.normal(size=(2000, 8)) @ rng.normal(size=(8, 64))).tolist())
    )
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    actual = sorted(
        neighbours.search(
            neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), 5
        ).collect()
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_knn(vectors, vectors[::50], 5)
    ]


@pytest.mark.parametrize("shards, blocks", [(12, 3), (3, 7), (1, 2)])
def test_each_shard_block_pair_is_scheduled_once_in_bounded_waves(
    spark, shards, blocks
):
    def collect_pairs(wave: int) -> list:
        block_ids = neighbours.partners(F.col("id"), F.lit(blocks), wave, waves=3)
        return spark.range(shards).select("id", F.explode(block_ids)).collect()

    pairs_by_wave = [collect_pairs(wave) for wave in range(3)]
    assert sorted(chain(*pairs_by_wave)) == list(product(range(shards), range(blocks)))
    assert max(map(len, pairs_by_wave)) <= max(shards, blocks)


def test_relaxation_increases_pruning_within_approximation_bound():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 6))
    queries = rng.normal(size=(100, 6))
    tree = VantageTree.build(np.arange(4000), vectors, leaf_size=8)
    exact, relaxed = (
        tree.search(np.full(100, -1), queries, 5, relaxation) for relaxation in (1, 2)
    )
    assert relaxed.comparisons < exact.comparisons < 0.3 * 100 * 4000
    assert np.all(relaxed.reach(np.arange(100)) <= 2 * exact.reach(np.arange(100)))


def test_cosine_similarity_is_stable_at_extreme_magnitudes():
    tree = VantageTree.build(
        np.arange(2), np.array([[3e200, 4e200], [3e-200, -4e-200]]), leaf_size=2
    )
    assert tree.search(np.array([9]), np.array([[1e300, 0]]), 2, 1).scores.tolist() == [
        pytest.approx([0.6, 0.6])
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            neighbours.search(
                neighbours.build_index(vectors_df), queries_df, 5
            ).collect()
            == []
        )


def test_nearest_vectors_job_has_at_least_90_percent_recall(spark, data_dir):
    vectors = fetch_sql_rows(
        f"{data_dir}/sf0.1", "SELECT vec_id, embedding FROM embeddings"
    )
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(
            vectors, [row for row in vectors if row[0] % 50 == 0], 5
        )
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_vectors(spark, f"{data_dir}/sf0.1").collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )

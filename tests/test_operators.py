"""Check distributed operators against brute-force results, using random data with one hot key across many partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.operators.batches import compute_batch_boundaries
from tiffin.operators.components import connected_components
from tiffin.operators.effects import fit_ridge_effects
from tiffin.operators.joins import join_as_of, join_within, lookup
from tiffin.operators.pairs import frequent_pairs
from tiffin.operators.running import (
    greatest_before,
    last_before,
    total_before,
    with_adjacent_value,
    with_running_aggregates,
)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.6 else rng.choice("abcxyz")


def minute(offset: int) -> datetime:
    return datetime(2024, 3, 10) + timedelta(minutes=offset)


@pytest.mark.parametrize(
    ("key", "descending"), [(["k"], False), (["k"], True), ([], False)]
)
def test_running_aggregates(scattered, chance, key, descending):
    rows = [
        (
            skewed_key(chance),
            ts,
            chance.randrange(-9, 10) if chance.random() < 0.1 else None,
        )
        for ts in range(300)
    ]
    value = F.col("v")
    aggregates = {
        "total": total_before(value),
        "greatest": greatest_before(value),
        "last": last_before(value),
    }
    df = scattered.createDataFrame(rows, "k string, at int, v int")
    result = with_running_aggregates(
        df, key, ["at"], descending=descending, **aggregates
    )

    ordered_rows = rows[::-1] if descending else rows
    expected = []
    for index, row in enumerate(ordered_rows):
        preceding = [
            v
            for k, _, v in ordered_rows[:index]
            if v is not None and (not key or k == row[0])
        ]
        expected.append(
            (
                *row,
                sum(preceding),
                max(preceding, default=None),
                preceding[-1] if preceding else None,
            )
        )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_value_matches_lag_and_lead(scattered, chance, following):
    rows = [
        (skewed_key(chance), minute(i), chance.choice([None, i])) for i in range(300)
    ]
    df = scattered.createDataFrame(rows, "k string, at timestamp_ntz, v int")
    last_by_key, expected = {}, []
    for row in rows[::-1] if following else rows:
        expected.append((*row, last_by_key.get(row[0])))
        last_by_key[row[0]] = row[2]
    result = with_adjacent_value(df, ["k"], "at", F.col("v"), "n", following)
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_lookup_matches_int_and_bigint_join_keys(scattered):
    df = scattered.sql("VALUES (1), (2), (NULL) t(k)")
    lookup_df = scattered.sql(
        "VALUES (1L, 'found'), (9999999999L, 'too large') t(k, v)"
    )
    assert dict(lookup(df, lookup_df, ["k"], "left").collect()) == {
        1: "found",
        2: None,
        None: None,
    }


def test_as_of_and_range_joins(scattered, chance):
    events = [
        (i, skewed_key(chance), minute(chance.randrange(300))) for i in range(200)
    ]
    versions = sorted(
        {(skewed_key(chance), minute(chance.randrange(300))) for _ in range(60)}
    )
    left = scattered.createDataFrame(
        [*events, (-1, "hot", None)], "n int, k string, at timestamp_ntz"
    )
    right = scattered.createDataFrame(versions, "k string, since timestamp_ntz")

    as_of = {
        n: max(
            (since for key, since in versions if key == k and since <= ts), default=None
        )
        for n, k, ts in events
    }
    assert dict(
        join_as_of(left, right, ["k"], "at", "since").select("n", "since").collect()
    ) == {**as_of, -1: None}

    tolerance = timedelta(minutes=7)
    in_range = [
        (n, since)
        for n, k, ts in events
        for key, since in versions
        if key == k and abs(ts - since) <= tolerance
    ]
    assert (
        sorted(
            join_within(left, right, ["k"], "at", "since", tolerance)
            .select("n", "since")
            .collect()
        )
        == in_range
    )


@pytest.mark.parametrize(
    ("limit", "block_batches"), [(1, 30), (7, 4), (40, 100), (5_000, 100)]
)
def test_batch_boundaries(spark, chance, limit, block_batches):
    sizes = [
        (value, chance.choice([1, 1, 1, 1, 2, 3, 60]) if value % 3 == 0 else 1)
        for value in range(200)
    ]
    expected, running_total, batch_start = [], 0, 0
    for value, size in sizes:
        running_total += size
        if running_total - batch_start >= limit or value == sizes[-1][0]:
            expected.append((value, running_total))
            batch_start = running_total
    df = spark.createDataFrame(sizes, "value int, size bigint")
    assert (
        sorted(compute_batch_boundaries(df, "value", limit, block_batches).collect())
        == expected
    )


@pytest.mark.parametrize("support", [1, 3])
def test_frequent_pairs(scattered, chance, support):
    baskets = [
        sorted(chance.sample(range(40), size))
        for size in [40, 30, 25, 12, 9, 6] + [1, 2, 3, 4] * 10
    ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = scattered.createDataFrame(rows, "basket int, item int")
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= support
    )
    assert (
        sorted(frequent_pairs(basket_items, support, block_items=5).collect())
        == expected
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    large_basket = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    small_baskets = spark.sql(
        "VALUES (1, 5), (1, 6), (2, 5), (2, 6), (2, 7) t(basket, item)"
    )
    assert frequent_pairs(large_basket.union(small_baskets), support=3).collect() == [
        (5, 6, 3)
    ]


def test_connected_components(spark, chance):
    chain = chance.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    expected = {
        **dict.fromkeys(range(101, 160), 100),
        **dict.fromkeys([*range(201, 400), 999], 200),
        2: 1,
        3: 1,
    }
    assert (
        dict(
            connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
        )
        == expected
    )


def test_ridge_effects(spark, chance):
    observations = [
        (min(chance.randrange(12), 7), min(chance.randrange(9), 4), chance.gauss(0, 2))
        for _ in range(3_000)
    ]
    design = np.zeros((len(observations), 8 + 5))
    for row, (factor, control, _) in enumerate(observations):
        design[row, [factor, 8 + control]] = 1
    expected = np.linalg.solve(
        design.T @ design + 20 * np.eye(13),
        design.T @ [value for *_, value in observations],
    )

    df = spark.createDataFrame(observations, "f int, c int, value double")
    group_stats = df.groupBy("f", "c").agg(
        F.count("*").alias("n"), F.sum("value").alias("excess")
    )
    effects = dict(fit_ridge_effects(group_stats, "f", "c", penalty=20.0).collect())
    assert [effects[level] for level in range(8)] == pytest.approx(
        expected[:8], abs=1e-6
    )

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.extracts import at
from tiffin.operators import history
from tiffin.operators.history import OPEN_END
from tiffin.operators.merge import insert_if_absent, last_id, replace_groups, upsert
from tiffin.tables import Table
from tiffin.workspace import Scratch, get_shared_dir


def stored(table: Table, **options) -> list[tuple]:
    return sorted(map(tuple, table.read(**options).collect()), key=repr)


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), "k string, v int", ["k"])
    assert stored(table) == []
    table.upsert(spark.sql("VALUES ('a', 1), ('b', 1), ('c', 1), (NULL, 1) t(k, v)"))
    table.upsert(
        spark.sql("VALUES ('a', 2), ('b', NULL), (NULL, 2) t(k, v)"),
        delete_if="v IS NULL",
    )
    table.upsert(
        spark.sql("VALUES ('a', NULL), ('b', 3) t(k, v)"), delete_if="v IS NULL"
    )
    expected = [("b", 3), ("c", 1), (None, 2)]
    assert stored(table) == expected

    assert not table.compact()
    assert table.compact(min_writes=2)
    assert stored(table) == expected
    assert stored(table, after_write=2) == [("b", 3)]
    assert len(table.superseded_folders()) == 3


def test_find_matches_only_current_row_versions(scattered, tmp_path):
    table = Table(scattered, str(tmp_path), "k string, n int, v int", ["k", "n"])
    table.upsert(
        scattered.sql(
            "VALUES ('a', 1, 1), ('a', 2, 1), ('a', 3, 1), ('b', 1, 1) t(k, n, v)"
        )
    )
    table.upsert(
        scattered.sql("VALUES ('a', 1, 2), ('a', 2, NULL) t(k, n, v)"),
        delete_if="v IS NULL",
    )
    batch_df = scattered.sql("VALUES ('a', 1, 1), ('a', 1, 1) t(k, n, v)")
    assert sorted(table.find(batch_df, ["k", "n"]).collect()) == [("a", 1, 2)]
    assert sorted(table.find(batch_df, ["k"]).collect()) == [("a", 1, 2), ("a", 3, 1)]
    assert sorted(table.find(batch_df, ["v"]).collect()) == [("a", 3, 1), ("b", 1, 1)]


def test_writes_are_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(spark.range(10).filter(F.assert_true(F.col("id") < 9).isNull()))
    assert stored(table) == [(0,), (1,)]
    table.clear()
    assert table.is_blank() and snapshot_df.count() == 2


def test_ids_are_consecutive_and_in_key_order_across_partitions(scattered, tmp_path):
    table = Table(scattered, str(tmp_path), "id bigint, k bigint")
    keys_df = scattered.range(3_000, numPartitions=5).select(
        (F.col("id") * 7 % 1_000).alias("k")
    )
    insert_if_absent(table, keys_df.filter("k >= 400"), ["k"])
    assert insert_if_absent(table, keys_df, ["k"]) == {
        "inserted": 400,
        "unchanged": 600,
    }
    assert insert_if_absent(table, keys_df, ["k"]) == {"unchanged": 1_000}
    assert sorted(stored(table)) == list(
        enumerate([*range(400, 1_000), *range(400)], start=1)
    )


def test_upsert_if_newer_preserves_ids_and_skips_stale_rows(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "id bigint, k string, version int, v string", ["k"]
    )
    upsert(
        table,
        spark.sql(
            "VALUES ('a', 1, 'old'), ('a', 5, 'new'), ('b', 5, 'new') t(k, version, v)"
        ),
        ["version"],
    )
    batch_df = spark.sql(
        "VALUES ('a', 4, 'late'), ('b', 6, NULL), ('c', 1, 'new') t(k, version, v)"
    )
    assert upsert(table, batch_df, ["version"], "if_newer") == {
        "inserted": 1,
        "updated": 1,
        "unchanged": 1,
    }
    assert stored(table) == [(1, "a", 5, "new"), (2, "b", 6, None), (3, "c", 1, "new")]


def test_replace_groups_deletes_group_rows_missing_from_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), "g int, k int", ["g", "k"])
    table.upsert(spark.sql("VALUES (1, 1), (1, 2), (2, 1), (3, 1) t(g, k)"))
    replace_groups(
        table,
        spark.sql("VALUES (1, 2), (1, 3) t(g, k)"),
        spark.sql("VALUES (1), (2) t(g)"),
    )
    assert stored(table) == [(1, 2), (1, 3), (3, 1)]


@pytest.fixture
def versioned(spark, tmp_path) -> Table:
    schema = "id bigint, k string, v string, active_from timestamp_ntz, active_to timestamp_ntz"
    return Table(spark, str(tmp_path), schema, ["k", "active_from"])


def day(day_of_month: int):
    return at(f"2024-01-{day_of_month:02d}")


def versions(spark, *value_day_pairs):
    rows = [("k", v, day(day_of_month)) for v, day_of_month in value_day_pairs]
    return spark.createDataFrame(rows, "k string, v string, t timestamp_ntz")


def test_merge_changed_versions_ignores_unchanged_values_and_replays(spark, versioned):
    initial_df = versions(spark, ("a", 1), ("a", 2), (None, 3), (None, 4))
    history.merge_changed_versions(versioned, initial_df, ["k"], "t", ["v"])
    assert history.merge_changed_versions(versioned, initial_df, ["k"], "t", ["v"]) == {
        "unchanged": 1
    }
    history.merge_changed_versions(
        versioned, versions(spark, ("late", 2), ("a", 5)), ["k"], "t", ["v"]
    )
    assert stored(versioned) == [
        (1, "k", "a", day(1), day(3)),
        (2, "k", None, day(3), day(5)),
        (3, "k", "a", day(5), OPEN_END),
    ]


def test_merge_every_version_inserts_late_arriving_versions(spark, versioned):
    initial_df = versions(spark, ("a", 1), ("a", 5))
    history.merge_every_version(versioned, initial_df, ["k"], "t")
    history.merge_every_version(versioned, versions(spark, ("late", 3)), ["k"], "t")
    assert history.merge_every_version(versioned, initial_df, ["k"], "t") == {
        "unchanged": 3
    }
    assert stored(versioned) == [
        (1, "k", "a", day(1), day(3)),
        (2, "k", "a", day(5), OPEN_END),
        (3, "k", "late", day(3), day(5)),
    ]


def test_scratch_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner_file = Path(
                inner.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
            )
            assert inner_file.is_relative_to(
                get_shared_dir(spark).removeprefix("file:")
            )
        assert not inner_file.exists() and outer_df.count() == 3


@pytest.mark.parametrize("key", [(), ("k",)], ids=["appends", "upserts"])
def test_small_writes_are_compacted_without_rewriting_large_files(spark, tmp_path, key):
    table = Table(spark, str(tmp_path), "k bigint, v string", key)
    table.replace(
        spark.range(20_000).selectExpr("id AS k", "sha2(string(id), 256) AS v")
    )
    large_files = set(table.read().inputFiles())
    for i in range(1, 11):
        batch_df = spark.sql(
            f"SELECT inline(array((-{i} AS k, 'new' AS v), ({i} AS k, NULL AS v)))"
        )
        table.upsert(batch_df, delete_if="v IS NULL") if key else table.append(batch_df)
        table.compact(min_writes=3)
        files = set(table.read().inputFiles())
        assert large_files <= files and len({Path(file).parent for file in files}) <= 3
    assert table.read().count() == 20_000 + (0 if key else 20)
    assert [row for row in stored(table, after_write=9) if row[1]] == [
        (-10, "new"),
        (-9, "new"),
    ]


def test_last_id_does_not_scan_table(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), "id bigint, k bigint", ["k"])
    for keys_df in (spark.range(5), spark.range(2)):
        upsert(table, keys_df.toDF("k"), ["k"])
    table.compact(min_writes=1, min_share=0)
    monkeypatch.setattr(Table, "_scan", lambda *_: 1 / 0)
    assert last_id(table) == 5

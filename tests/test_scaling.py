"""Test the physical plan properties that jobs need to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.extracts import at, add_six_orders
from tiffin.analytics import audits, finance, pricing
from tiffin.operators.effects import fit_ridge_effects
from tiffin.operators.joins import lookup, join_children
from tiffin.operators.merge import INSERTED, OUTCOME, materialise_latest
from tiffin.plans.quality_runs import json_canonical
from tiffin.session import configure
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import Table
from tiffin.warehouse import layout, records, staging
from tiffin.warehouse.star import SourceStar
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import Scratch, get_size_bytes


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def sources(spark, data_dir) -> Sources:
    return Sources.parquet(spark, f"{data_dir}/sf0.1")


def test_scan_pushes_down_cursor_filters_and_prunes_columns(sources, plan):
    assert "GreaterThan(id,17)" in plan(sources.read(feeds.BONUS_OUTBOX, 17))
    orders_plan = plan(
        records.closed_orders(sources.read(feeds.ORDER_DOCS, at("2024-03-01")))
    )
    assert "GreaterThan(update_ts,2024-03-01T00:00)" in orders_plan
    assert "order_items" not in orders_plan and "remark" not in orders_plan


def test_versions_are_partially_deduplicated_before_shuffle(sources, plan):
    assert "row_number(), 1, Partial" in plan(
        records.get_latest_versions(sources.read(feeds.ORDER_DOCS))
    )


def test_payload_is_reparsed_only_for_precision_sensitive_numbers(sources, plan):
    parse_inputs = re.findall(
        r"parseJson\((\w+)", plan(SourceStar(sources).accepted(layout.SALES))
    )
    assert sorted(parse_inputs) == ["CASE", "concat"]


@pytest.mark.parametrize(
    "job",
    [
        finance.settlement_rollup,
        finance.courier_tariff_comparison,
        audits.order_reconciliation,
        pricing.menu_changes,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, data_dir, plan, job
):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop|SinglePartition",
        plan(job(spark, f"{data_dir}/sf0.1")),
    )


def test_menu_change_windows_use_digest_instead_of_full_menu(spark, data_dir, plan):
    physical_plan = plan(pricing.menu_changes(spark, f"{data_dir}/sf0.001"))
    window_inputs = re.findall(r"\) Window\nInput (.*)", physical_plan)
    assert window_inputs and all(
        "digest#" in columns and "menu#" not in columns for columns in window_inputs
    )


@pytest.fixture(scope="module")
def session(spark):
    """Create a session in which a few thousand rows for one key trigger skew join handling."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64kb")
    return session


def test_join_children_splits_skewed_partitions(session, plan):
    deliveries_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 900) AS courier_id",
        "sha2(string(id), 256) AS delivery_key",
    )
    joined_df = join_children(
        session.range(1_000).toDF("courier_id"), deliveries_df, ["courier_id"]
    )
    counts_df = joined_df.agg(F.count("*"), F.count_if(F.isnull("delivery_key")))
    assert counts_df.collect() == [(90_399, 399)]
    assert "skew=true" in plan(counts_df) and "Outer" not in plan(counts_df)


def test_lookup_splits_skewed_partitions_with_aggregated_parent(session, plan):
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha2(string(id), 256) AS v"
    )
    joined_df = lookup(df, df.groupBy("k").count(), ["k"]).agg(
        F.max("v"), F.max("count")
    )
    assert joined_df.collect()[0][1] == 30_000
    assert "skew=true" in plan(joined_df)


def test_incremental_read_scans_only_new_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", ["id"])
    for start in (0, 10):
        table.upsert(spark.range(start, start + 10, numPartitions=1))
    assert len(table.read(after_write=1).inputFiles()) == 1


def test_find_pushes_down_batch_key_range(spark, tmp_path, plan):
    table = Table(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(100))
    matched_df = table.find(spark.range(90, 96, 5), ["id"])
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,95)" in plan(matched_df)
    assert sorted(matched_df.collect()) == [(90,), (95,)]
    assert table.find(spark.range(0), ["id"]).isEmpty()


@pytest.fixture
def outgrown(spark, data_dir):
    """Create a session whose broadcast threshold is 1/20 the size of the smallest extract's delivery feed."""
    session = configure(spark.newSession())
    feed_bytes = get_size_bytes(spark, f"{data_dir}/sf0.001/delivery_feed.parquet")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", feed_bytes // 20)
    return session


def test_large_feed_payloads_are_not_broadcast(outgrown, data_dir, plan):
    assert "Broadcast" not in plan(json_canonical(outgrown, f"{data_dir}/sf0.001"))


def test_large_delivery_feed_is_not_broadcast_in_order_lookup(outgrown, data_dir, plan):
    deliveries_df = SourceStar.parquet(outgrown, f"{data_dir}/sf0.001").accepted(
        layout.DELIVERIES
    )
    orders_df = outgrown.range(10**6).selectExpr("string(id) AS order_key")
    assert "Broadcast" not in plan(lookup(deliveries_df, orders_df, ["order_key"]))


def test_ridge_solver_iterations_do_not_broadcast_vectors(spark, plan, monkeypatch):
    plans, original_keep = [], Scratch.keep

    def spy_keep(scratch: Scratch, df: DataFrame) -> DataFrame:
        plans.append(plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    cells_df = spark.sql("SELECT 1 AS who, 1 AS whom, 2 AS n, 6D AS excess")
    assert fit_ridge_effects(
        cells_df, "who", "whom", penalty=2.0
    ).first().effect == pytest.approx(1)
    assert plans[2:] and not any(
        "Broadcast" in physical_plan for physical_plan in plans[2:]
    )


def test_table_and_scratch_files_compress_better_than_default_parquet(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "to_json(struct(id, md5(string(id)))) AS document"
    )
    df.write.parquet(f"{tmp_path}/plain")
    table = Table(spark, f"{tmp_path}/table", df.schema)
    table.append(df)
    with Scratch(spark) as scratch:
        sizes = [
            get_size_bytes(spark, *stored_df.inputFiles())
            for stored_df in (table.read(), scratch.keep(df))
        ]
    assert max(sizes) < 0.7 * get_size_bytes(spark, f"{tmp_path}/plain")


def test_incremental_staging_does_not_shuffle_document_payloads(
    scattered, tmp_path, plan, monkeypatch
):
    warehouse = Warehouse(scattered)
    users_df = add_six_orders().sources(scattered, tmp_path).read(feeds.USER_DOCS)
    staging.stage_batch(warehouse, feeds.USER_DOCS, users_df)
    monkeypatch.setattr(staging, "settle", lambda matched_df, *_: plan(matched_df))
    with Scratch(scattered) as scratch:
        physical_plan = staging.LOADS[feeds.USER_DOCS].classify(
            users_df, warehouse.table(layout.STG_USERS), scratch
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", physical_plan)
    assert shuffle_inputs and not any(
        "object_value#" in columns for columns in shuffle_inputs
    )


def test_lookup_shuffles_only_input_columns(session, plan):
    physical_plan = plan(
        lookup(
            session.range(90, numPartitions=2),
            session.range(9, numPartitions=2),
            ["id"],
        )
    )
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", physical_plan) == ["1", "1"]


def test_events_are_staged_without_a_shuffle(sources, plan):
    events_df = sources.read(feeds.BONUS_OUTBOX)
    assert "Exchange" not in plan(
        staging.LOADS[feeds.BONUS_OUTBOX].stored_form(events_df, at("2024-03-01"))
    )


@pytest.fixture
def kept_steps(plan, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to scratch storage."""
    plans, original_keep = [], Scratch.keep

    def spy_keep(scratch: Scratch, df: DataFrame) -> DataFrame:
        plans.append(plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    return plans


@pytest.mark.parametrize(
    "feed", [feeds.ORDER_DOCS, feeds.DELIVERY_FEED], ids=lambda feed: feed.name
)
def test_initial_load_deduplicates_and_assigns_ids_in_one_shuffle(
    scattered, data_dir, kept_steps, feed
):
    warehouse = Warehouse(scattered)
    staging.stage_batch(
        warehouse, feed, Sources.parquet(scattered, f"{data_dir}/sf0.01").read(feed)
    )
    assert "".join(kept_steps).count(") Exchange\n") == 1
    keys, ids = zip(
        *sorted(
            warehouse.read(staging.LOADS[feed].spec).select("object_id", "id").collect()
        )
    )
    assert list(ids) == list(range(1, len(set(keys)) + 1))


@pytest.mark.parametrize(
    ("key", "latest"),
    [("greatest(id, 29999)", range(29_999, 90_000)), ("id div 5", range(4, 90_000, 5))],
    ids=["one key", "all keys"],
)
def test_many_versions_are_partially_deduplicated_before_range_partitioning(
    scattered, kept_steps, key, latest
):
    versions_df = scattered.range(90_000, numPartitions=4).selectExpr(
        f"{key} AS k",
        "id AS version",
        "bigint(NULL) AS id",
        f"'{INSERTED}' AS {OUTCOME}",
    )
    with Scratch(scattered) as scratch:
        batch = materialise_latest(versions_df, ["k"], ["version"], 0, scratch)
        assert sorted(batch.changes().select("id", "version").collect()) == list(
            enumerate(latest, start=1)
        )
    assert kept_steps[0].index("row_number(), 1, Partial") < kept_steps[0].index(
        ") Exchange\n"
    )

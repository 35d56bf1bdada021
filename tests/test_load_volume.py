"""Tests for how much data warehouse loads shuffle and write as intermediate output."""

import re
from contextlib import suppress

import pytest

from tests.extracts import at, add_six_orders
from tiffin import tables
from tiffin.operators import joins
from tiffin.operators.merge import INSERTED, OUTCOME, REJECTED, UNCHANGED
from tiffin.plans.detail_runs import (
    SimulatedCrash,
    CrashBeforeCursorWarehouse,
    dm_deliveries,
)
from tiffin.sources import feeds
from tiffin.warehouse import detail, jobs, layout, marts, repairs, staging
from tiffin.warehouse.star import StoredStarSchema
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import Scratch


@pytest.fixture
def shuffles(capsys):
    """Provide a function that returns the input column names of each shuffle in a DataFrame's physical plan."""

    def get_shuffle_columns(df) -> list[set[str]]:
        df.explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    return get_shuffle_columns


def test_initial_load_nulls_resolved_keys_before_later_lookups_but_pending_records_retain_them(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    extract = add_six_orders()
    original_lookup = detail.lookup
    seen_keys = {}
    extract.order("o7", "u1", "r9", "CLOSED", "2024-02-04 10:00:00")
    extract.payment(
        "o7", "2024-02-04 10:00:00", ("p1", 1, 100, 0, 0), ("p9", 1, 100, 0, 0)
    )
    extract.delivery("d7", "o7", "c2", "2024-02-04 10:00:00")

    def spy_lookup(df, parent, on, how):
        for name, later_join_key in (
            ("user", "order_ts"),
            ("courier", "order_key"),
            ("product", "order_key"),
        ):
            if on == [later_join_key] and f"{name}_key" in df.columns:
                seen_keys[name] = {
                    key
                    for (key,) in df.filter(detail.is_valid())
                    .select(f"{name}_key")
                    .collect()
                }
        return original_lookup(df, parent, on, how)

    def get_pending(spec, *columns):
        return sorted(
            detail.get_pending_table(warehouse, spec)
            .read()
            .filter("order_key = 'o7'")
            .select(*columns)
            .collect()
        )

    monkeypatch.setattr(detail, "lookup", spy_lookup)
    jobs.load_tables(
        warehouse, extract.sources(spark, tmp_path), layout.DELIVERIES, layout.SALES
    )
    assert get_pending(layout.ORDERS, "user_key", "restaurant_key", "missing") == [
        ("u1", "r9", ["restaurant"])
    ]
    assert get_pending(layout.DELIVERIES, "courier_key", "missing") == [
        ("c2", ["order"])
    ]
    assert get_pending(layout.SALES, "product_key", "missing") == [
        ("p1", ["order"]),
        ("p9", ["order", "product"]),
    ]
    assert seen_keys == {"user": {None}, "courier": {None}, "product": {None, "p9"}}


def test_sales_replayed_after_crash_are_counted_as_unchanged_without_carrying_values(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    sources = add_six_orders().sources(spark, tmp_path)
    settle = detail.settle
    seen = []
    jobs.load_tables(warehouse, sources, layout.ORDERS, layout.PRODUCTS)
    staging.stage_feed(warehouse, sources, feeds.BONUS_OUTBOX)
    with suppress(SimulatedCrash):
        detail.load_table(
            CrashBeforeCursorWarehouse(spark, warehouse.location), layout.SALES
        )
    stored_rows = sorted(warehouse.read(layout.SALES).collect())

    def spy_settle(classified_df, *args):
        seen.extend(
            classified_df.select(OUTCOME, "id", "order_id", "total_sum").collect()
        )
        return settle(classified_df, *args)

    monkeypatch.setattr(detail, "settle", spy_settle)
    assert detail.load_table(warehouse, layout.SALES).counts == {UNCHANGED: 6}
    assert sorted(warehouse.read(layout.SALES).collect()) == stored_rows
    assert seen == [(UNCHANGED, None, None, None)] * 6


def test_replay_prefilters_stored_rows_before_joining(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark)
    extract = add_six_orders()
    join_input_counts = []
    # The malformed order key is synthetic test data.
    extract.payment(" O1", "2024-02-04 10:00:00", ("p1", 1, 100, 0, 0))
    extract.payment("o2", "2024-02-04 11:00:00", ("p2", 1, 100, 0, 0))
    extract.payment("o9", "2024-02-04 12:00:00", ("p3", 1, 100, 0, 0))
    jobs.load_tables(warehouse, extract.sources(spark, tmp_path), layout.SALES)

    def spy_narrow_to(stored_df, *args, **kwargs):
        join_input_counts.append(stored_df.count())
        return joins.narrow_to(stored_df, *args, **kwargs)

    monkeypatch.setattr(tables, "narrow_to", spy_narrow_to)
    transitions = repairs.replay(warehouse, layout.SALES).select(
        "order_key", "old_state", "new_state"
    )
    assert sorted(transitions.collect()) == [
        ("o1", "waiting", "loaded"),
        ("o9", "waiting", "waiting"),
    ]
    payload_count, product_count, order_count, sale_count = join_input_counts
    assert (payload_count, order_count, product_count, sale_count) == (2, 1, 2, 0)


@pytest.mark.parametrize("words", [1, 64, 1 << 18])
def test_sparse_lookup_is_exact_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    table = tables.Table(spark, str(tmp_path), "id bigint, version int", ["id"])
    table.upsert(spark.range(5_000).selectExpr("id", "1 AS version"))
    table.upsert(spark.range(15).selectExpr("id", "2 AS version"), delete_if="id = 14")
    batch = spark.range(1_000).selectExpr("int(nullif(id % 500, 0) * 7) AS id")
    matched_df = table.find(batch, ["id"], sparse=True)
    assert sorted(matched_df.collect()) == [
        (7, 2),
        *((key, 1) for key in range(21, 3_500, 7)),
    ]


def test_delivery_load_does_not_shuffle_order_key_in_timestamp_lookup(
    scattered, tmp_path, monkeypatch, shuffles
):
    extract = add_six_orders()
    location = f"{tmp_path}/warehouse"
    seen_keys = set()
    extract.delivery("d7", "o1", "c2", "2024-02-04 10:00:00")

    def spy_lookup(df, parent, on, how):
        if on == ["order_ts"] and "delivery_key" in df.columns:
            seen_keys.update(key for (key,) in df.select("order_key").collect())
        return joins.lookup(df, parent, on, how)

    monkeypatch.setattr(detail, "lookup", spy_lookup)
    deliveries = dm_deliveries(scattered, extract.write(tmp_path), location)
    pending_df = detail.get_pending_table(
        Warehouse(scattered, location), layout.DELIVERIES
    ).read()
    assert pending_df.select("order_key", "courier_key", "missing").collect() == [
        ("o1", "c2", ["timestamp"])
    ]
    assert seen_keys == {None}
    delivery_columns = {"id", "origin_id", "tip_sum", "rate"}
    assert [
        columns - delivery_columns
        for columns in shuffles(deliveries)
        if delivery_columns <= columns
    ] == [
        {"timestamp_id", "courier_id", "order_id"},
        {"order_ts", "courier_id", "order_id"},
        {"order_ts", "courier_key", "order_id"},
    ]
    assert min(deliveries.collect()) == (
        1,
        "d1",
        "o1",
        "c1",
        at("2024-01-10 12:00:00"),
        10,
        4,
    )


@pytest.mark.parametrize(
    ("live", "copies"), [(False, 0), (True, 1)], ids=["extract", "live source"]
)
def test_events_are_materialized_before_staging_only_for_live_sources(
    spark, tmp_path, monkeypatch, live, copies
):
    warehouse = Warehouse(spark)
    extract = add_six_orders()
    feed = feeds.BONUS_OUTBOX
    keep = Scratch.keep
    calls = []
    extract.event(None, "2024-02-04 10:00:00")
    file_sources = extract.sources(spark, tmp_path)
    sources = (
        file_sources.with_readers({feed: lambda *args: file_sources.read(feed, *args)})
        if live
        else file_sources
    )

    def spy_keep(scratch, df):
        calls.append(df)
        return keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    report = staging.stage_feed(warehouse, sources.as_of(at("2024-03-01")), feed)
    assert (report.counts, report.after) == ({INSERTED: 6, REJECTED: 1}, 7)
    assert sorted(
        event.id for event in warehouse.read(layout.STG_EVENTS).collect()
    ) == [1, 2, 3, 4, 5, 6]
    assert warehouse.quarantine(layout.STG_EVENTS).read().count() == 1
    assert len(calls) == copies


def test_settlements_join_restaurants_once_after_aggregating_orders(
    spark, scattered, tmp_path, shuffles
):
    warehouse = Warehouse(spark)
    jobs.load_tables(warehouse, add_six_orders().sources(spark, tmp_path), layout.SALES)
    result = marts.settlements(
        StoredStarSchema(Warehouse(scattered, warehouse.location))
    )
    assert sum("restaurant_key" in columns for columns in shuffles(result)) == 1
    assert sorted(
        result.select(
            "restaurant_id", "restaurant_name", "orders_count", "orders_total_sum"
        ).collect()
    ) == [
        ("r1", "Пицца", 2, 951.5),
        ("r2", "Sushi", 1, 2000),
        ("r2", "Sushi", 1, 3000),
    ]

"""Test a persisted warehouse across initial, incremental and no-op runs against hand-calculated expected values."""

import json
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.extracts import Extract, at, add_six_orders
from tiffin.functions.bands import Band
from tiffin.operators.history import OPEN_END
from tiffin.operators.quality import ConstraintViolation
from tiffin.plans.detail_runs import (
    SimulatedCrash,
    CrashBeforeCursorWarehouse,
    dm_users,
)
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.tables import Table
from tiffin.warehouse import detail, jobs, layout, marts, repairs, staging
from tiffin.warehouse.export import export_sales
from tiffin.warehouse.star import SourceStar, StoredStarSchema
from tiffin.warehouse.store import Warehouse


def format_rows(rows, *columns) -> list[str]:
    """Format rows as sorted strings of the given columns, defaulting to all columns except `id`."""

    def format_row(row) -> str:
        return " ".join(
            str(row[name])
            for name in columns or [name for name in row.__fields__ if name != "id"]
        )

    return sorted(map(format_row, rows))


def snapshot_tables(warehouse: Warehouse) -> dict:
    dfs = {spec: warehouse.read(spec) for spec in layout.ALL_TABLES}
    dfs["waiting"] = detail.get_pending_table(warehouse, layout.DELIVERIES).read()
    return dict(
        zip(
            dfs,
            map(
                sorted,
                run_concurrently(warehouse.spark, *(df.collect for df in dfs.values())),
            ),
        )
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("runs")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    extract = add_six_orders()
    extract.delivery("d6", "o5", "c3", "2024-02-02 10:00:00")
    jobs.run_warehouse(warehouse, extract.sources(spark, base_dir / "first"))
    first_snapshot = snapshot_tables(warehouse)

    extract.user("u1", "Анна", "anna-2", "2024-03-01")
    extract.user("u2", "Boris", None, "2024-03-01")
    extract.restaurant("r1", "Overtaken", [], "2024-03-01")
    extract.restaurant("r1", "Пицца", [("p1", "Small", "110")], "2024-03-02")
    extract.restaurant("r2", "Sushi Bar", None, "2024-03-02")
    extract.courier("c1", "Kimberly")
    extract.courier("c3", "Max")
    extract.courier("c4", "Idle")
    extract.order(
        "o2", "u2", "r1", "CANCELLED", "2024-01-10 18:30:00", edited="2024-03-03"
    )
    extract.order(
        "o7", "u1", "r1", "CLOSED", "2024-01-10 12:00:00", edited="2024-03-03"
    )
    extract.payment("o7", "2024-01-01 00:00:00", ("p1", 3, 0.145, 0, 0))
    sources = extract.sources(spark, base_dir / "second")
    jobs.run_warehouse(warehouse, sources)
    second_snapshot = snapshot_tables(warehouse)
    pending_order_revisions = (
        detail.get_pending_table(warehouse, layout.ORDERS).revisions().collect()
    )

    jobs.compact(warehouse, force=True)
    files_before = set(base_dir.rglob("*"))
    noop_reports = jobs.run_warehouse(warehouse, sources)
    return SimpleNamespace(
        warehouse=warehouse,
        first=first_snapshot,
        second=second_snapshot,
        held_orders=pending_order_revisions,
        idle=snapshot_tables(warehouse),
        idle_reports=noop_reports,
        idle_files=set(base_dir.rglob("*")) - files_before,
    )


def test_settlement_amounts_are_rounded_once(runs):
    assert format_rows(runs.first[layout.SETTLEMENT_REPORT]) == [
        "r1 Пицца 2024-01-10 2 951.50 60.00 42.50 237.88 653.63",
        "r2 Sushi 2024-01-31 1 3000.00 100.00 150.00 750.00 2150.00",
        "r2 Sushi 2024-02-02 1 2000.00 0.00 100.00 500.00 1500.00",
    ]


def test_courier_pay_covers_all_bands(runs):
    assert format_rows(runs.first[layout.COURIER_REPORT]) == [
        "1 Kim 2024 1 2 951.50 4.50 237.88 175.00 30.10 203.60",
        "1 Kim 2024 2 1 2000.00 4.00 500.00 150.00 50.00 197.50",
        "2 Lee 2024 1 1 3000.00 5.00 750.00 300.00 0.00 300.00",
        "2 Lee 2024 2 1 1000.00 0.00 250.00 100.00 0.00 100.00",
    ]


def test_initial_run_loads_all_detail_tables(runs):
    assert [len(runs.first[spec]) for spec in layout.DETAIL_TABLES] == [
        2,
        2,
        5,
        2,
        3,
        5,
        5,
        6,
    ]


@pytest.mark.parametrize(
    "spec", [*layout.STAGING_TABLES, *layout.DETAIL_TABLES], ids=lambda spec: spec.name
)
def test_surrogate_keys_are_contiguous_and_stable(runs, spec):
    assert set(format_rows(runs.first[spec], "id", *spec.key)) <= set(
        format_rows(runs.second[spec], "id", *spec.key)
    )
    assert [row.id for row in runs.second[spec]] == list(
        range(1, len(runs.second[spec]) + 1)
    )


def test_valid_updates_overwrite_and_invalid_updates_are_quarantined(runs):
    assert format_rows(runs.second[layout.USERS]) == [
        "u1 Анна anna-2",
        "u2 Boris boris",
    ]
    assert format_rows(runs.second[layout.COURIERS]) == [
        "c1 Kimberly",
        "c2 Lee",
        "c3 Max",
        "c4 Idle",
    ]
    rejected = runs.warehouse.quarantine(layout.USERS).records("user_key string")
    assert rejected.collect() == [("u2", ["missing:user_login"])]


def test_only_name_change_creates_restaurant_version(runs):
    assert [row[1:] for row in runs.second[layout.RESTAURANTS]] == [
        ("r1", "Пицца", at("2024-01-01"), OPEN_END),
        ("r2", "Sushi", at("2024-01-01"), at("2024-03-02")),
        ("r2", "Sushi Bar", at("2024-03-02"), OPEN_END),
    ]


def test_menu_update_versions_products_and_keeps_removed_products_active(runs):
    assert [
        (row.product_id, row.active_to) for row in runs.second[layout.PRODUCTS]
    ] == [
        ("p1", at("2024-03-02")),
        ("p2", OPEN_END),
        ("p3", OPEN_END),
        ("p1", OPEN_END),
    ]


def test_late_event_loads_with_current_product_version_and_exact_total(runs):
    sale = runs.second[layout.SALES][-1]
    assert (sale.product_id, sale.price, sale.total_sum) == (
        4,
        Decimal("0.15"),
        Decimal("0.44"),
    )


def test_orders_closed_in_same_second_share_timestamp_row(runs):
    assert runs.second[layout.TIMESTAMPS] == runs.first[layout.TIMESTAMPS]
    assert len(runs.second[layout.ORDERS]) == 6


def test_settlements_exclude_refunds_and_need_full_history_for_pre_rename_orders(runs):
    columns = ("restaurant_name", "settlement_date", "orders_total_sum")
    assert format_rows(runs.second[layout.SETTLEMENT_REPORT], *columns) == [
        "Пицца 2024-01-10 450.94"
    ]
    assert format_rows(
        marts.settlements(StoredStarSchema(runs.warehouse), history="all").collect(),
        *columns
    ) == [
        "Sushi Bar 2024-01-31 3000.00",
        "Sushi Bar 2024-02-02 2000.00",
        "Пицца 2024-01-10 450.94",
    ]


def test_delivery_stays_pending_until_courier_is_loaded(runs):
    assert format_rows(runs.first["waiting"], "delivery_key", "missing") == [
        "d6 ['courier']"
    ]
    assert runs.second["waiting"] == []
    assert runs.second[layout.DELIVERIES][-1].origin_id == "d6"


def test_courier_without_deliveries_is_quarantined_or_fails_only_courier_report_in_strict_mode(
    runs,
):
    warehouse = runs.warehouse
    quarantined = warehouse.quarantine(layout.COURIER_REPORT).records(
        layout.COURIER_REPORT.schema
    )
    assert format_rows(quarantined.collect(), "courier_name", "courier_order_sum") == [
        "Idle 200.00"
    ]

    last_writes = [warehouse.table(spec).last_write() for spec in layout.REPORT_TABLES]
    with pytest.raises(ConstraintViolation, match="missing:settlement_year"):
        marts.refresh_reports(warehouse, on_violation="fail")
    assert [warehouse.table(spec).last_write() for spec in layout.REPORT_TABLES] == [
        last_writes[0] + 1,
        last_writes[1],
    ]


def test_compaction_and_noop_run_leave_data_unchanged(runs):
    assert runs.idle == runs.second
    assert [report.table.name for report in runs.idle_reports if report.counts] == []
    assert format_rows(
        detail.get_pending_table(runs.warehouse, layout.ORDERS).read().collect(),
        "order_key",
    ) == ["o6"]


def test_run_without_new_rows_writes_no_files(runs):
    assert runs.idle_files == set()


def test_report_ids_are_independent_of_partitioning(runs, scattered):
    spec = layout.COURIER_REPORT
    report = scattered.createDataFrame(runs.first[spec], spec.schema).drop("id")
    for num_partitions in (1, 7):
        warehouse = Warehouse(scattered)
        marts.publish_report(warehouse, spec, report.repartition(num_partitions))
        assert sorted(warehouse.read(spec).collect()) == runs.first[spec]


def test_surrogate_keys_are_independent_of_query_plan_and_row_order(
    runs, scattered, tmp_path
):
    warehouse = Warehouse(scattered)
    extract = add_six_orders()
    for rows in extract.rows.values():
        rows.reverse()
    jobs.load_tables(
        warehouse, extract.sources(scattered, tmp_path), *layout.DETAIL_TABLES
    )
    for spec in (layout.STG_ORDERS, *layout.DETAIL_TABLES):
        assert sorted(warehouse.read(spec).collect()) == runs.first[spec]


def test_document_missed_by_cursor_is_resynced_and_loaded_by_default(spark, tmp_path):
    warehouse, extract = Warehouse(spark), Extract()
    extract.user("on-time", "A", "a", "2024-03-01")
    jobs.load_tables(
        warehouse, extract.sources(spark, tmp_path / "first"), layout.USERS
    )
    extract.user("late", "B", "b", "2024-02-01")
    sources = extract.sources(spark, tmp_path / "second")
    assert not staging.stage_feed(warehouse, sources, feeds.USER_DOCS).counts
    assert staging.resync(warehouse, sources, feeds.USER_DOCS)[2:] == (
        at("2024-03-01"),
        {"inserted": 1},
    )
    assert not staging.resync(warehouse, sources, feeds.USER_DOCS).counts
    detail.load_table(warehouse, layout.USERS)
    assert format_rows(warehouse.read(layout.USERS).collect(), "id", "user_id") == [
        "1 on-time",
        "2 late",
    ]


def test_replay_routes_each_record_to_exactly_one_table(spark, tmp_path):
    warehouse = Warehouse(spark)
    extract = add_six_orders()
    spec = layout.SALES
    items = [
        (" P1", 2, "1,25", None, 0),
        ("p1", 1, 3, 0, 0),
        ("unlisted", 1, "1,5", 0, 0),
        ("p1", -1, 1, 0, 0),
    ]
    extract.payment("O1 ", "2024-02-04", *items)
    jobs.load_tables(warehouse, extract.sources(spark, tmp_path), spec)
    assert format_rows(
        repairs.replay(warehouse, spec).collect(),
        "item_pos",
        "old_state",
        "new_state",
        "total_sum",
    ) == [
        "0 rejected loaded 2.50",
        "1 waiting loaded 3.00",
        "2 rejected waiting 1.50",
        "3 rejected rejected -1.00",
    ]
    assert format_rows(
        repairs.replay(warehouse, spec).collect(), "old_state", "new_state"
    ) == [
        "rejected rejected",
        "waiting waiting",
    ]
    tables = (
        warehouse.table(spec),
        detail.get_pending_table(warehouse, spec),
        warehouse.quarantine(spec),
    )
    assert [table.read().count() for table in tables] == [8, 1, 1]


def test_merge_duplicates_is_idempotent_and_requires_referential_integrity(
    spark, tmp_path
):
    orders = Table(
        spark, str(tmp_path / "orders"), "id bigint, key string, status string"
    )
    sales = Table(spark, str(tmp_path / "sales"), "order_id bigint, amount int")
    orders.replace(
        spark.sql(
            "VALUES (1, 'a', 'OPEN'), (5, 'a', 'CLOSED'), (3, 'b', 'OPEN') t(id, key, status)"
        )
    )
    sales.replace(
        spark.sql("VALUES (1, 7), (1, 7), (5, 7), (5, 7), (9, 1) t(order_id, amount)")
    )
    with pytest.raises(ConstraintViolation, match="dangling:order_id"):
        repairs.merge_duplicates({orders: "key"}, {sales: {"order_id": orders}})
    assert orders.read().count() == 3

    sales.replace(sales.read().filter("order_id != 9"))
    for _ in range(2):
        repairs.merge_duplicates({orders: "key"}, {sales: {"order_id": orders}})
    assert sorted(orders.read().collect()) == [(1, "a", "CLOSED"), (3, "b", "OPEN")]
    assert sales.read().collect() == [(1, 7), (1, 7)]
    assert sorted(repairs.get_id_mapping_table(orders).read().collect()) == [
        (1, 1),
        (3, 3),
        (5, 1),
    ]


def test_pending_record_is_not_rewritten_while_parent_is_missing(runs):
    assert format_rows(runs.held_orders, "order_key") == ["o6"]


def test_cursors_are_readable_in_sql(runs, spark):
    runs.warehouse.register_views()
    cursors = dict(
        spark.sql(
            "SELECT workflow_key, workflow_settings FROM dds_srv_wf_settings"
        ).collect()
    )
    assert len(cursors) == 8
    assert json.loads(cursors["fct_product_sales"])["last_loaded_id"] == 7


def test_failed_loads_recover_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    extract = add_six_orders()
    warehouse = Warehouse(spark)
    extract.user("u3", None, "nameless")
    extract.payment("o7", "2024-02-04", ("p1", 1, 1, 0, 0), ("p1", -1, 1, 0, 0))
    staging.stage(warehouse, extract.sources(spark, tmp_path / "first"))
    pending_table = detail.get_pending_table(warehouse, layout.SALES)
    required_specs = detail.with_parents([layout.SALES])

    def get_row_counts() -> list[int]:
        tables = (
            warehouse.table(layout.SALES),
            pending_table,
            warehouse.quarantine(layout.SALES),
        )
        return [table.read().count() for table in tables]

    with pytest.raises(ConstraintViolation, match="missing:user_name"):
        detail.load_detail(warehouse, required_specs, on_violation="fail")
    assert [spec for spec in required_specs if warehouse.table(spec).is_blank()] == [
        layout.USERS,
        layout.ORDERS,
        layout.SALES,
    ]

    detail.load_detail(warehouse, [layout.USERS, layout.ORDERS])
    with pytest.raises(SimulatedCrash):
        detail.load_table(
            CrashBeforeCursorWarehouse(spark, warehouse.location), layout.SALES
        )
    assert get_row_counts() == [6, 1, 1]
    assert detail.load_table(warehouse, layout.SALES)[1:3] == (-1, 7)
    assert get_row_counts() == [6, 1, 1]

    extract.order("o7", "u1", "r1", "CLOSED", "2024-02-04")
    jobs.load_tables(
        warehouse, extract.sources(spark, tmp_path / "second"), layout.ORDERS
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *_, **__: 1 / 0)
        detail.load_table(warehouse, layout.SALES)
    assert get_row_counts() == [6, 1, 1]
    # This time the retried sale is written, but the load fails before removing it from the pending table.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", lambda *_, **__: 1 / 0)
        detail.load_table(warehouse, layout.SALES)
    assert get_row_counts() == [7, 1, 1]
    detail.load_table(warehouse, layout.SALES)
    assert get_row_counts() == [7, 0, 1]


def test_job_resumes_from_existing_warehouse_location(spark, tmp_path):
    extract = Extract()
    location = str(tmp_path / "warehouse")
    extract.user("later-in-order", "B", "b")
    dm_users(spark, extract.write(tmp_path / "first"), location)

    incremental_extract = Extract()
    incremental_extract.user("earlier-in-order", "A", "a", "2024-02-01")
    users = dm_users(spark, incremental_extract.write(tmp_path / "second"), location)
    assert format_rows(users.collect(), "id", "user_id") == [
        "1 later-in-order",
        "2 earlier-in-order",
    ]


def test_limited_batch_includes_timestamp_ties_and_next_batch_resumes(spark, tmp_path):
    extract, warehouse = Extract(), Warehouse(spark)
    for key, update_ts in zip(
        "abcd", ["2024-01-01 00:00:00.5"] * 3 + ["2024-01-01 00:00:00.6"]
    ):
        extract.user(key, key, key, update_ts)
    reports = staging.drain(
        warehouse, extract.sources(spark, tmp_path), feeds.USER_DOCS, limit=2
    )
    assert [report.counts["inserted"] for report in reports] == [3, 1]


def test_staged_json_preserves_all_fields_and_sorts_keys(spark, tmp_path):
    extract, warehouse = Extract(), Warehouse(spark)
    extract.restaurant(
        "r", 'Кафе "1"', [None, ("p", None, "0.1234567891")], "2024-03-10 02:30:00.9"
    )
    staging.stage_feed(
        warehouse, extract.sources(spark, tmp_path), feeds.RESTAURANT_DOCS
    )
    assert warehouse.read(layout.STG_RESTAURANTS).first().object_value == (
        '{"_id":"r","menu":[null,{"_id":"p","category":null,"name":null,"price":0.1234567891}],'
        '"name":"Кафе \\"1\\"","update_ts":"2024-03-10 02:30:00"}'
    )


def test_courier_pay_selects_band_by_unrounded_rating_and_supports_custom_tariffs(
    spark,
):
    deliveries = spark.range(200).selectExpr(
        "1 AS courier_id",
        "id AS order_id",
        "TIMESTAMP_NTZ '2024-01-01' AS order_ts",
        "if(id < 179, 5, 4) AS rate",
        "100.00 AS total_sum",
        "1.00 AS tip_sum",
    )
    monthly = marts.aggregate_courier_months(deliveries)
    flat_rate = marts.Tariff(
        Decimal("0.125"), Decimal(1), [Band(None, Decimal("0.5"), Decimal(0))]
    )
    assert format_rows(monthly.select(marts.courier_pay()).collect()) == [
        "200 20000.00 4.90 5000.00 1600.00 200.00 1790.00"
    ]
    assert format_rows(monthly.select(marts.courier_pay(flat_rate)).collect()) == [
        "200 20000.00 4.90 2500.00 10000.00 200.00 10200.00"
    ]


def test_reexport_overwrites_only_requested_month_partition(spark, tmp_path):
    extract = add_six_orders()
    export_dir = tmp_path / "export"
    export_sales(
        SourceStar(extract.sources(spark, tmp_path / "first")), str(export_dir)
    )
    extract.user("u1", "Анна", "changed", "2024-03-01")
    reexported = export_sales(
        SourceStar(extract.sources(spark, tmp_path / "second")),
        str(export_dir),
        [date(2024, 2, 1)],
    )
    partition_dirs = sorted(path.name for path in export_dir.glob("order_month=*"))
    assert partition_dirs == ["order_month=2024-01-01", "order_month=2024-02-01"]
    logins = dict(reexported.select("order_key", "user_login").collect())
    assert (reexported.count(), logins["o3"], logins["o5"]) == (6, "anna", "changed")
    assert spark.read.parquet(str(export_dir)).count() == 6

    january_files = set(export_dir.glob("order_month=2024-01-01/*"))
    export_sales(
        SourceStar(Extract().sources(spark, tmp_path / "none")),
        str(export_dir),
        [date(2024, 2, 1)],
    )
    assert spark.read.parquet(str(export_dir)).groupBy(
        "order_month"
    ).count().collect() == [(date(2024, 1, 1), 4)]
    assert set(export_dir.glob("order_month=*/*")) == january_files


def test_strict_load_fails_on_invalid_record_before_shuffle(
    spark, tmp_path, monkeypatch
):
    warehouse, extract = Warehouse(spark), Extract()
    extract.user("u1", "Anna", None, "2024-03-01")
    staging.stage_feed(warehouse, extract.sources(spark, tmp_path), feeds.USER_DOCS)
    monkeypatch.setattr(
        detail, "settle", lambda *_: pytest.fail("The batch was shuffled.")
    )
    with pytest.raises(ConstraintViolation):
        detail.load_table(warehouse, layout.USERS, "fail")


def test_business_keys_are_retained_only_for_records_not_loaded(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    extract = Extract()
    original_settle = detail.settle
    captured_keys = []
    extract.user("u1", "Anna", "anna", "2024-03-01")
    extract.user("u2", "Boris", None, "2024-03-01")

    def settle_spy(validated, *args):
        captured_keys.extend(format_rows(validated.collect(), "user_id", "user_key"))
        return original_settle(validated, *args)

    monkeypatch.setattr(detail, "settle", settle_spy)
    jobs.load_tables(warehouse, extract.sources(spark, tmp_path), layout.USERS)
    assert captured_keys == ["u1 None", "u2 u2"]

"""Tests for erasing dormant users' personal data. All users, addresses and malformed payloads are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.extracts import at, add_six_orders
from tiffin.cli import main
from tiffin.functions.json_edits import replace_field_values
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.warehouse import erasure, jobs, layout
from tiffin.warehouse.store import Warehouse

CUTOFF = at("2024-02-01")
NOON = "2024-01-15 12:00:00"


def read_all_stored_text(warehouse: Warehouse) -> str:
    """Return the contents of every Parquet file as one string, including stale files that readers skip."""
    return " ".join(
        str(pq.read_table(file).to_pylist())
        for file in Path(warehouse.location).rglob("*.parquet")
    )


def snapshot_tables(warehouse: Warehouse) -> dict[str, list]:
    tables = list(jobs.iter_tables_with_auxiliaries(warehouse, layout.ALL_TABLES))
    results = run_concurrently(
        warehouse.spark, *(table.read().collect for table in tables)
    )
    return {
        table.path.removeprefix(warehouse.location): sorted(rows, key=str)
        for table, rows in zip(tables, results)
    }


@pytest.fixture(scope="module")
def erasing(spark, tmp_path_factory):
    """Build a warehouse and erase its dormant users. Every value that must be erased contains "private"."""
    base_dir = tmp_path_factory.mktemp("erasure")
    extract = add_six_orders()
    extract.user("gone", "private name", "private login", device="private phone")
    extract.user("nameless", None, "private too")
    extract.user("on the day", "Dora", "dora", "2024-02-01")
    for order, user, remark in (
        ("old", "gone", "private remark"),
        ("waits", "nameless", ""),
        ("kept", "u1", ""),
    ):
        extract.order(order, user, "r1", "CLOSED", NOON)
        extract.rows[feeds.ORDER_DOCS][-1]["remark"] = remark
    extract.payment("old", NOON, ("p1", 1, 100, 0, 0))
    extract.delivery(
        "e1",
        "old",
        "c1",
        NOON,
        address="private street",
        review={"text": "private }", "tags": [{}]},
    )
    extract.delivery("e2", "waits", "c1", NOON, rate=4.0, address="private lane")
    extract.delivery(
        "e3", "kept", "c1", NOON, address="Open Road", review={"text": "fine"}
    )
    extract.delivery(None, "old", "c1", NOON, address="private without a key")
    extract.delivery("e1", None, "c1", "no time", address="private without an order")
    for payload in (
        '{"order_id": "old", "address": "private and cut sh',
        '{"order_id": "kept", "address": "Cut Ro',
    ):
        extract.add(feeds.DELIVERY_FEED, fetched_at=at(NOON), payload=payload)
    sources = extract.sources(spark, base_dir / "extract")
    warehouse = Warehouse(spark, str(base_dir / "before"))
    jobs.run_warehouse(warehouse, sources)
    users = warehouse.table(layout.STG_USERS)
    users.upsert(users.read().filter("object_id = 'gone'"), note=users.note())
    jobs.run_warehouse(warehouse, sources)
    erased = erasure.erase_dormant(warehouse, CUTOFF, str(base_dir / "after"))
    return SimpleNamespace(
        before=warehouse, after=erased, sources=sources, rows=snapshot_tables(erased)
    )


def test_erased_values_are_absent_from_all_files(erasing):
    assert "private" in read_all_stored_text(erasing.before)
    remaining_text = read_all_stored_text(erasing.after)
    assert "private" not in remaining_text
    assert all(
        value in remaining_text
        for value in ("Open Road", "Cut Ro", "Dora", '"rate":4.0')
    )


def test_audit_reports_remaining_personal_data_per_user(erasing):
    assert sorted(
        map(tuple, erasure.audit_personal_data(erasing.after, CUTOFF).collect())
    ) == [
        ("gone", True, "erased", "erased", "erased", 1, 1, 0, 0, 0),
        ("nameless", True, "erased", None, None, 1, 1, 0, 0, 0),
        ("on the day", False, "dora", None, "Dora", 0, 0, 0, 0, 0),
        ("u1", False, "anna", None, "Анна", 4, 4, 1, 1, 1),
        ("u2", False, "boris", None, "Boris", 3, 2, 0, 0, 0),
    ]


def test_erasure_changes_only_personal_data_tables_and_preserves_keys(erasing):
    before = snapshot_tables(erasing.before)
    after = erasing.rows
    assert {Path(table).name for table in before if before[table] != after[table]} == {
        "ordersystem_users",
        "ordersystem_orders",
        "deliverysystem_deliveries",
        "deliverysystem_deliveries_rejected",
        "dm_users",
        "dm_users_rejected",
    }
    assert all(
        [row[:2] for row in before[table]] == [row[:2] for row in after[table]]
        for table in before
    )


def test_resuming_loads_after_erasure_is_noop(erasing):
    files = set(Path(erasing.after.location).rglob("*"))
    jobs.run_warehouse(erasing.after, erasing.sources)
    assert set(Path(erasing.after.location).rglob("*")) == files


def test_erasure_is_idempotent(spark, erasing, tmp_path):
    location_args = ["--warehouse", erasing.after.location, "--to", str(tmp_path)]
    main(["erase", *location_args, "--dormant-since", "2024-02-01"], spark)
    assert snapshot_tables(Warehouse(spark, str(tmp_path))) == erasing.rows


def test_erasure_rejects_target_location_in_use(erasing):
    with pytest.raises(FileExistsError):
        erasure.erase_dormant(erasing.after, CUTOFF, erasing.before.location)


def test_replaces_only_top_level_json_values_and_preserves_other_text(spark):
    cases = {
        '{"a": "x", "n": 1.50e0}': '{"a":0, "n": 1.50e0}',
        '{"b": {"a": 1}, "a" : [{"c": "],"}, 2]}': '{"b": {"a": 1}, "a" :0}',
        '{"a":1,"\\u0061":2}': '{"a":0,"\\u0061":0}',
        '{"a": null, "b": "\\"a\\": 1"}': '{"a": null, "b": "\\"a\\": 1"}',
        '{"b": "a", "a": "cut \\': '{"b": "a", "a":0',
        json.dumps({"a": '\\"' * 50_000}): '{"a":0}',
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            df.select(
                "text", replace_field_values(F.col("text"), ["a"], F.lit("0"))
            ).collect()
        )
        == cases
    )

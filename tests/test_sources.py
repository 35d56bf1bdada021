"""Test the source readers. URLs, credentials and malformed lines are synthetic, and no connections are opened."""

import io
import json
import urllib.request
from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader

from tests.extracts import Extract, at
from tiffin.operators.quality import ConstraintViolation, Quarantine
from tiffin.sources import feeds
from tiffin.sources.documents import connector_reader, document_reader
from tiffin.sources.feeds import Sources
from tiffin.sources.relational import database_sources, relational_reader
from tiffin.sources.rest import HttpEndpoint, paged_reader, read_pages
from tiffin.warehouse import jobs, layout, staging
from tiffin.warehouse.store import Warehouse


def make_fake_endpoint(items: list[str], page_size=lambda offset: 3, failing_at=None):
    def handle_request(request) -> str:
        offset = request["offset"]
        if offset == failing_at:
            raise OSError("service unavailable")
        return " [ " + " ,\n".join(items[offset : offset + page_size(offset)]) + "]"

    return handle_request


@pytest.mark.parametrize("size", [0, 3, 96, 700])
@pytest.mark.parametrize(
    "page_size",
    [lambda offset: 3, lambda offset: 1 + offset % 7],
    ids=["even", "uneven"],
)
def test_pagination_reads_every_item_once_and_verbatim(spark, size, page_size):
    items = ["null" if i == 2 else f'{{"n": {i}.50, "s": "],["}}' for i in range(size)]
    assert sorted(
        read_pages(spark, make_fake_endpoint(items, page_size), connections=2).collect()
    ) == list(enumerate(items))


def test_pagination_stops_at_first_empty_page(spark):
    endpoint = make_fake_endpoint(["1"] * 300, lambda offset: 0 if offset == 60 else 3)
    assert read_pages(spark, endpoint).count() == 60


def test_pagination_propagates_request_errors(spark):
    with pytest.raises(Exception, match="service unavailable"):
        read_pages(spark, make_fake_endpoint(["1"] * 300, failing_at=99))


def test_every_request_includes_sort_order_and_time_window(spark):
    window = (datetime(2024, 1, 1), datetime(2024, 4, 1))
    rows = read_pages(
        spark,
        lambda request: json.dumps([request]),
        window,
        first_offset=5,
        page_limit=2,
    ).collect()
    params = {
        "sort_field": "date",
        "sort_direction": "asc",
        "from": "2024-01-01 00:00:00",
        "to": "2024-04-01 00:00:00",
    }
    assert [json.loads(row.payload) for row in rows] == [
        {**params, "offset": 5},
        {**params, "offset": 6},
    ]


def test_requests_stop_at_batch_limit(spark):
    endpoint = make_fake_endpoint(
        [json.dumps({"_id": f"c{i}"}) for i in range(5_000)], lambda offset: 20
    )
    call_count = spark.sparkContext.accumulator(0)
    sources = Sources(
        spark,
        {
            feeds.COURIER_FEED: paged_reader(
                spark, lambda req: call_count.add(1) or endpoint(req)
            )
        },
    )
    [run] = staging.stage(Warehouse(spark), sources, [feeds.COURIER_FEED], limited=True)
    assert (call_count.value, run.after, run.counts) == (5, 99, {"inserted": 100})


def test_paginated_feed_is_staged_in_batches(spark):
    items = [json.dumps({"_id": f"c{i}"}) for i in range(8)]
    sources = Sources(
        spark,
        {
            feeds.COURIER_FEED: paged_reader(
                spark, make_fake_endpoint(items), page_limit=2
            )
        },
    )
    warehouse = Warehouse(spark)
    assert [
        staging.stage_feed(warehouse, sources, feeds.COURIER_FEED).after
        for _ in range(3)
    ] == [5, 7, 7]
    assert warehouse.read(layout.STG_COURIERS).count() == 8


def test_http_requests_include_parameters_and_headers(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout) -> io.BytesIO:
        requests.append(request)
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = HttpEndpoint(
        "https://deliveries.example/items?sort=date", {"Authorization": "made-up"}
    )
    assert endpoint({"from": "2024-01-01 00:00:00", "offset": 3}) == "[]"
    assert (
        requests[0].full_url
        == "https://deliveries.example/items?sort=date&from=2024-01-01+00%3A00%3A00&offset=3"
    )
    assert requests[0].get_header(
        "Authorization"
    ) == "made-up" and "made-up" not in repr(endpoint)


def test_jdbc_read_is_partitioned_by_id_with_fixed_upper_bound(spark, monkeypatch):
    spark.range(10).selectExpr(
        "int(id) AS ID", "'u' AS ORDER_USER_ID"
    ).createOrReplaceTempView("accounts")
    updated_df = spark.range(12).selectExpr("int(id) AS ID", "'u' AS ORDER_USER_ID")
    calls = []
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: calls.append(options) or reader,
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _: (
            updated_df
            if calls[-1]["dbtable"] == "accounts"
            else spark.sql(f"SELECT * FROM {calls[-1]['dbtable']}")
        ),
    )
    read = relational_reader(
        spark,
        feeds.BONUS_USERS,
        {"url": "jdbc:made-up", "dbtable": "accounts"},
        connections=4,
    )

    df = read(6)
    assert df.dtypes == [("id", "bigint"), ("order_user_id", "string")]
    assert [row.id for row in df.collect()] == [7, 8, 9]
    assert {
        "partitionColumn": "id",
        "lowerBound": 7,
        "upperBound": 10,
        "numPartitions": 4,
    }.items() <= calls[-1].items()
    assert read(9).isEmpty()

    mapped_sources = database_sources(
        spark, {"url": "jdbc:made-up"}, {feeds.BONUS_USERS: "accounts"}
    )
    assert [
        row.id for row in mapped_sources.read(feeds.BONUS_USERS, 3, limit=2).collect()
    ] == [4, 5]
    assert "LIMIT 2" in calls[-2]["dbtable"]

    spark.table("accounts").createOrReplaceTempView("users")
    assert (
        database_sources(spark, {"url": "jdbc:made-up"}).read(feeds.BONUS_USERS).count()
        == 10
    )


def test_document_reader_preserves_undeclared_fields_and_quarantines_malformed_lines(
    spark, tmp_path
):
    export_path = tmp_path / "users.jsonl"
    lines = [
        '{"update_ts": "2024-01-01 00:00:00.25", "_id": "u1", "name": "Анна", "login": "a", "tags": {"z": 1, "a": []}}',
        '{"_id": "u2", "update_ts": "2021-01-01 00:00:00"}',
        "",
        '{"_id": "u3", "upda',
        '{"_id": "u3", "upda',
    ]
    export_path.write_text("\n".join(lines), encoding="utf-8")
    with pytest.raises(ConstraintViolation, match="json:malformed"):
        document_reader(spark, feeds.USER_DOCS, str(export_path))(
            feeds.START_OF_HISTORY
        )

    warehouse = Warehouse(spark)
    quarantine = Quarantine(spark, str(tmp_path / "unparsable"))
    reader = document_reader(
        spark, feeds.USER_DOCS, str(export_path), "quarantine", quarantine
    )
    jobs.load_tables(warehouse, Sources(spark, {feeds.USER_DOCS: reader}), layout.USERS)
    assert (
        '"tags":{"a":[],"z":1}' in warehouse.read(layout.STG_USERS).first().object_value
    )
    assert warehouse.read(layout.USERS).collect() == [(1, "u1", "Анна", "a")]
    assert [row.line for row in quarantine.records("line string").collect()] == [
        lines[-1]
    ]


def test_document_reader_unwraps_extended_json_ids_and_dates(spark, tmp_path):
    def make_user_json(key: str, update_ts: object, **extra) -> str:
        return json.dumps(
            {
                "read_seq": 1,
                "_id": {"$oid": key},
                "name": "A",
                "login": key,
                "update_ts": update_ts,
                **extra,
            }
        )

    visits = [{"at": {"$date": {"$numberLong": "-1500"}}, "read_seq": 2}]
    lines = [
        make_user_json(
            "a1",
            {"$date": "2024-03-10T02:30:00.25Z"},
            visits=visits,
            note='{"$oid": "kept"}',
        ),
        make_user_json("a2", {"$date": "2024-01-01T03:00:00+03:00"}, weight=1e300),
        make_user_json("a3", {"$date": 1_704_067_200_001}),
        make_user_json("a4", "2024-01-01T00:00:00.5Z"),
        make_user_json("a5", None),
    ]
    (tmp_path / "users.jsonl").write_text("\n".join(lines))
    warehouse = Warehouse(spark)
    reader = document_reader(spark, feeds.USER_DOCS, str(tmp_path))
    jobs.load_tables(warehouse, Sources(spark, {feeds.USER_DOCS: reader}), layout.USERS)
    staged_rows = sorted(warehouse.read(layout.STG_USERS).collect())
    expected_timestamps = [
        "2024-03-10 02:30:00.25",
        "2024-01-01",
        "2024-01-01 00:00:00.001",
        "2024-01-01 00:00:00.5",
    ]
    assert [row.update_ts for row in staged_rows] == list(map(at, expected_timestamps))
    assert staged_rows[0].object_value == (
        '{"_id":"a1","login":"a1","name":"A","note":"{\\"$oid\\": \\"kept\\"}","update_ts":"2024-03-10 02:30:00",'
        '"visits":[{"at":"1969-12-31 23:59:58","read_seq":2}]}'
    )
    assert "read_seq" not in staged_rows[1].object_value
    assert sorted(row.user_id for row in warehouse.read(layout.USERS).collect()) == [
        "a1",
        "a2",
        "a3",
        "a4",
    ]


@pytest.mark.parametrize(
    "edited", ['"yesterday"', '{"$date": "2024-02-30T00:00:00Z"}', "17"]
)
def test_invalid_update_timestamp_raises_constraint_violation(spark, tmp_path, edited):
    (tmp_path / "users.jsonl").write_text(f'{{"_id": "u1", "update_ts": {edited}}}')
    with pytest.raises(ConstraintViolation, match="unreadable:update_ts"):
        document_reader(spark, feeds.USER_DOCS, str(tmp_path))(feeds.START_OF_HISTORY)


def test_connector_preserves_undeclared_fields_and_resumes_from_cursor(spark, tmp_path):
    collection_df = spark.sql(
        "SELECT 'u1' AS _id, TIMESTAMP '2024-01-01 10:00:00.5' AS update_ts, 7 AS floor"
    )
    collection_df.write.parquet(str(tmp_path / "users"))
    reader = connector_reader(
        spark, feeds.USER_DOCS, "parquet", {"path": str(tmp_path / "users")}
    )
    warehouse = Warehouse(spark)
    [run] = staging.drain(
        warehouse, Sources(spark, {feeds.USER_DOCS: reader}), feeds.USER_DOCS
    )
    assert run.after == at("2024-01-01 10:00:00.5")
    staged_json = warehouse.read(layout.STG_USERS).first().object_value
    assert staged_json == '{"_id":"u1","floor":7,"update_ts":"2024-01-01 10:00:00"}'


def test_as_of_log_read_stops_at_first_row_reaching_cutoff(spark, tmp_path):
    extract = Extract()
    for event_ts in ("2024-02-01", None, "2024-03-01", "2024-01-01"):
        extract.event("{}", event_ts)
    sources = extract.sources(spark, tmp_path)
    assert [
        row.id
        for row in sources.as_of(at("2024-03-01")).read(feeds.BONUS_OUTBOX).collect()
    ] == [1, 2]
    assert sources.as_of(at("2030-01-01")).read(feeds.BONUS_OUTBOX).count() == 4

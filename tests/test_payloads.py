"""Test JSON handling against Python's built-in parser. The malformed payloads are synthetic."""

import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.extracts import Extract, at
from tiffin.functions import dump_values, json_values
from tiffin.functions.money import line_total
from tiffin.operators.payloads import parse_payloads, read_fields
from tiffin.plans.quality_runs import json_canonical
from tiffin.plans.staging_runs import stg_deliveries
from tiffin.sources import feeds

EDGE_CASE_PAYLOADS = [
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}]',
    '{"a": 1}, 0]',
    '{"a": 1}, {"a": 2}',
    '{"a": 1} /* note */',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": NaN}',
    '{"a": [1',
    '{"a": "line\nbreak"}',
    "{'a': 1}",
    '﻿{"a": 1}',
    "",
    " ",
    "null",
    "[{}]",
    '"{}"',
    "12",
    ' {\r\n"a"\t: 1 } \n',
    '{"a": 1, "a": 2}',
    "{}",
]


def parse_strict_json(text: str):
    """Parse strict JSON, wrapping numbers in tuples so that 1 and true compare unequal."""

    def parse_number(literal: str) -> tuple:
        return (Decimal(literal),)

    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_float=parse_number,
        parse_int=parse_number,
        parse_constant=reject_constant,
    )


def classify_json_error(text: str | None) -> str | None:
    try:
        return (
            "missing"
            if text is None
            else None if isinstance(parse_strict_json(text), dict) else "not_object"
        )
    except ValueError:
        return "malformed"


def assert_keys_sorted(text: str) -> None:
    def check_key_order(pairs: list) -> None:
        assert [key for key, _ in pairs] == sorted({key for key, _ in pairs})

    json.loads(text, object_pairs_hook=check_key_order)


def test_strict_parsing_matches_python_parser(spark):
    rng = random.Random(1)
    valid_json = '{"a": [1.5, {"b": "x\\n"}], "c": null}'
    positions = [rng.randrange(len(valid_json) + 1) for _ in range(2_000)]
    fuzz_chars = ' ,:"[]{}0e-\\'
    fuzzed = [
        valid_json[:pos] + rng.choice(fuzz_chars) + valid_json[pos + rng.randrange(2) :]
        for pos in positions
    ]
    payloads_df = spark.createDataFrame(
        [(text,) for text in [None, *EDGE_CASE_PAYLOADS, *fuzzed]], "text string"
    )
    for row in parse_payloads(payloads_df, "text").select("text", "problem").collect():
        assert row.problem == classify_json_error(row.text), row.text


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            json_values.TEXT,
            {
                '"x "': "x ",
                "5": "5",
                '""': "",
                '"\\u0416"': "Ж",
                '1, "v": "last"': "last",
            },
            [],
        ),
        (
            json_values.INTEGER,
            {"5": 5, '"5"': 5, "-0": 0},
            ["5.0", "1e1", '"05"', '" 5"', '"5\\n"', "2147483648", "true"],
        ),
        (json_values.LONG_INTEGER, {"2147483648": 2**31}, ["9223372036854775808"]),
        (
            json_values.NUMBER,
            {
                "0.14499999999999999999": "0.14499999999999999999",
                '"1E2"': "1E2",
                "-999999999999.5": "-999999999999.5",
            },
            [
                '"12,50"',
                '"+1"',
                '".5"',
                '"NaN"',
                "1e12",
                "1000000000000",
                '"1e999999999"',
                "[1]",
            ],
        ),
        (
            json_values.TIME,
            {'"2024-03-10T02:30:00.000001"': datetime(2024, 3, 10, 2, 30, 0, 1)},
            [
                '"2023-02-29 00:00:00"',
                '"2024-01-01"',
                '"2024-01-01 24:00:00"',
                '"2024-01-01 00:00:00Z"',
                "2024",
            ],
        ),
    ],
)
def test_read_fields_returns_null_unless_value_matches_type(
    spark, kind, readable, unreadable
):
    expected = {**readable, **dict.fromkeys(["null", *unreadable])}
    df = spark.createDataFrame(
        [(value, f'{{"v": {value}}}') for value in expected], "sent string, text string"
    )
    assert (
        dict(
            read_fields(parse_payloads(df, "text"), {"v": kind})
            .select("sent", "v")
            .collect()
        )
        == expected
    )


def test_unquoted_and_quoted_numbers_preserve_precision(spark):
    numbers = ["1.00499999999999999999e0", "1.004" + "9" * 40, "1.50"]
    rows = [
        (
            f'{{"s": "x\\": 2.5", "bare": {n}, "quoted": "{n}", "order_id": {n}, "n": 7}}',
        )
        for n in numbers
    ]
    fields = {
        "s": json_values.TEXT,
        "order_id": json_values.TEXT,
        "n": json_values.INTEGER,
    }
    fields |= dict.fromkeys(["bare", "quoted"], json_values.NUMBER)
    parsed_df = read_fields(
        parse_payloads(spark.createDataFrame(rows, "text string"), "text"), fields
    ).select(*fields)
    assert parsed_df.collect() == [
        ('x": 2.5', number, 7, number, number) for number in numbers
    ]


def test_amounts_with_zero_cents_are_staged_without_python_fallback(
    spark, tmp_path, monkeypatch
):
    extract = Extract()
    payload = '{"tip_sum": 50.00, "rate": 4.0 , "order_ts": "2024-01-01 00:00:00", "delivery_id": "d: 1.0, [2.0]"}'
    extract.add(feeds.DELIVERY_FEED, fetched_at=at("2024-01-01"), payload=payload)
    monkeypatch.setattr("tiffin.operators.payloads.exact_rewrite", lambda *_: 1 / 0)
    assert stg_deliveries(spark, extract.write(tmp_path)).first().object_value == (
        '{"delivery_id":"d: 1.0, [2.0]","order_ts":"2024-01-01 00:00:00","rate":4.0,"tip_sum":50.00}'
    )


def test_line_totals_are_rounded_once(spark):
    prices = [
        "0.145",
        "0.14499999999999999999",
        "-0.005",
        "19.99",
        "1.5e-2",
        "999999999999.994999999999999999",
    ]
    cases = [
        (quantity, price) for quantity in (0, 1, 3, -7, 2**31 - 1) for price in prices
    ]
    totals_df = spark.createDataFrame(cases, "q int, p string").withColumn(
        "t", line_total(F.col("q"), F.col("p"))
    )
    with localcontext(prec=80):
        for quantity, price, actual in totals_df.collect():
            assert actual == (quantity * Decimal(price)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )


def collect_canonical_rows(spark, extract_dir, payloads: list[str]) -> list:
    extract = Extract()
    for payload in payloads:
        extract.add(feeds.DELIVERY_FEED, fetched_at=at("2024-01-01"), payload=payload)
    return sorted(json_canonical(spark, extract.write(extract_dir)).collect())


def test_canonical_json_is_equal_iff_values_are_equal(spark, tmp_path, data_dir):
    literals = [
        "10",
        "10.0",
        "1e1",
        '"10"',
        "0",
        "-0.0",
        "0e5",
        "1",
        "true",
        "null",
        "1e-7",
        "0.0000001",
    ]
    literals += [
        "1e400",
        "10e399",
        "1e30",
        "1" + "0" * 30,
        "1e60",
        "1" + "0" * 60,
        "0." + "3" * 50,
        "0." + "3" * 51,
    ]
    escape_test_chars = "".join(map(chr, range(130))) + "Ж 😀"
    payloads = [
        f'{{"b": [{{"z": {literal}, "y": 1}}], "a": 1}}' for literal in literals
    ]
    for value in ({"s": escape_test_chars}, {"😀": 1, "￿": 2, 'a😀😀"': 3, "a😀￿": 4}):
        payloads += [json.dumps(value), json.dumps(value, ensure_ascii=False)]
    payloads += [
        '{"s": "\\ud800"}',
        '{"s": "?"}',
        '{"a": 2}',
        '{"a": 2, "b": null}',
        *EDGE_CASE_PAYLOADS,
    ]
    payloads += [
        row["payload"]
        for row in Extract(f"{data_dir}/sf0.001").rows[feeds.DELIVERY_FEED]
    ]

    rows = collect_canonical_rows(spark, tmp_path / "sent", payloads)
    expected = {
        offset: parse_strict_json(text)
        for offset, text in enumerate(payloads, start=1)
        if not classify_json_error(text)
    }
    assert [row.feed_offset for row in rows] == list(expected)
    for row in rows:
        assert parse_strict_json(row.canonical) == expected[row.feed_offset]
        assert row.same_as == min(
            offset
            for offset, value in expected.items()
            if value == expected[row.feed_offset]
        )
        assert "\\u04" not in row.canonical
        assert_keys_sorted(row.canonical)
    canonical = [row.canonical for row in rows]
    assert [
        row.canonical
        for row in collect_canonical_rows(spark, tmp_path / "again", canonical)
    ] == canonical


def test_payload_staging_is_lossless(spark, tmp_path, data_dir):
    extract = Extract(f"{data_dir}/sf0.001")
    extract.delivery("long", "o", "c", "2024-01-01 00:00:00", tracking=10**45 + 1)
    payloads_by_offset = {
        row["feed_offset"]: row["payload"] for row in extract.rows[feeds.DELIVERY_FEED]
    }
    staged_rows = stg_deliveries(spark, extract.write(tmp_path)).collect()
    assert "long" in [row.object_id for row in staged_rows]
    for row in staged_rows:
        assert parse_strict_json(row.object_value) == parse_strict_json(
            payloads_by_offset[row.feed_offset]
        )
        assert_keys_sorted(row.object_value)


@pytest.mark.parametrize("cut_times", [False, True])
def test_date_unwrapping_fast_path_matches_full_parsing(spark, monkeypatch, cut_times):
    def unwrap_dates(timestamps: list[str], sibling_json: str = "null") -> list:
        rows = [
            (f'{{"a": [{{ "$date" : "{timestamp}" }}], "at": {sibling_json}}}',)
            for timestamp in timestamps
        ]
        json_col = dump_values.unwrap_extended_json(F.col("text"), ["at"], cut_times)
        return [
            json.loads(row[0])["a"]
            for row in spark.createDataFrame(rows, "text string")
            .select(json_col)
            .collect()
        ]

    fractions = ("", ".0", ".000000", ".5", ".120", ".000001", ".123456", ".100000000")
    common_cases = [
        f"2024-{day}T23:59:50{fraction}Z"
        for day in ("01-31", "02-28", "04-30")
        for fraction in fractions
    ]
    edge_cases = [
        f"{day}T00:00:00Z"
        for day in ("2023-02-29", "2024-02-29", "2024-04-31", "2024-13-01")
    ]
    edge_cases += [
        f"2024-01-01T{time}"
        for time in ("24:00:00Z", "00:00:00+03:00", "00:00:00.1234567Z", "00:00:00.Z")
    ]
    expected = unwrap_dates(
        common_cases + edge_cases, sibling_json='"2024-01-01 00:00:00"'
    )
    assert unwrap_dates(common_cases + edge_cases) == expected
    monkeypatch.setattr(dump_values, "_in_utc", F.raise_error)
    assert unwrap_dates(common_cases) == expected[: len(common_cases)]

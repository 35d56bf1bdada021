"""Helpers for comparing a job's output with its reference SQL."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame

from tiffin.sources.feeds import ALL_FEEDS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def query(source_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    for feed in ALL_FEEDS:
        conn.sql(f"CREATE VIEW {feed.name} AS FROM '{source_dir}/{feed.name}.parquet'")
    return conn.sql(sql)


def assert_matches_sql(actual_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that `actual_df` is non-empty and matches the column order, types and rows of the SQL result's columns."""
    expected = query(source_dir, sql)
    sql_types = [str(column_type).lower() for column_type in expected.types]
    expected_schema = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, sql_types)
    ]
    assert [
        column for column in actual_df.dtypes if column[0] in expected.columns
    ] == expected_schema

    rows = actual_df.collect()
    assert rows, "Two empty results would prove nothing."
    for name in set(actual_df.columns) - set(expected.columns):
        values = [row[name] for row in rows]
        assert None not in values
        if name == "id":
            assert len(set(values)) == len(values) and min(values, default=1) > 0
    assert_same_rows(
        [tuple(row[name] for name in expected.columns) for row in rows],
        expected.fetchall(),
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def get_non_float_values(row: tuple) -> tuple:
        return tuple(value for value in row if not isinstance(value, float))

    def get_floats_by_key(rows: list[tuple]) -> dict:
        return {
            get_non_float_values(row): [
                value for value in row if isinstance(value, float)
            ]
            for row in rows
        }

    actual_counts = Counter(map(get_non_float_values, actual))
    expected_counts = Counter(map(get_non_float_values, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, {len(missing)} lacking: {extra[:3]} {missing[:3]}"
    actual_floats = get_floats_by_key(actual)
    for key, values in get_floats_by_key(expected).items():
        if values:
            assert actual_floats[key] == pytest.approx(values, rel=1e-9), key

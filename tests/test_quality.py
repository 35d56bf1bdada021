import pytest

from tests.extracts import Extract, add_six_orders, with_edge_case_rows
from tiffin.operators import quality
from tiffin.operators.quality import ConstraintViolation, Field, Quarantine
from tiffin.plans import quality_runs
from tiffin.warehouse import jobs, layout
from tiffin.warehouse.store import Warehouse


@pytest.fixture(scope="module")
def checked(spark):
    df = spark.sql(
        "VALUES (1, 'a', '5'), (2, 'long', '-1'), (3, NULL, 'x'), (4, NULL, '1'), (5, 'b', '1'), (6, 'b', '1')"
    )
    fields = [
        Field("name", "string", max_length=3),
        Field("size", "int", default=9),
        Field("added", "int", default=0),
    ]
    df = quality.check_rules(
        quality.conform_to_schema(df.toDF("id", "name", "size"), fields),
        {"positive": "size > 0"},
    )
    parent_df = spark.sql("VALUES ('a'), ('a'), ('b') t(key)")
    return quality.check_reference(
        quality.check_unique(df, ["name"]), "name", parent_df, "key", "known"
    )


def test_checks_report_all_violated_rules(checked):
    assert sorted(checked.select("id", "violations").collect()) == [
        (1, ""),
        (2, "too_long:name,positive,known"),
        (3, "missing:name,missing:size"),
        (4, "missing:name"),
        (5, "unique"),
        (6, "unique"),
    ]


def test_violation_fails_batch_by_default(checked):
    with pytest.raises(ConstraintViolation) as exc_info:
        quality.enforce_constraints(checked)
    assert exc_info.value.rows_by_rule["unique"] == 2


def test_quarantine_is_idempotent(spark, checked, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        valid_df = quality.enforce_constraints(
            checked, "quarantine", quarantine, ["id"]
        )
    assert valid_df.select("id", "size", "added").collect() == [(1, 5, 0)]
    assert sorted(row.id for row in quarantine.records("id int").collect()) == [
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("run", "rule"),
    [
        (quality_runs.json_parse_strict, "json:malformed"),
        (quality_runs.conform_schema, "missing:rate"),
        (quality_runs.check_ranges, "timestamp_year"),
        (quality_runs.check_unique, "unique"),
        (quality_runs.check_foreign_keys, "order_user"),
    ],
)
def test_fail_mode_raises_on_invalid_input(spark, tmp_path, run, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        run(spark, with_edge_case_rows(Extract()).write(tmp_path), on_violation="fail")


def test_target_schema_determines_extracted_fields(spark, tmp_path):
    extract = Extract()
    for extra in (
        {"zone": "north", "floor": "3"},
        {"floor": 2.5},
        {"zone": None, "floor": 1},
        {"zone": "northeast"},
    ):
        extract.delivery("d", "o", "c", "2024-01-01 00:00:00", **extra)
    columns = [
        Field("zone", "string", max_length=5, default="none"),
        Field("floor", "smallint"),
    ]
    assert sorted(
        quality_runs.conform_schema(
            spark, extract.write(tmp_path), columns=columns
        ).collect()
    ) == [
        (1, "north", 3, ""),
        (2, "none", None, "floor"),
        (3, None, 1, "zone"),
        (4, "northeast", None, "floor,zone"),
    ]


@pytest.mark.parametrize(
    ("run", "clean_rows"),
    [
        (quality_runs.json_parse_strict, 0),
        (quality_runs.check_unique, 0),
        (quality_runs.conform_schema, 5),
    ],
)
def test_clean_run_does_not_report_stale_violations(spark, tmp_path, run, clean_rows):
    location = str(tmp_path / "checks")
    assert (
        run(
            spark, with_edge_case_rows(Extract()).write(tmp_path / "odd"), location
        ).count()
        > clean_rows
    )
    assert (
        run(spark, add_six_orders().write(tmp_path / "clean"), location).count()
        == clean_rows
    )


def test_audit_detects_orphan_rows_and_duplicate_keys(spark):
    warehouse = Warehouse(spark)
    sales_table = warehouse.table(layout.SALES)
    orphan_df = spark.range(1).selectExpr(
        *(f"1 AS `{name}`" for name in sales_table.schema.names)
    )
    sales_table.append(orphan_df)
    assert ("fct_product_sales", 1, 0, 1) in jobs.audit_detail_tables(
        warehouse
    ).collect()
    sales_table.append(orphan_df)
    with pytest.raises(ConstraintViolation, match="unique:_event_id"):
        jobs.audit_detail_tables(warehouse)

"""Table constraints implemented as DataFrame checks, since Parquet does not enforce any.

Each check keeps every row and appends the names of violated rules to the `violations` column, so checks can be
chained and run in one pass. `enforce_constraints` then fails the batch or quarantines the invalid rows.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.operators.joins import lookup
from tiffin.operators.payloads import PROBLEM
from tiffin.tables import Table

# Comma-separated rule names, empty for a valid row. A string supports codegen, whereas filtering an array does not.
VIOLATIONS = "violations"

OnViolation = Literal["fail", "quarantine"]

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Field(NamedTuple):
    """A non-nullable column. `default` applies only when the column is missing from the input."""

    name: str
    type: str
    max_length: int | None = None
    default: object = None


class ConstraintViolation(Exception):
    """Raised when a batch violates constraints. `rows_by_rule` holds the number of invalid rows per rule."""

    def __init__(self, rows_by_rule: Mapping[str, int], table: str | None = None):
        self.rows_by_rule = dict(sorted(rows_by_rule.items()))
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in self.rows_by_rule.items()
        )
        super().__init__(
            f"Broken rules of {table}: {summary}"
            if table
            else f"Broken rules: {summary}"
        )


class Quarantine:
    """Stores rejected rows as JSON with their rejection reasons. Rejecting a row again overwrites its entry."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "record_key string, reasons array<string>, record string",
            ["record_key"],
        )

    def add(self, rejected: DataFrame, identity: Sequence[str]) -> None:
        """Upsert rejected rows with their violations. `identity` lists the columns that uniquely identify a row."""
        self.table.upsert(self._entries(rejected, identity))

    def replace(
        self, rejected: DataFrame, identity: Sequence[str], note: str = ""
    ) -> None:
        """Like `add`, but replace all existing entries."""
        self.table.replace(self._entries(rejected, identity), note)

    def remove(self, rows: DataFrame, identity: Sequence[str]) -> None:
        """Delete the entries for rows that are no longer rejected."""
        self.table.upsert(
            self._entries(flag_violations(rows.select(*identity), {}), identity),
            delete_if="true",
        )

    def read(self) -> DataFrame:
        """Return the raw entries: `record_key`, `reasons` and `record`."""
        return self.table.read()

    def records(self, schema: StructType | str, last_added: bool = False) -> DataFrame:
        """Return rejected rows parsed with `schema`, plus `reasons`. With `last_added`, read only the latest batch."""
        entries = self.table.read(
            after_write=self.table.last_write() - 1 if last_added else 0
        )
        return entries.select(
            F.from_json("record", schema).alias("row"), "reasons"
        ).select("row.*", "reasons")

    @staticmethod
    def _entries(rejected: DataFrame, identity: Sequence[str]) -> DataFrame:
        data_cols = [name for name in rejected.columns if name != VIOLATIONS]
        # Rebalance to avoid small files: rejected rows are spread thinly across all tasks.
        return rejected.hint("rebalance").select(
            F.to_json(F.struct(*identity), _LOSSLESS_JSON).alias("record_key"),
            F.split(VIOLATIONS, ",").alias("reasons"),
            F.to_json(F.struct(*data_cols), _LOSSLESS_JSON).alias("record"),
        )


def is_valid() -> Column:
    """Return a predicate that is true for rows with no violations."""
    return F.expr(f"{VIOLATIONS} = ''")


def violates_rule(rule: str) -> Column:
    """Return a predicate that is true for rows flagged with the given rule."""
    return F.find_in_set(F.lit(rule), VIOLATIONS) > 0


def valid_rows(checked: DataFrame) -> DataFrame:
    """Filter to valid rows and drop the `violations` column."""
    return checked.filter(is_valid()).drop(VIOLATIONS)


def flag_violations(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Append to `violations` the name of each SQL condition that evaluates to true."""
    if any(character in name for name in conditions for character in ",'\\"):
        raise ValueError("A rule's name cannot hold a comma, a quote or a backslash.")
    existing = VIOLATIONS if VIOLATIONS in rows.columns else "''"
    reasons = "".join(
        f", if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return rows.withColumn(
        VIOLATIONS,
        F.expr(f"trim(LEADING ',' FROM concat_ws(',', {existing}{reasons}))"),
    )


def conform_to_schema(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast to the declared types; flag `missing:<name>` for null or uncastable values, and `too_long:<name>`."""
    input_cols = set(rows.columns)
    typed_cols, conditions = {}, {}
    for name, spark_type, max_length, default in fields:
        cast_expr = F.expr(f"try_cast(`{name}` AS {spark_type})")
        typed_cols[name] = (
            cast_expr if name in input_cols else F.lit(default).cast(spark_type)
        )
        conditions[f"missing:{name}"] = f"`{name}` IS NULL"
        if max_length is not None:
            conditions[f"too_long:{name}"] = f"length(`{name}`) > {max_length}"
    return flag_violations(rows.withColumns(typed_cols), conditions)


def check_rules(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Flag rows for which a named SQL condition is false. As with a SQL CHECK constraint, a null result passes."""
    return flag_violations(
        rows, {name: f"NOT ({condition})" for name, condition in rules.items()}
    )


def check_json(parsed: DataFrame) -> DataFrame:
    """Flag parsed payloads that are not exactly one JSON object as `json:<problem>`.

    This overwrites the row's other violations, which would only report the resulting missing fields.
    """
    existing = VIOLATIONS if VIOLATIONS in parsed.columns else "''"
    return parsed.withColumn(
        VIOLATIONS, F.expr(f"coalesce('json:' || {PROBLEM}, {existing})")
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in `copies`. Keys containing a null are ignored."""
    key_counts = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter("copies > 1")


def check_unique(
    rows: DataFrame, key: Sequence[str], rule: str = "unique"
) -> DataFrame:
    """Flag every row that has a duplicate key."""
    joined = lookup(
        rows,
        find_duplicate_keys(rows, key).withColumnRenamed("copies", "_copies"),
        key,
        "left",
    )
    return flag_violations(joined, {rule: "_copies IS NOT NULL"}).drop("_copies")


def check_reference(
    rows: DataFrame, key: str, parent: DataFrame, parent_key: str, rule: str
) -> DataFrame:
    """Flag rows whose foreign `key` has no matching `parent_key` in `parent`. As in SQL, a null key passes."""
    parent_keys = parent.select(
        F.col(parent_key).alias(key), F.lit(True).alias("_known")
    ).distinct()
    joined = lookup(rows, parent_keys, [key], "left")
    return flag_violations(
        joined, {rule: f"`{key}` IS NOT NULL AND _known IS NULL"}
    ).drop("_known")


def rule_outcomes(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return one row per rule with its passed, failed and unknown (null) row counts."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(F.expr(condition)).alias("passed"),
            F.count_if(~F.expr(condition)).alias("failed"),
            F.count_if(F.expr(condition).isNull()).alias("unknown"),
        )
        for name, condition in rules.items()
    ]
    return rows.agg(F.array(*rule_counts).alias("tallies")).select(F.inline("tallies"))


def require_valid(checked: DataFrame, table: str | None = None) -> None:
    """Raise `ConstraintViolation` if any row is flagged. `table` names the target table in the error message."""
    violations = checked.filter(~is_valid()).select(
        F.explode(F.split(VIOLATIONS, ",")).alias("rule")
    )
    rows_by_rule = Counter(dict(violations.groupBy("rule").count().collect()))
    if rows_by_rule:
        raise ConstraintViolation(rows_by_rule, table)


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `ConstraintViolation` if there are duplicate keys."""
    duplicate_count = find_duplicate_keys(rows, key).agg(F.sum("copies")).first()[0]
    if duplicate_count:
        raise ConstraintViolation({f"unique:{'+'.join(key)}": duplicate_count})


def enforce_constraints(
    checked: DataFrame,
    on_violation: OnViolation = "fail",
    quarantine: Quarantine | None = None,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the valid rows. Invalid rows either raise or are written to `quarantine`, per `on_violation`.

    `identity` lists the columns that uniquely identify a rejected row.
    """
    if on_violation == "fail":
        require_valid(checked)
    elif on_violation == "quarantine" and quarantine is not None and identity:
        quarantine.add(checked.filter(~is_valid()), identity)
    else:
        raise ValueError(
            "on_violation must be 'fail', or 'quarantine' with a quarantine and an identity."
        )
    return valid_rows(checked)

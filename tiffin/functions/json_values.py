"""Strict parsing of loosely typed JSON values.

Sources send both `5` and `"5"`, so values may be quoted or unquoted. Anything that does not exactly match
the expected type becomes null: Spark's built-in casts would turn `4.5` into 4 and `"2024"` into a timestamp.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    NumericType,
    TimestampNTZType,
)

# JSON number syntax, and a timezone-naive timestamp with up to six fractional digits.
_INTEGER = r"\A-?(?:0|[1-9][0-9]*)\z"
_PLAIN_NUMBER = r"\A-?(?:0|[1-9][0-9]{0,11})(?:\.[0-9]+)?\z"
_EXPONENT_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?[eE][+-]?[0-9]{1,4}\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"

# Matches a field whose unquoted number is very long or has an exponent, or an id or name with a fractional part.
_LOSSY_NUMBER = (
    r':(?=\s*+-?[0-9])(?:\s*+-?[0-9.]{1,36}+[0-9.eE]|(?<=id":|name":)\s*+-?[0-9]++\.)'
)
# Matches from the end of the previous match through the next number outside a string, skipping short integers.
_UP_TO_LOSSY_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE])|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


class FieldType(NamedTuple):
    """A field is extracted from parsed JSON as `raw_type`; `read` wraps that SQL expression to parse the value."""

    raw_type: str
    read: Callable[[str], str] = str


# Maps a field name to a function that takes the raw value's SQL expression and returns a corrected expression.
Repairs = Mapping[str, Callable[[str], str]]


def _parse_number(text: str) -> str:
    """Build SQL that accepts numbers below 10^12 in magnitude, kept as strings to preserve precision until cast."""
    is_valid_scientific = f"{text} RLIKE r'{_EXPONENT_NUMBER}' AND try_cast({text} AS decimal(37,25)) IS NOT NULL"
    return f"CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' OR {is_valid_scientific} THEN {text} END"


def _cast_if_matches(pattern: str, spark_type: str, text: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {spark_type}) END"
    )


def _parse_integer(spark_type: str, value: str) -> str:
    # A variant renders 3.0 as "3", so only its type distinguishes it from an integer.
    unquoted = f"try_cast({value} AS {spark_type})"
    quoted = _cast_if_matches(_INTEGER, spark_type, f"string({value})")
    return f"CASE schema_of_variant({value}) WHEN 'BIGINT' THEN {unquoted} WHEN 'STRING' THEN {quoted} END"


TEXT = FieldType("string")
NUMBER = FieldType("string", _parse_number)
INTEGER = FieldType("variant", partial(_parse_integer, "int"))
LONG_INTEGER = FieldType("variant", partial(_parse_integer, "bigint"))
TIME = FieldType("string", partial(_cast_if_matches, _TIME, "timestamp_ntz"))


def field_type_for(spark_type: str) -> FieldType:
    """Return the `FieldType` for parsing values that will be cast to `spark_type`."""
    data_type = DataType.fromDDL(spark_type)
    type_mappings = (
        (LongType, LONG_INTEGER),
        (IntegralType, INTEGER),
        (NumericType, NUMBER),
        (TimestampNTZType, TIME),
    )
    return next(
        (
            field_type
            for base_type, field_type in type_mappings
            if isinstance(data_type, base_type)
        ),
        TEXT,
    )


def quote_lossy_numbers(text: Column) -> Column:
    """Quote JSON numbers so that parsing preserves them verbatim. Return null if no number needs quoting.

    Exponents and very long numbers would be parsed as doubles, and a key sent as 1.50 would become 1.5.
    """
    return F.when(
        text.rlike(_LOSSY_NUMBER), F.regexp_replace(text, _UP_TO_LOSSY_NUMBER, '$1"$2"')
    )


def apply_repairs(
    fields: Mapping[str, FieldType], repairs: Repairs | None
) -> dict[str, FieldType]:
    """Return field types that apply each field's repair, if any, to the raw value before parsing it."""

    def with_repair(repair: Callable[[str], str], field_type: FieldType) -> FieldType:
        return FieldType(
            field_type.raw_type, lambda value: field_type.read(repair(value))
        )

    return {
        name: with_repair((repairs or {}).get(name, str), field_type)
        for name, field_type in fields.items()
    }


def raw_struct(fields: Mapping[str, FieldType]) -> str:
    """Return the struct DDL for extracting an object with these fields from parsed JSON."""
    return (
        "struct<"
        + ", ".join(
            f"`{name}` {field_type.raw_type}" for name, field_type in fields.items()
        )
        + ">"
    )


def list_of(fields: Mapping[str, FieldType]) -> FieldType:
    """Return the field type for an array of raw objects. Explode it, then apply `read_object` to each element."""
    return FieldType(f"array<{raw_struct(fields)}>")


def read_object(raw_column: str, fields: Mapping[str, FieldType]) -> dict[str, Column]:
    """Return a parsed column for each field of the struct in `raw_column`."""
    return {
        name: F.expr(field_type.read(f"{raw_column}.`{name}`"))
        for name, field_type in fields.items()
    }


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant: string, number, boolean, array, object or null."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))

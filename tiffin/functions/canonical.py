"""Canonical serialization for the rare JSON that Spark's variant type cannot round-trip losslessly.

A variant serializes to compact JSON with sorted keys and plain numbers, which is the canonical form.
However, it converts very long numbers and exponents to doubles, loses unpaired surrogates, and sorts
keys by UTF-16 code unit instead of code point. `needs_exact_rewrite` detects these inputs, and
`exact_rewrite` serializes them losslessly in the same form.
"""

import json
import re
import sys
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONG_OR_EXPONENT_NUMBER = r"[:,\[]\s*+-?[0-9.]{1,36}+[0-9.eE]"
_ZERO_FRACTION = r"[:,\[]\s*+-?[0-9]++\.0++(?=\s*+[,}\]])"
_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F]"
_ASTRAL_KEY = r'[\x{10000}-\x{10FFFF}][^"\\\x{10000}-\x{10FFFF}]*+(?:\\|"\s*+:)'

# Sentinel digits appended to an all-zero fractional part, which variant serialization would otherwise drop.
_DECIMAL_POINT_PLACEHOLDER = "7305719283"

# Numbers whose exponent exceeds this magnitude are written in scientific notation.
_PLAIN_DIGITS = 40


class _RawNumber(str):
    """A numeric literal that is serialized without quotes."""


def mask_decimal_points(text: Column) -> Column:
    """Mask numbers like 50.00 so that variant serialization keeps the decimal point. Return null if there are none."""
    has_zero_fraction = text.contains(".0") & text.rlike(_ZERO_FRACTION)
    return F.when(
        has_zero_fraction,
        F.regexp_replace(
            text,
            f"(?<number>{_ZERO_FRACTION})",
            "${number}" + _DECIMAL_POINT_PLACEHOLDER,
        ),
    )


def unmask_decimal_points(serialized: Column) -> Column:
    """Remove the placeholders added by `mask_decimal_points` from serialized JSON."""
    return F.replace(serialized, F.lit(_DECIMAL_POINT_PLACEHOLDER))


def needs_exact_rewrite(text: Column, masked: Column | None = None) -> Column:
    """Return whether a variant round trip of `text`, or of its `masked` form, might change its value."""
    # Separate patterns behind cheap guards are several times faster than one alternation.
    maybe_lossy = (text if masked is None else F.coalesce(masked, text)).rlike(
        _LONG_OR_EXPONENT_NUMBER
    )
    maybe_lossy |= text.contains("\\u") & text.rlike(_SURROGATE_ESCAPE)
    maybe_lossy |= (F.octet_length(text) > F.length(text)) & text.rlike(_ASTRAL_KEY)
    return (
        maybe_lossy
        if masked is None
        else maybe_lossy
        | (F.isnotnull(masked) & text.contains(_DECIMAL_POINT_PLACEHOLDER))
    )


def exact_rewrite(
    text: Column, preserve_decimals: bool = False, exclude_field: str | None = None
) -> Column:
    """Canonicalize JSON objects, dropping `exclude_field`. `preserve_decimals` keeps float literals as written."""

    def canonicalize_batch(batch: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_float=_RawNumber if preserve_decimals else _normalize_number,
            parse_int=_normalize_number,
        )

        def canonicalize(payload: str) -> str:
            return _serialize(
                {
                    name: value
                    for name, value in decoder.decode(payload).items()
                    if name != exclude_field
                }
            )

        return pa.array(
            [payload and canonicalize(payload) for payload in batch.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(canonicalize_batch, "string")(text)


def _normalize_number(text: str) -> _RawNumber:
    exact_context = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN, traps=[])
    value = exact_context.create_decimal(text).normalize(exact_context) or Decimal(0)
    return _RawNumber(
        format(value, "f" if abs(value.adjusted()) <= _PLAIN_DIGITS else "E")
    )


def _serialize(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [f"{_serialize(key)}:{_serialize(value[key])}" for key in sorted(value)]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_serialize(element) for element in value]) + "]"
    if isinstance(value, _RawNumber):
        return value
    if isinstance(value, str):
        return '"' + re.sub('["\\\\\x00-\x1f\ud800-\udfff]', _escape, value) + '"'
    return json.dumps(value)


def _escape(match: re.Match) -> str:
    escaped = json.dumps(match[0])[1:-1]
    return escaped if len(escaped) == 2 else f"\\u{ord(match[0]):04X}"

"""Native column expressions to find, format and mask text spans without Python UDFs.

Offsets are zero-based code point positions, and ends are exclusive. Every expression is at most O(n log n) for a text
with n matches, so match-heavy input, such as a log file full of addresses, is safe to process.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SubstringFn = Callable[[Column, Column], Column]

_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute running totals (or maxima) of non-negative integers. Uses doubling, as appending each is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda items: F.aggregate(
            F.sequence(F.lit(0), _floor_log2(F.size(items) + 1)), items, scan_step
        ),
    )


def matches(text: Column, pattern: str, prefilter_chars: str = "") -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as structs of `value`, `start` and `end`.

    The pattern must never match the empty string. If `prefilter_chars` is set, texts with none of those characters
    are skipped, so every match must contain at least one of them.
    """

    def add_offsets(values: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        ends = prefix_scan(F.slice(lengths, 1, F.size(values)))
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    may_match = (
        F.exists(F.lit(list(prefilter_chars)), lambda char: F.contains(text, char))
        if prefilter_chars
        else F.lit(True)
    )
    return F.when(
        may_match, let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
    ).otherwise(F.array())


def with_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call `body` with a random-access `substring(start, end)` function, which avoids scanning up to `start`."""

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            clamped_start = F.greatest(start, F.lit(0))
            byte_slice = F.substring(
                utf32_bytes, clamped_start * 4 + 1, (end - clamped_start) * 4
            )
            # The decoder strips one leading BOM, so prepend one to preserve a BOM that belongs to the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(substring)

    return let(F.encode(text, "UTF-32"), apply_body)


def running_max_end(spans: Column) -> Column:
    """Return the maximum end before each span, followed by the overall maximum. Spans must be sorted by start."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`, merging overlapping spans. Spans must be sorted by start."""

    def build_masked_text(substring: SubstringFn, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(substring(max_ends[i], span["start"]), label),
            )

        tail = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    masked = with_substring_fn(
        text,
        lambda substring: let(
            running_max_end(spans), lambda ends: build_masked_text(substring, ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def format_spans(
    spans: Column, sort_key: Callable[[Column], tuple[Column, Column]]
) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by the two values `sort_key` returns."""

    def to_sortable(span: Column) -> Column:
        first, second = sort_key(span)
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            first.alias("first"), second.alias("second"), label.alias("label")
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sortable))["label"], ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _floor_log2(number: Column) -> Column:
    return F.floor(F.log2(number)).cast("int")

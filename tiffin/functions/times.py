"""Arithmetic on `timestamp_ntz` that is independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` first convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers perform no time zone conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: datetime | int) -> Column:
    """Create a literal like `F.lit`, but use `timestamp_ntz` for datetimes."""
    return (
        F.expr(f"TIMESTAMP_NTZ '{value}'")
        if isinstance(value, datetime)
        else F.lit(value)
    )


def truncate_to_second(column: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.expr(
        f"{column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}) - second({column}))"
    )


def month_of(column: str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.col(column).cast("date"), "month")


def seconds_between(start: str, end: str) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)")


def time_slot(column: str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains the timestamp."""
    return F.call_function(
        "div", F.col(column) - literal(datetime.min), F.lit(duration)
    )


def calendar_parts(column: str) -> dict[str, Column]:
    """Derive the attribute columns of a time dimension from a timestamp."""
    time_parts = (
        F.lpad(extract(column).cast("string"), 2, "0")
        for extract in (F.hour, F.minute, F.second)
    )
    return {
        "year": F.year(column),
        "month": F.month(column),
        "day": F.dayofmonth(column),
        "time": F.when(F.isnotnull(column), F.concat_ws(":", *time_parts)),
        "date": F.col(column).cast("date"),
    }

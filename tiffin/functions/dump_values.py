"""Convert Extended JSON object ids and dates in a document database dump to plain JSON strings, at any nesting depth.

Quotes inside a JSON string are escaped, so these patterns cannot match inside a string in well-formed JSON.
"""

import re
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.times import literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_ID = rf'\{{\s*"\$oid"\s*:\s*({_STRING})\s*\}}'

# A date is either an ISO 8601 string or epoch milliseconds, which may be wrapped in `$numberLong`.
_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:?\d\d)?"
_MILLISECONDS = r"-?\d{1,15}"
_LONG = rf'\{{\s*"\$numberLong"\s*:\s*"{_MILLISECONDS}"\s*\}}'
_DATE = rf'\{{\s*"\$date"\s*:\s*(?:"{_ISO_TIME}"|{_MILLISECONDS}|{_LONG})\s*\}}'

# Fast path: most dates are in UTC and not on a leap day, so they can be reformatted without timestamp parsing.
_DAY = r"[12]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FRACTION = r"(?:(?=\.\d{1,9}Z)(?:(\.\d{0,5}[1-9])|\.)0*)?"
_UTC_TIME_VALUE = (
    rf'\s*:\s*"({_DAY})T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d){_FRACTION}Z"\s*\}}'
)


def unwrap_extended_json(
    text: Column, time_fields: Collection[str], cut_times: bool
) -> Column:
    """Replace `{"$oid": ...}` with its string value and `{"$date": ...}` with a UTC timestamp string without an offset.

    Plain timestamps in `time_fields` are normalized to the same format. `cut_times` truncates timestamps to seconds.
    Invalid dates are left unchanged.
    """
    time_field_pattern = (
        rf'(?:{"|".join(map(re.escape, sorted(time_fields)))})"\s*:\s*+'
    )
    needs_parsing = text.rlike(
        rf'"(?:\$date"(?!{_UTC_TIME_VALUE})|{time_field_pattern}(?!null|\{{\s*"\$date"))'
    )
    plain_time_pattern = f'"{time_field_pattern}"{_ISO_TIME}"'
    pattern = rf"(?=[{{\"])(?:{_DATE}|(?<!\\){plain_time_pattern})"
    text = F.regexp_replace(text, _OBJECT_ID, "$1")

    def normalize(prefix: Column, match: Column) -> Column:
        key = F.when(
            match.startswith('"'),
            F.concat(F.substring_index(match, ":", 1), F.lit(":")),
        ).otherwise("")
        timestamp = F.left(
            _in_utc(match).cast("string"), F.lit(19 if cut_times else 26)
        )
        return F.concat_ws(
            "",
            prefix,
            F.coalesce(F.concat(key, F.lit('"'), timestamp, F.lit('"')), match),
        )

    parsed = F.array_join(
        F.zip_with(
            F.split(text, pattern),
            F.regexp_extract_all(text, F.lit(pattern), 0),
            normalize,
        ),
        "",
    )
    reformatted = F.regexp_replace(
        text,
        rf'\{{\s*"\$date"{_UTC_TIME_VALUE}',
        '"$1 $2"' if cut_times else '"$1 $2$3"',
    )
    return F.when(needs_parsing, parsed).otherwise(reformatted)


def _in_utc(match: Column) -> Column:
    iso_time = F.regexp_extract(match, _ISO_TIME, 0)
    with_zone = F.when(iso_time.rlike(r"(?:Z|[+-]\d\d:?\d\d)$"), iso_time).otherwise(
        F.concat(iso_time, F.lit("Z"))
    )
    epoch_micros = F.regexp_extract(match, _MILLISECONDS, 0).try_cast("bigint") * 1000
    microseconds = F.when(
        match.rlike(_ISO_TIME), F.unix_micros(with_zone.try_cast("timestamp"))
    ).otherwise(epoch_micros)
    return (
        literal(datetime(1970, 1, 1))
        + F.expr("INTERVAL '0.000001' SECOND") * microseconds
    )

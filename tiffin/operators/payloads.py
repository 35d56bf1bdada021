"""Strict JSON parsing, field extraction and canonicalisation using Spark's variant type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.canonical import (
    exact_rewrite,
    needs_exact_rewrite,
    mask_decimal_points,
    unmask_decimal_points,
)
from tiffin.functions.json_values import (
    FieldType,
    raw_struct,
    read_object,
    quote_lossy_numbers,
)

# Parse error column: missing, malformed or not_object. Null if the payload is exactly one JSON object.
PROBLEM = "problem"
_PARSED = "_parsed"
_QUOTED = "_quoted"
_UNFINISHED = "_unfinished"


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, ensuring that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generator
    output. The values are projected before the generator because only a projection adds their width to the size
    estimate. Otherwise, dropping a parsed payload would make a large input look small enough to broadcast.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    replaced_cols = "".join(f", `{name}`" for name in df.columns if name in columns)
    computed = df.select("*", F.array(values).alias("_computed"))
    return computed.select(
        F.expr(f"* EXCEPT (_computed{replaced_cols})"), F.inline_outer("_computed")
    )


def parse_payloads(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` for use by `cast_payload` and `read_fields`, and add the `problem` column.

    Spark's parsers ignore trailing content after the first value. To detect it, the payload is wrapped in an
    array followed by its own hash, which is the second element only if the payload holds exactly one value.
    """
    wrapped = F.expr(
        f"try_parse_json(concat('[', `{json_col}`, ',', string(xxhash64(`{json_col}`)), ']'))"
    )
    parse_error = F.expr(
        f"""CASE WHEN `{json_col}` IS NULL THEN 'missing'
                 WHEN NOT try_variant_get({_PARSED}, '$[1]', 'bigint') <=> xxhash64(`{json_col}`) THEN 'malformed'
                 WHEN try_variant_get({_PARSED}, '$[0]', 'struct<>') IS NULL THEN 'not_object' END"""
    )
    parsed = compute_once(compute_once(df, {_PARSED: wrapped}), {PROBLEM: parse_error})
    return parsed.withColumn(
        _QUOTED, F.try_parse_json(quote_lossy_numbers(F.col(json_col)))
    )


def parse_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Run `parse_payloads` and keep only the rows whose payload is a valid JSON object."""
    return parse_payloads(df, json_col).filter(F.isnull(PROBLEM))


def cast_payload(spark_type: str) -> Column:
    """Cast the parsed payload to `spark_type`. Values that cannot be cast become null."""
    return F.try_variant_get(_PARSED, "$[0]", spark_type)


def read_fields(parsed: DataFrame, fields: Mapping[str, FieldType]) -> DataFrame:
    """Extract the given top-level fields into columns. All are null for an invalid payload."""
    values = F.coalesce(
        F.try_variant_get(_QUOTED, "$", raw_struct(fields)),
        cast_payload(raw_struct(fields)),
    )
    raw = compute_once(parsed, {"_raw": F.when(F.isnull(PROBLEM), values)})
    return compute_once(raw, read_object("_raw", fields)).drop("_raw")


def is_field_missing(name: str) -> Column:
    """Return whether a top-level field is absent from the parsed payload. An explicit null counts as present."""
    return F.isnull(cast_payload(f"struct<`{name}` variant>")[name])


def draft_canonical(
    parsed: DataFrame,
    json_col: str,
    canonical_col: str,
    keep_points: bool = False,
    without: str | None = None,
) -> DataFrame:
    """Add each object's canonical JSON: compact, with recursively sorted keys and normalised values.

    `keep_points` prevents 4.0 from becoming the integer 4. `without` names a top-level field to exclude. The few
    payloads that Spark cannot serialise this way are left unchanged for `finish_canonical` with the same options.
    """

    def serialise(value: Column) -> Column:
        if without is None:
            return value.cast("string")
        return F.to_json(
            F.map_filter(
                value.cast("map<string, variant>"), lambda name, _: name != without
            )
        )

    is_object = F.isnull(PROBLEM)
    masked = None
    draft = serialise(cast_payload("variant"))
    if keep_points:
        parsed = compute_once(parsed, {"_held": mask_decimal_points(F.col(json_col))})
        masked = F.col("_held")
        draft = F.coalesce(
            unmask_decimal_points(serialise(F.try_parse_json(masked))), draft
        )
    flagged = parsed.withColumn(
        _UNFINISHED, is_object & needs_exact_rewrite(F.col(json_col), masked)
    )
    draft = F.when(F.col(_UNFINISHED), F.col(json_col)).when(is_object, draft)
    return flagged.withColumn(canonical_col, draft).drop(_PARSED, _QUOTED, "_held")


def finish_canonical(
    draft_df: DataFrame,
    canonical_col: str,
    keep_points: bool = False,
    without: str | None = None,
) -> DataFrame:
    """Canonicalise any payloads that `draft_canonical` skipped. Materialise `draft_df` first, as it is rescanned."""
    pending = draft_df.filter(_UNFINISHED)
    if not pending.isEmpty():
        rewritten = pending.withColumn(
            canonical_col, exact_rewrite(F.col(canonical_col), keep_points, without)
        )
        draft_df = draft_df.filter(~F.col(_UNFINISHED)).unionByName(rewritten)
    return draft_df.drop(_UNFINISHED)

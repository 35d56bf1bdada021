"""Edit JSON as raw text. Parsing and reserializing would reformat numbers and fail on truncated payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string (plus its colon if it is the key of a non-null field), a bracket or comma, or the text between them.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.?)*+(?:"(?:\s*+:(?!\s*+null))?)?|[{}\[\],]|[^"{}\[\],]++'


def replace_field_values(
    text: Column, field_names: Sequence[str], value: Column
) -> Column:
    """Set the given top-level fields of a JSON object to the JSON `value`. Missing and null fields are unchanged."""

    def consume_token(state: Column, token: Column) -> Column:
        is_top_level = state["depth"] == 1
        field_name = F.try_parse_json(F.left(token, F.length(token) - 1)).cast("string")
        is_target_key = (
            is_top_level
            & token.endswith(":")
            & F.coalesce(field_name.isin(*field_names), F.lit(False))
        )
        should_skip = state["replacing"] & ~(is_top_level & token.isin(",", "}"))
        output = (
            F.when(should_skip, "")
            .when(is_target_key, F.concat(token, value))
            .otherwise(token)
        )
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        return _scan_state(
            state["depth"] + depth_delta,
            is_target_key | should_skip,
            F.concat(state["text"], output),
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.aggregate(
        tokens, _scan_state(F.lit(0), F.lit(False), F.lit("")), consume_token
    )["text"]


def _scan_state(depth: Column, is_replacing: Column, text: Column) -> Column:
    return F.struct(
        depth.alias("depth"), is_replacing.alias("replacing"), text.alias("text")
    )

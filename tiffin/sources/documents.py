"""JSON serialisation of nested documents, and readers for document exports and Spark connectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tiffin.functions.dump_values import unwrap_extended_json
from tiffin.functions.json_values import TEXT, TIME
from tiffin.functions.times import literal
from tiffin.operators import payloads
from tiffin.operators.batches import next_batch
from tiffin.operators.quality import (
    VIOLATIONS,
    OnViolation,
    Quarantine,
    check_json,
    enforce_constraints,
    flag_violations,
    is_valid,
)
from tiffin.session import configure
from tiffin.sources.feeds import CursorValue, Feed, Reader
from tiffin.workspace import cut_lineage

# Column holding the full document as a JSON string, including fields not declared in any schema.
DOCUMENT = "document"

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STAGED_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT,
}


def with_document(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a canonical JSON `document` column, with keys sorted recursively and nulls preserved.

    The document is built from the raw JSON if the reader kept it, otherwise from the columns. In both cases,
    timestamps are truncated to seconds and the feed's position column is excluded.
    """
    if DOCUMENT in df.columns:
        parsed_df = payloads.parse_payloads(
            _with_unwrapped_document(df, DOCUMENT, feed, cut_times=True), DOCUMENT
        )
        draft_df = payloads.draft_canonical(
            parsed_df, DOCUMENT, DOCUMENT, without=feed.position
        )
        return payloads.finish_canonical(
            cut_lineage(draft_df), DOCUMENT, without=feed.position
        ).select(df.columns)
    reordered_df = df.to(_sort_schema_fields(df.schema))
    fields = [name for name in reordered_df.columns if name != feed.position]
    return reordered_df.withColumn(
        DOCUMENT, F.to_json(F.struct(*fields), _STAGED_JSON_OPTIONS)
    )


def document_reader(
    spark: SparkSession,
    feed: Feed,
    path: str,
    on_violation: OnViolation = "fail",
    quarantine: Quarantine | None = None,
    fields: Sequence[str] | None = None,
) -> Reader:
    """Return a reader that parses a JSON Lines directory into the feed's declared columns plus the raw `document`.

    Ids and timestamps may be plain values or Extended JSON. A line fails the read or is quarantined if it is not
    exactly one JSON object, has an unparsable update timestamp, or is new but has no key. Only lines with a missing
    update timestamp, or one at or before the cursor, are skipped. To reduce parsing, set `fields` to the columns
    needed besides the key, cursor and position.
    """
    schema = (
        feed.schema()
        if fields is None
        else feed.schema(feed.position, "_id", feed.cursor, *fields)
    )

    def read(after: CursorValue, limit: int | None = None) -> DataFrame:
        lines = (
            configure(spark).read.text(path).toDF("line").filter(F.trim("line") != "")
        )
        parsed_df = payloads.parse_payloads(
            _with_unwrapped_document(lines, "line", feed, cut_times=False), DOCUMENT
        )
        extracted_df = payloads.read_fields(parsed_df, {"_id": TEXT, feed.cursor: TEXT})
        extracted_df = extracted_df.withColumn(
            "is_new", F.expr(TIME.read(feed.cursor)) > literal(after)
        )
        cursor_checks = {
            f"unreadable:{feed.cursor}": f"{feed.cursor} IS NOT NULL AND is_new IS NULL"
        }
        checked_df = check_json(
            flag_violations(
                extracted_df, {**cursor_checks, "missing:_id": "is_new AND _id IS NULL"}
            )
        )
        checked_df = cut_lineage(
            checked_df.filter(~is_valid() | F.col("is_new")).select(
                "line", DOCUMENT, VIOLATIONS
            )
        )
        enforce_constraints(
            checked_df.filter(~is_valid()).drop(DOCUMENT).distinct(),
            on_violation,
            quarantine,
            ["line"],
        )

        typed_df = payloads.compute_once(
            checked_df.filter(is_valid()), {"fields": F.from_json(DOCUMENT, schema)}
        )
        df = typed_df.select("fields.*", F.col("line").alias(DOCUMENT))
        df = df.withColumn(
            feed.position, F.coalesce(feed.position, F.xxhash64(DOCUMENT))
        )
        return (
            df if limit is None else next_batch(df, feed.cursor, limit, feed.position)
        )

    return read


def connector_reader(
    spark: SparkSession, feed: Feed, source_format: str, options: Mapping[str, str]
) -> Reader:
    """Return a reader for a live collection via any Spark connector, pushing down the cursor filter and limit.

    Fields not declared by the feed are preserved in the staged document. Timezone-aware timestamps are
    converted to local time in the session time zone, which should be UTC.
    """

    def read(after: CursorValue, limit: int | None = None) -> DataFrame:
        collection = spark.read.format(source_format).options(**options).load()
        # Cast the cursor value to the source column's type to allow predicate pushdown.
        documents = collection.filter(
            F.col(feed.cursor)
            > literal(after).cast(collection.schema[feed.cursor].dataType)
        )
        if limit is not None:
            bound_df = (
                documents.select(feed.cursor)
                .orderBy(feed.cursor)
                .limit(limit)
                .agg(F.max(feed.cursor).alias("last"))
            )
            upper_bound = F.lit(
                bound_df.select(F.col("last").cast("string")).first()[0]
            ).cast(bound_df.schema["last"].dataType)
            documents = documents.filter(F.col(feed.cursor) <= upper_bound)
        typed_cols = {
            name: F.col(name).cast(feed.columns[name]) for name in ("_id", feed.cursor)
        }
        # Each document appears once in a collection, so any number that distinguishes them works as the position.
        return documents.withColumns({**typed_cols, feed.position: F.xxhash64("_id")})

    return read


def _with_unwrapped_document(
    df: DataFrame, json_col: str, feed: Feed, cut_times: bool
) -> DataFrame:
    time_fields = _time_fields(StructType.fromDDL(feed.schema()))
    return payloads.compute_once(
        df, {DOCUMENT: unwrap_extended_json(F.col(json_col), time_fields, cut_times)}
    )


def _time_fields(data_type: DataType) -> set[str]:
    if isinstance(data_type, StructType):
        top_level_names = {
            field.name
            for field in data_type
            if isinstance(field.dataType, TimestampNTZType)
        }
        return top_level_names.union(
            *(_time_fields(field.dataType) for field in data_type)
        )
    return (
        _time_fields(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else set()
    )


def _sort_schema_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = sorted(data_type, key=lambda field: field.name)
        return StructType(
            [
                StructField(field.name, _sort_schema_fields(field.dataType))
                for field in fields
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_sort_schema_fields(data_type.elementType))
    return data_type

"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import configure
from tiffin.workspace import (
    list_dir,
    exists,
    make_scratch_path,
    make_unique_path,
    checkpoint_to_parquet,
)

# A task's working arrays scale with its Arrow batch size, so this bounds task memory regardless of text length.
BATCH_BYTES = 4 << 20

_BITMAP_WORDS = 1 << 21

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Configure the session for skew join handling and small Arrow batches."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each step finishes. Intended for steps that materialize their results."""
    with setting(prepare(spark), _SHUFFLE_CLEANUP_CONF, "true"):
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so it survives executor loss and has size statistics."""
    with stored_steps(df.sparkSession):
        return checkpoint_to_parquet(df, label)


def materialize_sequentially(
    dfs: Iterable[DataFrame], label: str, rows_per_file: int = 0
) -> DataFrame:
    """Materialize the union of one or more DataFrames, one job at a time, so shuffle files do not accumulate."""
    output_dir = None
    for index, df in enumerate(dfs):
        output_dir = output_dir or make_scratch_path(df.sparkSession, label)
        with stored_steps(df.sparkSession):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{output_dir}/{index}"
            )
    return (
        df.sparkSession.read.schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(output_dir)
    )


def materialize_or_reuse(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, cache_dir: str
) -> DataFrame:
    """Materialize `transform(df)`, or reuse a completed result in `cache_dir` for the same input files.

    `df` must be read from files. Each attempt writes to a unique path, so partial output from an interrupted attempt
    is neither read nor deleted.
    """
    spark = df.sparkSession
    attempts_dir = f"{cache_dir}/{_fingerprint_input_files(df)}"
    for attempt in list_dir(spark, attempts_dir):
        if exists(spark, f"{attempts_dir}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{attempts_dir}/{attempt}")
    result_df = transform(df)
    path = make_unique_path(attempts_dir, "attempt")
    with stored_steps(spark):
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint that changes when a non-empty file is added, removed or rewritten. Reads only metadata."""
    metadata = df.metadataColumn("_metadata")
    version = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        df.select(version.alias("version"))
        .distinct()
        .agg(F.hex(F.zeroifnull(F.bit_xor("version"))))
        .first()[0]
    )


def text_or_empty(text: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def row_key(doc_id: str, *content_cols: Column | str) -> Column:
    """Build a row key that tolerates null or duplicate ids. Including the id avoids skew from duplicate texts."""
    return F.struct(
        F.xxhash64(doc_id).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once. Replaces existing columns with the same names."""
    name = unused_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose hash `key` is in `keys_df`, plus a few false positives.

    Broadcasts a fixed-size bitmap to avoid shuffling `df`. With `how="left_anti"`, returns the complement.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(_BITMAP_WORDS))
    mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (F.col("word") == word_index) & (mask.bitwiseAND(F.col("bits")) != 0),
        how,
    )


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` on the `key` expression to `results_df`, which must be unique on its `key` column.

    The other result columns are added, replacing existing columns with the same names. The join is null-safe and
    allows Spark to split skewed keys.
    """
    left_key, right_key, result_col = (
        unused_column_name(df, name) for name in ("own_key", "result_key", "result")
    )
    fields = results_df.drop("key").columns
    results_df = results_df.select(
        F.col("key").alias(right_key), F.struct(*fields).alias(result_col)
    )
    # The second predicate forces a new shuffle of results already grouped by key, which skew join splitting requires.
    join_condition = F.col(left_key).eqNullSafe(F.col(right_key)) & (
        F.hash(left_key) == F.hash(right_key)
    )
    joined = df.withColumn(left_key, key).join(results_df, join_condition, how)
    return joined.withColumns({name: F.col(result_col)[name] for name in fields}).drop(
        left_key, right_key, result_col
    )

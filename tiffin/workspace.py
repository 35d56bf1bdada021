"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession

# Zstandard halves the size of keys and JSON. Small row groups let a reader split even a single file across tasks.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

# Dictionary encoding costs more time than it saves on short-lived files. The v2 writer uses delta encoding.
_SCRATCH_WRITE_OPTIONS = {
    **COMPACT_WRITE_OPTIONS,
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}

# A single row in a scratch partition can fill a page, but by default Parquet checks page size only every 100 rows.
_PARTITION_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir` or the context's checkpoint directory. Only a local session may set neither."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tiffin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a unique name. Names with the same prefix sort by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def make_unique_path(directory: str, prefix: str) -> str:
    """Generate a unique path under `directory`."""
    return f"{directory}/{make_unique_name(prefix)}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return make_unique_path(get_shared_dir(spark), prefix)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` to a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` like `cut_lineage`, but as Parquet so downstream reads benefit from column pruning."""
    path = make_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted entry names from a single directory listing, or an empty list if the directory does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM, because a Py4J call per name costs more than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:]) if listing else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


class Scratch:
    """A private temporary directory for one step's Parquet files, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = make_scratch_path(spark, "scratch")

    def path(self, prefix: str) -> str:
        """Generate a unique path under the scratch directory."""
        return make_unique_path(self._folder, prefix)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back, so all consumers get the same data and accurate size stats."""
        path = self.path("rows")
        rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = _resolve_hadoop_path(self.spark, self._folder)
        fs.delete(path, True)


class ScratchPartitions:
    """Scratch data partitioned by an integer expression, so each partition can be deleted after use to free space."""

    def __init__(self, scratch: Scratch, partition_expr: Column):
        self._spark = scratch.spark
        self._folder = scratch.path("parts")
        self._part = partition_expr
        self._schema = None

    def add(self, rows: DataFrame) -> None:
        """Append `rows`, which must have the same schema as any previously added rows."""
        partitioned_df = rows.withColumn("_part", self._part)
        partitioned_df.write.options(**_PARTITION_WRITE_OPTIONS).parquet(
            self._folder, mode="append", partitionBy="_part"
        )
        self._schema = partitioned_df.schema

    def read(self, partition_id: int | None = None) -> DataFrame:
        """Read one partition, or all partitions if `partition_id` is None."""
        df = self._spark.read.schema(self._schema).parquet(self._folder)
        return (
            df if partition_id is None else df.filter(df["_part"] == partition_id)
        ).drop("_part")

    def drain(self, num_partitions: int) -> Iterator[DataFrame]:
        """Yield the first `num_partitions` partitions, deleting each one when the iterator advances past it."""
        for partition_id in range(num_partitions):
            yield self.read(partition_id)
            self.drop(partition_id)

    def drop(self, partition_id: int) -> None:
        """Delete one partition."""
        fs, path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/_part={partition_id:d}"
        )
        fs.delete(path, True)


@lru_cache(maxsize=1024)
def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Save and load a model's fixed-size arrays as a single-row Parquet table on any file system Spark supports."""

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tiffin.llm.words import as_lists


def save_arrays(spark: SparkSession, location: str, **arrays: ArrayLike) -> None:
    """Write 1-D arrays to a new Parquet directory, with one column per keyword argument."""
    table = pa.table(
        {name: as_lists(values, [len(values)]) for name, values in arrays.items()}
    )
    spark.createDataFrame(table).write.parquet(location)


def load_arrays(spark: SparkSession, location: str) -> dict[str, pa.Array]:
    """Load the arrays written by `save_arrays`, keyed by name."""
    table = spark.read.parquet(location).toArrow()
    return {name: table[name][0].values for name in table.column_names}

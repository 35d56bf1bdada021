"""Prebuilt warehouse pipelines. Each takes a SparkSession and a directory of Parquet extracts and returns a DataFrame.

A pipeline stores its tables at `location` and resumes from any existing state. Without a location, it starts from
scratch in a new directory under `spark.checkpoint.dir`. Two-step pipelines first backfill the sources as of
`cutover`, then load the remaining data incrementally.
"""

from datetime import datetime

DEFAULT_CUTOVER = datetime(2024, 3, 1)

"""Pipelines that erase personal data from the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.feeds import Sources
from tiffin.warehouse import erasure, jobs
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import Scratch

DORMANT_SINCE = datetime(2024, 2, 1)


def erase_dormant_users(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutoff: datetime = DORMANT_SINCE,
) -> DataFrame:
    """Erase dormant users' personal data and return an audit of the data still stored for each user.

    The warehouse is loaded into a private temporary directory that is deleted afterwards, so only the erased copy
    persists, at `location`, which must be unused. For an existing warehouse, use `erasure.erase_dormant`.
    """
    with Scratch(spark) as scratch:
        temp_warehouse = Warehouse(spark, scratch.path("warehouse"))
        jobs.run_warehouse(temp_warehouse, Sources.parquet(spark, source_dir))
        erased_warehouse = erasure.erase_dormant(temp_warehouse, cutoff, location)
    return erasure.audit_personal_data(erased_warehouse, cutoff)

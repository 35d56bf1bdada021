"""Cube aggregation with subtotals and a grand total, labelled by grouping level."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_totals(
    rows: DataFrame, dimensions: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate `measures` over a cube of `dimensions`, which maps column names to labels.

    The `level` column concatenates the labels of the row's grouping columns, or is `total` for the grand total.
    """
    labels = F.concat_ws(
        "_",
        *(
            F.when(F.grouping(column) == 0, label)
            for column, label in dimensions.items()
        )
    )
    level = F.when(labels == "", "total").otherwise(labels).alias("level")
    cubed = rows.cube(*dimensions).agg(level, *measures)
    return cubed.select("level", *cubed.drop("level").columns)

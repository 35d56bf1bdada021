"""Export a denormalised sales table for dashboards, partitioned by month.

The export is plain Parquet with one `order_month=<first day>` partition per month. New partitions are written in
full to a hidden directory and then swapped in. Nothing is deleted: replaced partitions move to `_previous`, which
Parquet readers ignore, so an export can be rolled back until the storage retention policy expires them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY
from tiffin.functions.times import month_of
from tiffin.operators.joins import lookup
from tiffin.warehouse.star import StarSchema
from tiffin.workspace import list_dir, move_path, make_unique_name

_COLUMNS = {
    "event_id": "bigint",
    "item_pos": "int",
    "order_key": "string",
    "order_status": "string",
    "order_ts": "timestamp_ntz",
    "order_month": "date",
    "user_login": "string",
    "restaurant_name": "string",
    "product_key": "string",
    "product_name": "string",
    "menu_price": MONEY,
    "count": "int",
    "total_sum": MONEY,
}


def wide_sales(star: StarSchema) -> DataFrame:
    """Join each sale to its order, user and restaurant, and to its product's current name and price."""
    current_products_df = star.products.filter("is_current").select(
        "product_key", "product_name", "product_price"
    )
    products_df = lookup(
        star.products.select("product_id", "product_key"),
        current_products_df,
        ["product_key"],
    )
    orders_df = lookup(star.orders, star.users, ["user_id"])
    sales_df = lookup(
        lookup(star.items, products_df, ["product_id"]), orders_df, ["order_id"]
    )
    sales_with_month_df = sales_df.withColumn("order_month", month_of("order_ts"))
    return sales_with_month_df.withColumnRenamed("product_price", "menu_price").select(
        *_COLUMNS
    )


def export_sales(star: StarSchema, path: str, months: Sequence[date] = ()) -> DataFrame:
    """Overwrite only the partitions for `months` (all by default) and return the full current export."""
    sales_df = wide_sales(star)
    export_id = make_unique_name("export")
    spark = sales_df.sparkSession
    temp_path = f"{path}/_next/{export_id}"
    export_df = (
        sales_df.filter(F.col("order_month").isin(*months)) if months else sales_df
    )
    # Rebalancing splits a large month across many tasks and coalesces a small one into a single file.
    export_df.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(
        temp_path
    )

    old_partitions = _list_month_partitions(spark, path)
    new_partitions = _list_month_partitions(spark, temp_path)
    # The old partition is archived even if its month no longer has any sales.
    for partition in sorted(
        {f"order_month={month}" for month in months} or old_partitions | new_partitions
    ):
        if partition in old_partitions:
            move_path(
                spark,
                f"{path}/{partition}",
                f"{path}/_previous/{export_id}/{partition}",
            )
        if partition in new_partitions:
            move_path(spark, f"{temp_path}/{partition}", f"{path}/{partition}")
    return read_export(spark, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with a fixed schema and column order, even if it has no partitions."""
    schema = ", ".join(
        f"`{name}` {spark_type}" for name, spark_type in _COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(path).select(*_COLUMNS)


def _list_month_partitions(spark: SparkSession, path: str) -> set[str]:
    return {name for name in list_dir(spark, path) if name.startswith("order_month=")}

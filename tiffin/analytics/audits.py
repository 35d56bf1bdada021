"""Reconciliation checks across source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import total
from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.payloads import PROBLEM
from tiffin.operators.quality import is_valid
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import records


def find_order_discrepancies(
    order_versions: DataFrame, outbox: DataFrame, delivery_feed: DataFrame
) -> DataFrame:
    """Return orders that differ across the order, bonus and delivery systems, with the first failed check as `issue`."""
    latest_orders = records.get_latest_versions(order_versions)
    orders = latest_orders.selectExpr(
        "_id AS order_key", "final_status", "cost", "true AS known"
    )
    items = records.validate_payment_items(outbox).filter(
        F.isnull(PROBLEM) & F.isnotnull("order_key")
    )
    paid_totals = items.groupBy("order_key").agg(
        total(F.sum(F.when(is_valid(), F.col("total_sum")))).alias("paid_total")
    )
    deliveries = records.get_latest_deliveries(delivery_feed, "order_id").dropna(
        subset="order_id"
    )
    delivery_counts = deliveries.groupBy(F.col("order_id").alias("order_key")).agg(
        F.count("*").alias("deliveries")
    )

    has_activity = F.isnotnull("paid_total") | (F.col("deliveries") > 0)
    issue = (
        F.when(F.isnull("known"), "unknown_order")
        .when(
            ~F.col("final_status").eqNullSafe(records.CLOSED),
            F.when(has_activity, "not_closed"),
        )
        .when(F.isnull("paid_total"), "unpaid")
        .when(~F.col("cost").eqNullSafe(F.col("paid_total")), "amount_differs")
        .when(F.col("deliveries") == 0, "undelivered")
        .when(F.col("deliveries") > 1, "delivered_twice")
    )
    joined = (
        orders.join(paid_totals, "order_key", "full")
        .join(delivery_counts, "order_key", "full")
        .fillna({"deliveries": 0})
    )
    return joined.withColumn("issue", issue).dropna(subset="issue").drop("known")


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile orders, payments and deliveries across the three source systems."""
    read = Sources.parquet(spark, source_dir).read
    return find_order_discrepancies(
        read(feeds.ORDER_DOCS), read(feeds.BONUS_OUTBOX), read(feeds.DELIVERY_FEED)
    )


def find_line_discrepancies(order_versions: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return products whose ordered and paid lines differ in closed orders, with the first failed check as `issue`."""
    closed_orders = records.get_latest_versions(order_versions).filter(
        F.col("final_status") == records.CLOSED
    )
    closed_orders = closed_orders.withColumnRenamed("_id", "order_key")
    ordered_lines = closed_orders.select(
        "order_key", F.inline("order_items")
    ).selectExpr(
        "order_key",
        "id AS product_key",
        "1 AS listed",
        "quantity AS ordered_units",
        "quantity * price AS ordered_sum",
    )
    items = records.validate_payment_items(outbox).filter(is_valid())
    paid_lines = lookup(
        items, closed_orders.select("order_key"), ["order_key"], "left_semi"
    ).selectExpr(
        "order_key", "product_key", "count AS paid_units", "total_sum AS paid_sum"
    )
    line_totals = (
        union_by_name([ordered_lines.dropna(subset="product_key"), paid_lines])
        .groupBy("order_key", "product_key")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("listed", "ordered_units", "paid_units")
            ),
            *(total(F.sum(name)).alias(name) for name in ("ordered_sum", "paid_sum")),
        )
    )
    issue = (
        F.when(F.isnull("listed"), "not_ordered")
        .when(F.isnull("paid_units"), "not_paid")
        .when(F.expr("NOT ordered_units <=> paid_units"), "units_differ")
        .when(F.expr("NOT ordered_sum <=> paid_sum"), "amount_differs")
    )
    return line_totals.withColumn("issue", issue).dropna(subset="issue").drop("listed")


def order_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile orders and payments by product to help investigate payment discrepancies."""
    read = Sources.parquet(spark, source_dir).read
    return find_line_discrepancies(read(feeds.ORDER_DOCS), read(feeds.BONUS_OUTBOX))

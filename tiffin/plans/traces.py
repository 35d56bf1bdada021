"""Intermediate results between source rows and payouts, for tracing a disputed amount step by step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.bands import band_share, banded_pay
from tiffin.functions.money import money, total
from tiffin.functions.times import calendar_parts, truncate_to_second
from tiffin.operators.joins import lookup, union_by_name, join_children
from tiffin.operators.payloads import PROBLEM
from tiffin.operators.running import with_row_number
from tiffin.sources import feeds
from tiffin.sources.documents import DOCUMENT, with_document
from tiffin.sources.feeds import Feed, Sources
from tiffin.warehouse import mappings, marts, records, staging
from tiffin.warehouse.export import wide_sales
from tiffin.warehouse.marts import STANDARD_TARIFF
from tiffin.warehouse.star import SourceStar

_COURIER_MONTH_KEY = ("courier_key", "settlement_year", "settlement_month")


def source_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feed's row count and high-water mark (an id, offset or timestamp)."""

    def get_high_water_mark(feed: Feed) -> DataFrame:
        name = "last_ts" if feed in feeds.ORDER_SYSTEM else "last_position"
        return _read_feed(spark, source_dir, feed).agg(
            F.lit(feed.name).alias("source_table"),
            F.count("*").alias("source_rows"),
            F.max(feed.cursor).alias(name),
        )

    return union_by_name(map(get_high_water_mark, feeds.ALL_FEEDS))


def events_after_cursor(
    spark: SparkSession, source_dir: str, cursor: int = feeds.BEFORE_FIRST_ID
) -> DataFrame:
    """Return the outbox rows after `cursor`."""
    return Sources.parquet(spark, source_dir).read(feeds.BONUS_OUTBOX, cursor)


def menus_after_cursor(
    spark: SparkSession, source_dir: str, cursor: datetime = feeds.START_OF_HISTORY
) -> DataFrame:
    """Return the restaurant documents after `cursor`, each serialised in full as JSON."""
    documents = Sources.parquet(spark, source_dir).read(feeds.RESTAURANT_DOCS, cursor)
    json_df = with_document(documents, feeds.RESTAURANT_DOCS)
    return json_df.selectExpr("read_seq", "_id AS object_id", "update_ts", DOCUMENT)


def order_versions_in_load_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all order versions, numbered oldest first as batched loads would read them."""
    versions = _read_feed(spark, source_dir, feeds.ORDER_DOCS).selectExpr(
        "read_seq", "_id AS object_id", "update_ts"
    )
    return with_row_number(
        versions.distinct(), [], ["update_ts", "read_seq"], "load_order"
    )


def order_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's user and restaurant keys, parsed from its staged JSON."""
    orders = _round_trip_json(spark, source_dir, feeds.ORDER_DOCS, "user", "restaurant")
    return orders.selectExpr(
        "_id AS order_key", "user.id AS user_key", "restaurant.id AS restaurant_key"
    )


def staged_menu_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the entries of each restaurant's latest menu, parsed from its staged JSON."""
    return records.explode_menu_entries(
        _round_trip_json(spark, source_dir, feeds.RESTAURANT_DOCS, "menu")
    )


def order_closings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the status entries that closed or cancelled an order. These populate the time dimension."""
    return records.extract_closing_statuses(
        records.get_latest_versions(_read_feed(spark, source_dir, feeds.ORDER_DOCS))
    )


def closing_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar parts of each closing timestamp, including those invalid for the time dimension."""
    return (
        order_closings(spark, source_dir)
        .drop("status")
        .withColumns(calendar_parts("ts"))
    )


def courier_names_sent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the key and name from each well-formed courier payload."""
    items = records.parse_courier_items(
        _read_feed(spark, source_dir, feeds.COURIER_FEED)
    ).filter(F.isnull(PROBLEM))
    return items.selectExpr("feed_offset", "_id AS courier_key", "name AS courier_name")


def delivery_values_sent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the timestamps, rating and tip from each well-formed delivery payload; unparsable values are null."""
    typed_cols = ("order_ts", "delivery_ts", "rate")
    items = records.parse_delivery_fields(
        _read_feed(spark, source_dir, feeds.DELIVERY_FEED), *typed_cols, "tip_sum"
    )
    return items.filter(F.isnull(PROBLEM)).select(
        "feed_offset", *typed_cols, total("tip_sum").alias("tip_sum")
    )


def delivery_order_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each delivery's order timestamp and its join key, the same timestamp truncated to the second."""
    deliveries = records.get_latest_deliveries(
        _read_feed(spark, source_dir, feeds.DELIVERY_FEED)
    )
    return deliveries.select(
        "delivery_id", "order_ts", truncate_to_second("order_ts").alias("order_second")
    )


def deliveries_with_known_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deliveries whose truncated order timestamp has a match in the time dimension."""
    time_dim = SourceStar.parquet(spark, source_dir).timestamps.selectExpr(
        "order_ts AS order_second"
    )
    matched_df = lookup(
        delivery_order_seconds(spark, source_dir), time_dim, ["order_second"]
    )
    return matched_df.select("delivery_id", "order_ts", "order_second")


def payment_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the unparsed outbox events that have a timestamp and exactly match the payment event type."""
    return records.filter_payment_events(
        _read_feed(spark, source_dir, feeds.BONUS_OUTBOX)
    )


def payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per payment line item."""
    items = records.parse_payment_items(
        _read_feed(spark, source_dir, feeds.BONUS_OUTBOX), "product_id", "quantity"
    )
    return items.selectExpr(
        "event_id",
        "item_pos",
        "event_ts",
        "order_key",
        "product_id AS product_key",
        "quantity",
    )


def payment_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rounded amounts of each payment line item, before validation."""
    items = records.build_priced_items(
        _read_feed(spark, source_dir, feeds.BONUS_OUTBOX)
    ).dropna(subset="item_pos")
    return items.select(
        "event_id",
        "item_pos",
        "count",
        "price",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def settled_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales used in the settlement report, with their order, time, user, restaurant and product."""
    sales = wide_sales(SourceStar.parquet(spark, source_dir)).filter(
        F.col("order_status") == records.CLOSED
    )
    return sales.drop("order_status", "order_month")


def settled_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each closed order's contribution to its restaurant's daily settlement."""
    amounts = (total(name).alias(name) for name in records.SALE_AMOUNTS)
    orders = SourceStar.parquet(spark, source_dir).settled_orders
    return orders.select(
        "restaurant_key", marts.settlement_date(), "order_key", *amounts
    )


def courier_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join couriers to their loaded deliveries; a courier without deliveries gets one row with nulls."""
    star = SourceStar.parquet(spark, source_dir)
    star.pin("couriers", "deliveries")
    joined_df = join_children(star.couriers, star.deliveries, ["courier_id"])
    return joined_df.select("courier_key", "courier_name", "delivery_key", "order_ts")


def delivery_order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loaded delivery with its rating, tip and order sales total."""
    deliveries = SourceStar.parquet(spark, source_dir).valued_deliveries
    return deliveries.select(
        "delivery_key", "rate", "tip_sum", total("total_sum").alias("order_total")
    )


def courier_month_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct order count, sales and tips per courier and month."""
    return _courier_months(spark, source_dir).select(
        *_COURIER_MONTH_KEY, "orders", "sales", "tips"
    )


def courier_month_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean rating per courier and month, to six decimal places to show how near it is to another band."""
    rating = F.col("rating").cast("decimal(7,6)").alias("rating")
    return _courier_months(spark, source_dir).select(*_COURIER_MONTH_KEY, rating)


def courier_month_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rating band's share of sales per courier and month."""
    share = band_share(F.col("rating"), STANDARD_TARIFF.bands).cast("decimal(3,2)")
    return _courier_months(spark, source_dir).select(
        *_COURIER_MONTH_KEY, share.alias("share")
    )


def courier_month_top_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order pay per courier and month, and the top-up it includes to reach the band's minimum."""
    rating, sales = F.col("rating"), F.col("sales")
    pay = banded_pay(rating, sales, STANDARD_TARIFF.bands)
    top_up = pay - F.zeroifnull(band_share(rating, STANDARD_TARIFF.bands) * sales)
    monthly_df = _courier_months(spark, source_dir)
    return monthly_df.select(
        *_COURIER_MONTH_KEY, money(pay).alias("pay"), money(top_up).alias("top_up")
    )


def courier_month_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the report measures per courier and month, before the name lookup and validation."""
    return _courier_months(spark, source_dir).select(
        *_COURIER_MONTH_KEY, *marts.courier_pay()
    )


def _read_feed(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    return Sources.parquet(spark, source_dir).read(feed)


def _round_trip_json(
    spark: SparkSession, source_dir: str, feed: Feed, *fields: str
) -> DataFrame:
    staged_df = staging.serialize_documents(
        records.get_latest_versions(_read_feed(spark, source_dir, feed)), feed
    )
    return mappings.parse_staged_documents(staged_df, feed, *fields)


def _courier_months(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly_df = marts.aggregate_courier_months(
        SourceStar.parquet(spark, source_dir).valued_deliveries
    )
    return monthly_df.withColumnRenamed("courier_id", "courier_key")

"""The star schema used by reports and analyses, read from storage or computed directly from the sources.

Both implementations expose the same DataFrames, with the `*_id` columns as join keys:

    users       user_id, user_key, user_login
    couriers    courier_id, courier_key, courier_name
    products    product_id, product_key, product_name, product_price, is_current
    timestamps  timestamp_id, order_ts
    restaurants restaurant_id, restaurant_key, restaurant_name, name_since, is_current
    orders      order_id, order_key, order_status, order_ts, user_id, and its restaurant's columns
    deliveries  delivery_key, order_id, courier_id, order_ts, tip_sum, rate
    items       event_id, item_pos, order_id, product_id, count, price, total_sum, bonus_payment, bonus_grant

An item counts as a sale only if its order exists in `orders`, so always join `items` to `orders`.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import total
from tiffin.functions.times import month_of
from tiffin.operators.history import is_open
from tiffin.operators.joins import lookup
from tiffin.operators.quality import valid_rows
from tiffin.operators.ranking import latest_per_key
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Feed, Sources
from tiffin.warehouse import layout, records
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import cut_lineage, checkpoint_to_parquet


class StarSchema:
    """Fact and dimension DataFrames, plus the joins shared by several reports."""

    users: DataFrame
    couriers: DataFrame
    products: DataFrame
    timestamps: DataFrame
    restaurants: DataFrame
    orders: DataFrame
    deliveries: DataFrame
    items: DataFrame

    def pin(self, *names: str) -> None:
        """Eagerly checkpoint the named DataFrames so a job can reuse them without recomputation."""
        lazy_dfs = [getattr(self, name) for name in names]
        checkpointed_dfs = run_concurrently(
            lazy_dfs[0].sparkSession, *(partial(cut_lineage, df) for df in lazy_dfs)
        )
        for name, df in zip(names, checkpointed_dfs):
            setattr(self, name, df)

    @cached_property
    def order_totals(self) -> DataFrame:
        """Item amounts summed per order to avoid join fan-out."""
        return self.items.groupBy("order_id").agg(*records.sum_sale_amounts())

    @cached_property
    def closed_orders(self) -> DataFrame:
        """Orders that were handed to a courier and not refunded."""
        return self.orders.filter(F.col("order_status") == records.CLOSED)

    @cached_property
    def settled_orders(self) -> DataFrame:
        """Closed orders that have sales, joined with their totals."""
        return self.closed_orders.join(self.order_totals, "order_id")

    @cached_property
    def settled_amounts(self) -> DataFrame:
        """The `restaurant_id`, `order_ts` and totals of each settled order."""
        return self.settled_orders.select(
            "restaurant_id", "order_ts", *records.SALE_AMOUNTS
        )

    @cached_property
    def monthly_product_sales(self) -> DataFrame:
        """The `revenue` and `units` of closed orders per `restaurant_key`, `order_month` and `product_key`."""
        sales_df = lookup(self.items, self.closed_orders, ["order_id"])
        enriched_df = self._with_product_keys(sales_df).withColumn(
            "order_month", month_of("order_ts")
        )
        return enriched_df.groupBy("restaurant_key", "order_month", "product_key").agg(
            total(F.sum("total_sum")).alias("revenue"), F.sum("count").alias("units")
        )

    @cached_property
    def valued_deliveries(self) -> DataFrame:
        """Deliveries with their order's `total_sum`, which is null if the order has no sales."""
        return lookup(
            self.deliveries,
            self.order_totals.select("order_id", "total_sum"),
            ["order_id"],
            "left",
        )

    def _with_product_keys(self, items_df: DataFrame) -> DataFrame:
        return lookup(
            items_df, self.products.select("product_id", "product_key"), ["product_id"]
        )


class StoredStarSchema(StarSchema):
    """The star schema read from a warehouse's detail layer."""

    def __init__(self, warehouse: Warehouse):
        # Snapshot child tables before their parents so a concurrent load cannot cause dangling foreign keys.
        self._tables = {
            spec: warehouse.read(spec) for spec in reversed(layout.DETAIL_TABLES)
        }

    @cached_property
    def users(self) -> DataFrame:
        return self._tables[layout.USERS].selectExpr(
            "id AS user_id", "user_id AS user_key", "user_login"
        )

    @cached_property
    def couriers(self) -> DataFrame:
        columns = (
            "id AS courier_id",
            "origin_id AS courier_key",
            "name AS courier_name",
        )
        return self._tables[layout.COURIERS].selectExpr(*columns)

    @cached_property
    def products(self) -> DataFrame:
        versions_df = self._tables[layout.PRODUCTS].withColumn("is_current", is_open())
        columns = (
            "id AS product_id",
            "product_id AS product_key",
            "product_name",
            "product_price",
            "is_current",
        )
        return versions_df.selectExpr(*columns)

    @cached_property
    def timestamps(self) -> DataFrame:
        return self._tables[layout.TIMESTAMPS].selectExpr(
            "id AS timestamp_id", "ts AS order_ts"
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._tables[layout.RESTAURANTS].select(
            F.col("id").alias("restaurant_id"),
            F.col("restaurant_id").alias("restaurant_key"),
            "restaurant_name",
            F.col("active_from").alias("name_since"),
            is_open().alias("is_current"),
        )

    @cached_property
    def orders(self) -> DataFrame:
        orders_df = self._tables[layout.ORDERS].withColumnRenamed("id", "order_id")
        joined_df = lookup(
            lookup(orders_df, self.timestamps, ["timestamp_id"]),
            self.restaurants,
            ["restaurant_id"],
        )
        return joined_df.drop("timestamp_id")

    @cached_property
    def settled_amounts(self) -> DataFrame:
        """Settled order amounts, skipping the restaurant lookup because stored orders already have `restaurant_id`."""
        closed_df = self._tables[layout.ORDERS].filter(
            F.col("order_status") == records.CLOSED
        )
        dated_df = lookup(
            closed_df.withColumnRenamed("id", "order_id"),
            self.timestamps,
            ["timestamp_id"],
        )
        return dated_df.join(self.order_totals, "order_id").select(
            "restaurant_id", "order_ts", *records.SALE_AMOUNTS
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        deliveries_df = self._tables[layout.DELIVERIES].withColumnRenamed(
            "origin_id", "delivery_key"
        )
        return lookup(deliveries_df, self.timestamps, ["timestamp_id"]).drop(
            "id", "timestamp_id"
        )

    @cached_property
    def items(self) -> DataFrame:
        column_mapping = {"_event_id": "event_id", "_item_pos": "item_pos"}
        return self._tables[layout.SALES].withColumnsRenamed(column_mapping).drop("id")


class SourceStar(StarSchema):
    """The star schema a single load would produce, queried directly from the sources. Business keys serve as IDs."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @classmethod
    def parquet(cls, spark: SparkSession, source_dir: str) -> "SourceStar":
        return cls(Sources.parquet(spark, source_dir))

    def accepted(self, spec: TableSpec) -> DataFrame:
        """Return the records for a detail table that pass validation, including those a load would leave pending."""
        extractors = {
            layout.USERS: lambda: records.build_user_records(
                self._latest(feeds.USER_DOCS)
            ),
            layout.RESTAURANTS: lambda: records.build_restaurant_records(
                self._latest(feeds.RESTAURANT_DOCS)
            ),
            layout.TIMESTAMPS: lambda: records.build_timestamp_records(
                self._latest_orders
            ),
            layout.PRODUCTS: lambda: records.build_product_records(
                self._latest(feeds.RESTAURANT_DOCS)
            ),
            layout.ORDERS: lambda: records.build_order_records(self._latest_orders),
            layout.COURIERS: lambda: records.build_courier_records(
                self._latest(feeds.COURIER_FEED)
            ),
            layout.DELIVERIES: lambda: records.build_delivery_records(
                self._latest(feeds.DELIVERY_FEED)
            ),
            layout.SALES: lambda: records.sale_records(
                self.sources.read(feeds.BONUS_OUTBOX)
            ),
        }
        return valid_rows(extractors[spec]())

    @cached_property
    def users(self) -> DataFrame:
        return self.accepted(layout.USERS).selectExpr(
            "user_key AS user_id", "user_key", "user_login"
        )

    @cached_property
    def couriers(self) -> DataFrame:
        return self.accepted(layout.COURIERS).selectExpr(
            "courier_key AS courier_id", "*"
        )

    @cached_property
    def products(self) -> DataFrame:
        """The current version of each product. A single load links all sales to this version."""
        products_df = _known(
            self.accepted(layout.PRODUCTS), self.restaurants, "restaurant_key"
        )
        latest_df = latest_per_key(
            products_df, ["product_key"], ["active_from", *records.PRODUCT_PRECEDENCE]
        )
        columns = (
            "product_key AS product_id",
            "product_key",
            "product_name",
            "product_price",
            "true AS is_current",
        )
        return latest_df.selectExpr(*columns)

    @cached_property
    def timestamps(self) -> DataFrame:
        return self.accepted(layout.TIMESTAMPS).selectExpr(
            "ts AS timestamp_id", "ts AS order_ts"
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        restaurants_df = self.accepted(layout.RESTAURANTS).withColumnRenamed(
            "active_from", "name_since"
        )
        return restaurants_df.selectExpr(
            "restaurant_key AS restaurant_id", "*", "true AS is_current"
        )

    @cached_property
    def orders(self) -> DataFrame:
        orders_df = _known(
            _known(self.accepted(layout.ORDERS), self.users, "user_key"),
            self.timestamps,
            "order_ts",
        )
        keyed_df = orders_df.withColumn(
            "order_id", F.col("order_key")
        ).withColumnRenamed("user_key", "user_id")
        return lookup(keyed_df, self.restaurants, ["restaurant_key"])

    @cached_property
    def deliveries(self) -> DataFrame:
        matched_df = _known(
            self.accepted(layout.DELIVERIES), self.couriers, "courier_key"
        )
        matched_df = _known(
            _known(matched_df, self.timestamps, "order_ts"), self.orders, "order_key"
        )
        return matched_df.withColumnsRenamed(
            {"order_key": "order_id", "courier_key": "courier_id"}
        )

    @cached_property
    def items(self) -> DataFrame:
        matched_df = _known(
            self.accepted(layout.SALES), self.products, "product_key"
        ).drop("broken_payload")
        return matched_df.withColumnsRenamed(
            {"order_key": "order_id", "product_key": "product_id"}
        )

    def _with_product_keys(self, items_df: DataFrame) -> DataFrame:
        return items_df.withColumn("product_key", F.col("product_id"))

    @cached_property
    def _latest_orders(self) -> DataFrame:
        """Latest orders, checkpointed so orders, timestamps and deliveries share one shuffle of the largest feed."""
        fields = ("_id", "final_status", "date", "user", "restaurant", "statuses")
        return checkpoint_to_parquet(
            self._latest(feeds.ORDER_DOCS).select(*fields), "latest-orders"
        )

    def _latest(self, feed: Feed) -> DataFrame:
        feed_df = self.sources.read(feed)
        if feed is feeds.COURIER_FEED:
            return records.get_latest_couriers(feed_df)
        if feed is feeds.DELIVERY_FEED:
            return records.get_latest_deliveries(
                feed_df, *records.DELIVERY_DETAIL_FIELDS
            )
        return records.get_latest_versions(feed_df)


def _known(df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    return lookup(df, parent_df.select(join_key), [join_key], "left_semi")

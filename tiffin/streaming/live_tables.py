"""Tables maintained incrementally from streams, for monitoring between warehouse runs.

Each micro-batch is first merged into the job's state tables. Only the affected groups are then recomputed
from that state and overwritten, which is how refunds and corrections retract earlier amounts.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.money import MONEY, TOTAL
from tiffin.functions.times import month_of
from tiffin.operators.history import close_versions
from tiffin.operators.joins import join_within, lookup, union_by_name
from tiffin.operators.merge import keep_newest, replace_groups
from tiffin.operators.payloads import PROBLEM
from tiffin.operators.quality import is_valid, valid_rows
from tiffin.operators.ranking import latest_per_key
from tiffin.operators.running import with_row_number
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Feed
from tiffin.tables import Table
from tiffin.warehouse import marts, records
from tiffin.warehouse.marts import STANDARD_TARIFF, Tariff
from tiffin.warehouse.star import StarSchema
from tiffin.workspace import Scratch, cut_lineage, make_scratch_path


class LiveTable(ABC):
    """Base class for a result table at `location`, with one input stream for each of its `feeds`."""

    feeds: Sequence[Feed]
    result: Table

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables: list[Table] = []

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query. Without a trigger `interval`, it stops once it has caught up."""

        def process_batch(batch_df: DataFrame) -> None:
            with Scratch(self.spark) as scratch:
                self.apply(scratch.keep(batch_df))
            # Compact last: `apply` needs the superseded state to find the groups a row previously belonged to.
            for table in self._tables:
                table.compact()

        return start(
            self.prepare(*streams),
            process_batch,
            f"{self.location}/checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.result.read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream that `apply` consumes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the state and result tables. Must be idempotent, even after a partially applied batch."""

    def _table(
        self, name: str, key: Sequence[str], *columns: str, partition: str | None = None
    ) -> Table:
        self._tables.append(
            Table(
                self.spark,
                f"{self.location}/{name}",
                ", ".join(columns),
                key,
                partition,
            )
        )
        return self._tables[-1]


class PaymentWindows(LiveTable):
    """Payment volume per event-time window. Spark keeps one state row per window."""

    feeds = (feeds.BONUS_OUTBOX,)

    def __init__(self, spark: SparkSession, location: str, length: str = "15 minutes"):
        super().__init__(spark, location)
        self._length = length
        measures_ddl = f"payments bigint, valid_items bigint, total_sum {TOTAL}, bonus_payment {TOTAL}"
        self.result = self._table(
            "windows", ["window_start"], "window_start timestamp_ntz", measures_ddl
        )

    def prepare(self, outbox_df: DataFrame) -> DataFrame:
        items_df = records.validate_payment_items(outbox_df).filter(F.isnull(PROBLEM))
        windowed_df = items_df.groupBy(F.window("event_ts", self._length)).agg(
            F.count_if(F.zeroifnull("item_pos") == 0).alias("payments"),
            F.count_if(is_valid()).alias("valid_items"),
            records.sum_valid_amount("total_sum").alias("total_sum"),
            records.sum_valid_amount("bonus_payment").alias("bonus_payment"),
        )
        return windowed_df.withColumn("window_start", F.col("window.start"))

    def apply(self, batch_df: DataFrame) -> None:
        self.result.upsert(batch_df)


class DuplicatePayments(LiveTable):
    """Payments whose payload duplicates that of an event with a lower id.

    Spark's keyed state holds each payload's digest and one of its event ids, so a batch looks up only its own digests.
    Only payloads seen more than once are written to a table.
    """

    feeds = (feeds.BONUS_OUTBOX,)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        copy_ddl = "text_id bigint, event_id bigint, order_key string"
        self._copies = self._table("copies", ["text_id", "event_id"], copy_ddl)
        duplicate_ddl = (
            "event_id bigint, original_id bigint, order_key string, copy_no int"
        )
        self.result = self._table("repeats", ["event_id"], duplicate_ddl)

    def prepare(self, outbox_df: DataFrame) -> DataFrame:
        digest = records.payload_digest().alias("digest")
        # Identify each payload by the first id to arrive, which is stable, whereas the minimum id can change.
        payload_groups = records.filter_payment_events(outbox_df).groupBy(digest)
        payload_groups = payload_groups.agg(
            F.first("event_id").alias("text_id"), F.count("*").alias("copies")
        ).filter("copies > 1")
        return union_by_name(
            [
                records.payments(outbox_df).select("event_id", digest, "order_key"),
                payload_groups,
            ]
        )

    def apply(self, batch_df: DataFrame) -> None:
        duplicate_digests_df = batch_df.select("digest", "text_id").dropna()
        payments_df = lookup(
            batch_df.dropna(subset="event_id").drop("text_id"),
            duplicate_digests_df,
            ["digest"],
        )
        new_copies_df = payments_df.select(
            "text_id",
            F.explode(F.array("event_id", "text_id")).alias("event_id"),
            "order_key",
        )
        self._copies.upsert(new_copies_df.distinct())
        all_copies_df = self._copies.find(duplicate_digests_df, ["text_id"])
        originals_df = all_copies_df.groupBy("text_id").agg(
            F.min("event_id").alias("original_id")
        )
        duplicates_df = lookup(all_copies_df, originals_df, ["text_id"]).filter(
            "event_id > original_id"
        )
        self.result.upsert(
            with_row_number(duplicates_df, ["original_id"], ["event_id"], "copy_no")
        )


class PaymentDeliveryMatches(LiveTable):
    """Left join of payments to the delivery items of the same order, within the time tolerance `reach`."""

    feeds = (feeds.BONUS_OUTBOX, feeds.DELIVERY_FEED)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        reach: timedelta = timedelta(minutes=60),
    ):
        super().__init__(spark, location)
        self._reach = reach
        payment_ddl = "event_id bigint, order_key string, event_ts timestamp_ntz"
        delivery_ddl = "feed_offset bigint, delivery_id string, courier_id string"
        order_ddl = "order_key string, order_ts timestamp_ntz"
        self._payments = self._table("payments", ["order_key", "event_id"], payment_ddl)
        self._trips = self._table(
            "trips", ["order_key", "feed_offset"], delivery_ddl, order_ddl
        )
        self.result = self._table(
            "matches", ["event_id", "feed_offset"], payment_ddl, delivery_ddl
        )

    def prepare(self, outbox_df: DataFrame, delivery_feed_df: DataFrame) -> DataFrame:
        items_df = records.parse_delivery_fields(
            delivery_feed_df, "delivery_id", "courier_id", "order_id", "order_ts"
        )
        deliveries_df = items_df.withColumnRenamed("order_id", "order_key").dropna(
            subset="order_ts"
        )
        streams = [
            records.payments(outbox_df).select(self._payments.schema.names),
            deliveries_df.select(self._trips.schema.names),
        ]
        return union_by_name(streams).dropna(subset="order_key")

    def apply(self, batch_df: DataFrame) -> None:
        new_payments_df = batch_df.dropna(subset="event_id").select(
            self._payments.schema.names
        )
        new_deliveries_df = batch_df.dropna(subset="feed_offset").select(
            self._trips.schema.names
        )
        existing_payments_df = self._payments.find(new_deliveries_df, ["order_key"])
        run_concurrently(
            self.spark,
            partial(self._payments.upsert, new_payments_df),
            partial(self._trips.upsert, new_deliveries_df),
        )

        interval_join = partial(
            join_within,
            on=["order_key"],
            left_time="event_ts",
            right_time="order_ts",
            reach=self._reach,
        )
        all_deliveries_df = self._trips.find(new_payments_df, ["order_key"])
        matches_df = cut_lineage(
            union_by_name(
                [
                    interval_join(new_payments_df, all_deliveries_df),
                    interval_join(existing_payments_df, new_deliveries_df),
                ]
            )
        )
        # Each new payment gets a placeholder row with null delivery columns, which any match retracts.
        retractions_df = matches_df.select(
            *new_payments_df.columns, F.lit(True).alias("matched")
        )
        changes_df = latest_per_key(
            union_by_name([matches_df, new_payments_df, retractions_df]),
            self.result.key,
            ["matched"],
        )
        self.result.upsert(changes_df, delete_if="matched")


class ProductHistory(LiveTable):
    """SCD Type 2 history of product names and prices, built from all menu versions."""

    feeds = (feeds.RESTAURANT_DOCS,)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        menu_ddl = feeds.RESTAURANT_DOCS.schema("_id", "update_ts", "read_seq", "menu")
        self._menus = self._table("menus", ["_id", "update_ts"], menu_ddl)
        self.result = self._table(
            "history",
            ["product_id", "active_from"],
            f"product_id string, active_from timestamp_ntz, product_name string, product_price {MONEY}",
            "restaurant_key string, active_to timestamp_ntz",
        )

    def prepare(self, restaurant_versions_df: DataFrame) -> DataFrame:
        return restaurant_versions_df.select(self._menus.schema.names)

    def apply(self, batch_df: DataFrame) -> None:
        keep_newest(self._menus, batch_df, ["read_seq"])
        # Only menus with the same timestamp can conflict on a row, so versions at other timestamps are retained.
        menu_revisions_df = self._menus.find_revisions(batch_df, ["update_ts"])
        existing_df = self.result.find(
            menu_revisions_df.select(F.explode("menu._id").alias("product_id")),
            ["product_id"],
        )
        retractions_df = batch_df.selectExpr(
            "update_ts AS active_from", "true AS withdrawn"
        ).distinct()
        products_df = valid_rows(
            records.build_product_records(self._menus.find(batch_df, ["update_ts"]))
        )
        candidates_df = union_by_name(
            [
                lookup(existing_df, retractions_df, ["active_from"], "left"),
                products_df.withColumnRenamed("product_key", "product_id"),
            ]
        ).withColumns(
            {"stands": F.isnull("withdrawn"), "stored_end": F.col("active_to")}
        )

        deduplicated_df = latest_per_key(
            candidates_df, self.result.key, ["stands", *records.PRODUCT_PRECEDENCE]
        )
        history_df = close_versions(
            deduplicated_df.drop("active_to"), ["product_id", "stands"]
        )
        self.result.upsert(
            history_df.filter("NOT (stands AND active_to <=> stored_end)"),
            delete_if="withdrawn",
        )


class ProvisionalSettlements(LiveTable):
    """Daily amount owed to each restaurant, computed directly from orders and payments without dimension joins."""

    feeds = (feeds.ORDER_DOCS, feeds.BONUS_OUTBOX)

    def __init__(
        self, spark: SparkSession, location: str, tariff: Tariff = STANDARD_TARIFF
    ):
        super().__init__(spark, location)
        self._tariff = tariff
        group_key_ddl = "restaurant_id string, settlement_date date"
        version_ddl = "order_key string, update_ts timestamp_ntz, read_seq bigint"
        amounts_ddl = (
            "order_key string",
            *(f"{name} {TOTAL}" for name in records.SALE_AMOUNTS),
        )
        self._orders = self._table("orders", ["order_key"], version_ddl, group_key_ddl)
        self._payments = self._table(
            "payments", ["order_key", "event_id"], "event_id bigint", *amounts_ddl
        )
        self.settled = self._table(
            "settled",
            ["settlement_date", "restaurant_id", "order_key"],
            group_key_ddl,
            *amounts_ddl,
            partition="settlement_date",
        )
        self.result = self._table(
            "settlements",
            ["restaurant_id", "settlement_date"],
            f"{group_key_ddl}, orders_count int, orders_total_sum {MONEY}",
            f"orders_bonus_payment_sum {MONEY}, restaurant_reward_sum {MONEY}",
        )

    def prepare(self, order_versions_df: DataFrame, outbox_df: DataFrame) -> DataFrame:
        # Order versions that are not closed get a null restaurant_id, which excludes them from settlements.
        orders_df = order_versions_df.select(
            F.col("_id").alias("order_key"),
            "update_ts",
            "read_seq",
            F.when(
                F.col("final_status") == records.CLOSED, F.col("restaurant.id")
            ).alias("restaurant_id"),
            F.col("date").cast("date").alias("settlement_date"),
        )
        return union_by_name(
            [
                orders_df,
                valid_rows(records.validate_payment_items(outbox_df)).select(
                    self._payments.schema.names
                ),
            ]
        )

    def apply(self, batch_df: DataFrame) -> None:
        payments_df = (
            batch_df.dropna(subset="event_id")
            .groupBy(self._payments.key)
            .agg(*records.sum_sale_amounts())
        )
        run_concurrently(
            self.spark,
            partial(
                keep_newest,
                self._orders,
                batch_df.dropna(subset="read_seq"),
                ["update_ts", "read_seq"],
            ),
            partial(self._payments.upsert, payments_df),
        )
        # Retract each order in the batch from its previous groups, and add it to its current group if it is paid.
        group_key = self.result.key
        affected_df = cut_lineage(
            self._orders.find_revisions(batch_df, ["order_key"])
            .select(self.settled.key)
            .dropna()
        )
        order_totals_df = (
            self._payments.find(batch_df, ["order_key"])
            .groupBy("order_key")
            .agg(*records.sum_sale_amounts())
        )
        current_df = (
            self._orders.find(batch_df, ["order_key"])
            .dropna(subset=group_key)
            .join(order_totals_df, "order_key")
        )
        changes_df = latest_per_key(
            union_by_name([current_df, affected_df]), self.settled.key, ["total_sum"]
        )
        self.settled.upsert(changes_df, delete_if="total_sum IS NULL")

        settlements_df = (
            self.settled.find(affected_df, group_key)
            .groupBy(*group_key)
            .agg(*marts.build_settlement_measures(self._tariff))
        )
        replace_groups(self.result, settlements_df, affected_df.select(*group_key))


class CourierPay(LiveTable):
    """Monthly amount owed to each courier. The orders, sales and couriers in `star` are treated as static."""

    feeds = (feeds.DELIVERY_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        star: StarSchema,
        tariff: Tariff = STANDARD_TARIFF,
    ):
        super().__init__(spark, location)
        self._tariff = tariff
        orders_df = star.orders.join(star.order_totals, "order_id", "left").select(
            "order_key", "total_sum"
        )
        parent_dfs = (
            star.couriers.select("courier_key"),
            star.timestamps.select("order_ts"),
            orders_df,
        )
        self._parents = run_concurrently(
            spark, *(partial(_create_sorted_table, df) for df in parent_dfs)
        )
        group_key_ddl = (
            "courier_key string, settlement_year smallint, settlement_month smallint"
        )
        delivery_ddl = (
            "delivery_key string, feed_offset bigint, courier_key string, pay_month date, order_key string",
            f"order_ts timestamp_ntz, rate smallint, tip_sum {MONEY}",
        )
        self._deliveries = self._table(
            "deliveries", ["delivery_key"], *delivery_ddl, "is_valid boolean"
        )
        self.counted = self._table(
            "counted",
            ["pay_month", "courier_key", "delivery_key"],
            *delivery_ddl,
            f"total_sum {TOTAL}",
            partition="pay_month",
        )
        self.result = self._table(
            "pay",
            ["courier_key", "settlement_year", "settlement_month"],
            f"{group_key_ddl}, orders_count int, orders_total_sum {MONEY}, rate_avg decimal(3,2)",
            f"courier_tips_sum {MONEY}, courier_reward_sum {MONEY}",
        )

    def prepare(self, delivery_feed_df: DataFrame) -> DataFrame:
        accepted_df = records.get_accepted_deliveries(
            delivery_feed_df, *records.DELIVERY_DETAIL_FIELDS
        )
        return records.build_delivery_records(accepted_df, "feed_offset")

    def apply(self, batch_df: DataFrame) -> None:
        # Store rejected and pending versions too, so that they retract the previous version.
        incoming_df = batch_df.withColumns(
            {"pay_month": month_of("order_ts"), "is_valid": is_valid()}
        )
        keep_newest(self._deliveries, incoming_df, ["feed_offset"])
        versions_df = cut_lineage(
            self._deliveries.find_revisions(batch_df, ["delivery_key"])
        )
        affected_df = versions_df.filter("is_valid")
        current_df = latest_per_key(
            versions_df, ["delivery_key"], ["feed_offset"]
        ).filter("is_valid")
        for parent in self._parents:
            current_df = lookup(
                current_df, parent.find(affected_df, parent.key), parent.key
            )
        changes_df = latest_per_key(
            union_by_name([current_df, affected_df.select(self.counted.key)]),
            self.counted.key,
            ["feed_offset"],
        )
        self.counted.upsert(changes_df, delete_if="feed_offset IS NULL")

        deliveries_df = self.counted.find(affected_df, ["pay_month", "courier_key"])
        monthly_df = marts.aggregate_courier_months(
            deliveries_df, courier="courier_key", order="order_key"
        )
        pay_df = monthly_df.select(*self.result.key, *marts.courier_pay(self._tariff))
        replace_groups(
            self.result,
            pay_df,
            affected_df.select("courier_key", *marts.settlement_month()),
        )


def _create_sorted_table(rows: DataFrame) -> Table:
    """Create a table keyed and sorted by its first column, so that batch lookups can skip most files."""
    table = Table(
        rows.sparkSession,
        make_scratch_path(rows.sparkSession, "parent"),
        rows.schema,
        rows.columns[:1],
    )
    with Scratch(rows.sparkSession) as scratch:
        table.replace(scratch.keep(rows).orderBy(*table.key))
    return table

"""Kitchen and courier metrics: status transitions, peak load, shifts, delivery times and adjusted ratings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.money import ratio, sum_or_zero, total
from tiffin.functions.times import month_of, seconds_between, time_slot
from tiffin.operators.effects import fit_ridge_effects
from tiffin.operators.joins import lookup
from tiffin.operators.running import total_before, with_running_aggregates
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import records
from tiffin.warehouse.star import SourceStar, StarSchema
from tiffin.workspace import cut_lineage

# Sentinel `to_status` for the last entry in an order's status history.
END_OF_HISTORY = "(end)"


def summarize_status_transitions(order_versions: DataFrame) -> DataFrame:
    """Compute the count and the mean and max duration of each order status transition per restaurant."""
    valid_entries = F.filter(
        "statuses",
        lambda entry: entry["status"].isNotNull() & entry["dttm"].isNotNull(),
    )
    events = F.transform(
        valid_entries,
        lambda entry: F.struct(
            entry["dttm"].alias("at"), entry["status"].alias("status")
        ),
    )
    orders = _get_restaurant_orders(order_versions).withColumn(
        "before", F.sort_array(F.array_distinct(events))
    )
    shifted = orders.withColumn("after", F.slice("before", 2, F.array_size("before")))
    transitions = shifted.select(
        "restaurant_key", F.inline(F.arrays_zip("before", "after"))
    )
    seconds = seconds_between("before.at", "after.at")
    return transitions.groupBy(
        "restaurant_key",
        F.col("before.status").alias("from_status"),
        F.coalesce("after.status", F.lit(END_OF_HISTORY)).alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        ratio(F.sum(seconds), F.count("*")).alias("mean_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize order status transitions and final statuses per restaurant."""
    return summarize_status_transitions(
        Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS)
    )


def build_order_milestones(
    order_versions: DataFrame, outbox: DataFrame, delivery_feed: DataFrame
) -> DataFrame:
    """Build one row per order with the earliest timestamp of each milestone across the three source systems."""
    milestone_statuses = {
        "opened_at": records.OPEN,
        "cooking_at": records.COOKING,
        "packed_at": records.PACKED,
        "closed_at": records.CLOSED,
        "cancelled_at": records.CANCELLED,
    }
    orders = records.get_latest_versions(order_versions).select(
        F.col("_id").alias("order_key"),
        F.col("restaurant.id").alias("restaurant_key"),
        "final_status",
        *(
            records.get_earliest_status_time(status).alias(name)
            for name, status in milestone_statuses.items()
        ),
    )
    payment_times = (
        records.payments(outbox)
        .groupBy("order_key")
        .agg(F.min("event_ts").alias("paid_at"))
    )
    trips = records.trips(delivery_feed, "order_id").withColumnRenamed(
        "order_id", "order_key"
    )
    delivery_times = trips.groupBy("order_key").agg(
        F.min("delivery_ts").alias("delivered_at")
    )
    durations = {
        "kitchen_seconds": seconds_between("opened_at", "closed_at").cast("double"),
        "door_seconds": seconds_between("opened_at", "delivered_at").cast("double"),
    }
    return (
        orders.join(payment_times, "order_key", "left")
        .join(delivery_times, "order_key", "left")
        .withColumns(durations)
    )


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's milestones from opening to delivery, for service-level reporting."""
    read = Sources.parquet(spark, source_dir).read
    return build_order_milestones(
        read(feeds.ORDER_DOCS), read(feeds.BONUS_OUTBOX), read(feeds.DELIVERY_FEED)
    )


def compute_peak_loads(order_versions: DataFrame) -> DataFrame:
    """Compute peak concurrent orders per restaurant and day, and when the peak was first reached."""
    intervals = _get_restaurant_orders(order_versions).select(
        "restaurant_key",
        records.get_earliest_status_time(records.OPEN).alias("opened"),
        records.get_earliest_status_time(records.CLOSED, records.CANCELLED).alias(
            "ended"
        ),
    )
    events = intervals.filter("opened < ended").select(
        "restaurant_key",
        F.posexplode(F.array("ended", "opened")).alias("is_start", "at"),
    )
    deltas = events.groupBy("restaurant_key", "at").agg(
        F.sum("is_start").alias("starts"),
        F.sum(F.expr("2 * is_start - 1")).alias("change"),
    )
    cumulative = with_running_aggregates(
        deltas, ["restaurant_key"], ["at"], load_before=total_before(F.col("change"))
    )
    loads = cumulative.filter("starts > 0").withColumn(
        "load", F.expr("load_before + change")
    )
    return loads.groupBy(
        "restaurant_key", F.col("at").cast("date").alias("start_date")
    ).agg(
        F.sum("starts").alias("orders_started"),
        F.max("load").alias("peak_load"),
        F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
    )


def kitchen_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily peak of concurrent orders for each kitchen."""
    return compute_peak_loads(Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS))


def sessionize_shifts(
    delivery_feed: DataFrame, max_gap: timedelta = timedelta(minutes=120)
) -> DataFrame:
    """Sessionize each courier's trips into shifts, splitting on inactivity longer than `max_gap`."""
    trips = records.trips(delivery_feed, "courier_id", "tip_sum").dropna(
        subset="courier_id"
    )
    tip = total("tip_sum")
    # Trips that start within `max_gap` of each other always share a shift. Pre-aggregating into time buckets of
    # that size limits the window input to one row per courier and bucket, regardless of the number of trips.
    buckets = trips.groupBy(
        F.col("courier_id").alias("courier_key"), time_slot("order_ts", max_gap)
    ).agg(
        F.min("order_ts").alias("start"),
        F.max("delivery_ts").alias("end"),
        F.count("*").alias("deliveries"),
        F.sum(F.when(tip >= 0, tip)).alias("tips"),
    )
    courier_window = Window.partitionBy("courier_key").orderBy("start")
    previous_end = F.max("end").over(
        courier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "opens", F.coalesce(F.col("start") - previous_end > F.lit(max_gap), F.lit(True))
    )
    shifts = flagged.withColumn(
        "shift_start",
        F.max(F.when(F.col("opens"), F.col("start"))).over(courier_window),
    )
    return shifts.groupBy("courier_key", "shift_start").agg(
        F.max("end").alias("shift_end"),
        F.sum("deliveries").alias("deliveries"),
        sum_or_zero("tips").alias("tips"),
    )


def courier_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each courier's shifts with delivery counts and total tips."""
    return sessionize_shifts(
        Sources.parquet(spark, source_dir).read(feeds.DELIVERY_FEED)
    )


def estimate_delivery_quantiles(
    delivery_feed: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per month and hour, with relative rank error up to `1 / accuracy`."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    grouped_trips = records.trips(delivery_feed).groupBy(
        month_of("order_ts").alias("order_month"),
        F.hour("order_ts").alias("order_hour"),
    )
    names = ("p50_seconds", "p90_seconds", "p99_seconds")
    return grouped_trips.agg(
        F.count("*").alias("deliveries"),
        *(quantiles[i].alias(name) for i, name in enumerate(names)),
    )


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times by month and hour of day."""
    return estimate_delivery_quantiles(
        Sources.parquet(spark, source_dir).read(feeds.DELIVERY_FEED)
    )


def compute_adjusted_ratings(star: StarSchema, penalty: float = 20.0) -> DataFrame:
    """Compute each courier's mean rating and an estimate adjusted for restaurant effects.

    The ridge `penalty` shrinks each effect towards 0, equivalent to adding that many average-rated deliveries.
    """
    deliveries = lookup(
        star.deliveries, star.orders.select("order_id", "restaurant_key"), ["order_id"]
    )
    pair_totals = cut_lineage(
        deliveries.groupBy("courier_id", "restaurant_key").agg(
            F.count("*").alias("n"), F.sum("rate").alias("stars")
        )
    )
    mean = pair_totals.agg(ratio(F.sum("stars"), F.sum("n"))).first()[0] or 0.0
    centred = pair_totals.withColumn("excess", F.col("stars") - mean * F.col("n"))
    effects = fit_ridge_effects(centred, "courier_id", "restaurant_key", penalty)
    raw_ratings = pair_totals.groupBy("courier_id").agg(
        F.sum("n").alias("deliveries"),
        ratio(F.sum("stars"), F.sum("n")).alias("raw_rating"),
    )
    ratings = star.couriers.join(raw_ratings, "courier_id").join(effects, "courier_id")
    return ratings.select(
        "courier_key",
        "deliveries",
        "raw_rating",
        (mean + F.col("effect")).alias("adjusted_rating"),
    )


def courier_rating_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adjust courier ratings for restaurant effects, since ratings determine the pay band."""
    return compute_adjusted_ratings(SourceStar.parquet(spark, source_dir))


def _get_restaurant_orders(order_versions: DataFrame) -> DataFrame:
    orders = records.get_latest_versions(order_versions).selectExpr(
        "restaurant.id AS restaurant_key", "statuses"
    )
    return orders.dropna(subset="restaurant_key")

"""Feed health checks for late events, offset gaps and volume anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.times import seconds_between
from tiffin.operators.joins import union_by_name
from tiffin.operators.running import greatest_before, with_running_aggregates
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.workspace import cut_lineage

# Number of previous occurrences of the same weekday used for a day's baseline.
_BASELINE_WEEKS = 4


def find_late_events(
    outbox: DataFrame, poll_interval: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return events that lag the event-time high-water mark of earlier writes by more than `poll_interval`."""
    events = outbox.select("id", "event_type", "event_ts").dropna(subset="event_ts")
    with_watermark = with_running_aggregates(
        events, [], ["id"], high_water_ts=greatest_before(F.col("event_ts"))
    )
    late_events = with_watermark.filter(
        F.col("high_water_ts") - F.col("event_ts") > F.lit(poll_interval)
    )
    return late_events.withColumn(
        "lag_seconds",
        F.floor(seconds_between("event_ts", "high_water_ts")).cast("bigint"),
    )


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find events that a timestamp cursor polled every 15 minutes could miss, which is why sales use an ID cursor."""
    return find_late_events(Sources.parquet(spark, source_dir).read(feeds.BONUS_OUTBOX))


def find_offset_gaps(sources: Sources) -> DataFrame:
    """Return each missing offset range before a received item in a paginated feed, with the time the feed resumed."""
    offsets = union_by_name(
        sources.read(feed).select(
            F.lit(feed.name).alias("source_table"), "feed_offset", "fetched_at"
        )
        for feed in feeds.DELIVERY_SYSTEM
    )
    lagged = with_running_aggregates(
        offsets,
        ["source_table"],
        ["feed_offset"],
        previous=greatest_before(F.col("feed_offset")),
    )
    lagged = lagged.fillna({"previous": feeds.BEFORE_FIRST_ID})
    return lagged.filter("feed_offset - previous > 1").selectExpr(
        "source_table",
        "previous + 1 AS first_missing",
        "feed_offset - 1 AS last_missing",
        "feed_offset - previous - 1 AS missing_items",
        "fetched_at AS resumed_at",
    )


def feed_offset_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the offset ranges to backfill. Offsets behind the cursor are never refetched automatically."""
    return find_offset_gaps(Sources.parquet(spark, source_dir))


def compute_daily_volumes(
    sources: Sources, num_stddevs: float = 4.0, rel_tolerance: float = 0.25
) -> DataFrame:
    """Compare daily row counts with a baseline, from each feed's first date to the latest date of any feed.

    The baseline, `usual_rows`, is the median of the last four matching weekdays that had data, so an outage is
    flagged however long it lasts. The `verdict` is low or high if the deviation exceeds both `rel_tolerance` times the
    median and `num_stddevs` Poisson standard deviations. It is no_history until four baseline days exist,
    unfinished on the latest date, and future for rows dated after today, which do not extend the date range.
    """
    row_dates = union_by_name(
        sources.read(feed).select(
            F.lit(feed.name).alias("source_table"),
            F.col(feed.time).cast("date").alias("day"),
        )
        for feed in feeds.ALL_FEEDS
        if feed.time
    )
    daily_counts = cut_lineage(
        row_dates.dropna()
        .groupBy("source_table", F.col("day").alias("feed_date"))
        .count()
    )
    date_ranges = (
        daily_counts.filter("feed_date <= current_date()")
        .groupBy("source_table")
        .agg(
            F.min("feed_date").alias("first_day"),
            F.max(F.max("feed_date")).over(Window.partitionBy()).alias("last_day"),
        )
    )
    date_spine = date_ranges.withColumn(
        "feed_date", F.explode(F.sequence("first_day", "last_day"))
    )
    # There is one row per feed and day, so window partition size is bounded by the date range.
    weekday_window = Window.partitionBy(
        "source_table", F.dayofweek("feed_date")
    ).orderBy("feed_date")
    prior_counts = F.collect_list("count").over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_volumes = date_spine.join(
        daily_counts, ["source_table", "feed_date"], "full"
    ).withColumn(
        "earlier",
        F.sort_array(F.slice(prior_counts, -_BASELINE_WEEKS, _BASELINE_WEEKS)),
    )

    median = (
        F.get("earlier", (_BASELINE_WEEKS - 1) // 2)
        + F.get("earlier", _BASELINE_WEEKS // 2)
    ) / 2
    deviation = F.zeroifnull("count") - median
    threshold = F.greatest(rel_tolerance * median, num_stddevs * F.sqrt(median + 1))
    status = (
        F.when(F.isnull("last_day"), "future")
        .when(F.col("feed_date") == F.col("last_day"), "unfinished")
        .when(F.isnull(median), "no_history")
        .when(deviation < -threshold, "low")
        .when(deviation > threshold, "high")
        .otherwise("normal")
    )
    measures = {
        "feed_rows": F.zeroifnull("count"),
        "usual_rows": median,
        "verdict": status,
    }
    return daily_volumes.withColumns(measures).select(
        "source_table", "feed_date", *measures
    )


def feed_volume_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily row counts for each timestamped feed, flagging outages and spikes."""
    return compute_daily_volumes(Sources.parquet(spark, source_dir))

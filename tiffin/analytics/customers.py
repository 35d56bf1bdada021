"""Customer analytics: distinct counts, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.money import ratio, sum_or_zero
from tiffin.functions.times import month_of
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup
from tiffin.operators.rollup import with_totals
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import records
from tiffin.workspace import make_scratch_path

# HyperLogLog sketches with 2^14 registers take at most 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_cohort_retention(order_versions: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    orders = records.closed_orders(order_versions, "user_key")
    user_months = orders.groupBy("user_key", month_of("date").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("cost").alias("cost")
    )
    # Both windows have one row per month in each partition, so partition size is bounded by the date range.
    with_cohort = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_key"))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohorts = with_cohort.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_users"),
        F.sum("orders").alias("orders_count"),
        sum_or_zero("cost").alias("revenue"),
    )
    with_cohort_size = cohorts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention", ratio("active_users", "cohort_users")
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time customers."""
    return compute_cohort_retention(
        Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS)
    )


def customer_sketches(order_versions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers per restaurant and month."""
    orders = records.closed_orders(order_versions, "user_key", "restaurant_key")
    # Hash the keys first because the sketch ignores empty strings.
    return orders.groupBy("restaurant_key", month_of("date").alias("order_month")).agg(
        F.count("*").alias("orders_count"),
        F.hll_sketch_agg(F.xxhash64("user_key"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per restaurant and month, per restaurant, per month and overall."""
    return with_totals(
        sketches,
        {"restaurant_key": "restaurant", "order_month": "month"},
        F.sum("orders_count").alias("orders_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write customer sketches to `location` and merge them to estimate distinct counts at four aggregation levels."""
    sketches = customer_sketches(
        Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS)
    )
    return estimate_distinct_customers(
        write_table(sketches, location or make_scratch_path(spark, "customer-sketches"))
    )


def group_linked_accounts(user_versions: DataFrame) -> DataFrame:
    """Group users into connected components by logins or devices shared across any of their record versions."""
    identifiers = user_versions.select(
        F.col("_id").alias("user_id"), F.posexplode(F.array("login", "device_id"))
    )
    identifiers = identifiers.filter("col != ''").distinct()
    # Link users sharing an identifier to their minimum user ID, which connects them without generating all pairs.
    identifier_stats = identifiers.groupBy("pos", "col").agg(
        F.min("user_id").alias("first"), F.count("*").alias("holders")
    )
    edges = lookup(
        identifiers, identifier_stats.filter("holders > 1"), ["pos", "col"]
    ).select("user_id", "first")
    components = connected_components(edges).toDF("user_id", "group_id")

    users = (
        user_versions.select(F.col("_id").alias("user_id"))
        .distinct()
        .join(components, "user_id", "left")
    )
    user_groups = users.withColumn("group_id", F.coalesce("group_id", "user_id"))
    with_counts = lookup(
        user_groups, components.groupBy("group_id").count(), ["group_id"], "left"
    )
    return with_counts.select(
        "user_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def linked_user_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group user accounts linked directly or transitively by shared logins or devices."""
    return group_linked_accounts(
        Sources.parquet(spark, source_dir).read(feeds.USER_DOCS)
    )

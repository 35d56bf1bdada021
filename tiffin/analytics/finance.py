"""Statements, margins, audit samples and what-if analyses derived from the settlement and courier reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.bands import band_index, band_share, banded_pay
from tiffin.functions.money import exact_mean, money, ratio, sum_or_zero, total
from tiffin.functions.times import month_of
from tiffin.operators.history import drop_unchanged
from tiffin.operators.joins import join_as_of, lookup, union_by_name
from tiffin.operators.quality import valid_rows
from tiffin.operators.ranking import top_per_group
from tiffin.operators.rollup import with_totals
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import layout, marts, records
from tiffin.warehouse.marts import STANDARD_TARIFF, Tariff
from tiffin.warehouse.star import SourceStar, StarSchema


def build_published_settlements(star: StarSchema) -> DataFrame:
    """Return the rows that a settlement report refresh would write."""
    return marts.get_publishable_rows(marts.settlements(star), layout.SETTLEMENT_REPORT)


def build_monthly_statements(settlements: DataFrame) -> DataFrame:
    """Aggregate daily settlements per restaurant and month, per restaurant, per month and overall."""
    amount_columns = (
        "orders_total_sum",
        "order_processing_fee",
        "restaurant_reward_sum",
    )
    return with_totals(
        settlements.withColumn("settlement_month", month_of("settlement_date")),
        {"restaurant_id": "restaurant", "settlement_month": "month"},
        F.count("*").alias("report_rows"),
        F.sum("orders_count").alias("orders_count"),
        *(total(F.sum(name)).alias(name) for name in amount_columns),
    )


def settlement_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up published settlements into monthly statements and totals."""
    return build_monthly_statements(
        build_published_settlements(SourceStar.parquet(spark, source_dir))
    )


def compute_rolling_revenue(settlements: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, prior 7-day and month-to-date revenue per restaurant."""
    # A restaurant has at most one row per calendar day, so window partition sizes are bounded.
    daily_window = Window.partitionBy("restaurant_id").orderBy(
        F.unix_date("settlement_date")
    )
    month_window = Window.partitionBy(
        "restaurant_id", month_of("settlement_date")
    ).orderBy("settlement_date")
    revenue = F.sum("orders_total_sum")
    rolling_revenue = settlements.select(
        "restaurant_id",
        "settlement_date",
        F.col("orders_total_sum").alias("revenue"),
        total(revenue.over(daily_window.rangeBetween(-6, 0))).alias("revenue_7d"),
        total(
            F.coalesce(revenue.over(daily_window.rangeBetween(-13, -7)), F.lit(0))
        ).alias("revenue_prior_7d"),
        total(revenue.over(month_window)).alias("month_to_date"),
    )
    return rolling_revenue.withColumn(
        "week_ratio", ratio("revenue_7d", "revenue_prior_7d")
    )


def restaurant_rolling_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling weekly and month-to-date revenue per restaurant from published settlements."""
    return compute_rolling_revenue(
        build_published_settlements(SourceStar.parquet(spark, source_dir))
    )


def compute_monthly_margin(
    settlements: DataFrame, courier_payments: DataFrame
) -> DataFrame:
    """Compute the monthly platform margin: fees plus retained tips, minus courier pay.

    Both reports contain the same fee, so only the settlement report's is used to avoid double counting.
    """
    restaurant_fees = settlements.groupBy(
        month_of("settlement_date").alias("settlement_month"), "restaurant_id"
    ).agg(F.sum("order_processing_fee").alias("fee_income"))
    courier_amounts = courier_payments.selectExpr(
        "make_date(settlement_year, settlement_month, 1) AS settlement_month",
        "courier_order_sum AS courier_pay",
        "courier_order_sum + courier_tips_sum - courier_reward_sum AS tips_kept",
    )
    monthly_totals = (
        union_by_name([restaurant_fees, courier_amounts])
        .groupBy("settlement_month")
        .agg(
            F.count("fee_income").alias("restaurants"),
            F.count("courier_pay").alias("couriers"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("fee_income", "courier_pay", "tips_kept")
            ),
        )
    )
    return monthly_totals.withColumn(
        "margin", total(F.expr("fee_income + tips_kept - courier_pay"))
    )


def platform_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly platform margin from the published settlement and courier report rows."""
    star = SourceStar.parquet(spark, source_dir)
    star.pin("orders", "order_totals")
    courier_payments = marts.get_publishable_rows(
        marts.compute_courier_payments(star), layout.COURIER_REPORT
    )
    return compute_monthly_margin(build_published_settlements(star), courier_payments)


def aggregate_settlements_by_name(
    star: StarSchema, restaurant_versions: DataFrame
) -> DataFrame:
    """Aggregate daily settlements by the restaurant's name as of each order's close time."""
    valid_versions = valid_rows(
        records.build_restaurant_records(
            records.deduplicate_versions(restaurant_versions)
        )
    )
    name_history = drop_unchanged(
        valid_versions, ["restaurant_key"], ["restaurant_name"]
    )
    # Orders that predate the name history are matched to the earliest version.
    history_starts = valid_versions.groupBy("restaurant_key").agg(
        F.min("active_from").alias("first_named")
    )
    orders = lookup(star.settled_orders, history_starts, ["restaurant_key"]).select(
        "restaurant_key",
        "order_id",
        marts.settlement_date(),
        F.greatest("order_ts", "first_named").alias("named_at"),
        *records.SALE_AMOUNTS,
    )
    daily_groups = join_as_of(
        orders, name_history, ["restaurant_key"], at="named_at", since="active_from"
    ).groupBy(
        F.col("restaurant_key").alias("restaurant_id"),
        F.col("active_from").alias("name_since"),
        "settlement_date",
        "restaurant_name",
    )
    excluded_columns = (
        "orders_bonus_payment_sum",
        "orders_bonus_granted_sum",
        "order_processing_fee",
    )
    return daily_groups.agg(*marts.build_settlement_measures()).drop(*excluded_columns)


def settlement_by_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily settlements by point-in-time restaurant name, including orders that predate a rename."""
    star = SourceStar.parquet(spark, source_dir)
    return aggregate_settlements_by_name(star, star.sources.read(feeds.RESTAURANT_DOCS))


def compare_tariffs(star: StarSchema, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compare each courier's monthly pay with the band minimum applied per month versus per delivery."""
    # The band is only known after monthly aggregation, so compute pay for all bands in a single pass.
    band_totals = (
        F.sum(F.greatest(F.col("total_sum") * band.share, F.lit(band.minimum)))
        for band in tariff.bands
    )
    courier_months = star.valued_deliveries.groupBy(
        "courier_id", *marts.settlement_month()
    ).agg(
        F.count("*").alias("deliveries"),
        exact_mean("rate").alias("rating"),
        total(F.sum("total_sum")).alias("sales"),
        F.array(*map(money, band_totals)).alias("pay_by_band"),
    )
    rating = F.col("rating")
    comparison = star.couriers.join(courier_months, "courier_id").select(
        "courier_key",
        "settlement_year",
        "settlement_month",
        "deliveries",
        (band_share(rating, tariff.bands) * 100).cast("int").alias("band_percent"),
        money(banded_pay(rating, F.col("sales"), tariff.bands)).alias("monthly_pay"),
        F.get("pay_by_band", band_index(rating, tariff.bands)).alias(
            "per_delivery_pay"
        ),
    )
    return comparison.withColumn(
        "extra_cost", money(F.expr("per_delivery_pay - monthly_pay"))
    )


def courier_tariff_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each courier's additional pay if the minimum applied per delivery instead of per month."""
    return compare_tariffs(SourceStar.parquet(spark, source_dir))


def sample_orders_for_audit(
    order_versions: DataFrame, per_stratum: int = 5
) -> DataFrame:
    """Return a sample of closed orders stratified by restaurant and month, with sampling weights.

    Orders are ranked by the hash of their key, so the sample is reproducible.
    """
    stratum_keys = ["restaurant_key", "order_month"]
    orders = records.closed_orders(order_versions, "restaurant_key").withColumn(
        "order_month", month_of("date")
    )
    stratum_sizes = orders.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_orders")
    )
    sample = top_per_group(
        orders, stratum_keys, [F.sha2("order_key", 256)], per_stratum, "draw"
    ).join(stratum_sizes, stratum_keys)
    weight = ratio("stratum_orders", F.least("stratum_orders", F.lit(per_stratum)))
    return sample.select(
        "order_key", *stratum_keys, "cost", "stratum_orders", weight.alias("weight")
    )


def settlement_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to five closed orders per restaurant and month."""
    return sample_orders_for_audit(
        Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS)
    )

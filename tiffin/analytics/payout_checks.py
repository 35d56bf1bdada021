"""Payout reconciliation: unsettled payments, duplicate payments and restatements."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import money, sum_or_zero, total
from tiffin.functions.times import month_of
from tiffin.operators.joins import lookup
from tiffin.operators.quality import is_valid
from tiffin.plans import DEFAULT_CUTOVER
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import layout, marts, records
from tiffin.warehouse.marts import STANDARD_TARIFF, Tariff
from tiffin.warehouse.star import SourceStar, StarSchema
from tiffin.workspace import cut_lineage, make_scratch_path


def classify_payment_outcomes(
    outbox: DataFrame, star: StarSchema, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate paid items by month and by the first check that excluded them from the settlement report.

    Outcomes, in order of precedence: rejected, unknown_product, unknown_order, not_closed, held_back (the
    restaurant's daily settlement is not publishable), and settled (all checks passed).
    """
    items = records.validate_payment_items(outbox).dropna(subset="item_pos")
    products = star.products.filter("is_current").select("product_key", "product_id")
    item_error = F.when(~is_valid(), "rejected").when(
        F.isnull("product_id"), "unknown_product"
    )
    item_totals = (
        lookup(items, products, ["product_key"], "left")
        .groupBy(
            "order_key",
            month_of("event_ts").alias("payment_month"),
            item_error.alias("fault"),
        )
        .agg(F.count("*").alias("items"), *records.sum_sale_amounts())
    )

    orders = star.orders.select(
        "order_key", "order_status", "restaurant_key", marts.settlement_date()
    )
    status = F.col("order_status")
    order_error = F.when(status.isNull(), "unknown_order").when(
        status != records.CLOSED, "not_closed"
    )
    classified = lookup(item_totals, orders, ["order_key"], "left").withColumn(
        "fault", F.coalesce("fault", order_error)
    )
    day_keys = ["restaurant_key", "settlement_date"]
    daily_totals = cut_lineage(
        classified.groupBy(*day_keys, "payment_month", "fault").agg(
            F.sum("items").alias("items"), *records.sum_sale_amounts()
        )
    )

    report = (
        daily_totals.filter(F.isnull("fault"))
        .groupBy(*day_keys)
        .agg(*marts.build_settlement_measures(tariff))
    )
    published = marts.get_publishable_rows(report, layout.SETTLEMENT_REPORT).selectExpr(
        *day_keys, "'settled' AS settled"
    )
    return (
        daily_totals.join(published, day_keys, "left")
        .groupBy(
            "payment_month",
            F.coalesce("fault", "settled", F.lit("held_back")).alias("outcome"),
        )
        .agg(F.sum("items").alias("items"), sum_or_zero("total_sum").alias("total_sum"))
    )


def settlement_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile customer payments with published settlements, broken down by exclusion reason."""
    star = SourceStar.parquet(spark, source_dir)
    return classify_payment_outcomes(star.sources.read(feeds.BONUS_OUTBOX), star)


def find_duplicate_payments(outbox: DataFrame) -> DataFrame:
    """Return outbox rows whose payment payload duplicates one with a lower id. Only digests are compared."""
    digests = records.filter_payment_events(outbox).select(
        "event_id", records.payload_digest().alias("digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("event_id").alias("original_id"), F.count("*").alias("copies")
    )
    duplicates = lookup(digests, originals.filter("copies > 1"), ["digest"]).filter(
        "event_id > original_id"
    )
    return outbox.join(duplicates.selectExpr("event_id AS id"), "id", "left_semi")


def compute_overpayments(
    sources: Sources, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the double-counted sales and overpayment caused by duplicate payments, per restaurant and month."""
    duplicates = find_duplicate_payments(sources.read(feeds.BONUS_OUTBOX))
    orders = SourceStar(
        sources.with_readers({feeds.BONUS_OUTBOX: lambda *_: duplicates})
    ).settled_orders
    sales = total(F.sum("total_sum"))
    bonus_payments = total(F.sum("bonus_payment"))
    return orders.groupBy(
        "restaurant_key", month_of("order_ts").alias("order_month")
    ).agg(
        F.count("*").alias("orders_count"),
        sales.alias("repeated_sum"),
        total(sales * F.lit(1 - tariff.fee_share) - bonus_payments).alias(
            "overpaid_sum"
        ),
    )


def repeated_payment_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each restaurant's overpayment caused by duplicate payment events from the source."""
    return compute_overpayments(Sources.parquet(spark, source_dir))


def compute_restatements(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str], reward_col: str
) -> DataFrame:
    """Return rows whose order count or `reward_col` differs between two report snapshots, with the adjustment owed."""
    old, new = (
        report.selectExpr(
            *join_keys,
            f"orders_count AS {prefix}_orders",
            f"{reward_col} AS {prefix}_reward",
        )
        for prefix, report in (("old", old), ("new", new))
    )
    change_type = (
        F.when(F.isnull("old_orders"), "added")
        .when(F.isnull("new_orders"), "removed")
        .otherwise("changed")
    )
    adjustment = money(F.zeroifnull("new_reward") - F.zeroifnull("old_reward"))
    diff = old.join(new, list(join_keys), "full").filter(
        "NOT (old_orders <=> new_orders AND old_reward <=> new_reward)"
    )
    measures = ("old_orders", "new_orders", "old_reward", "new_reward")
    return diff.select(
        *join_keys,
        change_type.alias("change"),
        *measures,
        adjustment.alias("adjustment"),
    )


def settled_days(star: StarSchema, before: date) -> DataFrame:
    """Return settlements dated earlier than `before`."""
    return marts.settlements(star).filter(F.col("settlement_date") < before)


def paid_months(star: StarSchema, before: date) -> DataFrame:
    """Return courier payments for months whose last day is earlier than `before`."""
    last_day = F.last_day(F.make_date("settlement_year", "settlement_month", F.lit(1)))
    return marts.compute_courier_payments(star).filter(last_day < before)


def settlement_restatement(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    settled_at: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Restate daily settlements changed by refunds, late payments or corrections since `settled_at`."""
    output_dir = location or make_scratch_path(spark, "restatement")
    old, new = _store_report_snapshots(
        Sources.parquet(spark, source_dir), settled_days, settled_at, output_dir
    )
    adjustments = compute_restatements(
        old, new, ["restaurant_id", "settlement_date"], "restaurant_reward_sum"
    )
    return write_table(adjustments, f"{output_dir}/adjustments")


def courier_pay_restatement(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    settled_at: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Restate monthly courier pay changed by late-arriving deliveries or rating corrections since `settled_at`."""
    output_dir = location or make_scratch_path(spark, "restatement")
    old, new = _store_report_snapshots(
        Sources.parquet(spark, source_dir), paid_months, settled_at, output_dir
    )
    adjustments = compute_restatements(
        old,
        new,
        ["courier_key", "settlement_year", "settlement_month"],
        "courier_reward_sum",
    )
    return write_table(adjustments, f"{output_dir}/adjustments")


def _store_report_snapshots(
    sources: Sources,
    build_report: Callable[[StarSchema, date], DataFrame],
    settled_at: datetime,
    output_dir: str,
) -> list[DataFrame]:
    """Write report snapshots as of `settled_at` and from current data, so that adjustments can be audited."""

    def write_snapshot(name: str, snapshot_sources: Sources) -> DataFrame:
        return write_table(
            build_report(SourceStar(snapshot_sources), settled_at.date()),
            f"{output_dir}/{name}",
        )

    snapshots = {"settled": sources.as_of(settled_at), "recomputed": sources}
    return run_concurrently(
        sources.spark,
        *(partial(write_snapshot, *snapshot) for snapshot in snapshots.items()),
    )

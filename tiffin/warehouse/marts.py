"""Reporting layer: daily restaurant settlements and monthly courier payments.

Both reports use a full refresh, because a refund or a corrected rating can change any past period.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.bands import Band, banded_pay
from tiffin.functions.money import exact_mean, money, total
from tiffin.operators.joins import lookup
from tiffin.operators.merge import INSERTED, OUTCOME, REJECTED, settle
from tiffin.operators.quality import (
    OnViolation,
    check_rules,
    is_valid,
    require_unique,
    require_valid,
    valid_rows,
)
from tiffin.session import labelled, run_concurrently
from tiffin.warehouse import layout
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.mappings import COURIER_FK, with_business_keys
from tiffin.warehouse.star import StarSchema, StoredStarSchema
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import Scratch

# Whether a settlement covers only the orders loaded under a restaurant's current name, or all of them.
HistoryMode = Literal["current", "all"]


@dataclass(frozen=True)
class Tariff:
    """The platform's share of sales, the couriers' share of tips, and courier pay bands by mean monthly rating."""

    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    bands: Sequence[Band] = (
        Band(below=Decimal("4"), share=Decimal("0.05"), minimum=Decimal("100")),
        Band(below=Decimal("4.5"), share=Decimal("0.07"), minimum=Decimal("150")),
        Band(below=Decimal("4.9"), share=Decimal("0.08"), minimum=Decimal("175")),
        Band(below=None, share=Decimal("0.10"), minimum=Decimal("200")),
    )


STANDARD_TARIFF = Tariff()


def settlement_date() -> Column:
    """Return the settlement date, which is the date the order closed."""
    return F.col("order_ts").cast("date").alias("settlement_date")


def settlement_month() -> list[Column]:
    """Return a delivery's settlement year and month, based on when its order closed."""
    return [
        F.year("order_ts").cast("smallint").alias("settlement_year"),
        F.month("order_ts").cast("smallint").alias("settlement_month"),
    ]


def build_settlement_measures(tariff: Tariff = STANDARD_TARIFF) -> list[Column]:
    """Build aggregates over one row per order. The fee and bonus point payments are deducted from the payout."""
    sales = total(F.sum("total_sum"))
    bonus_payments = total(F.sum("bonus_payment"))
    fee = sales * F.lit(tariff.fee_share)
    return [
        F.count("*").try_cast("int").alias("orders_count"),
        money(sales).alias("orders_total_sum"),
        money(bonus_payments).alias("orders_bonus_payment_sum"),
        money(F.sum("bonus_grant")).alias("orders_bonus_granted_sum"),
        money(fee).alias("order_processing_fee"),
        money(sales - bonus_payments - fee).alias("restaurant_reward_sum"),
    ]


def settlements(
    star: StarSchema, tariff: Tariff = STANDARD_TARIFF, history: HistoryMode = "current"
) -> DataFrame:
    """Aggregate closed, paid orders into one settlement per restaurant and day."""
    # In "current" mode, grouping by the surrogate key is enough: the name lookup drops historical versions.
    join_key = {"current": "restaurant_id", "all": "restaurant_key"}[history]
    orders = star.settled_amounts if history == "current" else star.settled_orders
    daily_totals = orders.groupBy(join_key, settlement_date()).agg(
        *build_settlement_measures(tariff)
    )
    current_names = star.restaurants.filter("is_current").select(
        "restaurant_id", "restaurant_key", "restaurant_name"
    )
    report = lookup(daily_totals, current_names, [join_key]).withColumn(
        "restaurant_id", F.col("restaurant_key")
    )
    return report.select(*(field.name for field in layout.SETTLEMENT_REPORT.fields))


def aggregate_courier_months(
    deliveries: DataFrame, courier: str = "courier_id", order: str = "order_id"
) -> DataFrame:
    """Compute unrounded metrics per courier and month. An order delivered twice contributes its total twice."""
    return deliveries.groupBy(courier, *settlement_month()).agg(
        F.count_distinct(order).alias("orders"),
        total(F.sum("total_sum")).alias("sales"),
        exact_mean("rate").alias("rating"),
        total(F.sum("tip_sum")).alias("tips"),
    )


def courier_pay(tariff: Tariff = STANDARD_TARIFF) -> list[Column]:
    """Build the report measures from `aggregate_courier_months`. The band minimum applies to the whole month."""
    order_pay = banded_pay(F.col("rating"), F.col("sales"), tariff.bands)
    return [
        F.zeroifnull("orders").try_cast("int").alias("orders_count"),
        money("sales").alias("orders_total_sum"),
        F.col("rating").cast("decimal(3,2)").alias("rate_avg"),
        money(F.col("sales") * F.lit(tariff.fee_share)).alias("order_processing_fee"),
        money(order_pay).alias("courier_order_sum"),
        money("tips").alias("courier_tips_sum"),
        money(order_pay + F.col("tips") * F.lit(tariff.tip_share)).alias(
            "courier_reward_sum"
        ),
    ]


def compute_courier_payments(
    star: StarSchema, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute payments per courier and month. A courier with no deliveries gets one row with a null month."""
    monthly_totals = star.couriers.join(
        aggregate_courier_months(star.valued_deliveries), "courier_id", "left"
    )
    return monthly_totals.select(
        "courier_id",
        "courier_key",
        "courier_name",
        "settlement_year",
        "settlement_month",
        *courier_pay(tariff),
    )


def get_publishable_rows(report: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that `publish_report` would write, for analyses that do not need a stored report."""
    return valid_rows(check_rules(report.dropna(), spec.rules))


def publish_report(
    warehouse: Warehouse,
    spec: TableSpec,
    report: DataFrame,
    on_violation: OnViolation = "fail",
    note: str = "",
) -> Counter:
    """Validate a full report, then overwrite its table and quarantine, recording `note` on both.

    A failure before the new report is complete leaves the existing rows of both in place.
    """
    table = warehouse.table(spec)
    quarantine = warehouse.quarantine(spec)
    classified_df = spec.check(report).withColumns(
        {
            "id": F.lit(None).cast("bigint"),
            OUTCOME: F.when(is_valid(), INSERTED).otherwise(REJECTED),
        }
    )
    with Scratch(warehouse.spark) as scratch:
        batch = settle(classified_df, spec.key, 0, scratch)
        rejected_df = batch.having(REJECTED).drop("id")
        if on_violation == "fail" and batch.counts[REJECTED]:
            require_valid(rejected_df, spec.name)
        require_unique(batch.rows, spec.key)
        table.replace(batch.changes(), note)
        quarantine.replace(rejected_df, spec.key, note)
    return batch.counts


def refresh_reports(
    warehouse: Warehouse,
    star: StarSchema | None = None,
    tariff: Tariff = STANDARD_TARIFF,
    history: HistoryMode = "current",
    on_violation: OnViolation = "quarantine",
    specs: Sequence[TableSpec] = layout.REPORT_TABLES,
    note: str = "",
) -> dict[TableSpec, Counter]:
    """Rebuild the reports concurrently, so that a failure in one does not block the other.

    Reports are computed from the warehouse's detail layer unless `star` is provided.
    """
    star = star or StoredStarSchema(warehouse)

    def refresh(spec: TableSpec) -> Counter:
        is_settlement = spec is layout.SETTLEMENT_REPORT
        with labelled(warehouse.spark, f"refresh {spec.name}"):
            report = (
                settlements(star, tariff, history)
                if is_settlement
                else compute_courier_payments(star, tariff)
            )
            return publish_report(warehouse, spec, report, on_violation, note)

    return dict(
        zip(
            specs,
            run_concurrently(
                warehouse.spark, *(partial(refresh, spec) for spec in specs)
            ),
        )
    )


def refresh_outdated_reports(
    warehouse: Warehouse,
    tariff: Tariff = STANDARD_TARIFF,
    history: HistoryMode = "current",
    on_violation: OnViolation = "quarantine",
    specs: Sequence[TableSpec] = layout.REPORT_TABLES,
) -> dict[TableSpec, Counter]:
    """Rebuild each report unless the detail layer and settings are unchanged since its last successful refresh."""
    last_writes = [warehouse.table(spec).last_write() for spec in layout.DETAIL_TABLES]
    input_hash = hashlib.sha256(
        repr((last_writes, tariff, history, on_violation)).encode()
    ).hexdigest()[:16]
    stored_hashes = {
        spec: {warehouse.table(spec).note(), warehouse.quarantine(spec).table.note()}
        for spec in specs
    }
    outdated = [spec for spec in specs if stored_hashes[spec] != {input_hash}]
    return (
        refresh_reports(
            warehouse, None, tariff, history, on_violation, outdated, input_hash
        )
        if outdated
        else {}
    )


def get_payouts(warehouse: Warehouse) -> DataFrame:
    """Union the stored restaurant and courier reports into a common payout schema."""
    common_columns = ("orders_count", "orders_total_sum", "order_processing_fee")
    restaurants = warehouse.read(layout.SETTLEMENT_REPORT).selectExpr(
        "'restaurant' AS payee_type",
        "restaurant_id AS payee_key",
        "restaurant_name AS payee_name",
        "settlement_date AS period_start",
        *common_columns,
        "restaurant_reward_sum AS reward_sum",
    )
    couriers = with_business_keys(
        warehouse, warehouse.read(layout.COURIER_REPORT), [COURIER_FK]
    ).selectExpr(
        "'courier' AS payee_type",
        "courier_key AS payee_key",
        "courier_name AS payee_name",
        "make_date(settlement_year, settlement_month, 1) AS period_start",
        *common_columns,
        "courier_reward_sum AS reward_sum",
    )
    return restaurants.unionByName(couriers)

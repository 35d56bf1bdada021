"""Loyalty programme analytics: earned ranks, points balances and outstanding points liability."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.money import total
from tiffin.functions.times import month_of
from tiffin.operators.joins import join_as_of, lookup, union_by_name
from tiffin.operators.quality import valid_rows
from tiffin.operators.ranking import latest_per_key
from tiffin.operators.running import last_before, total_before, with_running_aggregates
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import layout, records
from tiffin.warehouse.star import SourceStar, StarSchema

# Up to this many ranks, use a broadcast range join to avoid sorting the accounts.
_MAX_BROADCAST_RANKS = 64


def compute_earned_ranks(
    accounts: DataFrame, ranks: DataFrame, star: StarSchema
) -> DataFrame:
    """Assign each account a rank based on its user's spending on closed orders, excluding payments in points."""
    tiers = latest_per_key(ranks, ["min_payment_threshold"], ["id"]).selectExpr(
        "id AS rank_id",
        "name AS rank_name",
        "bonus_percent",
        "min_payment_threshold AS threshold",
    )
    # Add an all-null sentinel row that sorts first, so unranked accounts get the lowest threshold as `next_threshold`.
    tiers = union_by_name(
        [tiers, ranks.sparkSession.range(1, numPartitions=1).drop("id")]
    )

    user_totals = star.settled_orders.groupBy("user_id").agg(
        F.sum(F.expr("total_sum - bonus_payment")).alias("paid")
    )
    account_users = accounts.selectExpr("id AS account_id", "order_user_id AS user_key")
    spending = lookup(
        account_users, user_totals.join(star.users, "user_id"), ["user_key"], "left"
    ).select("account_id", "user_key", total(F.zeroifnull("paid")).alias("spent"))
    if tiers.count() > _MAX_BROADCAST_RANKS:
        tier_ranges = with_running_aggregates(
            tiers,
            [],
            ["threshold"],
            descending=True,
            next_threshold=last_before(F.col("threshold")),
        )
        return join_as_of(
            spending, tier_ranges, [], at="spent", since="threshold"
        ).drop("threshold")
    tier_ranges = tiers.withColumn(
        "next_threshold", F.lead("threshold").over(Window.orderBy("threshold"))
    )
    in_tier_range = F.expr(
        "(spent >= threshold) IS NOT FALSE AND (spent < next_threshold) IS NOT FALSE"
    )
    return spending.join(F.broadcast(tier_ranges), in_tier_range, "left").drop(
        "threshold"
    )


def loyalty_rank_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loyalty account's earned rank and the spending threshold for the next rank."""
    star = SourceStar.parquet(spark, source_dir)
    accounts = valid_rows(
        layout.STG_ACCOUNTS.check(star.sources.read(feeds.BONUS_USERS))
    )
    ranks = valid_rows(layout.STG_RANKS.check(star.sources.read(feeds.BONUS_RANKS)))
    return compute_earned_ranks(accounts, ranks, star)


def build_points_ledger(outbox: DataFrame) -> DataFrame:
    """Compute each account's running balance after every payment, ordering by event time to handle late events."""
    payments = records.compute_payment_totals(outbox).dropna(subset="account_id")
    points = payments.withColumnsRenamed(
        {"bonus_payment": "points_spent", "bonus_grant": "points_earned"}
    )
    net_points = F.col("points_earned") - F.col("points_spent")
    ledger = with_running_aggregates(
        points,
        ["account_id"],
        ["event_ts", "event_id"],
        opening=total_before(net_points),
    )
    is_overdrawn = F.expr("points_spent > 0 AND points_spent > opening")
    return ledger.withColumns(
        {"balance": total(F.col("opening") + net_points), "overdrawn": is_overdrawn}
    )


def bonus_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the running points balance of each loyalty account, flagging overdrafts."""
    ledger = build_points_ledger(
        Sources.parquet(spark, source_dir).read(feeds.BONUS_OUTBOX)
    )
    return ledger.select(
        "event_id",
        "account_id",
        "event_ts",
        "points_spent",
        "points_earned",
        "balance",
        "overdrawn",
    )


def compute_points_liability(outbox: DataFrame) -> DataFrame:
    """Compute points earned, points spent and closing balances for each month from the first payment to the last.

    Positive balances are summed as `outstanding`. Overdrafts do not offset them and are summed separately as `overdrawn`.
    """
    items = records.validate_payment_items(outbox, with_account=True).dropna(
        subset="account_id"
    )
    account_months = items.groupBy(
        "account_id", month_of("event_ts").alias("ledger_month")
    ).agg(
        records.sum_valid_amount("bonus_grant").alias("earned"),
        records.sum_valid_amount("bonus_payment").alias("spent"),
    )
    # There is one row per account and month, so window partition size is bounded by the date range.
    net_points, running_window = F.col("earned") - F.col("spent"), Window.partitionBy(
        "account_id"
    ).orderBy("ledger_month")
    balances = account_months.withColumn(
        "closing", F.sum(net_points).over(running_window)
    )

    def build_balance_measures(balance: Column) -> dict[str, Column]:
        return {
            "accounts_in_credit": (balance > 0).cast("int"),
            "outstanding": F.greatest(balance, F.lit(0)),
            "overdrawn": F.greatest(-balance, F.lit(0)),
        }

    # Aggregate deltas so that inactive accounts do not need a row in every later month.
    closing = build_balance_measures(F.col("closing"))
    opening = build_balance_measures(F.col("closing") - net_points)
    monthly_deltas = balances.groupBy("ledger_month").agg(
        total(F.sum("earned")).alias("points_earned"),
        total(F.sum("spent")).alias("points_spent"),
        *(
            F.sum(closing[name] - opening[name]).alias(f"{name}_change")
            for name in closing
        ),
    )
    running_window = Window.orderBy("ledger_month")
    running_totals = {
        name: F.sum(f"{name}_change").over(running_window) for name in closing
    }
    fill_until = F.coalesce(
        F.add_months(F.lead("ledger_month").over(running_window), -1), "ledger_month"
    )
    forward_filled = monthly_deltas.withColumns(
        {**running_totals, "idle_until": fill_until}
    ).select(
        "*",
        F.posexplode(
            F.sequence("ledger_month", "idle_until", F.expr("INTERVAL 1 MONTH"))
        ).alias("idle", "month"),
    )
    is_gap_month = F.col("idle") > 0
    return forward_filled.select(
        F.col("month").alias("ledger_month"),
        *(
            total(F.when(is_gap_month, 0).otherwise(F.col(name))).alias(name)
            for name in ("points_earned", "points_spent")
        ),
        "accounts_in_credit",
        *(total(name).alias(name) for name in ("outstanding", "overdrawn")),
    )


def points_liability_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report unredeemed loyalty points at each month end for accounting."""
    return compute_points_liability(
        Sources.parquet(spark, source_dir).read(feeds.BONUS_OUTBOX)
    )

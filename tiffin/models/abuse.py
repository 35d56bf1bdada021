"""Rank loyalty accounts for review by how anomalous their points usage is.

There are no abuse labels, so the model is unsupervised: it learns the upper quantiles of a few signals across
all accounts. An account's score is the sum of the negative log tail probabilities of its signals.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.analytics.loyalty import build_points_ledger
from tiffin.functions.money import ratio, sum_or_zero, total
from tiffin.operators.joins import lookup
from tiffin.operators.running import with_row_number
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import records
from tiffin.workspace import cut_lineage, make_scratch_path

SIGNALS = (
    "deepest_overdraft",
    "points_share",
    "refunded_points",
    "refund_share",
    "device_sharers",
    "sibling_accounts",
)

# Tail probabilities: the fraction of accounts above each fitted threshold.
TAILS = (0.5, 0.2, 0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001)

# A signal is listed in `reasons` if its tail probability is at most this value.
_REASON_TAIL_THRESHOLD = 0.02

# Smooth `refund_share` by adding this many non-refunded payments to each account.
_SMOOTHING_COUNT = 3


def account_signals(sources: Sources) -> DataFrame:
    """Compute the `SIGNALS`, with one row per account that has payments:

    - deepest_overdraft: the furthest the points balance fell below 0
    - points_share: the fraction of purchase value paid in points
    - refunded_points, refund_share: points earned on, and the share of payments for, cancelled orders
    - device_sharers: the maximum number of other users seen on any one of the user's devices
    - sibling_accounts: the number of other loyalty accounts the user holds
    """
    cancelled_orders = records.get_latest_versions(
        sources.read(feeds.ORDER_DOCS)
    ).filter(F.col("final_status") == records.CANCELLED)
    refunds = cancelled_orders.selectExpr("_id AS order_key", "true AS refunded")
    payments = lookup(
        build_points_ledger(sources.read(feeds.BONUS_OUTBOX)),
        refunds,
        ["order_key"],
        "left",
    )
    activity = payments.groupBy("account_id").agg(
        F.count("*").alias("payments"),
        total(F.greatest(-F.min("balance"), F.lit(0))).alias("deepest_overdraft"),
        F.zeroifnull(ratio(F.sum("points_spent"), F.sum("total_sum"))).alias(
            "points_share"
        ),
        sum_or_zero(F.when(F.col("refunded"), F.col("points_earned"))).alias(
            "refunded_points"
        ),
        (F.count("refunded") / (F.count("*") + _SMOOTHING_COUNT)).alias("refund_share"),
    )

    user_docs = sources.read(feeds.USER_DOCS).filter("device_id != ''")
    devices = user_docs.selectExpr("_id AS user_key", "device_id").distinct()
    devices_by_user = lookup(
        devices, devices.groupBy("device_id").count(), ["device_id"]
    ).groupBy("user_key")
    accounts = sources.read(feeds.BONUS_USERS).selectExpr(
        "id AS account_id", "order_user_id AS user_key"
    )
    for user_signal in (
        devices_by_user.agg((F.max("count") - 1).alias("device_sharers")),
        accounts.groupBy("user_key").agg((F.count("*") - 1).alias("sibling_accounts")),
    ):
        accounts = lookup(accounts, user_signal, ["user_key"], "left")
    signals = activity.join(accounts, "account_id", "left").fillna(
        0, ["device_sharers", "sibling_accounts"]
    )
    return signals.select("account_id", "user_key", "payments", *SIGNALS)


def fit_thresholds(signals: DataFrame) -> DataFrame:
    """Return a single row with each signal's quantile thresholds, one per probability in `TAILS`."""
    quantiles = [1 - prob for prob in TAILS]
    return signals.agg(
        *(
            F.percentile_approx(F.col(name).cast("double"), quantiles).alias(name)
            for name in SIGNALS
        )
    )


def rank_for_review(signals: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add `abuse_score`, `reasons` (the anomalous signals) and `review_rank` (1 for the highest score)."""
    thresholds = thresholds_df.first()

    def get_tail_prob(name: str) -> Column:
        value = F.col(name).cast("double")
        exceeded_probs = (
            F.when(value > threshold, prob)
            for threshold, prob in zip(thresholds[name] or (), TAILS)
        )
        return F.array_min(F.array(F.lit(1.0), *exceeded_probs))

    tail_probs = {name: get_tail_prob(name) for name in SIGNALS}
    scored = signals.withColumns(
        {
            "abuse_score": F.log(1 / math.prod(tail_probs.values())),
            "reasons": F.concat_ws(
                ",",
                *(
                    F.when(prob <= _REASON_TAIL_THRESHOLD, name)
                    for name, prob in tail_probs.items()
                ),
            ),
        }
    )
    return with_row_number(
        scored,
        [],
        ["abuse_score", "deepest_overdraft", "account_id"],
        "review_rank",
        descending=True,
    )


def bonus_abuse_detection(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Return every active loyalty account with its signals, abuse score, reasons and review rank."""
    output_dir = location or make_scratch_path(spark, "abuse")
    signals = cut_lineage(account_signals(Sources.parquet(spark, source_dir)))
    thresholds_df = write_table(fit_thresholds(signals), f"{output_dir}/model")
    return write_table(rank_for_review(signals, thresholds_df), f"{output_dir}/review")

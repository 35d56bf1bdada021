"""Test the analytics jobs against hand-calculated values and check that their totals reconcile."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.extracts import Extract, at, add_six_orders
from tiffin.analytics import feed_health, loyalty, payout_checks, pricing
from tiffin.sources import feeds


def test_settlement_bridge_classifies_paid_items_by_outcome(spark, tmp_path):
    extract = add_six_orders()
    extract.order("o7", "u1", "r1", "CLOSED", "2024-02-05")
    extract.payment(
        "o7",
        "2024-02-05",
        ("p1", 1, 10, 10, 0),
        ("p1", 1, 20, -1, 0),
        ("unlisted", 1, 30, 0, 0),
    )
    extract.payment("o6", "2024-02-05", ("p1", 1, 40, 0, 0))
    bridge = payout_checks.settlement_bridge(spark, extract.write(tmp_path)).filter(
        "month(payment_month) = 2"
    )
    assert dict(bridge.select("outcome", "total_sum").collect()) == {
        "rejected": 20,
        "unknown_product": 30,
        "unknown_order": 40,
        "not_closed": 1000,
        "held_back": 10,
        "settled": 2000,
    }


def test_only_duplicates_of_settled_payments_count_as_overpaid(spark, tmp_path):
    extract = add_six_orders()
    for _ in range(2):
        extract.payment("o3", "2024-02-09", ("p3", 3, 1000, 100, 150))
    extract.payment("o4", "2024-02-09", ("p3", 1, 1000, 0, 0))
    exposure = payout_checks.repeated_payment_exposure(spark, extract.write(tmp_path))
    assert exposure.collect() == [("r2", date(2024, 1, 1), 1, 6000, 4300)]


def test_revenue_breakdown_reconciles_with_revenue_change(spark, tmp_path):
    extract = add_six_orders()
    extract.order("o7", "u1", "r1", "CLOSED", "2024-02-05")
    extract.payment("o7", "2024-02-05", ("p1", 3, 110, 0, 0), ("p3", 1, 900, 0, 0))
    breakdown = pricing.restaurant_revenue_breakdown(spark, extract.write(tmp_path))
    [february] = breakdown.filter(
        "restaurant_key = 'r1' AND month(order_month) = 2"
    ).collect()
    *components, revenue = february[2:]
    assert components == [Decimal("951.50"), 100, 30, 900, Decimal("-751.50")]
    assert sum(components) == revenue == 1230


def test_revenue_drops_to_zero_when_restaurant_stops_selling(spark, tmp_path):
    breakdown = pricing.restaurant_revenue_breakdown(
        spark, add_six_orders().write(tmp_path)
    ).collect()
    assert (
        "r1",
        date(2024, 2, 1),
        Decimal("951.50"),
        0,
        0,
        0,
        Decimal("-951.50"),
        0,
    ) in breakdown
    assert max(row.order_month for row in breakdown) == date(2024, 2, 1)


def test_new_and_delisted_products_do_not_affect_price_index(spark, tmp_path):
    extract = Extract()
    extract.restaurant("r", "Inn", [("a", "A", "10"), ("b", "B", "10")], "2024-01-05")
    extract.restaurant("r", "Inn", [("a", "A", "40"), ("c", "C", "999")], "2024-02-05")
    extract.restaurant("s", "Unchanged", [("d", "D", "5")], "2024-02-05")
    extract.restaurant("r", "Inn", [("a", "A", "10"), ("b", "B", "77")], "2024-04-05")
    index = sorted(pricing.menu_price_index(spark, extract.write(tmp_path)).collect())
    assert [row[1:5] for row in index] == [(0, 2, 0, 0), (1, 2, 1, 1), (2, 1, 1, 1)]
    assert [row.price_index for row in index] == pytest.approx([100, 400, 200])


def test_points_carry_over_inactive_months_and_are_not_offset_by_negative_balances(
    spark, tmp_path
):
    extract = Extract()
    extract.payment("o1", "2024-01-05", ("p", 1, 100, 0, 30), account=1)
    extract.payment("o2", "2024-01-06", ("p", 1, 100, 0, 5), account=2)
    extract.payment("o3", "2024-03-07", ("p", 1, 100, 25, 0), account=2)
    assert sorted(
        loyalty.points_liability_monthly(spark, extract.write(tmp_path)).collect()
    ) == [
        (date(2024, 1, 1), 35, 0, 2, 35, 0),
        (date(2024, 2, 1), 0, 0, 2, 35, 0),
        (date(2024, 3, 1), 0, 25, 1, 30, 20),
    ]


def test_long_outage_stays_flagged_low_and_new_feed_is_not_flagged_as_spike(
    spark, tmp_path
):
    extract = Extract()
    mondays = [at("2024-04-01") + timedelta(weeks=week) for week in range(12)]
    for week in (0, 1, 2, 3, 10, 11):
        for offset in range(10 + 40 * week, 50 + 40 * week):
            extract.add(
                feeds.DELIVERY_FEED, feed_offset=offset, fetched_at=mondays[week]
            )
    extract.event("{}", "2999-01-01")
    source_dir = extract.write(tmp_path)
    rows_by_date = {
        row.feed_date: row
        for row in feed_health.feed_volume_monitor(spark, source_dir).collect()
    }
    verdicts = [rows_by_date[monday.date()].verdict for monday in mondays]
    assert verdicts == ["no_history"] * 4 + ["low"] * 6 + ["normal", "unfinished"]
    assert rows_by_date[mondays[9].date()] == (
        "delivery_feed",
        date(2024, 6, 3),
        0,
        40,
        "low",
    )
    assert (
        rows_by_date[date(2999, 1, 1)].verdict == "future"
        and len(rows_by_date) == 11 * 7 + 2
    )
    assert sorted(feed_health.feed_offset_gaps(spark, source_dir).collect()) == [
        ("delivery_feed", 0, 9, 10, mondays[0]),
        ("delivery_feed", 170, 409, 240, mondays[10]),
    ]

"""Edge-case tests for analytics jobs, checked against hand-computed results. All test data is synthetic."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tests.extracts import Extract, at, add_six_orders
from tiffin.analytics import (
    audits,
    customers,
    feed_health,
    finance,
    loyalty,
    operations,
    payout_checks,
    pricing,
    products,
)
from tiffin.plans.quality_runs import payload_field_drift
from tiffin.sources import feeds

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns rows as sorted, space-separated strings of the given columns (default: all)."""

    def run_job(job, extract: Extract, *columns: str) -> list[str]:
        result = job(spark, extract.write(tmp_path)).selectExpr(*(columns or ["*"]))
        return sorted(" ".join(map(str, row)) for row in result.collect())

    return run_job


def jan_first_at(clock: str) -> str:
    return f"2024-01-01 {clock}"


def test_ledger_orders_late_payments_by_event_time_and_zero_balance_is_not_overdrawn(
    run,
):
    extract = Extract()
    extract.payment("o1", "2024-01-02", ("p", 1, 100, 30, 0))
    extract.payment("o2", "2024-01-01", ("p", 1, 100, 0, 30))
    extract.payment("o3", "2024-01-02", ("p", 1, 100, 0.01, 5))
    ledger = run(loyalty.bonus_ledger, extract, "event_id", "balance", "overdrawn")
    assert ledger == ["1 0.00 False", "2 30.00 False", "3 4.99 True"]


def test_idle_gap_of_exactly_two_hours_continues_shift(run):
    extract = Extract()
    trips = [
        ("08:00:00", "10:00:00"),
        ("08:30:00", "09:00:00"),
        ("12:00:00", "12:30:00"),
        ("14:30:00.1", "15:00:00"),
    ]
    for i, (start, end) in enumerate(trips):
        extract.delivery(
            f"d{i}",
            "o",
            "c",
            jan_first_at(start),
            tip=i - 1,
            delivery_ts=jan_first_at(end),
        )
    assert run(operations.courier_shifts, extract) == [
        "c 2024-01-01 08:00:00 2024-01-01 12:30:00 3 1.00",
        "c 2024-01-01 14:30:00.100000 2024-01-01 15:00:00 1 2.00",
    ]


def make_base_extract() -> Extract:
    extract = Extract()
    for key, start, end in [
        ("a", "10:00", "10:30"),
        ("b", "10:30", "11:00"),
        ("c", "10:45", "11:30"),
    ]:
        extract.order(
            key,
            "u",
            "r",
            "CLOSED",
            jan_first_at(end),
            earlier=[("OPEN", jan_first_at(start))] * 2,
        )
    return extract


def test_back_to_back_orders_do_not_overlap(run):
    assert run(operations.kitchen_peak_load, make_base_extract()) == [
        "r 2024-01-01 3 2 2024-01-01 10:45:00"
    ]


def test_duplicate_status_entry_is_not_a_transition(run):
    transitions = run(operations.order_status_transitions, make_base_extract())
    assert transitions == [
        "r CLOSED (end) 3 None None",
        "r OPEN CLOSED 3 2100.0 2700.0",
    ]


def test_order_lifecycle_ends_at_first_valid_delivery(run):
    extract = make_base_extract()
    for i, arrival in enumerate(["09:00:00", "10:50:00", "10:55:00"]):
        extract.delivery(
            f"d{i}",
            "a",
            "c",
            jan_first_at("10:30:00"),
            delivery_ts=jan_first_at(arrival),
        )
    lifecycles = run(
        operations.order_lifecycle,
        extract,
        "order_key",
        "kitchen_seconds",
        "door_seconds",
    )
    assert lifecycles == ["a 1800.0 3000.0", "b 1800.0 None", "c 2700.0 None"]


def test_reconciliation_reports_first_issue_per_order(run):
    extract = Extract()
    cases = {
        "sound": (100, 1),
        "unpaid": (None, 0),
        "differs": (99.99, 0),
        "undelivered": (100, 0),
        "twice": (100, 2),
    }
    for key, (paid_amount, delivery_count) in cases.items():
        extract.order(key, "u", "r", "CLOSED", "2024-01-01")
        extract.payment(key, "2024-01-01", ("p", 1, paid_amount, 0, 0))
        for i in range(delivery_count):
            extract.delivery(f"{key}{i}", key, "c", jan_first_at("00:00:00"))
    extract.order("refunded", "u", "r", "CANCELLED", "2024-01-01")
    for key in ("refunded", "stray"):
        extract.payment(key, "2024-01-01", ("p", 1, 100, 0, 0))
    assert run(audits.order_reconciliation, extract, "order_key", "issue") == [
        "differs amount_differs",
        "refunded not_closed",
        "stray unknown_order",
        "twice delivered_twice",
        "undelivered undelivered",
        "unpaid unpaid",
    ]


def test_order_lines_are_aggregated_by_product_before_reconciliation(run):
    extract = Extract()
    extract.order("o", "u", "r", "CLOSED", "2024-01-01")
    lines = [
        {"id": key, "price": Decimal(5), "quantity": 1}
        for key in ("split", "split", "more", "dearer", "free")
    ]
    extract.rows[feeds.ORDER_DOCS][0]["order_items"] = lines
    paid_items = [
        ("split", 2, 5),
        ("more", 2, 2.5),
        ("dearer", 1, 5.01),
        ("extra", 1, 5),
    ]
    extract.payment("o", "2024-01-01", *((*item, 0, 0) for item in paid_items))
    issues = run(audits.order_line_reconciliation, extract, "product_key", "issue")
    assert issues == [
        "dearer amount_differs",
        "extra not_ordered",
        "free not_paid",
        "more units_differ",
    ]


@pytest.mark.parametrize("unreached_ranks", [1, 100], ids=["broadcast", "sorted"])
def test_spend_equal_to_tied_threshold_assigns_later_rank(run, unreached_ranks):
    extract = add_six_orders()
    ranks = [
        ("Bronze", 1),
        ("Silver", 451),
        ("Gold", 451),
        *(("Far", 9_000 + n) for n in range(unreached_ranks)),
    ]
    for name, threshold in ranks:
        extract.add(
            feeds.BONUS_RANKS,
            name=name,
            bonus_percent=Decimal(1),
            min_payment_threshold=Decimal(threshold),
        )
    for user in ("u2", "unknown"):
        extract.add(feeds.BONUS_USERS, order_user_id=user)
    result = run(
        loyalty.loyalty_rank_assignment,
        extract,
        "user_key",
        "spent",
        "rank_name",
        "int(next_threshold)",
    )
    assert result == ["u2 451.00 Gold 9000", "unknown 0.00 None 1"]


def menus() -> Extract:
    extract = Extract()
    extract.restaurant(
        "r", "Inn", [("a", "A", "1"), ("b", "B", "2"), ("c", "C", "3")], "2024-01-01"
    )
    extract.restaurant("r", "Inn", None, "2024-01-02")
    updated_menu = [
        ("a", "A2", "1.004"),
        ("b", "B", "2"),
        ("b", "B", "4"),
        ("d", "D", "5"),
    ]
    extract.restaurant("r", "Inn", updated_menu, "2024-01-03")
    return extract


def test_menu_changes_skip_null_menu_and_compare_rounded_prices(run):
    changes = run(
        pricing.menu_changes,
        menus(),
        "day(changed_at)",
        "product_key",
        "change",
        "old_price",
        "new_price",
    )
    assert changes == [
        "3 b repriced 2.00 4.00",
        "3 c removed 3.00 None",
        "3 d added None 5.00",
    ]


def test_price_validity_start_is_inclusive(run):
    extract = menus()
    for paid_at in ("2023-12-31", "2024-01-02 23:59:59.999999", "2024-01-03"):
        extract.payment("o", paid_at, ("b", 1, 3, 0, 0))
    gaps = run(
        pricing.sales_price_as_of, extract, "event_id", "menu_price", "price_gap"
    )
    assert gaps == ["1 None None", "2 2.00 1.00", "3 4.00 -1.00"]


def test_cohort_retention_counts_only_closed_orders(run):
    retention = run(customers.customer_cohort_retention, add_six_orders())
    assert retention == [
        f"{JANUARY} 0 2 3 300.00 2 1.0",
        f"{JANUARY} 1 1 1 100.00 2 0.5",
    ]


def test_margin_is_fees_plus_retained_tips_minus_courier_pay(run):
    margins = run(finance.platform_margin_monthly, add_six_orders())
    assert margins == [
        f"{JANUARY} 2 2 987.88 475.00 1.50 514.38",
        f"{FEBRUARY} 1 2 500.00 250.00 2.50 252.50",
    ]


def test_rolling_window_spans_seven_calendar_days_across_months(run):
    extract = add_six_orders()
    extract.order("o7", "u1", "r2", "CLOSED", "2024-02-07")
    extract.payment("o7", "2024-02-07", ("p3", 1, 1000, 0, 0))
    assert run(finance.restaurant_rolling_revenue, extract)[-2:] == [
        "r2 2024-02-02 2000.00 5000.00 0.00 2000.00 None",
        "r2 2024-02-07 1000.00 3000.00 3000.00 3000.00 1.0",
    ]


def test_top_products_break_revenue_ties_by_key(run):
    extract = add_six_orders()
    extract.payment("o1", "2024-01-10", ("p1", 1, 551.5, 0, 0))
    top_products = run(products.top_products_per_restaurant, extract)[:2]
    assert top_products == [
        f"r1 {JANUARY} 1 p1 751.50 3 0.5",
        f"r1 {JANUARY} 2 p2 751.50 3 0.5",
    ]


def test_per_delivery_minimum_costs_more_than_monthly_minimum(run):
    assert run(finance.courier_tariff_comparison, add_six_orders()) == [
        "c1 2024 1 2 8 175.00 350.00 175.00",
        "c1 2024 2 1 7 150.00 150.00 0.00",
        "c2 2024 1 1 10 300.00 300.00 0.00",
        "c2 2024 2 1 5 100.00 100.00 0.00",
    ]


def test_rollup_sums_rounded_daily_amounts(run):
    levels = run(finance.settlement_rollup, add_six_orders())
    assert (
        len(levels) == 8 and levels[-1] == "total None None 3 4 5951.50 1487.88 4303.63"
    )


def test_late_refund_restates_daily_settlement(run):
    extract = add_six_orders()
    extract.order(
        "o2", "u2", "r1", "CANCELLED", "2024-01-10 18:30:00", edited="2024-03-01"
    )
    extract.order(
        "o5", "u1", "r2", "CANCELLED", "2024-02-02 10:00:00", edited="2024-03-01"
    )
    extract.restaurant("r2", "Renamed", [("p3", "Set", "1000")], "2024-03-01")
    assert run(payout_checks.settlement_restatement, extract) == [
        "r1 2024-01-10 changed 2 1 653.63 327.88 -325.75",
        "r2 2024-02-02 removed 1 None 1500.00 None -1500.00",
    ]


def test_corrected_rating_restates_monthly_courier_pay(run):
    extract = add_six_orders()
    for row in extract.rows[feeds.DELIVERY_FEED]:
        row["fetched_at"] = at("2024-02-29")
    extract.delivery("d3", "o3", "c2", "2024-01-31 23:59:59", rate=4)
    assert run(payout_checks.courier_pay_restatement, extract) == [
        "c2 2024 1 changed 1 1 300.00 210.00 -90.00"
    ]


def test_intraday_restaurant_rename_splits_daily_settlement(run):
    extract = add_six_orders()
    extract.restaurant(
        "r1",
        "Pizza",
        [("p1", "Small", "100"), ("p2", "Large", "250.50")],
        "2024-01-10 18:30:00",
    )
    assert run(finance.settlement_by_name_history, extract)[:2] == [
        "r1 2024-01-01 00:00:00 2024-01-10 Пицца 1 450.50 327.88",
        "r1 2024-01-10 18:30:00 2024-01-10 Pizza 1 501.00 325.75",
    ]


def test_audit_sample_selects_smallest_hashes_and_assigns_sampling_weights(run):
    extract, keys = Extract(), list("abcdefgh")
    for key in keys:
        extract.order(key, "u", "r", "CLOSED", "2024-01-05")
    sample = sorted(
        sorted(keys, key=lambda key: hashlib.sha256(key.encode()).digest())[:5]
    )
    assert run(finance.settlement_audit_sample, extract, "order_key", "weight") == [
        f"{key} 1.6" for key in sample
    ]


def test_event_lagging_exactly_one_poll_interval_is_not_late(run):
    extract = Extract()
    for event_time in ("12:00:00", "11:45:00", "11:44:59.5"):
        extract.event("{}", jan_first_at(event_time))
    assert run(feed_health.late_event_audit, extract, "id", "lag_seconds") == ["3 900"]


def test_field_drift_is_case_sensitive_and_distinguishes_types_and_nulls(run):
    extract = Extract()
    for payload in ('{"a": 1, "A": null}', '{"a": "1"}', '{"a": 2.5}', '{"a": ', "[1]"):
        extract.add(feeds.COURIER_FEED, fetched_at=at("2024-01-01"), payload=payload)
    fields = run(payload_field_drift, extract, "field_name", "json_type", "payloads")
    assert fields == ["A null 1", "a number 2", "a string 1"]

"""Transform source documents and JSON payloads into flat, typed, validated records.

These functions perform no I/O, so scheduled loads, streams and ad-hoc analyses share one set of
rules. The `*_records` functions retain invalid rows and list their failed checks in `violations`.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_values import (
    INTEGER,
    LONG_INTEGER,
    NUMBER,
    TEXT,
    TIME,
    Repairs,
    list_of,
    read_object,
    apply_repairs,
)
from tiffin.functions.money import MONEY, line_total, sum_or_zero, total
from tiffin.functions.times import truncate_to_second, literal, seconds_between
from tiffin.operators.payloads import PROBLEM, compute_once, parse_payloads, read_fields
from tiffin.operators.quality import (
    VIOLATIONS,
    Field,
    check_json,
    check_rules,
    conform_to_schema,
    is_valid,
    valid_rows,
)
from tiffin.operators.ranking import latest_per_key
from tiffin.warehouse import layout

# Order statuses and the payment event type. All require an exact match.
OPEN = "OPEN"
COOKING = "COOKING"
PACKED = "PACKED"
CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
PAYMENT_EVENT = "bonus_transaction"

# Accepted range of order timestamps for deliveries: start inclusive, end exclusive.
DELIVERY_WINDOW = (datetime(2020, 1, 1), datetime(2050, 1, 1))

# Tie-breaker columns for menu entries with the same product and timestamp; the highest values take precedence.
PRODUCT_PRECEDENCE = ("restaurant_key", "menu_pos")

# The additive measures of a sale.
SALE_AMOUNTS = ("total_sum", "bonus_payment", "bonus_grant")

_ITEM_FIELDS = {
    "product_id": TEXT,
    "quantity": INTEGER,
    "price": NUMBER,
    "bonus_payment": NUMBER,
    "bonus_grant": NUMBER,
}
DELIVERY_FIELDS = {
    "delivery_id": TEXT,
    "order_id": TEXT,
    "courier_id": TEXT,
    "address": TEXT,
    "order_ts": TIME,
    "delivery_ts": TIME,
    "rate": INTEGER,
    "tip_sum": NUMBER,
}


def _record(**types: str) -> tuple[Field, ...]:
    return tuple(Field(name, spark_type) for name, spark_type in types.items())


USER_SCHEMA = _record(user_key="string", user_name="string", user_login="string")
RESTAURANT_SCHEMA = _record(
    restaurant_key="string", restaurant_name="string", active_from="timestamp_ntz"
)
TIMESTAMP_SCHEMA = _record(order_key="string", ts="timestamp_ntz")
COURIER_SCHEMA = _record(courier_key="string", courier_name="string")
PRODUCT_SCHEMA = _record(
    restaurant_key="string",
    active_from="timestamp_ntz",
    menu_pos="int",
    product_key="string",
    product_name="string",
    product_price=MONEY,
)
ORDER = _record(
    order_key="string",
    order_status="string",
    user_key="string",
    restaurant_key="string",
    order_ts="timestamp_ntz",
)
DELIVERY_SCHEMA = _record(
    delivery_key="string",
    order_key="string",
    courier_key="string",
    order_ts="timestamp_ntz",
    tip_sum=MONEY,
    rate="smallint",
)
SALE_SCHEMA = _record(
    event_id="bigint",
    item_pos="int",
    order_key="string",
    product_key="string",
    count="int",
    price=MONEY,
    total_sum=MONEY,
    bonus_payment=MONEY,
    bonus_grant=MONEY,
)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document."""
    return latest_per_key(versions, ["_id"], ["update_ts", "read_seq"])


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by document ID and update timestamp, keeping the version read last."""
    return latest_per_key(versions, ["_id", "update_ts"], ["read_seq"])


def closed_orders(versions: DataFrame, *required_columns: str) -> DataFrame:
    """Return orders whose latest version is closed and has no nulls in `date` or `required_columns`."""
    closed_df = get_latest_versions(versions).filter(F.col("final_status") == CLOSED)
    key_exprs = (
        "_id AS order_key",
        "user.id AS user_key",
        "restaurant.id AS restaurant_key",
    )
    return closed_df.selectExpr(*key_exprs, "date", "cost").dropna(
        subset=["date", *required_columns]
    )


def get_earliest_status_time(*statuses: str) -> Column:
    """Return the time an order first reached any of `statuses`, or null if it never did."""
    matching_entries = F.filter(
        "statuses", lambda entry: entry["status"].isin(*statuses)
    )
    return F.array_min(matching_entries["dttm"])


def build_user_records(users: DataFrame) -> DataFrame:
    """Build one record per user document. Name and login are required."""
    return conform_to_schema(
        users.selectExpr("_id AS user_key", "name AS user_name", "login AS user_login"),
        USER_SCHEMA,
    )


def build_restaurant_records(restaurants: DataFrame) -> DataFrame:
    """Build one record per restaurant document. Name is required."""
    renamed_df = restaurants.selectExpr(
        "_id AS restaurant_key", "name AS restaurant_name", "update_ts AS active_from"
    )
    return conform_to_schema(renamed_df, RESTAURANT_SCHEMA)


def explode_menu_entries(restaurants: DataFrame) -> DataFrame:
    """Explode each menu into one row per entry and round the prices."""
    return restaurants.select(
        "_id", "update_ts", F.posexplode("menu").alias("menu_pos", "entry")
    ).select(
        F.col("_id").alias("restaurant_key"),
        F.col("update_ts").alias("active_from"),
        "menu_pos",
        F.col("entry._id").alias("product_key"),
        F.col("entry.name").alias("product_name"),
        total("entry.price").alias("product_price"),
    )


def build_product_records(restaurants: DataFrame) -> DataFrame:
    """Build one record per menu entry. Key, name and a non-negative price that fits `MONEY` are required."""
    return check_rules(
        conform_to_schema(explode_menu_entries(restaurants), PRODUCT_SCHEMA),
        layout.PRODUCTS.rules,
    )


def build_product_versions(restaurant_versions: DataFrame) -> DataFrame:
    """Return one valid menu entry per product and effective timestamp, across all menu versions."""
    entries = valid_rows(
        build_product_records(deduplicate_versions(restaurant_versions))
    )
    return latest_per_key(entries, ["product_key", "active_from"], PRODUCT_PRECEDENCE)


def extract_closing_statuses(orders: DataFrame) -> DataFrame:
    """Return one row per closed or cancelled status entry, with its timestamp truncated to the second."""
    entries = orders.select(
        F.col("_id").alias("order_key"),
        F.posexplode("statuses").alias("status_pos", "entry"),
    )
    closing_df = entries.filter(F.col("entry.status").isin(CLOSED, CANCELLED))
    return closing_df.select(
        "order_key",
        "status_pos",
        "entry.status",
        truncate_to_second("entry.dttm").alias("ts"),
    )


def build_timestamp_records(orders: DataFrame) -> DataFrame:
    """Build one record per distinct valid closing timestamp, and one per order and invalid timestamp."""
    checked_df = check_rules(
        conform_to_schema(extract_closing_statuses(orders), TIMESTAMP_SCHEMA),
        layout.TIMESTAMPS.rules,
    )
    return checked_df.select(
        F.when(~is_valid(), F.col("order_key")).alias("order_key"), "ts", VIOLATIONS
    ).distinct()


def build_order_records(orders: DataFrame) -> DataFrame:
    """Build one record per order document of any status. Status, user, restaurant and date are required."""
    flattened_df = orders.select(
        F.col("_id").alias("order_key"),
        F.col("final_status").alias("order_status"),
        F.col("user.id").alias("user_key"),
        F.col("restaurant.id").alias("restaurant_key"),
        truncate_to_second("date").alias("order_ts"),
    )
    return conform_to_schema(flattened_df, ORDER)


def parse_courier_items(feed_df: DataFrame) -> DataFrame:
    """Parse `_id` and `name` from each courier feed row, flagging malformed payloads and missing IDs."""
    items = read_fields(parse_payloads(feed_df, "payload"), {"_id": TEXT, "name": TEXT})
    return check_json(conform_to_schema(items, _record(_id="string")))


def get_latest_couriers(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid item for each courier."""
    return latest_per_key(
        parse_courier_items(feed_df).filter(is_valid()), ["_id"], ["feed_offset"]
    )


def build_courier_records(couriers: DataFrame) -> DataFrame:
    """Build one record per courier item. Name is required."""
    return conform_to_schema(
        couriers.selectExpr("_id AS courier_key", "name AS courier_name"),
        COURIER_SCHEMA,
    )


def parse_delivery_fields(
    feed_df: DataFrame, *field_names: str, repairs: Repairs | None = None
) -> DataFrame:
    """Parse the requested fields from each delivery payload, recording any parse error in `problem`."""
    field_types = apply_repairs(
        {name: DELIVERY_FIELDS[name] for name in field_names}, repairs
    )
    return read_fields(parse_payloads(feed_df, "payload"), field_types)


def parse_delivery_items(feed_df: DataFrame, *field_names: str) -> DataFrame:
    """Like `parse_delivery_fields`, but always parse `delivery_id` and `order_ts` and flag rows where either fails."""
    items = parse_delivery_fields(feed_df, "delivery_id", "order_ts", *field_names)
    return check_json(
        conform_to_schema(
            items, _record(delivery_id="string", order_ts="timestamp_ntz")
        )
    )


def in_delivery_window() -> Column:
    """Check whether a delivery's order timestamp falls within `DELIVERY_WINDOW`."""
    start, end = DELIVERY_WINDOW
    return (F.col("order_ts") >= literal(start)) & (F.col("order_ts") < literal(end))


def get_accepted_deliveries(feed_df: DataFrame, *field_names: str) -> DataFrame:
    """Return all items that staging would accept, including duplicates, with the requested fields."""
    return parse_delivery_items(feed_df, *field_names).filter(
        is_valid() & in_delivery_window()
    )


def get_latest_deliveries(feed_df: DataFrame, *field_names: str) -> DataFrame:
    """Return the latest accepted item for each delivery, with the requested fields."""
    return latest_per_key(
        get_accepted_deliveries(feed_df, *field_names), ["delivery_id"], ["feed_offset"]
    )


def trips(feed_df: DataFrame, *field_names: str) -> DataFrame:
    """Return the latest deliveries that arrived at or after their order time, with the duration in `seconds`."""
    delivered_df = get_latest_deliveries(feed_df, "delivery_ts", *field_names).filter(
        "delivery_ts >= order_ts"
    )
    return delivered_df.withColumn(
        "seconds", seconds_between("order_ts", "delivery_ts").cast("double")
    )


# Payload fields that `build_delivery_records` requires in addition to the key and order timestamp.
DELIVERY_DETAIL_FIELDS = ("order_id", "courier_id", "tip_sum", "rate")


def build_delivery_records(
    deliveries: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build one record per delivery item, with `passthrough_columns`. Order, courier, rating and tip are required."""
    flattened_df = deliveries.select(
        F.col("delivery_id").alias("delivery_key"),
        F.col("order_id").alias("order_key"),
        F.col("courier_id").alias("courier_key"),
        truncate_to_second("order_ts").alias("order_ts"),
        "tip_sum",
        "rate",
        *passthrough_columns,
    )
    return check_rules(
        conform_to_schema(flattened_df, DELIVERY_SCHEMA), layout.DELIVERIES.rules
    )


def filter_payment_events(outbox: DataFrame) -> DataFrame:
    """Return unparsed payment events that have a timestamp. Other event types have no known payload schema."""
    payment_events = outbox.filter(
        (F.col("event_type") == PAYMENT_EVENT) & F.isnotnull("event_ts")
    )
    return payment_events.select(
        F.col("id").alias("event_id"), "event_ts", "event_value"
    )


def payload_digest() -> Column:
    """Return the 32-byte SHA-256 hash of the event payload, used to detect exact duplicates."""
    return F.unhex(F.sha2("event_value", 256))


def payments(outbox: DataFrame, *item_fields: str) -> DataFrame:
    """Return well-formed payments with their `order_key` and the requested item fields."""
    return _read_payments(outbox, item_fields).filter(F.isnull(PROBLEM))


def parse_payment_items(outbox: DataFrame, *item_fields: str) -> DataFrame:
    """Return one row per payment item, with its `item_pos` and the source values of the requested fields."""
    return _explode_items(payments(outbox, *item_fields), item_fields).filter(
        F.isnotnull("item_pos")
    )


def build_priced_items(
    outbox: DataFrame, with_account: bool = False, repairs: Repairs | None = None
) -> DataFrame:
    """Build payment items with rounded amounts. An event without items yields one row with a null `item_pos`."""
    items = _explode_items(
        _read_payments(outbox, _ITEM_FIELDS, with_account, repairs),
        _ITEM_FIELDS,
        repairs,
    )
    # Any parseable number fits in 15 digits after rounding, and Spark stores such decimals as a long.
    amounts = {
        name: F.col(name).cast("decimal(15,2)")
        for name in ("price", "bonus_payment", "bonus_grant")
    }
    rounded_df = compute_once(
        items, {**amounts, "total_sum": line_total(F.col("quantity"), F.col("price"))}
    )
    return rounded_df.withColumnsRenamed(
        {"product_id": "product_key", "quantity": "count"}
    )


def validate_payment_items(
    outbox: DataFrame, with_account: bool = False, repairs: Repairs | None = None
) -> DataFrame:
    """Validate `build_priced_items` against the sales rules. The row for an event without items is always invalid."""
    return check_rules(
        conform_to_schema(
            build_priced_items(outbox, with_account, repairs), SALE_SCHEMA
        ),
        layout.SALES.rules,
    )


def sale_records(outbox: DataFrame, repairs: Repairs | None = None) -> DataFrame:
    """Build one record per payment item, plus a rejected record with the raw text of each malformed payload."""
    items = validate_payment_items(outbox, repairs=repairs).filter(
        F.isnotnull("item_pos") | F.isnotnull(PROBLEM)
    )
    return check_json(items).select(
        *(field.name for field in SALE_SCHEMA), "broken_payload", VIOLATIONS
    )


def sum_sale_amounts() -> list[Column]:
    """Return a sum expression for each column in `SALE_AMOUNTS`, aliased to the same name."""
    return [F.expr(f"sum({name}) AS {name}") for name in SALE_AMOUNTS]


def sum_valid_amount(amount_column: str) -> Column:
    """Sum an amount over the valid rows from `validate_payment_items`, returning 0 if there are none."""
    return sum_or_zero(F.when(is_valid(), F.col(amount_column)))


def compute_payment_totals(outbox: DataFrame) -> DataFrame:
    """Return one row per payment, with its `account_id` and the totals of its valid items."""
    items = validate_payment_items(outbox, with_account=True).filter(F.isnull(PROBLEM))
    sum_exprs = (
        sum_valid_amount(amount_column).alias(amount_column)
        for amount_column in SALE_AMOUNTS
    )
    return items.groupBy("event_id", "event_ts", "order_key", "account_id").agg(
        *sum_exprs
    )


def _read_payments(
    outbox: DataFrame,
    item_fields: Collection[str],
    with_account: bool = False,
    repairs: Repairs | None = None,
) -> DataFrame:
    """Parse payments and extract only the requested fields, since extraction costs more than parsing."""
    field_types = {"order_id": TEXT}
    if with_account:
        field_types["user_id"] = LONG_INTEGER
    if item_fields:
        field_types["product_payments"] = list_of(
            {name: _ITEM_FIELDS[name] for name in item_fields}
        )
    parsed_df = read_fields(
        parse_payloads(filter_payment_events(outbox), "event_value"),
        apply_repairs(field_types, repairs),
    )
    return parsed_df.withColumnsRenamed(
        {"order_id": "order_key", "user_id": "account_id"}
    )


def _explode_items(
    parsed_df: DataFrame, item_fields: Collection[str], repairs: Repairs | None = None
) -> DataFrame:
    items = parsed_df.selectExpr(
        *(
            name
            for name in ("event_id", "event_ts", "order_key", "account_id", PROBLEM)
            if name in parsed_df.columns
        ),
        f"if({PROBLEM} IS NULL, NULL, event_value) AS broken_payload",
        "posexplode_outer(product_payments) AS (item_pos, item)",
    )
    field_types = apply_repairs(
        {name: _ITEM_FIELDS[name] for name in item_fields}, repairs
    )
    return compute_once(items, read_object("item", field_types)).drop("item")

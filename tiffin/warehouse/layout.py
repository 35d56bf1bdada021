"""Definitions of the twenty tables in the three layers: staging (stg), detail (dds) and reports (cdm).

Every table has `id` as its first column, and all columns are non-nullable. Columns prefixed with an underscore
hold lineage metadata, used to detect duplicate or late-arriving records.

`user_id`, `restaurant_id` and `product_id` are business keys in their own dimension and surrogate keys in
the tables that reference it. Outside the stored tables, business keys are always named `*_key`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tiffin.functions.money import MONEY
from tiffin.operators.quality import Field, check_rules, conform_to_schema

STAGING, DETAIL, REPORTS = "stg", "dds", "cdm"

_ID = "bigint"
_TEXT = "string"
_TIME = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    `key` is the unique key, `rules` are named SQL check constraints, and `parents` maps each foreign key
    column to the table it references.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    rules: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, "TableSpec"] = field(default_factory=dict)
    append_only: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"id {_ID}", *(f"`{column.name}` {column.type}" for column in self.fields)]
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Cast rows to this table's schema and flag nulls and rule violations."""
        return check_rules(conform_to_schema(df, self.fields), self.rules)


def _build_fields(**types: str) -> tuple[Field, ...]:
    return tuple(Field(name, spark_type) for name, spark_type in types.items())


def _build_zero_default_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, spark_type, default=0) for name, spark_type in types.items()
    )


def _build_non_negative_checks(*names: str) -> dict[str, str]:
    return {f"negative:{name}": f"{name} >= 0" for name in names}


def _build_cursor_spec(layer: str) -> TableSpec:
    fields = _build_fields(workflow_key=_TEXT, workflow_settings=_TEXT)
    return TableSpec(layer, "srv_wf_settings", fields, key=("workflow_key",))


def _build_json_staging_spec(name: str, **types: str) -> TableSpec:
    return TableSpec(
        STAGING,
        name,
        _build_fields(object_id=_TEXT, object_value=_TEXT, **types),
        key=("object_id",),
    )


STG_RANKS = TableSpec(
    STAGING,
    "bonussystem_ranks",
    (
        Field("name", _TEXT, max_length=2048),
        *_build_zero_default_fields(
            bonus_percent="decimal(19,5)", min_payment_threshold="decimal(19,5)"
        ),
    ),
    rules={
        "rank_percent": "bonus_percent >= 0",
        "rank_threshold": "min_payment_threshold >= 0",
    },
)
STG_ACCOUNTS = TableSpec(
    STAGING, "bonussystem_users", _build_fields(order_user_id=_TEXT)
)
STG_EVENTS = TableSpec(
    STAGING,
    "bonussystem_events",
    _build_fields(event_ts=_TIME, event_type=_TEXT, event_value=_TEXT),
)
STG_USERS = _build_json_staging_spec(
    "ordersystem_users", update_ts=_TIME, _read_seq=_ID
)
STG_RESTAURANTS = _build_json_staging_spec(
    "ordersystem_restaurants", update_ts=_TIME, _read_seq=_ID
)
STG_ORDERS = _build_json_staging_spec(
    "ordersystem_orders", update_ts=_TIME, _read_seq=_ID
)
STG_COURIERS = _build_json_staging_spec(
    "deliverysystem_couriers", updated_at=_TIME, _feed_offset=_ID
)
STG_DELIVERIES = _build_json_staging_spec(
    "deliverysystem_deliveries", object_ts=_TIME, updated_at=_TIME, _feed_offset=_ID
)

USERS = TableSpec(
    DETAIL,
    "dm_users",
    _build_fields(user_id=_TEXT, user_name=_TEXT, user_login=_TEXT),
    key=("user_id",),
)
RESTAURANTS = TableSpec(
    DETAIL,
    "dm_restaurants",
    _build_fields(
        restaurant_id=_TEXT, restaurant_name=_TEXT, active_from=_TIME, active_to=_TIME
    ),
    key=("restaurant_id", "active_from"),
)
TIMESTAMPS = TableSpec(
    DETAIL,
    "dm_timestamps",
    _build_fields(
        ts=_TIME,
        year="smallint",
        month="smallint",
        day="smallint",
        time=_TEXT,
        date="date",
    ),
    key=("ts",),
    rules={"timestamp_year": "year(ts) BETWEEN 2022 AND 2499"},
    append_only=True,
)
COURIERS = TableSpec(
    DETAIL,
    "dm_couriers",
    _build_fields(origin_id=_TEXT, name=_TEXT),
    key=("origin_id",),
)
PRODUCTS = TableSpec(
    DETAIL,
    "dm_products",
    (
        *_build_fields(product_id=_TEXT, product_name=_TEXT),
        *_build_zero_default_fields(product_price=MONEY),
        *_build_fields(restaurant_id=_ID, active_from=_TIME, active_to=_TIME),
    ),
    key=("product_id", "active_from"),
    rules={"product_price": "product_price >= 0"},
    parents={"restaurant_id": RESTAURANTS},
)
ORDERS = TableSpec(
    DETAIL,
    "dm_orders",
    _build_fields(
        user_id=_ID,
        restaurant_id=_ID,
        timestamp_id=_ID,
        order_key=_TEXT,
        order_status=_TEXT,
    ),
    key=("order_key",),
    parents={
        "user_id": USERS,
        "restaurant_id": RESTAURANTS,
        "timestamp_id": TIMESTAMPS,
    },
)
DELIVERIES = TableSpec(
    DETAIL,
    "dm_deliveries",
    (
        *_build_fields(origin_id=_TEXT, timestamp_id=_ID, order_id=_ID, courier_id=_ID),
        *_build_zero_default_fields(tip_sum=MONEY),
        *_build_fields(rate="smallint"),
    ),
    key=("origin_id",),
    rules={"delivery_rate": "rate BETWEEN 0 AND 5", "delivery_tip": "tip_sum >= 0"},
    parents={"timestamp_id": TIMESTAMPS, "order_id": ORDERS, "courier_id": COURIERS},
)
SALES = TableSpec(
    DETAIL,
    "fct_product_sales",
    (
        *_build_fields(product_id=_ID, order_id=_ID),
        *_build_zero_default_fields(
            count="int",
            price=MONEY,
            total_sum=MONEY,
            bonus_payment=MONEY,
            bonus_grant=MONEY,
        ),
        *_build_fields(_event_id=_ID, _item_pos="int"),
    ),
    key=("_event_id", "_item_pos"),
    rules={
        "sale_count": "count >= 0",
        "sale_price": "price >= 0",
        "sale_total": "total_sum >= 0",
        "sale_bonus_payment": "bonus_payment >= 0",
        "sale_bonus_grant": "bonus_grant >= 0",
    },
    parents={"product_id": PRODUCTS, "order_id": ORDERS},
    append_only=True,
)

SETTLEMENT_REPORT = TableSpec(
    REPORTS,
    "dm_settlement_report",
    (
        *_build_fields(
            restaurant_id=_TEXT, restaurant_name=_TEXT, settlement_date="date"
        ),
        *_build_zero_default_fields(
            orders_count="int",
            orders_total_sum=MONEY,
            orders_bonus_payment_sum=MONEY,
            orders_bonus_granted_sum=MONEY,
            order_processing_fee=MONEY,
            restaurant_reward_sum=MONEY,
        ),
    ),
    key=("settlement_date", "restaurant_id"),
    rules={
        "settlement_date": "settlement_date BETWEEN DATE '2022-01-01' AND DATE '2049-12-31'",
        **_build_non_negative_checks(
            "orders_count",
            "orders_total_sum",
            "orders_bonus_payment_sum",
            "orders_bonus_granted_sum",
            "order_processing_fee",
            "restaurant_reward_sum",
        ),
    },
)
COURIER_REPORT = TableSpec(
    REPORTS,
    "dm_courier_payments_report",
    _build_fields(
        courier_id=_ID,
        courier_name=_TEXT,
        settlement_year="smallint",
        settlement_month="smallint",
        orders_count="int",
        orders_total_sum=MONEY,
        rate_avg="decimal(3,2)",
        order_processing_fee=MONEY,
        courier_order_sum=MONEY,
        courier_tips_sum=MONEY,
        courier_reward_sum=MONEY,
    ),
    key=("settlement_year", "settlement_month", "courier_id"),
    rules={
        "settlement_year": "settlement_year BETWEEN 2022 AND 2050",
        "settlement_month": "settlement_month BETWEEN 1 AND 12",
        **_build_non_negative_checks(
            "orders_count",
            "orders_total_sum",
            "order_processing_fee",
            "courier_order_sum",
            "courier_tips_sum",
            "courier_reward_sum",
        ),
    },
)

CURSORS = {STAGING: _build_cursor_spec(STAGING), DETAIL: _build_cursor_spec(DETAIL)}

STAGING_TABLES = (
    STG_RANKS,
    STG_ACCOUNTS,
    STG_EVENTS,
    STG_USERS,
    STG_RESTAURANTS,
    STG_ORDERS,
    STG_COURIERS,
    STG_DELIVERIES,
)
DETAIL_TABLES = (
    USERS,
    RESTAURANTS,
    TIMESTAMPS,
    COURIERS,
    PRODUCTS,
    ORDERS,
    DELIVERIES,
    SALES,
)
REPORT_TABLES = (SETTLEMENT_REPORT, COURIER_REPORT)
ALL_TABLES = (*STAGING_TABLES, *DETAIL_TABLES, *REPORT_TABLES, *CURSORS.values())

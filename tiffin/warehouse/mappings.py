"""Staging-to-detail table mappings and the foreign keys between detail tables.

This module only declares the loads; `detail` runs them.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_values import Repairs
from tiffin.functions.times import calendar_parts
from tiffin.operators import history
from tiffin.operators.joins import lookup
from tiffin.operators.payloads import compute_once
from tiffin.operators.quality import Field
from tiffin.sources import feeds
from tiffin.sources.feeds import Feed
from tiffin.warehouse import layout, records, staging
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.store import Cursor, Warehouse


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key resolved by joining the record's `key` to `parent_key`. The parent id is stored as `<name>_id`."""

    name: str
    key: str
    parent: TableSpec
    parent_key: str

    @property
    def surrogate(self) -> str:
        return f"{self.name}_id"

    def ids(self, parent_df: DataFrame) -> DataFrame:
        """Map business keys to surrogate keys for the given parent rows, using only current rows if versioned."""
        if "active_to" in parent_df.columns:
            parent_df = parent_df.filter(history.is_open())
        return parent_df.select(self.parent_key, "id").toDF(self.key, self.surrogate)


USER_FK = ForeignKey("user", "user_key", layout.USERS, "user_id")
RESTAURANT_FK = ForeignKey(
    "restaurant", "restaurant_key", layout.RESTAURANTS, "restaurant_id"
)
TIMESTAMP_FK = ForeignKey("timestamp", "order_ts", layout.TIMESTAMPS, "ts")
COURIER_FK = ForeignKey("courier", "courier_key", layout.COURIERS, "origin_id")
PRODUCT_FK = ForeignKey("product", "product_key", layout.PRODUCTS, "product_id")
ORDER = ForeignKey("order", "order_key", layout.ORDERS, "order_key")


def with_business_keys(
    warehouse: Warehouse, df: DataFrame, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Add business keys to stored rows by joining to the parent tables on the surrogate keys.

    Each key is carried through all subsequent joins, so timestamps, which are no wider than ids, are joined first.
    """
    for fk in sorted(foreign_keys, key=lambda fk: fk != TIMESTAMP_FK):
        keys_df = warehouse.read(fk.parent).select("id", fk.parent_key)
        df = lookup(df, keys_df.toDF(fk.surrogate, fk.key), [fk.surrogate])
    return df


@dataclass(frozen=True)
class DetailLoad:
    """The load configuration for one detail table.

    `extract` transforms staged rows into validated records with the `record` schema. `identity` uniquely
    identifies a record; its first column holds the staged row's key. `stored_as` maps record columns to table
    columns. Versioned (SCD Type 2) dimensions use `match_versions` to convert records into table rows.
    """

    spec: TableSpec
    feed: Feed
    extract: Callable[..., DataFrame]
    record: tuple[Field, ...]
    identity: tuple[str, ...]
    references: tuple[ForeignKey, ...] = ()
    stored_as: Mapping[str, str] = field(default_factory=dict)
    match_versions: Callable[[Warehouse, DataFrame], DataFrame] | None = None

    @property
    def staged(self) -> TableSpec:
        """The staging table that this load reads."""
        return staging.LOADS[self.feed].spec

    @property
    def start(self) -> Cursor:
        """The initial cursor. Payloads are tracked by load time and events by id, so late arrivals are not missed."""
        if self.feed in feeds.DELIVERY_SYSTEM:
            return Cursor("updated_at", feeds.START_OF_HISTORY)
        return Cursor(self.feed.cursor, self.feed.start)


def parse_staged_documents(staged: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    """Parse only the given fields from staged JSON, using the source document schema."""
    parsed_df = compute_once(
        staged, {"document": F.from_json("object_value", feed.schema(*fields))}
    )
    return parsed_df.select(F.col("object_id").alias("_id"), "update_ts", "document.*")


def _extract_users(staged: DataFrame) -> DataFrame:
    return records.build_user_records(
        parse_staged_documents(staged, feeds.USER_DOCS, "name", "login")
    )


def _extract_restaurants(staged: DataFrame) -> DataFrame:
    return records.build_restaurant_records(
        parse_staged_documents(staged, feeds.RESTAURANT_DOCS, "name")
    )


def _extract_timestamps(staged: DataFrame) -> DataFrame:
    timestamps_df = records.build_timestamp_records(
        parse_staged_documents(staged, feeds.ORDER_DOCS, "statuses")
    )
    return timestamps_df.withColumns(calendar_parts("ts"))


def _extract_couriers(staged: DataFrame) -> DataFrame:
    return records.build_courier_records(
        records.parse_courier_items(staged.selectExpr("object_value AS payload"))
    )


def _products(staged: DataFrame) -> DataFrame:
    return records.build_product_records(
        parse_staged_documents(staged, feeds.RESTAURANT_DOCS, "menu")
    )


def _orders(staged: DataFrame) -> DataFrame:
    fields = ("final_status", "date", "user", "restaurant")
    return records.build_order_records(
        parse_staged_documents(staged, feeds.ORDER_DOCS, *fields)
    )


def _deliveries(staged: DataFrame, repairs: Repairs | None = None) -> DataFrame:
    items_df = staged.selectExpr(
        "object_id AS delivery_id", "object_ts AS order_ts", "object_value AS payload"
    )
    return records.build_delivery_records(
        records.parse_delivery_fields(
            items_df, *records.DELIVERY_DETAIL_FIELDS, repairs=repairs
        )
    )


def _match_restaurants(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    table = warehouse.table(layout.RESTAURANTS)
    return history.match_changed_versions(
        table, versions, ["restaurant_id"], tracked=["restaurant_name"]
    )


def _match_products(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    table = warehouse.table(layout.PRODUCTS)
    stored_df = with_business_keys(
        warehouse, table.find(versions, ["product_id"]), [RESTAURANT_FK]
    )
    return history.match_every_version(
        table, versions, ["product_id"], records.PRODUCT_PRECEDENCE, stored_df
    )


LOADS = {
    load.spec: load
    for load in (
        DetailLoad(
            layout.USERS,
            feeds.USER_DOCS,
            _extract_users,
            records.USER_SCHEMA,
            identity=("user_key",),
            stored_as={"user_key": "user_id"},
        ),
        DetailLoad(
            layout.RESTAURANTS,
            feeds.RESTAURANT_DOCS,
            _extract_restaurants,
            records.RESTAURANT_SCHEMA,
            identity=("restaurant_key", "active_from"),
            stored_as={"restaurant_key": "restaurant_id"},
            match_versions=_match_restaurants,
        ),
        DetailLoad(
            layout.TIMESTAMPS,
            feeds.ORDER_DOCS,
            _extract_timestamps,
            records.TIMESTAMP_SCHEMA,
            identity=("order_key", "ts"),
        ),
        DetailLoad(
            layout.COURIERS,
            feeds.COURIER_FEED,
            _extract_couriers,
            records.COURIER_SCHEMA,
            identity=("courier_key",),
            stored_as={"courier_key": "origin_id", "courier_name": "name"},
        ),
        DetailLoad(
            layout.PRODUCTS,
            feeds.RESTAURANT_DOCS,
            _products,
            records.PRODUCT_SCHEMA,
            identity=("restaurant_key", "active_from", "menu_pos"),
            references=(RESTAURANT_FK,),
            stored_as={"product_key": "product_id"},
            match_versions=_match_products,
        ),
        DetailLoad(
            layout.ORDERS,
            feeds.ORDER_DOCS,
            _orders,
            records.ORDER,
            identity=("order_key",),
            references=(USER_FK, RESTAURANT_FK, TIMESTAMP_FK),
        ),
        DetailLoad(
            layout.DELIVERIES,
            feeds.DELIVERY_FEED,
            _deliveries,
            records.DELIVERY_SCHEMA,
            identity=("delivery_key",),
            references=(COURIER_FK, ORDER, TIMESTAMP_FK),
            stored_as={"delivery_key": "origin_id"},
        ),
        DetailLoad(
            layout.SALES,
            feeds.BONUS_OUTBOX,
            records.sale_records,
            records.SALE_SCHEMA,
            identity=("event_id", "item_pos"),
            references=(ORDER, PRODUCT_FK),
            stored_as={"event_id": "_event_id", "item_pos": "_item_pos"},
        ),
    )
}


def read_sale_records(warehouse: Warehouse) -> DataFrame:
    """Read the sales fact table, returning `id` and the columns of the sale record schema."""
    load = LOADS[layout.SALES]
    sales_df = with_business_keys(warehouse, warehouse.read(load.spec), load.references)
    renamed_df = sales_df.withColumnsRenamed(
        {column: name for name, column in load.stored_as.items()}
    )
    return renamed_df.select("id", *(column.name for column in load.record))

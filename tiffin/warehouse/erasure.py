"""Erase the personal data of dormant users without changing any key, id, cursor or payout.

Table folders retain every historical value, so an update cannot erase data. Instead, the warehouse is migrated:
its current rows are copied to a new location with personal data redacted, and loads resume there. The storage
owner then expires the entire old location.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_edits import replace_field_values
from tiffin.functions.json_values import TEXT
from tiffin.functions.times import literal
from tiffin.operators.joins import lookup
from tiffin.operators.payloads import PROBLEM, parse_payloads, read_fields
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.warehouse import jobs, layout
from tiffin.warehouse.mappings import parse_staged_documents
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import Scratch, list_dir

ERASED = "erased"

# Fields containing personal data. User fields are replaced with the `ERASED` placeholder; the rest are set to null.
USER_FIELDS = ("name", "login", "device_id")
USER_COLUMNS = ("user_name", "user_login")
ORDER_FIELDS = ("remark",)
DELIVERY_FIELDS = ("address", "review")


def erase_dormant(
    warehouse: Warehouse, cutoff: datetime, location: str | None = None
) -> Warehouse:
    """Copy the warehouse to an unused `location`, redacting the personal data of users dormant since `cutoff`.

    Redaction covers their user documents, orders and deliveries in the staging, detail and quarantine tables.
    Pending records contain only keys and amounts. Loads must not run concurrently. Streams restart from the
    beginning at the new location, so expire their landed files along with the old location.
    """
    target = Warehouse(warehouse.spark, location)
    if list_dir(target.spark, target.location):
        raise FileExistsError(
            f"{target.location} is in use, and may hold the very values that are to be erased."
        )
    with Scratch(warehouse.spark) as scratch:
        transforms = _Subjects.of(warehouse, cutoff, scratch).changes(warehouse)
        table_pairs = zip(
            *(
                jobs.iter_tables_with_auxiliaries(wh, layout.ALL_TABLES)
                for wh in (warehouse, target)
            )
        )
        run_concurrently(
            warehouse.spark,
            *(
                partial(src.copy_to, dst, transforms.get(src.path))
                for src, dst in table_pairs
            ),
        )
    return target


def audit_personal_data(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Report whether each staged user is `dormant` and what personal data the warehouse still stores for them."""
    deliveries_by_order = _deliveries(warehouse, *DELIVERY_FIELDS).groupBy("order_key")
    delivery_counts_df = deliveries_by_order.agg(
        F.count("*").alias("deliveries"),
        F.count("address").alias("addresses"),
        F.count("review").alias("reviews"),
    )
    orders_df = _orders(warehouse, *ORDER_FIELDS).withColumn(
        "remark", F.isnotnull("remark")
    )
    counts = {
        "orders_count": F.count("*"),
        "deliveries": F.sum("deliveries"),
        "remarks": F.count_if("remark"),
        "addresses": F.sum("addresses"),
        "reviews": F.sum("reviews"),
    }
    users_df = _summarise_user_activity(
        warehouse,
        orders_df.join(delivery_counts_df, "order_key", "left"),
        cutoff,
        **counts,
    )
    names_df = warehouse.read(layout.USERS).selectExpr(
        "user_id AS user_key", "user_name"
    )
    return users_df.join(names_df, "user_key", "left").select(
        "user_key",
        "dormant",
        "login",
        "device_id",
        "user_name",
        *(F.zeroifnull(name).alias(name) for name in counts),
    )


@dataclass(frozen=True)
class _Subjects:
    """Business keys of the dormant users and of their orders and deliveries."""

    users: DataFrame
    orders: DataFrame
    deliveries: DataFrame

    @classmethod
    def of(
        cls, warehouse: Warehouse, cutoff: datetime, scratch: Scratch
    ) -> "_Subjects":
        all_orders_df = scratch.keep(_orders(warehouse))
        users_df = scratch.keep(
            _summarise_user_activity(warehouse, all_orders_df, cutoff)
            .filter("dormant")
            .select("user_key")
        )
        orders_df = scratch.keep(
            lookup(all_orders_df, users_df, ["user_key"]).select("order_key")
        )
        deliveries_df = scratch.keep(
            lookup(_deliveries(warehouse), orders_df, ["order_key"]).select(
                "delivery_key"
            )
        )
        return cls(users_df, orders_df, deliveries_df)

    def changes(
        self, warehouse: Warehouse
    ) -> dict[str, Callable[[DataFrame], DataFrame]]:
        """Return the redaction transform for each table containing personal data, keyed by table path."""
        placeholder = F.lit(f'"{ERASED}"')
        json_null = F.lit("null")

        def build_redactor(
            keys: DataFrame, fields: tuple[str, ...], value: Column
        ) -> Callable[[DataFrame], DataFrame]:
            redacted_json = replace_field_values(F.col("object_value"), fields, value)
            return partial(
                _update_matching_rows,
                keys,
                F.col("object_id"),
                {"object_value": redacted_json},
            )

        user_updates = {
            name: F.when(F.isnotnull(name), ERASED) for name in USER_COLUMNS
        }
        record_updates = {
            "record": replace_field_values(F.col("record"), USER_COLUMNS, placeholder)
        }
        rejected_user_key = F.from_json("record_key", "user_key string")["user_key"]
        return {
            warehouse.path(layout.STG_USERS): build_redactor(
                self.users, USER_FIELDS, placeholder
            ),
            warehouse.path(layout.STG_ORDERS): build_redactor(
                self.orders, ORDER_FIELDS, json_null
            ),
            warehouse.path(layout.STG_DELIVERIES): build_redactor(
                self.deliveries, DELIVERY_FIELDS, json_null
            ),
            warehouse.path(layout.USERS): partial(
                _update_matching_rows, self.users, F.col("user_id"), user_updates
            ),
            warehouse.quarantine(layout.USERS).table.path: partial(
                _update_matching_rows, self.users, rejected_user_key, record_updates
            ),
            warehouse.quarantine(
                layout.STG_DELIVERIES
            ).table.path: self._rejected_items,
        }

    def _rejected_items(self, quarantine_df: DataFrame) -> DataFrame:
        """Redact delivery items rejected at staging that match a dormant user's order or delivery, even if malformed."""

        def extract_key(field: str) -> Column:
            raw_matches = F.regexp_extract_all(
                "payload", F.lit(rf'"{field}"\s*+:\s*+"([^"]*+)"')
            )
            return F.when(F.isnull(PROBLEM), F.col(field)).otherwise(
                F.try_element_at(raw_matches, F.lit(-1))
            )

        items_df = quarantine_df.withColumn(
            "payload", F.from_json("record", "payload string")["payload"]
        )
        key_fields = {"order_id": TEXT, "delivery_id": TEXT}
        items_df = read_fields(parse_payloads(items_df, "payload"), key_fields)
        items_df = items_df.select(
            *quarantine_df.columns,
            "payload",
            *(extract_key(key).alias(key) for key in key_fields),
        )
        redacted_json = replace_field_values(
            F.col("payload"), DELIVERY_FIELDS, F.lit("null")
        )
        updates = {
            "record": replace_field_values(
                F.col("record"), ["payload"], F.to_json(redacted_json.cast("variant"))
            )
        }
        redacted_df = _update_matching_rows(
            self.orders, F.col("order_id"), updates, items_df
        )
        return _update_matching_rows(
            self.deliveries, F.col("delivery_id"), updates, redacted_df
        ).select(quarantine_df.columns)


def _update_matching_rows(
    keys: DataFrame, key: Column, values: dict[str, Column], rows: DataFrame
) -> DataFrame:
    """Apply the column updates in `values` to rows whose `key` is in `keys`."""
    lookup_df = keys.toDF("_key").withColumn("_chosen", F.lit(True))
    flagged_df = lookup(rows.withColumn("_key", key), lookup_df, ["_key"], "left")
    updates = {
        name: F.when(F.col("_chosen"), value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return flagged_df.withColumns(updates).select(rows.columns)


def _summarise_user_activity(
    warehouse: Warehouse, orders_df: DataFrame, cutoff: datetime, **aggs: Column
) -> DataFrame:
    """Return the staged users with the order aggregates in `aggs`.

    A user is `dormant` if neither their document nor any of their orders has been updated since `cutoff`.
    """
    users_df = parse_staged_documents(
        warehouse.read(layout.STG_USERS), feeds.USER_DOCS, "login", "device_id"
    )
    aggs = {"last_order": F.max("update_ts"), **aggs}
    order_stats_df = orders_df.groupBy("user_key").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    joined_df = users_df.withColumnRenamed("_id", "user_key").join(
        order_stats_df, "user_key", "left"
    )
    return joined_df.withColumn(
        "dormant", F.greatest("update_ts", "last_order") < literal(cutoff)
    )


def _orders(warehouse: Warehouse, *fields: str) -> DataFrame:
    orders_df = parse_staged_documents(
        warehouse.read(layout.STG_ORDERS), feeds.ORDER_DOCS, "user", *fields
    )
    return orders_df.selectExpr(
        "_id AS order_key", "user.id AS user_key", "update_ts", *fields
    )


def _deliveries(warehouse: Warehouse, *fields: str) -> DataFrame:
    parsed_df = parse_payloads(warehouse.read(layout.STG_DELIVERIES), "object_value")
    items_df = read_fields(parsed_df, dict.fromkeys(("order_id", *fields), TEXT))
    return items_df.selectExpr(
        "object_id AS delivery_key", "order_id AS order_key", *fields
    )

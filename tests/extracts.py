"""Small hand-written source extracts. All people, businesses and corrupted payloads are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.sources import feeds
from tiffin.sources.feeds import Feed, Sources


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def write_rows(feed: Feed, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(feed.schema()))),
        path,
    )


class Extract:
    """Test data builder for all eight feeds. Each new row is assigned its feed's next id, read number or offset."""

    def __init__(self, source_dir: str | None = None):
        self.rows = {
            feed: (
                pq.read_table(f"{source_dir}/{feed.name}.parquet").to_pylist()
                if source_dir
                else []
            )
            for feed in feeds.ALL_FEEDS
        }

    def add(self, feed: Feed, /, **values) -> None:
        position = max((row[feed.position] for row in self.rows[feed]), default=0) + 1
        self.rows[feed].append({feed.position: position, **values})

    def user(self, key, name, login, time="2024-01-01", device=None) -> None:
        self.add(
            feeds.USER_DOCS,
            _id=key,
            name=name,
            login=login,
            device_id=device,
            update_ts=at(time),
        )

    def restaurant(self, key, name, menu, time="2024-01-01") -> None:
        menu_items = menu and [
            item
            and {"_id": item[0], "name": item[1], "price": item[2] and Decimal(item[2])}
            for item in menu
        ]
        self.add(
            feeds.RESTAURANT_DOCS,
            _id=key,
            name=name,
            menu=menu_items,
            update_ts=at(time),
        )

    def order(
        self, key, user, restaurant, status, time, edited=None, earlier=(), cost="100"
    ) -> None:
        self.add(
            feeds.ORDER_DOCS,
            _id=key,
            user={"id": user},
            restaurant={"id": restaurant},
            final_status=status,
            date=at(time),
            statuses=[
                entry and {"status": entry[0], "dttm": at(entry[1])}
                for entry in (*earlier, (status, time))
            ],
            cost=cost and Decimal(cost),
            update_ts=at(edited or time),
        )

    def event(self, text, time, kind="bonus_transaction") -> None:
        self.add(
            feeds.BONUS_OUTBOX, event_ts=at(time), event_type=kind, event_value=text
        )

    def payment(self, order, time, *items, account=1) -> None:
        field_names = (
            "product_id",
            "quantity",
            "price",
            "bonus_payment",
            "bonus_grant",
        )
        product_payments = [
            dict(zip(field_names, item)) if isinstance(item, tuple) else item
            for item in items
        ]
        self.event(
            json.dumps(
                {
                    "user_id": account,
                    "order_id": order,
                    "product_payments": product_payments,
                }
            ),
            time,
        )

    def courier(self, key, name, time="2024-01-01") -> None:
        self.add(
            feeds.COURIER_FEED,
            fetched_at=at(time),
            payload=json.dumps({"_id": key, "name": name}),
        )

    def delivery(
        self, key, order, courier, time, rate=5, tip=0, **extra_fields
    ) -> None:
        payload = dict(
            delivery_id=key,
            order_id=order,
            courier_id=courier,
            order_ts=time,
            rate=rate,
            tip_sum=tip,
        )
        self.add(
            feeds.DELIVERY_FEED,
            fetched_at=at("2024-05-02"),
            payload=json.dumps({**payload, **extra_fields}),
        )

    def write(self, output_dir: Path) -> str:
        for feed, rows in self.rows.items():
            write_rows(feed, rows, output_dir / f"{feed.name}.parquet")
        return str(output_dir)

    def sources(self, spark: SparkSession, output_dir: Path) -> Sources:
        return Sources.parquet(spark, self.write(output_dir))


def add_six_orders(extract: Extract | None = None) -> Extract:
    """Add six orders across two users, two restaurants and two couriers, with payouts that can be verified by hand."""
    extract = extract or Extract()
    extract.user("u1", "Анна", "anna")
    extract.user("u2", "Boris", "boris")
    extract.restaurant(
        "r1", "Пицца", [("p1", "Small", "100"), ("p2", "Large", "250.50")]
    )
    extract.restaurant("r2", "Sushi", [("p3", "Set", "1000")])
    extract.courier("c1", "Kim")
    extract.courier("c2", "Lee")
    paid_orders = [
        (
            "u1",
            "r1",
            "CLOSED",
            "2024-01-10 12:00:00",
            [("p1", 2, 100, 10, 5), ("p2", 1, 250.5, 0, 12.5)],
            "c1",
            4,
            10,
        ),
        (
            "u2",
            "r1",
            "CLOSED",
            "2024-01-10 18:30:00",
            [("p2", 2, 250.5, 50, 25)],
            "c1",
            5,
            20.1,
        ),
        (
            "u1",
            "r2",
            "CLOSED",
            "2024-01-31 23:59:59",
            [("p3", 3, 1000, 100, 150)],
            "c2",
            5,
            0,
        ),
        (
            "u2",
            "r2",
            "CANCELLED",
            "2024-02-01 09:00:00",
            [("p3", 1, 1000, 0, 0)],
            "c2",
            0,
            0,
        ),
        (
            "u1",
            "r2",
            "CLOSED",
            "2024-02-02 10:00:00",
            [("p3", 2, 1000, 0, 100)],
            "c1",
            4,
            50,
        ),
    ]
    for i, (user, restaurant, status, time, items, courier, rate, tip) in enumerate(
        paid_orders, start=1
    ):
        extract.order(f"o{i}", user, restaurant, status, time)
        extract.payment(f"o{i}", time, *items)
        extract.delivery(f"d{i}", f"o{i}", courier, f"{time}.900", rate, tip)
    extract.order("o6", "u2", "r1", "OPEN", "2024-02-03 11:00:00")
    extract.event("not JSON at all", "2024-02-03 11:00:00.5", kind="other")
    return extract


def with_edge_case_rows(extract: Extract) -> Extract:
    """Add rows that cover edge cases in the warehouse rules."""
    add_six_orders(extract)
    extract.add(
        feeds.BONUS_RANKS,
        name="x" * 2049,
        bonus_percent=Decimal(1),
        min_payment_threshold=Decimal(1),
    )
    extract.add(
        feeds.BONUS_RANKS,
        id=-4,
        name="Ignored",
        bonus_percent=Decimal(1),
        min_payment_threshold=Decimal(2),
    )
    for user in ("u1", "u1", ""):
        extract.add(feeds.BONUS_USERS, order_user_id=user)
    extract.add(feeds.BONUS_USERS, id=-1, order_user_id="u2")
    extract.add(
        feeds.BONUS_OUTBOX,
        id=-7,
        event_ts=at("2030-01-01"),
        event_type="bonus_transaction",
        event_value="{",
    )
    extract.add(
        feeds.COURIER_FEED,
        feed_offset=-1,
        fetched_at=at("2030-01-01"),
        payload='{"_id": "c9", "name": "No"}',
    )

    extract.user("", "", "", device="anna")
    extract.user("u3", "Cleo", "cleo", device="tablet")
    extract.user("u3", None, "anna", "2024-03-05")
    extract.user("u4", "Too early", "early", "2022-01-01")

    edge_case_prices = [("p4", "Free", "-0.004"), ("p5", "Huge", "999999999999.995")]
    edge_case_menu = [None, (None, "No key", "1"), *edge_case_prices, ("p6", "A", "1")]
    extract.restaurant(
        "r3", "Deli", [*edge_case_menu, ("p6", "B", "2.005"), ("p1", "Shared", "7")]
    )
    extract.restaurant("r3", "deli", None, "2024-02-01")
    extract.restaurant("r3", "Overtaken", [("p7", "Gone", "3")], "2024-03-10 02:30:00")
    extract.restaurant(
        "r3", "Deli", [*edge_case_menu, ("p8", "Unpriced", None)], "2024-03-10 02:30:00"
    )
    extract.restaurant("r4", None, [("p9", "Waits", "9")])
    extract.restaurant("r4", "Named late", [], "2024-03-01")
    extract.restaurant("r5", "Named early", [("p10", "Soup", "4")])
    extract.restaurant("r5", None, [("p10", "Soup", "5")], "2024-04-01")

    # This local time does not exist in America/New_York because of the daylight saving transition.
    dst_gap_time = "2024-03-10 02:45:00"
    status_history = [
        None,
        ("OPEN", None),
        ("OPEN", "2024-03-10 01:50:00"),
        ("OPEN", "2024-03-10 01:50:00"),
    ]
    extract.order(
        "o7",
        "",
        "r3",
        "CLOSED",
        f"{dst_gap_time}.999999",
        earlier=status_history,
        cost=None,
    )
    extract.order("o8", "u1", "r3", "OPEN", dst_gap_time)
    extract.order("o9", "u3", "r5", "CLOSED", "2024-02-05 08:00:00")
    extract.order("o10", "u1", "r4", "CLOSED", "2023-06-01 08:00:00")
    extract.order(
        "o11", "u1", "r3", "CLOSED", "2050-12-31 23:59:59", edited="2024-02-06"
    )
    extract.order(
        "o12", "u1", "r3", "CANCELLED", "2500-01-01 00:00:00", edited="2024-02-06"
    )
    extract.order(
        "o2", None, "r1", "CANCELLED", "2024-01-10 18:30:00", edited="2024-03-02"
    )
    extract.rows[feeds.ORDER_DOCS].append(extract.rows[feeds.ORDER_DOCS][-1])

    edge_case_items = [
        None,
        7,
        ("p6", 3.0, 1, 0, 0),
        ("p6", 1, "1,5", 0, 0),
        ("p6", 2_000_000_000, 999, 0, 0),
        ("p6", 1, 1),
    ]
    for _ in range(3):
        extract.payment(
            "o7",
            dst_gap_time,
            ("p6", "3", 0.145, "-0.004", "1e1"),
            *edge_case_items,
            ("p4", 1, 0, 0, 0),
            account="2",
        )
    for order in ("o8", "o9", "o10", "o11", "o12", None):
        extract.payment(
            order,
            "2024-02-07 10:15:00",
            ("p1", 1, 10, 7.5, 0),
            ("p10", 1, 4, 0, 0),
            account=2.5,
        )
    extract.payment("o5", "2024-02-02 10:00:00", ("p3", 2, 1000, 0, 100))
    for payload in (
        '{"order_id": "o13", "product_payments": {}}',
        '{"order_id": "o1"} x',
        "[]",
        " null ",
        "{'a': 1}",
        "",
    ):
        extract.event(payload, "2024-04-30 23:59:59")
    extract.payment("o5", "2099-12-31", ("p3", 1, 1, 0, 0))

    extract.courier(17, 4.5, "2024-05-01")
    extract.delivery(
        "d7",
        "o7",
        "17",
        "2024-03-10T02:45:00.5",
        "5",
        "0.005",
        delivery_ts="2024-03-10 03:10:00",
    )
    extract.delivery(
        "d8",
        "o7",
        "17",
        "2024-03-10 05:10:00",
        40_000,
        delivery_ts="2024-03-10 05:10:00",
    )
    extract.delivery(
        "d9",
        "o7",
        "17",
        "2024-03-10 07:10:00.000001",
        tip=-1,
        delivery_ts="2024-03-10 08:00:00",
    )
    extract.delivery("d10", "o7", "c1", "2024-03-10 03:45:00", express=True)
    extract.delivery("d11", "o5", "c1", "2024-02-02 10:00:00", rate=4.0, tip=5.0)
    extract.delivery("d12", "o5", "c1", "2024-02-02 10:00:00", rate=4, tip=5.0)
    extract.delivery("d1", "o1", "c1", "2050-01-01 00:00:00")
    extract.delivery("d2", "o2", "c1", "2024-02-30 18:30:00")
    extract.delivery("d3", "o3", "c2", "2024-01-31 23:59:59", rate=6)
    return extract

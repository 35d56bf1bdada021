"""Random rows with low-cardinality keys and timestamps, to cover combinations of ties, renames, corrections and gaps.

All rows, including the corrupted payloads, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.extracts import Extract, at
from tiffin.plans import DEFAULT_CUTOVER
from tiffin.sources import feeds

_DAYS = [
    "2023-12-31 23:30",
    "2024-01-07 12:00",
    "2024-02-29 23:00",
    "2024-03-01 00:00",
    "2024-04-02 09:00",
]
_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=400),
    timedelta(minutes=15),
    timedelta(minutes=59, seconds=59.5),
]
_TIMES = [at(day) + offset for day in _DAYS for offset in _OFFSETS]
_STATUSES = ["CLOSED"] * 6 + ["CANCELLED", "OPEN", "OPEN", "COOKING", "closed"]
_KEY_COUNTS = {
    "user": 12,
    "place": 8,
    "dish": 12,
    "order": 90,
    "courier": 6,
    "trip": 120,
}

# Number of positions reserved at the start of each feed for pre-cutover rows.
_ID_HEADROOM = 1_000


def with_colliding_rows(extract: Extract, seed: int = 0) -> Extract:
    """Add random rows before and after the existing rows in the extract."""
    generator = _RandomRowGenerator(seed)
    pre_cutover_times = [time for time in _TIMES if time < DEFAULT_CUTOVER]
    for feed, make_row, count in generator.plan():
        for row in extract.rows[feed]:
            row[feed.position] += _ID_HEADROOM if row[feed.position] >= 0 else 0
        next_position = (
            max([_ID_HEADROOM, *(row[feed.position] for row in extract.rows[feed])]) + 1
        )
        for i in range(count):
            extract.add(
                feed,
                **{feed.position: i},
                **make_row(generator.choice(pre_cutover_times)),
            )
            extract.add(
                feed,
                **{feed.position: next_position + i},
                **make_row(generator.choice(_TIMES)),
            )
    return extract


class _RandomRowGenerator(random.Random):
    def plan(self) -> list[tuple]:
        return [
            (feeds.BONUS_USERS, self.account, 8),
            (feeds.BONUS_OUTBOX, self.event, 120),
            (feeds.USER_DOCS, self.user, 15),
            (feeds.RESTAURANT_DOCS, self.restaurant, 25),
            (feeds.ORDER_DOCS, self.order, 120),
            (feeds.COURIER_FEED, self.courier, 7),
            (feeds.DELIVERY_FEED, self.delivery, 120),
        ]

    def maybe(self, value, null_probability: float = 0.05):
        return None if self.random() < null_probability else value

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def key(self, entity_type: str) -> str:
        return f"{entity_type}-{self.randrange(_KEY_COUNTS[entity_type])}"

    def several(self, make_item) -> list | None:
        return self.maybe([self.maybe(make_item()) for _ in range(self.randrange(5))])

    def amount(self):
        return self.one_of(
            0,
            0,
            0,
            1,
            2.5,
            19.99,
            700,
            0.005,
            "3.125",
            "-0.004",
            self.choice([-1, "1,5", True]),
        )

    def text(self, **fields) -> str | None:
        payload = json.dumps(
            {name: value for name, value in fields.items() if self.random() > 0.02}
        )
        return self.maybe(payload if self.random() > 0.03 else payload[:-1], 0.02)

    def account(self, _: datetime) -> dict:
        return {"order_user_id": self.maybe(self.key("user"))}

    def user(self, time: datetime) -> dict:
        login, device = (
            self.one_of("", f"mark-{self.randrange(30)}") for _ in range(2)
        )
        return dict(
            _id=self.key("user"),
            name=self.maybe("Name", 0.15),
            login=login,
            device_id=device,
            update_ts=time,
        )

    def restaurant(self, time: datetime) -> dict:
        def make_menu_item() -> dict:
            price = self.one_of(*map(Decimal, ("5", "5.004", "5.005", "0", "12", "-1")))
            return {
                "_id": self.maybe(self.key("dish")),
                "name": self.one_of("Dish", "dish"),
                "price": price,
            }

        name = self.maybe(self.choice(["Inn", "inn", "Bar"]), 0.2)
        return dict(
            _id=self.key("place"),
            name=name,
            menu=self.several(make_menu_item),
            update_ts=self.maybe(time),
        )

    def order(self, time: datetime) -> dict:
        def make_order_item() -> dict:
            return {
                "id": self.maybe(self.key("dish")),
                "price": self.maybe(Decimal(1)),
                "quantity": self.one_of(1, 2),
            }

        return dict(
            _id=self.key("order"),
            date=self.maybe(
                self.choice(_TIMES) + timedelta(seconds=3 * (self.random() < 0.1))
            ),
            final_status=self.one_of(*_STATUSES),
            restaurant=self.maybe({"id": self.maybe(self.key("place"))}),
            user=self.maybe({"id": self.maybe(self.key("user"))}),
            statuses=self.several(
                lambda: {
                    "status": self.one_of(*_STATUSES),
                    "dttm": self.one_of(*_TIMES),
                }
            ),
            order_items=self.several(make_order_item),
            cost=self.one_of(Decimal(0), Decimal("19.99"), Decimal(-1)),
            update_ts=self.maybe(time),
        )

    def event(self, time: datetime) -> dict:
        def make_product_payment() -> dict:
            amounts = {
                name: self.amount()
                for name in ("price", "bonus_payment", "bonus_grant")
            }
            return {
                "product_id": self.maybe(self.key("dish")),
                "quantity": self.one_of(1, 1, 3, "2", 0, -1),
                **amounts,
            }

        account = self.one_of(1, 2, "3")
        items = self.several(make_product_payment)
        payload = self.text(
            user_id=account, order_id=self.key("order"), product_payments=items
        )
        return dict(
            event_ts=self.maybe(time),
            event_type=self.maybe("bonus_transaction"),
            event_value=payload,
        )

    def courier(self, time: datetime) -> dict:
        return dict(
            fetched_at=time,
            payload=self.text(_id=self.key("courier"), name=self.maybe("Name", 0.2)),
        )

    def delivery(self, time: datetime) -> dict:
        order_ts = self.choice(_TIMES)
        payload = self.text(
            delivery_id=self.key("trip"),
            order_id=self.key("order"),
            courier_id=self.key("courier"),
            order_ts=str(order_ts),
            delivery_ts=str(
                order_ts + timedelta(minutes=self.choice([-1, 0, 30, 200]))
            ),
            rate=self.one_of(5, 5, 5, 4, "4", 0, 6, 4.0),
            tip_sum=self.amount(),
        )
        return dict(fetched_at=time, payload=payload)

"""Generate small, seeded test feeds with a high rate of edge cases and data quality issues.

All rows, including the deliberately malformed CSV text, are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tallyloom.sources.schemas import FEEDS, RAW_FEEDS

# Timestamps cluster around job cutoffs and in a DST gap of the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 11, 1),
    datetime(2026, 1, 1),
    datetime(2026, 2, 1),
    datetime(2026, 3, 1),
    datetime(2026, 4, 16),
    datetime(2026, 5, 1),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -300, 300, 600, 86400, 2 * 86400, 14 * 86400)
]
EDGE_CASE_NAMES = [
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#Zoë 店 🛒",
    '"',
    "x" * 5000,
]


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def time(self) -> datetime:
        if self.random.random() < 0.2:
            return datetime(2025, 1, 1) + timedelta(
                seconds=self.random.uniform(0, 500 * 86400)
            )
        return (
            self.pick(*BOUNDARY_TIMESTAMPS)
            + self.pick(*OFFSETS)
            + timedelta(microseconds=self.pick(0, 0, 0, 0, -1, 1))
        )

    def foreign(self, prefix: str, parent_count: int) -> str | None:
        """Return a skewed, nullable foreign key: about a third reference the first ID, and some are orphaned."""
        return self.maybe(
            f"{prefix}{self.pick(0, *self.random.choices(range(parent_count + parent_count // 10 + 1), k=2))}"
        )

    def merchant(self) -> dict:
        return {
            "merchant_name": self.maybe(self.pick(*EDGE_CASE_NAMES, *["plain"] * 20)),
            "customer_type": self.maybe(self.pick("B2B", "B2B", "B2B", "b2b")),
            "tier": self.maybe(self.pick("STD", "STD", "ENT", "")),
        }

    def order(self) -> dict:
        statuses = (
            "shipped",
            "shipped",
            "partially_shipped",
            "pending",
            "cancelled",
            "partially_cancelled",
            "Shipped",
        )
        return {
            "merchant_id": self.foreign("M", 20),
            "customer_id": self.pick(
                self.foreign("C", 60), self.foreign("C", 60), self.foreign("M", 20)
            ),
            "order_status": self.maybe(self.pick(*statuses)),
            "is_test": self.pick(
                *[None] * 12, "true", "TRUE", "true ", "true\n", "false", "1", ""
            ),
            "ordered_at": self.maybe(self.time()),
            "paid_at": self.pick(None, self.time()),
        }

    def line(self) -> dict:
        return {
            "order_id": self.foreign("O", 400),
            "product_id": self.foreign("P", 5),
            "quantity": self.maybe(self.pick(1, 1, 1, 1, 2, 3, 0, -1, 2500)),
            "unit_price_in_cents": self.maybe(
                self.pick(100, 100, 100, 100, 1, 333, 0, 999_999)
            ),
            "line_status": self.maybe(
                self.pick(
                    "fulfilled", "fulfilled", "pending", "cancelled", "Cancelled", ""
                )
            ),
        }

    def refund(self, time_column: str = "refunded_at") -> dict:
        return {
            "order_id": self.foreign("O", 12),
            "amount_in_cents": self.maybe(self.pick(100, 100, 100, 200, 0, -7, 10**11)),
            time_column: self.maybe(
                self.pick(*BOUNDARY_TIMESTAMPS[:4]) + self.pick(*OFFSETS)
            ),
        }

    def change(self) -> dict:
        entity = self.pick("order", "line")
        op = self.pick("upsert", "upsert", "replace", "delete")
        row = (
            None
            if op == "delete"
            else self.maybe(self.order() if entity == "order" else self.line())
        )
        row_id = (
            self.foreign("O", 400) if entity == "order" else self.foreign("L", 1000)
        )
        return {
            "entity": entity,
            "op": op,
            "row_id": row_id or "X",
            f"{entity}_row": row,
            "changed_at": self.time(),
        }

    def rows(
        self, feed: str, prefix: str | None, count: int, row_factory
    ) -> list[dict]:
        """Return rows with sequential keys in random order, plus about 10% duplicates to simulate redelivery."""
        rows = [
            {
                FEEDS[feed].key: f"{prefix}{i}" if prefix else i,
                **row_factory(),
                "loaded_at": self.time(),
            }
            for i in range(count)
        ]
        rows += self.random.choices(rows, k=count // 10 + 1)
        self.random.shuffle(rows)
        return [
            {name: row.get(name) for name in FEEDS[feed].schema.names} for row in rows
        ]

    def csv_text(self, feed: str, rows: list[dict]) -> str:
        columns = list(FEEDS[feed].columns)
        columns = self.pick(
            *[columns] * 6,
            columns[::-1],
            columns[1:],
            [*columns, "note"],
            [*columns, columns[0]],
            [f" {columns[0]}", *columns[1:]],
        )
        lines = []
        for row in [
            dict(zip(columns, columns)),
            *self.random.choices(rows[:25], k=self.pick(0, 5, 20, 20)),
        ]:
            fields = [
                value.isoformat() if isinstance(value, datetime) else value
                for value in map(row.get, columns)
            ]
            if self.random.random() < 0.15:
                malformed_values = (
                    "two",
                    " 5",
                    "1.0",
                    str(2**63),
                    "2025-02-30T00:00:00",
                    "2025-01-01 00:00:00",
                    "",
                )
                fields[self.random.randrange(len(fields))] = self.pick(
                    *malformed_values
                )
            buffer = io.StringIO()
            csv.writer(
                buffer,
                quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
                lineterminator="",
            ).writerow(fields)
            lines.append(
                buffer.getvalue() + self.pick(*[""] * 30, ",", '"', ' "x"', "\n")
            )
        line_end = self.pick("\n", "\r\n")
        return self.pick(*[line_end.join(lines) + self.pick(line_end, "")] * 15, "")

    def drops(self, feeds: dict[str, list[dict]]) -> list[dict]:
        files = []
        for drop_id in range(14):
            csv_by_feed = {
                feed: self.csv_text(feed, feeds[feed])
                for feed in RAW_FEEDS
                if self.random.random() > 0.02
            }
            for feed, text in {
                **(csv_by_feed if drop_id else {}),
                "notes": "hello\nworld\n",
            }.items():
                path = f"drops/{drop_id}/{feed}.csv"
                files.append(
                    dict(
                        file_path=path,
                        drop_id=drop_id,
                        feed=feed,
                        csv_text=text,
                        loaded_at=self.time(),
                    )
                )
        return files


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    generator = MessyDataGenerator(seed)
    pick = generator.pick
    nullable = generator.maybe
    foreign_key = generator.foreign
    timestamp = generator.time
    feed_specs = {
        "merchants": (
            "M",
            20,
            lambda: {
                **generator.merchant(),
                "merchant_created_at": nullable(timestamp()),
            },
        ),
        "products": (
            "P",
            5,
            lambda: {
                "product_name": pick(*EDGE_CASE_NAMES),
                "list_price_in_cents": pick(None, 0, 100, 120),
            },
        ),
        "orders": ("O", 400, generator.order),
        "line_items": ("L", 1000, generator.line),
        "shipments": (
            "S",
            500,
            lambda: {
                "order_id": foreign_key("O", 400),
                "shipped_at": nullable(timestamp()),
            },
        ),
        "shipment_line_items": (
            "SL",
            1200,
            lambda: {
                "shipment_id": foreign_key("S", 500),
                "line_item_id": foreign_key("L", 1000),
                "quantity_shipped": nullable(pick(1, 1, 2, 3, 0, -1)),
            },
        ),
        "refunds_shopify": (
            "R",
            150,
            lambda: {
                **generator.refund(),
                "line_item_id": foreign_key("L", 1000),
                "qty_refunded": nullable(pick(1, 2)),
            },
        ),
        "refunds_stripe": (
            "R",
            150,
            lambda: {
                **generator.refund("processed_at"),
                "tender_type": pick("card", "store_credit", "Card", None),
            },
        ),
        "refunds_internal_pos": (
            "R",
            60,
            lambda: {**generator.refund(), "order_id": foreign_key("O", 400)},
        ),
        "merchant_versions": (
            None,
            200,
            lambda: {
                **generator.merchant(),
                "merchant_id": foreign_key("M", 15) or "M1",
                "changed_at": nullable(timestamp()),
            },
        ),
        "order_changes": (None, 400, generator.change),
    }
    feeds = {feed: generator.rows(feed, *spec) for feed, spec in feed_specs.items()}
    _add_resubmitted_orders(feeds, generator)
    return {**feeds, "csv_drops": generator.drops(feeds)}


def _add_resubmitted_orders(
    feeds: dict[str, list[dict]], generator: MessyDataGenerator
) -> None:
    """Duplicate some orders and their line items under new IDs, up to about ten minutes later."""
    source_orders = {
        order["order_id"]: order
        for order in feeds["orders"][:40]
        if order["ordered_at"]
    }
    for order_id, order in source_orders.items():
        delay = timedelta(seconds=generator.pick(0, 59.5, 600, 600.000001))
        feeds["orders"].append(
            {
                **order,
                "order_id": f"{order_id}b",
                "ordered_at": order["ordered_at"] + delay,
            }
        )
    feeds["line_items"] += [
        {
            **line,
            "line_item_id": f"{line['line_item_id']}b",
            "order_id": f"{line['order_id']}b",
        }
        for line in feeds["line_items"]
        if line["order_id"] in source_orders
    ]

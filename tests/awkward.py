"""Generate a small marketplace dataset with frequent ties, nulls, duplicates, hot keys and malformed text.

All data is synthetic, including the intentionally invalid timestamps and strings.
"""

import random
from datetime import datetime, timedelta

INVALID_TIMESTAMPS = (
    "",
    "pending",
    "N/A",
    "0000-00-00 00:00:00",
    "2018-02-30 10:15:00",
    "2018-04-11 24:00:00",
    "2018-04-11 10:00:60",
    "2018-04-11",
    "2018-4-1 1:02:03",
    "2018-04-11 1:2:3:00",
    "2018-04-11 1:2:3+01",
    "20180-4-11 10:00:00",
    "    -20180 10:00:00",
    "2018-04-11T10:00:00",
    "2018-04-11 10:00:00.5",
    " 2018-04-11 10:00:00",
    "2018-04-11 10:00:00\n",
    "23/07/2017 14:05",
)

EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "null",
    "#N/A N/A",
    "#tag",
    " padded ",
    'a "quoted", comma',
    '"',
    '""',
    '"leading',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\r",
    "\n",
    "tab\there",
    "s\N{LATIN SMALL LETTER A WITH TILDE}o",
    "sa\N{COMBINING TILDE}o",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
)

# Covers dates outside the calendar range, a gap between months, a year boundary and a midnight skipped by DST.
PURCHASE_DAYS = (
    "2016-08-20 2016-09-01 2016-12-31 2017-01-01 2017-10-14 2017-10-15 2018-02-17 2018-05-30 2018-06-01 "
    "2018-08-31 2018-09-01 2018-09-15 2018-10-31 2018-11-05"
).split()

STATUSES = ("delivered",) * 9 + (
    "shipped",
    "canceled",
    "unavailable",
    "Canceled",
    "canceled ",
    "",
)
STATES = ("XA", "XA", "XA", "XB", "XB", "XC", "XD", "XE", "XF", "xa", "")
PAYMENT_TYPES = (
    "credit_card",
    "credit_card",
    "boleto",
    "voucher",
    "debit_card",
    "Credit_Card",
    "",
)
PRICES = (0.0, 0.01, 0.02, 0.03, 0.31, 1.01, 1.02, 10.0, 19.99, 90.0, -5.0, 44060.55)
FREIGHTS = (0.0, 0.01, 0.01, 5.0, 10.0, 17.35)
SECONDS_PER_DAY = 86_400


class _MarketplaceGenerator:
    def __init__(self, seed: int, n_orders: int) -> None:
        self.random = random.Random(seed)
        self.order_ids = [f"o{i:03d}" for i in range(n_orders)]
        self.product_ids = [f"p{i:02d}" for i in range(30)]
        self.seller_ids = [f"s{i:02d}" for i in range(14)]
        self.prefixes = ["00010", "00020", "10", "30000", "40000", "99999"]
        self.categories = [f"kind_{letter}" for letter in "abcdefghijk"] + [
            "Kind_a",
            "uncategorized",
            "",
        ]

    def pick(self, values: tuple | list | range, null: float = 0.1) -> object:
        return None if self.random.random() < null else self.random.choice(values)

    def skewed(self, values: list[str], null: float = 0.1) -> str | None:
        """Sample a skewed key: the first value a third of the time, and occasionally an orphan key."""
        return (
            values[0]
            if self.random.random() < 1 / 3
            else self.pick([*values, "unlisted"], null)
        )

    def time(self, timestamp: datetime) -> str | None:
        return (
            self.pick(INVALID_TIMESTAMPS, null=0.4)
            if self.random.random() < 0.12
            else str(timestamp)
        )

    def later(self, timestamp: datetime, *day_offsets: int) -> datetime:
        """Add a randomly chosen day offset with up to one second of jitter, to cover both sides of each threshold."""
        return timestamp + timedelta(
            seconds=self.random.choice(day_offsets) * SECONDS_PER_DAY
            + self.random.choice((-1, 0, 0, 1))
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def order(self, order_id: str) -> dict:
        purchased_at = datetime.fromisoformat(self.random.choice(PURCHASE_DAYS))
        purchased_at += timedelta(
            seconds=self.random.choice((0, 0, 1800, SECONDS_PER_DAY - 1))
        )
        return {
            "order_id": order_id,
            "customer_id": self.pick([f"c-{order_id}"] * 9 + ["unlisted"], null=0.05),
            "order_status": self.pick(STATUSES, null=0.05),
            "order_purchase_timestamp": self.time(purchased_at),
            "order_approved_at": self.time(self.later(purchased_at, 0, 0, 1, 30, 31)),
            "order_delivered_carrier_date": self.time(
                self.later(purchased_at, 0, 1, 3)
            ),
            "order_delivered_customer_date": self.time(
                self.later(purchased_at, -1, 0, 7, 8, 15, 15, 22, 37, 38)
            ),
            "order_estimated_delivery_date": self.time(
                self.later(purchased_at, -2, 8, 15, 15, 22)
            ),
        }

    def line(self) -> dict:
        return {
            "order_id": self.skewed(self.order_ids, null=0),
            "order_item_id": self.pick(range(1, 4)),
            "product_id": self.skewed(self.product_ids),
            "seller_id": self.skewed(self.seller_ids),
            "shipping_limit_date": self.time(
                datetime.fromisoformat(self.random.choice(PURCHASE_DAYS))
            ),
            "price": self.pick(PRICES),
            "freight_value": self.pick(FREIGHTS),
        }

    def payment(self) -> dict:
        return {
            "order_id": self.skewed(self.order_ids, null=0),
            "payment_sequential": self.pick(range(1, 3)),
            "payment_type": self.pick(PAYMENT_TYPES),
            "payment_installments": self.pick(range(3)),
            "payment_value": self.pick(
                (0.0, 0.01, 0.02, 0.03, 20.0, 20.01, 100.0, -3.5)
            ),
        }

    def review(self) -> dict:
        created_at = datetime.fromisoformat(
            self.random.choice(PURCHASE_DAYS)
        ) + timedelta(self.pick((0, 60, 61), null=0))
        return {
            "review_id": f"r{self.random.randrange(60)}",
            "order_id": self.skewed(self.order_ids, null=0),
            "review_score": self.pick(range(7)),
            "review_comment_title": self.pick(EDGE_CASE_TEXTS, null=0.5),
            "review_comment_message": self.pick(
                (*EDGE_CASE_TEXTS, 'long, "long"\n' * 2000), null=0.3
            ),
            "review_creation_date": self.time(created_at),
        }

    def place(self, column_prefix: str) -> dict:
        return {
            f"{column_prefix}_zip_code_prefix": self.skewed(self.prefixes),
            f"{column_prefix}_city": self.pick(EDGE_CASE_TEXTS),
            f"{column_prefix}_state": self.pick(STATES),
        }

    def product(self, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "product_category_name": self.skewed(self.categories),
            "product_weight_g": self.pick((0.0, 100.0, 250.5, 700.0, 45000.0)),
            **{
                f"product_{dimension}_cm": self.pick((0.0, 2.5, 16.0))
                for dimension in ("length", "height", "width")
            },
        }

    def point(self) -> dict:
        return {
            **self.place("geolocation"),
            "geolocation_lat": self.pick(
                (0.0, -23.5, -23.500001, -12.25, 4.0, -131.39)
            ),
            "geolocation_lng": self.pick((0.0, -46.6, -46.61, -38.0, 46.6)),
        }

    def update(self, update_id: int) -> dict:
        order_id = self.random.choice([*self.order_ids[-40:], "new"])
        updated_at = datetime(2018, 10, 1) + timedelta(
            microseconds=self.random.randrange(3)
        )
        return {
            "update_id": update_id,
            "updated_at": updated_at,
            **self.order(order_id),
        }


def generate_edge_case_marketplace(
    seed: int = 7, n_orders: int = 160
) -> dict[str, list[dict]]:
    """Generate rows for all ten tables.

    One late order is a hot key that accounts for a third of the order rows, line items, payments and reviews.
    """
    generator = _MarketplaceGenerator(seed, n_orders)
    hot_order = {
        **generator.order(generator.order_ids[0]),
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-08-31 00:00:00",
        "order_delivered_customer_date": "2018-09-20 10:00:00",
        "order_estimated_delivery_date": "2018-09-20 00:00:00",
    }
    order_rows = [hot_order] * (n_orders // 2) + [
        generator.order(order_id) for order_id in generator.order_ids[1:-8]
    ]
    customer_unique_ids = [f"b{i}" for i in range(40)] + [""]
    english_names = (
        "toys",
        "toys",
        "Toys",
        "tools",
        "tea",
        "hats",
        "maps",
        "pens",
        "kind_k",
        None,
    )
    return {
        "market_orders": generator.with_copies(order_rows),
        "order_items": generator.with_copies(
            [generator.line() for _ in range(4 * n_orders)]
        ),
        "order_payments": generator.with_copies(
            [generator.payment() for _ in range(3 * n_orders)]
        ),
        "order_reviews": generator.with_copies(
            [generator.review() for _ in range(3 * n_orders)]
        ),
        "market_customers": [
            {
                "customer_id": f"c-{order_id}",
                "customer_unique_id": generator.skewed(customer_unique_ids),
                **generator.place("customer"),
            }
            for order_id in generator.order_ids
        ],
        "sellers": [
            {"seller_id": seller_id, **generator.place("seller")}
            for seller_id in generator.seller_ids
        ],
        "products": [
            generator.product(product_id) for product_id in generator.product_ids
        ],
        "category_translation": [
            {
                "product_category_name": category,
                "product_category_name_english": english_name,
            }
            for category, english_name in zip(generator.categories, english_names)
        ],
        "geolocation": generator.with_copies([generator.point() for _ in range(70)]),
        "order_updates": generator.with_copies(
            [generator.update(update_id) for update_id in range(90)]
        ),
    }

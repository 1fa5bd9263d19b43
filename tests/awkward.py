"""Synthetic tables dense in edge cases: ties, nulls, boundary values and malformed documents."""

import json
import random
from datetime import datetime, timedelta

from shelftrace.functions.times import to_series_minute
from tests.support import at

MARKETPLACES = ["CA", "ca", "", "U/K =1%"]
ASINS = ["A", "a", "A ", "", "\uffee", "\U0001f600"]
TOP_CATEGORIES = ["Home & Kitchen", "Patio, Lawn & Garden"]
CATEGORIES = [
    *TOP_CATEGORIES,
    "home & kitchen",
    " Bins ",
    "",
    None,
    'a "b"\\,\r\nc',
    "é" * 300,
]
CENTS = [-1, -1, 0, 1, 900, 950, 1000, 1000, 1001, 5000, 5001, 123456789]
RANKS = [None, -1, 0, 1, 2, 50, 100, 101, 7000, 5_000_000_000]
LABELS = [None, None, "15%", "150%", "$2.50", "$9999.00", "5 %", "$3", ""]

# Year, month and week boundaries, Toronto's DST gap (02:30 does not exist), and the as-of time.
ANCHOR_TIMES = [
    *map(
        at, ["01-01", "02-01", "03-10 02:30", "04-01", "04-22", "04-24", "04-30 12:00"]
    ),
    *map(at, ["05-01", "04-25", "04-27 12:00"]),
]
OFFSET_MINUTES = [-4320, -1440, -121, -120, -1, 0, 0, 0, 1, 120, 240, 1440]

MALFORMED_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{}",
        '{"products": []}',
        '{"products": [null]}',
    ),
    *(
        '{"products": [{}]} x',
        '{"products": [{}]',
        '{"products": [{"csv": [[1, "x"]]}]}',
    ),
]
BAD_DATES = [
    *(None, "", "2024-04-01", " 2024-04-01 00:00:00", "2024-04-01 00:00:00\n"),
    *(
        "2024-02-30 00:00:00",
        "2024-04-01 24:00:00",
        "2024-04-01 23:59:60",
        "0000-01-01 00:00:00",
    ),
]


class _EdgeCaseGenerator(random.Random):
    def listing(self):
        return self.choices(MARKETPLACES, [5, 2, 1, 1])[0], self.choice(ASINS)

    def time(self) -> datetime:
        return self.choice(ANCHOR_TIMES) + timedelta(
            minutes=self.choice(OFFSET_MINUTES)
        )

    def price(self):
        return None if self.random() < 0.1 else self.choice(CENTS) / 100

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def series(self, *value_choices):
        values = []
        for _ in range(self.randint(1, 5)):
            values += [to_series_minute(self.time()), *map(self.choice, value_choices)]
        malformed = (
            values[:-1],
            [None, *values[1:]],
            [*values[:-1], None],
            [10**11, *values[1:]],
        )
        return self.rarely(values, None, [], *malformed)

    def body(self):
        coupons = [0, -15, 5, 123450]
        category_ids = self.choices(range(1, 12), k=self.randint(0, 3))
        tree = [
            {"catId": self.rarely(n, None), "name": self.choice(CATEGORIES)}
            for n in category_ids
        ]
        csv_series = [
            self.series(RANKS if index == 3 else CENTS) for index in range(10)
        ]
        product = {
            "productType": self.rarely(0, 1, None),
            "couponHistory": self.series(coupons, coupons),
            "csv": self.rarely(csv_series, None, [], csv_series[:8]),
            "categoryTree": self.rarely(tree, None, [*tree[:1], None, *tree[1:]]),
            "salesRanks": self.rarely(
                {n: self.series(RANKS) for n in [*category_ids[1:], 1, "01"]}, None
            ),
        }
        return self.rarely(json.dumps({"products": [product, {}]}), *MALFORMED_BODIES)

    def response(self, index: int):
        status = self.rarely(200, 429, None)
        return index * 37 % 1009, *self.listing(), status, self.body(), self.time()

    def staged(self, index: int):
        observed_at = self.time()
        received_at = observed_at + timedelta(
            seconds=self.choice([0, 86400, 86401, 900_000])
        )
        raw_timestamp = self.rarely(str(observed_at), *BAD_DATES)
        return (
            index * 37 % 1009,
            *self.listing(),
            raw_timestamp,
            self.price(),
            received_at,
        )

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def history(self, count: int, *value_factories) -> list:
        rows = [
            (*self.listing(), self.time(), *[factory() for factory in value_factories])
            for _ in range(count)
        ]
        return self.repeated(rows)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)

    def random_rank():
        return generator.choice(RANKS)

    def random_label():
        return generator.choice(LABELS)

    rank_rows = [
        (
            *generator.listing(),
            generator.choice(CATEGORIES),
            generator.time(),
            random_rank(),
        )
        for _ in range(500)
    ]
    malformed_responses = [
        (n, "CA", "A", 200, body, at("04-30"))
        for n, body in enumerate(MALFORMED_BODIES, 2000)
    ]
    return {
        "marketplaces": [("CA", 6, "west"), ("ca", 2, "east"), ("", 8, "east")],
        "top_categories": [(name,) for name in TOP_CATEGORIES],
        "watchlist": generator.repeated(
            [
                (name, asin)
                for name in ("west", "east", "unused")
                for asin in [*ASINS[1:], "NEW"]
            ]
        ),
        "responses": generator.repeated(
            [*map(generator.response, range(150)), *malformed_responses]
        ),
        "staged_prices": generator.repeated([*map(generator.staged, range(400))]),
        "category_rank_history": generator.repeated(
            [
                *rank_rows,
                ("CA", "RANKED LATE", "Bins", at("04-26"), 3),
                ("CA", "RANKED TOMORROW", "Bins", at("05-01"), 3),
                ("FUTURE", "A", "Bins", at("05-01"), 3),
                ("SHORT", "A", None, at("04-29"), None),
                ("SHORT", "B", None, at("04-30"), 1),
            ]
        ),
        "sales_rank": generator.history(600, random_rank),
        "new_price_history": [
            *generator.history(700, generator.price),
            ("CA", "NEVER RANKED", datetime(2023, 12, 20), None),
            ("CA", "RANKED LATE", at("02-02"), 7.0),
            ("PRICES ONLY", "A", at("03-03"), 1.0),
        ],
        "sales_history": generator.history(200, generator.price),
        "lightning_deal": generator.history(250, generator.price),
        "coupon_history": generator.history(200, random_label, random_label),
    }

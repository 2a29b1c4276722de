"""Small synthetic edge-case tables that guarantee little beyond their keys and required fields.

The data is skewed: one hot key each for order, customer, person, product, seller, user and postal prefix
accounts for about a third of the rows. Values have low cardinality, so ties are common. All text,
including the deliberately corrupted files, is synthetic test data.
"""

import csv
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import to_csv_text
from tradeloom.marketplace.snapshot import SOURCES

EDGE_CASE_STRINGS = [
    None,
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    '""',
    '"',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nlines",
    "lone\rreturn",
    "\n",
    " padded ",
    "#hash",
    "São Paulo",
    "são",
    "😀",
    "${spark.app.name}",
    "it's",
]
CATEGORIES = [
    "toys",
    "toys",
    "toys",
    "Toys",
    "books",
    "garden",
    "no_english",
    "untranslated",
    " ",
    None,
]
SELLERS = [f"s{number}" for number in range(14)]


def generate_edge_case_tables(seed, valid=False):
    """Return generated rows keyed by table name. If `valid` is true, the marketplace sources pass validation."""
    generator = _EdgeCaseGenerator(seed, valid)
    return {
        **generator.marketplace(),
        **generator.shop(),
        "landing_files": generator.landing(),
    }


class _EdgeCaseGenerator:
    def __init__(self, seed, valid):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.valid = valid

    def skewed(self, values, orphan_prefix=None):
        random_value = self.random.random()
        if orphan_prefix and not self.valid and random_value > 0.95:
            return f"{orphan_prefix}{self.random.randrange(8)}"
        return values[0] if random_value < 0.35 else self.pick(values)

    def mostly(self, default, *edge_cases, share=0.1):
        return self.pick(edge_cases) if self.random.random() < share else default

    def amount(self):
        typical_amount = self.pick(
            ["0.00", "10.00", "10.00", "19.99", "100.00", "250.50"]
        )
        return Decimal(
            self.mostly(
                typical_amount,
                "9999999999.99",
                "0.01" if self.valid else "-10.00",
                share=0.02,
            )
        )

    def moment(self):
        day = datetime(2022, 11, 28) + timedelta(
            days=self.pick([0, 1, 4, 30, 31, 34, 60, 61, 279, 300, 420])
        )
        return day + timedelta(seconds=self.pick([0, 1800, 86399]))

    def marketplace(self):
        pick, skewed = self.pick, self.skewed
        person_ids = [f"person{n}" for n in range(50)] + [
            "Zoë",
            "it's",
            "😀",
            "～",
            " spaced ",
            'a,"b"\nc',
        ]
        customers = [
            (
                f"c{n}",
                skewed(person_ids),
                skewed(range(1, 12)),
                pick(EDGE_CASE_STRINGS[1:]),
                pick("AB"),
            )
            for n in range(120)
        ]
        statuses = ["delivered"] * 12 + [
            "canceled",
            "shipped",
            "unavailable",
            "Delivered",
            "delivered ",
        ]
        orders = []
        for number in range(220):
            purchased_at = self.moment()
            fulfillment_times = [
                self.mostly(
                    purchased_at + timedelta(days=pick([-1, 0, 3, 9, 20]), hours=5),
                    None,
                )
                for _ in range(3)
            ]
            status = (
                "delivered"
                if number == 0
                else pick(statuses if self.valid else [*statuses, "refunded"])
            )
            due_at = datetime.combine(
                purchased_at.date(), datetime.min.time()
            ) + timedelta(days=9)
            orders.append(
                (
                    f"o{number}",
                    skewed([row[0] for row in customers], "ghost"),
                    status,
                    purchased_at,
                    *fulfillment_times,
                    due_at,
                )
            )
        order_ids = [row[0] for row in orders]

        def random_measurement():
            return self.mostly(
                float(self.random.randint(1, 900)),
                None,
                0.0,
                -0.0,
                float("nan"),
                float("inf"),
                1e-5,
            )

        products = [
            (f"p{n}", pick(CATEGORIES), *(random_measurement() for _ in range(7)))
            for n in range(60)
        ]
        product_ids = [row[0] for row in products[:50]]
        scores = [1, 2, 3, 4, 5, 5] + ([] if self.valid else [0, 7])
        return {
            "mk_customers": customers,
            "mk_orders": orders,
            "mk_products": products,
            "mk_order_items": [
                (
                    skewed(order_ids, "lost"),
                    n,
                    skewed(product_ids, "gone"),
                    skewed(SELLERS, "left"),
                )
                + (self.moment(), self.amount(), self.amount())
                for n in range(1, 520)
            ],
            "mk_payments": [
                (skewed(order_ids, "lost"), n, "card", pick([0, 3]), self.amount())
                for n in range(1, 300)
            ],
            "mk_reviews": [
                (
                    review_id,
                    order_id,
                    pick(scores),
                    pick(EDGE_CASE_STRINGS),
                    pick(EDGE_CASE_STRINGS),
                    self.moment(),
                    self.moment(),
                )
                for review_id, order_id in sorted(
                    {(f"r{n // 2}", skewed(order_ids, "lost")) for n in range(330)}
                )
            ],
            "mk_geolocation": [self.sighting() for _ in range(400)],
        }

    def sighting(self):
        zip_prefix = self.mostly(self.skewed(range(1, 10)), None, share=0.03)
        coordinates = [
            (
                None
                if zip_prefix == 9
                else self.mostly(
                    (zip_prefix or 0) ** 2 / 4 + self.pick([0, 0.1, 0.3]),
                    None,
                    float("nan"),
                    -80.0,
                )
            )
            for _ in range(2)
        ]
        return (
            zip_prefix,
            *coordinates,
            self.pick([None, "rio", "Rio", "río", "rio "]),
            self.pick([None, "A", "B"]),
        )

    def shop(self):
        pick = self.pick
        mostly = self.mostly
        skewed = self.skewed
        valid_crawl_times = [
            "2026-01-20 10:00:00+08:00",
            "2026-01-19T21:00:00-0530",
            "2025-09-07T04:00:00Z",
        ]
        invalid_crawl_times = [
            "2026-02-30 10:00:00Z",
            "2026-01-20 10:00:00",
            " 2026-01-20 10:00:00Z",
            "2026-01-20 24:00:00Z",
        ]
        products = [
            (
                f"P{n:03d}",
                f"name {self.random.randrange(45)}",
                skewed(["Skincare", "Makeup", "makeup", "Wellness"]),
                Decimal(
                    mostly(
                        pick(["100.00", "100.01", "300.00", "500.00", "500.01"]),
                        "0.00",
                        share=0.05,
                    )
                ),
                pick([-3, 0, 10, 800, 9000]),
                Decimal(
                    mostly(pick(["1.00", "4.50", "5.00"]), "0.00", "5.01", share=0.05)
                ),
                pick([0, 7, 3000]),
                mostly("Corner Store", *EDGE_CASE_STRINGS, ""),
                mostly("Eastmere", None, share=0.03),
                mostly(pick(valid_crawl_times), *invalid_crawl_times),
                "https://shop.example/p",
                "catalog",
            )
            for n in range(90)
        ]
        users = [
            (
                f"U{n}'",
                mostly("25-39", None, share=0.03),
                mostly(pick(["Norvale", "Eastmere", "norvale"]), None),
            )
            + (
                date(pick([2023, 2024]), 12, 31),
                mostly(pick(["Direct", "Ads"]), None),
                Decimal(mostly("0.5", "1.0001")),
                "signup",
            )
            for n in range(70)
        ]
        days = [
            date(2025, month, day)
            for month in (1, 2, 4, 6, 11, 12)
            for day in (1, 11, 13, 14, 15, 19)
        ]
        days += [
            date(2024, 10, 31),
            date(2024, 12, 31),
            date(2025, 12, 31),
            date(2026, 1, 1),
        ]
        orders = [
            (
                f"O{n}",
                skewed([row[0] for row in users[:60]], "stranger"),
                skewed([row[0] for row in products[:80]], "gone"),
            )
            + (
                pick(days),
                *self.shop_amounts(),
                mostly("TWD", "USD", share=0.02),
                "checkout",
            )
            for n in range(420)
        ]
        ads = [
            (
                day,
                f"C{n}",
                f"campaign {(n + (day.month > 6)) % 7}",
                ["Search", "Social", "Mail", "mail"][n % 4],
            )
            + (
                pick([0, 100, 100]),
                pick([0, 10, 10]),
                Decimal(pick(["0", "10", "20", "30", "-10"]) if n else "0"),
            )
            + (
                pick([0, 1]),
                Decimal(pick(["0", "20", "40"])),
                mostly("TWD", "USD"),
                "ad server",
            )
            for n in range(12)
            for day in self.random.sample(days, 5)
        ]
        return {
            "shop_products": products,
            "shop_users": users,
            "shop_orders": orders,
            "shop_ads": ads,
        }

    def shop_amounts(self):
        status = self.mostly(
            self.mostly("completed", "refunded", "cancelled", share=0.2),
            "Completed",
            "on_hold",
            share=0.03,
        )
        quantity = self.mostly(self.pick([1, 1, 2]), 0, 5, share=0.04)
        price = Decimal(self.pick([50, 100]))
        discount = Decimal(self.mostly(0, 50, 120))
        paid_amount = quantity * price - discount
        amounts = [
            quantity * price,
            paid_amount * (status == "refunded"),
            paid_amount * (status == "completed"),
        ]
        amounts.append(amounts[-1] * Decimal(self.pick(["0.6", "0.7", "0.8"])))
        return (
            quantity,
            price,
            discount,
            *(self.mostly(a, a + Decimal("0.01"), share=0.01) for a in amounts),
            status,
        )

    def landing(self):
        zip_prefixes = ["00001", "2", "003", "5", "8", "9", "77"] + (
            [] if self.valid else ["", "1a", "1234567890"]
        )
        sellers = [
            [seller_id, self.pick(zip_prefixes), self.pick(EDGE_CASE_STRINGS), "A"]
            for seller_id in SELLERS
        ]
        translations = [
            ["toys", "play"],
            ["books", "play"],
            ["garden", "garden, outdoor"],
            ["no_english", ""],
            ["idle", "x"],
        ]
        if not self.valid:
            sellers += [
                ["s0", "4", "second copy", "B"],
                ["", "1", "no id", "A"],
                sellers[1],
            ]
            translations += [["toys", "second copy"], ["", "no name"], [" ", "blank"]]
        files = [
            ("sellers", self.csv_file(SOURCES["sellers"].columns, sellers[:7])),
            ("sellers", self.csv_file(SOURCES["sellers"].columns, sellers[7:])),
            (
                "category_translation",
                self.csv_file(SOURCES["category_translation"].columns, translations),
            ),
        ]
        for feed in ("orders", "order_items", "payments", "reviews"):
            files += [
                (feed, content)
                for content in self.delivery_files(SOURCES[feed].columns)
            ]
        files += [
            ("product_feed", self.product_file(file_index)) for file_index in range(24)
        ]
        files += [
            ("product_feed", b""),
            ("product_feed", b"product_id,name\n"),
            ("product_api", b""),
        ]
        files += [
            (
                "product_api",
                "".join(self.json_line() + "\n" for _ in range(40)).encode(),
            )
            for _ in range(2)
        ]
        self.random.shuffle(files)
        return [
            (
                5_000_000_000 + n,
                feed,
                f"{feed}_{n % 9}.csv",
                datetime(2024, 6, self.pick([1, 2, 3])),
                content,
            )
            for n, (feed, content) in enumerate(files)
        ]

    def csv_file(self, header, rows, cut=0.0, encoding=None):
        column_order = self.random.sample(range(len(header) + 1), len(header) + 1)
        lines = [
            [[*row, "extra"][index] for index in column_order]
            for row in (header, *rows)
        ]
        lines[1:] = [self.mostly(line, line[:3], [], share=cut) for line in lines[1:]]
        text = to_csv_text(
            lines,
            self.pick(["\n", "\r\n"]),
            self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        return text.encode(encoding or self.pick(["utf-8", "utf-8-sig"]), "replace")

    def delivery_files(self, columns):
        def generate_value(name, data_type):
            if data_type == "timestamp_ntz":
                valid_timestamp = self.pick(
                    ["2024-02-29", "2024-05-01T10:00:00", "2023-09-03 00:30:00"]
                )
                return self.mostly(
                    valid_timestamp,
                    "",
                    "2023-02-29",
                    "2024-05-01 10:00",
                    "2024-05-01\n",
                    " 2024-05-01",
                    share=0.04,
                )
            if data_type != "string":
                return self.mostly(
                    self.pick("12345"),
                    "",
                    "-0.001",
                    "-0",
                    "+3",
                    "5.01",
                    "1e3",
                    "7.",
                    "01",
                    " 2",
                    "-2",
                    share=0.3,
                )
            if name.endswith("_id"):
                return self.mostly(
                    f"{name[0]}{self.skewed(range(210, 240))}", "", "s1", share=0.05
                )
            return self.pick(EDGE_CASE_STRINGS)

        def generate_file(column_names, num_rows):
            return self.csv_file(
                column_names,
                [
                    [generate_value(name, columns[name]) for name in column_names]
                    for _ in range(num_rows)
                ],
                cut=0.06,
            )

        full_schema_files = [generate_file(list(columns), 30) for _ in range(3)]
        return [
            *full_schema_files,
            full_schema_files[0],
            generate_file(list(columns)[:-2], 4),
            generate_file(list(columns), 0),
            b"",
            b"\xef\xbb\xbf",
        ]

    def product_file(self, file_index):
        pick, mostly = self.pick, self.mostly
        header = [
            "product_id",
            "product_name",
            "category",
            "price",
            "rating",
            "review_count",
        ]
        edge_cases = [
            ["", " \t", "P085", "P001", "x" * 17, "é" * 16, " F1 ", "f1"],
            ["", " ", "é€" * 150, 'the "big", one'],
            ["", "Power tools"],
            [
                "0",
                "-4",
                "0.005",
                "0.015",
                "2.675",
                "2.665000000000000001",
                "999999999.999",
                "1000000000",
            ],
            ["0", "0.001", "5", "5.00000000000000001", "4.125", "+4.135"],
            ["-1", "-0", "2.0", "2.5", "999999999", "1000000000"],
        ]
        if file_index % 2:
            header = [
                pick(["SKU", "(Id)"]),
                "Product  Name",
                "Main/Category",
                "Actual Price",
                "Review Score",
                "num_reviews",
            ]
            header[3] = mostly(header[3], "cost")
            edge_cases[3:] = [
                [*values, "", "n/a", "€1,299.00", "4.5 out of 5", ".5"]
                for values in edge_cases[3:]
            ]
        rows = []
        for _ in range(6):
            row = [
                f"F{self.random.randrange(150)}",
                "Serum",
                pick(["SKIN & hair", "Handbags", "Health chair"]),
                "12.5",
                "4",
                "10",
            ]
            column_index = (
                self.random.randrange(6) if file_index % 2 else file_index // 2 % 6
            )
            row[column_index] = mostly(
                row[column_index],
                *edge_cases[column_index],
                share=0.6 if file_index < 20 else 0,
            )
            rows.append(row)
        rows += rows[:1] * (file_index == 20)
        return self.csv_file(
            header, rows, encoding="cp1252" if file_index % 3 == 0 else None
        )

    def json_line(self):
        record = {
            "id": self.pick([17, "J17", 70000000001234]),
            "name": self.pick(EDGE_CASE_STRINGS[1:]),
            "category": "Hair",
        }
        record |= {
            "price": self.pick([1.5, "2.25", 3]),
            "sold_count": self.pick([7, 7.9, "-7.9", "+8"]),
            "rating": 4.5,
        }
        record |= {
            "review_count": 0,
            "shop_name": "",
            "location": " here ",
            "extra": {"id": None},
        }
        for key in self.random.sample(list(record), self.pick([0, 0, 0, 1, 2])):
            if self.random.random() < 0.4:
                record[key.upper()] = record.pop(key)
            else:
                record[key] = self.pick(
                    [None, True, [1], {"a": 1}, "1e3", " 1", "n/a", 12]
                )
        line = json.dumps(record, ensure_ascii=self.pick([True, False]))
        return self.mostly(
            line,
            "",
            " ",
            line[:30],
            f"[{line}]",
            f"{line} x",
            "17",
            "null",
            f" {line}\r",
            share=0.25,
        )

"""Synthetic shop datasets: a tiny one with hand-computed results, and one full of edge cases."""

import random
from datetime import UTC, date, datetime, timedelta

from tillwise.schemas import PRIMARY_KEYS, TABLE_SCHEMAS


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


TINY_AS_OF_DATE = date(2024, 7, 1)
TINY_SHOP_TABLES = {
    "shop_products": _rows(
        "product_id category brand price launch_date",
        ("P1", "Electronics", "Volt", "100.00", "2024-01-01"),
        ("P2", "Books", "Quill", "20.00", "2024-03-01"),
        ("P3", "Sports", "Dash", "50.00", "2024-01-01"),
    ),
    "shop_customers": _rows(
        "customer_id customer_code first_name last_name email registration_date country state "
        "city age_group gender",
        (
            "U1",
            "C1",
            "Ada",
            "One",
            "a@example.com",
            "2024-01-20",
            "US",
            "OH",
            "Ash",
            "65+",
            "Male",
        ),
        (
            "U2",
            "C2",
            "Bo",
            None,
            "b@example.com",
            "2024-02-20",
            "UK",
            None,
            "Elm",
            "65+",
            "Other",
        ),
        (
            "U3",
            "C3",
            "Cy",
            "Tri",
            "c@example.com",
            "2024-01-05",
            "UK",
            None,
            "Oak",
            "65+",
            "Other",
        ),
    ),
    "shop_sales": _rows(
        "sale_id product_id customer_id order_date quantity unit_price discount_amount "
        "shipping_cost total_amount order_status",
        (
            "S1",
            "P1",
            "U1",
            "2024-01-10",
            1,
            "100.00",
            "10.00",
            "5.00",
            "95.01",
            "completed",
        ),
        (
            "S2",
            "P1",
            "U1",
            "2024-04-08",
            2,
            "100.00",
            "0.00",
            "0.00",
            "200.00",
            "completed",
        ),
        (
            "S3",
            "P2",
            "U2",
            "2024-02-10",
            1,
            "20.00",
            "0.00",
            "5.00",
            "30.00",
            "completed",
        ),
        (
            "S4",
            "P1",
            "U3",
            "2024-05-01",
            1,
            "100.00",
            "0.00",
            "0.00",
            "100.00",
            "cancelled",
        ),
    ),
    "shop_reviews": _rows(
        "review_id product_id customer_id rating",
        ("R1", "P1", "U1", 5),
        ("R2", "P1", "U2", 4),
        ("R3", "P1", "U3", 3),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    'say "hi", ok',
    "back\\",
    "two\r\nlines\n",
    "\ré\t",
    "～",
    "😀",
]
EDGE_CASE_AMOUNTS = [
    None,
    "0.00",
    "-0.50",
    "0.01",
    "10.01",
    "10.02",
    "-250.00",
    "99.99",
    "1250.00",
]
MAX_AMOUNT = "9999999999.99"
EDGE_CASE_DATES = [
    None,
    "1999-12-31",
    "2024-02-29",
    "2024-07-01",
    "2025-01-01",
    "2025-07-01",
    "2026-03-03",
]
RAW_DATE_STRINGS = [
    "2025-02-30",
    " 2025-07-14 ",
    "2025-07-14T99",
    "2025-7-4",
    "0000-01-01",
    "2025-07-14\n",
]
RAW_NUMBER_STRINGS = [
    "12.505",
    "-.5",
    "1.25e+01",
    "$5",
    "NaN",
    "9999999999.995",
    "\t5",
    "٣",
    "+7.",
]
RAW_STRINGS_BY_TYPE = {
    "date": RAW_DATE_STRINGS,
    "decimal(12,2)": RAW_NUMBER_STRINGS,
    "int": ["4.0", " -2.5", "2147483647.4", "2147483647.5", "three", "1e1"],
    "boolean": ["TRUE", " false ", "yes", "1", "falſe"],
    "string": EDGE_CASE_TEXTS,
}


def tables(seed, customer_count=150):
    """Generate stored and raw tables with nulls, ties, extreme values, duplicates and key skew."""
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = ["", "～", "😀", *(f"p{i}" for i in range(90))]
    customer_ids = ["", *(f"c{i}" for i in range(customer_count))]

    def random_date(start=date(2023, 7, 1)):
        return (
            choice(EDGE_CASE_DATES)
            if rng.random() < 0.2
            else str(start + timedelta(rng.randrange(730)))
        )

    def random_foreign_key(ids):
        draw = rng.random()
        if draw < 0.1:
            return choice([None, "unknown", ids[-1].upper(), ids[-1] + " "])
        return ids[-1] if draw < 0.43 else choice(ids)

    def make_product(key):
        return {
            "product_id": key,
            "asin": choice([None, "", f"B{rng.randrange(80)}"]),
            "title": choice(EDGE_CASE_TEXTS),
            "category": choice(
                [None, "", "Books", "Books ", "Sports", "Electronics", "😀", "～"]
            ),
            "brand": choice(
                [None, f"brand {key}", f"brand {key}", f"brand {key}", f"brand {key}"]
            ),
            "price": choice([*EDGE_CASE_AMOUNTS, MAX_AMOUNT]),
            "launch_date": random_date(date(2022, 7, 1)),
        }

    def make_customer(key):
        return {
            "customer_id": key,
            "first_name": choice(EDGE_CASE_TEXTS),
            "last_name": choice(EDGE_CASE_TEXTS),
            "email": choice([None, "", "a＠example.com", f"{key}@example.com"]),
            "registration_date": choice(
                [None, random_date(date(2022, 7, 1)), random_date(date(2022, 7, 1))]
            ),
            "country": (
                None
                if rng.random() < 0.75
                else choice(["US"] * 6 + ["", "us", "A, B", "😀"])
            ),
            "age_group": choice([None, "18-25", "65+"]),
        }

    def make_sale(key):
        return {
            "sale_id": key,
            "product_id": random_foreign_key(product_ids),
            "customer_id": random_foreign_key(customer_ids),
            "order_date": choice(
                [None, random_date(), random_date(), random_date(), random_date()]
            ),
            "quantity": choice([None, 0, -1, 1, 1, 1, 1, 2, 2**31 - 1, -(2**31)]),
            "unit_price": choice(["10.00", "10.00", MAX_AMOUNT, *EDGE_CASE_AMOUNTS]),
            "total_amount": choice(
                [MAX_AMOUNT, f"-{MAX_AMOUNT}"]
                if rng.random() < 0.01
                else EDGE_CASE_AMOUNTS
            ),
            "discount_amount": choice(["0.00"] * 9 + EDGE_CASE_AMOUNTS),
            "shipping_cost": choice(["0.00"] * 9 + EDGE_CASE_AMOUNTS),
            "payment_method": choice([None, "Wallet", "wallet"]),
            "shipping_address": choice(EDGE_CASE_TEXTS),
            "order_status": choice(
                ["completed"] * 12 + [None, "Completed", "completed ", "shipped"]
            ),
        }

    def make_review(key):
        return {
            "review_id": key,
            "product_id": random_foreign_key(product_ids),
            "customer_id": random_foreign_key(customer_ids),
            "rating": choice([None, -3, 0, 1, 2, 3, 4, 4, 5, 5, 10, 2**31 - 1]),
            "review_text": choice(EDGE_CASE_TEXTS),
            "review_date": random_date(),
            "verified_purchase": choice([None, True, False]),
        }

    row_factories = {
        "products": make_product,
        "customers": make_customer,
        "sales": make_sale,
        "reviews": make_review,
    }
    ids = {
        "products": product_ids,
        "customers": customer_ids,
        "sales": ["", *(f"s{i}" for i in range(5 * customer_count))],
        "reviews": [f"r{i}" for i in range(2 * customer_count)],
    }
    dataset = {}
    for name, make_row in row_factories.items():
        stored_rows = [make_row(key) for key in ids[name]]
        if name in ("sales", "reviews"):
            stored_rows += rng.sample(stored_rows, len(stored_rows) // 20) + [
                choice(stored_rows)
            ] * (len(stored_rows) // 2)
        rng.shuffle(stored_rows)
        updated_keys = rng.sample(ids[name], len(ids[name]) // 10)
        keys = [None, "", *updated_keys, *(f"n{i}" for i in range(9))]
        raw_rows = [
            _to_raw_row(name, make_row(choice(keys)), n, rng)
            for n in range(2 * len(keys))
        ]
        dataset |= {f"shop_{name}": stored_rows, f"raw_{name}": raw_rows}
    return dataset


def _to_raw_row(table_name, row, record_no, rng):
    """Stringify a row, corrupt some fields, and set `received_at` close to a month boundary."""
    fields = {
        column: None if value is None else str(value) for column, value in row.items()
    }
    for field in TABLE_SCHEMAS[table_name]:
        if field.name != PRIMARY_KEYS[table_name] and rng.random() < 0.15:
            fields[field.name] = rng.choice(
                ["", "  ", *RAW_STRINGS_BY_TYPE[field.dataType.simpleString()]]
            )
    received_at = datetime(2025, 8, 1, tzinfo=UTC) + timedelta(
        hours=rng.randrange(-2, 2)
    )
    return {**fields, "record_no": record_no, "received_at": received_at}

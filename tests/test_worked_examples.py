"""Tests that compare each report with hand-calculated results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from itertools import combinations, product

import pytest

from tests.support import to_sorted_tuples, write_dataset
from tillwise.cli import discover_queries


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in values]


SHOP = {
    "shop_products": rows(
        "product_id asin category brand price launch_date",
        ("A", "B1", "Books", "X", "10.00", "2024-01-01"),
        ("B", "B1", "Toys", "X", "0.00", "2025-06-01"),
        ("C", None, None, None, "5.00", None),
        ("D", None, "Books", "Y", "10.01", "2023-01-01"),
    ),
    # The US has exactly 100 customers and the UK has 99.
    "shop_customers": rows(
        "customer_id email registration_date country gender",
        ("u", "u@example.com", "2024-05-02", "US", "Other"),
        ("v", "u@example.com", "2025-06-01", "US", None),
        ("w", "w", "2024-05-10", None, None),
        *(
            (str(n), f"{n}@example.com", None, "US" if n < 98 else "UK", None)
            for n in range(197)
        ),
    ),
    # All three categories, including null, tie on revenue.
    "shop_sales": rows(
        "sale_id product_id customer_id order_date quantity unit_price total_amount order_status",
        ("s1", "A", "u", "2024-06-01", 1, "10.00", "10.00", "completed"),
        ("s2", "A", "u", "2024-06-30", 1, "10.00", "10.00", "completed"),
        ("s2", "A", "u", "2024-06-30", 1, "10.00", "10.00", "completed"),
        ("s3", "B", "v", "2025-05-31", 3, "10.00", "30.00", "completed"),
        ("s4", "C", "u", "2025-06-01", 1, "25.00", "30.00", "completed"),
        ("s5", "a", "w", "2024-07-01", 0, "5.00", "-5.00", "cancelled"),
        ("s6", "A", None, None, 1, "10.00", None, "completed"),
        discount_amount="0.00",
        shipping_cost="0.00",
    ),
    # The first review is dated on the purchase date, and the second one day earlier.
    "shop_reviews": rows(
        "review_id product_id customer_id rating review_date verified_purchase",
        ("r1", "A", "u", 5, "2024-06-01", True),
        ("r2", "A", "u", 1, "2024-05-31", True),
        ("r3", "D", "ghost", 9, None, False),
        ("r4", None, "w", None, "2025-06-15", None),
    ),
}


def expected_cube_rows():
    cells = [("2024-06", "Books", 3), ("2025-05", "Toys", 1), ("2025-06", None, 1)]
    for grouping_flags in product([True, False], repeat=3):
        by_month, by_category, by_country = grouping_flags
        country = "US" if by_country else None
        if not by_month and not by_category:
            yield *grouping_flags, None, None, country, 5, 90, 2
            continue
        for month, category, orders in cells:
            dimensions = (
                month if by_month else None,
                category if by_category else None,
                country,
            )
            yield *grouping_flags, *dimensions, orders, 30, 1


def expected_correlations():
    """Yield the expected correlations. With two customers, each coefficient is 1, -1 or null."""
    diff_signs = {
        "total_orders": 1,
        "total_revenue": 1,
        "total_reviews": 1,
        "avg_order_value": -1,
    }
    diff_signs |= {"days_since_last_order": -1, "purchase_frequency": -1}
    diff_signs |= {"categories_purchased": 0, "brands_purchased": 0}
    for a, b in combinations(sorted(diff_signs), 2):
        yield a, b, 2, diff_signs[a] * diff_signs[b] or None


def expected_snapshots():
    for month in range(6, 18):
        snapshot_date = date(2024 + month // 12, month % 12 + 1, 1)
        yield snapshot_date, "u", 3, 30, (snapshot_date - date(2024, 6, 30)).days, 3
    yield "2025-07-01", "u", 4, 60, 30, 120 / 366
    yield "2025-06-01", "v", 1, 30, 1, 30
    yield "2025-07-01", "v", 1, 30, 31, 30


EXPECTED = {
    "invalid_rows": [
        ("invalid_email", "w", None, "w"),
        ("invalid_price", "B", 0, None),
        ("invalid_quantity", "s5", 0, None),
        ("invalid_rating", "r3", 9, None),
        ("negative_total", "s5", -5, None),
    ],
    "orphan_rows": [
        ("review_customer_orphan", "r3", "ghost"),
        ("review_product_orphan", "r4", None),
        ("sale_customer_orphan", "s6", None),
        ("sale_product_orphan", "s5", "a"),
    ],
    "repeated_keys": [
        ("asin", "B1", 2),
        ("email", "u@example.com", 2),
        ("sale_id", "s2", 2),
    ],
    "numeric_ranges": [
        ("price", 0, 10.01),
        ("quantity", 0, 3),
        ("total_amount", -5, 30),
    ],
    "value_distributions": [
        ("category", "Books", 2, 50, 1),
        ("category", "Toys", 1, 25, 2),
        ("country", "US", 100, 50, 1),
        ("country", "UK", 99, 49.5, 2),
        ("order_status", "completed", 6, 600 / 7, 1),
        ("order_status", "cancelled", 1, 100 / 7, 2),
        *(("rating", value, 1, 25, rank) for rank, value in enumerate("159", 1)),
    ],
    "dataset_profile": [
        (215, "2023-01-01", "2025-06-15", 896, 90, 18, 600 / 7)
        + (2, "US, UK", 2, 2, 0, 10.01, 5, 200 / 3)
    ],
    "readiness_gates": [
        ("consistency", "sale_before_launch", 1, False),
        ("consistency", "sale_before_registration", 1, False),
        ("consistency", "revenue_mismatch", 2, False),
        ("readiness", "negative_total", 1, False),
        ("readiness", "invalid_rating", 1, False),
        ("readiness", "null_customer", 1, False),
        ("readiness", "null_product", 0, False),
    ],
    "cleaning_change_log": [
        ("reviews", "r3", "rating", "9", "5"),
        ("reviews", "r4", "deleted", None, None),
        ("sales", "s3", "order_date", "2025-05-31", "2025-06-16"),
        ("sales", "s4", "total_amount", "30.00", "25.00"),
        ("sales", "s5", "total_amount", "-5.00", "0.00"),
        ("sales", "s6", "deleted", None, None),
    ],
    "top_categories": [
        (1, "Books", 4, 30, 5),
        (2, "Toys", 1, 30, None),
        (3, None, 1, 30, None),
    ],
    "category_preview": [
        (1, "Books", 2, 10.01, 3),
        (2, "Toys", 1, 0, 1),
        (3, None, 1, 5, 1),
    ],
    "analytics_preview": [(200, 3, 2.5, 45, 4, 2, 5)],
    "geographic_performance": [
        ("US", 100, 2, 5, 90, 18, 10_904.015, 21_808.03, "Emerging Market", 0.05, 0.9)
    ],
    "dashboard_revenue_cube": list(expected_cube_rows()),
    "verified_review_audit": [("A", 2, 2, 1, 1, 3, 5), ("D", 1, 0, 0, 0, 9, None)],
    "segment_top_products": [
        ("VIP Champions", 1, "A", "Books", 1, 30, 100),
        ("VIP Champions", 2, "C", None, 1, 30, 100),
        ("Promising", 1, "B", "Toys", 1, 30, 100),
    ],
    "cohort_retention": [
        ("2024-06-01", 0, 1, 1, 100, 30),
        ("2024-06-01", 12, 1, 1, 100, 30),
        ("2025-05-01", 0, 1, 1, 100, 30),
    ],
    "customer_monthly_snapshots": list(expected_snapshots()),
    "rfm_segment_migration": [
        ("VIP Champions", "VIP Champions", 1, 30, 100),
        ("Inactive", "Promising", 1, 30, 100),
    ],
    "clv_backtest": [("Bronze", 1, 360, 30, 330)],
    "feature_correlations": list(expected_correlations()),
    "customer_activation": [
        ("2024-05-01", 2, 1, 1, 1, 50),
        ("2025-06-01", 1, 1, 1, 1, 100),
        (None, 197, 0, 0, 0, 0),
    ],
    # The inactivity gaps are 29, 336 and 30 days for customer u, and 31 days for customer v.
    "return_after_silence": [
        (30, 2, 1, 50),
        *((days, 1, 1, 100) for days in (60, 90, 180, 270)),
        (365, 0, 0, None),
    ],
    "segment_demographics": [
        ("age_group", 2, 0, 0, None),
        ("country", 2, 0, 0, None),
        ("gender", 2, 2, 1, 1),
    ],
    "legacy_product_reconciliation": [
        ("A", 4, 30, 4, 2, 8, 60, 8, 8),
        ("B", 1, 30, 3, 0, 1, 30, 3, 0),
        ("C", 1, 30, 1, 0, 1, 30, 1, 0),
        ("D", 0, 0, 0, 1, 0, 0, 0, 1),
    ],
    "legacy_top_categories": [
        (1, "Books", 8, 60, 3),
        (2, "Toys", 1, 30, None),
        (3, None, 1, 30, None),
    ],
    "legacy_category_preview": [
        (1, "Books", 5, 10, 3),
        (2, "Toys", 1, 0, 1),
        (3, None, 1, 5, 1),
    ],
    "legacy_customer_preview": [(200, 3, 3.4, 54)],
    "legacy_country_value": [("US", 90, 54, 270)],
    "legacy_registration_check": [],
    "legacy_lifetime_value": [
        ("u", 24, 178.03, "Basic"),
        ("v", 24, 21_630, "Platinum"),
    ],
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    data_dir = write_dataset(tmp_path_factory.mktemp("worked"), **SHOP)
    queries = discover_queries()
    with ThreadPoolExecutor(6) as pool:
        return {
            n: pool.submit(lambda q: to_sorted_tuples(q(spark, data_dir)), queries[n])
            for n in EXPECTED
        }


def normalize_rows(records):
    def format_value(value):
        return (
            f"{value:.6f}" if isinstance(value, int | float | Decimal) else str(value)
        )

    return sorted(tuple(map(format_value, row)) for row in records)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(answers, name):
    assert normalize_rows(answers[name].result()) == normalize_rows(EXPECTED[name])

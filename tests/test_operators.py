"""Operator tests for hand-computed results and for options and code paths the default queries skip."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import TINY_AS_OF_DATE
from tests.support import (
    assert_tables_equal,
    make_df,
    sql,
    to_sorted_tuples,
    write_dataset,
)
from tillwise.operators import (
    cross_sell,
    deliveries,
    features,
    lifetime_value,
    products,
    profiling,
    quality,
    repairs,
    trends,
    variety,
)
from tillwise.queries import dashboards, reports
from tillwise.queries import customers as customer_queries
from tillwise.schemas import REVIEWS_SCHEMA, to_string_schema
from tillwise.sources.dataset import read_shop


@pytest.fixture
def tiny(spark, tiny_dir):
    return read_shop(spark, tiny_dir)


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_quality_checks_detect_seeded_violations(tiny):
    assert ids(quality.find_sales_before_launch(tiny.sales, tiny.products)) == ["S3"]
    assert ids(quality.revenue_mismatches(tiny.sales)) == ["S3"]
    assert ids(quality.revenue_mismatches(tiny.sales, Decimal(0))) == ["S1", "S3"]
    assert ids(
        quality.find_purchases_before_registration(tiny.sales, tiny.customers)
    ) == ["U1", "U2"]
    assert ids(
        quality.find_purchases_before_registration(tiny.sales, tiny.customers, True)
    ) == ["U1"]


def test_customer_feature_values_and_defaults(tiny):
    columns = [
        "total_orders",
        "total_revenue",
        "days_since_last_order",
        "purchase_frequency",
    ]
    assert to_sorted_tuples(
        features.customer_features(tiny, TINY_AS_OF_DATE).select(
            "customer_id", *columns
        )
    ) == [
        ("U1", 2, Decimal("295.01"), 84, 60 / 90),
        ("U2", 1, Decimal("30.00"), 142, 30.0),
        ("U3", 0, Decimal("0.00"), 9999, 0.0),
    ]


@pytest.mark.parametrize(
    "min_lifetime_days, one_time_buyer",
    [(1, (10_800, "Platinum")), (30, (360, "Basic"))],
)
def test_lifetime_values(tiny, min_lifetime_days, one_time_buyer):
    active_df = features.active_customers(
        tiny.customers, tiny.sales, TINY_AS_OF_DATE, min_lifetime_days
    )
    clv_df = lifetime_value.with_lifetime_value(active_df)
    assert to_sorted_tuples(
        clv_df.select("customer_id", "predicted_clv", "clv_tier")
    ) == [
        ("U1", Decimal("2360.08"), "Gold"),
        ("U2", *one_time_buyer),
    ]


def test_sales_reviews_join_fanout_inflates_only_legacy_totals(tiny):
    reconciled_df = products.reconcile_legacy_totals(
        tiny.products, tiny.sales, tiny.reviews
    )
    assert to_sorted_tuples(reconciled_df)[0] == (
        "P1",
        2,
        Decimal("295.01"),
        3,
        3,
        6,
        Decimal("885.03"),
        9,
        6,
    )


def test_mom_growth_skips_months_without_sales(tiny):
    months = (
        trends.monthly_trends(tiny.sales, tiny.products).orderBy("month_date").collect()
    )
    assert [(month.year_month, month.revenue_mom_growth) for month in months] == [
        ("2024-01", None),
        ("2024-02", pytest.approx(-68.42, abs=0.01)),
        ("2024-04", pytest.approx(566.67, abs=0.01)),
    ]


def test_cast_to_schema_can_leave_numbers_null_and_fill_text(spark):
    raw_df = make_df(
        spark, to_string_schema(REVIEWS_SCHEMA), [{"rating": "five", "review_text": ""}]
    )
    typed_df = deliveries.cast_to_schema(
        raw_df, REVIEWS_SCHEMA, fill=None, missing_text="nan"
    )
    assert to_sorted_tuples(typed_df.select("rating", "review_text")) == [(None, "nan")]


def test_cast_to_schema_parses_additional_date_patterns(spark):
    date_strings = ["2025-07-14", " 14/07/2025", "30/02/2025", "14/07/2025 and more"]
    raw_df = make_df(
        spark,
        to_string_schema(REVIEWS_SCHEMA),
        [{"review_date": text} for text in date_strings],
    )
    typed_df = deliveries.cast_to_schema(
        raw_df, REVIEWS_SCHEMA, date_patterns=["dd/MM/yyyy"]
    )
    assert [row.review_date for row in typed_df.collect()] == [
        date(2025, 7, 14)
    ] * 2 + [None] * 2


def test_nan_counts_as_missing_only_in_float_columns(spark):
    df = spark.createDataFrame(
        [(float("nan"), "nan"), (None, "")], "a double, b string"
    )
    actual = profiling.completeness({"t": df}).select("column_name", "missing_count")
    assert to_sorted_tuples(actual) == [("a", 2), ("b", 0)]


def test_repairs_are_idempotent(spark, awkward_dir):
    shop = read_shop(spark, awkward_dir)
    for df, repair in [
        (shop.sales, lambda sales: repairs.fix_prelaunch_sales(sales, shop.products)),
        (
            shop.customers,
            lambda customers: repairs.fix_registration_dates(customers, shop.sales),
        ),
        (shop.sales, repairs.fix_revenue_totals),
        (shop.sales, repairs.fix_negative_totals),
        (shop.reviews, repairs.clamp_ratings),
    ]:
        assert (
            to_sorted_tuples(repair(repair(df)))
            == to_sorted_tuples(repair(df))
            != to_sorted_tuples(df)
        )


def test_reconciliation_scopes_match_extract_revenue(spark, awkward_dir):
    reconciliation_df = dashboards.revenue_reconciliation(spark, awkward_dir)
    revenue_by_scope = dict(
        to_sorted_tuples(reconciliation_df.select("scope_name", "covered_revenue"))
    )
    for scope, statement, amount_col in [
        ("rfm_summary", customer_queries.RFM_SUMMARY_SQL, "total_segment_revenue"),
        ("product_performance", dashboards.PRODUCT_PERFORMANCE_SQL, "total_revenue"),
        ("monthly_trends", dashboards.MONTHLY_TRENDS_SQL, "monthly_revenue"),
        ("sales_mart_full", dashboards.SALES_MART_FULL_SQL, "total_amount"),
        (
            "geographic_performance",
            dashboards.GEOGRAPHIC_PERFORMANCE_SQL,
            "total_revenue",
        ),
    ]:
        total = sql(awkward_dir, f"SELECT sum({amount_col}) FROM ({statement})")
        assert to_sorted_tuples(total) == [(revenue_by_scope[scope],)]


def test_variety_is_unchanged_when_labels_exceed_bitmask_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(variety, "MAX_ENCODED_LABELS", 5)
    expected = sql(awkward_dir, customer_queries.CUSTOMER_FEATURES_SQL)
    assert_tables_equal(
        customer_queries.customer_features(spark, awkward_dir), expected
    )


def write_basket_dataset(data_dir, baskets):
    catalogue = sorted({item for basket in baskets for item in basket})
    return write_dataset(
        data_dir,
        shop_products=[{"product_id": f"p{item:04}"} for item in catalogue],
        shop_customers=[{"customer_id": f"c{buyer}"} for buyer in range(len(baskets))],
        shop_sales=[
            {
                "customer_id": f"c{buyer}",
                "product_id": f"p{item:04}",
                "order_status": "completed",
            }
            for buyer, basket in enumerate(baskets)
            for item in basket
        ],
    )


@pytest.mark.parametrize(
    "long_basket, max_resellers", [(0, 70), (7, 64), (12, 2), (200, 64)]
)
def test_cross_sell_is_exact_with_many_large_baskets(
    spark, tmp_path, monkeypatch, long_basket, max_resellers
):
    for name, size in {
        "BASKET_BLOCK": 8,
        "MASK_BLOCK": 16,
        "PRODUCT_BLOCK": 32,
    }.items():
        monkeypatch.setattr(cross_sell, name, size)
    rng = random.Random(long_basket)
    basket_sizes = [110, 70, 60, 30, 30, 20, 15, 13, 12, 8, 7] + [1, 2, 3, 4] * 15
    data_dir = write_basket_dataset(
        tmp_path, [rng.sample(range(120), size) for size in basket_sizes]
    )
    actual = cross_sell.cross_sell_pairs(
        read_shop(spark, data_dir), 5, long_basket, max_resellers
    )
    assert_tables_equal(actual, sql(data_dir, reports.CROSS_SELL_PAIRS_SQL))


def test_pair_count_grows_at_most_linearly_with_catalogue_given_many_resellers(
    spark, tmp_path, monkeypatch
):
    pair_counts = {300: 0, 600: 0}

    def track_pair_count(make_pairs):
        def wrapper(*args):
            pairs_df = make_pairs(*args)
            pair_counts[catalogue_size] += pairs_df.count()
            return pairs_df

        return wrapper

    for name in ("_pair_in_blocks", "_best_by_resellers"):
        monkeypatch.setattr(
            cross_sell, name, track_pair_count(getattr(cross_sell, name))
        )
    rng = random.Random(0)
    for catalogue_size in pair_counts:
        basket_sizes = [catalogue_size * 7 // 10] * 24 + [3] * (catalogue_size // 3)
        baskets = [rng.sample(range(catalogue_size), size) for size in basket_sizes]
        data_dir = write_basket_dataset(tmp_path / str(catalogue_size), baskets)
        expected = sql(data_dir, reports.CROSS_SELL_PAIRS_SQL)
        assert_tables_equal(reports.cross_sell_pairs(spark, data_dir), expected)
    assert pair_counts[600] <= 2 * pair_counts[300] <= 10 * 600

"""Per-customer spend, recency, review, product diversity and purchase frequency features.

Only completed sales are counted, and a customer with at least one is considered active. Fact
tables are aggregated to one row per customer before joining to the customer table, so
high-volume customers do not skew the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum, zero_if_null, safe_divide
from tillwise.functions.rules import is_completed
from tillwise.operators import variety
from tillwise.operators.joins import join_dimensions
from tillwise.schemas import Shop

DAYS_PER_MONTH = 30
# Default recency for customers with no dated purchase.
NO_ORDER_RECENCY_DAYS = 9999

PROFILE_COLUMNS = (
    "customer_id",
    "customer_code",
    "first_name",
    "last_name",
    "email",
    "country",
    "age_group",
    "gender",
    "registration_date",
)
MEASURE_COLUMNS = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "total_reviews",
    "avg_rating_given",
    "categories_purchased",
    "brands_purchased",
    "customer_lifetime_days",
    "purchase_frequency",
)


def completed(sales: DataFrame, *columns: str) -> DataFrame:
    """Filter to completed sales and select the given columns."""
    return sales.filter(is_completed()).select(*columns)


def filter_shop_before(shop: Shop, cutoff_date: date) -> Shop:
    """Filter the shop's sales and reviews to those dated strictly before `cutoff_date`."""
    return shop._replace(
        sales=shop.sales.filter(F.col("order_date") < cutoff_date),
        reviews=shop.reviews.filter(F.col("review_date") < cutoff_date),
    )


def order_aggregates() -> list[Column]:
    """Return aggregate expressions for order counts, revenue and first and last order dates.

    `priced_orders` counts orders with a non-null total and is the denominator for exact means.
    """
    return [
        F.count("*").alias("total_orders"),
        F.count("total_amount").alias("priced_orders"),
        money_sum("total_amount").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def order_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up partial `order_aggregates` results."""
    return [
        F.sum("total_orders").alias("total_orders"),
        F.sum("priced_orders").alias("priced_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ]


def recency(last_order_date: Column | str, as_of: Column | date) -> Column:
    """Return the days from the last order to `as_of`, or `NO_ORDER_RECENCY_DAYS` if null."""
    return F.coalesce(
        F.datediff(F.lit(as_of), last_order_date), F.lit(NO_ORDER_RECENCY_DAYS)
    )


def with_value_and_recency(totals: DataFrame, as_of: date) -> DataFrame:
    """Add `avg_order_value` and `days_since_last_order` to order totals."""
    return totals.withColumns(
        {
            "avg_order_value": zero_if_null(
                safe_divide("total_revenue", "priced_orders")
            ),
            "days_since_last_order": recency("last_order_date", as_of),
        }
    )


def with_order_frequency(totals: DataFrame, min_lifetime_days: int = 1) -> DataFrame:
    """Add customer lifetime (days from first to last order, inclusive) and orders per 30 days.

    A single order has a one-day lifetime, which yields 30 orders per month. Increase
    `min_lifetime_days` to dampen this effect.
    """
    span_days = F.datediff("last_order_date", "first_order_date") + 1
    lifetime_days = F.when(span_days < min_lifetime_days, min_lifetime_days).otherwise(
        span_days
    )
    frequency = zero_if_null(
        safe_divide(F.col("total_orders") * DAYS_PER_MONTH, lifetime_days)
    )
    return totals.withColumns(
        {"customer_lifetime_days": lifetime_days, "purchase_frequency": frequency}
    )


def with_measures(
    customer_totals: DataFrame, as_of: date, min_lifetime_days: int = 1
) -> DataFrame:
    """Add order value, recency and frequency to customers joined to their order totals.

    First and last order dates fall back to the registration date for customers with no dated orders.
    """
    filled_dates = {
        name: F.coalesce(name, "registration_date")
        for name in ("first_order_date", "last_order_date")
    }
    enriched_totals = with_value_and_recency(customer_totals, as_of).withColumns(
        filled_dates
    )
    return with_order_frequency(enriched_totals, min_lifetime_days)


def customer_order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate completed sales per customer ID, including unknown IDs. Supports streaming."""
    orders = completed(sales, "customer_id", "order_date", "total_amount")
    customer_orders = orders.filter(F.col("customer_id").isNotNull())
    return customer_orders.groupBy("customer_id").agg(*order_aggregates())


def customer_sales_stats(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute orders, revenue and recency per customer ID, including unknown IDs. Supports streaming."""
    return with_value_and_recency(customer_order_totals(sales), as_of).select(
        "customer_id",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
    )


def customer_review_stats(reviews: DataFrame) -> DataFrame:
    """Compute the review count and average rating given per customer ID."""
    return (
        reviews.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_reviews"),
            F.avg("rating").alias("avg_rating_given"),
        )
    )


def join_product_labels(
    sales: DataFrame,
    product_labels: DataFrame,
    how: str = "left",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join completed sales with a non-null customer ID to `product_labels` using `join_dimensions`."""
    orders = completed(sales, "customer_id", "product_id", "order_date", "total_amount")
    customer_orders = orders.filter(F.col("customer_id").isNotNull())
    return join_dimensions(
        customer_orders, {"product_id": product_labels}, how, typical
    )


def customer_product_diversity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct categories and brands for each customer ID that bought a known product."""
    strategy = variety.choose_distinct_count_strategy(products)
    purchases = join_product_labels(sales, strategy.per_product(products), "inner")
    return purchases.groupBy("customer_id").agg(*strategy.counts)


def active_customers(
    customers: DataFrame, sales: DataFrame, as_of: date, min_lifetime_days: int = 1
) -> DataFrame:
    """Return active customers with the features that do not depend on products or reviews."""
    customer_totals = customers.join(customer_order_totals(sales), "customer_id")
    return with_measures(customer_totals, as_of, min_lifetime_days)


def customer_features(shop: Shop, as_of: date, min_lifetime_days: int = 1) -> DataFrame:
    """Compute all features for every customer, scanning sales and reviews once each."""
    strategy = variety.choose_distinct_count_strategy(shop.products)
    purchases = join_product_labels(shop.sales, strategy.per_product(shop.products))
    totals = purchases.groupBy("customer_id").agg(*order_aggregates(), *strategy.counts)
    customers = with_review_stats(shop.customers, shop.reviews)
    features = build_features_from_totals(customers, totals, as_of, min_lifetime_days)
    return features.select(*PROFILE_COLUMNS, *MEASURE_COLUMNS, "priced_orders")


def with_review_stats(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the `customer_review_stats` columns, which are null for customers with no reviews."""
    return customers.join(customer_review_stats(reviews), "customer_id", "left")


def build_features_from_totals(
    customers: DataFrame, totals: DataFrame, as_of: date, min_lifetime_days: int = 1
) -> DataFrame:
    """Build customer features from pre-aggregated totals.

    `customers` is the output of `with_review_stats`. `totals` holds the `order_aggregates` columns
    and the `variety` distinct counts.
    """
    zero_fill_columns = (
        "total_orders",
        "priced_orders",
        "total_revenue",
        "total_reviews",
        "avg_rating_given",
        "categories_purchased",
        "brands_purchased",
    )
    customer_totals = customers.join(totals, "customer_id", "left").withColumns(
        {name: zero_if_null(name) for name in zero_fill_columns}
    )
    return with_measures(customer_totals, as_of, min_lifetime_days)

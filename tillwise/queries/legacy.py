"""Legacy report metrics, for reconciling historical dashboards with current ones.

Most legacy reports joined sales, reviews and customers before aggregating, and the join fan-out
inflates or reweights the results. The SQL here reproduces those joins; the DataFrame queries
derive the same metrics from per-key aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import (
    features,
    lifetime_value,
    marts,
    products,
    quality,
    reports,
)
from tillwise.queries import REPORT_DATE
from tillwise.queries import sql_parts as sql
from tillwise.queries.dashboards import PRODUCT_PERFORMANCE_SQL
from tillwise.queries.quality import PURCHASES_BEFORE_REGISTRATION_SQL
from tillwise.sources.dataset import read_shop


def legacy_product_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correct product totals with legacy totals inflated by sales-review join fan-out."""
    shop = read_shop(spark, data_dir)
    return products.reconcile_legacy_totals(shop.products, shop.sales, shop.reviews)


LEGACY_PRODUCT_RECONCILIATION_SQL = f"""
SELECT product_id, total_sales_count, total_revenue, units_sold, review_count,
    count(sale_id) AS legacy_sales_count,
    coalesce(sum(total_amount), 0)::DECIMAL(32, 2) AS legacy_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS legacy_units_sold,
    count(review_id) AS legacy_review_count
FROM ({PRODUCT_PERFORMANCE_SQL})
LEFT JOIN {sql.COMPLETED_SALES} USING (product_id) LEFT JOIN shop_reviews USING (product_id)
GROUP BY ALL"""


def legacy_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top categories with sales multiplied by review count and ratings weighted by sales."""
    shop = read_shop(spark, data_dir)
    return reports.top_categories(shop.products, shop.sales, shop.reviews, legacy=True)


LEGACY_TOP_CATEGORIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, category NULLS LAST))::INT AS category_rank, *
FROM (
    SELECT category, count(*) AS total_sales,
        coalesce(sum(total_amount), 0)::DECIMAL(32, 2) AS revenue, avg(rating) AS avg_rating
    FROM {sql.COMPLETED_SALES} JOIN shop_products USING (product_id)
    LEFT JOIN shop_reviews USING (product_id) GROUP BY category)
QUALIFY category_rank <= 5"""


def legacy_category_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category preview with each product counted once per sales row."""
    shop = read_shop(spark, data_dir)
    return reports.category_preview(shop.products, shop.sales, legacy=True)


LEGACY_CATEGORY_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_sales DESC, category NULLS LAST))::INT AS category_rank, *
FROM (
    SELECT category, count(*) AS product_count,
        {sql.rounded_mean("price", half_even=False)}::DECIMAL(12, 2) AS avg_price,
        count(DISTINCT sale_id) AS total_sales
    FROM shop_products LEFT JOIN shop_sales USING (product_id) GROUP BY category)
QUALIFY category_rank <= 5"""


def legacy_customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer preview with each customer weighted by their sales row count."""
    shop = read_shop(spark, data_dir)
    return reports.customer_preview(shop.customers, shop.sales, legacy=True)


LEGACY_CUSTOMER_PREVIEW_SQL = f"""
SELECT (SELECT count(*) FROM shop_customers) AS total_customers,
    (SELECT count(*) FROM shop_customers SEMI JOIN shop_sales USING (customer_id))
        AS purchasing_customers,
    {sql.rounded_mean("total_orders", 1, half_even=False)} AS avg_orders_per_customer,
    {sql.rounded_mean("total_revenue", half_even=False)} AS avg_customer_value
FROM {sql.active_customers()} JOIN shop_sales USING (customer_id)"""


def legacy_country_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value per country as each customer's revenue counted once per order."""
    shop = read_shop(spark, data_dir)
    clv_df = shop.customers.join(
        features.customer_order_totals(shop.sales), "customer_id", "left"
    ).withColumn("lifetime_value", F.col("total_revenue"))
    countries_df = marts.geographic_performance(clv_df, legacy=True)
    return countries_df.select(
        "country", "total_revenue", "avg_customer_clv", "total_clv"
    )


LEGACY_COUNTRY_VALUE_SQL = f"""
SELECT country, {sql.total("total_amount")} AS total_revenue,
    coalesce(avg(spent), 0) AS avg_customer_clv,
    coalesce(sum(spent), 0)::DECIMAL(32, 2) AS total_clv
FROM shop_customers LEFT JOIN (
    SELECT *, coalesce(sum(total_amount) OVER (PARTITION BY customer_id), 0) AS spent
    FROM {sql.COMPLETED_SALES}) USING (customer_id)
GROUP BY country HAVING count(DISTINCT customer_id) >= 100"""


def legacy_registration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases before registration, excluding customers with a null in any column."""
    shop = read_shop(spark, data_dir)
    return quality.find_purchases_before_registration(
        shop.sales, shop.customers, legacy=True
    )


LEGACY_REGISTRATION_CHECK_SQL = f"""
FROM ({PURCHASES_BEFORE_REGISTRATION_SQL})
SEMI JOIN (FROM shop_customers WHERE COLUMNS(*) IS NOT NULL) USING (customer_id)"""


def legacy_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute churn-adjusted lifetime values with churn probability fixed at zero.

    This reproduces the legacy behavior, where churn scores were never passed to the calculation.
    """
    shop = read_shop(spark, data_dir)
    active_df = features.active_customers(shop.customers, shop.sales, as_of)
    zero_churn_df = active_df.withColumn("churn_probability", F.lit(0.0))
    clv_df = lifetime_value.with_lifetime_value(
        zero_churn_df, lifetime_value.remaining_months_by_churn_risk()
    )
    return clv_df.select(
        "customer_id", "predicted_lifetime_months", "total_clv", "clv_tier"
    )


LEGACY_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, predicted_lifetime_months, total_clv, clv_tier
FROM {sql.with_lifetime_value(sql.active_customers(), months_if_long_silent=12)}"""

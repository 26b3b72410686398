"""Dashboard extracts and their supporting summary and reconciliation tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import features, lifetime_value, marts, trends
from tillwise.plans import analytics, export, incremental
from tillwise.queries import REPORT_DATE
from tillwise.queries import sql_parts as sql
from tillwise.queries.customers import CUSTOMER_LIFETIME_VALUE_SQL
from tillwise.queries.loading import MERGE_SALES_DELIVERIES_SQL
from tillwise.scratch import new_scratch_path
from tillwise.sources.dataset import read_raw_table, read_shop
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse


def _export_to_scratch(df: DataFrame, extract_name: str) -> DataFrame:
    return export.write_extract(
        df, new_scratch_path(df.sparkSession, "extracts"), extract_name
    )


def customer_mart(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the customer extract with value tier, risk band, value at risk and action priority."""
    shop = read_shop(spark, data_dir)
    segments_df = analytics.analyse(shop, as_of).segments()
    return _export_to_scratch(
        marts.customer_mart(shop.customers, segments_df), "customers_analysis"
    )


def sales_mart_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write completed sales with product, customer and calendar columns, partitioned by month."""
    return export.publish_sales_by_month(
        read_shop(spark, data_dir), new_scratch_path(spark, "sales")
    )


SALES_MART_FULL_SQL = f"""
SELECT sale_id, customer_id, product_id, order_date, quantity, unit_price, total_amount,
    discount_amount, payment_method, order_status, title AS product_name, category, subcategory,
    brand, price AS product_list_price, country AS customer_country,
    age_group AS customer_age_group,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    quarter(order_date)::INT AS order_quarter,
    (total_amount - discount_amount)::DECIMAL(22, 2) AS net_revenue,
    {sql.divide_and_round("10000 * discount_amount * sign(total_amount)", "100 * abs(total_amount)")}
        AS discount_percentage,
    strftime(order_date, '%Y-%m') AS year_month
FROM {sql.COMPLETED_SALES} JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
"""


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales extract, limited to the latest 100,000 rows of `sales_mart_full`."""
    return _export_to_scratch(
        marts.latest_sales(read_shop(spark, data_dir)), "sales_transactions"
    )


SALES_MART_SQL = (
    f"{SALES_MART_FULL_SQL} ORDER BY order_date DESC NULLS LAST, sale_id LIMIT 100000"
)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product extract with sales and review metrics and performance and rating bands."""
    shop = read_shop(spark, data_dir)
    performance_df = marts.product_performance(shop.products, shop.sales, shop.reviews)
    return _export_to_scratch(performance_df, "product_performance")


PRODUCT_PERFORMANCE_SQL = f"""
WITH sold AS (
    SELECT product_id, count(sale_id) AS total_sales_count,
        {sql.total("total_amount")} AS total_revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(avg(total_amount), 0) AS avg_sale_amount,
        count(DISTINCT customer_id) AS unique_customers
    FROM shop_products LEFT JOIN {sql.COMPLETED_SALES} USING (product_id) GROUP BY product_id),
rated AS (
    SELECT product_id, count(review_id) AS review_count, coalesce(avg(rating), 0) AS avg_rating
    FROM shop_products LEFT JOIN shop_reviews USING (product_id) GROUP BY product_id)
SELECT product_id, title AS product_name, category, subcategory, brand, price AS list_price,
    launch_date, total_sales_count, total_revenue, units_sold, avg_sale_amount, unique_customers,
    review_count, avg_rating,
    CASE WHEN total_revenue >= 100000 THEN 'Top Performer'
        WHEN total_revenue >= 50000 THEN 'High Performer'
        WHEN total_revenue >= 10000 THEN 'Medium Performer'
        WHEN total_revenue > 0 THEN 'Low Performer' ELSE 'No Sales' END AS performance_category,
    {sql.rating_band("avg_rating")} AS rating_category
FROM shop_products JOIN sold USING (product_id) JOIN rated USING (product_id)"""


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly extract with sales volume, revenue by category and growth."""
    shop = read_shop(spark, data_dir)
    return _export_to_scratch(
        trends.monthly_trends(shop.sales, shop.products), "monthly_trends"
    )


MONTHLY_TRENDS_SQL = sql.monthly_trends("shop_sales")


def incremental_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trends after incrementally applying all sales deliveries."""
    raw_sales_df = read_raw_table(spark, data_dir, "sales")
    return incremental.update_monthly_trends(
        Warehouse.temporary(spark, data_dir), raw_sales_df
    )


INCREMENTAL_MONTHLY_TRENDS_SQL = sql.monthly_trends(f"({MERGE_SALES_DELIVERIES_SQL})")


def geographic_performance(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the country extract using recency-based lifetime values, which require no model."""
    shop = read_shop(spark, data_dir)
    order_totals_df = features.customer_order_totals(shop.sales)
    customer_totals_df = shop.customers.join(order_totals_df, "customer_id", "left")
    clv_df = lifetime_value.with_lifetime_value(
        features.with_measures(customer_totals_df, as_of)
    )
    countries_df = marts.geographic_performance(
        clv_df.withColumn("lifetime_value", F.col("total_clv"))
    )
    return _export_to_scratch(countries_df, "geographic_performance")


GEOGRAPHIC_PERFORMANCE_SQL = f"""
WITH sold AS (
    SELECT country, count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT customer_id) FILTER (sale_id IS NOT NULL) AS active_customers,
        count(sale_id) AS total_orders, {sql.total("total_amount")} AS total_revenue,
        coalesce(avg(total_amount), 0) AS avg_order_value
    FROM shop_customers LEFT JOIN {sql.COMPLETED_SALES} USING (customer_id) GROUP BY country),
valued AS (
    SELECT country AS home, coalesce(avg(total_clv), 0) AS avg_customer_clv,
        {sql.total("total_clv")} AS total_clv
    FROM shop_customers LEFT JOIN ({CUSTOMER_LIFETIME_VALUE_SQL}) USING (customer_id)
    GROUP BY country)
SELECT * EXCLUDE (home),
    CASE WHEN total_revenue >= 1000000 THEN 'Top Market'
        WHEN total_revenue >= 500000 THEN 'Major Market'
        WHEN total_revenue >= 100000 THEN 'Growth Market' ELSE 'Emerging Market' END
        AS market_category,
    {sql.divide_and_round("total_orders", "total_customers")} AS orders_per_customer,
    {sql.divide_and_round("total_revenue", "total_customers")} AS revenue_per_customer
FROM sold JOIN valued ON country IS NOT DISTINCT FROM home WHERE total_customers >= 100"""


def export_marts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write all five extracts and return a summary of each."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.table(SEGMENTS_TABLE).replace(
        analytics.analyse(warehouse.shop(), as_of).segments()
    )
    return export.export_marts(warehouse, new_scratch_path(spark, "extracts")).drop(
        "error"
    )


def dashboard_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, revenue and distinct customers over month, category and country."""
    return marts.revenue_cube(read_shop(spark, data_dir))


DASHBOARD_REVENUE_CUBE_SQL = f"""
SELECT grouping(year_month) = 0 AS by_month, grouping(category) = 0 AS by_category,
    grouping(customer_country) = 0 AS by_country,
    year_month, category, customer_country AS country, count(*) AS order_count,
    {sql.total("total_amount")} AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM ({SALES_MART_FULL_SQL})
GROUP BY CUBE (year_month, category, customer_country) HAVING count(*) > 0"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile extract totals by reporting the revenue each extract includes and excludes."""
    return marts.revenue_reconciliation(read_shop(spark, data_dir))


_KNOWN_CUSTOMER = "customer_id IN (SELECT customer_id FROM shop_customers)"
_KNOWN_PRODUCT = "product_id IN (SELECT product_id FROM shop_products)"

REVENUE_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{scope}' AS scope_name,
        count(*) FILTER (covered) AS covered_sales,
        {sql.total("if(covered, total_amount, 0)")} AS covered_revenue,
        count(*) FILTER (NOT covered) AS omitted_sales,
        {sql.total("if(covered, 0, total_amount)")} AS omitted_revenue
    FROM (SELECT *, ({condition}) IS TRUE AS covered FROM {sql.COMPLETED_SALES})"""
    for scope, condition in {
        "all_completed": "true",
        "rfm_summary": _KNOWN_CUSTOMER,
        "product_performance": _KNOWN_PRODUCT,
        "monthly_trends": f"{_KNOWN_PRODUCT} AND order_date IS NOT NULL",
        "sales_mart_full": f"{_KNOWN_PRODUCT} AND {_KNOWN_CUSTOMER}",
        "geographic_performance": """customer_id IN (
            SELECT customer_id FROM shop_customers
            QUALIFY count(*) OVER (PARTITION BY country) >= 100)""",
    }.items()
)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category for each month, trailing quarter and trailing year."""
    shop = read_shop(spark, data_dir)
    return trends.approx_trailing_buyers(shop.sales, shop.products)

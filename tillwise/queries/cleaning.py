"""Queries for individual data repairs and the cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import repairs
from tillwise.plans import cleaning
from tillwise.queries import sql_parts as sql
from tillwise.sources.dataset import read_shop, read_table
from tillwise.sources.warehouse import Warehouse

_FOREIGN_KEYS_NOT_NULL = "customer_id IS NOT NULL AND product_id IS NOT NULL"
_EXPECTED_TOTAL_CAST = f"try_cast({sql.EXPECTED_TOTAL} AS DECIMAL(12, 2))"


def _fix_order_dates_sql(sales_table: str) -> str:
    return f"""
SELECT s.* REPLACE (if(order_date < launch_date, launch_date + 15, order_date) AS order_date)
FROM {sales_table} s LEFT JOIN shop_products p ON s.product_id = p.product_id"""


def _fix_totals_sql(sales_table: str) -> str:
    return f"""
SELECT * REPLACE (
    coalesce(if({sql.IS_TOTAL_MISMATCH}, {_EXPECTED_TOTAL_CAST}, NULL), total_amount) AS total_amount)
FROM {sales_table}"""


def _fix_registrations_sql(sales_table: str) -> str:
    return f"""
SELECT c.* REPLACE (
    if(registration_date > first_sale, first_sale - 10, registration_date) AS registration_date)
FROM shop_customers c
LEFT JOIN (SELECT customer_id AS buyer, min(order_date) AS first_sale FROM {sales_table} GROUP BY ALL)
    ON buyer = customer_id"""


def fix_prelaunch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, moving order dates before the product launch to 15 days after it."""
    shop = read_shop(spark, data_dir)
    return repairs.fix_prelaunch_sales(shop.sales, shop.products)


FIX_PRELAUNCH_SALES_SQL = _fix_order_dates_sql("shop_sales")


def fix_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers, moving registration dates after the first sale to 10 days before it."""
    shop = read_shop(spark, data_dir)
    return repairs.fix_registration_dates(shop.customers, shop.sales)


FIX_REGISTRATION_DATES_SQL = _fix_registrations_sql("shop_sales")


def fix_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, recomputing mismatched totals from their component columns."""
    return repairs.fix_revenue_totals(read_table(spark, data_dir, "sales"))


FIX_REVENUE_TOTALS_SQL = _fix_totals_sql("shop_sales")


def quick_fix_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales with a null customer or product ID, and make negative totals positive."""
    return repairs.apply_quick_repairs(read_shop(spark, data_dir)).sales


QUICK_FIX_SALES_SQL = f"""
SELECT * REPLACE (abs(total_amount) AS total_amount) FROM shop_sales WHERE {_FOREIGN_KEYS_NOT_NULL}"""


def quick_fix_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with a null customer or product ID, and clamp ratings to the 1-5 range."""
    return repairs.apply_quick_repairs(read_shop(spark, data_dir)).reviews


QUICK_FIX_REVIEWS_SQL = f"""
SELECT * REPLACE (CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating)
FROM shop_reviews WHERE {_FOREIGN_KEYS_NOT_NULL}"""


def quick_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quick cleaning job and return its change counts and analytics readiness flag."""
    return cleaning.quick_cleaning(Warehouse.temporary(spark, data_dir))[
        cleaning.QUICK_REPORT_TABLE
    ]


QUICK_CLEANING_SQL = f"""
WITH sales AS ({QUICK_FIX_SALES_SQL}), reviews AS ({QUICK_FIX_REVIEWS_SQL})
SELECT (SELECT count(*) FROM shop_sales WHERE total_amount < 0) AS totals_flipped,
    (SELECT count(*) FROM shop_reviews WHERE rating NOT BETWEEN 1 AND 5) AS ratings_clamped,
    (SELECT count(*) FROM shop_sales WHERE NOT ({_FOREIGN_KEYS_NOT_NULL})) AS sales_deleted,
    (SELECT count(*) FROM shop_reviews WHERE NOT ({_FOREIGN_KEYS_NOT_NULL})) AS reviews_deleted,
    (SELECT count(*) FROM sales) AS sales_kept,
    (SELECT count(*) FROM reviews) AS reviews_kept,
    (SELECT {sql.total("total_amount")} FROM sales WHERE order_status = 'completed')
        AS completed_revenue,
    (SELECT {sql.rounded_mean("rating", half_even=False)}::DECIMAL(12, 2) FROM reviews)
        AS avg_rating,
    NOT EXISTS (FROM sales WHERE total_amount < 0 OR NOT ({_FOREIGN_KEYS_NOT_NULL}))
        AND NOT EXISTS (FROM reviews WHERE rating NOT BETWEEN 1 AND 5) AS ready"""


def full_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and return its change counts, validation result and statistics."""
    return cleaning.full_cleaning(Warehouse.temporary(spark, data_dir))


FULL_CLEANING_SQL = f"""
WITH redated AS ({_fix_order_dates_sql("shop_sales")}), sales AS ({_fix_totals_sql("redated")}),
    customers AS ({_fix_registrations_sql("sales")})
SELECT
    (SELECT count(*) FROM (FROM redated EXCEPT ALL FROM shop_sales)) AS sales_redated,
    (SELECT count(*) FROM (FROM customers EXCEPT ALL FROM shop_customers)) AS customers_redated,
    (SELECT count(*) FROM (FROM sales EXCEPT ALL FROM redated)) AS totals_fixed,
    NOT EXISTS (
        FROM sales
        LEFT JOIN shop_products USING (product_id) LEFT JOIN customers USING (customer_id)
        WHERE order_date < launch_date OR order_date < registration_date OR {sql.IS_TOTAL_MISMATCH})
        AS passed,
    (SELECT count(*) FROM shop_products) + (SELECT count(*) FROM customers)
        + (SELECT count(*) FROM sales) + (SELECT count(*) FROM shop_reviews) AS total_records,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
    {sql.rounded_mean("total_amount", half_even=False)} AS avg_order_value
FROM sales WHERE order_status = 'completed'"""


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the rows deleted and values changed by both cleaning jobs."""
    return cleaning.audited_cleaning(Warehouse.temporary(spark, data_dir))


def _column_changes_sql(table: str, key: str, column: str) -> str:
    return f"""SELECT '{table}', {key}, '{column}', a.{column}::TEXT, b.{column}::TEXT
    FROM shop_{table} a JOIN {table} b USING ({key}) WHERE a.{column} IS DISTINCT FROM b.{column}"""


CLEANING_CHANGE_LOG_SQL = f"""
WITH kept AS ({QUICK_FIX_SALES_SQL}), reviews AS ({QUICK_FIX_REVIEWS_SQL}),
    redated AS ({_fix_order_dates_sql("kept")}), sales AS ({_fix_totals_sql("redated")}),
    customers AS ({_fix_registrations_sql("sales")})
SELECT 'sales' AS table_name, sale_id AS row_id, 'deleted' AS change_kind,
    NULL::TEXT AS old_value, NULL::TEXT AS new_value
FROM shop_sales ANTI JOIN sales USING (sale_id)
UNION SELECT 'reviews', review_id, 'deleted', NULL, NULL
FROM shop_reviews ANTI JOIN reviews USING (review_id)
UNION {_column_changes_sql("sales", "sale_id", "order_date")}
UNION {_column_changes_sql("sales", "sale_id", "total_amount")}
UNION {_column_changes_sql("customers", "customer_id", "registration_date")}
UNION {_column_changes_sql("reviews", "review_id", "rating")}"""

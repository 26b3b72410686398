"""Data quality checks and profiling queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import profiling, quality
from tillwise.plans import assessment
from tillwise.queries import sql_parts as sql
from tillwise.schemas import TABLE_SCHEMAS
from tillwise.sources.dataset import TABLE_PREFIX, read_shop, read_table
from tillwise.sources.warehouse import Warehouse


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and percentage for every column of the four tables."""
    return profiling.completeness(read_shop(spark, data_dir).tables(TABLE_PREFIX))


COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'shop_{table}' AS table_name, '{field.name}' AS column_name,
        count(*) - count({field.name}) AS missing_count,
        {sql.divide_and_round("100 * missing_count", "count(*)")}::DECIMAL(5, 2) AS missing_percentage,
        '{field.dataType.simpleString()}' AS data_type
    FROM shop_{table}""" for table, schema in TABLE_SCHEMAS.items() for field in schema
)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the four tables."""
    return profiling.approx_cardinality(read_shop(spark, data_dir).tables(TABLE_PREFIX))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price, sale total and quantity."""
    return profiling.shop_ranges(read_shop(spark, data_dir))


NUMERIC_RANGES_SQL = """
SELECT 'price' AS column_name, min(price) AS min_value, max(price) AS max_value FROM shop_products
UNION ALL SELECT 'total_amount', min(total_amount), max(total_amount) FROM shop_sales
UNION ALL SELECT 'quantity', min(quantity), max(quantity) FROM shop_sales"""


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for category, country (top five), order status and rating."""
    return profiling.shop_distributions(read_shop(spark, data_dir))


VALUE_DISTRIBUTIONS_SQL = """
WITH cells AS (
    SELECT 'category' AS column_name, category AS value_text, NULL::INT AS number FROM shop_products
    UNION ALL SELECT 'country', country, NULL FROM shop_customers
    UNION ALL SELECT 'order_status', order_status, NULL FROM shop_sales
    UNION ALL SELECT 'rating', rating::TEXT, rating FROM shop_reviews),
counted AS (
    SELECT column_name, value_text, number, count(*) AS row_count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS percentage
    FROM cells GROUP BY column_name, value_text, number)
SELECT column_name, value_text, row_count, percentage,
    (row_number() OVER (PARTITION BY column_name ORDER BY number, row_count DESC, value_text))::INT
        AS value_rank
FROM counted WHERE value_text IS NOT NULL
QUALIFY column_name <> 'country' OR value_rank <= 5"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's size, date range, revenue and coverage in a single row."""
    return profiling.dataset_profile(read_shop(spark, data_dir))


DATASET_PROFILE_SQL = f"""
WITH days AS (
    SELECT launch_date AS day, false AS is_event FROM shop_products
    UNION ALL SELECT registration_date, false FROM shop_customers
    UNION ALL SELECT order_date, true FROM shop_sales
    UNION ALL SELECT review_date, true FROM shop_reviews),
leaders AS (
    SELECT country, count(*) AS n FROM shop_customers WHERE country IS NOT NULL
    GROUP BY country ORDER BY n DESC, country LIMIT 3)
SELECT count(*) AS total_records, min(day) AS min_date, max(day) FILTER (is_event) AS max_date,
    (max_date - min_date)::INT AS span_days,
    (SELECT {sql.total("total_amount")} FROM {sql.COMPLETED_SALES}) AS total_revenue,
    (SELECT avg(total_amount) FROM {sql.COMPLETED_SALES}) AS avg_order_value,
    (SELECT avg(if(order_status = 'completed', 100, 0)) FROM shop_sales) AS completion_pct,
    (SELECT count(DISTINCT country) FROM shop_customers) AS countries,
    (SELECT string_agg(country, ', ' ORDER BY n DESC, country) FROM leaders) AS top_countries,
    (SELECT count(DISTINCT category) FROM shop_products) AS categories,
    (SELECT count(DISTINCT brand) FROM shop_products) AS brands,
    (SELECT min(price) FROM shop_products) AS min_price,
    (SELECT max(price) FROM shop_products) AS max_price,
    (SELECT avg(rating) FROM shop_reviews) AS avg_rating,
    (SELECT avg(verified_purchase::INT * 100) FROM shop_reviews) AS verified_pct
FROM days"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table and the total across all four."""
    return profiling.row_counts(read_shop(spark, data_dir).tables())


TABLE_ROW_COUNTS_SQL = """
SELECT *, (sum(row_count) OVER ())::BIGINT AS total_rows FROM (
    SELECT 'products' AS table_name, count(*) AS row_count FROM shop_products
    UNION ALL SELECT 'customers', count(*) FROM shop_customers
    UNION ALL SELECT 'sales', count(*) FROM shop_sales
    UNION ALL SELECT 'reviews', count(*) FROM shop_reviews)"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with a matching product and reviews with a matching customer."""
    return quality.join_coverage(read_shop(spark, data_dir))


JOIN_COVERAGE_SQL = """
SELECT 'sales' AS table_name, count(*) AS matched_rows
FROM shop_sales JOIN shop_products USING (product_id)
UNION ALL SELECT 'reviews', count(*) FROM shop_reviews JOIN shop_customers USING (customer_id)"""


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that fail a validation rule, with the invalid value."""
    return quality.invalid_rows(read_shop(spark, data_dir))


INVALID_ROWS_SQL = """
SELECT 'invalid_price' AS rule_name, product_id AS row_id, price AS bad_number,
    NULL::TEXT AS bad_email
FROM shop_products WHERE price <= 0
UNION ALL SELECT 'invalid_email', customer_id, NULL, email
FROM shop_customers WHERE email IS NULL OR email NOT LIKE '%@%'
UNION ALL SELECT 'negative_total', sale_id, total_amount, NULL
FROM shop_sales WHERE total_amount < 0
UNION ALL SELECT 'invalid_quantity', sale_id, quantity, NULL FROM shop_sales WHERE quantity <= 0
UNION ALL SELECT 'invalid_rating', review_id, rating, NULL
FROM shop_reviews WHERE rating NOT BETWEEN 1 AND 5"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and reviews whose foreign key has no matching product or customer."""
    return quality.orphan_rows(read_shop(spark, data_dir))


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fact}_{dimension}_orphan' AS check_name, {fact}_id AS row_id,
        {dimension}_id AS missing_id
    FROM shop_{fact}s ANTI JOIN shop_{dimension}s USING ({dimension}_id)"""
    for fact in ("sale", "review")
    for dimension in ("product", "customer")
)


def sales_before_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales dated before their product's launch date."""
    shop = read_shop(spark, data_dir)
    return quality.find_sales_before_launch(shop.sales, shop.products)


SALES_BEFORE_LAUNCH_SQL = """
SELECT sale_id, product_id, order_date, launch_date, (launch_date - order_date)::INT AS days_early
FROM shop_sales JOIN shop_products USING (product_id) WHERE order_date < launch_date"""


def purchases_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose first purchase precedes their registration date."""
    shop = read_shop(spark, data_dir)
    return quality.find_purchases_before_registration(shop.sales, shop.customers)


PURCHASES_BEFORE_REGISTRATION_SQL = """
SELECT customer_id, registration_date, min(order_date) AS first_purchase_date,
    count(*) FILTER (order_date < registration_date) AS early_sales
FROM shop_sales JOIN shop_customers USING (customer_id)
GROUP BY customer_id, registration_date HAVING first_purchase_date < registration_date"""


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose total differs from the recomputed total by more than one cent."""
    return quality.revenue_mismatches(read_table(spark, data_dir, "sales"))


REVENUE_MISMATCHES_SQL = f"""
SELECT sale_id, total_amount, {sql.EXPECTED_TOTAL}::DECIMAL(22, 2) AS expected_total,
    (total_amount - expected_total)::DECIMAL(22, 2) AS difference
FROM shop_sales WHERE {sql.IS_TOTAL_MISMATCH}"""


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sale IDs, review IDs, ASINs and emails, with their row counts."""
    return quality.repeated_keys(read_shop(spark, data_dir))


REPEATED_KEYS_SQL = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'sale_id' AS column_name, sale_id AS key_value FROM shop_sales
    UNION ALL SELECT 'review_id', review_id FROM shop_reviews
    UNION ALL SELECT 'asin', asin FROM shop_products
    UNION ALL SELECT 'email', email FROM shop_customers)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the assessment job and return its twelve check results with an overall pass flag."""
    return assessment.assess(Warehouse.temporary(spark, data_dir))[
        assessment.VERDICT_TABLE
    ]


QUALITY_ASSESSMENT_SQL = f"""
WITH offences AS (
    SELECT rule_name AS offence FROM ({INVALID_ROWS_SQL})
    UNION ALL SELECT check_name FROM ({ORPHAN_ROWS_SQL})
    UNION ALL SELECT 'sale_before_launch' FROM ({SALES_BEFORE_LAUNCH_SQL})
    UNION ALL SELECT 'purchase_before_registration' FROM ({PURCHASES_BEFORE_REGISTRATION_SQL})
    UNION ALL SELECT 'revenue_mismatch' FROM ({REVENUE_MISMATCHES_SQL}))
SELECT check_name, count(offence) AS violations, violations = 0 AS passed,
    NOT EXISTS (FROM offences) AS dataset_clean
FROM unnest({list(quality.ASSESSMENT_CHECKS)}) AS checks(check_name)
LEFT JOIN offences ON offence = check_name
GROUP BY check_name"""


def readiness_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the data quality gates for consistency and analytics readiness."""
    return quality.evaluate_gates(read_shop(spark, data_dir))


READINESS_GATES_SQL = f"""
SELECT *, max(violations) OVER (PARTITION BY gate) = 0 AS gate_passed FROM (
    SELECT 'consistency' AS gate, 'sale_before_launch' AS check_name, count(*) AS violations
    FROM ({SALES_BEFORE_LAUNCH_SQL})
    UNION ALL SELECT 'consistency', 'sale_before_registration', count(*)
    FROM shop_sales JOIN shop_customers USING (customer_id) WHERE order_date < registration_date
    UNION ALL SELECT 'consistency', 'revenue_mismatch', count(*) FROM ({REVENUE_MISMATCHES_SQL})
    UNION ALL SELECT 'readiness', 'negative_total', count(*) FROM shop_sales WHERE total_amount < 0
    UNION ALL SELECT 'readiness', 'invalid_rating', count(*)
    FROM shop_reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'readiness', 'null_customer', count(*) - count(customer_id) FROM shop_sales
    UNION ALL SELECT 'readiness', 'null_product', count(*) - count(product_id) FROM shop_sales)"""

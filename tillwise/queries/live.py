"""Live tables populated by replaying historical data through the streaming jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.operators.deliveries import SINGLE_LINE_COLUMNS
from tillwise.operators.features import customer_features
from tillwise.plans import saved_models
from tillwise.queries import REPORT_DATE
from tillwise.queries import sql_parts as sql
from tillwise.queries.cleaning import QUICK_FIX_REVIEWS_SQL
from tillwise.queries.customers import CUSTOMER_SALES_STATS_SQL
from tillwise.schemas import RAW_SCHEMAS, TABLE_SCHEMAS
from tillwise.sources.dataset import get_raw_table_path, get_table_path
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import live_tables
from tillwise.streaming.inbox import Inbox

NUM_REPLAY_BATCHES = 3


def _replay_raw_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[Inbox, Warehouse]:
    """Return a micro-batch replay source for a stored table, and a temporary warehouse.

    Free-text columns are pruned because the downstream live tables do not use them.
    """
    schema = StructType(
        [
            field
            for field in TABLE_SCHEMAS[table_name]
            if field.name not in SINGLE_LINE_COLUMNS
        ]
    )
    inbox = Inbox(spark, get_table_path(data_dir, table_name), schema)
    return inbox.in_batches(NUM_REPLAY_BATCHES), Warehouse.temporary(spark, data_dir)


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw sales and return the latest record and record count for each sale."""
    inbox = Inbox(spark, get_raw_table_path(data_dir, "sales"), RAW_SCHEMAS["sales"])
    return live_tables.ingest_sales(
        inbox.in_batches(NUM_REPLAY_BATCHES), Warehouse.temporary(spark)
    )


STREAM_SALES_INGEST_SQL = f"""
SELECT {sql.TYPED_SALE_COLUMNS}, record_no, received_at, records_seen
FROM {sql.get_latest_records("raw_sales", "sale_id")}"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that violate each data quality rule, per order date."""
    return live_tables.monitor_quality(*_replay_raw_table(spark, data_dir, "sales"))


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT order_date, count(*) AS sale_count,
    count(*) FILTER (total_amount < 0) AS negative_total,
    count(*) FILTER (quantity <= 0) AS invalid_quantity,
    count(*) - count(p.product_id) AS product_orphan,
    count(*) - count(c.customer_id) AS customer_orphan,
    count(*) FILTER (order_date < launch_date) AS before_launch,
    count(*) FILTER (order_date < registration_date) AS before_registration,
    count(*) FILTER ({sql.IS_TOTAL_MISMATCH}) AS revenue_mismatch
FROM shop_sales s
LEFT JOIN shop_products p ON s.product_id = p.product_id
LEFT JOIN shop_customers c ON s.customer_id = c.customer_id
GROUP BY order_date"""


def stream_customer_stats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Track completed orders, revenue and recency per customer ID."""
    return live_tables.track_customer_stats(
        *_replay_raw_table(spark, data_dir, "sales"), as_of
    )


STREAM_CUSTOMER_STATS_SQL = CUSTOMER_SALES_STATS_SQL


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track revenue and distinct customers per month and category over deduplicated sales."""
    return live_tables.track_monthly_revenue(
        *_replay_raw_table(spark, data_dir, "sales")
    )


STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month_date, category,
    count(*) AS total_transactions, {sql.total("total_amount")} AS monthly_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
    count(DISTINCT customer_id) AS unique_customers
FROM (SELECT DISTINCT * FROM {sql.COMPLETED_SALES}) JOIN shop_products USING (product_id)
WHERE order_date IS NOT NULL GROUP BY ALL"""


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track average rating and rating band per product ID, cleaning reviews on ingestion."""
    return live_tables.track_product_ratings(
        *_replay_raw_table(spark, data_dir, "reviews")
    )


STREAM_PRODUCT_RATINGS_SQL = f"""
SELECT product_id, count(*) AS review_count,
    count(*) FILTER (verified_purchase) AS verified_reviews,
    coalesce(avg(rating), 0) AS avg_rating, {sql.rating_band("avg_rating")} AS rating_category
FROM ({QUICK_FIX_REVIEWS_SQL}) GROUP BY product_id"""


def stream_churn_scoring(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Train and save a churn model, then update features and churn probabilities from the stream.

    Returns an empty DataFrame if no model is available.
    """
    inbox, warehouse = _replay_raw_table(spark, data_dir, "sales")
    saved_models.train_churn(
        warehouse, build_active_features(warehouse.shop(), as_of, CHURN_FEATURES)
    )
    model = saved_models.churn_model(warehouse)
    if model is None:
        empty_df = customer_features(warehouse.shop(), as_of).limit(0)
        return empty_df.select(
            "customer_id", *CHURN_FEATURES, F.lit(0.0).alias("churn_probability")
        )
    return live_tables.score_churn(inbox, warehouse, model, as_of)

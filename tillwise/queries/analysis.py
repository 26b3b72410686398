"""Queries that run the customer analytics job, standalone or as part of a full refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import insights
from tillwise.plans import analytics, refresh
from tillwise.queries import REFRESH_DATE, REPORT_DATE
from tillwise.scratch import new_scratch_path
from tillwise.sources.dataset import read_raw_tables
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse


def customer_analytics(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the analytics job and return the customer segments table it publishes."""
    return analytics.customer_analytics(Warehouse.temporary(spark, data_dir), as_of)[
        SEGMENTS_TABLE
    ]


def business_insights(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the published insights document flattened into a single row."""
    warehouse = Warehouse.temporary(spark, data_dir)
    analysis = analytics.analyse(warehouse.shop(), as_of, cluster=False)
    return insights.flatten_document(analytics.publish_insights(warehouse, analysis))


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REFRESH_DATE
) -> DataFrame:
    """Merge, assess, clean, analyse and export; return each output's row count and amount total."""
    warehouse = Warehouse.temporary(spark, data_dir)
    raw_tables = read_raw_tables(spark, data_dir)
    return refresh.refresh(
        warehouse, raw_tables, as_of, new_scratch_path(spark, "extracts")
    )

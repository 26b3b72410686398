"""Dashboard export job: writes each extract as a directory of sorted CSV parts with headers."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import files
from tillwise.functions.arithmetic import money_sum
from tillwise.operators import marts, trends
from tillwise.operators.combining import union_by_name
from tillwise.schemas import MONEY_SUM, Shop
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources import csv_files
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse

log = logging.getLogger(__name__)

MANIFEST_TABLE = "export_manifest"
# An export is usable when at least this many extracts have rows.
MIN_NON_EMPTY_EXTRACTS = 3


class ExtractSpec(NamedTuple):
    """An extract's builder (given the shop and its segments), sort order and control total column.

    `is_summary` marks extracts that have only a few rows regardless of input size.
    """

    build: Callable[[Shop, DataFrame], DataFrame]
    order: Callable[[], list[Column]]
    control_column: str | None
    is_summary: bool = False


EXTRACTS = {
    "customers_analysis": ExtractSpec(
        lambda shop, segments: marts.customer_mart(shop.customers, segments),
        lambda: [F.desc("clv_amount"), F.col("customer_id")],
        None,
    ),
    "sales_transactions": ExtractSpec(
        lambda shop, _: marts.latest_sales(shop), marts.latest_first, "total_amount"
    ),
    "product_performance": ExtractSpec(
        lambda shop, _: marts.product_performance(
            shop.products, shop.sales, shop.reviews
        ),
        lambda: [F.desc("total_revenue"), F.col("product_id")],
        "total_revenue",
    ),
    "monthly_trends": ExtractSpec(
        lambda shop, _: trends.monthly_trends(shop.sales, shop.products),
        lambda: [F.col("month_date")],
        "monthly_revenue",
        is_summary=True,
    ),
    "geographic_performance": ExtractSpec(
        lambda shop, segments: marts.geographic_performance(
            marts.valued_customers(shop.customers, shop.sales, segments)
        ),
        lambda: [F.desc("total_revenue"), F.asc_nulls_last("country")],
        "total_revenue",
        is_summary=True,
    ),
}


def write_extract(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `df` as the extract `name` in its configured sort order, and return the rows.

    The input is materialized first because a global sort evaluates it twice.
    """
    df, spec = materialize(df), EXTRACTS[name]
    sort = df.coalesce(1).sortWithinPartitions if spec.is_summary else df.orderBy
    csv_files.write_csv(sort(*spec.order()), f"{output_dir}/{name}.csv")
    return df


def export_marts(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write all extracts, then publish and return a manifest computed from the written files.

    A failed extract keeps its previous output and is listed with its `error`.
    """
    spark = warehouse.spark
    shop = warehouse.shop()
    segments = warehouse.table(SEGMENTS_TABLE).read()

    def export_extract(name: str, spec: ExtractSpec) -> DataFrame:
        try:
            df = write_extract(spec.build(shop, segments), output_dir, name)
        except Exception as exc:
            log.exception("the extract %s failed", name)
            return _build_manifest_row(
                spark.range(0), name, None, str(exc).partition("\n")[0]
            )
        written_df = csv_files.read_csv(
            spark, f"{output_dir}/{name}.csv", df.columns
        ).accepted
        return _build_manifest_row(written_df, name, spec.control_column, None)

    entries = union_by_name(
        *run_concurrently(
            spark, (partial(export_extract, *item) for item in EXTRACTS.items())
        )
    )
    non_empty_count = F.count_if(F.col("row_count") > 0).over(Window.partitionBy())
    manifest = entries.withColumn(
        "export_ok", non_empty_count >= MIN_NON_EMPTY_EXTRACTS
    )
    return warehouse.table(MANIFEST_TABLE).replace(manifest)


def publish_sales_by_month(shop: Shop, path: str) -> DataFrame:
    """Publish the full sales mart as Parquet partitioned by month, and return it.

    The rebalance hint evens out file sizes by coalescing small partitions and splitting large ones.
    """
    mart = marts.sales_mart(shop)
    with files.publishing(mart.sparkSession, path) as staging_path:
        mart.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(
            staging_path
        )
    return mart.sparkSession.read.schema(mart.schema).parquet(path)


def _build_manifest_row(
    written_df: DataFrame, name: str, control_column: str | None, error: str | None
) -> DataFrame:
    control_total = (
        money_sum(F.col(control_column).cast(MONEY_SUM))
        if control_column
        else F.lit(None)
    )
    return written_df.agg(
        F.lit(name).alias("mart"),
        F.count("*").alias("row_count"),
        control_total.cast(MONEY_SUM).alias("amount_sum"),
        F.lit(error).cast("string").alias("error"),
    )

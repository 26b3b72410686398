"""Streaming jobs that incrementally update tables from incoming sales and reviews.

No job uses a watermark, because late data must still be included. Results do not depend on batch
boundaries, arrival order or restarts.
"""

import posixpath
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import files
from tillwise.functions.arithmetic import money_sum, sum_or_zero
from tillwise.models import churn
from tillwise.models.forest import Forest
from tillwise.models.inputs import CHURN_FEATURES
from tillwise.operators import deliveries, features, products, quality, trends, variety
from tillwise.operators.combining import sum_by_key, union_by_name
from tillwise.schemas import SALES_SCHEMA
from tillwise.scratch import materialize
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.inbox import Inbox, deduplicate_stream


def ingest_sales(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest version of each sale, cast to the schema, with a `records_seen` count.

    Each batch writes only its own versions. Versions are resolved across batches on read or during
    compaction, so a late-arriving older record cannot overwrite a newer one.
    """

    def get_latest_sales(raw_df: DataFrame) -> DataFrame:
        valid_df = raw_df.filter(~deliveries.is_missing_id("sale_id")).select(
            *SALES_SCHEMA.names,
            "record_no",
            "received_at",
            F.lit(1).alias("records_seen"),
        )
        latest_df = deliveries.latest_versions(
            valid_df, "sale_id", summed=("records_seen",)
        )
        return deliveries.cast_to_schema(latest_df, SALES_SCHEMA)

    stream_df = inbox.stream()
    table = warehouse.table("live_sales", schema=get_latest_sales(stream_df).schema)
    quarantine_table = warehouse.table("live_sales_quarantine", schema=inbox.schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_table.append(
            batch_df.filter(deliveries.is_missing_id("sale_id")), label
        )
        table.upsert(get_latest_sales(batch_df), label)

    return inbox.feed(stream_df, table, write_batch)


def monitor_quality(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Maintain daily counts of the sales that violate each data quality rule."""
    shop = warehouse.shop()

    def count_violations(sales_df: DataFrame) -> DataFrame:
        return quality.daily_sales_quality(sales_df, shop.products, shop.customers)

    table = warehouse.table(
        "live_sales_quality", schema=count_violations(shop.sales.limit(0)).schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        _merge_increments(table, count_violations(batch_df), label, "order_date")

    return inbox.feed(inbox.stream(), table, write_batch)


def track_customer_stats(inbox: Inbox, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Maintain orders, revenue and recency per customer ID. Changing `as_of` updates all rows."""
    stats_df = features.customer_sales_stats(inbox.stream(), as_of)
    table = warehouse.table("live_customer_stats", schema=stats_df.schema)
    recency = features.recency("last_order_date", as_of)
    _recompute_if_stale(
        table,
        str(as_of),
        lambda: table.read().withColumn("days_since_last_order", recency),
    )
    return inbox.feed(stats_df, table)


def track_product_ratings(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Clean incoming reviews and maintain the rating and rating band per product ID."""
    ratings_df = products.cleaned_ratings(inbox.stream())
    table = warehouse.table("live_product_ratings", schema=ratings_df.schema)
    return inbox.feed(ratings_df, table)


def track_monthly_revenue(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Maintain revenue and exact distinct customers per month and category, ignoring duplicates.

    Each sale is exploded into two fact rows: one for the sale, and one recording that the customer
    bought in that month and category. Once the facts are deduplicated, every measure is additive.
    """
    group_cols = ["month_date", "category"]
    products_df = warehouse.table("products").read_settled()
    is_sale = F.col("is_sale")
    facts_df = (
        trends.monthly_sales(inbox.stream(), products_df, typical=inbox.arrived())
        .withColumn("is_sale", F.explode(F.lit([True, False])))
        .select(
            *group_cols,
            *(
                F.when(is_sale, F.col(c)).alias(c)
                for c in ("sale_id", "total_amount", "quantity")
            ),
            F.when(~is_sale, F.col("customer_id")).alias("customer_id"),
        )
    )

    def aggregate_facts(new_facts_df: DataFrame) -> DataFrame:
        return new_facts_df.groupBy(*group_cols).agg(
            F.count("sale_id").alias("total_transactions"),
            money_sum("total_amount").alias("monthly_revenue"),
            sum_or_zero("quantity").alias("total_units_sold"),
            F.count("customer_id").alias("unique_customers"),
        )

    table = warehouse.table(
        "live_monthly_revenue", schema=aggregate_facts(facts_df).schema
    )
    return inbox.feed(
        deduplicate_stream(facts_df),
        table,
        lambda batch_df, label: _merge_increments(
            table, aggregate_facts(batch_df), label, *group_cols
        ),
    )


def score_churn(
    inbox: Inbox, warehouse: Warehouse, model: Forest, as_of: date
) -> DataFrame:
    """Maintain features and churn probability for active customers, rescoring on each purchase.

    Each customer's totals, categories and brands are held in streaming state, so a batch does not
    reread earlier sales. Changing `as_of` or the model rescores all customers.
    """
    shop = warehouse.shop()
    products_df = shop.products.select("product_id", *variety.MEASURES)
    registrations_df = shop.customers.select("customer_id", "registration_date")
    customers_df = materialize(
        features.with_review_stats(registrations_df, shop.reviews)
    )
    distinct_counts = (
        F.size(F.collect_set(col_name)).cast("long").alias(measure)
        for col_name, measure in variety.MEASURES.items()
    )
    purchases_df = features.join_product_labels(
        inbox.stream(), products_df, typical=inbox.arrived()
    )
    totals_df = purchases_df.groupBy("customer_id").agg(
        *features.order_aggregates(), *distinct_counts
    )

    def score_customers(customer_totals_df: DataFrame) -> DataFrame:
        features_df = features.build_features_from_totals(
            customers_df, customer_totals_df, as_of
        )
        active_df = features_df.filter(F.col("total_orders") > 0)
        return churn.score(model, active_df.select("customer_id", *CHURN_FEATURES))

    totals_table = warehouse.table("live_purchase_totals", schema=totals_df.schema)
    scores_table = warehouse.table(
        "live_churn_scores", schema=score_customers(totals_table.read()).schema
    )
    _recompute_if_stale(
        scores_table,
        f"{as_of}-{model.stages.uid}",
        lambda: score_customers(totals_table.read()),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        totals_table.upsert(batch_df, label)
        scores_table.upsert(score_customers(batch_df), label)

    return inbox.feed(totals_df, scores_table, write_batch)


def _recompute_if_stale(
    table: Table, fingerprint: str, recompute: Callable[[], DataFrame]
) -> None:
    """Replace the table with `recompute()` if `fingerprint`, such as the as-of date, has changed.

    Numbered marker files record each fingerprint. An "unknown" marker is written first, so the
    table is still treated as stale if the job is interrupted during the update.
    """
    markers = files.list_paths(table.spark, f"{table.path}/_basis/[0-9]*")
    if markers and posixpath.basename(markers[-1]).partition("_")[2] == fingerprint:
        return
    files.write_text(table.spark, f"{table.path}/_basis/{len(markers):08d}_unknown")
    if table.history():
        table.replace(recompute(), once_per_key=True)
    files.write_text(
        table.spark, f"{table.path}/_basis/{len(markers) + 1:08d}_{fingerprint}"
    )


def _merge_increments(
    table: Table, increments_df: DataFrame, label: str, *keys: str
) -> None:
    """Add the increments to a small aggregate table by key, rewriting the whole table."""
    table.replace(sum_by_key(union_by_name(increments_df, table.read()), *keys), label)

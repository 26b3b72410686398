"""Incremental maintenance of the monthly trends for new, late-arriving and corrected sales.

History is aggregated once. After that, each delivery retracts the stored versions of the sales it
changes and adds the new ones, so aggregation and write costs scale with the size of the delivery.
Distinct counts are not additive, so a state table tracks each customer's sales count per month: a
month gains a customer when that count rises above zero and loses one when it drops back to zero.

Updates for all pending batches are derived together, so the stored sales and counts are scanned
once regardless of the number of batches. The batches are then written sequentially.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.rules import is_completed
from tillwise.operators import deliveries, trends
from tillwise.operators.combining import sum_by_key, union_by_name
from tillwise.plans import loading, runs
from tillwise.scratch import materialize, materialize_partitioned_by
from tillwise.session import run_concurrently
from tillwise.sources.warehouse import Warehouse

TRENDS_TABLE = "monthly_trends"
TOTALS_TABLE = "monthly_totals"
BUYERS_TABLE = "monthly_buyers"
BUYER_KEY = ["month_date", "customer_id"]
BATCH_COLUMN = "arrival_month"


class Updates(NamedTuple):
    """Records without an id, rows to upsert into sales and buyers, and deltas for the totals."""

    unidentified: DataFrame
    sales: DataFrame
    buyers: DataFrame
    totals: DataFrame

    def of(self, month: date) -> "Updates":
        """Return the updates for the batch that arrived in `month`."""
        return Updates(
            *(df.filter(F.col(BATCH_COLUMN) == month).drop(BATCH_COLUMN) for df in self)
        )


def update_monthly_trends(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Apply sales records in batches, one per UTC month of arrival, and return the trends.

    A batch is identified by its month, record count and highest record number. Applied batches are
    skipped, so a restart resumes at the first pending one, and a month with new records is
    reapplied. If another job has modified the sales or products since the last batch, the
    aggregates are first recomputed in full.
    """
    if not runs.is_done(warehouse, _source_version_label(warehouse)):
        _aggregate_history(warehouse)
        runs.mark_done(warehouse, _source_version_label(warehouse))
    pending_batches = _find_pending_batches(warehouse, records)
    updates = None
    for month, batch_id in pending_batches.items():
        label = f"{batch_id}.{_source_version_label(warehouse)}"
        if updates is None:
            updates = _derive_updates(
                warehouse, _filter_to_batches(records, list(pending_batches)), label
            )
        _apply_batch(warehouse, updates.of(month), label)
        runs.mark_done(warehouse, _source_version_label(warehouse))
        runs.mark_done(warehouse, batch_id)
    return warehouse.table(TRENDS_TABLE).read()


def _find_pending_batches(warehouse: Warehouse, records: DataFrame) -> dict[date, str]:
    """Return the ids of the unapplied batches, keyed by arrival month, oldest first."""
    batch_stats = records.groupBy(_arrival_month()).agg(
        F.count("*"), F.max("record_no")
    )
    batch_ids = {
        month: f"trends-{month:%Y-%m}-{record_count}-{max_record_no}"
        for month, record_count, max_record_no in sorted(batch_stats.collect())
    }
    return {
        month: batch_id
        for month, batch_id in batch_ids.items()
        if not runs.is_done(warehouse, batch_id)
    }


def _filter_to_batches(records: DataFrame, months: list[date]) -> DataFrame:
    """Return the records that arrived in `months`, adding `BATCH_COLUMN`.

    For a single month the column is a literal, which avoids a shuffle on it.
    """
    batch_month = F.lit(months[0]) if len(months) == 1 else _arrival_month()
    return records.filter(_arrival_month().isin(months)).withColumn(
        BATCH_COLUMN, batch_month
    )


def _source_version_label(warehouse: Warehouse) -> str:
    """Return a label that identifies the current versions of the trends' source tables."""
    return f"trends-of-{warehouse.table('sales').version()}-{warehouse.table('products').version()}"


def _arrival_month() -> Column:
    """Return the UTC month of `received_at`, using epoch time to ignore the session time zone."""
    epoch_days = F.floor(F.unix_seconds("received_at") / 86_400).cast("int")
    return F.trunc(F.date_add(F.lit(date(1970, 1, 1)), epoch_days), "month")


def _count_sales_per_buyer(
    sales: DataFrame, weight: Column, *group_cols: str
) -> DataFrame:
    sales_with_customer = sales.filter(F.col("customer_id").isNotNull())
    return sales_with_customer.groupBy(*BUYER_KEY, *group_cols).agg(
        F.sum(weight).alias("sales")
    )


def _aggregate_history(warehouse: Warehouse) -> None:
    sales_table = warehouse.table("sales")
    buyers_table = warehouse.table(BUYERS_TABLE)
    # An empty upsert deduplicates the sales table by key.
    sales_table.upsert(sales_table.read().limit(0))
    sales = trends.monthly_sales(
        sales_table.read(), warehouse.table("products").read_settled()
    )
    buyers_table.replace(_count_sales_per_buyer(sales, F.lit(1)), once_per_key=True)
    _write_totals(
        warehouse,
        _source_version_label(warehouse),
        sales.groupBy("month_date").agg(*trends.additive_aggregates()),
        buyers_table.read()
        .groupBy("month_date")
        .agg(F.count("*").alias("unique_customers")),
    )


def _derive_updates(
    warehouse: Warehouse, records: DataFrame, first_label: str
) -> Updates:
    """Derive the updates for all pending batches at once.

    Later batches have later timestamps, so each batch can be deduplicated independently.
    """
    latest_records = loading.get_latest_records(
        warehouse, "sales", records, by=[BATCH_COLUMN]
    )
    signed_changes = _build_signed_changes(
        warehouse.table("sales").read(), latest_records
    )
    products = warehouse.table("products").read_settled()
    changes = materialize(
        trends.monthly_sales(signed_changes, products, typical=latest_records).select(
            BATCH_COLUMN,
            *BUYER_KEY,
            "category",
            "quantity",
            "total_amount",
            "withdrawn",
        )
    )
    stored_counts = warehouse.table(BUYERS_TABLE).read(before=first_label)
    updated_counts = materialize_partitioned_by(
        _update_buyer_counts(stored_counts, changes), BATCH_COLUMN
    )
    aggregates = trends.additive_aggregates(withdrawn=F.col("withdrawn"))
    customer_delta = (F.col("sales") > 0).cast("int") - (F.col("earlier") > 0).cast(
        "int"
    )
    total_deltas = union_by_name(
        changes.groupBy(BATCH_COLUMN, "month_date").agg(*aggregates),
        updated_counts.groupBy(BATCH_COLUMN, "month_date").agg(
            F.sum(customer_delta).alias("unique_customers")
        ),
    )
    missing_id_records = materialize_partitioned_by(
        records.filter(deliveries.is_missing_id("sale_id")), BATCH_COLUMN
    )
    return Updates(
        missing_id_records,
        latest_records,
        updated_counts.drop("earlier"),
        materialize(total_deltas),
    )


def _build_signed_changes(
    stored_sales: DataFrame, latest_records: DataFrame
) -> DataFrame:
    """Emit each sale version in the batch that adds it, and as `withdrawn` in the one replacing it.

    A stored version has a null batch, so it sorts first and only produces a retraction.
    """
    superseded_sales = stored_sales.filter(is_completed()).join(
        latest_records, "sale_id", "left_semi"
    )
    next_batch = F.lead(BATCH_COLUMN).over(
        Window.partitionBy("sale_id").orderBy(BATCH_COLUMN)
    )
    return (
        union_by_name(superseded_sales, latest_records)
        .withColumn("replaced_in", next_batch)
        .withColumn("withdrawn", F.explode(F.lit([False, True])))
        .withColumn(
            BATCH_COLUMN,
            F.when(F.col("withdrawn"), F.col("replaced_in")).otherwise(
                F.col(BATCH_COLUMN)
            ),
        )
        .filter(F.col(BATCH_COLUMN).isNotNull())
    )


def _update_buyer_counts(stored_counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each affected buyer's sales count before (`earlier`) and after (`sales`) a batch."""
    count_deltas = _count_sales_per_buyer(
        changes, F.when(F.col("withdrawn"), -1).otherwise(1), BATCH_COLUMN
    )
    # Unlike an outer join, a semi-join lets Spark broadcast a small set of changed keys.
    affected_counts = stored_counts.join(
        changes.select(*BUYER_KEY).distinct(), BUYER_KEY, "left_semi"
    )
    running_total = F.sum("sales").over(
        Window.partitionBy(*BUYER_KEY).orderBy(BATCH_COLUMN)
    )
    return (
        union_by_name(affected_counts, count_deltas)
        .withColumns(
            {"sales": running_total, "earlier": running_total - F.col("sales")}
        )
        .filter(F.col(BATCH_COLUMN).isNotNull())
    )


def _apply_batch(warehouse: Warehouse, updates: Updates, label: str) -> None:
    """Write the updates for one batch.

    Sales are merged last, so a restart before that point derives the same updates again.
    """
    previous_totals = warehouse.table(TOTALS_TABLE).read(before=label)
    run_concurrently(
        warehouse.spark,
        [
            lambda: _write_totals(warehouse, label, previous_totals, updates.totals),
            lambda: warehouse.table(BUYERS_TABLE).upsert(updates.buyers, label),
        ],
    )
    loading.merge_delivery(warehouse, "sales", updates.unidentified, updates.sales)


def _write_totals(warehouse: Warehouse, label: str, *partial_totals: DataFrame) -> None:
    totals = sum_by_key(union_by_name(*partial_totals), "month_date").filter(
        F.col("total_transactions") > 0
    )
    stored_totals = warehouse.table(TOTALS_TABLE).replace(totals, label)
    warehouse.table(TRENDS_TABLE).replace(
        trends.build_trends_from_totals(stored_totals), label
    )

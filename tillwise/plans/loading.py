"""Warehouse ingestion: append CSV inputs and merge incremental deliveries."""

import hashlib
import logging
import posixpath
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files
from tillwise.functions.arithmetic import money_sum
from tillwise.operators import deliveries, profiling
from tillwise.operators.combining import sum_by_key, union_by_name
from tillwise.operators.quality import join_coverage
from tillwise.schemas import (
    DATE_COLUMNS,
    PRIMARY_KEYS,
    REVIEWS_SCHEMA,
    TABLE_SCHEMAS,
    Shop,
)
from tillwise.scratch import materialize, materialize_partitioned_by
from tillwise.session import run_concurrently
from tillwise.sources import csv_files
from tillwise.sources.dataset import RAW_PREFIX
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_ORDER = (("products", "customers"), ("sales", "reviews"))
# The column whose sum serves as a control total for each table.
CONTROL_COLUMNS = {"products": "price", "sales": "total_amount", "reviews": "rating"}


def append_records(table: Table, records: DataFrame, name: str, label: str = "") -> int:
    """Cast raw records to the schema of table `name`, append them and return the row count."""
    row_count = table.append(
        deliveries.cast_to_schema(records, TABLE_SCHEMAS[name]), label
    ).count()
    log.info("%d rows loaded into %s", row_count, name)
    return row_count


def load_dataset(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Run `append_inputs`, then save and return the `verify_load` report with `input_found`."""
    tables_with_input = append_inputs(warehouse, input_dir)
    report_df = verify_load(warehouse).withColumn(
        "input_found", F.col("table_name").isin(tables_with_input)
    )
    return warehouse.table("load_report").replace(report_df)


def append_inputs(warehouse: Warehouse, input_dir: str) -> list[str]:
    """Append `<table>.csv` in `input_dir` to each shop table; return the tables that had an input.

    An input is a file or a directory of part files, each with its own header. Missing inputs are
    logged and skipped. Unparseable data goes to `<table>_load_quarantine`. The load is idempotent:
    each input is fingerprinted by its file names, sizes and modification times.
    """
    spark = warehouse.spark
    paths = {name: f"{input_dir}/{name}.csv" for name in TABLE_SCHEMAS}
    fingerprints = {
        name: _fingerprint_input(spark, path) for name, path in paths.items()
    }
    pending_tables = [
        name
        for name, label in fingerprints.items()
        if label and not warehouse.table(name).has(label)
    ]
    read_tasks = (
        partial(_read_input, warehouse, name, paths[name], fingerprints[name])
        for name in pending_tables
    )
    input_dfs = dict(zip(pending_tables, run_concurrently(spark, read_tasks)))

    def append_table(name: str) -> None:
        warehouse.table(name).append(input_dfs[name], fingerprints[name])

    for table_group in LOAD_ORDER:
        run_concurrently(
            spark,
            (
                partial(append_table, name)
                for name in table_group
                if name in pending_tables
            ),
        )
    return [name for name, label in fingerprints.items() if label]


def _fingerprint_input(spark: SparkSession, path: str) -> str | None:
    if not files.exists(spark, path):
        log.warning("%s is missing and is not loaded", path)
        return None
    part_files = files.matching(spark, f"{path}/[!_.]*") or files.matching(spark, path)
    file_metadata = [
        (posixpath.basename(part.path), part.size, part.modified) for part in part_files
    ]
    return "input-" + hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:24]


def _read_input(warehouse: Warehouse, name: str, path: str, label: str) -> DataFrame:
    """Quarantine unparseable data and return the remaining records cast to the table schema."""
    records = csv_files.read_csv(warehouse.spark, path, TABLE_SCHEMAS[name].names)
    quarantined_df = warehouse.table(f"{name}_load_quarantine").append(
        records.set_aside, label
    )
    error_counts_df = quarantined_df.groupBy("reason").agg(
        F.count("*"), F.min("file_name")
    )
    for reason, count, file_name in error_counts_df.collect():
        log.warning(
            "%s: %d set aside for %s, first in %s", path, count, reason, file_name
        )
    # A numeric column missing from the source file is unknown, so use null instead of zero-filling.
    null_if_absent = {
        column: F.when(~F.array_contains("absent", column), F.col(column))
        for column in sorted(
            deliveries.ZERO_FILL_COLUMNS.intersection(TABLE_SCHEMAS[name].names)
        )
    }
    return deliveries.cast_to_schema(records.accepted, TABLE_SCHEMAS[name]).withColumns(
        null_if_absent
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return `profiling.control_totals` for the stored tables, with quarantined record counts."""

    def count_quarantined(name: str) -> DataFrame:
        is_malformed_record = F.col("reason").isin(
            csv_files.OVERLONG, csv_files.UNCLOSED
        )
        quarantine_df = warehouse.table(f"{name}_load_quarantine").read()
        return quarantine_df.agg(
            F.count_if(is_malformed_record).alias("rows_set_aside")
        ).withColumns(
            {
                "table_name": F.lit(name),
                "column_name": F.explode(F.lit(TABLE_SCHEMAS[name].names)),
            }
        )

    totals_df = profiling.control_totals(_read_raw_shop(warehouse).tables())
    return sum_by_key(
        union_by_name(totals_df, *map(count_quarantined, TABLE_SCHEMAS)),
        "table_name",
        "column_name",
    ).select(*totals_df.columns[:3], "rows_set_aside", *totals_df.columns[3:])


def _read_raw_shop(warehouse: Warehouse) -> Shop:
    """Read the stored shop tables without deduplicating by primary key."""
    return Shop(*(warehouse.table(name).read() for name in TABLE_SCHEMAS))


def verify_load(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, null date count, control total and foreign key coverage."""
    shop = _read_raw_shop(warehouse)

    def compute_metrics(name: str, df: DataFrame) -> DataFrame:
        control_column = CONTROL_COLUMNS.get(name)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_loaded"),
            F.count_if(F.col(DATE_COLUMNS[name]).isNull()).alias("null_dates"),
            *([money_sum(control_column).alias("value_sum")] if control_column else []),
        )

    metrics_df = union_by_name(
        *(compute_metrics(*table) for table in shop.tables().items()),
        join_coverage(shop),
    )
    return (
        metrics_df.groupBy("table_name")
        .agg(*(F.max(column).alias(column) for column in metrics_df.columns[1:]))
        .withColumn("total_rows", F.expr("sum(rows_loaded) OVER ()"))
    )


def read_review_files(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Read raw records from a directory of review files, quarantining malformed ones."""
    records = csv_files.read_csv(
        warehouse.spark, input_dir, REVIEWS_SCHEMA.names, by_position=True
    )
    warehouse.table("review_files_quarantine").upsert(records.set_aside)
    return records.accepted.drop("absent")


def quarantine_invalid_values(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Save and return the raw values that loading coerces to null or zero."""
    invalid_values_df = deliveries.unreadable_values(raw_tables, RAW_PREFIX)
    return warehouse.table("unreadable_values").replace(invalid_values_df)


def applied_versions_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that tracks the source record version of each merged row.

    Versions are stored separately from the target table so they survive cleaning: a replayed or
    late-arriving older record neither overwrites a newer row nor reverts a repair.
    """
    return warehouse.table(f"{name}_versions")


def get_latest_records(
    warehouse: Warehouse, name: str, records: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the typed, versioned rows that a delivery would upsert into a table.

    Keeps the latest record per primary key, unless the same or a newer version is already applied.
    With `by`, each group of those columns is treated as a separate delivery.
    """
    key = PRIMARY_KEYS[name]
    latest_df = deliveries.latest_versions(
        records.filter(~deliveries.is_missing_id(key)), key, by=by
    )
    newer_df = deliveries.filter_newer_versions(
        latest_df, applied_versions_table(warehouse, name).read(), key
    )
    typed_df = deliveries.cast_to_schema(newer_df, TABLE_SCHEMAS[name])
    return materialize_partitioned_by(typed_df, *by) if by else materialize(typed_df)


def merge_delivery(
    warehouse: Warehouse,
    name: str,
    records: DataFrame,
    winners: DataFrame | None = None,
) -> None:
    """Upsert versioned raw records into a shop table, quarantining those without a primary key.

    The table is updated in a single write and versions are recorded afterwards, so retrying an
    interrupted merge completes it. The result does not depend on record batching or order.
    Pass `winners` to reuse a precomputed result of `get_latest_records`.
    """

    def quarantine_missing_keys() -> None:
        warehouse.table(f"{name}_quarantine").upsert(
            records.filter(deliveries.is_missing_id(PRIMARY_KEYS[name]))
        )

    def upsert_latest() -> None:
        latest_df = (
            get_latest_records(warehouse, name, records) if winners is None else winners
        )
        warehouse.table(name).upsert(latest_df)
        applied_versions_table(warehouse, name).upsert(latest_df)

    run_concurrently(warehouse.spark, [quarantine_missing_keys, upsert_latest])


def merge_deliveries(warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]) -> None:
    """Run `merge_delivery` for several tables concurrently."""
    merge_tasks = (
        partial(merge_delivery, warehouse, *delivery) for delivery in raw_tables.items()
    )
    run_concurrently(warehouse.spark, merge_tasks)

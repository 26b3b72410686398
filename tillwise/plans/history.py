"""Customer history as a type 2 slowly changing dimension, with sales attributed to each version.

The history table keeps every valid, deduplicated record, including those with no changes: a
late-arriving record can fall between two identical ones, making the second start a new version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum
from tillwise.operators import deliveries
from tillwise.operators.combining import sum_by_key, union_by_name
from tillwise.operators.features import completed
from tillwise.operators.ranking import top_n_per_group
from tillwise.schemas import CUSTOMERS_SCHEMA
from tillwise.scratch import materialize
from tillwise.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_history"
# `moment` is a record's receipt time in epoch microseconds. Rows seeded from the customers table
# use this sentinel so that they sort before every delivered record.
MIN_TIMESTAMP_MICROS = -(2**63)
MICROS_PER_DAY = 86_400 * 10**6


def update_customer_history(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert delivered customer records into the history, seeding it from the customers table.

    Only the affected customers' rows are rewritten, in a single write. The result is independent
    of batching, ordering and duplicate deliveries. Records without an id are quarantined.
    """
    table = warehouse.table(HISTORY_TABLE)
    is_missing_id = deliveries.is_missing_id("customer_id")
    if not table.history():
        seed_metadata = {
            "moment": F.lit(MIN_TIMESTAMP_MICROS),
            "record_no": F.lit(None).cast("long"),
        }
        seed_df = (
            warehouse.shop()
            .customers.dropna(subset="customer_id")
            .withColumns(seed_metadata)
        )
        table.upsert(_with_version_columns(seed_df))
    warehouse.table("customers_quarantine").upsert(records.filter(is_missing_id))
    typed_df = deliveries.cast_to_schema(
        records.filter(~is_missing_id), CUSTOMERS_SCHEMA
    )
    incoming_df = materialize(
        typed_df.withColumn("moment", F.unix_micros("received_at"))
    )
    affected_ids = incoming_df.select("customer_id").distinct()
    existing_df = table.read().join(affected_ids, "customer_id", "left_semi")
    combined_df = union_by_name(existing_df, incoming_df).select(
        *CUSTOMERS_SCHEMA.names, "moment", "record_no"
    )
    deduplicated_df = top_n_per_group(
        combined_df, [F.desc("record_no")], 1, "place", table.key
    ).drop("place")
    table.upsert(_with_version_columns(deduplicated_df))


def customer_versions(warehouse: Warehouse) -> DataFrame:
    """Return one row per customer version, with its completed order count and revenue.

    A sale is attributed to the version in effect at the start (UTC) of its order date. Undated
    sales and sales that predate the first version are attributed to the first version.
    """
    versions = warehouse.table(HISTORY_TABLE).read().filter(F.isnotnull("version_no"))
    day_start_micros = F.unix_date("order_date").cast("long") * MICROS_PER_DAY
    daily_sales = (
        completed(warehouse.shop().sales, "customer_id", "order_date", "total_amount")
        .groupBy("customer_id", day_start_micros.alias("moment"))
        .agg(
            F.count("*").alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
        )
    )
    metric_cols = daily_sales.columns[2:]
    effective_version = F.max("version_no").over(
        Window.partitionBy("customer_id").orderBy("moment")
    )
    attributed_sales = union_by_name(
        daily_sales, versions.select("customer_id", "moment", "version_no")
    ).select(
        "customer_id",
        F.coalesce(effective_version, F.lit(1)).alias("version_no"),
        *metric_cols,
    )
    join_keys = ["customer_id", "version_no"]
    return versions.join(sum_by_key(attributed_sales, *join_keys), join_keys).select(
        *join_keys,
        F.timestamp_micros(F.nullif("moment", F.lit(MIN_TIMESTAMP_MICROS))).alias(
            "valid_from"
        ),
        "valid_to",
        *CUSTOMERS_SCHEMA.names[1:],
        *metric_cols,
    )


def _with_version_columns(records: DataFrame) -> DataFrame:
    """Add `version_no` and `valid_to`, set only on records that differ from the previous one."""
    customer_window = Window.partitionBy("customer_id").orderBy("moment")
    later_rows_window = customer_window.orderBy(F.desc("moment")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    attributes = F.struct(*CUSTOMERS_SCHEMA.names)
    is_new_version = F.col("opens")
    next_version_start = F.min(F.when(is_new_version, F.col("moment"))).over(
        later_rows_window
    )
    return records.withColumn(
        "opens", ~attributes.eqNullSafe(F.lag(attributes).over(customer_window))
    ).select(
        *records.columns,
        F.when(
            is_new_version, F.count_if(is_new_version).over(customer_window).cast("int")
        ).alias("version_no"),
        F.when(is_new_version, F.timestamp_micros(next_version_start)).alias(
            "valid_to"
        ),
    )

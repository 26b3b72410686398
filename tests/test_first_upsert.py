"""Test a table's first upsert, which also deduplicates it by key. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, measure_rows_read, to_sorted_tuples
from tillwise.schemas import TABLE_SCHEMAS
from tillwise.scratch import materialize

SALES_COUNT = 5000


def make_sales_df(spark, *pairs):
    return make_df(
        spark,
        TABLE_SCHEMAS["sales"],
        [{"sale_id": key, "quantity": n} for key, n in pairs],
    )


def make_large_sales_df(spark):
    df = spark.range(SALES_COUNT, numPartitions=1).crossJoin(
        make_sales_df(spark, (None, 0))
    )
    return df.withColumn("sale_id", F.sha1(F.col("id").cast("string"))).drop("id")


def test_first_upsert_scans_table_three_times(spark, warehouse):
    sales_table = warehouse.table("sales")
    sales_table.replace(
        make_large_sales_df(spark).union(
            make_sales_df(spark, ("A", 1), ("A", 2), ("B", 1))
        )
    )
    updates_df = materialize(make_sales_df(spark, ("B", 2), ("C", 1)))
    assert (
        measure_rows_read(spark, lambda: sales_table.upsert(updates_df)) // SALES_COUNT
        == 3
    )


@pytest.mark.parametrize("larger", ["table", "upsert"])
def test_first_upsert_keeps_null_keys_deduplicates_and_archives_displaced_rows(
    spark, warehouse, larger
):
    duplicates = [(None, 1), ("", 1), ("copied", 1)] * 2
    existing_df = make_sales_df(
        spark, *duplicates, ("rivalled", 1), ("both", 1), ("changed", 1)
    )
    updates_df = make_sales_df(spark, ("both", 3), ("changed", None), ("new", 3))
    if larger == "table":
        existing_df = existing_df.union(make_large_sales_df(spark))
    else:
        updates_df = updates_df.union(make_large_sales_df(spark))
    sales_table = warehouse.table("sales")
    sales_table.append(existing_df)
    sales_table.append(make_sales_df(spark, ("rivalled", 2), ("both", 2)))
    sales_table.upsert(materialize(updates_df))
    merged_df = (
        sales_table.read()
        .filter("quantity IS DISTINCT FROM 0")
        .select("sale_id", "quantity")
    )
    assert to_sorted_tuples(merged_df) == [
        ("", 1),
        ("both", 3),
        ("changed", None),
        ("copied", 1),
        ("new", 3),
        ("rivalled", 2),
        (None, 1),
        (None, 1),
    ]
    assert sales_table.read().count() == SALES_COUNT + 8
    displaced_df = (
        warehouse.table("sales_displaced").read().select("sale_id", "quantity")
    )
    assert to_sorted_tuples(displaced_df) == [("both", 1), ("rivalled", 1)]

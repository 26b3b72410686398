"""Check that extracts are built, sorted and read back in few scans. All test data is synthetic."""

import random

import pytest

from tests.support import measure_rows_read, sql, to_sorted_tuples, write_dataset
from tillwise.plans import export
from tillwise.queries.dashboards import SALES_MART_SQL
from tillwise.scratch import materialize
from tillwise.sources import csv_files


def write_shop_with_sales(data_dir, sales):
    defaults = {"product_id": "P", "customer_id": "U", "order_status": "completed"}
    return write_dataset(
        data_dir,
        shop_products=[{"product_id": "P"}],
        shop_customers=[{"customer_id": "U"}],
        shop_sales=[defaults | sale for sale in sales],
    )


def test_summary_extract_is_sorted_in_one_scan(spark, tmp_path):
    months_df = materialize(spark.range(20, 0, -1, numPartitions=4).toDF("month_date"))
    rows_read = measure_rows_read(
        spark, lambda: export.write_extract(months_df, str(tmp_path), "monthly_trends")
    )
    assert rows_read == 20
    [part] = tmp_path.glob("monthly_trends.csv/part-*.csv")
    assert part.read_text().split() == ["month_date", *map(str, range(1, 21))]


def test_csv_without_multiline_records_is_not_rescanned(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n" + '1,"x,y"\n' * 1000)
    records = csv_files.read_csv(spark, str(tmp_path), ["a", "b"])
    assert measure_rows_read(spark, records.accepted.collect) // 1000 == 1


@pytest.mark.parametrize(
    "text, accepted, set_aside",
    [
        ("", [], []),
        ("1,\n\n1,\n", [("1", None)] * 2, []),
        ('1,x\n2,"y\n', [("1", "x")], [('2,"y',)]),
        ('1,"x\n\ny"\n2,z\n', [("1", "x\n\ny"), ("2", "z")], []),
    ],
)
def test_read_csv_handles_blank_malformed_and_multiline_records(
    spark, tmp_path, text, accepted, set_aside
):
    (tmp_path / "odd.csv").write_text(f"a,b\n{text}")
    records = csv_files.read_csv(spark, str(tmp_path), ["a", "b"])
    assert to_sorted_tuples(records.accepted.select("a", "b")) == accepted
    assert to_sorted_tuples(records.set_aside.select("record")) == set_aside

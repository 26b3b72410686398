"""Tests for incremental monthly trend updates with multiple pending batches, on synthetic data."""

from tests.support import make_df, record, measure_rows_read, sql, write_dataset
from tillwise.plans import incremental
from tillwise.queries.dashboards import INCREMENTAL_MONTHLY_TRENDS_SQL
from tillwise.schemas import RAW_SCHEMAS
from tillwise.sources.warehouse import Warehouse

PRODUCTS = [{"product_id": "P", "category": "Books"}]


def sale(sale_id, **overrides):
    return {
        "sale_id": sale_id,
        "product_id": "P",
        "customer_id": "U",
        "order_date": "2025-01-05",
        "order_status": "completed",
        "total_amount": "10",
    } | overrides


def test_scans_existing_sales_and_buyers_once_for_all_batches(spark, tmp_path):
    existing_sales = [sale(f"S{i}", customer_id=f"U{i}") for i in range(5000)]
    data_dir = write_dataset(
        tmp_path / "shop", shop_products=PRODUCTS, shop_sales=existing_sales
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), data_dir)
    records = [record(month, month=month, **sale(f"S{month}")) for month in (7, 8, 9)]
    raw_df = make_df(spark, RAW_SCHEMAS["sales"], records)
    incremental.update_monthly_trends(warehouse, raw_df.limit(0))
    rows_read = measure_rows_read(
        spark, lambda: incremental.update_monthly_trends(warehouse, raw_df)
    )
    assert rows_read // len(existing_sales) == len(["sales", "buyers"])

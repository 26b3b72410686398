from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_tables_equal,
    make_df,
    record,
    sql,
    stopping,
    to_sorted_tuples,
)
from tillwise.operators import trends
from tillwise.plans import cleaning, history, incremental, loading
from tillwise.queries.dashboards import INCREMENTAL_MONTHLY_TRENDS_SQL
from tillwise.schemas import RAW_SCHEMAS, TABLE_SCHEMAS
from tillwise.sources import csv_files
from tillwise.sources.dataset import read_raw_table
from tillwise.sources.warehouse import Warehouse


def write_input_csv(path, table, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\n".join([",".join(TABLE_SCHEMAS[table].names), *lines]).encode())


def test_restarted_load_is_idempotent_and_reports_missing_inputs(warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    write_input_csv(
        input_dir / "products.csv",
        "products",
        'P1,,"a ""fine"",\r\nlamp\\",,,,12.505,2024-01-01T08:00',
        "P1,,,,,,$5,2024-02-30",
    )
    write_input_csv(
        input_dir / "sales.csv",
        "sales",
        "S1,P1,,2024-03-01,2.0,,7,,,,,",
        ",p1,,,,,1e1,,,,,",
    )
    with stopping("sales"):
        loading.load_dataset(warehouse, str(input_dir))
    assert warehouse.table("products").read().count() == 2

    for _ in range(2):
        assert to_sorted_tuples(loading.load_dataset(warehouse, str(input_dir))) == [
            ("customers", 0, 0, None, None, 4, False),
            ("products", 2, 1, Decimal("12.51"), None, 4, True),
            ("reviews", 0, 0, 0, 0, 4, False),
            ("sales", 2, 1, 17, 1, 4, True),
        ]
    titles_df = warehouse.table("products").read().select("title", "launch_date")
    assert to_sorted_tuples(titles_df) == [
        ('a "fine",  lamp\\', date(2024, 1, 1)),
        (None, None),
    ]


def test_missing_amount_column_is_null_and_record_with_extra_fields_is_quarantined(
    warehouse, tmp_path
):
    write_input_csv(
        tmp_path / "products.csv" / "a.csv",
        "products",
        "P1",
        "P2,a,big, red,c,s,b,1.00,",
    )
    (tmp_path / "products.csv" / "b.csv").write_text("TITLE,product_id\nlamp,P3\n")
    assert loading.append_inputs(warehouse, str(tmp_path)) == ["products"]
    stored_df = warehouse.shop().products.select("product_id", "title", "price")
    assert to_sorted_tuples(stored_df) == [("P1", None, 0), ("P3", "lamp", None)]
    totals_df = loading.compute_control_totals(warehouse).filter(
        "column_name = 'title'"
    )
    assert to_sorted_tuples(totals_df) == [("products", "title", 2, 1, 1, 4)]


def test_cleaning_loaded_raw_data_is_idempotent_and_preserves_sales_count(
    spark, warehouse, tmp_path, sample_dir
):
    for name, schema in TABLE_SCHEMAS.items():
        raw_df = read_raw_table(spark, sample_dir, name).select(schema.names)
        csv_files.write_csv(raw_df, f"{tmp_path}/inputs/{name}.csv")
    loading.load_dataset(warehouse, f"{tmp_path}/inputs")
    first_report, second_report = (
        cleaning.full_cleaning(warehouse).first() for _ in range(2)
    )
    assert first_report.passed and second_report == (0, 0, 0, *first_report[3:])
    assert (
        warehouse.shop().sales.count()
        == read_raw_table(spark, sample_dir, "sales").count()
    )


def test_latest_load_takes_precedence_per_key_and_displaced_rows_are_archived(
    spark, warehouse, tmp_path
):
    for price in (1, 3, 2):
        lines = (f"P{number},,,,,,{price if number else 2}," for number in range(100))
        write_input_csv(
            tmp_path / str(price) / "products.csv", "products", *lines, *[""] * price
        )
        loading.append_inputs(warehouse, str(tmp_path / str(price)))
    assert to_sorted_tuples(warehouse.shop().products.groupBy("price").count()) == [
        (2, 100)
    ]
    loading.merge_delivery(
        warehouse, "products", make_df(spark, RAW_SCHEMAS["products"], [])
    )
    assert to_sorted_tuples(
        warehouse.table("products").read().groupBy("price").count()
    ) == [(2, 100)]
    displaced_df = warehouse.table("products_displaced").read()
    assert to_sorted_tuples(displaced_df.groupBy("price").count()) == [(1, 99), (3, 99)]


def test_late_arriving_record_is_inserted_in_order_in_customer_history(
    spark, tiny_warehouse
):
    def ingest(*records):
        history.update_customer_history(
            tiny_warehouse, make_df(spark, RAW_SCHEMAS["customers"], records)
        )
        versions_df = history.customer_versions(tiny_warehouse).filter(
            "customer_id = 'U9'"
        )
        return to_sorted_tuples(versions_df.select("version_no", "city"))

    oslo, rome = ({"customer_id": "U9", "city": city} for city in ("Oslo", "Rome"))
    assert ingest(record(1, hour=1, **oslo), record(2, hour=3, **oslo)) == [(1, "Oslo")]
    assert ingest(record(3, hour=2, **rome)) == [(1, "Oslo"), (2, "Rome"), (3, "Oslo")]
    assert ingest(record(4, hour=2, **oslo), record(3, hour=2, **rome)) == [(1, "Oslo")]


def test_review_records_with_extra_fields_are_quarantined_once(warehouse, tmp_path):
    write_input_csv(tmp_path / "files" / "one.csv", "reviews", "R1,P1", "R2,,,,,,,,")
    for _ in range(2):
        reviews_df = loading.read_review_files(warehouse, str(tmp_path / "files"))
    assert to_sorted_tuples(reviews_df) == [("one.csv", "R1", "P1", *[None] * 6)]
    quarantine_df = warehouse.table("review_files_quarantine").read()
    assert to_sorted_tuples(quarantine_df) == [
        ("one.csv", 3, csv_files.OVERLONG, "R2,,,,,,,,")
    ]


def test_replayed_record_does_not_overwrite_cleaned_row(spark, tiny_warehouse):
    fields = {
        "sale_id": "S9",
        "product_id": "P1",
        "customer_id": "U1",
        "total_amount": "-5",
    }
    batch_df = make_df(spark, RAW_SCHEMAS["sales"], [record(1, **fields)])
    loading.merge_delivery(tiny_warehouse, "sales", batch_df)
    cleaning.quick_cleaning(tiny_warehouse)
    loading.merge_delivery(tiny_warehouse, "sales", batch_df)
    stored_df = tiny_warehouse.sql(
        "SELECT total_amount FROM sales WHERE sale_id = 'S9'"
    )
    assert to_sorted_tuples(stored_df) == [(5,)]


def test_correction_removes_empty_month_and_recomputes_growth(spark, tiny_warehouse):
    sale = {"product_id": "P2", "customer_id": "U1", "order_status": "completed"}
    records = [
        record(1, sale_id="S3", order_date="2024-04-02", total_amount="30", **sale),
        record(2, month=8, sale_id="S2", order_status="cancelled"),
        record(
            3, month=8, sale_id="S5", order_date="2024-04-03", total_amount="1", **sale
        ),
    ]
    for num_records in (2, 3):
        raw_df = make_df(spark, RAW_SCHEMAS["sales"], records[:num_records])
        trends_df = incremental.update_monthly_trends(tiny_warehouse, raw_df)
        shop = tiny_warehouse.shop()
        assert_tables_equal(trends_df, trends.monthly_trends(shop.sales, shop.products))
    assert to_sorted_tuples(
        trends_df.select("year_month", "monthly_revenue", "unique_customers")
    ) == [
        ("2024-01", Decimal("95.01"), 1),
        ("2024-04", Decimal("31.00"), 1),
    ]


def test_incremental_trends_are_refreshed_after_cleaning(spark, tiny_warehouse):
    empty_df = make_df(spark, RAW_SCHEMAS["sales"], [])
    before = to_sorted_tuples(
        incremental.update_monthly_trends(tiny_warehouse, empty_df)
    )
    cleaning.full_cleaning(tiny_warehouse)
    shop = tiny_warehouse.shop()
    for _ in range(2):
        after = incremental.update_monthly_trends(tiny_warehouse, empty_df)
        assert (
            before
            != to_sorted_tuples(after)
            == to_sorted_tuples(trends.monthly_trends(shop.sales, shop.products))
        )
    assert len(tiny_warehouse.table(incremental.TOTALS_TABLE).history()) == 2


@pytest.mark.parametrize("table", ["monthly_totals", "monthly_buyers", "sales"])
def test_incremental_trends_resume_after_mid_batch_failure(
    spark, tmp_path, awkward_dir, table
):
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    raw_df = read_raw_table(spark, awkward_dir, "sales")
    with stopping(table, nth=2, after_write=True):
        incremental.update_monthly_trends(warehouse, raw_df)
    resumed_df = incremental.update_monthly_trends(warehouse, raw_df)
    assert_tables_equal(resumed_df, sql(awkward_dir, INCREMENTAL_MONTHLY_TRENDS_SQL))

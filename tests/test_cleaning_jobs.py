from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_tables_equal, make_df, stopping, to_sorted_tuples
from tillwise.plans import assessment, cleaning
from tillwise.schemas import SALES_SCHEMA, TABLE_SCHEMAS
from tillwise.sources.warehouse import Warehouse

TINY_REPORT = (1, 1, 1, True, 13, Decimal("320.01"), Decimal("106.67"))


def test_assessment_does_not_modify_source_tables(tiny_warehouse):
    checks_df = assessment.assess(tiny_warehouse)[assessment.VERDICT_TABLE]
    assert to_sorted_tuples(checks_df.filter("NOT passed")) == [
        ("purchase_before_registration", 2, False, False),
        ("revenue_mismatch", 1, False, False),
        ("sale_before_launch", 1, False, False),
    ]
    assert not any(tiny_warehouse.table(name).history() for name in TABLE_SCHEMAS)


def test_full_cleaning_aligns_registrations_with_repaired_dates_and_is_idempotent(
    tiny_warehouse,
):
    assert to_sorted_tuples(cleaning.full_cleaning(tiny_warehouse)) == [TINY_REPORT]
    cleaned = tiny_warehouse.shop()
    repaired_sale = cleaned.sales.filter("sale_id = 'S3'").first()
    assert (repaired_sale.order_date, repaired_sale.total_amount) == (
        date(2024, 3, 16),
        25,
    )
    assert to_sorted_tuples(
        cleaned.customers.select("customer_id", "registration_date")
    )[:2] == [
        ("U1", date(2023, 12, 31)),
        ("U2", date(2024, 2, 20)),
    ]
    assert to_sorted_tuples(cleaning.full_cleaning(tiny_warehouse)) == [
        (0, 0, 0, *TINY_REPORT[3:])
    ]
    assert_tables_equal(tiny_warehouse.table("sales_backup").read(), cleaned.sales)


@pytest.mark.parametrize(
    "table", ["sales_backup", "customers", cleaning.FULL_REPORT_TABLE]
)
def test_restart_completes_cleaning_and_preserves_original_backups(
    tiny_warehouse, table
):
    original = tiny_warehouse.shop()
    with stopping(table):
        cleaning.full_cleaning(tiny_warehouse)
    assert to_sorted_tuples(cleaning.full_cleaning(tiny_warehouse)) == [TINY_REPORT]
    assert_tables_equal(tiny_warehouse.table("sales_backup").read(), original.sales)
    assert_tables_equal(
        tiny_warehouse.table("customers_backup").read(), original.customers
    )


def test_rows_appended_between_failure_and_restart_are_preserved(spark, tiny_warehouse):
    with stopping("sales"):
        cleaning.full_cleaning(tiny_warehouse)
    tiny_warehouse.table("sales").append(
        make_df(spark, SALES_SCHEMA, [{"sale_id": "S5"}])
    )
    assert cleaning.full_cleaning(tiny_warehouse).first().total_records == 14


def test_restarted_quick_cleaning_reports_original_counts(spark, tmp_path, awkward_dir):
    def run_cleaning(warehouse):
        return cleaning.quick_cleaning(warehouse)[cleaning.QUICK_REPORT_TABLE].first()

    baseline, interrupted = (
        Warehouse(spark, f"{tmp_path}/{name}", awkward_dir) for name in "ab"
    )
    with stopping("reviews"):
        run_cleaning(interrupted)
    expected = run_cleaning(baseline)
    assert run_cleaning(interrupted) == expected and all(expected)
    assert run_cleaning(interrupted) == (0, 0, 0, 0, *expected[4:])

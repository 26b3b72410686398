"""Test the analysis and export jobs using a refresh that was interrupted twice and resumed."""

import csv
import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward import TINY_AS_OF_DATE
from tests.support import sql, stopping, to_sorted_tuples
from tillwise.plans import analytics, export, refresh
from tillwise.queries import REFRESH_DATE, analysis, dashboards
from tillwise.sources.dataset import read_raw_tables, read_shop
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory, awkward_dir):
    output_dir = tmp_path_factory.mktemp("refresh")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", awkward_dir)
    refresh_args = (
        warehouse,
        read_raw_tables(spark, awkward_dir),
        REFRESH_DATE,
        f"{output_dir}/extracts",
    )
    for table_name in ("full_cleaning_report", export.MANIFEST_TABLE):
        with stopping(table_name):
            refresh.refresh(*refresh_args)
    outputs = {row[0]: row[1:] for row in refresh.refresh(*refresh_args).collect()}
    segments_df = warehouse.table(SEGMENTS_TABLE).read()
    return SimpleNamespace(
        warehouse=warehouse, folder=output_dir, outputs=outputs, segments=segments_df
    )


def read_extract_rows(extracts_dir, name):
    rows = []
    for part_file in sorted(Path(extracts_dir, f"{name}.csv").glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_insights(warehouse):
    document = Path(warehouse.root, analytics.INSIGHTS_FILE).read_text()
    return json.loads(document, parse_float=Decimal)


def test_completed_stages_are_not_rerun(run):
    write_counts = {
        name: len(run.warehouse.table(name).history()) for name in run.warehouse.names()
    }
    multi_stage_counts = {"sales": 3, "customers": 2, "reviews": 2}
    assert write_counts == dict.fromkeys(write_counts, 1) | multi_stage_counts
    assert {
        "quality_verdict",
        "readiness_gates",
        "sales_backup",
        "sales_quarantine",
    } < set(write_counts)


def test_segments_cover_active_customers_and_match_cluster_profiles(run):
    active_df = run.warehouse.sql(
        """SELECT customer_id, count(*), coalesce(sum(total_amount), 0)
        FROM sales JOIN customers USING (customer_id) WHERE order_status = 'completed' GROUP BY 1"""
    )
    metrics_df = run.segments.select("customer_id", "total_orders", "total_revenue")
    assert to_sorted_tuples(metrics_df) == to_sorted_tuples(active_df)
    assert run.segments.select("segment_id").distinct().count() == active_df.count()
    cluster_sizes_df = run.segments.groupBy(
        F.col("segment_score") - 1, "segment_name"
    ).count()
    profiles_df = run.warehouse.table("cluster_profiles").read()
    assert to_sorted_tuples(cluster_sizes_df) == [
        profile[:3] for profile in to_sorted_tuples(profiles_df)
    ]


def test_insights_match_published_tables(run):
    insights = read_insights(run.warehouse)
    totals = run.segments.agg(
        F.count("*"), F.sum("total_revenue"), F.sum("lifetime_value")
    ).first()
    assert insights["customer_base"]["active_customers"] == totals[0]
    assert insights["revenue"]["historical_revenue"] == totals[1]
    assert insights["revenue"]["total_opportunity"] == totals[2]
    summary_df = run.warehouse.table("rfm_summary").read()
    top_segment = summary_df.orderBy(F.desc("total_segment_revenue")).first()
    assert list(insights["top_segment"].values()) == [
        top_segment[0],
        top_segment[3],
        top_segment[1],
    ]


@pytest.mark.parametrize(
    "name, sort_key",
    [
        ("customers_analysis", lambda row: -Decimal(row["clv_amount"])),
        (
            "sales_transactions",
            lambda row: -int(row["order_date"].replace("-", "") or 0),
        ),
        ("product_performance", lambda row: -Decimal(row["total_revenue"])),
        ("monthly_trends", lambda row: row["month_date"]),
        ("geographic_performance", lambda row: -Decimal(row["total_revenue"])),
    ],
)
def test_extracts_are_sorted_and_match_reported_totals(run, name, sort_key):
    rows = read_extract_rows(run.folder / "extracts", name)
    control_col = export.EXTRACTS[name].control_column
    assert rows and rows == sorted(rows, key=sort_key)
    control_total = control_col and sum(Decimal(row[control_col] or 0) for row in rows)
    assert run.outputs[name] == (len(rows), control_total)


def test_small_dataset_produces_reports_but_no_segments(tiny_warehouse):
    published = analytics.customer_analytics(tiny_warehouse, TINY_AS_OF_DATE)
    assert (
        published[SEGMENTS_TABLE].isEmpty()
        and published["clv_tier_summary"].count() == 2
    )
    insights = read_insights(tiny_warehouse)
    assert list(insights) == ["customer_base", "revenue", "top_segment"]
    assert insights["customer_base"]["activation_rate"] == "66.7%"
    assert insights["revenue"]["predicted_revenue"] == Decimal("13160.08")


def test_empty_dataset_produces_empty_outputs(spark, empty_dir):
    assert to_sorted_tuples(analysis.business_insights(spark, empty_dir)) == [
        (0, 0, *[None] * 9)
    ]
    manifest_df = dashboards.export_marts(spark, empty_dir)
    assert (
        to_sorted_tuples(manifest_df.select("row_count", "export_ok"))
        == [(0, False)] * 5
    )


def test_uninterrupted_refresh_matches_resumed_refresh(spark, run, awkward_dir):
    outputs = analysis.end_to_end_refresh(spark, awkward_dir).collect()
    assert {row[0]: row[1:] for row in outputs} == run.outputs


def test_legacy_segments_use_revenue_as_clv_and_zero_churn_probability(
    spark, awkward_dir
):
    segments_df = analytics.analyse(
        read_shop(spark, awkward_dir), REFRESH_DATE
    ).segments(legacy=True)
    legacy_df = segments_df.selectExpr(
        "lifetime_value = total_revenue", "churn_probability"
    )
    assert to_sorted_tuples(legacy_df.distinct()) == [(True, 0)]


def test_full_sales_mart_is_partitioned_by_month(spark, tiny_dir, tmp_path):
    for _ in range(2):
        mart_df = export.publish_sales_by_month(
            read_shop(spark, tiny_dir), str(tmp_path / "mart")
        )
    assert mart_df.count() == len(list(tmp_path.glob("mart/year_month=2024-*"))) == 3

"""Tests for streams that are restarted after failing between a write and its checkpoint commit."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, sql, stopping
from tillwise.models import churn
from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.operators.features import customer_sales_stats
from tillwise.queries import REPORT_DATE, live
from tillwise.schemas import RAW_SCHEMAS, SALES_SCHEMA, TABLE_SCHEMAS
from tillwise.sources import tables
from tillwise.sources.dataset import get_raw_table_path, get_table_path
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import live_tables
from tillwise.streaming.inbox import STATE_STORE_DEFAULTS, Inbox

LATER_DATE = date(2026, 1, 1)


@pytest.fixture
def warehouse(spark, tmp_path, awkward_dir):
    return Warehouse(spark, str(tmp_path / "warehouse"), awkward_dir)


def replay(warehouse, table_name):
    return Inbox(
        warehouse.spark,
        get_table_path(warehouse.source, table_name),
        TABLE_SCHEMAS[table_name],
    ).in_batches(3)


def customer_stats(inbox, warehouse):
    return live_tables.track_customer_stats(inbox, warehouse, REPORT_DATE)


@pytest.mark.parametrize(
    "table, job, source, expected",
    [
        (
            "sales_quality",
            live_tables.monitor_quality,
            "sales",
            live.STREAM_QUALITY_MONITOR_SQL,
        ),
        ("customer_stats", customer_stats, "sales", live.STREAM_CUSTOMER_STATS_SQL),
        (
            "monthly_revenue",
            live_tables.track_monthly_revenue,
            "sales",
            live.STREAM_MONTHLY_REVENUE_SQL,
        ),
        (
            "product_ratings",
            live_tables.track_product_ratings,
            "reviews",
            live.STREAM_PRODUCT_RATINGS_SQL,
        ),
    ],
    ids=["quality", "customers", "revenue", "ratings"],
)
def test_restart_processes_records_exactly_once(
    warehouse, table, job, source, expected
):
    inbox = replay(warehouse, source)
    with stopping(f"live_{table}", nth=2, after_write=True):
        job(inbox, warehouse)
    assert_tables_equal(job(inbox, warehouse), sql(warehouse.source, expected))
    assert len(warehouse.table(f"live_{table}").history()) == 3


def test_ingest_record_counts_reconcile_after_restart(spark, warehouse, awkward_dir):
    inbox = Inbox(
        spark, get_raw_table_path(awkward_dir, "sales"), RAW_SCHEMAS["sales"]
    ).in_batches(4)
    with stopping("live_sales", nth=3):
        live_tables.ingest_sales(inbox, warehouse)
    latest_df = live_tables.ingest_sales(inbox, warehouse)
    assert_tables_equal(latest_df, sql(awkward_dir, live.STREAM_SALES_INGEST_SQL))
    assert_tables_equal(warehouse.sql("SELECT * FROM live_sales"), latest_df)
    quarantined_count = warehouse.table("live_sales_quarantine").read().count()
    assert (
        latest_df.agg(F.sum("records_seen")).first()[0] + quarantined_count
        == inbox.arrived().count()
    )


def test_deduplicates_records_across_runs(spark, warehouse, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), SALES_SCHEMA)
    sales_df = warehouse.table("sales").read()
    for batch_df in (sales_df.filter("order_date > '2024-06-30'"), sales_df):
        batch_df.write.mode("append").parquet(inbox.folder)
        revenue_df = live_tables.track_monthly_revenue(inbox, warehouse)
    assert_tables_equal(
        revenue_df, sql(warehouse.source, live.STREAM_MONTHLY_REVENUE_SQL)
    )


def test_live_table_merges_upserts_on_read(warehouse):
    stats_df = customer_stats(replay(warehouse, "sales"), warehouse)
    assert_tables_equal(warehouse.sql("SELECT * FROM live_customer_stats"), stats_df)


def test_stream_continues_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 1)
    inbox = Inbox(
        spark, get_table_path(warehouse.source, "sales"), SALES_SCHEMA
    ).in_batches(5)
    expected = sql(warehouse.source, live.STREAM_CUSTOMER_STATS_SQL)
    assert_tables_equal(customer_stats(inbox, warehouse), expected)
    assert warehouse.table("live_customer_stats").superseded()


def test_streaming_churn_scores_match_batch_scores(warehouse):
    features_df = build_active_features(warehouse.shop(), REPORT_DATE, CHURN_FEATURES)
    model = churn.train(features_df)
    inbox = replay(warehouse, "sales")
    with stopping("live_churn_scores", nth=2):
        live_tables.score_churn(inbox, warehouse, model, REPORT_DATE)
    batch_scores_df = churn.score(model, features_df)
    assert_tables_equal(
        live_tables.score_churn(inbox, warehouse, model, REPORT_DATE), batch_scores_df
    )
    rescored_df = churn.score(
        model, build_active_features(warehouse.shop(), LATER_DATE, CHURN_FEATURES)
    )
    assert_tables_equal(
        live_tables.score_churn(inbox, warehouse, model, LATER_DATE), rescored_df
    )


def test_restart_with_later_date_updates_customers_without_new_sales(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), SALES_SCHEMA)
    sales_df = warehouse.table("sales").read()
    for bucket, as_of in enumerate([REPORT_DATE, LATER_DATE]):
        sales_df.filter(F.pmod(F.hash("customer_id"), 2) == bucket).write.parquet(
            inbox.folder, "append"
        )
        stats_df = live_tables.track_customer_stats(inbox, warehouse, as_of)
    assert_tables_equal(stats_df, customer_sales_stats(sales_df, LATER_DATE))
    assert list(
        tmp_path.glob("warehouse/live_customer_stats/_checkpoint/state/*/*/*.changelog")
    )
    assert not any(spark.conf.get(conf_key, None) for conf_key in STATE_STORE_DEFAULTS)


def test_churn_scores_are_empty_without_model(spark, tiny_dir):
    scores_df = live.stream_churn_scoring(spark, tiny_dir)
    assert scores_df.isEmpty() and scores_df.columns[1:] == [
        *CHURN_FEATURES,
        "churn_probability",
    ]

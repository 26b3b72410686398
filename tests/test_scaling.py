"""Test the skew handling, query plans and scan counts that jobs rely on for large tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CODEGEN_CONF,
    NO_BROADCAST_CONF,
    assert_tables_equal,
    measure_rows_read,
    settings,
)
from tillwise import scratch
from tillwise.operators import features, joins, lifecycle, quality, ranking, trends
from tillwise.operators.joins import join_dimensions
from tillwise.plans import assessment, cleaning
from tillwise.sources.dataset import read_shop
from tillwise.sources.warehouse import Warehouse


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark):
    """Return a skewed fact table and its dimension.

    A third of the fact rows are identical and share one hot key; another third have null keys.
    """
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(60_000, numPartitions=32).select(key.alias("key"))
    return fact_df, spark.range(40_000).selectExpr("id AS key", "-id AS attribute")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    fact_df, dim_df = lopsided
    with settings(spark, NO_BROADCAST_CONF):
        assert_tables_equal(
            join_dimensions(fact_df, {"key": dim_df}, how),
            fact_df.join(dim_df, "key", how),
        )


def test_salted_join_spreads_hot_and_null_keys(spark, lopsided):
    def max_partition_fraction(joined_df):
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("attribute")
        )
        return max(row[1] for row in partition_stats_df.collect()) / 60_000

    fact_df, dim_df = lopsided
    with settings(spark, NO_BROADCAST_CONF):
        assert max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(join_dimensions(fact_df, {"key": dim_df}, "left"))
            < 1 / 5
        )


def test_uniform_keys_are_not_salted(spark, lopsided):
    fact_df, dim_df = lopsided
    with settings(spark, NO_BROADCAST_CONF):
        assert "_salt" in get_executed_plan(join_dimensions(fact_df, {"key": dim_df}))
        assert "_salt" not in get_executed_plan(
            join_dimensions(fact_df.filter("key > 7"), {"key": dim_df})
        )


@pytest.mark.parametrize("kept", ["key = 7", "key IS NULL", "key < 0"])
def test_join_handles_single_key_null_keys_and_empty_input(spark, lopsided, kept):
    fact_df = lopsided[0].filter(kept)
    dim_df = lopsided[1]
    with settings(spark, NO_BROADCAST_CONF):
        assert_tables_equal(
            join_dimensions(fact_df, {"key": dim_df}, "left"),
            fact_df.join(dim_df, "key", "left"),
        )


def test_dimension_is_broadcast_only_within_threshold(spark, lopsided):
    fact_df, dim_df = lopsided
    assert "BroadcastHashJoin" in get_executed_plan(
        join_dimensions(fact_df, {"key": dim_df}, "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" not in get_executed_plan(
            join_dimensions(fact_df, {"key": dim_df}, "left")
        )


def test_shuffled_hash_join_is_used_only_for_small_dimension_partitions(
    spark, lopsided, monkeypatch
):
    fact_df, dim_df = lopsided
    with settings(spark, NO_BROADCAST_CONF):
        assert "ShuffledHashJoin" in get_executed_plan(
            join_dimensions(fact_df, {"key": dim_df})
        )
        assert "SortMergeJoin" in get_executed_plan(
            join_dimensions(fact_df.filter("key > 7"), {"key": dim_df})
        )
        monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 1000)
        assert "SortMergeJoin" in get_executed_plan(
            join_dimensions(fact_df, {"key": dim_df})
        )


def test_ranking_splits_tied_rows_across_partitions(spark, lopsided, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(scratch.materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    with settings(spark, NO_BROADCAST_CONF):
        ranked_df = ranking.with_row_number(lopsided[0], ["key"], "place")
    assert (
        materialized_dfs[-1].groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 60_000 / 5
    )
    rank_stats_df = ranked_df.filter("key = 7").agg(
        F.min("place"), F.max("place"), F.count_distinct("place")
    )
    assert rank_stats_df.first() == (20_003, 40_003, 20_001)


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top_n_df = ranking.top_n_per_group(df, ["id"], 3, "place", ["side"])
    assert "row_number(), 3, Partial" in get_executed_plan(top_n_df)


def test_features_use_one_pruned_filtered_scan_and_one_shuffle_per_table(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            features.customer_features(read_shop(spark, sample_dir), date(2025, 7, 1))
        )
    [scan] = [line for line in plan.splitlines() if "shop_sales" in line]
    assert "EqualTo(order_status,completed)" in scan
    assert "shipping_address" not in scan and "sale_id" not in scan
    assert plan.count("Exchange hashpartitioning") == len(
        ["sales", "reviews", "customers"]
    )


def test_salting_preserves_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    shop = read_shop(spark, awkward_dir)
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_executed_plan(
            trends.approx_trailing_buyers(shop.sales, shop.products)
        )
    [scan] = [line for line in plan.splitlines() if "shop_sales" in line]
    assert "_salt" in plan and "EqualTo(order_status,completed)" in scan
    assert "shipping_address" not in scan and "total_amount" not in scan


def test_quality_gate_runs_only_required_scans(spark, sample_dir):
    shop = read_shop(spark, sample_dir)
    plan = get_executed_plan(
        quality.count_violations(shop, quality.QUALITY_GATES["readiness"])
    )
    assert plan.count("FileScan") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    "job, most",
    [(assessment.assess, 4), (cleaning.quick_cleaning, 5), (cleaning.full_cleaning, 6)],
)
def test_job_stays_within_sales_scan_limit(spark, tmp_path, sample_dir, job, most):
    warehouse = Warehouse(spark, str(tmp_path), sample_dir)
    sales_table = warehouse.table("sales")
    row_count = sales_table.replace(
        sales_table.read().withColumn("copy", F.explode(F.lit([0] * 40)))
    ).count()
    with settings(spark, NO_BROADCAST_CONF | CODEGEN_CONF):
        assert measure_rows_read(spark, lambda: job(warehouse)) // row_count <= most


@pytest.mark.parametrize(
    "build",
    [
        quality.quality_verdict,
        quality.orphan_rows,
        lambda shop: trends.monthly_trends(shop.sales, shop.products),
        lambda shop: lifecycle.monthly_snapshots(
            shop.customers, shop.sales, date(2025, 7, 1)
        ),
        lambda shop: features.customer_features(shop, date(2025, 7, 1)),
    ],
)
def test_large_table_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, build
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(build(read_shop(spark, sample_dir)))
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "Python")
        if operator in plan
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(1, numPartitions=1))
    assert scratch.materialize(materialized_df) is materialized_df
    [path] = materialized_df.inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "step")

"""Check that refresh steps keep shuffle volume low. All IDs and addresses are synthetic."""

import random
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import NO_BROADCAST_CONF, measure_shuffle_bytes, make_df, settings
from tillwise.functions.ids import pack_id
from tillwise.operators import joins, repairs
from tillwise.schemas import TABLE_SCHEMAS

COUNT, ADDRESS_BYTES = 1000, 2000


@pytest.fixture
def wide_sales(spark):
    """Return sales with large addresses, with every hundredth sale dated a year earlier."""
    rng = random.Random(0)
    rows = [
        {
            "sale_id": str(i),
            "product_id": str(i % 7),
            "order_date": "2025-01-01" if i % 100 else "2024-01-01",
            "shipping_address": rng.randbytes(ADDRESS_BYTES // 2).hex(),
        }
        for i in range(COUNT)
    ]
    return make_df(spark, TABLE_SCHEMAS["sales"], rows)


def test_first_upsert_shuffles_only_duplicate_and_changed_rows(
    spark, warehouse, wide_sales
):
    sales_table = warehouse.table("sales")
    sales_table.replace(wide_sales.union(wide_sales.filter("sale_id = '1'")))
    updates_df = make_df(
        spark, TABLE_SCHEMAS["sales"], [{"sale_id": "2"}, {"sale_id": "new"}]
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_bytes(spark, lambda: sales_table.upsert(updates_df))
            < COUNT * ADDRESS_BYTES / 10
        )
    counts_df = sales_table.read().agg(
        F.count("*"), F.count_distinct("sale_id"), F.count("product_id")
    )
    assert counts_df.first() == (COUNT + 1, COUNT + 1, COUNT - 1)


def test_fix_prelaunch_sales_shuffles_only_candidate_rows(spark, warehouse, wide_sales):
    product_rows = [
        {"product_id": str(i), "launch_date": "2024-06-01"} for i in range(7)
    ]
    products_df = make_df(spark, TABLE_SCHEMAS["products"], product_rows)
    sales_table = warehouse.table("sales")
    with settings(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: sales_table.replace(
                repairs.fix_prelaunch_sales(wide_sales, products_df)
            ),
        )
    assert shuffle_bytes < COUNT * ADDRESS_BYTES / 10
    counts_by_date = dict(sales_table.read().groupBy("order_date").count().collect())
    assert counts_by_date == {date(2024, 6, 16): 10, date(2025, 1, 1): COUNT - 10}


def test_stored_tables_compress_high_cardinality_text(warehouse, wide_sales):
    warehouse.table("sales").replace(wide_sales)
    stored_bytes = sum(
        part_file.stat().st_size
        for part_file in Path(warehouse.root).rglob("*.parquet")
    )
    assert stored_bytes < 0.7 * COUNT * ADDRESS_BYTES


def test_saturated_bloom_filter_drops_no_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "SUMMARY_SLOTS", 4)
    key_hash = F.xxhash64("id")
    split_dfs = joins.split_by_bloom_filter(
        spark.range(500), key_hash, spark.range(100).select(key_hash)
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert set(range(100)) < set(candidate_ids) and sorted(
        candidate_ids + unmatched_ids
    ) == list(range(500))


def test_pack_id_keeps_distinct_ids_distinct(spark):
    canonical = str(uuid.UUID(bytes=b"jjjjjjjjjjjjjjjj"))
    ids = [
        canonical,
        canonical.upper(),
        f"{canonical} ",
        f"{canonical}\n",
        canonical.replace("-", ""),
        "j" * 16,
        "",
    ]
    df = spark.createDataFrame([(raw_id,) for raw_id in [*ids, None]], "id string")
    *packed_ids, packed_null = (row[0] for row in df.select(pack_id("id")).collect())
    assert (
        len(set(map(bytes, packed_ids))) == len(ids)
        and len(packed_ids[0]) == 17
        and packed_null is None
    )

"""Fixed-size, mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14
MERGE_GROUPS = 512


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first because `hll_sketch_agg` supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), REGISTER_BITS
    )


def merge_group_key() -> Column:
    """Return the first-stage key for a two-stage merge, so no task receives every sketch."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")

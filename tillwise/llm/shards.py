"""Range-partition a corpus by document id into shards of roughly equal text size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.execution import make_arrow_udf, text_bytes
from tillwise.operators.ranking import with_running_totals
from tillwise.scratch import materialize

# Above this count, shard size increases instead. This bounds the data collected and broadcast.
MAX_SHARDS = 1 << 20
# Fixed size added to each row so that empty documents also count towards shard size.
ROW_OVERHEAD_BYTES = 64
MAX_SORT_KEY = 2**63 - 1


def compute_shard_boundaries(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the first id of each shard in ascending order, independent of input partitioning.

    Null ids sort last. An id with enough duplicate rows to span several shards is listed once per
    shard.
    """
    size = F.sum(F.length(text_bytes()) + ROW_OVERHEAD_BYTES).alias("size")
    sizes = materialize(docs.groupBy(_sort_key()).agg(size, F.count("*").alias("rows")))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    end = F.col("end")
    start = F.col("end") - F.col("size")
    shards_started = F.least(
        F.ceil(end / shard_bytes) - F.ceil(start / shard_bytes), "rows"
    ).alias("begun")
    cumulative_sizes = with_running_totals(sizes, ["place"], {"end": F.col("size")})
    boundaries = (
        cumulative_sizes.select("place", shards_started).filter("begun > 0").toArrow()
    )
    return np.sort(
        np.repeat(boundaries["place"].to_numpy(), boundaries["begun"].to_numpy())
    )


def assign_shards(docs: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Assign each row a shard, returning `(shard, place, doc_id, text)`. `place` is the sort key.

    Rows whose id spans several shards are salted to distribute them across those shards.
    """
    broadcast_boundaries = docs.sparkSession.sparkContext.broadcast(boundaries)

    def find_shards(sort_keys: pa.Array, salts: pa.Array) -> pa.Array:
        first, end = (
            np.searchsorted(broadcast_boundaries.value, sort_keys, side)
            for side in ("left", "right")
        )
        return pa.array(end - 1 - salts.to_numpy() % np.maximum(end - first, 1))

    rows = docs.select(_sort_key(), "doc_id", "text")
    if not arrays.changes(boundaries).all():
        # The salt depends on row order, so sort to make it deterministic. A retried task may
        # receive its rows in a different order and would otherwise drop some and duplicate others.
        rows = rows.sortWithinPartitions("doc_id", "text")
    rows = rows.withColumn("salt", F.monotonically_increasing_id())
    shard = make_arrow_udf(find_shards, "long")("place", F.xxhash64("salt")).alias(
        "shard"
    )
    return rows.select(shard, "place", F.col("doc_id").cast("long"), "text")


def _sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_SORT_KEY)).alias("place")

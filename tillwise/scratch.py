"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tillwise import files

# Unlike Spark's default codec, zstd also compresses non-repetitive strings such as random IDs.
COMPRESSION = "zstd"

_get_app_temp_dir = cache(files.temporary_folder)
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, fall back to a temp directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(files.temporary_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid for the lifetime of the application."""
    return f"{_get_app_temp_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so downstream steps don't recompute it.

    Unlike a cache, the files survive executor loss. They also allow column pruning and give the
    optimizer an accurate size for deciding whether a broadcast join is safe.
    """
    if rows in _materialized_dfs:
        return rows
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression=COMPRESSION)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df


def materialize_partitioned_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Materialize a DataFrame partitioned by `columns` to enable partition pruning."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.partitionBy(*columns).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_preserving_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()

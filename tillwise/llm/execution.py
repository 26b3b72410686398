"""Helpers for running NumPy kernels over texts in Spark tasks and aggregating their counts."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillwise import files
from tillwise.llm.texts import BLOCK_BYTES, Texts, iter_blocks
from tillwise.scratch import new_scratch_path

# Count tables are split into slices of this many entries, and each slice is summed by one task.
SLICE_ENTRIES = 1 << 13

Batches = Iterator[pa.RecordBatch]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a composite key from the document id and a hash of the text.

    The key distinguishes documents with null or duplicate ids. Only exact duplicates share a key.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_bytes()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF whose result is cast to `return_type`."""
    _ship_library(SparkSession.active().sparkContext)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_and_cast(*columns: pa.Array) -> pa.Array:
        return func(*columns).cast(arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_and_cast, spark_type).asNondeterministic()


def map_text_blocks(
    kernel: Callable[[Texts], pa.Array],
    return_type: str,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` to a text column one block at a time, without a shuffle."""

    def apply_kernel(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for texts in iter_blocks(values, block_bytes)]
        )

    return make_arrow_udf(apply_kernel, return_type)(text_bytes(column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's record batches. It yields batches as lists of columns."""
    _ship_library(df.sparkSession.sparkContext)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)
        # Python workers are reused, so later tasks would otherwise inherit this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def aggregate_text_counts(
    docs: DataFrame,
    update_counts: Callable[[Texts, np.ndarray], None],
    shape: tuple[int, ...],
    block_bytes: int = BLOCK_BYTES,
) -> np.ndarray:
    """Build an integer count table over all texts. `update_counts` adds a block's counts in place.

    Each task builds a partial table, and a shuffle sums the partial tables slice by slice. The
    driver therefore collects only one table, and the result is independent of the partitioning.
    """
    size = int(np.prod(shape))
    padded_size = -(-size // SLICE_ENTRIES) * SLICE_ENTRIES

    def count_partition(batches: Batches) -> Iterator[list]:
        table = np.zeros(padded_size, np.int64)
        for texts in chain.from_iterable(
            iter_blocks(batch[0], block_bytes) for batch in batches
        ):
            update_counts(texts, table[:size].reshape(shape))
        slices = table.reshape(-1, SLICE_ENTRIES)
        nonzero_ids = np.flatnonzero(slices.any(axis=1))
        yield [
            nonzero_ids,
            [_compress_counts(slices[slice_id]) for slice_id in nonzero_ids],
        ]

    schema = "slice long, counts binary"
    partial_counts = map_batches(
        docs.select(text_bytes().alias("text")), count_partition, schema
    )
    table = np.zeros(padded_size, np.int64)
    for slice_id, counts in map_batches(
        partial_counts.repartition("slice"), _sum_slices, schema
    ).collect():
        table.reshape(-1, SLICE_ENTRIES)[slice_id] = _decompress_counts(counts)
    return table[:size].reshape(shape)


def _sum_slices(batches: Batches) -> Iterator[list]:
    totals = {}
    for batch in batches:
        for slice_id, counts in zip(*batch.to_pydict().values()):
            totals[slice_id] = totals.get(slice_id, 0) + _decompress_counts(counts)
    yield [list(totals), [_compress_counts(counts) for counts in totals.values()]]


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts, "zstd", asbytes=True)


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, SLICE_ENTRIES * 8, "zstd"), np.int64)


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this package to the executors once per context, so they do not need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        queue = [("tillwise", resources.files("tillwise"))]
        for name, entry in queue:
            if entry.is_dir():
                queue += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    path = new_scratch_path(spark, "library") + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)

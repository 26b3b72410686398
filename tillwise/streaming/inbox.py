"""Stream Parquet files from a landing directory into a table with exactly-once semantics."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.scratch import new_scratch_path
from tillwise.sources.tables import Table

# State grows with the number of customers and sales, so keep it off-heap in RocksDB unless the
# session is configured otherwise.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory of Parquet files with a declared schema.

    A job processes the available files and then stops, unless `poll_every` sets a trigger interval
    such as `1 minute`, in which case it keeps polling.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    files_per_batch: int = 1000
    poll_every: str | None = None

    def in_batches(self, num_batches: int) -> "Inbox":
        """Return an inbox that replays the existing data in about `num_batches` micro-batches.

        The data is copied only if there are fewer files than batches.
        """
        history_df, inbox = self.arrived(), self
        if len(history_df.inputFiles()) < num_batches:
            inbox = replace(self, folder=new_scratch_path(self.spark, "replay"))
            rows_per_file = math.ceil(history_df.count() / num_batches)
            history_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                inbox.folder
            )
        files_per_batch = max(1, round(len(inbox.arrived().inputFiles()) / num_batches))
        return replace(
            inbox, files_per_batch=min(files_per_batch, self.files_per_batch)
        )

    def arrived(self) -> DataFrame:
        """Read the files received so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def feed(
        self,
        stream_df: DataFrame,
        table: Table,
        write_batch: Callable[[DataFrame, str], object] | None = None,
    ) -> DataFrame:
        """Write a stream derived from this inbox to `table`, and return the table's contents.

        `write_batch` takes each micro-batch and its label, and defaults to an upsert. It must label
        its writes and write to `table` last, so that a batch replayed on restart is applied once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if table.has(label):
                # Already committed, but the batch must still run to update Spark's state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                (write_batch or table.upsert)(batch_df, label)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with _use_state_store_defaults(self.spark):
            query = writer.start()
        query.awaitTermination()
        return table.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task. Partial aggregation merges
    duplicates before the shuffle, and a row is new if its first and latest batch timestamps match.
    State is never evicted, since a duplicate may arrive at any time.
    """
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

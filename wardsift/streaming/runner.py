"""Utilities for reading file streams and writing them to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardsift.sources.files import is_file, read_json
from wardsift.sources.store import Metadata, Store

# Without a watermark, state grows with the data and must be stored on disk, not on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    if is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        directory, sep, filename = path.rpartition("/")
        path = f"{directory}{sep}{{{filename}}}"
    # By default, Spark skips files that are over a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas this aggregation
    combines duplicates map-side. The batch timestamp is stored in the checkpoint, so a replayed
    batch emits the same rows.
    """
    timestamped = df.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped.groupBy(df.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries, checkpointing to ``store`` so that each run resumes from the last.

    By default, a query processes all available data and stops. If ``every`` is set to a trigger
    interval such as ``"5 minutes"``, it polls for new files until stopped.
    """

    store: Store
    every: str | None = None

    def for_each_batch(
        self,
        updates: DataFrame,
        table: str,
        handler: Callable[[DataFrame, Metadata], None],
        arguments: Any = None,
    ) -> None:
        """Call ``handler`` on each batch that has not yet been committed to ``table``.

        ``handler`` must fully evaluate the batch exactly once, write ``table`` last, and commit the
        given metadata with that write. Batch IDs are only valid within one checkpoint, so a table
        written from a different checkpoint, or with different JSON ``arguments``, is rejected.
        """
        checkpoint = self.store.path(f"{table}_checkpoint")
        mismatch_msg = (
            f"{table} does not belong to {checkpoint}: restore both or use a new folder"
        )

        def read_query_id() -> str | None:
            spark = self.store.spark
            path = f"{checkpoint}/metadata"
            return read_json(spark, path)["id"] if is_file(spark, path) else None

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            next_batch_id = self.store.notes(table).get("batch_id", -1) + 1
            if batch_id > next_batch_id:
                raise ValueError(mismatch_msg)
            if batch_id == next_batch_id:
                handler(
                    batch,
                    {
                        "batch_id": batch_id,
                        "query_id": read_query_id(),
                        "arguments": arguments,
                    },
                )
            else:
                # A replayed batch must still be evaluated so that Spark updates its state store.
                batch.write.format("noop").mode("append").save()

        metadata = self.store.notes(table)
        if metadata.get("query_id") not in (None, read_query_id()):
            raise ValueError(mismatch_msg)
        if metadata.get("arguments", arguments) != arguments:
            raise ValueError(
                f"{table} was filled with other arguments: {metadata['arguments']}"
            )
        writer = updates.writeStream.outputMode("update").foreachBatch(
            process_batch_once
        )
        self._run(writer.option("checkpointLocation", checkpoint))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        conf = self.store.spark.conf
        unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
        # A query copies the session config at startup, so these can be unset once it has started.
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONF[key])
        try:
            query = writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()

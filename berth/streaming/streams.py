"""Stream sources, sinks and stateful operators over append-only tables.

Sources are folders of Parquet files that are only ever appended to (an
overwritten source would replay its rows).  Every query keeps its read
position and operator state in its own checkpoint folder, so a stopped query
restarts where it left off and a sink sees each row once.  Queries run with
``availableNow`` triggers: they drain what is there, in micro-batches, and
stop; only the queries started here are stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMORY_PROVIDERS = {None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Start queries with RocksDB state (kept on local disk, snapshotted to the
    checkpoint) when the session uses the default in-memory provider.

    Deduplication and alert state grows with distinct keys; RocksDB keeps it
    off the executor heap.  The provider is recorded in each query's
    checkpoint, so restarts keep it whatever the session says later.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if current in MEMORY_PROVIDERS:
        spark.conf.set(PROVIDER_KEY, DISK_PROVIDER)
    try:
        yield
    finally:
        if current in MEMORY_PROVIDERS:
            if current:
                spark.conf.set(PROVIDER_KEY, current)
            else:
                spark.conf.unset(PROVIDER_KEY)


def _start(writer, spark: SparkSession) -> StreamingQuery:
    with disk_backed_state(spark):
        return writer.start()


def append_to_source(df: DataFrame, path: str) -> str:
    """Append rows to an append-only Parquet source folder."""
    df.write.mode("append").parquet(path)
    return path


def read_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = 1) -> DataFrame:
    """Read a Parquet source folder as a stream: existing files, then new ones."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table as a stream: its existing rows, then its appends."""
    return spark.readStream.table(name)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def to_files(stream: DataFrame, path: str, checkpoint: str, name: str | None = None,
             partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once (file sink with its own log)."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return drain(_start(writer, stream.sparkSession))


def to_table(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a catalog table; the checkpoint makes restarts add no duplicates."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    with disk_backed_state(stream.sparkSession):
        query = writer.toTable(table)
    return drain(query)


def per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
              mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on each micro-batch (it must be idempotent per batch id)."""
    writer = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .outputMode(mode).trigger(availableNow=True))
    return drain(_start(writer, stream.sparkSession))


def versioned_upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer keeping each batch's updated rows under its batch id.

    Re-running a batch overwrites its own folder, so retries are idempotent;
    the current table is the latest batch's row per key (see ``latest_rows``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The current row per key of a versioned upsert folder (largest batch id wins)."""
    data = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    latest = F.max_by(F.struct(*value_cols), "batch_id").alias("_v")
    return data.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def late_by(received: str, requested: str, seconds: int) -> Column:
    """True when a row arrived more than ``seconds`` after it was made."""
    lag = F.unix_micros(F.col(received)) - F.unix_micros(F.col(requested))
    return lag > F.lit(seconds * 1_000_000)

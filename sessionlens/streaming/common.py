"""Shared pieces of the streaming jobs.

Every streaming job runs with ``trigger(availableNow=True)``: it processes
what has arrived, records its progress in a checkpoint folder, and stops. Run
again with the same folders, it resumes where it stopped. Sinks written from
``foreachBatch`` put each micro-batch in its own ``batch=<id>`` folder and
overwrite it, so a batch replayed after a failure replaces its first attempt
instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def single_file_source(path: str) -> str:
    """A glob that matches exactly one file.

    The file stream source takes folders or glob patterns; a glob whose last
    character is a one-letter class matches the same single file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk unless the cluster names a state store.

    The de-duplication and distinct-client states grow with distinct rows, so
    they should not live on the JVM heap. A provider given in the cluster's
    Spark configuration is left alone; a query resumed from a checkpoint keeps
    the provider it started with.
    """
    if spark.sparkContext.getConf().contains(STATE_STORE_KEY):
        return
    spark.conf.set(STATE_STORE_KEY, DISK_STATE_STORE)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` (a folder of arriving files or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_available(writer) -> None:
    """Start a query that processes everything available, wait for it, and surface its failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def batch_folder_writer(path: str, transform=None, partition_by: list[str] | None = None):
    """A foreachBatch function writing each micro-batch to ``path/batch=<id>``, replacing any earlier attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All batch folders of a foreachBatch sink, with the batch id as a column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)

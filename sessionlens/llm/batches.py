"""Memory of Python workers: the size of the batches that they get, and what they keep between them."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def limit_batches(spark: SparkSession) -> None:
    """Bound batches by bytes, as rows of long texts add up, unless the cluster's configuration names a bound."""
    if not spark.sparkContext.getConf().contains(BATCH_BYTES_KEY):
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def return_memory() -> None:
    """Give memory that this process has freed back to the system: Spark keeps workers for later stages, idle or not."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)

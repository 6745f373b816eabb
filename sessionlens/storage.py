"""Where jobs keep checkpoints and the tables they write.

Jobs cut long lineages with reliable checkpoints and write their tables into
the shared folder that the cluster names in ``spark.checkpoint.dir``. The
setting is read from the session; nothing here picks a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch tables", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if needed."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    """Base folder for written tables: ``sessionlens.output.dir``, else under the checkpoint folder."""
    try:
        configured = spark.conf.get("sessionlens.output.dir")
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tables"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame with a reliable checkpoint, so lost executors do not recompute its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Parquet by itself looks at sizes only every 100 rows, so as many would be held in memory at once.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1, "parquet.block.size": 1 << 24}


def write_and_read(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """The rows, written as a table and read again: Spark then knows their size and picks joins by it.

    Rows of some MB each are written and read a few at a time if ``large_rows`` is set.
    """
    path = new_output_dir(df.sparkSession, name)
    if (scratch := _SCRATCH.get()) is not None:
        scratch.append(path)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``write_and_read`` writes inside, once the block ends and nothing reads them any more."""
    made: list[str] = []
    outer = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(outer)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)

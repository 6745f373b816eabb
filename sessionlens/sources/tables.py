"""Readers for the parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def labelled_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_sessions")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def with_file_id(df: DataFrame) -> DataFrame:
    """Add ``file_id``, which names the folder of a source file's rows: a digest, as full paths can exceed a name's length."""
    return df.withColumn("file_id", F.sha2(F.col("source_file").cast("binary"), 256))


# Lines of one source file that are written together, and files that its rows are written to at most if they are no lines.
LINES_PER_FILE, FILES_PER_SOURCE = 1 << 17, 8


def by_source_file(df: DataFrame) -> DataFrame:
    """Rows with ``file_id``, dealt out so that a writer puts few files into each source file's folder.

    A large source file is still written by several tasks. Lines stay with their neighbours, as these compress well.
    """
    rows = with_file_id(df)
    if "line_no" in df.columns:
        return rows.repartition(F.col("file_id"), F.floor(F.col("line_no") / F.lit(LINES_PER_FILE)))
    part = F.pmod(F.xxhash64(*[c for c, kind in rows.dtypes if not kind.startswith("map")]), F.lit(FILES_PER_SOURCE))
    return rows.repartition(F.col("file_id"), part)

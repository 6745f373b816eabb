"""Delimited-text tables: session tables per log file and trainer input files.

Writers keep values byte for byte (no trimming, quotes escaped) and readers
take explicit schemas, except the trainer reader that infers column types for
files of any width.
"""

from __future__ import annotations

import csv
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.schemas import FEATURES, SESSION_SCHEMA, TRAINING_SCHEMA
from sessionlens.sources.logs import DECIMAL_PATTERN
from sessionlens.sources.tables import by_source_file

WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
}
READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by: list[str] | None = None,
              overwrite_partitions: bool = False) -> str:
    writer = df.write.options(**WRITE_OPTIONS).option("header", str(header).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if overwrite_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             line_breaks: bool = True) -> DataFrame:
    """Read a delimited table; without ``line_breaks`` inside values, large files are split across tasks."""
    return spark.read.options(**READ_OPTIONS).option("multiLine", line_breaks).option("header", str(header).lower()).schema(schema).csv(path)


def write_sessions(sessions: DataFrame, path: str) -> str:
    """One headered table per source log file, in a folder named by a digest of the file's full path.

    Re-writing replaces only the folders of the files present in ``sessions``.
    """
    rows = by_source_file(sessions.select(*[f.name for f in SESSION_SCHEMA.fields]))
    return write_csv(rows, path, True, ["file_id"], overwrite_partitions=True)


def read_session_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back a per-file session folder written by ``write_sessions``."""
    cols = [f.name for f in SESSION_SCHEMA.fields]
    return read_csv(spark, path, SESSION_SCHEMA, True).select(*cols)


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop every column whose name contains a match of ``pattern`` (case-sensitive)."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file under ``path``."""
    first_blocks = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), "value")
        .where("_start = 0").withColumn("_row", F.monotonically_increasing_id())
    )
    return first_blocks.groupBy("_file").agg(F.min_by("value", "_row").alias("_header"))


def read_sessions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder tree of headered session tables and merge them by column name.

    Each file's own header says where its columns are, so files may order them
    differently or lack some, which are then null. Columns outside ``schema``,
    such as a saved unnamed index, are dropped. Only the distinct header lines
    come to the driver. Names must not contain line breaks.
    """
    headers = _headers(spark, path)
    layouts = {r["_header"]: next(csv.reader([r["_header"]]), []) for r in headers.select("_header").distinct().collect()}
    if not layouts:
        return spark.createDataFrame([], schema)
    width = max(map(len, layouts.values()))
    cells = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max(width, 1))])
    rows = (
        spark.read.options(**READ_OPTIONS).option("header", "true").option("recursiveFileLookup", "true")
        .schema(cells).csv(path).select("*", F.col("_metadata.file_path").alias("_file")).join(headers, "_file")
    )

    def column(name: str) -> Column:
        places = [F.when(F.col("_header") == header, F.col(f"_c{names.index(name)}"))
                  for header, names in layouts.items() if name in names]
        return F.coalesce(*places, F.lit(None))

    return rows.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def union_by_name(tables: list[DataFrame]) -> DataFrame:
    """Concatenate tables aligned by column name; a missing column is null for that table's rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def training_layout(sessions: DataFrame) -> DataFrame:
    """Six features then the label, identifiers removed."""
    return sessions.select(*[F.col(f.name).cast(f.dataType) for f in TRAINING_SCHEMA.fields])


def export_training_table(sessions: DataFrame, path: str, header: bool) -> str:
    """Write the training layout as delimited text, with or without a header line."""
    return write_csv(training_layout(sessions), path, header)


def read_training_table(spark: SparkSession, path: str, header: bool) -> DataFrame:
    return read_csv(spark, path, TRAINING_SCHEMA, header, line_breaks=False)


def read_features_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headerless file of any width with inferred types; the last column is the label.

    Returns ``features`` (the earlier columns as doubles, in file order) and a
    double ``label``. A missing path is a clear error.
    """
    try:
        raw = spark.read.option("inferSchema", "true").option("header", "false").csv(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"training file not found: {path}") from err
    cols = raw.columns
    if len(cols) < 2:
        raise ValueError(f"training file {path} needs at least one feature and a label")
    return raw.select(
        F.array(*[F.col(c).cast("double") for c in cols[:-1]]).alias("features"),
        F.col(cols[-1]).cast("double").alias("label"),
    )


class MalformedTrainingFileError(ValueError):
    """A fixed-width training file has a short row or a non-numeric field."""


FIXED_FIELDS = 7


def read_features_fixed(spark: SparkSession, path: str) -> DataFrame:
    """A headerless seven-column file read as text and converted to doubles, failing on bad lines.

    The check reads every field (no column pruning can hide a short row): a
    line with another field count or a field that is not a decimal number
    rejects the job.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(FIXED_FIELDS)]
                          + [T.StructField("_corrupt", T.StringType())])
    raw = (
        spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt").csv(path)
    )
    bad = F.col("_corrupt").isNotNull()
    for i in range(FIXED_FIELDS):
        bad = bad | ~F.coalesce(F.col(f"f{i}").rlike(DECIMAL_PATTERN), F.lit(False))
    checked = raw.withColumn("_bad", bad).cache()
    n_bad = checked.where("_bad").count()
    if n_bad:
        checked.unpersist()
        raise MalformedTrainingFileError(
            f"{n_bad} line(s) of {path} do not hold {FIXED_FIELDS} decimal numbers"
        )
    return checked.select(
        F.array(*[F.col(f"f{i}").cast("double") for i in range(FIXED_FIELDS - 1)]).alias("features"),
        F.col(f"f{FIXED_FIELDS - 1}").cast("double").alias("label"),
    )


def read_keyless_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, features, label) of a headerless file of any width; the last column is the label.

    The width is that of most lines. Features are doubles; they are null, as
    is the label, for lines of another width or with an empty or non-numeric
    field. A missing path is a clear error.
    """
    try:
        lines = spark.read.text(path).select(F.col("value").alias("line"))
    except AnalysisException as err:
        raise FileNotFoundError(f"training file not found: {path}") from err
    fields = F.split("line", ",", -1)
    common = lines.groupBy(F.size(fields).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    if width < 2:
        raise ValueError(f"training file {path} needs at least one feature and a label")
    numbers = F.transform(fields, lambda x: F.when(x.rlike(DECIMAL_PATTERN), x.try_cast("double")))
    complete = (F.size(fields) == width) & F.forall(numbers, lambda x: x.isNotNull())
    return lines.select("line", F.when(complete, F.slice(numbers, 1, width - 1)).alias("features"),
                        F.when(complete, F.get(numbers, F.lit(width - 1))).alias("label"))

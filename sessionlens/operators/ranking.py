"""Distributed positions in a global order, without a single-task window.

A window without ``partitionBy`` (or one whose partition holds a third of the
table, such as one busy log file) sends all its rows through one task. Here the
rows are range-partitioned on the full sort key instead, numbered inside each
range, and shifted by the counts of the earlier ranges. The per-range count
table has one row per (range, group) pair, so it grows with the number of
ranges and groups, never with the number of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.storage import cut_lineage


def positions(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "position",
              num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group, in ``order_cols`` order.

    ``group_cols`` plus ``order_cols`` must order the rows totally (no ties),
    which makes the result deterministic. ``order_cols`` may hold column names
    or sort expressions.
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (
        df.repartitionByRange(num_ranges, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Freeze ranges and row ids, so the counts below and the rows agree.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_range", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        ranged.join(counts.drop("_n"), ["_range", *group_cols])
        .withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("long"))
        .drop("_range", "_row", "_first_row", "_before")
    )


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str], sums: list[str]) -> DataFrame:
    """Add ``<name>_upto`` for every column of ``sums``: its total over the group's rows up to and with this one.

    ``group_cols`` plus ``order_cols`` must order the rows totally. As for
    ``positions``, a group is spread over ranges; only each range's totals per
    group are carried on.
    """
    keys = group_cols + order_cols
    ranged = cut_lineage(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range", *group_cols).agg(*[F.sum(c).alias(c) for c in sums]).select(
        "_range", *group_cols, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums])
    inside = Window.partitionBy("_range", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    here = ranged.withColumns({f"_{c}_here": F.sum(c).over(inside) for c in sums})
    return here.join(before, ["_range", *group_cols]).select(
        *df.columns, *[(F.col(f"_{c}_before") + F.col(f"_{c}_here")).alias(f"{c}_upto") for c in sums])

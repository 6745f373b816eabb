"""Exact and approximate quantiles of many features, distributed.

Spark's ``percentile`` merges every distinct value of a group into one buffer,
which for a whole-table quantile means one task holds the column's distinct
values. ``exact_quantiles`` instead:

1. counts rows per (feature, value), combining on the map side;
2. cuts each feature's value range at approximate percentiles into buckets
   (the cut points only steer the work; they never change the answer);
3. adds up counts per bucket, a table of features x buckets rows, and finds
   the buckets that hold the wanted ranks;
4. ranks values only inside those few buckets.

The result is the type-7 quantile of Hyndman and Fan: linear interpolation at
the zero-based rank ``p * (n - 1)`` of the sorted values.

``running_quantiles`` gives the same quantiles after each step of a table that
grows, such as one that log files are added to, in one job for all steps.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values that one task ranks; the number of buckets follows from it.
BUCKET_VALUES = 1_000_000


def long_values(df: DataFrame, features: list[str], key_cols: list[str] | None = None) -> DataFrame:
    """Unpivot features to (feature, value) rows, keeping only non-null, non-NaN values."""
    key_cols = key_cols or []
    stacked = df.select(
        *key_cols,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
        ])).alias("_fv"),
    ).select(*key_cols, "_fv.feature", "_fv.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(values: DataFrame) -> DataFrame:
    """Rows per (feature, value): the compressed input of every exact quantile."""
    return values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _rank_positions(n: int, p: float) -> tuple[float, int, int]:
    k = p * (n - 1)
    lo = math.floor(k)
    return k, lo, min(lo + 1, n - 1) if k > lo else lo


def _bucket(counts: DataFrame, stats: list) -> Column:
    """Bucket number of each value: cuts near equal shares of a feature's distinct values."""
    bucket = F.lit(0)
    for r in stats:
        n = r["distinct"] // BUCKET_VALUES
        if n:
            grid = [(i + 1) / (n + 1) for i in range(n)]
            of_feature = counts.where(F.col("feature") == r["feature"])
            cuts = of_feature.agg(F.percentile_approx("value", grid, 100 * (n + 1))).first()[0]
            above = F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("value"))
            bucket = F.when(F.col("feature") == r["feature"], F.size(above)).otherwise(bucket)
    return bucket


def exact_quantiles(counts: DataFrame, probs: list[float]) -> dict[str, tuple[int, dict[float, float]]]:
    """Type-7 quantiles per feature as {feature: (n, {p: value})}, from ``value_counts``.

    Only bucket totals and the rows at the wanted ranks reach the driver.
    """
    stats = counts.groupBy("feature").agg(F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
    if not stats:
        return {}
    sizes = {r["feature"]: int(r["n"]) for r in stats}
    bucketed = counts.withColumn("bucket", _bucket(counts, stats))
    totals = {(f, 0): n for f, n in sizes.items()}
    if any(r["distinct"] >= BUCKET_VALUES for r in stats):
        totals = {(r["feature"], r["bucket"]): r["n"] for r in
                  bucketed.groupBy("feature", "bucket").agg(F.sum("cnt").alias("n")).collect()}
    wanted = {f: {r for p in probs for r in _rank_positions(n, p)[1:]} for f, n in sizes.items()}
    w = Window.partitionBy("feature", "bucket").orderBy("value")
    needed, hit, before = F.lit(False), F.lit(False), dict.fromkeys(sizes, 0)
    for (f, b), n in sorted(totals.items()):
        here = (F.col("feature") == f) & (F.col("bucket") == b)
        inside = [r - before[f] for r in wanted[f] if before[f] <= r < before[f] + n]
        if inside:
            needed = needed | here
        for r in inside:
            hit = hit | (here & (F.col("vstart") <= r) & (F.col("vstart") + F.col("cnt") > r))
        totals[f, b], before[f] = before[f], before[f] + n
    ranked = bucketed.where(needed).withColumn("vstart", F.sum("cnt").over(w) - F.col("cnt"))
    at = {}
    for row in ranked.where(hit).select("feature", "bucket", "value", "vstart", "cnt").collect():
        start = totals[row["feature"], row["bucket"]] + row["vstart"]
        at |= {(row["feature"], r): row["value"] for r in wanted[row["feature"]] if start <= r < start + row["cnt"]}
    out: dict = {}
    for f, n in sizes.items():
        quantiles = out.setdefault(f, (n, {}))[1]
        for p in probs:
            k, lo, hi = _rank_positions(n, p)
            quantiles[p] = at[f, lo] + (k - lo) * (at[f, hi] - at[f, lo])
    return out


class GrowingValues:
    """The values of one bucket as they come, step by step. Totals of blocks of values keep each search short."""

    BLOCK = 1024

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("step")
        self.steps, self.new = rows["step"].to_numpy(), rows["cnt"].to_numpy()
        self.values, self.places = np.unique(rows["value"].to_numpy(), return_inverse=True)
        self.blocks = np.zeros(len(self.values) // self.BLOCK + 1, np.int64)
        self.counts = np.zeros(len(self.blocks) * self.BLOCK, np.int64)
        self.read = 0

    def advance(self, step: int) -> None:
        """Add the values of all steps up to this one."""
        end = np.searchsorted(self.steps, step, side="right")
        places, new = self.places[self.read:end], self.new[self.read:end]
        np.add.at(self.counts, places, new)
        np.add.at(self.blocks, places // self.BLOCK, new)
        self.read = end

    def at(self, rank: int) -> float:
        """The value at a zero-based rank."""
        ends = np.cumsum(self.blocks)
        block = np.searchsorted(ends, rank, side="right")
        first = block * self.BLOCK
        inside = np.cumsum(self.counts[first:first + self.BLOCK]) + ends[block] - self.blocks[block]
        return self.values[first + np.searchsorted(inside, rank, side="right")]

    def below(self, limit: float, side: str) -> int:
        """How many values lie below a limit; with ``side`` right, equal ones count as well."""
        place = np.searchsorted(self.values, limit, side=side)
        block = place // self.BLOCK
        return int(self.blocks[:block].sum() + self.counts[block * self.BLOCK:place].sum())


def _values_at_ranks(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    growing, wanted, found = GrowingValues(rows), wanted.sort_values("step"), []
    for step, rank in zip(wanted["step"], wanted["rank"]):
        growing.advance(step)
        found.append(growing.at(rank))
    return wanted.assign(value=np.array(found, float))[["feature", "step", "p", "k", "value"]]


def _ends_within_fences(rows: pd.DataFrame, fences: pd.DataFrame) -> pd.DataFrame:
    growing, fences, lows, highs = GrowingValues(rows), fences.sort_values("step"), [], []
    for step, lo, hi in zip(fences["step"], fences["lo_fence"], fences["hi_fence"]):
        growing.advance(step)
        under, upto = growing.below(lo, "left"), growing.below(hi, "right")
        lows.append(growing.at(under) if under < growing.blocks.sum() else np.inf)
        highs.append(growing.at(upto - 1) if upto else -np.inf)
    return fences.assign(lo_in=np.array(lows, float), hi_in=np.array(highs, float))[
        ["feature", "step", "q1", "q3", "lo_in", "hi_in"]]


def _ask_buckets(bucketed: DataFrame, questions: DataFrame, answer, schema: str) -> DataFrame:
    """Answer the questions about each bucket where its rows are."""
    own = questions.toDF(*questions.columns)  # columns that cannot be taken for those of the rows
    keys = ["feature", "bucket"]
    return bucketed.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInPandas(answer, schema)


def bucket_steps(counts: DataFrame) -> DataFrame:
    """Rows (step, feature, value, cnt) with their bucket; a task holds the rows of one bucket at a time."""
    stats = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct")).collect()
    return counts.withColumn("bucket", _bucket(counts, stats))


def running_quantiles(bucketed: DataFrame, probs: list[float]) -> DataFrame:
    """Type-7 quantiles over all values up to each step: (feature, step, p, value), from ``bucket_steps``."""
    added = bucketed.groupBy("feature", "bucket", "step").agg(F.sum("cnt").alias("cnt"))
    every = added.select("step").distinct().crossJoin(added.select("feature", "bucket").distinct())
    earlier = Window.partitionBy("feature", "bucket").orderBy("step")
    lower = Window.partitionBy("feature", "step").orderBy("bucket")
    sizes = (
        every.join(added, ["feature", "bucket", "step"], "left")
        .withColumn("size", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)))
        .withColumn("start", F.sum("size").over(lower) - F.col("size"))
        .withColumn("n", F.sum("size").over(Window.partitionBy("feature", "step")))
    )
    wanted = (
        sizes.withColumn("p", F.explode(F.array(*map(F.lit, probs))))
        .withColumn("k", F.col("p") * (F.col("n") - 1))
        .withColumn("rank", F.explode(F.array(F.floor("k"), F.ceil("k"))))
        .withColumn("rank", F.col("rank") - F.col("start"))
        .where((F.col("rank") >= 0) & (F.col("rank") < F.col("size")))
        .select("feature", "bucket", "step", "p", "k", "rank")
    )
    found = _ask_buckets(bucketed, wanted, _values_at_ranks, "feature string, step long, p double, k double, value double")
    lo, hi = F.min("value"), F.max("value")
    return found.groupBy("feature", "step", "p", "k").agg((lo + (F.col("k") - F.floor("k")) * (hi - lo)).alias("value")).drop("k")


def running_ends(bucketed: DataFrame, fences: DataFrame) -> DataFrame:
    """Most extreme values inside the fences, over all values up to each step, from ``bucket_steps``.

    ``fences`` has feature, step, q1, q3, lo_fence and hi_fence; the result has lo_in and hi_in in place of the fences.
    """
    asked = fences.join(bucketed.select("feature", "bucket").distinct(), "feature")
    found = _ask_buckets(bucketed, asked, _ends_within_fences,
                         "feature string, step long, q1 double, q3 double, lo_in double, hi_in double")
    return found.groupBy("feature", "step", "q1", "q3").agg(F.min("lo_in").alias("lo_in"), F.max("hi_in").alias("hi_in"))


def approx_quantiles(values: DataFrame, probs: list[float], accuracy: int = 1000) -> DataFrame:
    """Observed values whose rank lies within n / accuracy of ``p * (n - 1)``, per feature.

    Greenwald-Khanna sketches merge on the map side; exactly one row per (feature, p).
    """
    spark = values.sparkSession
    agg = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("qs"),
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select("feature", "n", F.posexplode("qs").alias("i", "value")).select(
        "feature", F.element_at(probs_col, F.col("i") + 1).alias("p"), "n", "value"
    )

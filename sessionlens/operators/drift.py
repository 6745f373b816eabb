"""How far a feature's distribution has moved between two sets of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.quantiles import long_values
from sessionlens.operators.ranking import running_totals
from sessionlens.schemas import FEATURES


def feature_drift(reference: DataFrame, new: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: counts and means of both sets, and their two-sample Kolmogorov-Smirnov statistic.

    ``drift`` is the largest difference, over all values, between the shares of
    both sets at or below the value: 0 for equal distributions, 1 for ranges
    that do not overlap. Null and NaN values are left out. A side without
    values has a null mean, and the drift is then null. Values are counted
    first; the shares then run over ranges of values, so that no task holds a
    whole feature.
    """
    sides = [long_values(sessions, features).groupBy("feature", "value").agg(F.count("*").alias("n"))
             .select("feature", "value", *[F.when(F.lit(i == side), F.col("n")).otherwise(0).alias(name)
                                           for i, name in enumerate(("n_reference", "n_new"))])
             for side, sessions in enumerate((reference, new))]
    counts = sides[0].union(sides[1]).groupBy("feature", "value").agg(
        F.sum("n_reference").alias("n_reference"), F.sum("n_new").alias("n_new"))
    running = running_totals(counts, ["feature"], ["value"], ["n_reference", "n_new"])
    totals = running.groupBy("feature").agg(
        F.sum("n_reference").alias("n_reference"), F.sum("n_new").alias("n_new"),
        *[F.try_divide(F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n))), F.sum(n)).alias(mean)
          for n, mean in (("n_reference", "mean_reference"), ("n_new", "mean_new"))])
    gap = F.try_divide(F.col("n_reference_upto"), F.col("t.n_reference")) - F.try_divide(
        F.col("n_new_upto"), F.col("t.n_new"))
    # One row per feature.
    drift = running.alias("r").join(F.broadcast(totals.alias("t")), "feature").groupBy("feature").agg(
        F.max(F.abs(gap)).alias("drift"))
    names = reference.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(totals.join(drift, "feature"), "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_reference", "n_new")], "mean_reference", "mean_new",
        "drift")

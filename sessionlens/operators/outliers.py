"""Box-plot bounds and outlier votes.

Per feature, over its non-null, non-NaN values: type-7 quartiles q1 and q3,
fences at ``q1 - k*iqr`` and ``q3 + k*iqr``, and whiskers at the most extreme
observed values inside the fences, never inside the box. A session's feature
votes when it lies strictly outside the whiskers; null and NaN never vote. A
session with at least ``min_votes`` of the five voting features is anomalous.

Bounds are one small row per feature. They are collected once, a proven
handful of numbers, and applied as literals, so labelling stays a single
narrow projection over the session table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.quantiles import (
    approx_quantiles,
    bucket_steps,
    exact_quantiles,
    long_values,
    running_ends,
    running_quantiles,
    value_counts,
)
from sessionlens.schemas import FEATURES, MIN_VOTES, VOTING_FEATURES, WHISKER_K


@dataclass(frozen=True)
class Bounds:
    """Box-plot bounds of one feature."""

    feature: str
    n: int
    q1: float | None
    q3: float | None
    lo_fence: float | None
    hi_fence: float | None
    lo_whisker: float | None
    hi_whisker: float | None


def fit_quartiles(sessions: DataFrame, features: list[str] = FEATURES, approx: bool = False,
                  accuracy: int = 1000) -> tuple[dict, DataFrame]:
    """{feature: (n, q1, q3)} and the frame the whisker ends are read from.

    Exact quartiles rank the persisted (feature, value, count) table; sketch
    quartiles read the values directly. Features without a usable value get
    (0, None, None).
    """
    values = long_values(sessions, features)
    if approx:
        source = values
        found = {}
        for r in approx_quantiles(values, [0.25, 0.75], accuracy).collect():
            found.setdefault(r["feature"], [r["n"], None, None])[1 if r["p"] == 0.25 else 2] = r["value"]
        found = {f: tuple(v) for f, v in found.items()}
    else:
        source = value_counts(values).persist()
        found = {f: (n, q[0.25], q[0.75]) for f, (n, q) in exact_quantiles(source, [0.25, 0.75]).items()}
    return {f: found.get(f, (0, None, None)) for f in features}, source


def _fences(n, q1, q3, k):
    if q1 is None:
        return None, None, None
    iqr = q3 - q1
    return iqr, q1 - k * iqr, q3 + k * iqr


def quartile_table(sessions: DataFrame, features: list[str] = FEATURES, k: float = WHISKER_K,
                   approx: bool = False, accuracy: int = 1000) -> DataFrame:
    """One row per feature, in the given order: n, q1, q3, iqr, lo_fence, hi_fence."""
    quart, source = fit_quartiles(sessions, features, approx, accuracy)
    if not approx:
        source.unpersist()
    rows = []
    for i, f in enumerate(features):
        n, q1, q3 = quart[f]
        iqr, lo, hi = _fences(n, q1, q3, k)
        rows.append((f, i, int(n), q1, q3, iqr, lo, hi))
    return sessions.sparkSession.createDataFrame(
        rows, "feature string, _ord int, n long, q1 double, q3 double, iqr double, lo_fence double, hi_fence double"
    )


def fit_bounds(sessions: DataFrame, features: list[str] = VOTING_FEATURES, k: float = WHISKER_K,
               approx: bool = False, accuracy: int = 1000) -> list[Bounds]:
    """Quartiles, fences and whiskers of each feature, fitted on ``sessions``.

    lo_whisker = min(q1, smallest value >= lo_fence); hi_whisker = max(q3,
    largest value <= hi_fence). The whisker ends come from one aggregation
    with the fences as literals.
    """
    quart, source = fit_quartiles(sessions, features, approx, accuracy)
    bounds = _find_bounds(quart, source, features, k)
    if not approx:
        source.unpersist()
    return bounds


def running_bounds(counts: DataFrame, k: float = WHISKER_K) -> DataFrame:
    """The whiskers that ``fit_bounds`` finds over all sessions up to each step: (feature, step, lo_whisker, hi_whisker).

    ``counts`` tells how often each step adds each value: (step, feature, value, cnt).
    """
    bucketed = bucket_steps(counts)
    q1, q3 = (F.max(F.when(F.col("p") == p, F.col("value"))) for p in (0.25, 0.75))
    iqr = F.col("q3") - F.col("q1")
    fences = running_quantiles(bucketed, [0.25, 0.75]).groupBy("feature", "step").agg(q1.alias("q1"), q3.alias("q3")).select(
        "*", (F.col("q1") - k * iqr).alias("lo_fence"), (F.col("q3") + k * iqr).alias("hi_fence"))
    return running_ends(bucketed, fences).select(
        "feature", "step", F.least("q1", "lo_in").alias("lo_whisker"), F.greatest("q3", "hi_in").alias("hi_whisker"))


def _find_bounds(quart: dict, source: DataFrame, features: list[str], k: float) -> list[Bounds]:
    fences = {f: _fences(*quart[f], k) for f in features}
    lo_fence = F.lit(None).cast("double")
    hi_fence = F.lit(None).cast("double")
    for f in features:
        _, lo, hi = fences[f]
        if lo is not None:
            lo_fence = F.when(F.col("feature") == f, F.lit(float(lo))).otherwise(lo_fence)
            hi_fence = F.when(F.col("feature") == f, F.lit(float(hi))).otherwise(hi_fence)
    ends = {
        r["feature"]: (r["lo_in"], r["hi_in"])
        for r in source.groupBy("feature").agg(
            F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lo_in"),
            F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("hi_in"),
        ).collect()
    }
    out = []
    for f in features:
        n, q1, q3 = quart[f]
        _, lo, hi = fences[f]
        lo_in, hi_in = ends.get(f, (None, None))
        lo_w = None if q1 is None else min(v for v in (q1, lo_in) if v is not None)
        hi_w = None if q3 is None else max(v for v in (q3, hi_in) if v is not None)
        out.append(Bounds(f, int(n), q1, q3, lo, hi, lo_w, hi_w))
    return out


def bounds_table(sessions: DataFrame, features: list[str] = VOTING_FEATURES, k: float = WHISKER_K,
                 approx: bool = False, accuracy: int = 1000) -> DataFrame:
    """Fitted bounds as a DataFrame, one row per feature in the given order."""
    rows = [
        (b.feature, b.n, b.q1, b.q3, None if b.q1 is None else b.q3 - b.q1, b.lo_fence, b.hi_fence,
         b.lo_whisker, b.hi_whisker)
        for b in fit_bounds(sessions, features, k, approx, accuracy)
    ]
    return sessions.sparkSession.createDataFrame(
        rows,
        "feature string, n long, q1 double, q3 double, iqr double, lo_fence double, hi_fence double, "
        "lo_whisker double, hi_whisker double",
    )


def _lit(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.lit(None).cast("double") if x is None else F.lit(float(x))


def outside(value: Column, lo, hi) -> Column:
    """Strictly below lo or above hi; null, NaN or missing bounds give false."""
    v = value.cast("double")
    usable = v.isNotNull() & ~F.isnan(v)
    test = (v < _lit(lo)) | (v > _lit(hi))
    return F.coalesce(usable & test, F.lit(False))


def whisker_flags(bounds: list[Bounds]) -> dict[str, Column]:
    return {b.feature: outside(F.col(b.feature), b.lo_whisker, b.hi_whisker) for b in bounds}


def fence_flags(bounds: list[Bounds]) -> dict[str, Column]:
    return {b.feature: outside(F.col(b.feature), b.lo_fence, b.hi_fence) for b in bounds}


def vote_count(flags: dict[str, Column]) -> Column:
    """Number of true flags, 0 to len(flags)."""
    total = F.lit(0)
    for flag in flags.values():
        total = total + flag.cast("int")
    return total.cast("int")


def label_sessions(sessions: DataFrame, bounds: list[Bounds], min_votes: int = MIN_VOTES) -> DataFrame:
    """Add votes (features strictly outside their whiskers) and anomaly (votes >= min_votes)."""
    votes = vote_count(whisker_flags(bounds))
    return sessions.withColumn("votes", votes).withColumn(
        "anomaly", (F.col("votes") >= min_votes).cast("int")
    )


# Steps whose bounds are first looked at together: few values lie where these moved.
STEPS_PER_STRETCH = 64


def running_labels(sessions: DataFrame, bounds: DataFrame, first: int, min_votes: int = MIN_VOTES) -> DataFrame:
    """Votes and label of each session after the step that added it, and again after each later step that changed its votes.

    ``sessions`` has the ``step`` that added each; ``bounds`` comes from ``running_bounds``. Only steps from ``first`` on
    count; ``since`` is the step from which a label holds. A session meets the bounds of single steps only in stretches of
    steps in which a bound moved across one of its values, or that added it.
    """
    before = Window.partitionBy("feature").orderBy("step")
    ends = {"lo": F.col("lo_whisker"), "hi": F.col("hi_whisker")}
    ends |= {f"old_{name}": F.lag(end).over(before) for name, end in ends.items()}
    stretch = F.floor(F.col("since") / STEPS_PER_STRETCH).alias("stretch")
    moves = bounds.select("feature", F.col("step").alias("since"), *[end.alias(name) for name, end in ends.items()]).where(
        F.col("since") >= first)

    def side_by_side(*keys: str | Column, **values: Column) -> DataFrame:
        return moves.groupBy(*keys).pivot("feature", VOTING_FEATURES).agg(*[v.alias(name) for name, v in values.items()])

    steps = side_by_side(stretch, "since", **{name: F.first(name) for name in ends})
    spans = side_by_side(stretch, **{
        f"{name}_{end}": of(pick(name, f"old_{name}"))
        for name in ("lo", "hi") for end, of, pick in (("min", F.min, F.least), ("max", F.max, F.greatest))})
    crossed = F.lit(False)
    for f in VOTING_FEATURES:
        value = F.col(f).cast("double")
        crossed |= (value >= F.col(f"{f}_lo_min")) & (value < F.col(f"{f}_lo_max"))
        crossed |= (value > F.col(f"{f}_hi_min")) & (value <= F.col(f"{f}_hi_max"))
    own = F.floor(F.col("step") / STEPS_PER_STRETCH)
    near = sessions.join(F.broadcast(spans), (F.col("stretch") == own) | ((F.col("stretch") > own) & crossed)).select(
        *sessions.columns, "stretch")
    votes, old_votes = (
        vote_count({f: outside(F.col(f), F.col(f"{f}_{old}lo"), F.col(f"{f}_{old}hi")) for f in VOTING_FEATURES})
        for old in ("", "old_")
    )
    changed = (F.col("since") == F.col("step")) | ((F.col("since") > F.col("step")) & (votes != old_votes))
    return near.join(F.broadcast(steps), "stretch").where(changed).select(
        *sessions.columns, "since", votes.alias("votes"), (votes >= min_votes).cast("int").alias("anomaly"))


def fence_labels(sessions: DataFrame, bounds: list[Bounds], min_votes: int = MIN_VOTES) -> DataFrame:
    """Votes and labels against both the whiskers and the fences."""
    return (
        sessions.withColumn("whisker_votes", vote_count(whisker_flags(bounds)))
        .withColumn("fence_votes", vote_count(fence_flags(bounds)))
        .withColumn("whisker_anomaly", (F.col("whisker_votes") >= min_votes).cast("int"))
        .withColumn("fence_anomaly", (F.col("fence_votes") >= min_votes).cast("int"))
    )


def bounds_frame(bounds: list[Bounds], spark) -> DataFrame:
    """The collected bounds as a small DataFrame, one row per feature."""
    return spark.createDataFrame(
        [(b.feature, b.lo_whisker, b.hi_whisker) for b in bounds],
        "feature string, lo_whisker double, hi_whisker double",
    )


def feature_rows(sessions: DataFrame, key_cols: list[str], features: list[str] = VOTING_FEATURES) -> DataFrame:
    """One row per session and feature: the value as a double, NaN read as null."""
    stacked = sessions.select(
        *key_cols,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
        ])).alias("_fv"),
    ).select(*key_cols, "_fv.feature", "_fv.value")
    return stacked.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def attach_bounds(sessions: DataFrame, bounds: list[Bounds], key_cols: list[str]) -> DataFrame:
    """Every session's voting feature values beside that feature's whiskers."""
    spark = sessions.sparkSession
    rows = feature_rows(sessions, key_cols, [b.feature for b in bounds])
    return rows.join(F.broadcast(bounds_frame(bounds, spark)), "feature").select(
        *key_cols, "feature", "value", "lo_whisker", "hi_whisker"
    )


def flag_outliers(sessions: DataFrame, bounds: list[Bounds], key_cols: list[str]) -> DataFrame:
    """One row per session and voting feature: outlier = strictly outside its whiskers."""
    attached = attach_bounds(sessions, bounds, key_cols)
    flag = F.coalesce(
        (F.col("value") < F.col("lo_whisker")) | (F.col("value") > F.col("hi_whisker")), F.lit(False)
    )
    return attached.select(*key_cols, "feature", flag.alias("outlier"))

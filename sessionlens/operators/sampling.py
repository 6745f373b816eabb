"""Class balancing and train/test splits that any engine can reproduce.

Each row's random number ``u`` comes from its key (``functions.hashing``), so
a seed picks the same rows whatever the partitioning. Balancing and splitting
use different salts; with one salt every kept normal row would have a small
``u`` and all of them would land in training.

The exact variants select the k rows with the smallest (u, key) without
sorting the table: u is uniform, so the k-th smallest lies in a narrow band
around k/n. Rows below the band are counted, only the band is ranked, and the
k-th row becomes a cut-off that one comparison applies to every row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.hashing import BALANCE_SALT, SPLIT_SALT, keyed_uniform
from sessionlens.operators.ranking import positions
from sessionlens.schemas import FEATURES


class EmptyClassError(ValueError):
    """Raised when balancing finds no row of one class."""


def usable_training_rows(sessions: DataFrame, key_cols: list[str], features: list[str] = FEATURES,
                         label: str = "anomaly") -> DataFrame:
    """Rows with label 0 or 1 and no null or NaN feature, one per key."""
    ok = F.col(label).isin(0, 1)
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return sessions.dropDuplicates(key_cols).where(ok)


# Equal rows that one task writes out.
EQUAL_ROWS = 65536


def number_equal_rows(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, which numbers equal rows from 1: a stable key for rows that have none.

    Equal rows are counted and written out again, so it doesn't matter where
    each stood, and a row with very many copies is spread over tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    parts = counted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / EQUAL_ROWS))))
    first = F.col("_part") * EQUAL_ROWS + 1
    last = F.least("_n", first + EQUAL_ROWS - 1)
    return parts.repartition(*df.columns, "_part").select(*df.columns, F.explode(F.sequence(first, last)).alias(name))


def with_uniform(df: DataFrame, seed, salt: str, key_cols: list[str], name: str) -> DataFrame:
    return df.withColumn(name, keyed_uniform(seed, salt, *[F.col(k) for k in key_cols]))


def count_classes(df: DataFrame, label: str = "anomaly") -> tuple[int, int]:
    """(normals, anomalies) in one pass."""
    row = df.agg(
        F.count_if(F.col(label) == 0).alias("normals"), F.count_if(F.col(label) == 1).alias("anomalies")
    ).first()
    return int(row["normals"]), int(row["anomalies"])


def require_both(normals: int, anomalies: int) -> None:
    """Raise unless both classes have rows."""
    if normals == 0 or anomalies == 0:
        raise EmptyClassError(
            f"cannot balance classes: {normals} normal and {anomalies} anomalous rows; both must be present"
        )


def undersample(df: DataFrame, key_cols: list[str], seed=42, label: str = "anomaly") -> DataFrame:
    """Keep every anomaly and each normal row with u('balance') < min(1, anomalies / normals)."""
    normals, anomalies = count_classes(df, label)
    require_both(normals, anomalies)
    fraction = min(1.0, anomalies / normals)
    u = keyed_uniform(seed, BALANCE_SALT, *[F.col(k) for k in key_cols])
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & (u < F.lit(fraction))))


def smallest_rows(df: DataFrame, u: Column, key_cols: list[str], k: int, n: int | None = None) -> Column:
    """A condition true for exactly the k rows of ``df`` with the smallest (u, keys).

    Keys must be unique. Only rows in a band around the k-th value are ranked.
    """
    if n is None:
        n = df.count()
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    tup = F.struct(u.alias("u"), *[F.col(c) for c in key_cols])
    p = k / n
    margin = 8.0 * math.sqrt(n * p * (1.0 - p)) + 64.0
    lo, hi = max(0.0, (k - margin) / n), min(1.0, (k + margin) / n)
    counts = df.agg(
        F.count_if(u < F.lit(lo)).alias("below"),
        F.count_if((u >= F.lit(lo)) & (u < F.lit(hi))).alias("inside"),
    ).first()
    below, inside = int(counts["below"]), int(counts["inside"])
    if not (below < k <= below + inside):
        lo, hi, below = 0.0, 1.01, 0
    band = df.where((u >= F.lit(lo)) & (u < F.lit(hi))).select(u.alias("_u"), *key_cols)
    ranked = positions(band, [], ["_u", *key_cols], "_rank")
    cut = ranked.where(F.col("_rank") == k - below).first()
    types = {f.name: f.dataType for f in df.schema.fields}
    cut_tuple = F.struct(
        F.lit(cut["_u"]).cast("double").alias("u"), *[F.lit(cut[c]).cast(types[c]).alias(c) for c in key_cols]
    )
    return tup <= cut_tuple


def undersample_exact(df: DataFrame, key_cols: list[str], seed=42, label: str = "anomaly") -> DataFrame:
    """Every anomaly and the k = anomalies normal rows with the smallest (u('balance'), key)."""
    normals, anomalies = count_classes(df, label)
    require_both(normals, anomalies)
    u = keyed_uniform(seed, BALANCE_SALT, *[F.col(k) for k in key_cols])
    normal_rows = df.where(F.col(label) == 0)
    keep_normal = smallest_rows(normal_rows, u, key_cols, anomalies, normals)
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & keep_normal))


def split_column(key_cols: list[str], seed=42, ratio: float = 0.8) -> Column:
    """'train' when u('split') < ratio, else 'test'."""
    u = keyed_uniform(seed, SPLIT_SALT, *[F.col(k) for k in key_cols])
    return F.when(u < F.lit(float(ratio)), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key_cols: list[str], seed=42, ratio: float = 0.8) -> DataFrame:
    """Add split = 'train' or 'test'; sizes are approximate."""
    return df.withColumn("split", split_column(key_cols, seed, ratio))


def round_half_away(x: float) -> int:
    return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))


def train_test_split_exact(df: DataFrame, key_cols: list[str], seed=42, ratio: float = 0.8) -> DataFrame:
    """The round(ratio * n) rows with the smallest (u('split'), key) train; the rest test."""
    n = df.count()
    k = round_half_away(ratio * n)
    u = keyed_uniform(seed, SPLIT_SALT, *[F.col(c) for c in key_cols])
    train = smallest_rows(df, u, key_cols, k, n)
    return df.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def balanced_split(df: DataFrame, key_cols: list[str], seed=42, ratio: float = 0.8,
                   exact: bool = False, label: str = "anomaly") -> DataFrame:
    """Balance the classes, then split the kept rows into train and test."""
    if exact:
        return train_test_split_exact(undersample_exact(df, key_cols, seed, label), key_cols, seed, ratio)
    return train_test_split(undersample(df, key_cols, seed, label), key_cols, seed, ratio)

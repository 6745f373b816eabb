"""Summaries of the labelled session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.schemas import FEATURES


def class_counts(sessions: DataFrame) -> DataFrame:
    """normals, anomalies, unlabelled, ratio = anomalies / normals and sample_fraction = min(1, ratio)."""
    a = F.col("anomaly")
    agg = sessions.agg(
        F.count_if(a == 0).alias("normals"),
        F.count_if(a == 1).alias("anomalies"),
        F.count_if(a.isNull() | ~a.isin(0, 1)).alias("unlabelled"),
    )
    ratio = F.when(F.col("normals") > 0, F.col("anomalies") / F.col("normals"))
    return agg.withColumn("ratio", ratio).withColumn("sample_fraction", F.least(F.lit(1.0), F.col("ratio")))


def anomaly_total(sessions: DataFrame) -> DataFrame:
    """Sessions labelled 1, labelled 0 and unlabelled (null)."""
    a = F.col("anomaly")
    return sessions.agg(
        F.count_if(a == 1).alias("anomalies"),
        F.count_if(a == 0).alias("normals"),
        F.count_if(a.isNull()).alias("unlabelled"),
    )


def validate_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check (label, missing, clicks, negative), null when usable."""
    missing = F.lit(False)
    negative = F.lit(False)
    for f in FEATURES:
        missing = missing | F.col(f).isNull() | F.isnan(F.col(f).cast("double"))
        negative = negative | (F.col(f) < 0)
    reason = (
        F.when(F.col("anomaly").isNull() | ~F.col("anomaly").isin(0, 1), F.lit("label"))
        .when(missing, F.lit("missing"))
        .when(F.col("clicks") < 1, F.lit("clicks"))
        .when(negative, F.lit("negative"))
    )
    return sessions.withColumn("reason", reason)


def file_anomaly_rates(sessions: DataFrame) -> DataFrame:
    """Per source file: sessions, labelled, anomalies and the anomaly rate among labelled ones."""
    a = F.col("anomaly")
    return (
        sessions.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(a.isin(0, 1)).alias("labelled"),
            F.count_if(a == 1).alias("anomalies"),
        )
        .withColumn("rate", F.when(F.col("labelled") > 0, F.col("anomalies") / F.col("labelled")))
    )


def top_anomalous_clients(sessions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` clients with most anomalous sessions (ties by address bytes), ranked 1, 2, ...

    Per-client counts are combined on the map side; the ranking window then
    runs over clients that have at least one anomaly, ordered globally, which
    Spark plans as a top-k sort rather than a full single-task window.
    """
    per_client = (
        sessions.groupBy("user_ip")
        .agg(
            F.count_if(F.col("anomaly") == 1).alias("anomalous"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("anomalous") >= 1)
    )
    leaders = per_client.orderBy(F.col("anomalous").desc(), F.col("user_ip").asc()).limit(top)
    w = Window.orderBy(F.col("anomalous").desc(), F.col("user_ip").asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "user_ip", "anomalous", "sessions", "files")


def anomaly_feature_profile(sessions: DataFrame) -> DataFrame:
    """Per anomaly value (0, 1 or null): sessions and the mean of each feature over usable values."""
    means = []
    for f in FEATURES:
        v = F.col(f).cast("double")
        means.append(F.avg(F.when(~F.isnan(v), v)).alias(f"mean_{f}"))
    return (
        sessions.where(F.col("anomaly").isNull() | F.col("anomaly").isin(0, 1))
        .groupBy("anomaly")
        .agg(F.count(F.lit(1)).alias("sessions"), *means)
    )

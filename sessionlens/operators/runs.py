"""Training-run submissions: validation and normalisation of their settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAMEWORKS = ["spark", "flink"]
ALGORITHMS = ["svm", "dt", "nb", "rf", "lr"]


def clean_text(c: Column) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def validate_run_requests(runs: DataFrame) -> DataFrame:
    """Accept or reject each submission with the first failing check.

    Checks in order: framework is spark or flink; algorithm is svm, dt, nb, rf
    or lr; 0 < ratio_percent < 100; seed present. A flink run always trains the
    no-intercept linear SVM; spark runs train the normalised algorithm.
    """
    fw = clean_text(F.col("framework"))
    algo = clean_text(F.col("algorithm"))
    pct = F.col("ratio_percent")
    reason = (
        F.when(~F.coalesce(fw.isin(*FRAMEWORKS), F.lit(False)), F.lit("framework"))
        .when(~F.coalesce(algo.isin(*ALGORITHMS), F.lit(False)), F.lit("algorithm"))
        .when(~F.coalesce((pct > 0) & (pct < 100), F.lit(False)), F.lit("ratio"))
        .when(F.col("seed").isNull(), F.lit("seed"))
    )
    model = F.when(reason.isNull(), F.when(fw == "flink", F.lit("svm_no_intercept")).otherwise(algo))
    return runs.select(
        "request_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        fw.alias("framework"),
        model.alias("model"),
        (pct / F.lit(100.0)).alias("ratio"),
        F.col("seed").cast("long").alias("seed"),
        F.col("input_table"),
    )

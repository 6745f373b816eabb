"""Classifiers over the six session features, with MLlib.

Model names: ``svm`` (linear SVM with intercept and standardised features,
the default), ``svm_no_intercept`` (linear SVM through the origin on raw
features), ``dt`` (decision tree), ``nb`` (multinomial naive Bayes), ``rf``
(random forest of ten trees) and ``lr`` (multinomial logistic regression).
The SVM threshold of 0.7 applies to the raw margin, not to a probability.
"""

from __future__ import annotations

import math
import time

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.schemas import FEATURES
from sessionlens.storage import cut_lineage

MODELS = ["svm", "svm_no_intercept", "dt", "nb", "rf", "lr"]

# Training rows per partition: six doubles and a label are small, and fewer
# partitions mean fewer tasks per iteration of the iterative solvers.
ROWS_PER_PARTITION = 500_000


class NegativeFeatureError(ValueError):
    """Raised when multinomial naive Bayes meets a negative feature value."""


class UnknownModelError(ValueError):
    """Raised for a model name outside ``MODELS``."""


def normalise_model_name(name: str) -> str:
    """Accept any case and surrounding space; reject names outside ``MODELS``."""
    key = (name or "").strip().lower()
    if key not in MODELS:
        raise UnknownModelError(f"unknown algorithm {name!r}; expected one of {', '.join(MODELS)}")
    return key


def make_estimator(model: str, seed: int = 42, svm_max_iter: int = 100):
    """The MLlib estimator for a model name, with the library's fixed settings."""
    model = normalise_model_name(model)
    if model == "svm":
        return LinearSVC(maxIter=svm_max_iter, regParam=0.001, threshold=0.7)
    if model == "svm_no_intercept":
        return LinearSVC(maxIter=svm_max_iter, regParam=0.001, threshold=0.7,
                         fitIntercept=False, standardization=False)
    if model == "dt":
        return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=seed)
    if model == "nb":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    if model == "rf":
        return RandomForestClassifier(numTrees=10, impurity="gini", maxDepth=5, maxBins=32, seed=seed)
    return LogisticRegression(maxIter=50, elasticNetParam=0.8, regParam=0.0, family="multinomial")


def assemble(df: DataFrame, features: list[str] = FEATURES, label: str = "anomaly") -> DataFrame:
    """Pack the features, in order, into ``features`` and the label into a double ``label``."""
    assembler = VectorAssembler(inputCols=[f for f in features], outputCol="features", handleInvalid="error")
    cast = df.select(*[c for c in df.columns if c not in features],
                     *[F.col(f).cast("double").alias(f) for f in features])
    return assembler.transform(cast).withColumn("label", F.col(label).cast("double")).drop(*features)


def feature_array(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The features as ``array<double>`` in their fixed order."""
    return df.withColumn("features", F.array(*[F.col(f).cast("double") for f in features]))


def prepare(df: DataFrame) -> DataFrame:
    """Cut the lineage before an iterative fit and size partitions by row count.

    The checkpoint makes the rows safe from lost executors; the partitions are
    then merged (without a shuffle) so each holds about ``ROWS_PER_PARTITION``
    rows, and the result is kept in memory for the solver's passes.
    """
    frozen = cut_lineage(df)
    return merge_partitions(frozen, frozen.count()).persist()


def merge_partitions(df: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` rows of a frame in no more partitions than ``ROWS_PER_PARTITION`` asks for, without a shuffle."""
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    return df.coalesce(parts) if parts < df.rdd.getNumPartitions() else df


def check_non_negative(df: DataFrame, features: list[str] = FEATURES) -> None:
    """Fail clearly when any feature is negative (naive Bayes cannot take it)."""
    neg = F.lit(False)
    for f in features:
        neg = neg | (F.col(f) < 0)
    bad = df.where(neg).count()
    if bad:
        raise NegativeFeatureError(
            f"multinomial naive Bayes needs non-negative features; {bad} row(s) have a negative value"
        )


def fit(train: DataFrame, model: str, seed: int = 42, svm_max_iter: int = 100):
    """Fit a model on assembled rows (``features``, ``label``); returns (model, milliseconds)."""
    estimator = make_estimator(model, seed, svm_max_iter)
    start = time.perf_counter()
    fitted = estimator.fit(train)
    return fitted, int(round((time.perf_counter() - start) * 1000))


def score(fitted, rows: DataFrame, model: str) -> DataFrame:
    """Predictions for assembled rows, plus the raw margin (SVM) or class-1 probability (lr)."""
    scored = fitted.transform(rows)
    model = normalise_model_name(model)
    if model.startswith("svm"):
        scored = scored.withColumn("margin", vector_to_array("rawPrediction")[1])
    if model == "lr":
        scored = scored.withColumn("probability_1", vector_to_array("probability")[1])
    return scored


def save_model(fitted, path: str, features: list[str] = FEATURES) -> None:
    """Save a fitted model together with the order of its features; an existing path is an error."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    PipelineModel([assembler, fitted]).save(path)


def score_saved(path: str, rows: DataFrame, model: str) -> DataFrame:
    """As ``score``, with the model saved at ``path`` and the features in columns of their own."""
    return score(PipelineModel.load(path), rows, model)

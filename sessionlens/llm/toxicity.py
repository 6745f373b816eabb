"""Toxicity of texts: gradient-boosted trees over dense features, with isotonic calibration.

Labelled documents tell which beginnings of words mark toxic texts (the learned
lexicon; beginnings, so that inflected forms count). Trees over the features are
fitted on some of these documents, and the others map their output to
probabilities. Meanwhile each half of the documents is described by the lexicon
of the other half.

Null texts score as empty ones. Rows without a label are left out of the
fitting, of repeated label rows the largest counts. If the labelled rows do not
hold both classes, every text scores 0.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.batches import return_memory
from sessionlens.storage import cut_lineage

#: Labelled documents that a model is fitted on, at most; a keyed hash picks them.
FIT_ROWS = 24_000
#: Share of the fitted rows for the trees; the rest calibrates.
TREE_SHARE = 0.7
#: What an entry of the learned lexicon needs: toxic texts, a likelihood ratio statistic and log odds.
LEAST_TEXTS, LEAST_EVIDENCE, LEAST_ODDS = 3, 14.0, 1.5
#: Weight of an insult of which the fitted rows say nothing; an entry in a tenth of all toxic texts weighs about 0.7.
INSULT_WEIGHT = 0.5
STEM_CHARS = (3, 4, 5, 6, 7, 8)
WORDS_REMEMBERED = 150_000
#: Common English insults, counted apart from the learned lexicon.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown",
           "fool", "jerk", "imbecile", "garbage", "ugly", "bastard", "filth", "vermin", "freak")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                          "tú ti tuyo usted ustedes vosotros".split())
NEAR_WORDS = 5
WORD = re.compile(r"[^\W_](?:[\w@$*!]*[^\W_])?")
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
PLAIN = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("insults", "lexicon", "strongest", "evidence", "near_second_person", "capitals", "punctuation", "disguised",
            "length")


class Lexicon(dict):
    """Weight of each word by its heaviest beginning, remembered word by word."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        plain = word.translate(PLAIN) if DISGUISED.search(word) else word
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        self[word] = weight = max((self.weights.get(plain[:n], 0.0) for n in STEM_CHARS if n <= len(plain)), default=0.0)
        return weight


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values named in ``FEATURES``; densities are per hundred words or characters."""
    text = text or ""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    weights = np.fromiter(map(lexicon.__getitem__, words), float, len(words))
    hits = np.flatnonzero(weights)
    found = {words[i]: weights[i] for i in hits.tolist()}
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits.tolist())
    insults = sum(w.translate(PLAIN).startswith(INSULTS) for w in found)
    capitals = sum(map(str.isupper, text))
    marks = text.count("!") + text.count("?")
    disguised = len(DISGUISED.findall(text))
    per_word, per_char = 100 / len(words), 100 / len(text)
    return [float(insults), len(hits) * per_word, max(found.values(), default=0.0), sum(found.values()), near * per_word,
            capitals * per_char, marks * per_char, disguised * per_word, math.log(len(words))]


def features(text: Column, weights: dict[str, float]) -> Column:
    """Feature vector of a text column."""
    lexicon = Lexicon(weights)  # each task gets its own and keeps it for all of its batches

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        found = texts.map(lambda t: text_features(t, lexicon))
        return_memory()
        return found

    return array_to_vector(run(text))


def without_copies(rows: DataFrame) -> DataFrame:
    """One of each family of near copies, which would pass off their own words as marks: equal least hash of four words."""
    hashes = F.split("text", r"\s+")
    for step in (1, 2):
        hashes = F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return rows.withColumn("_least", F.array_min(hashes)).dropDuplicates(["_least"]).drop("_least")


def _beginnings(words: Column, size: int) -> Column:
    return F.transform(F.filter(words, lambda w: F.length(w) >= size), lambda w: F.substring(w, 1, size))


def learn_lexicons(rows: DataFrame) -> list[dict[str, float]]:
    """Beginnings of words that mark texts with ``label`` 1, and their weights, as ``half`` 0, half 1 and all rows show."""
    totals = {(r["half"], r["label"]): r["n"] for r in rows.groupBy("half", "label").agg(F.count("*").alias("n")).collect()}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.flatten(F.array(*(_beginnings(words, n) for n in STEM_CHARS)))
    counts = cut_lineage(
        rows.select("half", "label", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem")
        .agg(*(F.count_if((F.col("half") == half) & (F.col("label") == label)).alias(f"n{half}{label}")
               for half in (0, 1) for label in (0, 1)))
        .where(f"n01 + n11 >= {LEAST_TEXTS}"))
    return [_marking(counts, halves, totals) for halves in ((0,), (1,), (0, 1))]


def _marking(counts: DataFrame, halves: tuple[int, ...], totals: dict[tuple[int, int], int]) -> dict[str, float]:
    """The lexicon that the counted rows of some halves give."""
    clean, toxic = (sum(totals.get((half, label), 0) for half in halves) for label in (0, 1))
    known = dict.fromkeys((i[:max(STEM_CHARS)] for i in INSULTS), INSULT_WEIGHT)
    if not toxic or not clean:
        return known
    in_clean, in_toxic = (sum((F.col(f"n{half}{label}") for half in halves), F.lit(0)) for label in (0, 1))
    n = F.col("toxic") + F.col("clean")
    share = toxic / (toxic + clean)
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (counts.select("stem", in_toxic.alias("toxic"), in_clean.alias("clean")).where(f"toxic >= {LEAST_TEXTS}")
             .select("stem", evidence.alias("evidence"), odds.alias("odds"))
             .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("odds") > LEAST_ODDS))
             .collect())  # from at most FIT_ROWS texts
    return known | {r["stem"]: math.sqrt(r["evidence"] / toxic) for r in found}


@dataclass
class ToxicityModel:
    """A fitted model; without trees every text scores 0."""

    weights: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """All rows and columns, with the probability that a text is toxic added."""
        if self.trees is None:
            return documents.withColumn(into, F.lit(0.0))
        rows = documents.select(F.struct("*").alias("_row"), features(F.col(text), self.weights).alias("features"))
        rows = self.calibration.transform(_raw(self.trees, rows))
        # The raw output orders texts that calibration puts on one level.
        value = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.99 * F.col("calibrated") + 0.01 * F.col("raw")))
        return rows.select(*(F.col("_row")[c].alias(c) for c in documents.columns if c != into), value.alias(into))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        most_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks with 0 or 1."""
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / (1 << 30)
    n = marked.count()
    chosen = marked.where(place < min(1.0, most_rows / max(n, 1))) if n > most_rows else marked
    # At most about most_rows short rows are broadcast.
    joined = documents.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), key)
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key).cast("string")), F.lit(1 << 20)) / (1 << 20)
    rows = joined.select("text", "label", (part >= 0.5).cast("int").alias("half"), (part * 2 % 1).alias("place"))
    rows = cut_lineage(without_copies(rows))
    first, second, weights = learn_lexicons(rows)
    # Each half is described by the other's lexicon, as no new text has helped to make the lexicon that it meets.
    dense = cut_lineage(rows.select(
        F.when(F.col("half") == 0, features(F.col("text"), second)).otherwise(features(F.col("text"), first)).alias("features"),
        "label", "place"))
    fitted = dense.where(F.col("place") < TREE_SHARE)
    if fitted.select("label").distinct().count() < 2:
        return ToxicityModel(weights)
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(fitted)
    held = _raw(trees, dense.where(F.col("place") >= TREE_SHARE))
    if held.isEmpty():
        held = _raw(trees, fitted)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(held)
    return ToxicityModel(weights, trees, calibration)

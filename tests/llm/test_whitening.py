"""Whitened embeddings against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import whitening

ODD = [None, [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [], [1.0, 2.0], [3e38, 0.0, 0.0]]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "kept") for i, v in enumerate(vectors)], "id long, v array<double>, whitened string")


@pytest.mark.parametrize("dims, wanted", [(3, 8), (40, 5)])
def test_components_match_numpy(spark, dims, wanted):
    draw = np.random.default_rng(5)
    data = draw.standard_normal((900, dims)) * np.linspace(1, 2, dims) @ draw.standard_normal((dims, dims))
    data[7] = data[8]  # ties
    rows = frame(spark, [*data.tolist(), *ODD]).repartition(5)
    model = whitening.fit(rows, "v", wanted)
    x = np.floor(data * 1024).astype(np.int64) + 100_000
    away = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(dims, wanted)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    assert model.rows == 900
    assert np.allclose(model.variances, values, rtol=1e-12)
    assert model.identity_error < 1e-10
    found = model.transform(rows, "v", into="new").orderBy("id").collect()
    assert [r["id"] for r in found] == list(range(900)) and found[0]["whitened"] == "kept"
    assert [int(r["new"]["deviation"]) for r in found] == (away ** 2).sum(axis=1).tolist()
    ours, theirs = np.array([r["new"]["whitened"] for r in found]), away / len(x) @ vectors / np.sqrt(values)
    assert np.abs(ours * np.sign((ours * theirs).sum(axis=0)) - theirs).max() < 1e-9


def test_exact_deviation_beyond_64_bits(spark):
    rows = frame(spark, [[1e6, 0.0], [-1e6, 0.0]]).crossJoin(spark.range(2000)).select("v")
    model = whitening.fit(rows, "v")
    assert model.components.shape == (2, 1)
    new = model.transform(rows, "v", into="new").select("new.*").distinct().collect()
    assert {int(r["deviation"]) for r in new} == {(4000 * 1024 * 10**6) ** 2}
    assert sorted(round(r["whitened"][0], 9) for r in new) == [-1, 1]


def test_nothing_to_fit(spark):
    assert whitening.fit(frame(spark, []), "v") is None
    assert whitening.fit(frame(spark, ODD[:5]), "v") is None
    alike = frame(spark, [[1.0, 2.0]] * 4)
    model = whitening.fit(alike, "v")
    assert not len(model.variances)
    assert [r["n"] for r in model.transform(alike, "v", into="new").select(F.size("new.whitened").alias("n")).collect()] == [0] * 4


def test_a_hidden_component_is_found():
    # Start vectors without any share in a component must not hide it.
    values = np.linspace(1, 3, 120)
    passes = []

    def product(p):
        passes.append(1)
        return values[:, None] * p

    found, vectors = whitening.leading_eigenpairs(product, 120, 4)
    assert np.allclose(found, values[::-1][:4], rtol=1e-13)
    assert np.allclose(np.abs(vectors[[119, 118, 117, 116], range(4)]), 1)
    assert len(passes) < 150

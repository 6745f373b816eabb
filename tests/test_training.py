"""Training from files, saved models, cross-validation and run reports."""

import shutil

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.hashing import keyed_uniform
from sessionlens.operators import models as md
from sessionlens.operators import sampling as sp
from sessionlens.plans import training as tr
from sessionlens.schemas import FEATURES
from sessionlens.sources import tables


def _lines(n):
    """Made-up training lines of three features: large first values are anomalies; every fifth line stands twice."""
    rows = [f"{i % 7 + (100 if i % 4 == 0 else 0)},{i},0.5,{int(i % 4 == 0)}" for i in range(n)]
    return rows + rows[::5]


def _write(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_order_of_lines_does_not_matter(spark, tmp_path):
    lines = _lines(200) + ["1,,2,0", "1,x,2,0", "1,2,3,7", "1,2", ""]
    reports = [tr.train_from_file(spark, _write(tmp_path / f"{i}.csv", part)).first().asDict()
               for i, part in enumerate((lines, lines[::-1]))]
    fixed = ["features", "lines", "n_train", "n_test"]
    assert [reports[0][c] for c in fixed] == [reports[1][c] for c in fixed]
    assert (reports[0]["features"], reports[0]["lines"]) == (3, 245)
    assert reports[0]["tp"] + reports[0]["fn"] + reports[0]["fp"] + reports[0]["tn"] == reports[0]["n_test"]
    # The same sample by hand: equal lines are numbered from 1.
    seen, kept = {}, []
    for line in _lines(200):
        seen[line] = seen.get(line, 0) + 1
        kept.append((line, seen[line], int(line[-1])))
    u = spark.createDataFrame(kept, "line string, k int, label int").select(
        "label", *[keyed_uniform(42, salt, F.col("line"), F.col("k")).alias(salt) for salt in ("balance", "split")])
    anomalies = sum(y for *_, y in kept)
    rows = u.where((F.col("label") == 1) | (F.col("balance") < anomalies / (len(kept) - anomalies)))
    assert (reports[0]["n_train"], reports[0]["n_test"]) == (
        rows.where("split < 0.8").count(), rows.where("split >= 0.8").count())


def test_training_file_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tr.train_from_file(spark, str(tmp_path / "missing"))
    with pytest.raises(sp.EmptyClassError):
        tr.train_from_file(spark, _write(tmp_path / "one.csv", ["1,2,0", "3,4,0"]))
    with pytest.raises(ValueError):
        tr.train_from_file(spark, _write(tmp_path / "narrow.csv", ["1", "2"]))


def test_many_equal_rows_are_numbered_without_holes(spark, monkeypatch):
    monkeypatch.setattr(sp, "EQUAL_ROWS", 10)
    rows = spark.range(95).select(F.lit("same").alias("line")).union(spark.createDataFrame([("other",), (None,)], "line string"))
    found = sorted(map(tuple, sp.number_equal_rows(rows, "k").collect()), key=str)
    assert found == sorted([("same", k) for k in range(1, 96)] + [("other", 1), (None, 1)], key=str)


def test_a_saved_model_scores_alone(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    tr.train_scorer(spark, sf0001, path)
    requests = tables.requests(spark, sf0001)
    scored = tr.score_sessions(requests, path).collect()
    assert all(r["margin"] is not None and (r["prediction"] == 1.0) == (r["margin"] > 0.7) for r in scored)
    alike = {}
    for r in scored:
        assert alike.setdefault(tuple(r[f] for f in FEATURES), r["margin"]) == r["margin"]
    # The copy has nothing but the saved files.
    shutil.copytree(path, tmp_path / "copy")
    again = tr.score_sessions(requests, str(tmp_path / "copy")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, scored))


def test_every_session_is_tested_once(spark, sf0001):
    rows = tr.training_rows(spark, sf0001)
    found = tr.cross_validate_real_mix(spark, sf0001, model="dt").collect()
    assert sum(r["n_test"] for r in found) == rows.count()
    assert sum(r["anomalies"] for r in found) == rows.where("anomaly = 1").count()
    fold = F.floor(5 * keyed_uniform(42, "fold", F.col("session_key"))).cast("int")
    with_u = rows.select("anomaly", fold.alias("fold"), keyed_uniform(42, "balance", F.col("session_key")).alias("u"))
    for r in found:
        assert r["tp"] + r["fn"] == r["anomalies"]
        assert r["tp"] + r["fn"] + r["fp"] + r["tn"] == r["n_test"]
        others = with_u.where(F.col("fold") != r["fold"]).collect()
        anomalies = sum(o["anomaly"] for o in others)
        kept = [o for o in others if o["anomaly"] or o["u"] < anomalies / (len(others) - anomalies)]
        assert r["n_train"] == len(kept)


def test_few_training_rows_share_a_partition(spark):
    """Rows left of a large table after balancing: each pass of a solver runs no more tasks than they need."""
    rows = spark.range(10, numPartitions=8)
    merged = md.merge_partitions(rows, 10)
    assert merged.rdd.getNumPartitions() == 1 and merged.count() == 10
    assert md.merge_partitions(rows, 7 * md.ROWS_PER_PARTITION).rdd.getNumPartitions() == 7


def test_cross_validation_needs_both_classes(spark, tmp_path):
    one_class = spark.range(50).select(F.col("id").alias("session_key"), *[F.lit(1.0).alias(f) for f in FEATURES],
                                       F.lit(0).alias("anomaly"))
    one_class.write.parquet(str(tmp_path / "labelled_sessions.parquet"))
    with pytest.raises(sp.EmptyClassError):
        tr.cross_validate_real_mix(spark, str(tmp_path))


def test_a_missing_table_stops_only_its_own_run(spark, sf0001, tmp_path, monkeypatch, caplog):
    """Two made-up submissions, one of which names a table that does not exist."""
    spark.createDataFrame([(1, "spark", "dt", "labelled_sessions", 80, 7), (2, "spark", "dt", "no_such_table", 80, 7)],
                          "request_id long, framework string, algorithm string, input_table string, ratio_percent int, "
                          "seed long").write.parquet(str(tmp_path / "run_requests.parquet"))
    tables.labelled_sessions(spark, sf0001).write.parquet(str(tmp_path / "labelled_sessions.parquet"))
    assert [r["request_id"] for r in tr.train_evaluate_runs(spark, str(tmp_path)).collect()] == [1]
    assert "no_such_table" in caplog.text


def test_unknown_model_name():
    with pytest.raises(md.UnknownModelError):
        md.make_estimator("no such model")

"""Box-plot bounds and labels against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import outliers as ol
from sessionlens.plans import labelling as lb
from tests.oracle import compare, duck

CASES = [
    (lb.feature_quartiles, lb.FEATURE_QUARTILES_SQL, ["feature"]),
    (lb.whisker_bounds, lb.WHISKER_BOUNDS_SQL, ["feature"]),
    (lb.attach_bounds, lb.ATTACH_BOUNDS_SQL, ["session_key", "feature"]),
    (lb.flag_outliers, lb.FLAG_OUTLIERS_SQL, ["session_key", "feature"]),
    (lb.count_outlier_votes, lb.COUNT_OUTLIER_VOTES_SQL, ["session_key"]),
    (lb.label_sessions, lb.LABEL_SESSIONS_SQL, ["session_key"]),
    (lb.fence_labels, lb.FENCE_LABELS_SQL, ["session_key"]),
    (lb.stored_label_agreement, lb.STORED_LABEL_AGREEMENT_SQL, ["stored", "recomputed"]),
    (lb.logs_to_labelled_sessions, lb.LOGS_TO_LABELLED_SESSIONS_SQL, ["source_file", "user_ip", "session_seq"]),
    (lb.label_new_sessions, lb.LABEL_NEW_SESSIONS_SQL, ["source_file", "user_ip", "session_seq"]),
    (lb.anomalous_session_requests, lb.ANOMALOUS_SESSION_REQUESTS_SQL, ["source_file", "line_no"]),
    (lb.client_session_labels, lb.CLIENT_SESSION_LABELS_SQL, ["user_ip", "session_seq"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    tables_dir = request.getfixturevalue(which)
    assert compare(job(spark, tables_dir), duck(tables_dir), sql, key) > 0


# Fixture sessions invented for the test: a small table whose bounds and
# labels were worked out by hand, with a value on a fence and 3 against 4 votes.
FIXTURE = [
    (1, 4, 100.0, 400, 2, 20.0, 80, 0), (2, 4, 110.0, 440, 3, 22.0, 88, 0),
    (3, 5, 100.0, 500, 3, 24.0, 120, 0), (4, 5, 120.0, 600, 4, 26.0, 130, 0),
    (5, 6, 110.0, 660, 3, 28.0, 168, 0), (6, 6, 130.0, 780, 4, 30.0, 180, 0),
    (7, 6, 120.0, 720, 5, 30.0, 180, 0), (8, 7, 130.0, 910, 4, 32.0, 224, 0),
    (9, 7, 140.0, 980, 5, 34.0, 238, 0), (10, 8, 166.25, 1330, 6, 36.0, 288, 0),
    (11, 5, 110.0, 550, 2, 25.0, 125, 0), (12, 6, 120.0, 720, 3, 27.0, 162, 0),
    (13, 1, 10.0, 10, 1, 0.0, 0, 3), (14, 40, 120.0, 4800, 40, 30.0, 1200, 3),
    (15, 40, 900.0, 36000, 9, 30.0, 1200, 4), (16, 50, 1000.0, 50000, 1, 300.0, 15000, 5),
]
EXPECTED_BOUNDS = {
    "clicks": (5.0, 7.25, 1.625, 10.625, 4.0, 8.0),
    "avg_time_taken": (110.0, 132.5, 76.25, 166.25, 100.0, 166.25),
    "total_time_taken": (537.5, 1067.5, -257.5, 1862.5, 10.0, 1330.0),
    "avg_time_per_page": (24.75, 30.5, 16.125, 39.125, 20.0, 36.0),
    "session_time": (123.75, 250.5, -66.375, 440.625, 0.0, 288.0),
}


def test_hand_worked_bounds_and_votes(spark):
    df = spark.createDataFrame(
        FIXTURE,
        "session_key long, clicks long, avg_time_taken double, total_time_taken long, unique_pages long, "
        "avg_time_per_page double, session_time long, votes int",
    )
    bounds = ol.fit_bounds(df)
    for b in bounds:
        assert (b.q1, b.q3, b.lo_fence, b.hi_fence, b.lo_whisker, b.hi_whisker) == pytest.approx(
            EXPECTED_BOUNDS[b.feature]
        )
    got = ol.label_sessions(df.withColumnRenamed("votes", "want"), bounds)
    assert got.where(F.col("votes") != F.col("want")).count() == 0
    assert got.agg(F.sum("anomaly")).first()[0] == 2


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,), (None,), (float("nan"),)], "clicks double")
    row = ol.quartile_table(df, ["clicks"]).first()
    assert (row["n"], row["q1"], row["q3"]) == (4, 1.75, 27.25)


def test_zero_iqr_votes_every_other_value(spark):
    df = spark.createDataFrame([(1.0,)] * 20 + [(2.0,), (0.5,)], "clicks double")
    (b,) = ol.fit_bounds(df, ["clicks"])
    assert b.lo_whisker == b.hi_whisker == 1.0
    flags = df.select(ol.outside(F.col("clicks"), b.lo_whisker, b.hi_whisker).alias("o"))
    assert flags.where("o").count() == 2


def test_approx_bounds_ranks(spark, sf001):
    import duckdb
    got = {r["feature"]: r for r in lb.approx_whisker_bounds(spark, sf001).collect()}
    exact = {r["feature"]: r for r in lb.whisker_bounds(spark, sf001).collect()}
    assert set(got) == set(exact)
    for f, r in got.items():
        assert r["lo_whisker"] <= r["q1"] <= r["q3"] <= r["hi_whisker"]


def test_approx_deciles_monotone(spark, sf001):
    pdf = lb.approx_feature_deciles(spark, sf001).toPandas()
    assert len(pdf) == 54
    for _, g in pdf.sort_values("p").groupby("feature"):
        assert g["value"].is_monotonic_increasing


def test_bucketed_ranking_agrees_with_direct(spark, sf001, monkeypatch):
    from sessionlens.operators import quantiles
    from sessionlens.plans.labelling import distinct_sessions

    sessions = distinct_sessions(spark, sf001)
    direct = ol.fit_bounds(sessions)
    monkeypatch.setattr(quantiles, "BUCKET_VALUES", 1000)
    bucketed = ol.fit_bounds(sessions)
    assert direct == bucketed


def test_unusual_sessions_have_a_request_per_click(spark, sf001):
    rows = lb.anomalous_session_requests(spark, sf001).groupBy("source_file", "user_ip", "session_seq").agg(
        F.count("*").alias("clicks"), F.sum("time_taken").alias("total_time_taken"))
    sessions = lb.logs_to_labelled_sessions(spark, sf001).where("anomaly = 1").select(*rows.columns)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, sessions.collect()))

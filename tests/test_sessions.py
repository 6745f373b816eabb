"""Request and session jobs against their reference SQL, on clean and odd tables."""

import pytest

from sessionlens.operators import requests as rq
from sessionlens.operators import sessions as ss
from sessionlens.plans import preprocessing as pp
from sessionlens.plans.sql_common import VALID_REQUESTS_CTE
from tests.oracle import compare, duck

CASES = [
    (pp.seconds_of_day, pp.SECONDS_OF_DAY_SQL, ["source_file", "line_no"]),
    (pp.dedupe_requests, pp.DEDUPE_REQUESTS_SQL, ["source_file", "line_no"]),
    (pp.invalid_requests, pp.INVALID_REQUESTS_SQL, ["source_file", "line_no"]),
    (pp.request_gaps, pp.REQUEST_GAPS_SQL, ["source_file", "c_ip", "sec"]),
    (pp.session_starts, pp.SESSION_STARTS_SQL, ["source_file", "c_ip", "start_sec"]),
    (pp.page_dwell, pp.PAGE_DWELL_SQL, ["source_file", "c_ip", "sec"]),
    (pp.logs_to_sessions, pp.LOGS_TO_SESSIONS_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.session_clicks, pp.SESSION_CLICKS_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.session_latency, pp.SESSION_LATENCY_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.session_unique_pages, pp.SESSION_UNIQUE_PAGES_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.session_dwell, pp.SESSION_DWELL_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.number_sessions, pp.NUMBER_SESSIONS_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.client_sessions, pp.CLIENT_SESSIONS_SQL, ["user_ip", "session_seq"]),
    (pp.order_requests, pp.ORDER_REQUESTS_SQL, ["source_file", "line_no"]),
    (pp.late_requests, pp.LATE_REQUESTS_SQL, ["source_file", "line_no"]),
    (pp.session_closure_report, pp.SESSION_CLOSURE_REPORT_SQL, ["source_file", "user_ip", "session_seq"]),
    (pp.hot_client_share, pp.HOT_CLIENT_SHARE_SQL, ["source_file"]),
    (pp.hourly_request_load_batch, pp.HOURLY_REQUEST_LOAD_SQL, ["s_ip", "hour"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    tables_dir = request.getfixturevalue(which)
    n = compare(job(spark, tables_dir), duck(tables_dir), sql, key)
    assert n > 0


def test_sessionize_requests_laws(spark, sf001):
    from pyspark.sql import functions as F

    req = pp.sessionize_requests(spark, sf001)
    sessions = pp.logs_to_sessions(spark, sf001)
    per = req.groupBy("source_file", F.col("c_ip").alias("user_ip"), "session_seq").agg(
        F.count("*").alias("clicks"), F.sum("page_time").alias("session_time")
    )
    joined = per.join(sessions.select("source_file", "user_ip", "session_seq",
                                      F.col("clicks").alias("c2"), F.col("session_time").alias("t2")),
                      ["source_file", "user_ip", "session_seq"], "full")
    bad = joined.where(~(F.col("clicks") == F.col("c2")) | ~(F.col("session_time") == F.col("t2")) |
                       F.col("clicks").isNull() | F.col("c2").isNull())
    assert bad.count() == 0
    assert req.where(F.col("page_time") > 1500).count() == 0


def test_approx_daily_clients_within_five_percent(spark, sf001):
    got = pp.approx_daily_clients(spark, sf001).toPandas()
    want = duck(sf001).sql(
        "with " + VALID_REQUESTS_CTE
        + " select date, s_ip, count(*) as requests, count(distinct c_ip) as clients from valid group by all"
    ).df()
    got["date"] = got["date"].astype(str)
    want["date"] = want["date"].astype(str).str[:10]
    m = got.merge(want, on=["date", "s_ip"], suffixes=("_g", "_w"))
    assert len(m) == len(want) == len(got)
    assert (m.requests_g == m.requests_w).all()
    assert ((m.clients_g - m.clients_w).abs() <= 0.05 * m.clients_w).all()


def _by_key(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block", [1, 7, 1500, 1501, 100000])
def test_blocked_session_window_equals_one_window(spark, block):
    """Session numbers, gaps and dwell do not depend on where the time blocks fall."""
    from sessionlens.operators import sessions as ss

    # Seconds of three made-up clients: a gap of exactly 1500 and one of 1501,
    # a gap spanning many empty blocks, a lone second, and a block boundary
    # between every pair of seconds for the smallest block size.
    seconds = {
        "a": [0, 1, 2, 1502, 3003, 3004, 9000, 9001, 200000],
        "b": [5],
        "c": [1499, 1500, 2999, 4500, 6001, 6002, 6003, 7503],
    }
    rows = [(ip, sec, 1, 10) for ip, secs in seconds.items() for sec in secs]
    df = spark.createDataFrame(rows, "c_ip string, sec long, requests long, latency long")
    cols = ["c_ip", "sec", "gap", "is_start", "session_seq", "dwell"]
    want = ss.mark_sessions(df, ["c_ip"]).select(*cols)
    got = ss.mark_sessions_in_blocks(df, ["c_ip"], block=block).select(*cols)
    assert _by_key(got) == _by_key(want)


@pytest.mark.parametrize("block", [60, 3600])
def test_client_sessions_any_block(spark, sf001, block):
    from sessionlens.operators import sessions as ss
    from sessionlens.sources import tables

    requests = tables.requests(spark, sf001)
    assert compare(ss.client_sessions(requests, block=block), duck(sf001), pp.CLIENT_SESSIONS_SQL,
                   ["user_ip", "session_seq"]) > 0


def test_hot_client_matches_sql(spark, sf001):
    """One client sending a third of all requests, several per second, over many days."""
    import os
    import tempfile

    import duckdb
    from pyspark.sql import functions as F

    from sessionlens.sources import tables

    # Made up for the test: every third line of each file is re-assigned to one client.
    requests = tables.requests(spark, sf001)
    hot = requests.withColumn(
        "c_ip", F.when(F.col("line_no") % 3 == 0, F.lit("10.255.255.1")).otherwise(F.col("c_ip"))
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hot.write.parquet(os.path.join(folder, "requests.parquet"))
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    con.sql(f"create view requests as select * from read_parquet('{folder}/requests.parquet/*.parquet')")
    share = con.sql("select avg((c_ip = '10.255.255.1')::int) from requests").fetchall()[0][0]
    assert share > 0.3
    assert compare(pp.logs_to_sessions(spark, folder), con, pp.LOGS_TO_SESSIONS_SQL,
                   ["source_file", "user_ip", "session_seq"]) > 0
    assert compare(pp.client_sessions(spark, folder), con, pp.CLIENT_SESSIONS_SQL, ["user_ip", "session_seq"]) > 0


def test_closure_watermark_by_hand(spark):
    """Newest second 10000 and a line written 600 s late put the watermark at 9400."""
    import datetime
    import os
    import tempfile

    from sessionlens.sources import tables

    schema = tables.requests(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).schema
    base = {f.name: None for f in schema.fields}

    def row(line_no, ip, clock):
        return {**base, "source_file": "logs/a.log", "line_no": line_no, "c_ip": ip,
                "date": datetime.date(1970, 1, 1), "time": clock, "time_taken": 5,
                "cs_uri_stem": "/", "shipped_at": datetime.datetime(1970, 1, 2)}

    # Made-up lines: client x ends at 7899 (7899 + 1500 < 9400, closed), client y
    # ends at 7900 (7900 + 1500 = 9400, still open), line 4 is 600 s late.
    rows = [row(1, "x", "2:11:39"), row(2, "y", "2:11:40"), row(3, "z", "2:46:40"), row(4, "z", "2:36:40")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema).write.parquet(
        os.path.join(folder, "requests.parquet"))
    got = {r["user_ip"]: (r["watermark_sec"], r["closed"]) for r in pp.session_closure_report(spark, folder).collect()}
    assert got == {"x": (9400, True), "y": (9400, False), "z": (9400, False)}


def test_session_window_reads_no_pages(spark, sf0001, capsys):
    """Page texts stay out of the window, and jobs that need none do not read them."""
    from sessionlens.operators import sessions as ss
    from sessionlens.sources import tables

    requests = tables.requests(spark, sf0001)
    ss.session_features(requests).explain("formatted")
    # One entry per operator of the plan, with its input columns.
    windows = [part for part in capsys.readouterr().out.split("\n\n") if ") Window" in part and "Input" in part]
    assert windows and all("cs_uri_stem" not in part for part in windows)
    ss.session_totals(requests).explain("formatted")
    assert "cs_uri_stem" not in capsys.readouterr().out


def _made_up_requests(spark, n=400):
    """Made-up requests of one log file, each loaded twice."""
    from pyspark.sql import functions as F

    rows = spark.range(n).select(
        F.lit("logs/a.log").alias("source_file"), F.col("id").cast("int").alias("line_no"),
        F.concat(F.lit("10.0.0."), F.col("id") % 50).alias("c_ip"), F.lit("2026-03-02").cast("date").alias("date"),
        F.concat(F.lit("10:00:"), F.col("id") % 60).alias("time"), F.lit(5).cast("long").alias("time_taken"),
        F.lit("2026-03-03 00:00:00").cast("timestamp").alias("shipped_at"))
    return rows.union(rows)


@pytest.mark.parametrize("step", [ss.session_starts, ss.request_gaps, ss.page_dwell, ss.session_totals],
                         ids=lambda f: f.__name__)
def test_more_requests_are_shared_by_more_tasks(spark, monkeypatch, step):
    monkeypatch.setattr(rq, "REQUESTS_PER_TASK", 20, raising=False)
    assert step(_made_up_requests(spark)).rdd.getNumPartitions() == 40


def test_lines_are_compared_in_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(rq, "REQUESTS_PER_TASK", 20, raising=False)
    unique = rq.dedupe_requests(_made_up_requests(spark))
    assert unique.count() == 400
    assert unique.rdd.getNumPartitions() == 40


@pytest.mark.parametrize("most", [0, 100])
def test_requests_of_known_sessions_are_found_by_their_bounds(spark, monkeypatch, most):
    """Made-up requests, few and many: sessions that were found once are not looked for again."""
    monkeypatch.setattr(ss, "BROADCAST_STRETCHES", most, raising=False)
    requests = _made_up_requests(spark)
    sessions = spark.createDataFrame([("logs/a.log", "10.0.0.7", 1, 1772445600, 1772445659)],
                                     "source_file string, user_ip string, session_seq long, first_sec long, last_sec long")
    found = ss.requests_of_sessions(requests, sessions, ["time_taken"])
    assert sorted(r["line_no"] for r in found.collect()) == list(range(7, 400, 50))
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()

"""Jobs from access-log requests to per-session features.

Each job takes the Spark session and the folder holding the parquet tables
and returns a DataFrame. Jobs that keep a result write it under the session's
output folder (see ``sessionlens.storage``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import storage
from sessionlens.functions.clock import request_seconds
from sessionlens.operators import requests as rq
from sessionlens.operators import sessions as ss
from sessionlens.plans.sql_common import SESSION_FEATURES_CTE, SESSIONIZED_CTE, VALID_REQUESTS_CTE
from sessionlens.schemas import SESSION_GAP_SECONDS, SESSION_KEYS, SESSION_SCHEMA
from sessionlens.sources import tables


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.requests(spark, tables_dir)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def seconds_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since midnight of each distinct request line's clock text."""
    return rq.request_seconds_of_day(_requests(spark, tables_dir))


SECONDS_OF_DAY_SQL = """
select distinct on (source_file, line_no) source_file, line_no, time,
  case when regexp_full_match(time, '[0-9]+:[0-9]+:[0-9]+') then
    cast(split_part(time, ':', 1) as bigint) * 3600 + cast(split_part(time, ':', 2) as bigint) * 60
    + cast(split_part(time, ':', 3) as bigint) end as sec_of_day
from requests
"""


def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log file line, written as the de-duplicated request table."""
    out = storage.new_output_dir(spark, "requests_deduped")
    write_parquet(rq.dedupe_requests(_requests(spark, tables_dir)), out)
    return spark.read.parquet(out)


DEDUPE_REQUESTS_SQL = "select distinct on (source_file, line_no) * from requests"


def invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines that session jobs set aside, written as the quarantine table."""
    out = storage.new_output_dir(spark, "requests_quarantine")
    write_parquet(rq.invalid_requests(_requests(spark, tables_dir)), out)
    return spark.read.parquet(out)


INVALID_REQUESTS_SQL = """
select distinct on (source_file, line_no) source_file, line_no,
  case when c_ip is null then 'c_ip' when date is null then 'date' when time is null then 'time'
       when time_taken is null then 'time_taken'
       when not regexp_full_match(time, '[0-9]+:[0-9]+:[0-9]+') then 'clock' end as reason
from requests
where c_ip is null or date is null or time is null or time_taken is null
   or not regexp_full_match(time, '[0-9]+:[0-9]+:[0-9]+')
"""


def request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.request_gaps(_requests(spark, tables_dir))


REQUEST_GAPS_SQL = "with " + VALID_REQUESTS_CTE + """
select source_file, c_ip, sec, count(*) as requests,
  sec - lag(sec) over (partition by source_file, c_ip order by sec) as gap
from valid group by source_file, c_ip, sec
"""


def session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.session_starts(_requests(spark, tables_dir))


SESSION_STARTS_SQL = "with " + VALID_REQUESTS_CTE + """,
secs as (
  select source_file, c_ip, sec, sec - lag(sec) over (partition by source_file, c_ip order by sec) as gap
  from (select distinct source_file, c_ip, sec from valid)
)
select source_file, c_ip, sec as start_sec, gap as gap_before from secs where gap is null or gap > 1500
"""


def page_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.page_dwell(_requests(spark, tables_dir))


PAGE_DWELL_SQL = "with " + SESSIONIZED_CTE + """,
secs as (select source_file, c_ip, sec, session_seq, count(*) as requests from seq group by all),
nx as (select *, lead(sec) over (partition by source_file, c_ip, session_seq order by sec) - sec as d from secs)
select source_file, c_ip, sec, session_seq, requests, coalesce(d, 0) as dwell from nx
"""


def sessionize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request with its session and page time."""
    return ss.sessionize_requests(_requests(spark, tables_dir))


def logs_to_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session features from the request table.

    Invalid requests go to a quarantine table; the sessions are written as one
    table per source file (a folder per file under one root, so reading the
    root gives the merged table).
    """
    req = _requests(spark, tables_dir)
    root = storage.new_output_dir(spark, "logs_to_sessions")
    write_parquet(rq.invalid_requests(req), f"{root}/quarantine")
    write_parquet(tables.by_source_file(ss.session_features(req)), f"{root}/sessions", ["file_id"])
    return read_session_table(spark, f"{root}/sessions")


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a session table written one folder per source file."""
    cols = [f.name for f in SESSION_SCHEMA.fields]
    return spark.read.schema(SESSION_SCHEMA).parquet(path).select(*cols)


LOGS_TO_SESSIONS_SQL = "with " + SESSION_FEATURES_CTE + "\nselect * from sessions"


def _session_columns(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    """Columns that need no pages."""
    return ss.session_totals(_requests(spark, tables_dir)).select(*SESSION_KEYS, *cols)


def session_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _session_columns(spark, tables_dir, ["clicks"])


def session_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _session_columns(spark, tables_dir, ["avg_time_taken", "total_time_taken"])


def session_unique_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.session_features(_requests(spark, tables_dir)).select(*SESSION_KEYS, "unique_pages")


def session_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _session_columns(spark, tables_dir, ["session_time", "avg_time_per_page"])


SESSION_CLICKS_SQL = "with " + SESSION_FEATURES_CTE + "\nselect source_file, user_ip, session_seq, clicks from sessions"
SESSION_LATENCY_SQL = ("with " + SESSION_FEATURES_CTE
                       + "\nselect source_file, user_ip, session_seq, avg_time_taken, total_time_taken from sessions")
SESSION_UNIQUE_PAGES_SQL = ("with " + SESSION_FEATURES_CTE
                            + "\nselect source_file, user_ip, session_seq, unique_pages from sessions")
SESSION_DWELL_SQL = ("with " + SESSION_FEATURES_CTE
                     + "\nselect source_file, user_ip, session_seq, session_time, avg_time_per_page from sessions")


def number_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense id per session across files and clients."""
    return ss.session_ids(ss.session_totals(_requests(spark, tables_dir)))


NUMBER_SESSIONS_SQL = "with " + SESSION_FEATURES_CTE + """
select source_file, user_ip, session_seq,
  row_number() over (order by source_file, user_ip, session_seq) as session_id
from sessions
"""


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.client_sessions(_requests(spark, tables_dir))


CLIENT_SESSIONS_SQL = "with " + VALID_REQUESTS_CTE + """,
gaps as (select *, sec - lag(sec) over (partition by c_ip order by sec, source_file, line_no) as gap from valid),
seq as (
  select *, sum(case when gap <= 1500 then 0 else 1 end) over (
    partition by c_ip order by sec, source_file, line_no rows between unbounded preceding and current row) as session_seq
  from gaps
)
select c_ip as user_ip, session_seq, min(sec) as first_sec, count(distinct source_file) as files,
  count(*) as clicks, avg(time_taken) as avg_time_taken, sum(time_taken)::bigint as total_time_taken,
  count(distinct cs_uri_stem) as unique_pages, (max(sec) - min(sec)) / count(*) as avg_time_per_page,
  max(sec) - min(sec) as session_time
from seq group by c_ip, session_seq
"""


def order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.order_requests(_requests(spark, tables_dir))


ORDER_REQUESTS_SQL = """
with r as (
  select distinct on (source_file, line_no) source_file, line_no, c_ip,
    cast(split_part(time, ':', 1) as bigint) * 3600 + cast(split_part(time, ':', 2) as bigint) * 60
    + cast(split_part(time, ':', 3) as bigint) as tod
  from requests where c_ip is not null and regexp_full_match(time, '[0-9]+:[0-9]+:[0-9]+')
)
select *, row_number() over (partition by source_file order by c_ip, tod, line_no) as position from r
"""


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.late_requests(_requests(spark, tables_dir))


LATE_REQUESTS_SQL = "with " + VALID_REQUESTS_CTE + """,
m as (
  select *, max(sec) over (partition by source_file order by line_no
    rows between unbounded preceding and 1 preceding) as prev_max
  from valid
)
select source_file, line_no, prev_max - sec as lateness_s,
  floor(epoch(shipped_at))::bigint - sec as arrival_lag_s
from m where prev_max > sec
"""


def hot_client_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.hot_client_share(_requests(spark, tables_dir))


HOT_CLIENT_SHARE_SQL = "with " + VALID_REQUESTS_CTE + """,
pc as (select source_file, c_ip, count(*) as n from valid group by all),
ranked as (select *, row_number() over (partition by source_file order by n desc, c_ip) as rk,
  sum(n) over (partition by source_file) as requests, count(*) over (partition by source_file) as clients from pc)
select source_file, requests::bigint as requests, clients, c_ip as top_client, n as top_requests,
  n / requests as share
from ranked where rk = 1
"""


def approx_daily_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.approx_daily_clients(_requests(spark, tables_dir))


def hourly_request_load_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and UTC hour: requests, clients, errors and latency, over the whole table."""
    return rq.hourly_request_load(_requests(spark, tables_dir))


HOURLY_REQUEST_LOAD_SQL = """
with r as (
  select distinct on (source_file, line_no) * from requests
  where date is not null and regexp_full_match(time, '[0-9]+:[0-9]+:[0-9]+')
),
h as (
  select *, to_timestamp(floor((epoch(date::timestamp)::bigint
    + cast(split_part(time, ':', 1) as bigint) * 3600 + cast(split_part(time, ':', 2) as bigint) * 60
    + cast(split_part(time, ':', 3) as bigint)) / 3600) * 3600) as hour from r
)
select s_ip, hour, count(*) as requests, count(distinct c_ip) as clients,
  count(*) filter (where sc_status >= 500) as errors, sum(time_taken)::bigint as latency_sum,
  max(time_taken) as latency_max
from h group by s_ip, hour
"""


def session_closure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, whether a request that is still allowed to arrive could join it.

    The watermark of a file is its newest request second minus the largest
    lateness seen in it so far (how far behind the file's running maximum a
    line was written; 0 when lines came in order). A later line lies at or
    after the watermark, so a session is closed once its last second plus the
    session gap lies before it. Per-file figures are one row per file.
    """
    req = _requests(spark, tables_dir)
    sessions = ss.session_seconds(req).groupBy("source_file", "c_ip", "session_seq").agg(
        F.max("sec").alias("last_sec")
    )
    newest = req.where(rq.is_valid_request()).groupBy("source_file").agg(
        F.max(request_seconds(F.col("date"), F.col("time"))).alias("newest_sec"))
    lateness = rq.late_requests(req).groupBy("source_file").agg(F.max("lateness_s").alias("max_lateness_s"))
    watermarks = newest.join(lateness, "source_file", "left").select(
        "source_file", (F.col("newest_sec") - F.coalesce(F.col("max_lateness_s"), F.lit(0))).alias("watermark_sec")
    )
    return sessions.join(watermarks, "source_file").select(
        "source_file", F.col("c_ip").alias("user_ip"), "session_seq", "last_sec", "watermark_sec",
        (F.col("last_sec") + F.lit(SESSION_GAP_SECONDS) < F.col("watermark_sec")).alias("closed"),
    )


SESSION_CLOSURE_REPORT_SQL = "with " + SESSIONIZED_CTE + """,
late as (""" + LATE_REQUESTS_SQL + """),
wm as (
  select v.source_file, max(v.sec) - coalesce(max(l.max_lateness_s), 0) as watermark_sec
  from valid v left join (select source_file, max(lateness_s) as max_lateness_s from late group by source_file) l
    using (source_file)
  group by v.source_file
),
s as (select source_file, c_ip as user_ip, session_seq, max(sec) as last_sec from seq group by all)
select s.*, watermark_sec, last_sec + 1500 < watermark_sec as closed from s join wm using (source_file)
"""

"""Jobs that fit box-plot bounds and label sessions.

The labelled session table is read once per job and reduced to one row per
session_key (rows sharing a key are copies). Bounds are fitted with the
distributed exact quartiles of ``sessionlens.operators.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import storage
from sessionlens.operators import outliers as ol
from sessionlens.operators.drift import feature_drift
from sessionlens.operators import quantiles as qt
from sessionlens.operators import sessions as ss
from sessionlens.operators import requests as rq
from sessionlens.plans.preprocessing import CLIENT_SESSIONS_SQL, client_sessions, read_session_table, write_parquet
from sessionlens.plans.sql_common import (
    DISTINCT_LABELLED_CTE, SESSION_FEATURES_CTE, SESSIONIZED_CTE, nan_sql, quartiles_cte, votes_sql,
)
from sessionlens.schemas import FEATURES, SESSION_KEYS, SESSION_SCHEMA, VOTING_FEATURES
from sessionlens.sources import tables


def distinct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """labelled_sessions with one row per session_key."""
    return tables.labelled_sessions(spark, tables_dir).dropDuplicates(["session_key"])


def feature_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and fences of all six features."""
    return ol.quartile_table(distinct_sessions(spark, tables_dir), FEATURES).orderBy("_ord").drop("_ord")


FEATURE_QUARTILES_SQL = "with " + DISTINCT_LABELLED_CTE + quartiles_cte(FEATURES) + """
select feature, n, q1, q3, iqr, lo_fence, hi_fence from fences
"""


def whisker_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whisker ends of the five voting features, written as the bounds table."""
    bounds = ol.bounds_table(distinct_sessions(spark, tables_dir), VOTING_FEATURES)
    out = storage.new_output_dir(spark, "whisker_bounds")
    write_parquet(bounds, out)
    return spark.read.parquet(out).select("feature", "q1", "q3", "lo_whisker", "hi_whisker")


WHISKER_BOUNDS_SQL = "with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES) + """
select feature, q1, q3, lo_whisker, hi_whisker from bounds
"""


def approx_whisker_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whisker ends from sketch quartiles (rank error at most 0.1% of n), for very large tables."""
    bounds = ol.bounds_table(distinct_sessions(spark, tables_dir), VOTING_FEATURES, approx=True, accuracy=1000)
    return bounds.select("feature", "q1", "q3", "lo_whisker", "hi_whisker")


def approx_feature_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch deciles of the six features, with exact n."""
    values = qt.long_values(distinct_sessions(spark, tables_dir), FEATURES)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return qt.approx_quantiles(values, probs, accuracy=1000)


def _fitted(spark: SparkSession, tables_dir: str):
    sessions = distinct_sessions(spark, tables_dir)
    return sessions, ol.fit_bounds(sessions)


def attach_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions, bounds = _fitted(spark, tables_dir)
    return ol.attach_bounds(sessions, bounds, ["session_key"])


ATTACH_BOUNDS_SQL = "with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES) + """,
""" + "rows_ as (" + " union all ".join(
    f"select session_key, '{f}' as feature, case when {nan_sql(f'cast({f} as double)')} then null "
    f"else cast({f} as double) end as value from ls" for f in VOTING_FEATURES
) + """)
select session_key, feature, value, lo_whisker, hi_whisker from rows_ join bounds using (feature)
"""


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions, bounds = _fitted(spark, tables_dir)
    return ol.flag_outliers(sessions, bounds, ["session_key"])


FLAG_OUTLIERS_SQL = "with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES) + """,
""" + "rows_ as (" + " union all ".join(
    f"select session_key, '{f}' as feature, case when {nan_sql(f'cast({f} as double)')} then null "
    f"else cast({f} as double) end as value from ls" for f in VOTING_FEATURES
) + """)
select session_key, feature, coalesce(value < lo_whisker or value > hi_whisker, false) as outlier
from rows_ join bounds using (feature)
"""


def count_outlier_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions, bounds = _fitted(spark, tables_dir)
    return ol.label_sessions(sessions, bounds).select("session_key", "votes")


COUNT_OUTLIER_VOTES_SQL = ("with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES)
                           + "\nselect session_key, " + votes_sql(VOTING_FEATURES, "ls") + " as votes from ls")


def label_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute votes and labels; write the bounds and the labelled table without identifiers."""
    sessions, bounds = _fitted(spark, tables_dir)
    labelled = ol.label_sessions(sessions.drop("anomaly"), bounds)
    root = storage.new_output_dir(spark, "label_sessions")
    write_parquet(ol.bounds_frame(bounds, spark), f"{root}/bounds")
    write_parquet(labelled.select(*FEATURES, "anomaly"), f"{root}/labelled")
    return labelled.select("session_key", "votes", "anomaly")


LABEL_SESSIONS_SQL = ("with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES)
                      + ",\nv as (select session_key, " + votes_sql(VOTING_FEATURES, "ls") + " as votes from ls)"
                      + "\nselect session_key, votes, (votes >= 4)::int as anomaly from v")


def fence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions, bounds = _fitted(spark, tables_dir)
    return ol.fence_labels(sessions, bounds).select(
        "session_key", "whisker_votes", "fence_votes", "whisker_anomaly", "fence_anomaly"
    )


FENCE_LABELS_SQL = ("with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES)
                    + ",\nv as (select session_key, " + votes_sql(VOTING_FEATURES, "ls") + " as whisker_votes, "
                    + votes_sql(VOTING_FEATURES, "ls", "lo_fence", "hi_fence") + " as fence_votes from ls)"
                    + "\nselect session_key, whisker_votes, fence_votes, (whisker_votes >= 4)::int as whisker_anomaly,"
                    + " (fence_votes >= 4)::int as fence_anomaly from v")


def stored_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per (stored label, recomputed label) pair."""
    sessions, bounds = _fitted(spark, tables_dir)
    recomputed = ol.vote_count(ol.whisker_flags(bounds)) >= 4
    return (
        sessions.select(F.col("anomaly").alias("stored"), recomputed.cast("int").alias("recomputed"))
        .groupBy("stored", "recomputed").agg(F.count(F.lit(1)).alias("sessions"))
    )


STORED_LABEL_AGREEMENT_SQL = ("with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES)
                              + ",\nv as (select anomaly as stored, (" + votes_sql(VOTING_FEATURES, "ls")
                              + " >= 4)::int as recomputed from ls)"
                              + "\nselect stored, recomputed, count(*) as sessions from v group by all")


def logs_to_labelled_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to sessions to box-plot labels.

    Writes the quarantine, the session table (one folder per source file), the
    bounds and the labelled table, and reports the anomaly total in the job
    description of the final write. Returns the labelled sessions.
    """
    req = tables.requests(spark, tables_dir)
    root = storage.new_output_dir(spark, "logs_to_labelled_sessions")
    write_parquet(rq.invalid_requests(req), f"{root}/quarantine")
    write_parquet(tables.by_source_file(ss.session_features(req)), f"{root}/sessions", ["file_id"])
    sessions = read_session_table(spark, f"{root}/sessions")
    bounds = ol.fit_bounds(sessions)
    write_parquet(ol.bounds_frame(bounds, spark), f"{root}/bounds")
    labelled = ol.label_sessions(sessions, bounds)
    write_parquet(labelled, f"{root}/labelled")
    result = spark.read.parquet(f"{root}/labelled").select(
        *[f.name for f in SESSION_SCHEMA.fields], "votes", "anomaly"
    )
    total = result.agg(F.sum("anomaly").alias("anomalies"))
    write_parquet(total, f"{root}/anomaly_total")
    return result


LOGS_TO_LABELLED_SESSIONS_SQL = ("with " + SESSION_FEATURES_CTE.replace("sessions as (", "ls as (")
                                 + quartiles_cte(VOTING_FEATURES, "ls", "user_ip")
                                 + ",\nv as (select *, " + votes_sql(VOTING_FEATURES, "ls") + " as votes from ls)"
                                 + "\nselect *, (votes >= 4)::int as anomaly from v")


def label_new_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions from the requests, labelled against bounds fitted on the labelled table."""
    _, bounds = _fitted(spark, tables_dir)
    sessions = ss.session_features(tables.requests(spark, tables_dir))
    return ol.label_sessions(sessions, bounds)


LABEL_NEW_SESSIONS_SQL = ("with " + DISTINCT_LABELLED_CTE + quartiles_cte(VOTING_FEATURES) + ",\n"
                          + SESSION_FEATURES_CTE.strip()
                          + ",\nv as (select *, " + votes_sql(VOTING_FEATURES, "sessions") + " as votes from sessions)"
                          + "\nselect *, (votes >= 4)::int as anomaly from v")


def client_session_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot labels for sessions scoped by client alone, spanning files and days.

    The client sessions are written once, bounds are fitted over them (not over
    the per-file table), and each session is labelled against those bounds.
    A visitor whose file-scoped sessions look normal can still form one long
    cross-file session that the rule flags.
    """
    root = storage.new_output_dir(spark, "client_session_labels")
    write_parquet(client_sessions(spark, tables_dir), f"{root}/sessions")
    sessions = spark.read.parquet(f"{root}/sessions")
    bounds = ol.fit_bounds(sessions)
    write_parquet(ol.bounds_frame(bounds, spark), f"{root}/bounds")
    write_parquet(ol.label_sessions(sessions, bounds), f"{root}/labelled")
    return spark.read.parquet(f"{root}/labelled")


CLIENT_SESSION_LABELS_SQL = ("with cs as (" + CLIENT_SESSIONS_SQL + ")" + quartiles_cte(VOTING_FEATURES, "cs", "user_ip")
                             + ",\nv as (select *, " + votes_sql(VOTING_FEATURES, "cs") + " as votes from cs)"
                             + "\nselect *, (votes >= 4)::int as anomaly from v")


def session_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of the sessions now in the logs have moved from the labelled table, to tell when to refit."""
    return feature_drift(distinct_sessions(spark, tables_dir), ss.session_features(tables.requests(spark, tables_dir)))


def _feature_values_sql(source: str, side: int) -> str:
    return " union all ".join(f"select '{f}' as feature, cast({f} as double) as value, {side} as side from {source}"
                              for f in FEATURES)


SESSION_FEATURE_DRIFT_SQL = ("with " + DISTINCT_LABELLED_CTE + ",\n" + SESSION_FEATURES_CTE.strip() + f""",
v as (select * from ({_feature_values_sql("ls", 0)} union all {_feature_values_sql("sessions", 1)})
      where value is not null and not {nan_sql("value")}),
t as (select feature, count(*) filter (where side = 0) as n_reference, count(*) filter (where side = 1) as n_new,
        avg(value) filter (where side = 0) as mean_reference, avg(value) filter (where side = 1) as mean_new
      from v group by feature),
c as (select feature, value, count(*) filter (where side = 0) as a, count(*) filter (where side = 1) as b
      from v group by feature, value),
r as (select feature, sum(a) over w as a, sum(b) over w as b from c window w as (partition by feature order by value))
select feature, n_reference, n_new, mean_reference, mean_new,
  max(abs(a / nullif(n_reference, 0) - b / nullif(n_new, 0))) as drift
from r join t using (feature) group by all
""")


REQUEST_DETAILS = ["cs_method", "cs_uri_stem", "cs_uri_query", "cs_username", "cs_user_agent", "cs_referer",
                   "sc_status", "time_taken"]


def anomalous_session_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of every unusual session, to see what these visitors did."""
    req = tables.requests(spark, tables_dir)
    sessions = storage.write_and_read(ss.session_features(req, bounds=True), "sessions")
    labelled = ol.label_sessions(sessions, ol.fit_bounds(sessions))
    unusual = labelled.where(F.col("anomaly") == 1).select(*SESSION_KEYS, "votes", "first_sec", "last_sec")
    return ss.requests_of_sessions(req, unusual, REQUEST_DETAILS).select(
        "source_file", "line_no", "user_ip", "session_seq", "votes", "sec", *REQUEST_DETAILS)


ANOMALOUS_SESSION_REQUESTS_SQL = ("with lab as (" + LOGS_TO_LABELLED_SESSIONS_SQL + "),\n" + SESSIONIZED_CTE.strip() + """,
d as (select distinct on (source_file, line_no) * from requests)
select q.source_file, q.line_no, q.c_ip as user_ip, q.session_seq::bigint as session_seq, votes, sec, """
                                  + ", ".join(f"d.{c}" for c in REQUEST_DETAILS) + """
from seq q join lab on lab.source_file = q.source_file and lab.user_ip = q.c_ip and lab.session_seq = q.session_seq
  join d on d.source_file = q.source_file and d.line_no = q.line_no
where lab.anomaly = 1
""")

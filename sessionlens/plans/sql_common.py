"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect).

The reference SQL states what a job returns over the parquet tables registered
as views under their own names; tests run it in DuckDB and compare.
"""

# Distinct valid requests with their epoch second.
VALID_REQUESTS_CTE = """
valid as (
  select distinct on (source_file, line_no) source_file, line_no, c_ip, cs_uri_stem, time_taken, s_ip,
    date, shipped_at,
    epoch(date::timestamp)::bigint
    + cast(split_part(time, ':', 1) as bigint) * 3600
    + cast(split_part(time, ':', 2) as bigint) * 60
    + cast(split_part(time, ':', 3) as bigint) as sec
  from requests
  where c_ip is not null and date is not null and time is not null and time_taken is not null
    and regexp_full_match(time, '[0-9]+:[0-9]+:[0-9]+')
)"""

# Valid requests with their session number per (source_file, c_ip).
SESSIONIZED_CTE = VALID_REQUESTS_CTE + """,
gaps as (
  select *, sec - lag(sec) over (partition by source_file, c_ip order by sec, line_no) as gap from valid
),
seq as (
  select *, sum(case when gap <= 1500 then 0 else 1 end) over (
    partition by source_file, c_ip order by sec, line_no
    rows between unbounded preceding and current row) as session_seq
  from gaps
)"""

SESSION_FEATURES_CTE = SESSIONIZED_CTE + """,
sessions as (
  select source_file, c_ip as user_ip, session_seq, count(*) as clicks, avg(time_taken) as avg_time_taken,
    sum(time_taken)::bigint as total_time_taken, count(distinct cs_uri_stem) as unique_pages,
    (max(sec) - min(sec)) / count(*) as avg_time_per_page, max(sec) - min(sec) as session_time
  from seq group by source_file, c_ip, session_seq
)"""

def nan_sql(expr: str) -> str:
    """True for any NaN bit pattern; DuckDB's isnan misses some stored NaNs, their text does not."""
    return f"(lower(cast({expr} as varchar)) like '%nan%')"


# One row per distinct session_key of labelled_sessions.
DISTINCT_LABELLED_CTE = """
ls as (select distinct on (session_key) * from labelled_sessions)"""


def quartiles_cte(features: list[str], source: str = "ls", key: str = "session_key") -> str:
    """Type-7 quartiles, fences and whiskers per feature over non-null, non-NaN values."""
    unions = " union all ".join(
        f"select {key}, '{f}' as feature, cast({f} as double) as value from {source}" for f in features
    )
    return f""",
fv as (select * from ({unions}) where value is not null and not {nan_sql("value")}),
q as (
  select feature, count(*) as n, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.75) as q3
  from fv group by feature
),
fences as (select *, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lo_fence, q3 + 1.5 * (q3 - q1) as hi_fence from q),
bounds as (
  select f.feature, f.n, f.q1, f.q3, f.iqr, f.lo_fence, f.hi_fence,
    least(f.q1, min(case when v.value >= f.lo_fence then v.value end)) as lo_whisker,
    greatest(f.q3, max(case when v.value <= f.hi_fence then v.value end)) as hi_whisker
  from fences f join fv v using (feature)
  group by f.feature, f.n, f.q1, f.q3, f.iqr, f.lo_fence, f.hi_fence
)"""


def votes_sql(features: list[str], table: str, lo: str = "lo_whisker", hi: str = "hi_whisker") -> str:
    """Sum over features of 'strictly outside the bounds', reading bounds from a one-row pivot."""
    parts = []
    for f in features:
        v = f"cast({table}.{f} as double)"
        parts.append(
            f"(case when {v} is not null and not {nan_sql(v)} and "
            f"({v} < (select {lo} from bounds where feature = '{f}') or "
            f"{v} > (select {hi} from bounds where feature = '{f}')) then 1 else 0 end)"
        )
    return "(" + " + ".join(parts) + ")::int"

"""Sessionization and session features.

A visitor session is a run of one client's requests in one log file whose
consecutive request seconds are at most ``gap`` seconds apart (1500 by
default; a gap of exactly 1500 s stays inside, 1501 s starts a new session).

Requests are first combined per (file, client, second), without their pages. So
the window that finds session boundaries sees at most one short row per second
of a file's time span, however many requests a crawler sends and however many
pages it asks for. Pages are counted afterwards: requests get their session's
number by a join on (file, client, second), and the distinct count shuffles on
the session and the page, so one client's pages spread over many tasks.

Sessions scoped by client alone have no file to bound their span, so their
window runs per (client, time block) instead, and a small per-block edge table
carries the gaps and session counts across block boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.clock import request_seconds
from sessionlens.operators.ranking import positions
from sessionlens.operators.requests import LINE_KEY, grouping_tasks, is_valid_request, valid_requests
from sessionlens.schemas import FEATURES, SESSION_GAP_SECONDS, SESSION_KEYS
from sessionlens.storage import cut_lineage


def per_second(valid: DataFrame, scope: list[str]) -> DataFrame:
    """One row per (scope, sec): request count, latency sum and the line that carries dwell."""
    return valid.groupBy(*scope, "sec").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("time_taken").alias("latency"),
        F.max(F.struct("source_file", "line_no")).alias("carrier"),
    )


# Sessions of one log file belong to one client of it.
FILE_CLIENT = ["source_file", "c_ip"]

# Time block of the client-scoped session window: one day of seconds.
CLIENT_BLOCK_SECONDS = 86400


def client_seconds(requests: DataFrame) -> DataFrame:
    """Per-second rows of each (file, client), those of one client together in one of enough tasks for all requests."""
    tasks = grouping_tasks(requests)
    valid = valid_requests(requests, [], [*FILE_CLIENT, "sec"], tasks)
    return per_second(valid, FILE_CLIENT).repartition(tasks, *FILE_CLIENT)


def session_seconds(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per-second rows of each (file, client) with their session number and dwell."""
    return mark_sessions(client_seconds(requests), FILE_CLIENT, gap)


def mark_sessions(seconds: DataFrame, scope: list[str], gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add gap, is_start, session_seq and dwell to per-second rows of each scope.

    gap is null for the first second; a session starts there and after every
    gap strictly over ``gap`` seconds; dwell is the seconds to the session's
    next request second, 0 for its last. All windows share one sort.
    """
    w = Window.partitionBy(*scope).orderBy("sec")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_gap = F.col("sec") - F.lag("sec").over(w)
    next_gap = F.lead("sec").over(w) - F.col("sec")
    return (
        seconds.withColumn("gap", prev_gap)
        .withColumn("next_gap", next_gap)
        .withColumn("is_start", F.when(F.col("gap") <= gap, 0).otherwise(1))
        .withColumn("session_seq", F.sum("is_start").over(running).cast("long"))
        .withColumn("dwell", F.when(F.col("next_gap") <= gap, F.col("next_gap")).otherwise(F.lit(0)).cast("long"))
        .drop("next_gap")
    )


def mark_sessions_in_blocks(seconds: DataFrame, scope: list[str], gap: int = SESSION_GAP_SECONDS,
                            block: int = CLIENT_BLOCK_SECONDS) -> DataFrame:
    """As ``mark_sessions``, with the window split into blocks of ``block`` seconds.

    One scope's seconds over a long span then spread over many tasks. The
    window runs per (scope, block) and gives each second its gaps to the
    neighbouring seconds of the block and the sessions started in the block so
    far; that result is written once as a reliable checkpoint. One edge row
    per (scope, block), partially aggregated before it is shuffled, holds the
    block's first and last second and its inner session starts; a window over
    the edge rows (one per block, so short) gives each block its neighbours'
    edge seconds and the sessions opened in earlier blocks. A join on (scope,
    block) then fills in the block's ends. Scope columns must not be null.
    """
    w = Window.partitionBy(*scope, "_blk").orderBy("sec")
    local_gap = F.col("sec") - F.lag("sec").over(w)
    inner = F.coalesce((F.col("_lgap") > gap).cast("int"), F.lit(0))
    local = (
        seconds.withColumn("_blk", F.floor(F.col("sec") / F.lit(block)).cast("long"))
        .withColumn("_lgap", local_gap)
        .withColumn("_lnext", F.lead("sec").over(w) - F.col("sec"))
        .withColumn("_inner", F.sum(inner).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    local = cut_lineage(local)
    we = Window.partitionBy(*scope).orderBy("_blk")
    edges = (
        local.groupBy(*scope, "_blk")
        .agg(F.min("sec").alias("_first"), F.max("sec").alias("_last"), F.max("_inner").alias("_inner_n"))
        .withColumn("_prev_last", F.lag("_last").over(we))
        .withColumn("_next_first", F.lead("_first").over(we))
        .withColumn("_opens", F.when(F.col("_first") - F.col("_prev_last") <= gap, 0).otherwise(1))
        .withColumn("_before", F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner_n")).over(we.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select(*scope, "_blk", "_prev_last", "_next_first", "_opens", "_before")
    )
    next_gap = F.coalesce(F.col("_lnext"), F.col("_next_first") - F.col("sec"))
    return (
        local.join(edges, [*scope, "_blk"])
        .withColumn("gap", F.coalesce(F.col("_lgap"), F.col("sec") - F.col("_prev_last")))
        .withColumn("is_start", F.when(F.col("gap") <= gap, 0).otherwise(1))
        .withColumn("session_seq", (F.col("_before") + F.col("_opens") + F.col("_inner")).cast("long"))
        .withColumn("dwell", F.when(next_gap <= gap, next_gap).otherwise(F.lit(0)).cast("long"))
        .drop("_blk", "_lgap", "_lnext", "_inner", "_prev_last", "_next_first", "_opens", "_before")
    )


def request_gaps(requests: DataFrame) -> DataFrame:
    """Per (file, client, second): requests in that second and the gap to the client's previous second."""
    w = Window.partitionBy(*FILE_CLIENT).orderBy("sec")
    return client_seconds(requests).select(
        "source_file", "c_ip", "sec", F.col("requests").cast("long").alias("requests"),
        (F.col("sec") - F.lag("sec").over(w)).alias("gap"),
    )


def session_starts(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The second each session starts and the idle gap before it (null for a client's first)."""
    return (
        session_seconds(requests, gap)
        .where(F.col("is_start") == 1)
        .select("source_file", "c_ip", F.col("sec").alias("start_sec"), F.col("gap").alias("gap_before"))
    )


def page_dwell(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per (file, client, second): its session, requests in it and dwell until the session's next second."""
    return session_seconds(requests, gap).select(
        "source_file", "c_ip", "sec", "session_seq",
        F.col("requests").cast("long").alias("requests"), "dwell",
    )


def sessionize_requests(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every valid request with its session and page time.

    Within one second the dwell goes to one request (the one with the largest
    line number) and the others get 0, so page times sum to the session length.
    """
    valid = valid_requests(requests, [])
    seconds = session_seconds(requests, gap).select(
        "source_file", "c_ip", "sec", "session_seq", "dwell", F.col("carrier.line_no").alias("_carrier")
    )
    return valid.join(seconds, ["source_file", "c_ip", "sec"]).select(
        "source_file", "line_no", "c_ip", "sec", "session_seq",
        F.when(F.col("line_no") == F.col("_carrier"), F.col("dwell")).otherwise(F.lit(0)).cast("long").alias("page_time"),
    )


def _stretch(sec: Column, gap: int) -> Column:
    """Number of the stretch of ``gap`` seconds that a second lies in.

    A stretch holds requests of one session of a client at most, so stretches join requests to their session without a
    range join.
    """
    return F.floor(sec / gap)


def _stretches(sessions: DataFrame, gap: int) -> DataFrame:
    """The sessions, each with a row for every stretch between its ``first_sec`` and ``last_sec``."""
    first, last = _stretch(F.col("first_sec"), gap), _stretch(F.col("last_sec"), gap)
    return sessions.withColumn("_stretch", F.explode(F.sequence(first, last)))


# Stretches of sessions that are sent to every task at most.
BROADCAST_STRETCHES = 100_000


def requests_of_sessions(requests: DataFrame, sessions: DataFrame, columns: list[str],
                         gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every request of the given sessions of these requests, with the sessions' other columns.

    ``sessions`` has SESSION_KEYS and the bounds ``first_sec`` and ``last_sec``, so they need not be found again. The
    stretches of a few sessions go to every task, and then only their requests are shuffled.
    """
    wanted = _stretches(sessions.withColumnRenamed("user_ip", "c_ip"), gap).drop("first_sec", "last_sec")
    few = wanted.count() <= BROADCAST_STRETCHES
    sec = request_seconds(F.col("date"), F.col("time"))
    rows = requests.where(is_valid_request()).select(
        *LINE_KEY, "c_ip", sec.alias("sec"), *columns, _stretch(sec, gap).alias("_stretch"))
    found = rows.join(wanted.hint("broadcast" if few else "merge"), [*FILE_CLIENT, "_stretch"])
    return found.drop("_stretch").distinct().withColumnRenamed("c_ip", "user_ip")


def _summarise(rows: DataFrame, scope: list[str], clicks: Column, latency: Column, *more: Column) -> DataFrame:
    """One row per session with its request count, latency, first second and length, and ``more`` aggregates."""
    return (
        rows.groupBy(*scope, "session_seq")
        .agg(clicks.cast("long").alias("clicks"), latency.cast("long").alias("total_time_taken"),
             F.min("sec").alias("first_sec"), F.max("sec").alias("last_sec"), *more)
        .withColumn("session_time", (F.col("last_sec") - F.col("first_sec")).cast("long"))
        .withColumn("avg_time_taken", F.col("total_time_taken") / F.col("clicks"))
        .withColumn("avg_time_per_page", F.col("session_time") / F.col("clicks"))
        .withColumnRenamed("c_ip", "user_ip")
    )


def _summarise_requests(valid: DataFrame, seconds: DataFrame, scope: list[str], *more: Column) -> DataFrame:
    """As ``_summarise``, from requests that get their session's number from the marked seconds."""
    numbered = valid.join(seconds.select(*scope, "sec", "session_seq"), [*scope, "sec"])
    return _summarise(numbered, scope, F.count(F.lit(1)), F.sum("time_taken"),
                      F.count_distinct("cs_uri_stem").alias("unique_pages"), *more)


def count_session_pages(requests: DataFrame, sessions: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Known sessions, with bounds, clicks and latency, completed from their requests to all six features.

    Sessions are merged with requests and pages, never broadcast: a micro-batch
    can close millions of them, and Spark takes its size for that of a small one.
    """
    scope = [*FILE_CLIENT, "_stretch"]
    spans = _stretches(sessions.select(*FILE_CLIENT, "first_sec", "last_sec"), gap).drop("last_sec")
    placed = requests.withColumn("_stretch", _stretch(request_seconds(F.col("date"), F.col("time")), gap))
    valid = valid_requests(placed, ["cs_uri_stem", "_stretch"], scope)
    pages = valid.join(spans.hint("merge"), scope).groupBy(*FILE_CLIENT, "first_sec").agg(
        F.count_distinct("cs_uri_stem").alias("unique_pages"))
    length = F.col("last_sec") - F.col("first_sec")
    return sessions.hint("merge").join(pages, [*FILE_CLIENT, "first_sec"]).select(
        "source_file", F.col("c_ip").alias("user_ip"), "first_sec", "clicks",
        (F.col("total_time_taken") / F.col("clicks")).alias("avg_time_taken"), "total_time_taken", "unique_pages",
        (length / F.col("clicks")).alias("avg_time_per_page"), length.alias("session_time"))


def session_totals(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The session features that need no pages: all of ``session_features`` but ``unique_pages``."""
    totals = _summarise(session_seconds(requests, gap), FILE_CLIENT, F.sum("requests"), F.sum("latency"))
    return totals.select(*SESSION_KEYS, "clicks", "avg_time_taken", "total_time_taken", "avg_time_per_page", "session_time")


def session_features(requests: DataFrame, gap: int = SESSION_GAP_SECONDS, bounds: bool = False) -> DataFrame:
    """One row per session of each (file, client) with its six features.

    Columns: source_file, user_ip, session_seq, clicks, avg_time_taken,
    total_time_taken, unique_pages, avg_time_per_page, session_time; with
    ``bounds`` also first_sec and last_sec.
    """
    tasks = grouping_tasks(requests)
    valid = valid_requests(requests, ["cs_uri_stem"], [*FILE_CLIENT, "sec"], tasks)
    seconds = mark_sessions(per_second(valid, FILE_CLIENT).repartition(tasks, *FILE_CLIENT), FILE_CLIENT, gap)
    columns = [*SESSION_KEYS, *FEATURES, *(["first_sec", "last_sec"] if bounds else [])]
    return _summarise_requests(valid, seconds, FILE_CLIENT).select(*columns)


def client_sessions(requests: DataFrame, gap: int = SESSION_GAP_SECONDS,
                    block: int = CLIENT_BLOCK_SECONDS) -> DataFrame:
    """Sessions per client over all files and days together, with the six features.

    A request logged in a daily and a weekly file counts twice, as two file lines.
    The session window runs per (client, ``block`` seconds), so a client active
    over a long span does not put all of its seconds into one task.
    """
    scope = ["c_ip"]
    valid = valid_requests(requests, ["cs_uri_stem"], cluster=[*scope, "sec"])
    seconds = mark_sessions_in_blocks(per_second(valid, scope), scope, gap, block)
    sessions = _summarise_requests(valid, seconds, scope, F.count_distinct("source_file").alias("files"))
    return sessions.select("user_ip", "session_seq", "first_sec", "files", *FEATURES)


def session_ids(sessions: DataFrame) -> DataFrame:
    """One dense id per session, 1, 2, 3, ... in order of file, client text (UTF-8 bytes), then session_seq.

    Positions come from a range-partitioned numbering, never from one global window.
    """
    keys = sessions.select(*SESSION_KEYS)
    return positions(keys, [], SESSION_KEYS, "session_id")

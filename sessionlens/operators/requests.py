"""Request-level operators: de-duplication, validity, ordering and load profiles.

A request row is one line of one log file, identified by (source_file,
line_no). Whole load batches were sometimes loaded twice, so every job first
keeps one row per file line. Session jobs also need a client address, a date,
clock text and a latency; rows without them are set aside with a reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.clock import hour_start, is_clock, request_seconds, seconds_of_day
from sessionlens.operators.ranking import positions

LINE_KEY = ["source_file", "line_no"]

# Lines of a file per block when a running value is carried along one file.
LINE_BLOCK = 65536

# Requests that one task groups on average, so that its memory stays the same however long the table is.
REQUESTS_PER_TASK = 200_000


def grouping_tasks(requests: DataFrame) -> int:
    """Number of tasks to group these requests in. Counting a stored table reads only its files' footers."""
    return max(1, math.ceil(requests.count() / REQUESTS_PER_TASK))


def _line_block() -> Column:
    return F.floor(F.col("line_no") / F.lit(LINE_BLOCK))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Rows sharing a file line are copies equal in every column, so removing
    exact repeats keeps one row per line. Neighbouring lines stay together in
    one shuffle, as they compress well, and each task gets few enough rows to
    compare them in memory.
    """
    return (
        requests.withColumn("_block", _line_block())
        .repartition(grouping_tasks(requests), "source_file", "_block")
        .distinct()
        .drop("_block")
    )


def _invalid_reason() -> Column:
    """First failing check, in the order c_ip, date, time, time_taken, clock."""
    return (
        F.when(F.col("c_ip").isNull(), F.lit("c_ip"))
        .when(F.col("date").isNull(), F.lit("date"))
        .when(F.col("time").isNull(), F.lit("time"))
        .when(F.col("time_taken").isNull(), F.lit("time_taken"))
        .when(~is_clock(F.col("time")), F.lit("clock"))
    )


def is_valid_request() -> Column:
    """A request the session jobs can use."""
    return (
        F.col("c_ip").isNotNull() & F.col("date").isNotNull() & F.col("time").isNotNull()
        & F.col("time_taken").isNotNull() & is_clock(F.col("time"))
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Distinct request lines that session jobs set aside, with the first failing reason."""
    reason = _invalid_reason()
    return requests.where(reason.isNotNull()).select(*LINE_KEY, reason.alias("reason")).distinct()


def valid_requests(requests: DataFrame, columns: list[str] | None = None,
                   cluster: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct valid requests with ``columns``, their client and latency, and ``sec``, their epoch second.

    The validity filter runs before the de-duplicating shuffle; copies of a
    line are equal, so filtering first keeps the same lines and ships fewer
    rows. With ``cluster``, rows are hash-partitioned on those columns first,
    so the de-duplication and any later grouping on a superset of them reuse
    that one shuffle; it has ``tasks`` tasks, by default as many as suit the
    number of requests.
    """
    keep = columns if columns is not None else ["cs_uri_stem"]
    needed = dict.fromkeys(LINE_KEY + keep + ["c_ip", "time_taken"])
    rows = requests.where(is_valid_request()).select(
        *needed, request_seconds(F.col("date"), F.col("time")).alias("sec"))
    if cluster:
        rows = rows.repartition(tasks or grouping_tasks(requests), *cluster)
    return rows.distinct()


def request_seconds_of_day(requests: DataFrame) -> DataFrame:
    """Clock text of each distinct line and its seconds since midnight (null when malformed)."""
    return (
        dedupe_requests(requests.select(*LINE_KEY, "time"))
        .withColumn("sec_of_day", seconds_of_day(F.col("time")))
    )


def order_requests(requests: DataFrame) -> DataFrame:
    """Position of each request in its file, ordered by client text, time of day, then line.

    This is the order the session job walks a file in. The ranking is
    distributed, so one large file does not land in a single task.
    """
    rows = (
        requests.select(*LINE_KEY, "c_ip", "time")
        .where(F.col("c_ip").isNotNull() & is_clock(F.col("time")))
        .dropDuplicates(LINE_KEY)
        .withColumn("tod", seconds_of_day(F.col("time")))
        .drop("time")
    )
    return positions(rows, ["source_file"], ["c_ip", "tod", "line_no"], "position").select(
        *LINE_KEY, "c_ip", "tod", "position"
    )


def late_requests(requests: DataFrame) -> DataFrame:
    """Lines written after a line of the same file that completed later, and by how much.

    The running maximum of request time along a file is carried in blocks of
    lines: a per-block maximum, a prefix over blocks, and a window inside one
    block. Blocks are dealt out whole, once for all of these steps.
    """
    block = ["source_file", "_block"]
    rows = valid_requests(requests.withColumn("_block", _line_block()), ["shipped_at", "_block"], block).select(
        *LINE_KEY, F.col("sec").alias("t"), "shipped_at", "_block")
    block_max = rows.groupBy("source_file", "_block").agg(F.max("t").alias("_block_max"))
    earlier_blocks = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.withColumn("_prefix", F.max("_block_max").over(earlier_blocks)).drop("_block_max")
    earlier_lines = Window.partitionBy("source_file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_max = (
        rows.withColumn("_in_block", F.max("t").over(earlier_lines))
        .join(block_prefix, ["source_file", "_block"])
        .withColumn("_earlier_max", F.greatest("_in_block", "_prefix"))
    )
    return (
        with_max.where(F.col("_earlier_max") > F.col("t"))
        .select(
            *LINE_KEY,
            (F.col("_earlier_max") - F.col("t")).alias("lateness_s"),
            (F.unix_seconds("shipped_at") - F.col("t")).alias("arrival_lag_s"),
        )
    )


def hot_client_share(requests: DataFrame) -> DataFrame:
    """Per file, the busiest client, its request count and share, and the number of clients.

    Counts per (file, client) are combined on the map side first, so a client
    making a third of all requests adds one row per file and task, not its rows.
    """
    per_client = valid_requests(requests, []).groupBy("source_file", "c_ip").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("c_ip").alias("ip")))
    return (
        per_client.groupBy("source_file")
        .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients"), top.alias("_top"))
        .select(
            "source_file",
            F.col("requests").cast("long").alias("requests"),
            F.col("clients").cast("long").alias("clients"),
            F.col("_top.ip").alias("top_client"),
            (-F.col("_top.neg")).cast("long").alias("top_requests"),
            ((-F.col("_top.neg")) / F.col("requests")).alias("share"),
        )
    )


def approx_daily_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and approximate distinct clients per (date, server).

    HyperLogLog++ sketches merge on the map side, so the distinct count never
    needs all addresses of a day in one place.
    """
    return (
        valid_requests(requests, ["date", "s_ip"])
        .groupBy("date", "s_ip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("c_ip", rsd).cast("long").alias("clients"),
        )
    )


def hourly_load_rows(requests: DataFrame) -> DataFrame:
    """Requests with a usable date and clock, with the UTC hour they completed in."""
    return (
        requests.where(F.col("date").isNotNull() & is_clock(F.col("time")))
        .withColumn("hour", hour_start(request_seconds(F.col("date"), F.col("time"))))
    )


def hourly_load_aggregates() -> list[Column]:
    """The load of an hour but for its distinct clients."""
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("sc_status") >= 500).alias("errors"),
        F.sum("time_taken").cast("long").alias("latency_sum"),
        F.max("time_taken").alias("latency_max"),
    ]


def hourly_request_load(requests: DataFrame) -> DataFrame:
    """Requests, distinct clients, 5xx errors and latency per server and UTC hour."""
    rows = dedupe_requests(
        requests.select(*LINE_KEY, "date", "time", "s_ip", "c_ip", "sc_status", "time_taken")
    )
    requests, *others = hourly_load_aggregates()
    return hourly_load_rows(rows).groupBy("s_ip", "hour").agg(
        requests, F.count_distinct("c_ip").alias("clients"), *others)

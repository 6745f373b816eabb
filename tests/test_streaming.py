"""Streaming and incremental jobs: final results equal the batch jobs, across stops and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sessionlens.operators import sessions as ss


def _arrival_files(spark, sf_dir, table, order_col, parts):
    """Split a table into files that arrive in ``order_col`` order, one folder per run."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "source_file", "line_no")))
    names = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, "all", f"part{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        names.append(path)
    return folder, names, df.schema


def test_closed_sessions_are_never_broadcast(spark):
    """Made-up rows: sessions closed together may be millions, too many for the driver, though Spark expects few."""
    requests = spark.createDataFrame(
        [("a", n, "x", "2026-03-02", f"10:{n}:00", f"/{n % 2}", 5) for n in range(3)],
        "source_file string, line_no int, c_ip string, date string, time string, cs_uri_stem string, time_taken long",
    ).withColumn("date", F.to_date("date"))
    first = 1772445600
    sessions = spark.createDataFrame([("a", "x", 3, 15, first, first + 120)], "source_file string, c_ip string, "
                                     "clicks long, total_time_taken long, first_sec long, last_sec long")
    done = ss.count_session_pages(requests, sessions)
    assert [(r["user_ip"], r["unique_pages"], r["session_time"]) for r in done.collect()] == [("x", 2, 120)]
    assert "Broadcast" not in done._jdf.queryExecution().executedPlan().toString()


def _made_up_lines(spark, files):
    """Made-up log lines: each file has a few clients, whose visits get longer and slower from file to file."""
    rows = []
    for n in range(files):
        times = [(c, 60 * c + (7 + n * c % 11) * i, (13 * n + c * c * i) % 97) for c in range(6) for i in range(1 + (n + c) % 5)]
        rows += [(f"{n:02}.log", at, f"2026-03-02 10:{sec // 60:02}:{sec % 60:02} 10.0.0.1 GET /{sec % 4} - 443 - 10.1.1.{c} "
                  f"agent - 200 0 0 {taken}") for at, (c, sec, taken) in enumerate(times, 1)]
        rows.append((f"{n:02}.log", 99, "short"))
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")

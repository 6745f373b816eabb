"""Log-line parsing and delimited-text round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sessionlens.sources import delimited as dl


def _write(folder, texts):
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)


def test_read_features_inferred_missing_path(spark):
    with pytest.raises(FileNotFoundError):
        dl.read_features_inferred(spark, "/tmp/does-not-exist-" + os.urandom(4).hex())


def test_read_features_fixed_rejects_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as fh:
        fh.write("1,2.5,3,1,0.5,10,1\n4,5,6,1,0.0,0,0\n")
    got = dl.read_features_fixed(spark, good).collect()
    assert [r["label"] for r in got] == [1.0, 0.0]
    assert got[0]["features"] == [1.0, 2.5, 3.0, 1.0, 0.5, 10.0]
    for bad_text in ["1,2,3\n", "1,2,3,4,5,x,1\n"]:
        bad = os.path.join(folder, f"bad{len(bad_text)}.csv")
        with open(bad, "w") as fh:
            fh.write(bad_text)
        with pytest.raises(dl.MalformedTrainingFileError):
            dl.read_features_fixed(spark, bad)


def test_csv_round_trip_keeps_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented values with commas, quotes, spaces and Unicode.
    rows = [("logs/a b/ü,x.log", ' 10.0.0.1, "q" ', 1, 2, 3.5, 7, 1, 0.0, 0)]
    df = spark.createDataFrame(rows, "source_file string, user_ip string, session_seq long, clicks long, "
                                     "avg_time_taken double, total_time_taken long, unique_pages long, "
                                     "avg_time_per_page double, session_time long")
    dl.write_sessions(df, folder + "/s")
    back = dl.read_session_files(spark, folder + "/s").collect()
    assert [tuple(r) for r in back] == rows


def test_long_source_file_round_trip(spark):
    """A made-up path longer than a folder's name may be."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("logs/" + "ü" * 300 + end, "10.0.0.1", 1, 2, 3.5, 7, 1, 0.0, 0) for end in ("a.log", "b.log")]
    dl.write_sessions(spark.createDataFrame(rows, dl.SESSION_SCHEMA), folder + "/s")
    assert sorted(tuple(r) for r in dl.read_session_files(spark, folder + "/s").collect()) == rows


def test_read_sessions_aligns_columns_by_name(spark):
    """Files with other column orders, a missing column, only a header, and nothing at all."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "deep", "er"))
    texts = {"a.csv": '"",user_ip,clicks,session_time\n0,"x, y",1,10\n1,b,2,20\n',
             "deep/b.csv": "Unnamed: 0,session_time,clicks,user_ip\n0,30,3,c\n",
             "deep/er/c.csv": "clicks,user_ip\n4,d\n", "deep/er/d.csv": "session_time,user_ip\n", "e.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    schema = T.StructType([T.StructField("user_ip", T.StringType()), T.StructField("clicks", T.LongType()),
                           T.StructField("session_time", T.LongType())])
    got = sorted(tuple(r) for r in dl.read_sessions(spark, folder, schema).collect())
    assert got == [("b", 2, 20), ("c", 3, 30), ("d", 4, None), ("x, y", 1, 10)]

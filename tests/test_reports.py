"""Prediction, run and profile reports against their reference SQL."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sessionlens.functions import clock


def test_trailing_line_break_is_no_clock_text(spark):
    df = spark.createDataFrame([("7:5:3",), ("7:5:3\n",)], "time string")
    assert [r[0] for r in df.select(clock.seconds_of_day(F.col("time"))).collect()] == [25503, None]

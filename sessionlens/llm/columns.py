"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Name a value, so that ``body`` may use it more than once and it is computed once."""
    return F.transform(F.array(value), lambda x: body(x))[0]

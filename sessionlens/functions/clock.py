"""Clock text and request time as Spark column expressions.

Access logs carry the completion date and the clock text ``h:m:s`` apart.
These helpers keep the parsing on the JVM side (regular expression, split and
cast), so they stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three ':'-separated unsigned decimal integers; unpadded parts are fine.
CLOCK_PATTERN = r"^[0-9]+:[0-9]+:[0-9]+\z"


def is_clock(time_col: Column) -> Column:
    """True when the text is three ':'-separated unsigned decimal integers."""
    return F.coalesce(time_col.rlike(CLOCK_PATTERN), F.lit(False))


def seconds_of_day(time_col: Column) -> Column:
    """Seconds since midnight of ``h:m:s`` clock text, without a range check.

    ``25:00:00`` gives 90000. Text that is not three unsigned integers, or that
    overflows a long, gives null.
    """
    parts = F.split(time_col, ":")
    h = parts.getItem(0).try_cast("long")
    m = parts.getItem(1).try_cast("long")
    s = parts.getItem(2).try_cast("long")
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.when(is_clock(time_col), total)


def date_seconds(date_col: Column) -> Column:
    """Epoch seconds of a date's UTC midnight, independent of the session time zone."""
    return F.unix_date(date_col).cast("long") * F.lit(86400)


def request_seconds(date_col: Column, time_col: Column) -> Column:
    """Epoch seconds of a request: the date's UTC midnight plus the clock seconds."""
    return F.try_add(date_seconds(date_col), seconds_of_day(time_col))


def hour_start(epoch_seconds: Column) -> Column:
    """The UTC hour that contains an epoch second, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / F.lit(3600)) * F.lit(3600))

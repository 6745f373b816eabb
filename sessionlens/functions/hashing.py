"""Keyed uniform numbers for reproducible sampling and splitting.

Spark's ``sample`` and ``randomSplit`` depend on the partitioning of their
input, so the same seed can pick other rows on another cluster. Instead every
row gets ``u`` in [0, 1) from its own key: the first 13 hex digits (52 bits) of
the MD5 of the UTF-8 text ``seed:salt:key...``, read as an integer and divided
by 2^52. The value depends only on the row, so any engine reproduces it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)

# Salts that keep balancing and splitting independent of each other.
BALANCE_SALT = "balance"
SPLIT_SALT = "split"


def keyed_uniform(seed, salt: str, *keys: Column) -> Column:
    """``u`` in [0, 1) from the MD5 of ``seed:salt:key1:key2...``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[k.cast("string") for k in keys])
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)


def keyed_uniform_sql(seed, salt: str, key_sql: str) -> str:
    """The same number as DuckDB SQL, for cross-checking samples."""
    text = f"concat_ws(':', '{seed}', '{salt}', {key_sql})"
    return f"(cast(concat('0x', substr(md5({text}), 1, 13)) as bigint) / {TWO_POW_52!r})"

"""Locality-sensitive document fingerprints from byte-triplet counts.

A text's byte triplets (three consecutive bytes, and two patterns that skip one
byte) are hashed into 256 buckets. The fingerprint holds, per bucket, how many
of the three quartiles of all bucket counts its own count exceeds, after one
byte for the logarithm of the text's length. Small edits move few buckets over
a quartile, so the summed difference of two fingerprints grows with the edit.

Null counts as the empty text. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
#: Differences from this sum on count as unrelated: 1.5 quartile steps per bucket.
MAX_DIFFERENCE = 384
#: Bytes counted at a time, which bounds the memory that a very long text takes.
BLOCK_BYTES = 1 << 20
#: Byte positions of the three triplet patterns, and the odd multiplier of each position.
PATTERNS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many hashed byte triplets of ``data`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        block = np.frombuffer(data, np.uint8, min(BLOCK_BYTES + 3, len(data) - start), start).astype(np.uint32)
        for salt, places in enumerate(PATTERNS):
            n = min(len(block) - places[-1], BLOCK_BYTES)
            if n <= 0:
                continue
            mixed = np.full(n, 0x27D4EB2F * (salt + 1) & 0xFFFFFFFF, np.uint32)
            for place, factor in zip(places, MULTIPLIERS, strict=True):
                mixed = (mixed ^ block[place:place + n]) * np.uint32(factor)
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """Fingerprint of one text: two hex digits for its length, then two bits per bucket."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(8 * np.log2(len(data) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


def fingerprint(text: Column) -> Column:
    """Fingerprint column of a text column."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([digest(t.as_py()) for t in texts], pa.string())

    return run(text)


def likeness(left: Column, right: Column) -> Column:
    """1 for equal fingerprints, falling to 0 at ``MAX_DIFFERENCE``; null if either is null."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        out = pd.Series(np.nan, a.index, dtype=object).where(known, None)
        if known.any():
            x, y = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(-1, BUCKETS // 4 + 1)
                    .astype(np.int16) for s in (a, b))
            apart = abs(x[:, 0] - y[:, 0])
            for shift in (0, 2, 4, 6):
                apart = apart + abs((x[:, 1:] >> shift & 3) - (y[:, 1:] >> shift & 3)).sum(1)
            out[known] = 1 - np.minimum(apart, MAX_DIFFERENCE) / MAX_DIFFERENCE
        return out.astype(float)

    return F.when(left.isNotNull() & right.isNotNull(), run(left, right))

"""Exact de-duplication of passages: words of repeated windows are removed.

A window is a fixed number of consecutive words of one document. Of windows
with equal words only the first stays, by document key and then by place; the
words that any later one covers are removed. Windows are compared by two independent
Rabin-Karp hashes over the hashes of their words, 88 bits together. Among n
windows about n^2 / 2^89 pairs of different ones are taken for equal: less than
one in 100 TB of text.

Tasks hash all windows of their documents, keep the first of those that repeat
within the task, and send packed arrays to the buckets of the hashes. A bucket
finds the first of each hash over all documents and sends the places of the
others back, where they merge into maximal intervals per document. The number
of buckets follows the size of the texts, so that each fits into memory.

Keys are integers. Null texts have no words. Rows with equal keys count as one
document, whose windows never repeat each other at the same place; a null key
counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WINDOW_WORDS = 20
#: Bytes of text whose windows a task hashes at once.
BLOCK_BYTES = 6 << 20
#: Bytes of text whose windows one bucket compares, on average.
BUCKET_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C15
NULL_KEY = -(1 << 63)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bits of the second hash that are compared.
CHECK_BITS = 24


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with equal bytes of neighbours side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


class Windows:
    """Rabin-Karp hashes of the word windows of many documents at a time."""

    def __init__(self, size: int):
        self.size = size
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers, self.inverses = (np.cumprod(np.r_[np.uint64(1), np.full(n, f, np.uint64)], dtype=np.uint64)
                                          for f in (BASE, pow(BASE, -1, 1 << 64)))

    def _roll(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes of the windows that begin at some words."""
        sums = np.r_[np.uint64(0), np.cumsum(words * self.powers[:len(words)])]
        found = (sums[at + self.size] - sums[at]) * self.inverses[at]
        found = (found ^ found >> np.uint64(32)) * MIX
        return found ^ found >> np.uint64(32)

    def hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text number, first word, hash, second hash) of every window of the texts, in order."""
        digest = xxhash.xxh3_128_digest
        split = [t.split() for t in texts]
        counts = np.array([len(w) for w in split], np.int64)
        words = np.frombuffer(b"".join(digest(w) for ws in split for w in ws), np.uint64).reshape(-1, 2)
        self._grow(len(words) + 1)
        windows = np.maximum(counts - self.size + 1, 0)
        text = np.repeat(np.arange(len(texts)), windows)
        first = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = first + np.repeat(np.cumsum(counts) - counts, windows)
        check = self._roll(words[:, 1], at) >> np.uint64(64 - CHECK_BITS)
        return text, first, self._roll(words[:, 0], at), check.astype(np.uint32)


def _later_copies(keys: np.ndarray, places: np.ndarray, hashes: np.ndarray,
                  checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows by hashes, then place, and which of them, so ordered, are not the first with their hashes."""
    order = np.lexsort((places, keys, checks, hashes))
    k, p, h, c = keys[order], places[order], hashes[order], checks[order]
    starts = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (c[1:] != c[:-1])])
    run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(h)]))
    return order, (k != k[starts][run]) | (p != p[starts][run])


def _send(size: int, buckets: int):
    """Hash the windows of a task's documents and address them to buckets by their hashes' leading bits.

    Windows that repeat an earlier one of their block need no comparison. They go to a bucket together, whatever their
    hashes, as a frequent window would else fill its bucket.
    """
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def block(windows: Windows, keys: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text, first, found, check = windows.hashes(texts)
        owner, first = np.array(keys, np.int64)[text], first.astype(np.int32)
        order, later = _later_copies(owner, first, found, check)
        again, order = order[later], order[~later]
        again = again[np.lexsort((first[again], owner[again]))]
        found = found[order]
        edges = np.searchsorted(found >> shift, np.arange(buckets + 1, dtype=np.uint64))
        rows = []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[b], edges[b + 1])
            rows.append((b, _pack(np.diff(found[part], prepend=np.uint64(0))), _pack(check[order[part]]),
                         _pack(owner[order[part]]), _pack(first[order[part]])))
        if len(again):
            keys_sent = _pack(owner[again])
            rows.append((xxhash.xxh64_intdigest(keys_sent) % buckets, None, None, keys_sent, _pack(first[again])))
        return pa.RecordBatch.from_pylist([dict(zip(SENT.names, r, strict=True)) for r in rows], schema=SENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        keys, texts, waiting = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(NULL_KEY if key is None else key)
                texts.append(text.as_py() or b"")
                waiting += len(texts[-1])
                if waiting >= BLOCK_BYTES:
                    yield block(windows, keys, texts)
                    keys, texts, waiting = [], [], 0
        if texts:
            yield block(windows, keys, texts)

    return run


#: Rows without hashes hold windows that are known to repeat.
SENT = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("hashes", "checks", "keys", "places"))])


def _unpack_all(packed: pd.Series, dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(_unpack(p, dtype) for p in packed)])


def _find_later(parts: int):
    """In one bucket, the windows that are not the first of their hash, addressed to the parts of their documents."""

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        known = sent["hashes"].isna()
        new, old = sent[~known], sent[known]
        found = np.concatenate([np.empty(0, np.uint64),
                                *(np.cumsum(_unpack(h, np.uint64), dtype=np.uint64) for h in new["hashes"])])
        keys, places = _unpack_all(new["keys"], np.int64), _unpack_all(new["places"], np.int32)
        order, later = _later_copies(keys, places, found, _unpack_all(new["checks"], np.uint32))
        keys = np.concatenate([keys[order][later], _unpack_all(old["keys"], np.int64)])
        places = np.concatenate([places[order][later], _unpack_all(old["places"], np.int32)])
        part = keys % parts
        order = np.lexsort((places, keys, part))
        keys, places, part = keys[order], places[order], part[order]
        edges = np.searchsorted(part, np.arange(parts + 1))
        rows = [(p, _pack(keys[edges[p]:edges[p + 1]]), _pack(places[edges[p]:edges[p + 1]]))
                for p in np.flatnonzero(np.diff(edges)).tolist()]
        return pd.DataFrame(rows, columns=["part", "keys", "places"])

    return run


def _merge(size: int):
    """Merge the windows of each document into maximal intervals of words."""

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([_unpack(k, np.int64) for k in sent["keys"]])
        places = np.concatenate([_unpack(p, np.int32) for p in sent["places"]])
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        begins = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (places[1:] > places[:-1] + size)])
        ends = np.r_[begins[1:], len(keys)] - 1
        out = pd.DataFrame({"key": keys[begins], "start": places[begins], "stop": places[ends] + size})
        own = out.groupby("key", sort=False)
        return pd.DataFrame({"key": own["key"].first(), "starts": own["start"].agg(list), "stops": own["stop"].agg(list)})

    return run


def repeated_intervals(documents: DataFrame, window_words: int = WINDOW_WORDS, key: str = "doc_id",
                       text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(key, starts, stops) of the word intervals to remove, for documents that have any; null keys as the smallest."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 << (size // bucket_bytes).bit_length()
    sent = documents.select(F.col(key).cast("bigint"), F.col(text).cast("binary")).mapInArrow(
        _send(window_words, buckets), "bucket int, hashes binary, checks binary, keys binary, places binary")
    later = sent.groupBy("bucket").applyInPandas(_find_later(buckets), "part bigint, keys binary, places binary")
    return later.groupBy("part").applyInPandas(_merge(window_words), "key bigint, starts array<int>, stops array<int>")


def pack_text(text: Column) -> Column:
    """Texts in less than half of their bytes, for a shuffle."""

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=1)
        return pa.array([packer.compress(t.as_py() or b"") for t in texts], pa.binary())

    return run(text.cast("binary"))


def cut_words(packed: Column, starts: Column, stops: Column) -> Column:
    """``n_words``, ``n_removed`` and ``kept``, the other words of a packed text joined by single spaces."""

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def run(texts: pd.Series, begin: pd.Series, end: pd.Series) -> pd.DataFrame:
        rows, packer = [], zstandard.ZstdDecompressor()
        for t, a, b in zip(texts, begin, end, strict=True):
            words = packer.decompress(t).split()
            n, kept, at = len(words), [], 0
            for start, stop in zip(a, b, strict=True) if a is not None else ():
                kept += words[at:start]
                at = stop
            kept += words[at:]
            rows.append((n, n - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return run(packed, starts, stops)


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """All rows and columns, with ``deduplicated`` added: ``n_words``, ``n_removed`` and the ``kept`` text."""
    found = repeated_intervals(documents, window_words, key, text).toDF("_repeated_in", "_starts", "_stops")
    packed = documents.withColumn("_packed", pack_text(F.col(text)))
    joined = packed.join(found, F.coalesce(F.col(key), F.lit(NULL_KEY)) == F.col("_repeated_in"), "left")
    return joined.select(*(c for c in documents.columns if c != "deduplicated"),
                         cut_words(F.col("_packed"), F.col("_starts"), F.col("_stops")).alias("deduplicated"))

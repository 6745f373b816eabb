"""Benchmark passages in training documents, found with an FM-index over each shard of texts.

Texts and benchmark items are lower-cased (A-Z) and cut into words. A window is
a fixed number of consecutive words of an item; a shorter item is one window.
Every document word inside an occurrence of a window is hit.

A task indexes the texts of a batch at a time. Only stretches of words that the
benchmark knows, at least as long as the shortest window, can hold an
occurrence, so only those enter the index. All windows are searched backwards
at once over the ranks of a wavelet tree, their places are found by stepping to
sampled suffix positions, and overlapping places merge into spans.

Null texts have no words. A benchmark row without an id hits words but is not
listed among the items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.batches import return_memory
from sessionlens.storage import cut_lineage

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is hit.
HIT_SHARE = 20
#: Benchmark words searched in one pass over the documents; a larger benchmark takes several passes.
PASS_WORDS = 2_000_000
#: Windows searched at once.
SEARCH_ROWS = 1 << 18
#: Bytes of text in one index.
SHARD_BYTES = 32 << 20
#: One suffix position in so many is kept.
SAMPLE_RATE = 8
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WaveletTree:
    """Ranks of symbols in a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, len(symbols) - int(ones.sum()), np.r_[0, np.cumsum(ones)].astype(np.int32)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before ``end``."""
        begin = np.zeros_like(end)
        for bit, zeros, ones in self.levels:
            right = (symbol >> bit & 1).astype(bool)
            begin, end = (np.where(right, zeros + ones[at], at - ones[at]) for at in (begin, end))
        return end - begin


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; every 0 differs from the others."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + ends.sum())
    step = 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + following
        order = np.argsort(pair, kind="stable")
        new = np.cumsum(np.r_[False, pair[order][1:] != pair[order][:-1]])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(symbols) - 1:
            return order
        step *= 2


class FMIndex:
    """Full-text index of word numbers; 0 ends a stretch, and no search reaches over it."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.tree = WaveletTree(self.before, max(1, int(n_symbols).bit_length()))
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=n_symbols + 1))]
        # Positions behind an end are kept too, as the order of equal ends says nothing about what stands before them.
        kept = (order % SAMPLE_RATE == 0) | (self.before == 0)
        self.places = np.where(kept, order, -1)
        self.size = len(symbols)

    def search(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence of the phrases of one length that start at places of ``symbols``."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        alive = np.arange(len(starts))
        for step in range(length - 1, -1, -1):
            symbol = symbols[starts[alive] + step]
            low, high = (self.first[symbol] + self.tree.rank(symbol, at) for at in (low, high))
            found = high > low
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(alive, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(self.places[rows] < 0)
        while len(open_):
            symbol = self.before[rows[open_]]
            rows[open_] = self.first[symbol] + self.tree.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[self.places[rows[open_]] < 0]
        return self.places[rows] + steps


@dataclass
class Windows:
    """Benchmark windows of one pass: the items' words as numbers, and per window length where windows start."""

    numbers: dict[bytes, int]
    symbols: np.ndarray
    starts: dict[int, np.ndarray]
    begins: np.ndarray
    items: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, list[bytes]]], size: int) -> Windows:
        numbers: dict[bytes, int] = {}
        symbols = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for _, text in items for w in text), np.int32)
        begins = np.cumsum([0, *(len(text) for _, text in items)])
        starts: dict[int, list[np.ndarray]] = {}
        for begin, (_, text) in zip(begins.tolist(), items, strict=False):
            n = min(size, len(text))
            starts.setdefault(n, []).append(np.arange(begin, begin + len(text) - n + 1, dtype=np.int32))
        return cls(numbers, symbols, {n: np.concatenate(s) for n, s in starts.items()}, begins, [i for i, _ in items])


def benchmark_windows(benchmark: DataFrame, size: int, key: str, text: str, most: int) -> Iterator[Windows]:
    """The windows of the whole benchmark, of up to about ``most`` words at a time; longer items are cut with an overlap."""
    held, waiting = [], 0
    for row in benchmark.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        found = words(row[1])
        step = max(most, size)
        for k in range(0, max(len(found) - size, 0) + 1 if found else 0, step):
            held.append((row[0], found[k:k + step + size - 1]))
            waiting += len(held[-1][1])
            if waiting >= most:
                yield Windows.of(held, size)
                held, waiting = [], 0
    if held:
        yield Windows.of(held, size)


def _known_stretches(ids: np.ndarray, least: int) -> np.ndarray:
    """Positions of all stretches of at least ``least`` known words, each with the unknown word behind it."""
    edges = np.flatnonzero(np.diff(np.r_[0, ids != 0, 0]))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    starts, lengths = starts[lengths >= least], lengths[lengths >= least] + 1
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def search_texts(texts: list[str | None], windows: Windows | None) -> list[dict]:
    """Per text its number of words, the hit spans as (start, stop) in words, and the items found."""
    split = [words(t) for t in texts]
    out = [{"n_words": len(w), "spans": [], "items": []} for w in split]
    if windows is None:
        return out
    sizes = np.array([len(w) + 1 for w in split])  # an unknown word ends every text
    begins = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.int64)
    for begin, w in zip(begins.tolist(), split, strict=True):
        ids[begin:begin + len(w)] = np.fromiter(map(windows.numbers.get, w, repeat(0)), np.int64, len(w))
    kept = _known_stretches(ids, min(windows.starts))
    if not len(kept):
        return out
    index = FMIndex(ids[kept], len(windows.numbers))
    starts, stops, items = [], [], []
    for length, places in windows.starts.items():
        for k in range(0, len(places), SEARCH_ROWS):
            part = places[k:k + SEARCH_ROWS]
            phrase, place = index.search(windows.symbols, part, length)
            starts.append(kept[place])
            stops.append(kept[place] + length)
            items.append(np.searchsorted(windows.begins, part[phrase], side="right") - 1)
    start, stop, item = map(np.concatenate, (starts, stops, items))
    if not len(start):
        return out
    text = np.searchsorted(begins, start, side="right") - 1
    for t, i in np.unique(np.stack([text, item], 1), axis=0).tolist():
        if windows.items[i] is not None:
            out[t]["items"].append(windows.items[i])
    order = np.argsort(start, kind="stable")
    text, start, stop = text[order], start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (start[1:] > stop[:-1])])
    for t, a, b in zip(text[new], start[new], stop[np.r_[new[1:], len(text)] - 1], strict=True):
        out[t]["spans"].append((int(a - begins[t]), int(b - begins[t])))
    return out


def _merge(old: dict | None, new: dict) -> dict:
    """What two passes found in one text."""
    if old is None:
        return new | {"items": sorted(set(new["items"]))}
    spans: list[tuple[int, int]] = []
    for start, stop in sorted([*((s["start"], s["stop"]) for s in old["spans"]), *new["spans"]]):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    return {"n_words": new["n_words"], "spans": spans, "items": sorted({*old["items"], *new["items"]})}


FOUND = "struct<n_words: bigint, spans: array<struct<start: int, stop: int>>, items: array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])


def _search(text: Column, before: Column, windows: Broadcast | None) -> Column:
    @F.arrow_udf(FOUND)
    def run(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found, block, waiting = [], [], 0
        for value in texts:
            block.append(value.as_py())
            waiting += len(block[-1] or "")
            if waiting >= SHARD_BYTES:
                found += search_texts(block, windows and windows.value)
                block, waiting = [], 0
        found += search_texts(block, windows and windows.value)
        return_memory()
        rows = [_merge(old.as_py(), new) for old, new in zip(earlier, found, strict=True)]
        spans = pa.array([[{"start": a, "stop": b} for a, b in r["spans"]] for r in rows], FOUND_ARROW["spans"].type)
        return pa.StructArray.from_arrays(
            [pa.array([r["n_words"] for r in rows], pa.int64()), spans,
             pa.array([r["items"] for r in rows], FOUND_ARROW["items"].type)], ["n_words", "spans", "items"])

    return run(text, before)


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", into: str = "found",
                  pass_words: int = PASS_WORDS) -> DataFrame:
    """All rows and columns of ``documents`` with ``found``: ``n_words``, merged ``spans`` (in words) and ``items``."""
    context = documents.sparkSession.sparkContext
    out = documents.withColumn(into, F.lit(None).cast(FOUND))
    passes = 0
    for windows in benchmark_windows(benchmark, window_words, item_key, item_text, pass_words):
        if passes:
            out = cut_lineage(out)
        out = out.withColumn(into, _search(F.col(text), F.col(into), context.broadcast(windows)))
        passes += 1
    return out if passes else out.withColumn(into, _search(F.col(text), F.col(into), None))


def hit_words(found: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(found: Column) -> Column:
    """Whether hits make up at least a twentieth of the words."""
    return (hit_words(found) > 0) & (HIT_SHARE * hit_words(found) >= found["n_words"])

"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits; bit ``i`` is set if more than half of the text's word
shingles have it set in their hash. Texts whose fingerprints differ in at most
four bits are linked, and linked documents form components.

To find links without comparing all pairs, a fingerprint is cut into three
segments of up to 23 bits. Every 23-bit word lies within three bits of exactly
one codeword of the binary Golay code. The codewords of a segment and of its 23
neighbours at one bit give at most six keys, and two segments that differ in up
to two bits share one of them. Of four differing bits in three segments, either
one segment has none and another at most two, or two segments have exactly one
each; both cases have keys below. Fingerprints that share a key are compared.

Null counts as the empty text, whose fingerprint is zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.batches import return_memory
from sessionlens.llm.components import connected_components
from sessionlens.storage import cut_lineage

MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0xC75
#: Fingerprints under one key that a task compares at once; larger groups are compared in blocks of this size.
GROUP_ROWS = 20_000
SHINGLE_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text over its word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(stops), SHINGLE_BLOCK):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[k:k + SHINGLE_BLOCK], stops[k:k + SHINGLE_BLOCK],
                                                          strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(stops), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        prints = pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
        return_memory()
        return prints

    return run(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return rest


def _errors() -> np.ndarray:
    """The error of up to three bits that each syndrome stands for."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


ERRORS = _errors()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[_syndromes(words)]) >> 11


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to a word and to its neighbours: six columns, -1 where fewer differ."""
    flips = np.array([0, *(1 << b for b in range(23))])
    found = np.sort(nearest_codeword(words[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs; two fingerprints within four bits share at least one key."""
    bits = fingerprints.astype(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    near = [near_codewords(p) for p in parts]
    own = [nearest_codeword(p) for p in parts]
    odd = [np.bitwise_count(p).astype(np.int64) & 1 for p in parts]
    rows, out = [], []

    def add(kind: int, exact: np.ndarray, codes: np.ndarray) -> None:
        row, column = np.nonzero(codes >= 0)
        rows.append(row)
        out.append((kind << 40 | exact[row] << 12) | codes[row, column])

    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        add(kind, parts[i], near[j])  # segment i is equal, segment j differs in up to two bits
    for kind, (i, j) in enumerate(combinations(range(3), 2), 6):
        # Both segments differ in one bit, which also turns their parity: one side brings its own parities and the
        # codewords near segment i, the other side the opposite parities and those near segment j.
        add(kind, own[j] << 2 | odd[i] << 1 | odd[j], near[i])
        row, column = np.nonzero(near[j] >= 0)
        rows.append(row)
        out.append(kind << 40 | near[j][row, column] << 14 | (1 - odd[i][row]) << 13 | (1 - odd[j][row]) << 12
                   | own[i][row])
    return np.concatenate(rows), np.concatenate(out)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for k in range(0, len(prints), 10_000):
            rows, found = keys(prints[k:k + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(prints[k:k + 10_000][rows])], ["key", "print"])


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of differing bits (counted unsigned, as the count of a negative number is that of its absolute)."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def spanning_links(prints: np.ndarray, max_distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints connected through near ones, at most one per fingerprint."""
    left, right = [], []
    rest = np.unique(prints)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = distance(rest, at) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                queue.extend(found)
    return left, right


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Runs of equal keys in sorted rows that have at least two rows, in pieces of up to ``most``; True: one of several."""
    key, held, split = None, [], False
    for batch in batches:
        ks, ps = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(ks):
            continue
        starts = np.flatnonzero(np.r_[True, ks[1:] != ks[:-1]])
        ends = np.r_[starts[1:], len(ks)]
        keep = ends - starts > 1
        keep[0] = keep[-1] = True  # these may go on in the neighbouring batches
        for a, b in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True):
            if ks[a] != key:
                if key is not None:
                    yield key, np.concatenate(held), split
                key, held, split = ks[a], [], False
            for k in range(a, b, most):
                piece = ps[k:min(b, k + most)]
                if held and sum(map(len, held)) + len(piece) > most:
                    split = True
                    yield key, np.concatenate(held), True
                    held = []
                held.append(piece)
    if key is not None:
        yield key, np.concatenate(held), split


def _link_groups(max_distance: int, group_rows: int):
    """Link fingerprints under equal keys; the blocks of larger groups are also passed on, to meet each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, waiting, block = [], [], 0, 0

        def rows(a, b, key=None, number=None) -> pa.RecordBatch:
            n = len(a)
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([key] * n, pa.int64()),
                 pa.array([number] * n, pa.int32())], ["a", "b", "key", "block"])

        last = None
        for key, prints, split in _groups(batches, group_rows):
            if len(prints) == 2:
                near = int(distance(prints[:1], prints[1:])[0]) <= max_distance
                a, b = ([prints[:1]], [prints[1:]]) if near else ([], [])
            else:
                a, b = spanning_links(prints, max_distance)
            left += a
            right += b
            waiting += len(a)
            if split:
                block = block + 1 if key == last else 0
                last = key
                yield rows(prints, prints, int(key), block)
            if waiting > 10_000:
                yield rows(np.concatenate(left), np.concatenate(right))
                left, right, waiting = [], [], 0
        if left:
            yield rows(np.concatenate(left), np.concatenate(right))

    return run


LINKS = "a bigint, b bigint, key bigint, block int"


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of column ``print`` as all near pairs would."""
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"the keys find links of up to {MAX_DISTANCE} bits")
    dealt = prints.mapInArrow(_with_keys, "key bigint, print bigint").repartition("key").sortWithinPartitions("key")
    found = cut_lineage(dealt.mapInArrow(_link_groups(max_distance, group_rows), LINKS))
    links = found.where("key is null").select("a", "b")
    blocks = found.where("key is not null").select("key", "block", F.col("a").alias("print"))
    if not blocks.isEmpty():
        # Every two blocks of a large group meet in a task of their own.
        last = blocks.groupBy("key").agg(F.max("block").alias("last"))
        pairs = (blocks.join(last, "key").withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
                 .where("block <> other")
                 .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"),
                         "print")
                 .repartition("key").sortWithinPartitions("key"))
        links = links.union(pairs.mapInArrow(_link_groups(max_distance, 2 * group_rows), LINKS).select("a", "b"))
    return links


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, signed ``fingerprint`` and ``component_id``, the smallest key of all documents reachable over links.

    Rows with equal keys each get a row. A null key is never a component's
    smallest unless the component has no other.
    """
    prints = cut_lineage(documents.select(F.col(key).alias("_key"), fingerprint(F.col(text), shingle_words)
                                          .alias("print")))
    distinct = prints.groupBy("print").agg(F.min("_key").alias("least"))
    roots = connected_components(near_links(distinct.select("print"), max_distance))
    classes = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    members = cut_lineage(classes.join(smallest, "root").select("print", "component_id"))
    return prints.join(members, "print").select(
        F.col("_key").alias(key), F.col("print").alias("fingerprint"), "component_id")

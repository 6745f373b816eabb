"""Phrases of two to four words whose parts rarely occur apart, the best ones of every language.

Two counts bound what a phrase can lead to: no phrase that starts with it can
score more than its own count allows against the count of its first word. So
phrases grow from frequent word pairs best first: each round takes the nodes
with the highest bounds, counts their extensions by one word at either end, and
raises each language's bar to the score of its last wanted survivor. The search
ends when no bound reaches the bar. Extensions also tell which phrases are mere
parts of longer ones.

The corpus is turned into word numbers once. A round reads only these, and
counts what a fixed-size table of hash bits lets through; its false hits cost
time, never a wrong result, as phrases are then counted by their words.

Texts are lower-cased in A-Z. Phrases do not cross ``.,;:!?`` or line breaks;
words are separated by spaces and tabs. Null texts have no words, and texts
without a language belong to ``und``. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.batches import limit_batches, return_memory
from sessionlens.storage import write_and_read

MOST_WORDS = 4
#: Score of a phrase whose two parts never occur apart.
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
#: Words that are numbered together, words whose phrases are looked up together, and bytes that are split at a time.
BLOCK_WORDS, STRETCH_WORDS, SLICE_BYTES = 1 << 21, 1 << 18, 1 << 20
#: Size of the tables of hash bits.
TABLE_BITS = 24
BORDER = b"\xff"
STEP = np.uint64(0x9E3779B97F4A7C15)


def _folding() -> bytes:
    """Lower case for A-Z, a border for what ends a phrase, and a space for a tab."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for c in b".,;:!?\n\x0b\x0c\r":
        table[c] = BORDER[0]
    table[9] = 32
    return bytes(table)


FOLDING = _folding()


def word_hash(word: bytes, language: str) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(language))


class Block:
    """Words of one language as numbers; 0 is a border."""

    def __init__(self, language: str):
        self.language, self.size = language, 0
        self.parts: list[np.ndarray] = []
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[BORDER]

    def add(self, text: str) -> None:
        data = text.encode("utf-8", "replace").translate(FOLDING)
        start = 0
        while start < len(data):
            end = data.find(b" ", start + SLICE_BYTES)
            end = len(data) if end < 0 else end
            words = data[start:end].replace(BORDER, b" \xff ").split()
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
            self.size += len(words)
            start = end
        self.parts.append(np.zeros(1, np.uint32))

    def row(self) -> pa.RecordBatch:
        words = np.concatenate(self.parts)
        hashes = np.fromiter((word_hash(w, self.language) for w in self.numbers), np.uint64, len(self.numbers))
        counts = np.bincount(words, minlength=len(hashes))
        packed = [b" ".join(self.numbers), counts.tobytes(), words.tobytes(), hashes.tobytes()]
        return pa.record_batch([pa.array([self.language]), pa.array([int(counts[1:].sum())]),
                                *[pa.array([x], pa.binary()) for x in packed]], names=BLOCK_COLUMNS)


BLOCK_COLUMNS = ["lang", "n", "spelled", "counts", "numbers", "hashes"]
BLOCK_SCHEMA = "lang string, n bigint, spelled binary, counts binary, numbers binary, hashes binary"


def _spelled(words: pa.Scalar) -> pa.Array:
    """The words by their numbers; the border is no text and spelled as an empty word."""
    return pc.split_pattern(pa.scalar(words.as_py().removeprefix(BORDER).decode()), " ").values


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[str, Block] = {}
    for batch in batches:
        for language, text in zip(*batch.columns, strict=True):
            name = language.as_py()
            blocks.setdefault(name, Block(name)).add(text.as_py())
            if sum(b.size for b in blocks.values()) >= BLOCK_WORDS:
                yield from (b.row() for b in blocks.values())
                blocks.clear()
                return_memory()
    yield from (b.row() for b in blocks.values())
    blocks.clear()
    return_memory()


def _block_by_block(work: Callable[..., Iterator[pa.RecordBatch]]) -> Callable:
    """Does ``work`` on the columns of one block after the other, and gives back the memory that each one took."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in zip(*batch.columns, strict=True):
                yield from work(*block)
                return_memory()

    return run


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * STEP


def phrase_hash(phrase: Column, language: Column) -> Column:
    """Hash of each phrase, as ``_Sequence`` computes it from the corpus."""
    @F.arrow_udf("bigint")
    def run(phrases: pa.Array, languages: pa.Array) -> pa.Array:
        out = np.zeros(len(phrases), np.uint64)
        for i, (spelled, name) in enumerate(zip(phrases, languages, strict=True)):
            total = 0
            for word in spelled.as_py().encode().split(b" "):
                total = (total * int(STEP) + word_hash(word, name.as_py())) & (1 << 64) - 1
            out[i] = total
        return pa.array(_mixed(out).view(np.int64))

    return run(phrase, language)


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of 2^TABLE_BITS bits with those of column ``hash`` set."""
    bit = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    rows = hashes.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = _mixed(hashes) >> np.uint64(64 - TABLE_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


class _Sequence:
    """The words of a block, of which some are frequent."""

    def __init__(self, numbers: bytes, hashes: bytes, frequent: np.ndarray):
        self.numbers = np.frombuffer(numbers, np.uint32)
        self.hashes = np.frombuffer(hashes, np.uint64)
        self.frequent = _holds(frequent, self.hashes)
        self.frequent[0] = False

    def phrases(self, most: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Stretch by stretch, for 2 to ``most`` words: where the stretch starts, that number, whether a phrase of
        frequent words starts at each place, and its hash. Stretches overlap, so phrases of ``most`` words are whole."""
        for start in range(0, len(self.numbers), STRETCH_WORDS):
            words = self.numbers[start:start + STRETCH_WORDS + most - 1]
            frequent, hashes = self.frequent[words], self.hashes[words]
            inside, joined = frequent, hashes
            for size in range(2, min(most, len(words)) + 1):
                inside = inside[:-1] & frequent[size - 1:]
                joined = joined[:-1] * STEP + hashes[size - 1:]
                yield start, size, inside, joined

    def count(self, at: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The word numbers and the number of occurrences of every distinct phrase of ``size`` words at these places."""
        code = self.numbers[at].astype(np.int64) << 32 | self.numbers[at + 1]
        if size == 2:
            code, n = np.unique(code, return_counts=True)
            return [code >> 32, code & (1 << 32) - 1], n
        for k in range(2, size):
            code = np.unique(code, return_inverse=True)[1] << 32 | self.numbers[at + k]
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        return [self.numbers[at[first] + k] for k in range(size)], n


def _word_counts(blocks: DataFrame) -> DataFrame:
    """(lang, phrase, a) of every word of every block."""
    def words_of(language: pa.Scalar, spelled: pa.Scalar, packed: pa.Scalar) -> Iterator[pa.RecordBatch]:
        words = _spelled(spelled).slice(1)
        counts = np.frombuffer(packed.as_py(), np.int64)[1:]
        for i in range(0, len(words), STRETCH_WORDS):
            part = words.slice(i, STRETCH_WORDS)
            yield pa.record_batch([pa.repeat(language, len(part)), part, pa.array(counts[i:i + STRETCH_WORDS])],
                                  names=["lang", "phrase", "a"])

    return blocks.select("lang", "spelled", "counts").mapInArrow(_block_by_block(words_of), "lang string, phrase string, a bigint")


def _pair_hashes(blocks: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(hash, n) of the pairs of frequent words in every block."""
    def pairs_of(numbers: pa.Scalar, hashes: pa.Scalar) -> Iterator[pa.RecordBatch]:
        sequence = _Sequence(numbers.as_py(), hashes.as_py(), frequent)
        pairs = [joined[inside] for _, _, inside, joined in sequence.phrases(2)]
        if pairs:
            distinct, n = np.unique(_mixed(np.concatenate(pairs)), return_counts=True)
            yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return blocks.select("numbers", "hashes").mapInArrow(_block_by_block(pairs_of), "hash bigint, n bigint")


def _count_phrases(blocks: DataFrame, frequent: np.ndarray, wanted: np.ndarray, grown: np.ndarray | None,
                   least: int) -> DataFrame:
    """(lang, phrase, size, a) of the phrases in ``wanted``, and of those that add a word to either end of one in ``grown``."""
    longest = 2 if grown is None else MOST_WORDS

    def phrases_of(language: pa.Scalar, spelled: pa.Scalar, numbers: pa.Scalar,
                   hashes: pa.Scalar) -> Iterator[pa.RecordBatch]:
        words = _spelled(spelled)
        sequence = _Sequence(numbers.as_py(), hashes.as_py(), frequent)
        places: dict[int, list[np.ndarray]] = {}
        parts = None
        for start, size, inside, joined in sequence.phrases(longest):
            chosen = _holds(wanted, joined)
            if size > 2:
                chosen |= parts[:-1] | parts[1:]
            if grown is not None:
                parts = _holds(grown, joined) & inside
            places.setdefault(size, []).append(start + np.flatnonzero((chosen & inside)[:STRETCH_WORDS]))
        for size, found in places.items():
            phrases, n = sequence.count(np.concatenate(found), size)
            named = pc.binary_join_element_wise(*[words.take(pa.array(x)) for x in phrases], " ")
            yield pa.record_batch([pa.repeat(language, len(n)), named, pa.array(np.full(len(n), size, np.int32)),
                                   pa.array(n)], names=["lang", "phrase", "size", "a"])

    found = blocks.select("lang", "spelled", "numbers", "hashes").mapInArrow(
        _block_by_block(phrases_of), "lang string, phrase string, size int, a bigint")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _part(phrase: Column, words: Column) -> Column:
    """The first ``words`` words of a phrase, or the last ones if negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), words)


def _score(a: Column, left: Column, right: Column) -> Column:
    """Exact for any counts: the product is a decimal."""
    return F.call_function("floor", a.cast("decimal(19,0)") * (2 * SCALE) / (left + right).cast("decimal(20,0)"))


def _cuts(nodes: DataFrame, counts: DataFrame) -> DataFrame:
    """Every way to cut each phrase in two, with the counts ``l`` and ``r`` of the parts where they are known."""
    cuts = nodes.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", _part(F.col("phrase"), F.col("k")).alias("left"),
        _part(F.col("phrase"), F.col("k") - F.col("size")).alias("right"))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(n)), ["lang", part], "left")
    return cuts


NODE = ["lang", "phrase", "size", "a", "grown", "longer"]


def _rated(cuts: DataFrame) -> DataFrame:
    """Nodes with their lowest-scoring cut, and a bound for all that starts with them.

    A part that is not counted yet occurs at least as often as the phrase, so the score is then an upper bound.
    """
    a = F.col("a")
    left, right = F.coalesce("l", a), F.coalesce("r", a)
    lowest = F.min(F.struct(_score(a, left, right).alias("score"), "k", "l", "r"))
    first = F.max(F.when(F.col("k") == 1, F.col("l")))
    return cuts.groupBy(*NODE).agg(
        lowest.alias("cut"), F.bool_and(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("exact"),
        _score(a, first, a).alias("bound")).select(*NODE, "cut.score", "cut.l", "cut.r", "exact", "bound")


def _best(rows: DataFrame, most: int, *order: Column) -> DataFrame:
    """The first ``most`` rows of every language; tasks pass on no more than that many."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= most)


def find_collocations(documents: DataFrame, text: str = "text", language: str = "lang", least: int = 30,
                      most: int = 2000, part_percent: int = 80) -> DataFrame:
    """The ``most`` best phrases of every language that occur at least ``least`` times.

    A phrase ``a`` times found scores 2,000,000 a / (l + r), rounded down, where it is cut into parts found l and r
    times; the lowest-scoring cut counts. Phrases go that are part of a longer one which has ``part_percent`` of
    their occurrences. Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    texts = documents.where(F.col(text).isNotNull()).select(
        F.coalesce(language, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    blocks = write_and_read(texts.mapInArrow(_read_blocks, BLOCK_SCHEMA), "word_blocks", large_rows=True)
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    words = write_and_read(_word_counts(blocks).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
                           .where(F.col("a") >= least), "frequent_words")

    def table(phrases: DataFrame) -> np.ndarray:
        return bit_table(phrases.select(phrase_hash(F.col("phrase"), F.col("lang")).alias("hash")))

    frequent = table(words)
    pairs = _pair_hashes(blocks, frequent).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found = _count_phrases(blocks, frequent, bit_table(pairs), None, least)
    nodes = write_and_read(found.select("*", F.lit(False).alias("grown"), F.lit(None).cast("bigint").alias("longer")),
                           "phrases")
    at_once = 2 * most
    while True:
        cuts = _cuts(nodes, words.select("lang", "phrase", "a").union(nodes.select("lang", "phrase", "a")))
        rated = write_and_read(_rated(cuts), "rated_phrases")
        mere_part = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * part_percent
        settled = F.col("exact") & (F.col("grown") | (F.col("size") == MOST_WORDS))
        final = rated.where(settled & ~F.coalesce(mere_part, F.lit(False)))
        bars = _best(final, most, F.desc("score")).groupBy("lang").agg(
            F.when(F.count("*") == most, F.min("score")).alias("bar"))
        barred = rated.join(bars, "lang", "left").withColumn("bar", F.coalesce("bar", F.lit(0)))
        open_nodes = barred.where(~F.col("grown") & (F.col("size") < MOST_WORDS) & (F.col("bound") >= F.col("bar")))
        growing = write_and_read(_best(open_nodes, at_once, F.desc("bound"), F.asc("phrase")).select("lang", "phrase"),
                                 "growing_phrases")
        unsure = barred.where(~F.col("exact") & (F.col("score") >= F.col("bar"))).select("lang", "phrase")
        parts = cuts.join(unsure, ["lang", "phrase"], "left_semi").select("lang", F.explode(F.array(
            F.when(F.col("l").isNull(), F.col("left")), F.when(F.col("r").isNull(), F.col("right")))).alias("phrase"))
        wanted, grown = table(parts.where("phrase is not null").distinct()), table(growing)
        if not wanted.any() and not grown.any():
            break
        found = write_and_read(_count_phrases(blocks, frequent, wanted, grown, least), "found_phrases")
        size = F.col("size") - 1
        longer = found.where("size > 2").select("lang", "a", F.explode(F.array(
            _part(F.col("phrase"), size), _part(F.col("phrase"), -size))).alias("phrase")).groupBy("lang", "phrase").agg(
            F.max("a").alias("most"))
        old = nodes.join(growing.withColumn("now", F.lit(True)), ["lang", "phrase"], "left").join(
            longer, ["lang", "phrase"], "left")
        old = old.select("lang", "phrase", "size", "a", (F.col("grown") | F.col("now").isNotNull()).alias("grown"),
                         F.when(F.col("now"), F.col("most")).otherwise(F.col("longer")).alias("longer"))
        new = found.join(nodes, ["lang", "phrase"], "left_anti").select(
            "lang", "phrase", "size", "a", F.lit(False).alias("grown"), F.lit(None).cast("bigint").alias("longer"))
        nodes = write_and_read(old.union(new), "phrases")
        at_once *= 4
    best = _best(final, most, F.desc("score"), F.desc("a"), F.asc("phrase"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r",
                                            "n", F.col("score").cast("bigint").alias("score"))

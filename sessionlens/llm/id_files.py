"""Token ids of a corpus as a folder of grammar-compressed shards, in ascending order of the documents' keys.

The folder is a Parquet table with one row per shard: the documents in it
(``keys``, ``sizes``), where its ids begin within their part of the corpus
(``part``, ``first``), and a Re-Pair grammar of the ids (``symbols``, ``rules``
and ``lengths``, as little-endian integers). The lengths allow decoding from any
position. Shards end with a document, so a longer one makes a longer shard.

Null texts count as empty; every document ends with the end id. Documents with
one key follow each other in a fixed order, null keys come first. An empty table
gives a folder without shards. Other columns are left out.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from sessionlens.llm.batches import limit_batches
from sessionlens.llm.bpe import byte_symbols
from sessionlens.llm.grammars import Grammar

SHARD_IDS = 1 << 19
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
OUT_BYTES = 4 << 20


def byte_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Encodes as the tokenizers library does for a byte-level file, special strings in texts included.

    Ids of such a file rise with the order of its merges. So tiktoken can use them, which takes a fifth of the time.
    It gives up on texts with very long runs of white space, which the library then encodes.
    """
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def write_ids(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
              text: str = "text") -> None:
    """Write the ids of all documents as shards under ``path``."""
    limit_batches(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    first_rule = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    key_type = documents.schema[key].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("keys", T.ArrayType(key_type)),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("first_rule", T.LongType()),
        *[T.StructField(name, T.BinaryType()) for name in ("symbols", "rules", "lengths")]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = byte_encoder(definition), TaskContext.get().partitionId(), 0
        keys, ids, waiting = [], [], 0

        def shard() -> pa.RecordBatch:
            grammar = Grammar.build(np.concatenate(ids), first_rule)
            values = [part, first, waiting, keys, [len(x) for x in ids], first_rule, grammar.symbols.tobytes(),
                      grammar.rules.tobytes(), grammar.lengths.tobytes()]
            return pa.record_batch([pa.array([v], to_arrow_type(f.dataType))
                                    for v, f in zip(values, schema, strict=True)], names=schema.names)

        for batch in batches:
            for k, value in zip(*batch.columns, strict=True):
                keys.append(k.as_py())
                ids.append(np.append(encode(value.as_py() or ""), np.uint32(end_id)))
                waiting += len(ids[-1])
                if waiting >= SHARD_IDS:
                    yield shard()
                    keys, ids, first, waiting = [], [], first + waiting, 0
        if ids:
            yield shard()

    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    order = ["k", F.xxhash64("t"), "t"]
    ranged = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ranged.mapInArrow(pack, schema).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards, with ``start``: the number of ids of the whole corpus before each."""
    shards = spark.read.parquet(path)
    # One row per part; parts are as many as the tasks that wrote them.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    ends = np.cumsum([0, *(p["n"] for p in parts)]).tolist()
    before = spark.createDataFrame([(p["part"], end) for p, end in zip(parts, ends)], "part int, before long")
    return shards.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first"))


def _grammar(symbols: pa.Scalar, rules: pa.Scalar, lengths: pa.Scalar, first_rule: pa.Scalar) -> Grammar:
    return Grammar(np.frombuffer(symbols.as_py(), np.uint32), np.frombuffer(rules.as_py(), np.uint64),
                   np.frombuffer(lengths.as_py(), np.uint32), first_rule.as_py())


GRAMMAR = ["symbols", "rules", "lengths", "first_rule"]


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_ids, ids) of every document; ``ids`` are little-endian 32-bit integers."""
    shards = read_shards(spark, path).select("keys", "sizes", "start", *GRAMMAR)
    key_type = shards.schema["keys"].dataType.elementType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("start", T.LongType()),
                           T.StructField("n_ids", T.LongType()), T.StructField("ids", T.BinaryType())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sizes, start, *grammar in zip(*batch.columns, strict=True):
                ids = _grammar(*grammar).expand()
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                # Some documents at a time, as one batch of all could be large.
                cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], OUT_BYTES // 4), "right"))
                for a, b in zip(cuts, [*cuts[1:], len(ends)]):
                    texts = [ids[e - n:e].tobytes() for e, n in zip(ends[a:b], sizes[a:b])]
                    yield pa.record_batch([keys.values.slice(a, b - a), pa.array(start.as_py() + ends[a:b] - sizes[a:b]),
                                           pa.array(sizes[a:b]), pa.array(texts, pa.binary())], names=schema.names)

    return shards.mapInArrow(unpack, schema)


def read_span(spark: SparkSession, path: str, start: int, size: int) -> DataFrame:
    """(start, ids) of the pieces that make up ``size`` ids of the corpus from ``start``, decoding nothing else."""
    stop = start + size
    shards = read_shards(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))

    @F.arrow_udf("binary")
    def cut(begin: pa.Array, symbols: pa.Array, rules: pa.Array, lengths: pa.Array, first_rule: pa.Array) -> pa.Array:
        return pa.array([_grammar(*g).expand(max(0, start - b.as_py()), stop - b.as_py()).tobytes()
                         for b, *g in zip(begin, symbols, rules, lengths, first_rule, strict=True)], pa.binary())

    return shards.select(F.greatest("start", F.lit(start)).alias("start"),
                         cut("start", *GRAMMAR).alias("ids"))

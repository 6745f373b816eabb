"""Web archives (WARC) of pages: writing, and reading with every record boundary verified.

``write_archives`` writes one record per page. Of pages with equal payloads the
one with the smallest key becomes a response; the others revisit it and carry
no payload of their own.

``read_records`` splits archives at every ``WARC/1.``, also inside payloads.
Tasks give each such place as a candidate record with the offset where its
successor must start. From the start of each file, pointer jumping keeps the
candidates that this chain reaches, so text in a payload that looks like a
record is not taken for one. Payloads are not shuffled unless such text has
split them.

Null payloads count as empty. Pages with equal keys and payloads are all
responses if theirs is the smallest key. A record that the file's end cuts off
is left out, as is everything behind a place where the chain breaks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.columns import let
from sessionlens.storage import cut_lineage, write_and_read

MAGIC = "WARC/1."
LINE, GAP = "\r\n", "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, five hexadecimal digits at a time."""
    def four(five: Column) -> Column:
        return let(F.conv(five, 16, 10).cast("int"), lambda number: F.concat(*(
            F.substring(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1))
            for shift in (15, 10, 5, 0))))

    return F.array_join(F.transform(F.regexp_extract_all(F.sha1(data), F.lit("[0-9a-f]{5}"), F.lit(0)), four), "")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write a folder of archives with a record per row; payloads below ``min_revisit_bytes`` are never revisits."""
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"),
                        body.alias("body"), F.octet_length(body).alias("size"), F.sha1(body.cast("binary")).alias("sha1"))
    repeated = write_and_read(
        rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1")
        .agg(F.min("order").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null"),
        "repeated_payloads")
    revisit = F.coalesce(~F.col("order").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    block = F.when(revisit, F.lit(HTTP_HEAD + GAP)).otherwise(F.concat(F.lit(HTTP_HEAD + GAP), "body"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), "key", F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                   "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("body").cast("binary"))),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "Payload-Length": F.col("size").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    head = F.concat_ws(LINE, F.lit(MAGIC + "1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()))
    (rows.join(repeated, "sha1", "left").select(F.concat(head, F.lit(GAP), block).alias("value"))
     .write.option("lineSep", GAP).text(path))


def _follow(pieces: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one file that belong to records reached from its start: (record, piece, part, parts)."""
    pieces = pieces.sort_values(["block", "piece"])
    numbers = pieces["piece"].to_numpy()
    ends = np.cumsum(pieces["size"].to_numpy() + len(MAGIC))  # where the next piece begins, behind its magic
    starts = ends - pieces["size"].to_numpy() - len(MAGIC)
    # A file's last piece has no magic behind it, so a successor there is the end of the file.
    after = np.where(pieces["needed"].notna(), starts + pieces["needed"].fillna(0).to_numpy(np.int64) + len(MAGIC), -1)
    at = np.searchsorted(starts, after)
    n = len(pieces)
    at = np.where((after == ends[-1]) | (at < n) & (starts[np.minimum(at, n - 1)] == after), at, n + 1)
    at = np.r_[at, n, n + 1]  # n: the end of the file; n + 1: no record starts there
    first = int(np.searchsorted(starts, len(MAGIC)))
    reached, jump = np.zeros(n + 2, bool), at
    reached[min(first, n)] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            break
        reached, jump = more, jump[jump]
    records = np.flatnonzero(reached[:n] & (at[:n] <= n))
    parts = at[records] - records
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    owner = np.repeat(records, parts)
    return pd.DataFrame({"record": numbers[owner], "piece": numbers[owner + part], "part": part,
                         "parts": np.repeat(parts, parts)})


def field(head: Column, name: str) -> Column:
    """Value of one header field; null if the record has none."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}: *([^\r\n]*)", 1), F.lit(""))


def _payload(record: Column, head: Column) -> Column:
    """Payload of a whole record: its block, without the HTTP header if it has one."""
    http = F.coalesce(field(head, "Content-Type").startswith("application/http"), F.lit(False))
    block = F.substring(record.cast("binary"), F.octet_length(head) + len(GAP) + 1, field(head, "Content-Length").cast("int"))
    return let(block, lambda b: F.when(http, F.substring(
        b, F.octet_length(F.substring_index(b.cast("string"), GAP, 1)) + len(GAP) + 1, F.octet_length(b))).otherwise(b))


def read_records(spark: SparkSession, path: str,
                 derive: Callable[[Column], Column] = lambda payload: payload) -> DataFrame:
    """(head, payload) of every record; ``derive`` may reduce payloads, say to a digest, before they are stored."""
    scan = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    head = F.col("head")
    length = F.when(F.octet_length(head) < F.col("size"), field(head, "Content-Length").try_cast("bigint"))
    pieces = cut_lineage(
        scan.select("value", "file", "block", F.monotonically_increasing_id().alias("piece"),
                    F.octet_length("value").cast("bigint").alias("size"), F.substring_index("value", GAP, 1).alias("head"))
        .withColumn("needed", F.octet_length(head) + length + 2 * len(GAP))
        .select("file", "block", "piece", "size", "needed", F.xxhash64("value").alias("hash"),
                F.when(F.col("needed").isNotNull(), head).alias("head"),
                F.when(F.col("needed") == F.col("size"), let(_payload(F.col("value"), F.col("head")), derive)).alias("payload")))
    kept = (pieces.select("file", "block", "piece", "size", "needed").groupBy("file")
            .applyInPandas(_follow, "record bigint, piece bigint, part bigint, parts bigint"))
    found = cut_lineage(pieces.join(kept, "piece"))
    whole = found.where("parts = 1").select("head", "payload")
    broken = found.where("parts > 1").select("record", "part", "size", "hash", "head")
    if broken.isEmpty():
        return whole
    # Pieces with equal file, size and hash are equal, so the second scan may split the files elsewhere.
    wanted = write_and_read(broken.select("size", "hash").distinct(), "split_payloads")
    texts = (scan.select("value", F.octet_length("value").cast("bigint").alias("size"), F.xxhash64("value").alias("hash"))
             .join(wanted, ["size", "hash"]).groupBy("size", "hash").agg(F.first("value").alias("value")))
    joined = broken.join(texts, ["size", "hash"]).groupBy("record").agg(
        F.max(F.when(F.col("part") == 0, F.col("head"))).alias("head"),
        F.array_sort(F.collect_list(F.struct("part", "value"))).alias("parts"))
    record = F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC)
    return whole.union(joined.select("head", let(_payload(record, F.col("head")), derive).alias("payload")))

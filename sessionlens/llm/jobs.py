"""Corpus jobs over a folder of parquet tables; each returns one row per document, page or conversation.

Digest columns let two runs or two tools compare long results without storing
them. Extra columns of the input are left out.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import (
    archives, bpe, collocations, decontamination, id_files, pseudonyms, simhash, substrings, token_counts, toxicity,
    whitening,
)
from sessionlens.llm.batches import limit_batches
from sessionlens.sources.tables import read_table
from sessionlens.storage import new_output_dir

#: Texts with more tokens than this do not fit a training sequence.
TOKEN_LIMIT = 4096
#: Probability from which a text counts as toxic.
TOXIC_FROM = 0.3
#: Keys drawn for applications that configure none.
_DRAWN: dict[str, str] = {}


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the setting ``sessionlens.pseudonym.secret``, which Spark hides in its logs.

    Without one, the application draws a key of its own: its pseudonyms link equal values in all that it writes, but
    no later run can continue or reverse them.
    """
    drawn = _DRAWN.setdefault(spark.sparkContext.applicationId, secrets.token_hex(32))
    return spark.conf.get("sessionlens.pseudonym.secret", None) or drawn


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def held_out(key: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The model that the labels outside the held-out quarter give."""
    return toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(documents, spark, tables_dir).score(documents, into="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and report the records that reading them back gives."""
    path = new_output_dir(spark, "archives")
    archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = archives.read_records(spark, path, derive=lambda payload: F.struct(
        F.octet_length(payload).cast("bigint").alias("bytes"), archives.base32_sha1(payload).alias("digest")))
    head = F.col("head")
    revisit = archives.field(head, "WARC-Type") == "revisit"

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(archives.field(head, name), "<urn:page:(.*)>", 1), F.lit("")).cast("bigint")

    # A revisit has no payload; its header tells the length and digest of the one that it repeats.
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, archives.field(head, "Payload-Length").cast("bigint")).otherwise(F.col("payload.bytes"))
        .alias("payload_bytes"),
        F.when(revisit, F.substring_index(archives.field(head, "WARC-Payload-Digest"), ":", -1))
        .otherwise(F.col("payload.digest")).alias("payload_digest"),
        archives.field(head, "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, the items they come from, and the spans."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                          read_table(spark, tables_dir, "benchmark"))
    items = F.col("found.items")
    return found.select("doc_id", "found.n_words", decontamination.hit_words(F.col("found")).alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        sha256(F.array_join(F.array_sort(items), ",")).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("found")).alias("contaminated"), "found.spans")


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with keyed pseudonyms for their personal data, and how many values were replaced."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", pseudonyms.secret_key(spark, pseudonym_key(spark)).alias("_secret"))
    return documents.select("doc_id", pseudonyms.pseudonymize(F.col("text"), F.col("_secret")).alias("_new")).select(
        "doc_id", "_new.text", "_new.replaced")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and component of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and digest of every document without passages that stand earlier in the corpus."""
    out = substrings.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed",
                      sha256(F.col("deduplicated.kept")).alias("kept_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text that they decode to."""
    file = tokenizer_file("word_bpe_49k.json")
    limit_batches(spark)
    out = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), file).alias("new"))
    return out.select("doc_id", F.size("new.ids").cast("bigint").alias("n_tokens"),
                      sha256(F.array_join(F.col("new.ids").cast("array<string>"), " ")).alias("ids_sha256"),
                      sha256(F.col("new.decoded")).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose parts rarely occur apart."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


#: Token that ends every document in the id files.
END_ID = 2


def archive_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and report where each stands in the files read back."""
    path = new_output_dir(spark, "token_ids")
    id_files.write_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return id_files.read_documents(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the leading components, one row per component, with figures on how well they fit.

    ``deviation`` is null where it exceeds 64 bits, which takes millions of embeddings.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding")
    explained = model.variances / model.total_variance if model and model.total_variance else []
    if not len(explained):
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, "
                                         "n bigint, deviation bigint, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(x)) for x in explained])
    return model.transform(vectors, "embedding", into="new").select(
        "vec_id", F.col("new.deviation").try_cast("bigint").alias("deviation"),
        F.posexplode("new.whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))

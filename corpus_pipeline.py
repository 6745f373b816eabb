"""From raw documents to token ids: toxic texts, near-duplicates and benchmark copies go, personal data is replaced.

Each stage takes (spark, documents, tables_dir) and returns documents again; the
last returns token ids. Its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import bpe, decontamination, jobs, pseudonyms, simhash
from sessionlens.llm.batches import limit_batches
from sessionlens.sources.tables import read_table
from sessionlens.storage import new_output_dir, scratch_tables, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it scores null and empty texts like any other."""
    limit_batches(spark)
    scored = jobs.toxicity_model(docs, spark, tables_dir).score(docs, into="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate component: one with the smallest id, or without an id if none has one."""
    limit_batches(spark)
    # Row numbers are stored, as rows that are computed again may get others.
    rows = write_and_read(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    found = simhash.near_duplicates(rows.withColumn("_order", order), key="_order")
    others = write_and_read(found.where("_order._row <> component_id._row").select("_order._row"), "near_duplicates")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth; those without words stay."""
    limit_batches(spark)
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), into="_found")
    return found.where(~decontamination.is_contaminated(F.col("_found"))).drop("_found")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for their personal values; null and empty texts stay as they are."""
    secret = pseudonyms.secret_key(spark, jobs.pseudonym_key(spark))
    new = docs.withColumn("_secret", secret).withColumn("text", pseudonyms.pseudonymize(F.col("text"), F.col("_secret"))["text"])
    return new.withColumn("n_chars", F.length("text").cast("bigint")).drop("_secret")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to; null texts count as empty."""
    limit_batches(spark)
    file = jobs.tokenizer_file("word_bpe_49k.json")
    return docs.select("doc_id", bpe.encode_and_decode(F.col("text"), file).alias("_new")).select(
        "doc_id", "_new.ids", "_new.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; of the tables that they write only the last stays."""
    path = new_output_dir(spark, "corpus")
    with scratch_tables(spark):
        docs = read_table(spark, tables_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = write_and_read(stage(spark, docs, tables_dir), f"corpus_{name}")
        out = STAGES[-1][1](spark, docs, tables_dir)
        out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)

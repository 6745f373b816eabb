"""Corpus jobs and pipeline stages as they run over tables, against libraries and plain Python. All texts are made up."""

import hashlib
import io
import os
import re
from contextlib import redirect_stdout

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionlens.llm import bpe, jobs, pseudonyms

WORDS = "the harbour was quiet when two small boats left for the northern islands with bread nets and salt".split()
PASSAGE = " ".join(WORDS[i * 7 % 18] + str(i) for i in range(60))
TEXTS = {
    1: PASSAGE + " first ending", 2: None, 3: "", 4: PASSAGE + " second ending of this text", 5: "Ünï  CODE \U0001e030 ⅷ 漢字 <|endoftext|>",
    6: "write to jo.doe@example.org today", 7: "x@" + "a." * 10_000, 8: "word " * 30_000, 9: PASSAGE + " first ending",
}
QUESTION = " ".join(f"benchmark question {i}" for i in range(10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in {**TEXTS, 10: QUESTION + " and a little more"}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def library(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoded_documents_match_the_library(spark, folder):
    tokenizer = Tokenizer.from_file(library("word_bpe_49k.json"))
    found = by_id(jobs.encode_documents(spark, folder))
    assert len(found) == len(TEXTS) + 1
    for i, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tuple(found[i]) == (i, len(ids), sha(" ".join(map(str, ids))),
                                   sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_every_letter_is_split_as_the_library_does():
    file = library("word_bpe_49k.json")
    texts = [f"a{chr(c)}b1{chr(c)} {chr(c)}!{chr(c)}́" for c in range(0x33000) if not 0xD800 <= c < 0xE000]
    with open(file, encoding="utf-8") as f:
        ours = bpe.Vocabulary(f.read()).encode(texts)
    theirs = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(a, np.int32).tolist() == b.ids for a, b in zip(ours, theirs, strict=True))


def test_counted_tokens_match_the_library(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=library("piece_bpe_32k.model"))
    found = by_id(jobs.count_document_tokens(spark, folder))
    for i, text in TEXTS.items():
        n = len(model.encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 4096)


def test_repeated_passages_go_from_later_documents(spark, folder):
    found = by_id(jobs.remove_repeated_passages(spark, folder))
    windows, expected = set(), {}
    for i, text in sorted(TEXTS.items()):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in windows else set()
            windows.add(window)
        expected[i] = (i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert {i: tuple(found[i])[:4] for i in TEXTS} == expected
    assert expected[4][2] == 60 and expected[9][2] == 62


def test_benchmark_passages_are_found(spark, folder):
    found = by_id(jobs.find_benchmark_passages(spark, folder))
    assert tuple(found[10])[:6] == (10, 34, 30, 1, sha("q1"), True)
    assert all(not found[i]["contaminated"] and found[i]["n_hit"] == 0 for i in TEXTS)


def test_the_key_stands_in_no_plan_and_long_values_pass(spark, folder):
    spark.conf.set("sessionlens.pseudonym.secret", "made-up-key-for-this-test")
    try:
        new = jobs.pseudonymize_documents(spark, folder)
        plan = io.StringIO()
        with redirect_stdout(plan):
            new.explain("extended")
        found = by_id(new)
    finally:
        spark.conf.unset("sessionlens.pseudonym.secret")
    assert "made-up-key" not in plan.getvalue()
    assert found[7]["replaced"] == 1 and len(found[7]["text"]) == len(TEXTS[7])
    same = spark.createDataFrame([(TEXTS[6],)], "text string").select(
        pseudonyms.pseudonymize(F.col("text"), F.lit("made-up-key-for-this-test"))["text"]).first()[0]
    assert found[6]["text"] == same != TEXTS[6]
    assert found[2]["text"] is None and found[3]["text"] == ""


def test_pipeline_keeps_clean_documents_once(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns
        gone = {r["doc_id"] for r in documents.collect()} - {r["doc_id"] for r in kept.collect()}
        # Null and empty texts are copies of each other; so are 1 and 9.
        assert gone == {"toxicity": set(), "near_duplicates": {3, 9}, "decontamination": {10}, "personal_data": set()}[name]
    out = by_id(corpus_pipeline.run(spark, folder))
    assert set(out) == {1, 2, 4, 5, 6, 7, 8}
    assert out[2]["ids"] == [] and out[2]["decoded"] == ""
    assert "example.org" in out[6]["decoded"].replace(" ", "").replace("</w>", "") and "jo.doe" not in out[6]["decoded"]


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.encode_documents, jobs.count_document_tokens, jobs.remove_repeated_passages, jobs.find_phrases,
                jobs.find_benchmark_passages, jobs.pseudonymize_documents, jobs.near_duplicate_documents,
                jobs.archive_token_ids, jobs.score_toxicity, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).collect() == []

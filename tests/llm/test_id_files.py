"""Id files against the tokenizers library, and grammars against what they were made of. All texts are made up."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sessionlens.llm import id_files
from sessionlens.llm.grammars import Grammar

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ROWS = [
    (3, "It's 12 o'clock  \n\n now"), (1, None), (2, ""), (7, "the same words again and again " * 3000),
    (5, "<|endoftext|> inside <|endoftext|>text<|endoftext|"), (None, "no id"), (9, " " * 1_200_000 + "x"),
    (4, "naïve   日本語 \U0001f600́"), (6, "twice"), (6, "twice"), (6, "other text, same id"),
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ids") / "shards")
    frame = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 as part", "2 as ids", "3 as k")
    id_files.write_ids(frame.repartition(4), path, FILE, 2)
    return path


def expected(text):
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, 2]


def test_documents_come_back_in_order_of_their_ids(spark, written):
    rows = sorted(id_files.read_documents(spark, written).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 6, 7, 9]
    found = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert sorted(found, key=str) == sorted([(i, expected(t)) for i, t in ROWS], key=str)
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(ids) for _, ids in found])[:-1]]
    assert [r["n_ids"] for r in rows] == [len(ids) for _, ids in found]


def test_any_span_is_decoded_alone(spark, written):
    rows = sorted(id_files.read_documents(spark, written).collect(), key=lambda r: r["start"])
    corpus = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows])
    for start, size in ((0, 5), (3, 40), (100, 9000), (len(corpus) - 4, 100), (len(corpus), 5)):
        pieces = sorted(id_files.read_span(spark, written, start, size).collect())
        ids = np.concatenate([np.empty(0, "<u4"), *[np.frombuffer(p["ids"], "<u4") for p in pieces]])
        assert ids.tolist() == corpus[start:start + size].tolist()


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    id_files.write_ids(spark.createDataFrame([], "doc_id string, text string"), str(tmp_path / "none"), FILE, 2)
    assert id_files.read_documents(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("ids", [
    [], [5], [1, 1], [0] * 1000, [1, 2, 3] * 500, [*range(200)] * 40,
    np.random.default_rng(1).integers(0, 4, 20_000), np.random.default_rng(2).geometric(0.1, 50_000) % 300])
def test_grammars_give_back_every_part(ids):
    ids = np.array(ids, np.uint32)
    grammar = Grammar.build(ids, 300)
    assert (grammar.expand() == ids).all()
    draw = np.random.default_rng(3)
    for a, b in np.sort(draw.integers(0, len(ids) + 1, (50, 2))):
        assert (grammar.expand(a, b) == ids[a:b]).all()
    if len(ids) >= 1000:
        assert len(grammar.symbols) < 0.75 * len(ids)

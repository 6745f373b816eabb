"""Corpus operators against brute force, over small made-up rows that include odd ones."""

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sessionlens.llm import (archives, bpe, chat, decontamination, fingerprints, pseudonyms, simhash, substrings,
                             token_counts, toxicity)

random.seed(11)
SYLLABLES = ["ka", "lo", "mi", "tu", "ré", "ß", "Zo"]


def prose(n: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n))


LONG = prose(3000)
TEXTS = [None, "", " \n", "one", LONG, LONG, LONG.replace("ka", "ka ", 1), prose(40), prose(200), "a b\x1cc <|endoftext|>d ΑΣ",
         LONG[200:900] + " " + prose(50)]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with a null id, a repeated row and a column named like one that operators add."""
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None)], "doc_id long, text string, found string").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    rows = spark.createDataFrame([(LONG, LONG), (LONG, LONG + " one more"), (LONG, "12345 67890 " * 300), (None, ""), ("é", None)],
                                 "a string, b string")
    near = [r[0] for r in rows.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")),
                                                            fingerprints.fingerprint(F.col("b")))).collect()]
    assert near[0] == near[3] == 1 and near[1] > 0.9 and near[2] < 0.5 and 0 <= near[4] <= 1


def test_toxic_words_are_learned(spark):
    # Made-up prose; every third text carries an invented slur that only the labels mark.
    rows = [(i, prose(30) + (f" grunx{prose(1)}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400").drop("toxic"), table.select("doc_id", "toxic"))
    scores = model.score(table.where("doc_id >= 400")).collect()
    assert np.mean([(r["toxicity"] >= 0.3) == bool(r["toxic"]) for r in scores]) > 0.97


def test_without_labels_every_text_scores_zero(documents):
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    rows = toxicity.fit(documents, labels).score(documents, into="found").collect()
    assert len(rows) == len(TEXTS) + 2 and {r["found"] for r in rows} == {0.0}


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_archives_survive_records_inside_payloads(spark, tmp_path, split_bytes):
    # Deliberately misleading payloads: whole and cut-off records as text of a page.
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    kinds = ["", None, record, f"a\r\n\r\n{record}{record}b", "WARC/1.", "\r\n\r\n", record[:30], "é" * 900]
    pages = {i: random.choice([*kinds, f"<p>{i}</p>"]) for i in range(200)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        archives.write_archives(spark.createDataFrame([(k, None, v) for k, v in pages.items()],
                                                      "page_id long, url string, html string"), f"{tmp_path}/w")
        found = archives.read_records(spark, f"{tmp_path}/w").select(
            "payload", *(archives.field(F.col("head"), n).alias(a) for a, n in (
                ("id", "WARC-Record-ID"), ("type", "WARC-Type"), ("digest", "WARC-Payload-Digest")))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for k, v in pages.items():
        first.setdefault(v or "", k)
    assert len(found) == len(pages)
    for r in found:
        page = int(r["id"][10:-1])
        body = (pages[page] or "").encode()
        assert r["digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r["type"], bytes(r["payload"])) == (("response", body) if first[body.decode()] == page else ("revisit", b""))


def test_conversations_read_back_as_written(spark):
    # Made-up turns, some of which imitate the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> </s> </\\s>"), (2, 0, None, None),
             (2, 0, "tool<<SAYS>>", "x"), (3, 0, "assistant", ""), (None, 1, "user", "é")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in chat.format_conversations(rows).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[1], t[2] or "", t[3] or "")):
        expected[conv].append((role or "", text or ""))
    assert {k: [tuple(t) for t in r["turns"]] for k, r in out.items()} == expected
    assert [out[k]["valid"] for k in (1, 2, 3)] == [True, False, False]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Made-up personal data.
    text = "Call +1 (555) 010-7788 or mail jo.doe@example.org; card 4111111111111111, born 1990-02-28, from 10.20.30.40."
    rows = spark.createDataFrame([(text,), ("again 4111111111111111",), ("version 2.0 of 1234",), (None,), ("",)], "text string")
    new = [r[0] for r in rows.select(pseudonyms.pseudonymize(F.col("text"), F.lit("key"))).collect()]
    assert [r["replaced"] for r in new] == [5, 1, 0, 0, 0]
    assert [r["text"] for r in new[2:]] == ["version 2.0 of 1234", None, ""]
    card = new[1]["text"].removeprefix("again ")
    assert card in new[0]["text"] and card != "4111111111111111" and len(card) == 16
    assert sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    for value in ("010-7788", "jo.doe", "1990-02-28", "10.20.30.40"):
        assert value not in new[0]["text"]


def test_only_numbers_that_pass_the_check_are_accounts(spark):
    # Made-up numbers; those with 4111 pass the Luhn check.
    card, long = "4111 1111 1111 1111", "4111-1111-1111-1111-003"
    kept = ["order 4111111111111112", "at 1700000000001", "years 1990 1991 1992 1993", "4111-1111-1111-1112."]
    around = [("since 2024 ", card, " 123"), ("", card, " 5500"), ("no. ", long, ""), ("1234 5678 9012 ", "3456@example.org", "")]
    texts = [*kept, *("".join(parts) for parts in around), f"{card} {card}", "1234 " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(1)
    new = [r["new"] for r in rows.select("id", pseudonyms.pseudonymize(F.col("text"), F.lit("key")).alias("new")).orderBy("id").collect()]
    assert [(r["text"], r["replaced"]) for r in new[:4]] == [(t, 0) for t in kept]
    for (before, value, after), r in zip(around, new[4:8], strict=True):
        assert r["replaced"] == 1 and len(r["text"]) == len(before + value + after)
        assert r["text"].startswith(before) and r["text"].endswith(after) and value not in r["text"]
    name = new[5]["text"][:19]
    assert new[4]["text"] == f"since 2024 {name} 123" and tuple(new[8]) == (f"{name} {name}", 2)
    assert tuple(new[9]) == (texts[9], 0)


def test_near_links_connect_what_all_pairs_would(spark):
    base = [random.getrandbits(64) for _ in range(12)]
    prints = {b ^ sum(1 << i for i in random.sample(range(64), random.randint(0, 5))) for b in base for _ in range(25)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64)
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in signed], "print long"), group_rows=8).collect()

    def classes(pairs):
        root = {int(p): int(p) for p in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[find(a)] = find(b)
        groups = defaultdict(set)
        for p in root:
            groups[find(p)].add(p)
        return sorted(map(sorted, groups.values()))

    near = simhash.distance(signed[:, None], signed[None, :]) <= 4
    assert classes(links) == classes([(int(signed[i]), int(signed[j])) for i, j in zip(*np.nonzero(near), strict=True)])


def test_near_duplicates_handle_odd_rows(documents, nothing):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents).collect()}
    assert found[4] == found[5] == found[6] == 4 and found[0] == found[1] == found[2] == 0 and found[3] == 3
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_near_duplicate_component_stays(spark):
    other, unnamed = prose(200), prose(200)
    rows = [(None, LONG), (3, LONG), (1, LONG), (1, LONG), (2, LONG), (2, other), (None, unnamed), (None, unnamed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, LONG), (2, other), (None, unnamed)], key=str)


def test_repeated_windows_are_removed(documents, nothing):
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r["deduplicated"] for r in substrings.remove_repeats(rows).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        assert tuple(got[i]) == (len(words), sum(gone), kept)
    assert substrings.remove_repeats(nothing).count() == 0


def test_repeated_windows_over_many_buckets(spark, documents):
    rows = documents.withColumns({c: F.lit(7) for c in ("starts", "stops", "key", "deduplicated")})
    once = {tuple(r) for r in substrings.repeated_intervals(rows).select("key", F.col("starts").cast("string"), F.col("stops").cast("string")).collect()}
    many = {tuple(r) for r in substrings.repeated_intervals(rows, bucket_bytes=2000).select(
        "key", F.col("starts").cast("string"), F.col("stops").cast("string")).collect()}
    assert once == many and once
    out = substrings.remove_repeats(rows)
    assert out.columns == rows.columns and out.count() == len(TEXTS) + 2 and out.where("starts <> 7").count() == 0
    # One window fills this text; all but its first occurrence is known to repeat within the block.
    same = spark.createDataFrame([(1, "word " * 50_000), (2, "word " * 30)], "doc_id long, text string")
    got = {r["doc_id"]: r["deduplicated"]["n_removed"] for r in substrings.remove_repeats(same).collect()}
    assert got == {1: 49_999, 2: 30}


def test_index_finds_every_window(documents, nothing):
    for _ in range(150):
        size, letters = random.choice([2, 3, 5]), "abcdefgh"[:random.choice([2, 3, 8])]
        items = [(str(i), [random.choice(letters).encode() for _ in range(random.randint(1, 8))]) for i in range(3)]
        texts = [" ".join(random.choices(letters + "z", k=random.randint(0, 30))) for _ in range(4)]
        for text, found in zip(texts, decontamination.search_texts(texts, decontamination.Windows.of(items, size)), strict=True):
            words, hit, owners = text.encode().split(), set(), set()
            for item, item_words in items:
                n = min(size, len(item_words))
                windows = {tuple(item_words[k:k + n]) for k in range(len(item_words) - n + 1)}
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) in windows:
                        hit |= set(range(k, k + n))
                        owners.add(item)
            assert {w for a, b in found["spans"] for w in range(a, b)} == hit and set(found["items"]) == owners


def test_benchmark_in_several_passes_and_odd_rows(spark, documents, nothing):
    benchmark = spark.createDataFrame([(1, LONG[:400]), (2, "ONE"), (3, None), (None, "no id"), (2, "one")], "item_id long, text string")
    once, twice = ({(r["doc_id"], str(r["found"])) for r in decontamination.find_passages(documents, benchmark, pass_words=n).collect()}
                   for n in (10**6, 1))
    assert once == twice and len(once) == len(TEXTS) + 1
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    unsearched = decontamination.find_passages(documents, benchmark.where("false"))
    assert unsearched.where("size(found.items) > 0").count() == 0 and unsearched.count() == len(TEXTS) + 2


def test_encoding_matches_the_library(documents, nothing):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = documents.select("text", bpe.encode(F.col("text"), file).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), file))
    for r in rows.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["ids"], r["back"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert nothing.select(bpe.encode(F.col("text"), file)).count() == 0


def test_counts_match_the_library(documents):
    import sentencepiece

    file = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in documents.select("text", token_counts.count_tokens(F.col("text"), file).alias("n")).collect():
        assert r["n"] == len(library.encode(r["text"] or ""))
    text = " ".join([LONG] * 3)
    assert sum(len(library.encode(p)) for p in token_counts.safe_parts(text, 500)) == len(library.encode(text))


def test_the_end_of_a_text_names_the_token_lengths_to_try():
    """Only lengths of tokens with the same last bytes, each token's own end among them."""
    tokens = dict.fromkeys([b"e", b"he", b"the", b"bathe", b"toe"], 0)
    assert bpe.sizes_by_end(tokens) == {b"e": (1,), b"he": (2, 1), b"the": (5, 3, 2, 1), b"toe": (3, 1)}

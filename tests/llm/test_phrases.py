"""Phrases against a plain count of all of them; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq

from sessionlens.llm import collocations
from sessionlens.storage import write_and_read


def brute_force(rows, least, most):
    texts = defaultdict(list)
    for text, lang in rows:
        if text is not None:
            texts["und" if lang is None else lang].append(text)
    out = []
    for lang, of_lang in texts.items():
        f, n = Counter(), 0
        for text in of_lang:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                for size in range(1, 5):
                    f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {p[i:i + size] for p, a in phrases.items() for size in range(2, len(p))
                 for i in range(len(p) - size + 1) if 100 * a >= 80 * phrases[p[i:i + size]]}
        rated = []
        for p, a in phrases.items():
            if p not in parts:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score))
        rated.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(r[0], rank, *r[1:]) for rank, r in enumerate(rated[:most], 1)]
    return sorted(out)


def check(spark, rows, least, most):
    frame = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as phrase", "2 as a")
    found = sorted(map(tuple, collocations.find_collocations(frame, least=least, most=most).collect()))
    assert found == brute_force(rows, least, most)
    return found


def test_phrases_match_a_plain_count(spark):
    draw = random.Random(7)
    words = ["New", "york", "city", "hall", "émile", "a", "b", "c", " x", "the end"]
    fixed = ["New York City hall", "a b c", "the old old old town", "émile\tZola"]
    rows = [(" ".join(draw.choice(words + fixed) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(60)),
             draw.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", "en"), (" \t ", "de"), ("?!", "de"), *[("same row again", "en")] * 9]
    assert len(check(spark, rows, 4, 1000)) > 50
    # With few wanted phrases the bar rises early, and most pairs are never extended.
    check(spark, rows, 3, 5)


def test_a_long_text_is_read_whole(spark):
    # Longer than what is split at a time, so some phrases span two slices.
    assert check(spark, [("left over there " * 100_000, "en"), ("y" * 100_000, "en")], 99_990, 10)


def test_no_phrases(spark):
    assert check(spark, [], 30, 10) == []
    assert check(spark, [(None, None), ("one", "en")], 30, 10) == []


def test_large_rows_are_stored_a_few_at_a_time(spark):
    """A task that writes or reads such rows never holds all of them."""
    digests = "array_join(transform(sequence(1, 60000), x -> sha2(concat(id, '-', x), 256)), '')"
    stored = write_and_read(spark.range(0, 12, 1, 1).selectExpr(f"{digests} as block"), "large_rows", large_rows=True)
    assert stored.where("length(block) = 64 * 60000").count() == 12
    path, = stored.inputFiles()
    parts = pq.ParquetFile(urlparse(path).path).metadata
    assert max(parts.row_group(i).total_byte_size for i in range(parts.num_row_groups)) < 24_000_000

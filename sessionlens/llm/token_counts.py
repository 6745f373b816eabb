"""Token counts of whole texts by a sentencepiece model, without returning the tokens.

Texts reach the library in calls of about equal bytes. Long texts are cut where
a single space separates two letters or digits: no piece of the vocabulary
spans such a place, and the space is what the library puts before every text,
so the parts' counts add up to the whole text's.

Null counts as the empty text, which has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters from which a text is cut, and the bytes handed to the library in one call.
PART_CHARS = 1 << 16
CALL_BYTES = 1 << 20


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Parts of at least ``part_chars`` characters that encode independently."""
    start = 0
    at = text.find(" ", part_chars)
    while at >= 0:
        if text[at - 1].isalnum() and text[at + 1:at + 2].isalnum():
            yield text[start:at]
            start = at + 1
            at = text.find(" ", start + part_chars)
        else:
            at = text.find(" ", at + 1)
    yield text[start:]


def can_split(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece has a space mark after another character."""
    return not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.vocab_size()))


def count_tokens(text: Column, model_file: str) -> Column:
    """Number of tokens of each text, without begin and end tokens."""
    with open(model_file, "rb") as f:
        proto = f.read()

    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        part_chars = PART_CHARS if can_split(model) else 1 << 62
        for texts in batches:
            counts = [0] * len(texts)
            rows, parts, waiting = [], [], 0
            for row, value in enumerate(texts):
                for part in safe_parts(value.as_py() or "", part_chars):
                    rows.append(row)
                    parts.append(part)
                    waiting += len(part)
                    if waiting >= CALL_BYTES:
                        _add(model, counts, rows, parts)
                        rows, parts, waiting = [], [], 0
            _add(model, counts, rows, parts)
            yield pa.array(counts, pa.int64())

    return run(text)


def _add(model: sentencepiece.SentencePieceProcessor, counts: list[int], rows: list[int], parts: list[str]) -> None:
    for row, ids in zip(rows, model.encode(parts, num_threads=1), strict=True):
        counts[row] += len(ids)

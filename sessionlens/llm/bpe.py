"""Byte-pair encoding of whole texts by traversing a trie of their distinct words.

The last token of a word's prefix depends only on that prefix: of the tokens
that end there, exactly one stays unmerged after the last token of what stands
before it. Distinct words in sorted order are a trie in depth-first order, so
the last tokens along the current path are kept, and a word only computes those
beyond the prefix it shares with its neighbour.

For vocabulary files whose words end in a suffix such as ``</w>``: text is
brought to NFC and lower case and split by the file's pattern; strings of the
file's added tokens in a text become those tokens. Null counts as empty. Pieces
beyond Latin letters and common signs are brought to words by the tokenizers
library, whose Unicode tables may be older or newer than Python's.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm.batches import return_memory

#: Characters of text whose words are looked up together, the words remembered between them, and texts decoded together.
BLOCK_CHARS = 1 << 20
REMEMBERED_WORDS = 600_000
DECODED_ROWS = 500
#: White space as Unicode defines it, for patterns written as \s.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_SPACE = regex.compile(f"[^{WHITE_SPACE}]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Code points whose properties have long been settled.
SETTLED = regex.compile(r"[\x00-\u024f\u2010-\u2027]*")
NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sizes_by_end(tokens: dict[bytes, int]) -> dict[bytes, tuple[int, ...]]:
    """Lengths of the tokens that a text may end in, longest first, by its last three bytes.

    Without an entry for three bytes, that for the last two holds, then that for the last one.
    """
    longer: dict[bytes, set[int]] = {}
    for token in tokens:
        longer.setdefault(token[-3:], set()).add(len(token))
    return {end: tuple(sorted(sizes.union(*(longer.get(end[k:], ()) for k in range(1, len(end)))), reverse=True))
            for end, sizes in longer.items()}


def token_texts(definition: str) -> np.ndarray:
    """Text of every token id of a tokenizer file."""
    spec = json.loads(definition)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = np.full(max(tokens.values()) + 1, "", dtype=object)
    for token, i in tokens.items():
        texts[i] = token
    return texts


class Vocabulary:
    """Tokens, merges and patterns of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        ids, symbols = model["vocab"], byte_symbols()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in ids.items():
            ends = token.endswith(suffix) and token != suffix
            body = token.removesuffix(suffix) if ends else token
            if all(c in symbols for c in body):
                (self.final if ends else self.inner)[bytes(symbols[c] for c in body)] = i
        self.inner_sizes, self.final_sizes = map(sizes_by_end, (self.inner, self.final))
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = dict.fromkeys(ids.values(), -1)
        for rank, (a, b) in enumerate(model["merges"]):
            pair = ids[a], ids[b]
            self.rank[pair], self.halves[ids[a + b]], self.made[ids[a + b]] = rank, pair, rank
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {content: np.int32(i).tobytes() for content, i in added.items()}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE_SPACE))
        self.library = Tokenizer.from_str(definition)
        self.symbols = symbols
        self._apart: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what encoding their joined text gives."""
        known = self._apart.get((left, right))
        if known is None:
            if 2 * len(self._apart) > REMEMBERED_WORDS:
                self._apart.clear()
            known = self._apart[left, right] = self._compare(left, right)
        return known

    def _compare(self, a: int, b: int) -> bool:
        """Undo merges, latest first; the pair at the border must at no time have been the next to merge."""
        a_merged = b_merged = NEVER
        while True:
            rank = self.rank.get((a, b), NEVER)
            if rank < a_merged and rank <= b_merged and rank != NEVER:
                return False
            a_made, b_made = self.made[a], self.made[b]
            if a_made == b_made == -1:
                return True
            if a_made > b_made:
                a_merged, a = a_made, self.halves[a][1]
            else:
                b_merged, b = b_made, self.halves[b][0]

    def encode_words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its token ids as 32-bit integers, sharing the work for common prefixes."""
        path = b""
        tokens: list[int] = [-1]  # the last token of each prefix of the path, and where that token starts
        starts: list[int] = [0]
        for word in sorted(words):  # in the order of their bytes, too
            data = word.encode("utf-8", "surrogatepass")
            shared, most = 0, min(len(path), len(data) - 1)
            while shared < most and path[shared] == data[shared]:
                shared += 1
            del tokens[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(data)):
                self._extend(self.inner, self.inner_sizes, data, end, tokens, starts)
            path = data[:-1]
            self._extend(self.final, self.final_sizes, data, len(data), tokens, starts)
            ids, end = [], len(data)
            while end:
                ids.append(tokens[end])
                end = starts[end]
            tokens.pop()
            starts.pop()
            yield word, array("i", ids[::-1]).tobytes()

    def _extend(self, vocabulary: dict[bytes, int], sizes: dict[bytes, list[int]], data: bytes, end: int,
                tokens: list[int], starts: list[int]) -> None:
        """Append the last token of ``data[:end]``."""
        for size in (sizes.get(data[max(0, end - 3):end]) or sizes.get(data[max(0, end - 2):end])
                     or sizes.get(data[end - 1:end], ())):
            start = end - size
            if start >= 0:
                token = vocabulary.get(data[start:end])
                if token is not None:
                    apart = not start or self._apart.get((tokens[start], token))
                    if apart or apart is None and self.stays_apart(tokens[start], token):
                        tokens.append(token)
                        starts.append(start)
                        return
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def split(self, chunk: str) -> list[str]:
        """Words of a piece of text without added tokens."""
        if not SETTLED.fullmatch(chunk):
            words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))
            return [bytes(map(self.symbols.__getitem__, w)).decode("utf-8", "surrogatepass") for w, _ in words]
        # A capital sigma has one lower-case form here, wherever it stands.
        return self.words.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())

    def chunks(self, text: str) -> list[str]:
        """Pieces between white space, and added tokens, in order: no word spans two of them."""
        # str.split also cuts at four control characters that are no white space here.
        cut = NOT_SPACE.findall if SEPARATORS.search(text) else str.split
        if not self.at_added.search(text):
            return cut(text)
        return [c for i, part in enumerate(self.at_added.split(text)) for c in ([part] if i % 2 else cut(part))]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as 32-bit integers."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known = self._known
        known.update(self.added)
        chunked = [self.chunks(t) for t in texts]
        new = {c: self.split(c) for c in set(chain.from_iterable(chunked)).difference(known)}
        ids = dict(self.encode_words({w for words in new.values() for w in words}))
        for chunk, words in new.items():
            known[chunk] = b"".join(map(ids.__getitem__, words))
        for chunks in chunked:
            yield b"".join(map(known.__getitem__, chunks))


def _load(definition: str) -> Vocabulary:
    """The vocabulary, kept with its words by a worker process for its next tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(definition)
    return _LOADED[key]


_LOADED: dict[int, Vocabulary] = {}


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Token ids of each text, some texts at a time."""
    ids: list[bytes] = []
    block, chars = [], 0
    for value in texts:
        block.append(value.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            ids += vocabulary.encode(block)
            block, chars = [], 0
    ids += vocabulary.encode(block)
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decode(texts: np.ndarray, sequences: pa.Array) -> pa.Array:
    """Text of each id sequence, in parts, so that the joined texts are not all held twice."""
    parts = [pa.array([None if not s.is_valid else " ".join(texts[s.values.to_numpy()])
                       for s in sequences[k:k + DECODED_ROWS]], pa.string())
             for k in range(0, len(sequences), DECODED_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each whole text, as an array of integers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(definition)
        for texts in batches:
            yield _encode(vocabulary, texts)

    return run(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Text of each id sequence: the tokens' own texts, joined by spaces, as a file without a decoder gives."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = token_texts(definition)
        for sequences in batches:
            yield _decode(texts, sequences)

    return run(ids)


def encode_and_decode(text: Column, tokenizer_file: str) -> Column:
    """``ids`` and ``decoded`` of each text, as by ``encode`` and ``decode`` but in one Python process."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, spelled = _load(definition), token_texts(definition)
        for texts in batches:
            ids = _encode(vocabulary, texts)
            return_memory()
            yield pa.StructArray.from_arrays([ids, _decode(spelled, ids)], ["ids", "decoded"])

    return run(text)

"""Re-Pair grammars over sequences of ids: frequent neighbours become one new symbol, again and again.

A rule stands for two symbols, each an id or an earlier rule. Each round counts
all neighbouring pairs, replaces the frequent ones together, more frequent ones
first where pairs overlap, and ends when a round would shorten the sequence by
little. The length of every rule's expansion is known, so that any part can be
decoded without what stands before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Occurrences that a pair needs, and the share of its symbols that a further round must save.
LEAST_PAIRS, LEAST_GAIN = 16, 0.02
BUCKET_BITS = 17


def _buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint32(0x9E3779B1) + right) * np.uint32(0x85EBCA77)
    return mixed >> np.uint32(32 - BUCKET_BITS)


def _halves(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)


def _frequent(pairs: np.ndarray) -> np.ndarray:
    """Distinct pairs that occur often enough, rarest first, and equally frequent ones in a mixed order.

    In order of their ids, the pairs along a repeated passage would each give way to the next one.
    """
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
    counts = np.diff(starts, append=len(ordered))
    often = np.flatnonzero(counts >= LEAST_PAIRS)
    frequent = ordered[starts[often]]
    return frequent[np.lexsort([_buckets(*_halves(frequent)), counts[often]])]


def _every_other(at: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave out every second occurrence in runs of one pair that overlaps itself."""
    same = np.concatenate([[False], (np.diff(at) == 1) & (np.diff(rank) == 0)])[:len(at)]
    if not same.any():
        return at, rank
    place = np.arange(len(at))
    kept = (place - np.maximum.accumulate(np.where(same, 0, place))) % 2 == 0
    return at[kept], rank[kept]


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols; those from ``first_rule`` on are rules, whose two symbols stand in ``rules``."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first_rule: int

    @classmethod
    def build(cls, ids: np.ndarray, first_rule: int) -> Grammar:
        """The grammar of 32-bit ids below ``first_rule``."""
        seq = ids.astype(np.uint32)
        rules, lengths = [np.empty(0, np.uint64)], np.ones(first_rule, np.uint32)
        table = np.zeros(1 << BUCKET_BITS, np.int64)
        while len(seq) > 1:
            bucket = _buckets(seq[:-1], seq[1:])
            at = np.flatnonzero((np.bincount(bucket, minlength=len(table)) >= LEAST_PAIRS)[bucket])
            pairs = (seq[at].astype(np.uint64) << np.uint64(32)) | seq[at + 1]
            frequent = _frequent(pairs)
            if not len(frequent):
                break
            # Of pairs that share a bucket the most frequent one stays; the others wait for the next round.
            table[_buckets(*_halves(frequent))] = np.arange(len(frequent))
            rank = table[bucket[at]]
            found = (rank < len(frequent)) & (frequent[np.minimum(rank, len(frequent) - 1)] == pairs)
            at, rank = _every_other(at[found], rank[found])
            touching, rising = np.diff(at) == 1, np.diff(rank) > 0
            beaten = np.zeros(len(at), bool)
            beaten[:-1] |= touching & rising
            beaten[1:] |= touching & ~rising
            at, rank = at[~beaten], rank[~beaten]
            used = np.bincount(rank, minlength=len(frequent)) >= LEAST_PAIRS
            at, rank = at[used[rank]], rank[used[rank]]
            if len(at) <= LEAST_GAIN * len(seq):
                break
            left, right = _halves(frequent[used])
            seq[at] = (len(lengths) + np.cumsum(used) - 1)[rank]
            seq = np.delete(seq, at + 1)
            rules.append(frequent[used])
            lengths = np.append(lengths, lengths[left] + lengths[right])
        return cls(seq, np.concatenate(rules), lengths[first_rule:], first_rule)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, decoding only the symbols that cover them."""
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        ends = np.cumsum(sizes[self.symbols])
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop)
        symbols = self.symbols[first:last + 1].astype(np.int64)
        begin = int(ends[first]) - int(sizes[symbols[0]])
        at = ends[first:last + 1] - sizes[symbols] - begin
        ids = np.empty(int(ends[last]) - begin, np.uint32)
        left, right = (x.astype(np.int64) for x in _halves(self.rules))
        while len(symbols):
            plain = symbols < self.first_rule
            ids[at[plain]] = symbols[plain]
            rule, at = symbols[~plain] - self.first_rule, at[~plain]
            symbols = np.concatenate([left[rule], right[rule]])
            at = np.concatenate([at, at + sizes[left[rule]]])
        return ids[start - begin:stop - begin]

"""A byte-level language model by prediction by partial matching (PPM), in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cellgauge.llm.words import LOWER_BYTES, mix, word_bounds

# A context is up to so many bytes; with the byte that follows it fits into 64 bits.
ORDER = 6
END = 10  # stands for the end of a text, and before its beginning
_NONE = np.uint64(2**64 - 1)


def normal_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as their lower-cased words with one space between, ended by END.

    Returns all bytes, with ORDER times END before the first text, and where each text begins.
    """
    starts, ends = word_bounds(data, offsets)
    word = np.zeros(len(data) + 1, dtype=np.int8)
    word[starts] += 1
    word[ends] -= 1
    keep = np.cumsum(word[:-1], dtype=np.int8).astype(bool)
    # A word is followed by one more byte: a space, or END after a text's last word.
    lengths = ends - starts
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    places = np.cumsum(lengths + 1)
    texts = np.arange(len(counts))
    # Texts without words still have their END.
    empties = np.concatenate(([0], np.cumsum(counts == 0)))
    shift = np.repeat(empties[:-1], counts)
    total = int(lengths.sum()) + len(starts) + int(empties[-1])
    out = np.full(ORDER + total, 32, dtype=np.uint8)
    begin = places - lengths - 1 + shift
    inside = np.repeat(begin - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) if len(starts) else np.zeros(0, int)
    out[ORDER + np.arange(int(lengths.sum())) + inside] = LOWER_BYTES[data[keep]]
    stops = np.concatenate(([0], places))[first] + empties
    out[:ORDER] = END
    out[ORDER + stops[1:][texts] - 1] = END
    return out, stops


def grams(text: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For each byte after the first ORDER ones: itself as the lowest byte, the ones before it above.

    Bytes before a text's beginning count as END.
    """
    size = len(text) - ORDER
    packed = np.zeros(size, dtype=np.uint64)
    for back in range(ORDER, -1, -1):
        column = text[ORDER - back:ORDER - back + size]
        if back:
            column = column.copy()
            for k in range(back):  # the first bytes of each text look back past its beginning
                at = stops[:-1] + k
                column[at[at < stops[1:]]] = END
        packed = (packed << np.uint64(8)) | column
    return packed


class KeyTable:
    """A compact table from different 64-bit keys to their row numbers, probed for many keys at once."""

    def __init__(self, keys: np.ndarray):
        bits = max(int(np.ceil(np.log2(len(keys) + 1))), 4)
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.shift = np.uint64(64 - bits)
        # In order of the hashes; the last entry stands for no key.
        self.hashes = np.append(hashes[order], _NONE)
        self.rows = np.append(order, -1).astype(np.int32)
        self.starts = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, -1 where it has none."""
        hashes = mix(keys)
        at = self.starts[(hashes >> self.shift).astype(np.int64)]
        found = self.hashes[at]
        left = np.flatnonzero(found < hashes)
        while len(left):
            at[left] += 1
            found[left] = self.hashes[at[left]]
            left = left[found[left] < hashes[left]]
        return np.where(found == hashes, self.rows[at], -1)


@dataclass
class _Level:
    """Contexts of one length in the trie, and the bytes seen after them."""

    edges: KeyTable         # context and byte
    counts: np.ndarray    # how often the byte followed
    fresh: np.ndarray     # log-probability of the edge when matching starts at this context
    contexts: KeyTable
    total: np.ndarray     # how often any byte followed
    escape: np.ndarray    # what part of that goes to the escape: half the number of different bytes
    below_total: np.ndarray   # the same two of the next shorter context, without this one's bytes
    below_escape: np.ndarray


class PartialMatchingModel:
    """A trie of byte contexts with the counts of the bytes that follow them.

    A byte's probability comes from the longest known context that has been followed by it.  At each
    context, every different byte seen there gives half a count to the escape to the next shorter one
    (PPM method D); bytes of the longer context are excluded below it.
    """

    def __init__(self, grams_: np.ndarray, counts: np.ndarray, orders: np.ndarray):
        """``grams_`` are contexts with the following byte lowest, ``orders`` the contexts' lengths.

        Each gram of an order needs its shorter forms in all lower orders.
        """
        self.levels: list[_Level] = []
        for order in range(ORDER + 1):
            at = np.flatnonzero(orders == order)
            at = at[np.argsort(grams_[at])]
            keys, n = grams_[at], counts[at].astype(float)
            contexts, context = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.bincount(context, n, len(contexts))
            escape = np.bincount(context, minlength=len(contexts)) / 2
            below_total = below_escape = np.zeros(len(contexts))
            if order:
                shorter = self.levels[-1]
                keep = np.uint64((1 << 8 * order) - 1)
                same = shorter.counts[shorter.edges.find(keys & keep)]
                parent = shorter.contexts.find(contexts & (keep >> np.uint64(8)))
                below_total = shorter.total[parent] - np.bincount(context, same, len(contexts))
                below_escape = shorter.escape[parent] - escape
            self.levels.append(_Level(KeyTable(keys), n, np.log((n - 0.5) / total[context]), KeyTable(contexts),
                                      total, escape, below_total, below_escape))

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each gram's last byte after the bytes before it."""
        top = self.levels[ORDER]
        row = top.edges.find(packed)
        result = np.where(row >= 0, top.fresh[row] if len(top.fresh) else 0.0, 0.0)
        left = np.flatnonzero(row < 0)
        total, escape = np.full(len(left), -1.0), np.zeros(len(left))  # -1: no context known yet
        for order in range(ORDER, -1, -1):
            level, keep = self.levels[order], np.uint64((1 << 8 * (order + 1)) - 1)
            keys = packed[left] & keep
            context = level.contexts.find(keys >> np.uint64(8))
            known = context >= 0
            start = known & (total < 0)
            total[start], escape[start] = level.total[context[start]], level.escape[context[start]]
            row = level.edges.find(keys) if order < ORDER else np.full(len(left), -1)
            hit = row >= 0
            result[left[hit]] += np.log((level.counts[row[hit]] - 0.5) / total[hit])
            out = ~hit & known & (total > 0)
            result[left[out]] += np.log(escape[out] / total[out])
            total[known], escape[known] = level.below_total[context[known]], level.below_escape[context[known]]
            left, total, escape = left[~hit], total[~hit], escape[~hit]
        # Bytes never seen share what is left evenly.
        unseen = 256.0 - len(self.levels[0].counts)
        result[left] -= np.log(unseen)
        return result

"""Words and word shingles of whole texts, hashed in bulk with numpy.

A word is a run of characters other than space and the control characters 0x09
to 0x0D, with A-Z lower-cased.  A shingle is five consecutive words; a text with
one to four words has its whole word sequence as its only shingle.  Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
# A-Z in lower case, all other bytes as they are.
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_POSITIONS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch whose texts hold about ``limit`` bytes, one longer text at least.

    Yields the rows, all their UTF-8 bytes, and where each text begins and the last one ends.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of all texts starts and ends (exclusive); a text's end also ends a word."""
    space = separators[data]
    opens = ~space
    opens[1:] &= space[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    opens[inner] = ~space[inner]
    closes = ~space
    closes[:-1] &= space[1:]
    inner = offsets[1:][offsets[1:] > 0] - 1
    closes[inner] = ~space[inner]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (and the end).

    ``separators`` tells for each of the 256 byte values whether it parts words.
    """
    starts, ends = word_bounds(data, offsets, separators)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):  # pieces of whole words keep the tables of powers small
        upto = max(int(np.searchsorted(ends, starts[done] + PIECE_BYTES)), done + 1)
        begin, end = starts[done], ends[upto - 1]
        powers = _powers(end - begin)
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin:end]] * powers[0][:end - begin], out=sums[1:])
        at, to = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = mix((sums[to] - sums[at]) * powers[1][at])
        done = upto
    return hashes, np.searchsorted(starts, offsets)


_tables: list[np.ndarray] = []


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _tables or len(_tables[0]) < length:
        size = max(int(length), PIECE_BYTES)
        _tables[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _tables.append(np.multiply.accumulate(factors))
    return _tables[0], _tables[1]


def hash_shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's hashes begin."""
    lengths = np.diff(first)
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    widths = np.repeat(np.minimum(lengths, SHINGLE_WORDS), counts)
    sums = widths.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += np.where(widths > k, words[np.minimum(at + k, max(len(words) - 1, 0))], np.uint64(0)) * _POSITIONS[k]
    sums = mix(sums)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        sums[a:b].sort()
    new = np.ones(len(sums), dtype=bool)
    new[1:] = sums[1:] != sums[:-1]
    new[begins[:-1][counts > 0]] = True
    return sums[new], np.concatenate(([0], np.cumsum(new)))[begins]

"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at the same byte, the text is
parted into groups, each with as few tokens of either as possible, and the two tokens are linked.
Finding the shared ends is a merge of two sorted lists.  It is cut into pieces of equal work: a binary
search on each diagonal of the merge finds how far either list has got.  The pieces are merged on their
own, and where a cut parts two equal ends, they are put together again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellgauge.llm.byte_pairs import PIECES, VOCABULARY_FILE, BytePairTokenizer
from cellgauge.llm.lineage import store
from cellgauge.llm.words import text_slices
from cellgauge.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# So many ends of either list are merged in one piece.
WORK = 1 << 14
# tiktoken can't split texts with much longer runs of white space.
_LONG_SPACE = re.compile(r"\s{1000}")


def merge_cuts(left: np.ndarray, right: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two ascending lists into pieces of ``work`` items.

    Returns how many items of either list come before each cut, from the beginning to the end.  Of equal
    items, those of ``left`` come first.
    """
    total = len(left) + len(right)
    diagonals = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(diagonals - len(right), 0), np.minimum(diagonals, len(left))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = left[middle] <= right[diagonals[open_] - 1 - middle]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low, diagonals - low


def shared_ends(left: np.ndarray, right: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Where two strictly ascending lists have equal items: their indices in either, ascending."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for (a, b), (c, d) in pairwise(zip(*merge_cuts(left, right, work))):
        if 0 < a and b < len(right) and left[a - 1] == right[b]:  # the cut before this piece parts them
            found.append((np.array([a - 1]), np.array([b])))
        at = np.searchsorted(right[b:d], left[a:c])
        inside = np.flatnonzero(at < d - b)
        equal = inside[right[b + at[inside]] == left[a + inside]]
        found.append((a + equal, b + at[equal]))
    return tuple(map(np.concatenate, zip(*found)))


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_pairs: str, pieces: bytes):
        """``byte_pairs`` is the content of a tokenizers JSON file, ``pieces`` that of a model file."""
        file = BytePairTokenizer(byte_pairs)
        special = set(file.special.values())
        ranks = {token: i for i, token in file.token_bytes.items() if i not in special}
        self.fast = tiktoken.Encoding("byte pairs", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(byte_pairs)
        self.exact.encode_special_tokens = True
        self.a_bytes = [file.token_bytes.get(i, b"") for i in range(max(file.token_bytes) + 1)]
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.vocab_size())))]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of A for each text with a space before it, and those of B; none where their bytes differ."""
        results, nothing = [], (np.zeros(0, np.int64),) * 2
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            spaced = f" {text}"
            if _LONG_SPACE.search(spaced):
                a = self.exact.encode(spaced, add_special_tokens=False).ids
            else:
                a = self.fast.encode_ordinary(spaced)
            whole = spaced.encode()
            same = text and all(b"".join(map(table.__getitem__, ids)) == whole
                                for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            results.append((np.array(a), np.array(b)) if same else nothing)
        return results


@dataclass
class Alignment:
    """The tokens of several texts, and after how many of either each group ends."""

    a: np.ndarray
    b: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray
    # How many tokens of either, and how many groups, come before each text; the last entries are the totals.
    a_first: np.ndarray
    b_first: np.ndarray
    first: np.ndarray


def align(tokenizers: TokenizerPair, texts: list[str]) -> Alignment:
    """Encode texts with both tokenizers and cut them into groups, all texts in one merge."""
    encoded = tokenizers.encode(texts)
    a, b = (np.concatenate(ids) for ids in zip(*encoded))
    a_first, b_first = (np.concatenate(([0], np.cumsum(list(map(len, ids))))) for ids in zip(*encoded))
    # Both have the same bytes, so the texts lie one after the other in either list of ends.
    a_at, b_at = shared_ends(np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b]))
    return Alignment(a, b, a_at + 1, b_at + 1, a_first, b_first, np.searchsorted(a_at, a_first))


_loaded: dict[int, TokenizerPair] = {}


def _tokenizers(files: Broadcast) -> TokenizerPair:
    """The tokenizers of this process, built on first use."""
    key = hash(files.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TokenizerPair(*files.value)
    return _loaded[key]


def _map_alignments(documents: DataFrame, byte_pair_file: str | None, piece_file: str | None, schema: str,
                    columns: Callable[[TokenizerPair, Alignment], list[pa.Array]]) -> DataFrame:
    """Replace the text of documents (id, text) by columns computed from the alignments of slices of them."""
    byte_pair_file = byte_pair_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    with open(byte_pair_file, encoding="utf-8") as byte_pairs, open(piece_file, "rb") as pieces:
        files = documents.sparkSession.sparkContext.broadcast((byte_pairs.read(), pieces.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                tokenizers = _tokenizers(files)
                found = align(tokenizers, [text or "" for text in rows.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), *columns(tokenizers, found)], ["id", *[part.split(" ")[0] for part in schema.split(", ")]])

    return documents.mapInArrow(run, f"id {documents.schema['id'].dataType.simpleString()}, {schema}")


def _lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def align_tokens(documents: DataFrame, byte_pair_file: str | None = None, piece_file: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text with two tokenizers and align their tokens.

    A is a byte-level BPE file of the tokenizers library and gets the text with a space before it; B is a
    sentencepiece model, which adds the space itself.  Both lie on the Spark driver's disk; by default they
    are those of the folder that TOKENIZER_DIR names.  Strings of special tokens are plain text.

    Returns a row for each input row: the id, a_ids and b_ids, and after how many of them each group ends
    (a_stops, b_stops).  All are empty for null and empty texts and for texts that B changes.
    """
    def arrays(_: TokenizerPair, found: Alignment) -> list[pa.Array]:
        groups = np.diff(found.first)
        return [_lists(found.a_first, found.a.astype(np.int32)), _lists(found.b_first, found.b.astype(np.int32)),
                _lists(found.first, (found.a_stops - np.repeat(found.a_first[:-1], groups)).astype(np.int32)),
                _lists(found.first, (found.b_stops - np.repeat(found.b_first[:-1], groups)).astype(np.int32))]

    return _map_alignments(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), byte_pair_file, piece_file,
        "a_ids array<int>, b_ids array<int>, a_stops array<int>, b_stops array<int>", arrays).withColumnRenamed("id", id_column)


def _digests(tokenizers: TokenizerPair, found: Alignment) -> list[str]:
    """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids; '' without tokens."""
    a_total, b_total = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
    if not hasattr(tokenizers, "written"):
        tokenizers.written = [f"{i}{mark}" for total, marks in ((a_total, ",|"), (b_total, ",;"))
                              for mark in marks for i in range(total)]
    # Each group's tokens of A come first.  Its last token of either has another mark after it.
    a_last, b_last = np.zeros(len(found.a), bool), np.zeros(len(found.b), bool)
    a_last[found.a_stops - 1] = b_last[found.b_stops - 1] = True
    order = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    a_counts, b_counts = np.diff(found.a_stops, prepend=0), np.diff(found.b_stops, prepend=0)
    order[np.arange(len(found.a)) + np.repeat(found.b_stops - b_counts, a_counts)] = found.a + a_total * a_last
    order[np.arange(len(found.b)) + np.repeat(found.a_stops, b_counts)] = 2 * a_total + found.b + b_total * b_last
    written = list(map(tokenizers.written.__getitem__, order.tolist()))
    return [sha256("".join(written[i:j])[:-1].encode()).hexdigest() if i < j else ""
            for i, j in pairwise((found.a_first + found.b_first).tolist())]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked, for each task."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
        pairs, at = np.unique(np.concatenate((pairs, new)), return_inverse=True)
        counts = np.bincount(at, np.concatenate((counts, times)), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def alignment_statistics(documents: DataFrame, byte_pair_file: str | None = None, piece_file: str | None = None,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align each text's tokens as ``align_tokens`` does, and tell how usual its links are in all texts.

    Returns a row for each input row: the id, n_a, n_b, n_groups, n_links, n_best (links to the token of A
    that is linked most often with that of B in all texts, ties included), count_sum (how often the pairs of
    its links are linked in all texts, summed over its links) and groups_sha256.
    """
    def columns(tokenizers: TokenizerPair, found: Alignment) -> list[pa.Array]:
        links = found.a[found.a_stops - 1] << 32 | found.b[found.b_stops - 1]
        return [pa.array(np.diff(found.a_first)), pa.array(np.diff(found.b_first)),
                pa.array(_digests(tokenizers, found)), _lists(found.first, links)]

    aligned = store(_map_alignments(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), byte_pair_file, piece_file,
        "n_a long, n_b long, groups_sha256 string, links array<long>", columns))
    # Of two linked tokens, one's bytes end with the other's.  So the different pairs are at most as many
    # as the bytes of all tokens in both vocabularies, however many texts there are.
    counts = (aligned.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .orderBy("pair").toArrow())
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, n)
    shared = documents.sparkSession.sparkContext.broadcast((pairs, n, n == highest[pairs & 0xFFFFFFFF]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            first = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[at], dtype=np.int64)))[first]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in ("id", "n_a", "n_b")], *map(pa.array, (np.diff(first), np.diff(first), *sums)),
                 batch.column("groups_sha256")],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(
        rate, f"id {aligned.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "n_best long, count_sum long, groups_sha256 string").withColumnRenamed("id", id_column)


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers align in all documents."""
    return alignment_statistics(read_table(spark, tables, "documents"))

"""Alignment of two tokenizers' tokens, against the tokenizers' own libraries and plain Python."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cellgauge.llm.byte_pairs import VOCABULARY_FILE, BytePairTokenizer
from cellgauge.llm.token_alignment import PIECE_MODEL_FILE, align_tokens, alignment_statistics, merge_cuts, shared_ends

TEXTS = ["Hello  world's\n\n end ", "ÄÖ 中文 ՘ \U00010940 1234 \U0001f600", "a<|endoftext|>b <s> </s> <unk> <0x41>", "x" * 3000,
         "", None, " ", "\x00\t\x1c ▁ y", " " * 5000 + "z", "Hello  world's\n\n end ", "one two three " * 9000]
SCHEMA = "doc_id long, text string, id string, links long"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, VOCABULARY_FILE), os.path.join(folder, PIECE_MODEL_FILE)


def expected(files, texts):
    """For each text, its groups as pairs of id lists."""
    library, own = Tokenizer.from_file(files[0]), BytePairTokenizer(open(files[0], encoding="utf-8").read())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    results = []
    for text in texts:
        groups, whole = [], f" {text}".encode()
        a = [(i, own.token_bytes[i]) for i in library.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        if text and b"".join(part for _, part in a) == b"".join(part for _, part in b) == whole:
            a.reverse()
            b.reverse()
            while a:
                group, a_end, b_end = ([], []), 0, 0
                while not group[0] or a_end != b_end:
                    if a_end <= b_end:
                        token, part = a.pop()
                        group[0].append(token)
                        a_end += len(part)
                    else:
                        token, part = b.pop()
                        group[1].append(token)
                        b_end += len(part)
                groups.append(group)
        results.append(groups)
    return results


def test_groups_and_link_counts(spark, files):
    table = spark.createDataFrame([(i, text, "x", 3) for i, text in enumerate(TEXTS)], SCHEMA)
    groups = expected(files, TEXTS)
    for row in align_tokens(table).collect():
        bounds = zip([0, *row.a_stops], row.a_stops, [0, *row.b_stops], row.b_stops)
        assert [(row.a_ids[a:c], row.b_ids[b:d]) for a, c, b, d in bounds] == groups[row.doc_id]
    assert sum(map(bool, groups)) >= 8

    links = [[(a[-1], b[-1]) for a, b in text] for text in groups]
    counts = Counter(link for text in links for link in text)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in alignment_statistics(table).collect():
        text, found = groups[row.doc_id], links[row.doc_id]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), len(found),
            sum(counts[link] == best[link[1]] for link in found), sum(counts[link] for link in found),
            sha256(written.encode()).hexdigest() if text else "")


def test_texts_without_tokens(spark):
    assert alignment_statistics(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, None, "x", 1), (5, "", "x", 1)], SCHEMA)
    assert {tuple(row) for row in alignment_statistics(rows).collect()} == {(None, *[0] * 6, ""), (5, *[0] * 6, "")}


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_the_merge_find_all_shared_ends(work):
    source = np.random.default_rng(work)
    for size in (0, 1, 5, 300):
        left = np.unique(source.integers(0, 400, size))
        right = np.unique(source.integers(0, 400, 2 * size))
        i, j = shared_ends(left, right, work)
        assert left[i].tolist() == right[j].tolist() == sorted(set(left.tolist()) & set(right.tolist()))
        cuts = np.add(*merge_cuts(left, right, work))
        assert cuts[-1] == len(left) + len(right) and (np.diff(cuts)[:-1] == work).all()

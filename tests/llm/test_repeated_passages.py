"""Removal of repeated passages, against a count of all windows in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from cellgauge.llm import repeated_passages
from cellgauge.llm.repeated_passages import WINDOW, multikey_order, remove_repeated
from cellgauge.session import shared_folder

SCHEMA = "doc_id long, text string, id string, copy int, piece long"


def expected(rows):
    """(id, bytes, removed runs, kept bytes) of each row."""
    texts = [(i, (text or "").encode()) for i, text in rows]
    windows = Counter(data[at:at + WINDOW] for _, data in texts for at in range(len(data) - WINDOW + 1))
    results = []
    for i, data in texts:
        runs = []
        for at in range(len(data) - WINDOW + 1):
            if windows[data[at:at + WINDOW]] > 1:
                if runs and at <= runs[-1][1]:
                    runs[-1][1] = at + WINDOW
                else:
                    runs.append([at, at + WINDOW])
        kept, last = b"", 0
        for begin, end in runs:
            kept, last = kept + data[last:begin], end
        results.append((i, len(data), runs, kept + data[last:]))
    return sorted(results, key=repr)


def found(spark, rows):
    table = spark.createDataFrame([(i, text, "x", 5, 6) for i, text in rows], SCHEMA)
    return sorted(((r.doc_id, r.n_bytes, [list(run) for run in r.removed], bytes(r.kept))
                   for r in remove_repeated(table).collect()), key=repr)


def noise(source, size):
    return "".join(source.choice("abcdefghijklmnopqrstuvwxyz äß中") for _ in range(size))


def sample():
    source = random.Random(4)
    passages = [noise(source, size) for size in (150, 190, 200, 201, 260, 900)]
    rows = [(i, noise(source, source.randrange(300)) + source.choice(passages) + noise(source, source.randrange(300)))
            for i in range(60)]
    # Copies with an edit every few hundred bytes overlap in many ways.
    base = noise(source, 3000)
    for i in range(60, 75):
        copy = list(base)
        for _ in range(6):
            copy[source.randrange(3000)] = "#"
        rows.append((i, "".join(copy)[source.randrange(400):]))
    return rows + [
        (100, None), (101, ""), (102, "a" * 199), (103, "b" * 200), (104, "c" * 201), (105, "de" * 700),
        (106, base + " " + base), (107, rows[3][1]), (107, rows[3][1]), (107, "same id, other text"),
        (None, passages[5]), (None, noise(source, 250))]


def test_equals_a_count_of_all_windows(spark):
    rows = sample()
    assert found(spark, rows) == expected(rows)


def test_passages_are_found_across_buckets_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", 40)
    rows = sample() + [(200, "x" * 70_000 + "end"), (201, noise(random.Random(5), 80_000))]
    assert found(spark, rows) == expected(rows)


def test_a_table_without_repeats_stays_whole(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, "short"), (2, None)]) == [(1, 5, [], b"short"), (2, 0, [], b"")]


@pytest.mark.parametrize("different", [1, 3, 1000])
def test_multikey_order(different):
    source = np.random.default_rng(different)
    first, second = source.integers(0, different, 500, np.uint64), source.integers(0, 9, 500, np.uint64)
    order = multikey_order(first, second)
    assert sorted(order.tolist()) == list(range(500))
    pairs = list(zip(first[order].tolist(), second[order].tolist()))
    assert pairs == sorted(pairs)


def test_suffixes_take_less_room_than_the_texts(spark):
    """What is kept between the steps lies in the shared folder, and a corpus has a suffix for about 70 bytes."""
    def kept() -> int:
        folder = shared_folder(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    source = random.Random(3)
    rows = [(i, "".join(source.choices("abcdefgh", k=20_000))) for i in range(100)]
    before = kept()
    removed = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept() - before < 0.7 * 100 * 20_000
    assert removed.where("size(removed) > 0").count() == 0

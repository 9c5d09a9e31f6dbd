"""Operators held against plain computations of the same results on small made-up texts."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cellgauge.llm import decontamination, labelled, licences, partial_matching, sharding, toxicity
from cellgauge.sources.tables import read_table
from tests.llm.test_documents import table, words


def test_probabilities_of_all_next_bytes_add_up_to_one():
    data = " ".join(words(3, 200)).encode()
    seen = partial_matching.grams(*partial_matching.normal_bytes(np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    levels = [np.unique(seen & np.uint64(2 ** (8 * k + 8) - 1), return_counts=True) for k in range(partial_matching.ORDER + 1)]
    model = partial_matching.PartialMatchingModel(
        *map(np.concatenate, zip(*levels)), np.repeat(np.arange(len(levels)), [len(keys) for keys, _ in levels]))
    source = random.Random(1)
    contexts = [*source.sample((seen >> np.uint64(8)).tolist(), 40), *(source.getrandbits(48) for _ in range(20)),
                *((int(key) >> 8 & 0xFFFF) | source.getrandbits(32) << 16 for key in seen[:20])]
    for context in contexts:
        following = (np.uint64(context) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert np.exp(model.log_probabilities(following)).sum() == pytest.approx(1)


def leaks(rows, items):
    """Best similarity of each document and item over all windows as long as the item."""
    def shingles(text):
        return Counter(tuple(text[i:i + 5]) for i in range(len(text) - 4))

    found = {}
    for doc, text in rows:
        for item, wanted in items:
            text_words, item_words = (text or "").lower().split(), (wanted or "").lower().split()
            if len(item_words) < 5:
                continue
            b = shingles(item_words)
            for start in range(5 - len(item_words), max(len(text_words) - 4, 0)):
                a = shingles(text_words[max(start, 0):start + len(item_words)])
                similarity = (a & b).total() / (a | b).total()
                if similarity >= 0.75:
                    found[doc, item] = max(found.get((doc, item), 0), similarity)
    return found


def test_every_window_is_looked_at(spark):
    source, items = random.Random(3), [(i, " ".join(words(i, size))) for i, size in enumerate((5, 6, 12, 40, 41, 90))]
    items += [(90, items[3][1]), (91, None), (92, "four words are few")]
    rows = [(1000, None), (1001, ""), (1002, items[3][1] + " " + items[3][1])]
    rows += [(2000 + cut, " ".join(items[5][1].split()[cut:] + words(8, 30))) for cut in (10, 15, 20, 25)]
    for i in range(60):
        copy = source.choice(items[:6])[1].split()
        half = len(copy) // 2
        for _ in range(source.randrange(3)):
            copy[source.randrange(len(copy))] = "changed"
        if i % 3 == 0:
            copy = copy[half:] + copy[:half]
        rows.append((i, " ".join(words(100 + i, source.randrange(30)) + copy + words(200 + i, source.randrange(30)))))
    wanted = leaks(rows, items)
    assert any(doc % 3 == 0 and item == 3 or item == 4 for doc, item in wanted)
    found = decontamination.find_benchmark_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == pytest.approx(wanted)


def test_documents_that_share_an_id_are_compared_one_by_one(spark):
    item = words(1, 40)
    items = spark.createDataFrame([(5, " ".join(item)), (5, " ".join(words(2, 30)))], "item_id long, text string")
    apart = [(1, " ".join(item[:20])), (1, " ".join(item[20:])), (2, " ".join(words(2, 30))), (2, " ".join(words(2, 30)))]
    found = decontamination.find_benchmark_leaks(table(spark, apart), items).collect()
    assert [(r.doc_id, r.item_id, r.start_word) for r in found] == [(2, 5, 0)]


@pytest.mark.parametrize("width", [46, 60, 72, 79, 100])
def test_licences_at_any_line_width(spark, width):
    shortest = {}
    for r in licences.known_licences(spark).where("length(text) > 500").collect():
        shortest[r.license_id] = min(r.text, shortest.get(r.license_id, r.text), key=len)
    names, rows = sorted(shortest), []
    for i, name in enumerate(names):
        # Paragraphs that tell the copyright keep their lines.
        parts = [part if "copyright (c)" in part.lower() else textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False)
                 for part in shortest[name].split("\n\n")]
        rows.append((i, "Copyright (c) 2020 Some One\nCopyright 2021 <someone>\nAll rights reserved.\n\n" + "\n\n".join(parts)))
    found = licences.find_licences(table(spark, rows)).where("whole_text").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == list(enumerate(names))


def test_penalty_sums_all_swaps():
    lines = (("women", "men", "girls"), ("gay", "straight"))
    terms = np.sort(toxicity._hash_terms(["women", "girls", "gay", "vile"]))
    texts = [toxicity._hash_terms(text.split()) for text in ("women and men", "gay girls", "vile", "straight men")]
    at = {name: int(np.searchsorted(terms, toxicity._hash_terms([name])[0])) for name in ("women", "girls", "gay")}
    wanted = np.zeros((5, 5))
    # women+men become men+girls, then girls+women; girls become women or men; gay becomes straight and back; men become others.
    for change in ({"women": -1, "girls": 1}, {"girls": 1}, {"girls": -1, "women": 1}, {"girls": -1}, {"gay": -1}, {"gay": 1},
                   {"girls": 1}, {"women": 1}):
        row = np.zeros(5)
        for name, by in change.items():
            row[at[name]] = by
        wanted += np.outer(row, row)
    assert (toxicity._swap_products(texts, terms, lines) == wanted).all()


def test_toxicity_learns_from_no_held_out_label(spark, sf0001, tmp_path):
    documents, labels = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "labels")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    # Wrong labels of held-out documents change no score.
    labels.selectExpr("doc_id", "quality", "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet"))
    plain, other = (toxicity.document_toxicity(spark, folder).collect() for folder in (sf0001, str(tmp_path)))
    assert sorted(plain) == sorted(other) and len(plain) == documents.count()
    assert all(r.predicted == int(r.score >= 0.3) for r in plain)
    ids = {r.doc_id for r in documents.where(labelled.held_out(4, 2)).collect()}
    assert {r.doc_id for r in plain if r.held_out} == ids


def test_slots_are_claimed_in_turns(spark):
    names, size = ["a", "b", "c"], 7
    filled = sharding.fill_table(names, size)
    assert sorted(Counter(filled).values()) == [2, 2, 3] and len(filled) == size


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, sf0001):
    documents = read_table(spark, sf0001, "documents")
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == [*documents.columns, "token_ids"]
    kept = {r.doc_id for r in tokens.collect()}
    assert 0.5 * documents.count() < len(kept) < documents.count()
    docs, counts = documents, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        counts.append(docs.count())
        assert name == "tokens" or docs.columns == documents.columns
    assert counts == sorted(counts, reverse=True) and counts[0] < documents.count() and {r.doc_id for r in docs.collect()} == kept


def test_harmless_documents_stay_whole(spark):
    rows = [(1, "fine"), (2, "vile"), (None, None), (3, "fine " * 200_000), (2, "vile")]
    model = toxicity.ToxicityModel(toxicity._hash_terms(["vile"]), np.array([9.0]), -3.0)
    kept = toxicity.keep_harmless(table(spark, rows), model)
    assert kept.columns == table(spark, rows).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]

"""Text operators on small made-up tables with odd rows, against plain Python."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellgauge.llm import (byte_pairs, decontamination, labelled, language_model, licences, near_duplicates,
                           partial_matching, personal_data, quality, sharding, toxicity)
from cellgauge.sources.tables import read_table

SCHEMA = "doc_id long, text string, score double, id string, component long"


def table(spark, rows):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, 0.5, "x", 7) for i, text in rows], SCHEMA)


def words(seed, n):
    source = random.Random(seed)
    return [source.choice("abcdefghij") + str(source.randrange(400)) for _ in range(n)]


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    rows, source = [], random.Random(1)
    for group in range(12):
        base = words(group, 60)
        for _ in range(6):
            copy = list(base)
            for _ in range(source.randrange(5)):
                copy[source.randrange(60)] = f"new{source.randrange(10**6)}"
            rows.append((len(rows) * 3 + 5, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "two words"), (400, "Two WORDS"), (401, " ".join(words(0, 60))),
             (None, "two words"), (402, " ".join(words(99, 30_000)))]
    group = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if i is None or j is None or i >= j or group[i] == group[j]:
                    continue
                one, other = shingles(a), shingles(b)
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert [r.component_id for r in found if r.doc_id is None] == [None] and len(found) == len(rows)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id} == {i: len(shingles(t)) for i, t in rows if i}
    kept = near_duplicates.deduplicate(table(spark, rows + [(402, "repeated id")]))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").split(", ")
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(i for i, g in group.items() if i == g)


def test_large_index_entries_are_compared_in_parts(spark, monkeypatch):
    base, source, rows = words(5, 80), random.Random(2), []
    for i in range(60):
        copy = list(base)
        for _ in range(2):
            copy[source.randrange(80)] = f"new{i}x{source.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    found = []

    def pairs(entries, plain=near_duplicates._near_pairs):
        near = plain(entries.withColumn("component", F.col("id")))
        found.append(sorted((min(r), max(r)) for r in near.collect()))
        return near

    monkeypatch.setattr(near_duplicates, "_near_pairs", pairs)
    for rows_in_part in (2_000, 7):
        monkeypatch.setattr(near_duplicates, "PART_ROWS", rows_in_part)
        near_duplicates.near_duplicate_groups(table(spark, rows)).count()
    assert found[0] and found[0] == found[1] and len(set(found[0])) == len(found[0])


def test_empty_table(spark):
    empty = table(spark, [])
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert language_model.score_documents(empty, labelled.held_out(7, 1)).count() == 0
    assert byte_pairs.encode_documents(empty).count() == 0
    assert licences.find_licences(empty).count() == 0
    assert sharding.assign_shards(empty, "doc_id").count() == 0
    assert personal_data.personal_data_spans(empty, personal_data.fit_personal_data(empty)).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_leaks(empty, items).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(labelled.training_sample(empty, labels, "toxic", 9))
    assert toxicity.score_toxicity(empty, model).count() == 0
    trees = quality.fit_quality(labelled.training_sample(empty, labels, "quality", 9))
    assert [r.score for r in quality.score_quality(table(spark, [(1, None)]), trees).collect()] == [0.5]


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    texts = ["Hello  world's\n\n end ", "ÄÖ 中文 ՘ \U00010940 1234", "a<|endoftext|>b", "x" * 5000, "", None, "\t\x1c "]
    encoded = byte_pairs.encode_documents(table(spark, enumerate(texts)), path)
    decoded = {r.doc_id: r for r in byte_pairs.decode_documents(encoded.drop("text"), path).collect()}
    for i, text in enumerate(texts):
        assert decoded[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i].text == (text or "")


def test_scores_equal_a_plain_count(spark):
    rows = [(i, " ".join(words(i % 9, 40))) for i in range(30)] + [(50, None), (51, "Never SEEN"), (51, "Never SEEN")]
    found = language_model.score_documents(table(spark, rows), labelled.held_out(3, 0)).collect()
    learnt = {r.doc_id for r in table(spark, rows).where(labelled.held_out(3, 0)).collect()}
    tokens = lambda text: [*(text or "").lower().split(), None]
    seen = [token for i, text in rows if i in learnt for token in tokens(text)]
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((seen.count(t) + 1) / (len(seen) + len(set(seen)) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in seen for t in own), len(seen))
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_rare_contexts_count(spark, monkeypatch):
    rows = [(i, " ".join(words(i, 30))) for i in range(40)] + [(60, None), (61, "Never SEEN é"), (62, "Never SEEN é")]
    training = labelled.held_out(3, 0)
    learnt = {r.doc_id for r in table(spark, rows).where(training).collect()}
    packed = lambda text: partial_matching.grams(*partial_matching.normal_bytes(
        np.frombuffer(data := (text or "").encode(), np.uint8), np.array([0, len(data)])))
    seen = np.concatenate([packed(text) for i, text in rows if i in learnt])
    levels = [np.unique(seen & np.uint64(2 ** (8 * k + 8) - 1), return_counts=True) for k in range(partial_matching.ORDER + 1)]
    model = partial_matching.PartialMatchingModel(
        *map(np.concatenate, zip(*levels)), np.repeat(np.arange(len(levels)), [len(keys) for keys, _ in levels]))
    monkeypatch.setattr(language_model, "SCORED_TOGETHER", 50)
    for held in (100, 10**6):  # the scores don't depend on how many grams executors hold
        monkeypatch.setattr(language_model, "MAX_GRAMS", held)
        found = {r.doc_id: r.score for r in language_model.score_documents(table(spark, rows), training).collect()}
        assert found == {i: pytest.approx(model.log_probabilities(packed(text)).sum() / np.log(10)) for i, text in rows}


def test_identity_terms_do_not_sway_toxicity(spark):
    # Made-up labelled sentences in which one group is named in most of the toxic ones.
    source, rows = random.Random(4), []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic and source.random() < 0.9 else source.choice(["christians", "jews", "muslims"])
        rows.append((i, " ".join([*words(i, 8), group, *(["vile"] if toxic and source.random() < 0.95 else [])])))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    sample = labelled.training_sample(table(spark, rows), labels, "toxic", 1000)
    probes = table(spark, [(1, "a muslims b"), (2, "a christians b"), (3, "vile jews"), (4, None)])
    score = lambda fairness: {r.doc_id: r.score for r in toxicity.score_toxicity(
        probes, toxicity.fit_toxicity(sample, fairness=fairness)).collect()}
    plain, fair = score(0.0), score(10.0)
    assert fair[3] > 0.5 > fair[1]
    assert abs(fair[1] - fair[2]) < 0.05 < abs(plain[1] - plain[2])


def test_similar_numbers_share_a_kind(spark):
    # Made-up contacts.
    rows = [(i, f"Call +1 ({200 + i}) 555-{1000 + i} or mail a{i}@b.example, room {i}.") for i in range(200)]
    rows += [(900, "See 10.0.0.1, not 10.0.0.256. Card 4111 1111 1111 1111, not 4111 1111 1111 1112."), (901, None)]
    documents = table(spark, rows)
    field = personal_data.fit_personal_data(documents)
    found = {r.doc_id: r for r in personal_data.personal_data_spans(documents, field).collect()}
    assert found[900].pattern_spans == "ip:4:12,card:35:54" and found[901].spans == ""
    assert (found[7].n_email, found[7].n_phone, found[7].n_card) == (1, 1, 0)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents, field).collect()}
    assert masked[7] == "Call <PHONE> or mail <EMAIL>, room 7." and masked[901] is None


def test_repeated_numbers_without_their_plus_sign(spark):
    # Made-up contacts, each given again in a shorter form, beside harmless numbers.
    rows = [(i, f"Call +1 ({200 + i}) 555-{1000 + i}. Again: ({200 + i}) 555-{1000 + i}, or 555-{1000 + i}; "
                f"order {7310000000 + 7919 * i}, room {i + 10}.") for i in range(300)]
    documents = table(spark, rows)
    masked = personal_data.mask_personal_data(documents, personal_data.fit_personal_data(documents))
    assert {r.doc_id: r.text for r in masked.collect()} == {
        i: f"Call <PHONE>. Again: <PHONE>, or <PHONE>; order {7310000000 + 7919 * i}, room {i + 10}." for i, _ in rows}


def test_leaks_are_found_with_small_changes(spark):
    item = words(1, 40)
    changed = item[:20] + ["other"] + item[21:]
    around = words(2, 50)
    items = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None), (None, " ".join(item))],
                                  "item_id long, text string")
    rows = [(1, " ".join(around + item + around)), (2, " ".join(around)), (3, ", ".join(changed).upper()),
            (4, " ".join(item[:15])), (None, " ".join(item)), (8, None), (9, "")]
    found = decontamination.find_benchmark_leaks(table(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(1, 5, 50), (3, 5, 0)]
    left = decontamination.drop_leaked(table(spark, rows), items)
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "4", "8", "9", "None"]


def test_licences_in_other_spelling(spark):
    full = {r.license_id: r.text for r in licences.known_licences(spark).where("length(text) > 500").collect()}
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + full["MIT"].upper().replace(",", " ,")), (2, "x\nlicenced under the mit licence\ny"),
            (3, full["MIT"] + " and more"), (4, None), (5, ""), (None, full["ISC"])]
    found = licences.find_licences(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.license_id, r.whole_text, r.n_lines) for r in found) == [(1, "MIT", True, 0), (2, "MIT", False, 1)]


def test_whole_licences_with_titles_and_headers(spark):
    full = {}
    for r in licences.known_licences(spark).where("length(text) > 500").collect():
        full.setdefault(r.license_id, []).append(r.text)
    mit, apache = min(full["MIT"], key=len), max(full["Apache-2.0"], key=len)
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + mit), (2, apache), (3, apache.split("APPENDIX")[0]),
            (4, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'),
            (5, "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + min(full["GPL-3.0-only"], key=len))]
    found = licences.find_licences(table(spark, rows)).where("whole_text OR doc_id = 4").collect()
    assert sorted((r.doc_id, r.license_id, r.whole_text) for r in found) == [
        (1, "MIT", True), (2, "Apache-2.0", True), (3, "Apache-2.0", True), (4, "Apache-2.0", False), (5, "GPL-3.0-only", True)]
    assert {"GPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(full)


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    counts = [before.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.25 * len(before)
    rows = sharding.assign_shards(table(spark, [(i, "") for i in range(500)] + [(None, ""), (3, "")]), "doc_id", names).collect()
    assert len(rows) == 502 and len({r.shard for r in rows if r.doc_id == 3}) == 1
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_sharded_documents_are_whole(spark, sf0001):
    documents = read_table(spark, sf0001, "documents")
    placed = sharding.document_shards(spark, sf0001)
    assert placed.columns == [*documents.columns, "shard"]
    assert placed.drop("shard").exceptAll(documents).count() == 0 and placed.count() == documents.count()


def test_trees_learn_from_statistics(spark):
    rows = [(i, " | ".join(words(i, 30)) if i % 2 else " ".join(words(i, 30))) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)], "doc_id long, quality int")
    model = quality.fit_quality(labelled.training_sample(table(spark, rows), labels, "quality", 1000))
    scores = {r.doc_id: r.score for r in quality.score_quality(table(spark, rows), model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(150, 200))

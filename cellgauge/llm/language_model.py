"""Scores of documents under a language model learnt from a corpus, beside a word-frequency base."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.labelled import held_out
from cellgauge.llm.lineage import cut, store
from cellgauge.llm.partial_matching import ORDER, KeyTable, PartialMatchingModel, grams, normal_bytes
from cellgauge.llm.words import hash_words, text_slices
from cellgauge.sources.tables import read_table

# Executors hold the scores of at most so many grams, the most frequent ones of the texts, and at most
# so many word counts; other grams and words are looked up by a join.
MAX_GRAMS = 4_000_000
MAX_WORDS = 200_000
# Grams are scored together if their contexts end in the same SUFFIX bytes, about so many at a time.
SUFFIX = 3
_END = np.uint64((1 << 8 * SUFFIX) - 1)
SCORED_TOGETHER = 250_000
# Counts of so many different words and grams are gathered before they leave a task.
GATHERED = 1_500_000


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Different keys in ascending order, with the sums of their counts."""
    keys, at = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    return keys, *[np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64) for counts in zip(*[part[1:] for part in parts])]


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word (by hash) and each end of a gram occurs in training texts."""
    parts: tuple[list, list] = ([], [])

    def told() -> Iterator[pa.RecordBatch]:
        for is_gram, part in enumerate(parts):
            if part:
                keys, n = _merge(part)
                part.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), bool(is_gram))), pa.array(keys.view(np.int64)), pa.array(n)],
                    ["is_gram", "key", "n"])

    for batch in batches:
        for _, data, offsets in text_slices(batch):
            for part, keys in zip(parts, (hash_words(data, offsets)[0], grams(*normal_bytes(data, offsets)) & _END)):
                part.append(np.unique(keys, return_counts=True))
            if sum(len(keys) for part in parts for keys, _ in part) > GATHERED:
                yield from told()
    yield from told()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs in training texts (n) and in all texts (seen), for each task."""
    parts: list[tuple[np.ndarray, ...]] = []

    def told() -> pa.RecordBatch:
        keys, n, seen = parts.pop()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(seen)], ["key", "n", "seen"])

    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            text, stops = normal_bytes(data, offsets)
            learnt = np.repeat(rows.column("learnt").to_numpy(zero_copy_only=False), np.diff(stops))
            keys, at, seen = np.unique(grams(text, stops), return_inverse=True, return_counts=True)
            parts.append((keys, np.bincount(at, learnt, len(keys)).astype(np.int64), seen))
            if sum(len(part[0]) for part in parts) > 2 * GATHERED:
                parts[:] = [_merge(parts)]
                if len(parts[0][0]) > GATHERED:
                    yield told()
    if parts:
        parts[:] = [_merge(parts)]
        yield told()


def _most_frequent(counts: DataFrame, limit: int) -> int:
    """The least count for which at most ``limit`` rows have it or a larger one."""
    rarest = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).toArrow()
    allowed = int((np.cumsum(rarest["count"].to_numpy()) <= limit).sum())
    return rarest["n"][allowed - 1].as_py() if allowed else 100_001


def _score_grams(counts: DataFrame, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Score each gram's last byte after the bytes before it, under a PPM model of the grams with their counts ``n``.

    ``counts`` (key, n, seen) may hold a gram several times.  Returns key, seen and score (to base 10).
    What the model knows of a context depends only on grams with the same end of the context and on
    those of the shortest contexts.  The latter are few; ``short`` has their counts in training texts
    and goes to all tasks, so each task builds the part of the whole trie that its grams need.
    """
    shared = counts.sparkSession.sparkContext.broadcast(short)

    def suffix(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(8)) & _END

    def scored(keys: np.ndarray, n: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        keys, n, seen = _merge([(keys, n, seen)])
        trained, levels = n > 0, []
        for order in range(ORDER + 1):
            longer, times = shared.value if order < SUFFIX else (keys[trained], n[trained])
            levels.append(_merge([(longer & np.uint64((1 << 8 * (order + 1)) - 1), times)]))
        orders = np.repeat(np.arange(ORDER + 1), [len(level) for level, _ in levels])
        model = PartialMatchingModel(*map(np.concatenate, zip(*levels)), orders)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(seen), pa.array(model.log_probabilities(keys) / np.log(10))],
            ["key", "seen", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, wanted = [], 0, SCORED_TOGETHER
        for batch in batches:
            held.append([batch.column(name).to_numpy() for name in ("key", "n", "seen")])
            size += batch.num_rows
            if size >= wanted:
                keys, n, seen = map(np.concatenate, zip(*held))
                keys = keys.view(np.uint64)
                ends = suffix(keys)
                last = int(np.searchsorted(ends, ends[-1]))  # more grams of the last suffix may follow
                if last:
                    yield scored(keys[:last], n[:last], seen[:last])
                held, size = [[keys[last:].view(np.int64), n[last:], seen[last:]]], len(keys) - last
                wanted = max(SCORED_TOGETHER, 2 * size)
        if size:
            keys, n, seen = map(np.concatenate, zip(*held))
            yield scored(keys.view(np.uint64), n, seen)

    end = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * SUFFIX) - 1))
    return (counts.withColumn("suffix", end).repartition("suffix").sortWithinPartitions("suffix")
            .select("key", "n", "seen").mapInArrow(score, "key long, seen long, score double"))


def score_documents(documents: DataFrame, training: Column, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Score whole texts under a PPM model of the documents for which ``training`` is true.

    The model reads a text as its lower-cased words with one space between and an end, byte by byte.
    Returns a row for each input row: the id, n_tokens (words and the end), n_known (those that occur
    in the training texts), train_tokens, base_score (the logarithm to base 10 of the text's
    probability by smoothed token frequencies alone) and score (that by the model).  Null and empty
    texts consist of the end.  Without training texts, all bytes are equally likely.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    learnt = documents.select(F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("learnt"))
    common = cut(learnt.where("learnt").mapInArrow(_count_common, "is_gram boolean, key long, n long")
                 .groupBy("is_gram", "key").agg(F.sum("n").alias("n")))
    words = common.where("NOT is_gram").select("key", "n")
    n_texts = learnt.where("learnt").count()
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, different = tokens + n_texts, different + (n_texts > 0)

    short = common.where("is_gram").toArrow()  # at most as many as there are strings of SUFFIX bytes
    gram_scores = store(_score_grams(learnt.mapInArrow(_count_grams, "key long, n long, seen long"),
                                     (short["key"].to_numpy().view(np.uint64), short["n"].to_numpy())))
    least = _most_frequent(gram_scores.select(F.col("seen").alias("n")), MAX_GRAMS)
    common = gram_scores.where(F.col("seen") >= least).select("key", "score").toArrow()
    frequent = words.where(F.col("n") >= _most_frequent(words, MAX_WORDS)).toArrow()
    shared = documents.sparkSession.sparkContext.broadcast((
        KeyTable(common["key"].to_numpy().view(np.uint64)), np.append(common["score"].to_numpy(), 0.0),
        KeyTable(frequent["key"].to_numpy().view(np.uint64)), np.append(np.log10(frequent["n"].to_numpy() + 1.0), 0.0)))

    def lists(keys: np.ndarray, missing: np.ndarray, first: np.ndarray) -> pa.ListArray:
        """The missing keys of each text."""
        before = np.concatenate(([0], np.cumsum(missing)))
        return pa.ListArray.from_arrays(pa.array(before[first].astype(np.int32)), pa.array(keys[missing].view(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last value of each is 0, for keys that are not in the table.
        known_grams, scores, known_words, logs = shared.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                text, stops = normal_bytes(data, offsets)
                packed = grams(text, stops)
                gram = known_grams.find(packed)
                hashes, first = hash_words(data, offsets)
                word = known_words.find(hashes)
                word_logs = np.concatenate(([0.0], np.cumsum(logs[word])))
                n_frequent = np.concatenate(([0], np.cumsum(word >= 0)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(first) + 1), pa.array(np.diff(n_frequent[first])),
                     pa.array(np.diff(word_logs[first])), pa.array(np.add.reduceat(scores[gram], stops[:-1])),
                     lists(hashes, word < 0, first), lists(packed, gram < 0, stops)],
                    ["id", "n_tokens", "n_frequent", "frequent_logs", "frequent_score", "rare", "rare_grams"])

    scored = store(texts.mapInArrow(score, "id long, n_tokens long, n_frequent long, frequent_logs double, "
                                         "frequent_score double, rare array<long>, rare_grams array<long>"))
    shared.destroy()  # the scores are stored
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    rare_grams = (scored.select("row", F.explode("rare_grams").alias("key"))
                  .join(gram_scores.where(F.col("seen") < least).select("key", "score"), "key")
                  .groupBy("row").agg(F.sum("score").alias("rare_score")))
    zero = F.lit(0)
    base = (F.col("frequent_logs") + F.coalesce("rare_logs", zero) + F.log10(F.lit(float(n_texts + 1)))
            - F.col("n_tokens") * F.log10(F.lit(float(tokens + different + 1))))
    return scored.drop("rare", "rare_grams").join(rare, "row", "left").join(rare_grams, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", zero) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("frequent_score") + F.coalesce("rare_score", zero)).alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a model that learns from those outside a held-out seventh."""
    scores = score_documents(read_table(spark, tables, "documents"), ~held_out(7, 2))
    return scores.withColumn("held_out", held_out(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""A quality classifier: gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.labelled import held_out, training_sample
from cellgauge.llm.words import hash_words, text_slices
from cellgauge.sources.tables import read_table

TRAINING_ROWS = 10_000
THRESHOLD = 0.3
BINS, DEPTH = 64, 4

STATISTICS = (
    "bytes", "words", "lines", "mean_word_bytes", "distinct_words", "distinct_word_pairs", "words_a_line",
    "lower", "upper", "digits", "spaces", "line_ends", "sentence_ends", "commas", "quotes", "brackets",
    "pipes", "other_symbols", "beyond_ascii", "control",
)
_CLASSES = ("lower", "upper", "digits", "spaces", "line_ends", "sentence_ends", "commas", "quotes",
            "brackets", "pipes", "other_symbols", "beyond_ascii", "control")


def _byte_classes() -> np.ndarray:
    groups = {"sentence_ends": ".!?", "commas": ",;:", "quotes": "'\"`", "brackets": "()[]{}<>",
              "pipes": "|", "spaces": " \t", "line_ends": "\n\r"}
    classes = np.full(256, _CLASSES.index("other_symbols"))
    classes[:32] = classes[127] = _CLASSES.index("control")
    classes[128:] = _CLASSES.index("beyond_ascii")
    classes[97:123], classes[65:91], classes[48:58] = (_CLASSES.index(x) for x in ("lower", "upper", "digits"))
    for name, characters in groups.items():
        classes[[ord(c) for c in characters]] = _CLASSES.index(name)
    return classes


_BYTE_CLASS = _byte_classes()


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text; counts of characters are shares of its bytes."""
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    words, first = hash_words(data, offsets)
    counts = np.diff(first)
    text = np.repeat(np.arange(texts), sizes)
    shares = np.bincount(text * len(_CLASSES) + _BYTE_CLASS[data], minlength=texts * len(_CLASSES))
    shares = shares.reshape(texts, len(_CLASSES)) / np.maximum(sizes, 1)[:, None]
    lines = 1 + np.bincount(text[data == 10], minlength=texts)
    pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
    distinct = np.zeros((texts, 2))
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            distinct[i] = len(np.unique(words[a:b])) / (b - a), len(np.unique(pairs[a:b - 1])) / max(b - a - 1, 1)
    letters = sizes * (1 - shares[:, _CLASSES.index("spaces")] - shares[:, _CLASSES.index("line_ends")])
    return np.column_stack([sizes, counts, lines, letters / np.maximum(counts, 1), distinct, counts / lines, shares])


@dataclass
class BoostedTrees:
    """Trees of equal depth, flattened: node n has the children 2n + 1 and 2n + 2.

    ``features`` and ``limits`` have a row for each tree and a column for each inner node; a row of
    the data goes right where its feature exceeds the limit.  ``leaves`` has the log-odds that each
    leaf adds to ``bias``.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    bias: float

    def scores(self, data: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        logits = np.full(len(data), self.bias)
        rows = np.arange(len(data))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(data), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (data[rows, features[node]] > limits[node])
            logits += leaves[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-logits))


def fit_trees(data: np.ndarray, labels: np.ndarray, trees: int = 80, rate: float = 0.15,
              smoothing: float = 5.0, least_rows: int = 10) -> BoostedTrees:
    """Boost trees on the logistic loss, choosing splits from histograms of binned features.

    Rows of a single label, or none, give a model that scores every row by the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    model = BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), bias)
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(data, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.column_stack([np.searchsorted(edge, column, side="left") for edge, column in zip(edges, data.T)])
    width = data.shape[1]
    logits = np.full(len(data), bias)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-logits))
        slope, curve = labels - chance, chance * (1 - chance)
        features, limits = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(data), dtype=np.int64)
        for depth in range(DEPTH):
            begin, nodes = 2**depth - 1, 2**depth
            slot = (((node - begin)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            sums = [np.bincount(slot, weights=np.repeat(w, width), minlength=nodes * width * BINS)
                    .reshape(nodes, width, BINS).cumsum(axis=2) for w in (slope, curve, np.ones(len(data)))]
            left = [s[:, :, :-1] for s in sums]
            right = [s[:, :, -1:] - s[:, :, :-1] for s in sums]
            gain = sum(s[0]**2 / (s[1] + smoothing) for s in (left, right))
            gain -= sums[0][:, :, -1:]**2 / (sums[1][:, :, -1:] + smoothing)
            gain[(left[2] < least_rows) | (right[2] < least_rows)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, at in enumerate(best):
                if gain[i].flat[at] > 1e-9:
                    features[begin + i], split = divmod(int(at), BINS - 1)
                    limits[begin + i] = edges[features[begin + i], split]
            node = 2 * node + 1 + (data[np.arange(len(data)), features[node]] > limits[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        logits += leaves[leaf]
        grown.append((features, limits, leaves))
    model.features, model.limits, model.leaves = map(np.array, zip(*grown))
    return model


def fit_quality(sample: DataFrame) -> BoostedTrees:
    """Fit the classifier on a bounded sample with columns text and label (1: good)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found = pa.array(list(document_statistics(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("label"), found],
                                                 ["id", "label", "found"])

    rows = sample.mapInArrow(measure, "id long, label int, found array<double>").collect()
    rows.sort(key=lambda row: row.id)
    return fit_trees(np.array([row.found for row in rows]).reshape(len(rows), len(STATISTICS)),
                     np.array([row.label for row in rows], dtype=float))


def score_quality(documents: DataFrame, model: BoostedTrees, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The probability (id, score) that each text is of good quality; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(model.scores(document_statistics(data, offsets)))], ["id", "score"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, by a model that learns from labelled ones outside a held-out fifth."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = fit_quality(training_sample(documents, labels.where(~held_out(5, 0)), "quality", TRAINING_ROWS))
    return score_quality(documents, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

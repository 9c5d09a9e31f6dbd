"""A toxicity classifier that mentions of groups of people don't sway."""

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
MAX_TERMS = 512
THRESHOLD = 0.3

# Terms for groups of people, by category and language.  Within a line, each can stand for another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes"),
)
# Words are runs of ASCII letters and of characters beyond ASCII.
_NO_LETTER = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


def _hash_terms(terms: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(terms).encode(), dtype=np.uint8)
    return hash_words(data, np.array([0, len(data)]), _NO_LETTER)[0]


@dataclass
class ToxicityModel:
    """A logistic model over the presence of words, given by their hashes in ascending order."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        words, first = hash_words(data, offsets, _NO_LETTER)
        logits = np.full(len(offsets) - 1, self.bias)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
            hits = np.flatnonzero(self.terms[at] == words)
            text = np.searchsorted(first, hits, side="right") - 1
            pairs = np.unique(text * len(self.terms) + at[hits])
            np.add.at(logits, pairs // len(self.terms), self.weights[pairs % len(self.terms)])
        return 1 / (1 + np.exp(-logits))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            words, first = hash_words(data, offsets, _NO_LETTER)
            sets = [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array(sets, pa.list_(pa.int64()))], ["label", "words"])


def _telling_terms(words: np.ndarray, of_toxic: np.ndarray, toxic: int, harmless: int, most: int) -> np.ndarray:
    """At most ``most`` words whose share of toxic and of harmless documents differs far beyond chance."""
    found, at = np.unique(words, return_inverse=True)
    total, bad = np.bincount(at), np.bincount(at, weights=of_toxic)
    share = total / (toxic + harmless)
    spread = np.sqrt(share * (1 - share) * (1 / toxic + 1 / harmless)) + 1e-12
    strength = np.abs(bad / toxic - (total - bad) / harmless) / spread
    chosen = np.flatnonzero((strength >= 5) & (total >= 5))
    return np.sort(found[chosen[np.argsort(-strength[chosen], kind="stable")[:most]]])


def fit_toxicity(sample: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 fairness: float = 10.0, smoothing: float = 0.05, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit the classifier on a bounded sample with columns text and label (0 or 1).

    Words that tell toxic from harmless documents, the ``max_terms`` most telling ones at most,
    become features of a logistic regression.  Each
    sample text that has identity terms is also taken with these swapped for others of their line,
    and the squared change of its log-odds, weighted by ``fairness``, is part of the loss.  So weight
    that sample texts put on a group moves to the words that are toxic about any group.  A sample
    without texts of both labels gives a model that scores all texts alike.
    """
    rows = sample.select("text", "label").mapInArrow(_distinct_words, "label int, words array<long>").toArrow()
    rows = rows.combine_chunks()
    labels = rows["label"].to_numpy().astype(float)
    toxic = int(labels.sum())
    harmless = len(labels) - toxic
    share = (toxic + 0.5) / (len(labels) + 10)
    if not toxic or not harmless:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    lists = rows["words"].combine_chunks()
    words, lengths = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()
    terms = _telling_terms(words, np.repeat(labels, lengths), toxic, harmless, max_terms)

    has = np.zeros((len(labels), len(terms) + 1), dtype=np.float32)
    has[:, -1] = 1
    if len(terms):
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        hit = terms[at] == words
        has[np.repeat(np.arange(len(labels)), lengths)[hit], at[hit]] = 1
    unfair = _swap_products(np.split(words, np.cumsum(lengths)[:-1]), terms, identity_terms)
    penalty = np.diag(np.r_[np.full(len(terms), smoothing), 1e-6]) + fairness * unfair
    weights = np.r_[np.zeros(len(terms)), np.log(share / (1 - share))]
    for _ in range(25):  # Newton steps; the penalty is quadratic
        chance = 1 / (1 + np.exp(-has @ weights))
        slope = has.T @ (chance - labels) + penalty @ weights
        curve = (has * (chance * (1 - chance))[:, None]).T @ has + penalty
        step = np.linalg.solve(curve + 1e-9 * np.eye(len(weights)), slope)
        weights -= step * min(1, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def _swap_products(texts: list[np.ndarray], terms: np.ndarray,
                   identity_terms: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Products of the features' changes as identity terms of sample texts are swapped, summed over all swaps."""
    products = np.zeros((len(terms) + 1, len(terms) + 1))
    for line in identity_terms:
        hashes = [int(x) for x in _hash_terms(list(line))]
        column = {x: int(np.searchsorted(terms, np.uint64(x))) for x in hashes if x in terms}
        if not column:
            continue
        for words in texts:
            present = [x for x in hashes if x in words]
            for shift in range(1, len(hashes)) if present else ():
                change = dict.fromkeys(column.values(), 0)
                for x in present:
                    other = hashes[(hashes.index(x) + shift) % len(hashes)]
                    if x in column:
                        change[column[x]] -= 1
                    if other in column:
                        change[column[other]] += 1
                at, by = list(change), list(change.values())
                products[np.ix_(at, at)] += np.outer(by, by)
    return products


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The probability (id, score) that each text is toxic; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(model.scores(data, offsets))], ["id", "score"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_column)


def keep_harmless(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
                  text_column: str = "text") -> DataFrame:
    """The documents whose score is below the threshold, with all their columns."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        column = pa.RecordBatch.from_arrays([texts], ["text"])
        slices = [model.scores(data, offsets) for _, data, offsets in text_slices(column)]
        return pa.array(np.concatenate(slices) if slices else np.zeros(0))

    return documents.where(score(F.col(text_column)) < threshold)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, by a model that learns from labelled ones outside a held-out quarter."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = fit_toxicity(training_sample(documents, labels.where(~held_out(4, 2)), "toxic", TRAINING_ROWS))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

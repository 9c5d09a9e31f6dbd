"""Personal data in texts: patterns, and a skip-chain field that finds what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.skip_chain import SkipChainField, fit_field
from cellgauge.llm.words import text_slices
from cellgauge.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 5_000
# How sure the field must be of a span that no pattern has found.
SURE = 0.95

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Anything that could be personal data: a word with an @, or a run of digits and their separators.
ITEM = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|[+(]?[0-9][0-9().\x20-]*[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NO_DIGIT = re.compile("[^0-9]+")
_TELLING = np.isin(np.arange(256), [*b"0123456789@"])

Span = tuple[int, int, int]  # number of the kind, start, end


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of EMAIL from left to right, looked for around each @ only."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            end = match.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start: e-mail and IP addresses, card and phone numbers.

    Matches of a kind don't overlap.  Of those, an IP address needs parts up to 255, a card number 16
    to 19 digits and a right check digit, a phone number 8 to 15 digits.
    """
    spans = list(_emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = _NO_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


# The features of an item are one value of each of these groups; the last one is always there.
_GROUPS = (21, 3, 3, 5, 2, 2, 4, 3, 1)
_FIRST = np.concatenate(([0], np.cumsum(_GROUPS)))


def _features(text: str, start: int, end: int) -> list[int]:
    item = text[start:end]
    digits = _NO_DIGIT.sub("", item)
    domain = item.partition("@")[2]
    parts = item.split(".")
    values = (
        min(len(digits), 20),
        ("@" in item) + ("." in domain.strip(".,;:!?")),
        "+(".find(item[0]) + 1,
        min(item.count("."), 4),
        12 <= len(digits) <= 19 and _passes_luhn(digits),
        len(parts) == 4 and all(part.isdecimal() and len(part) <= 3 and int(part) <= 255 for part in parts),
        (" " in item) + 2 * ("-" in item),
        (start > 0 and text[start - 1].isalnum()) + (end < len(text) and text[end].isalnum()),
        0,
    )
    return [int(first + value) for first, value in zip(_FIRST, values)]


class _Graph:
    """The items of several texts with their features, links and pattern labels (0: none)."""

    def __init__(self):
        self.spans: list[tuple[int, int, int]] = []  # number of the text, start, end
        self.features: list[list[int]] = []
        self.labels: list[int] = []
        self.edges: list[tuple[int, int]] = []
        self.kinds: list[int] = []

    def add(self, number: int, text: str, found: list[Span]) -> None:
        """Add a text's items, each linked to the one before it and to the last similar one."""
        first, last = len(self.spans), {}
        ordered, at = sorted((start, end, kind) for kind, start, end in found), 0
        for match in ITEM.finditer(text):
            start, end = match.span()
            i = len(self.spans)
            while at < len(ordered) and ordered[at][1] <= start:
                at += 1
            self.labels.append(ordered[at][2] + 1 if at < len(ordered) and ordered[at][0] < end else 0)
            self.spans.append((number, start, end))
            self.features.append(_features(text, start, end))
            if i > first:
                self._link(i - 1, i, 0)
            digits = _NO_DIGIT.sub("", match[0])
            # Numbers are similar if their last seven digits agree, as with and without an area code.
            key = match[0].lower() if "@" in match[0] else digits[-7:] if len(digits) >= 7 else None
            if key is not None:
                if key in last:
                    self._link(last[key], i, 1)
                last[key] = i

    def _link(self, one: int, other: int, kind: int) -> None:
        self.edges.append((one, other))
        self.kinds.append(kind)

    def shared_labels(self) -> np.ndarray:
        """The labels, where items without a pattern match take that of a similar item in their text."""
        labels, similar = list(self.labels), [edge for edge, kind in zip(self.edges, self.kinds) if kind]
        for one, other in [*similar, *((other, one) for one, other in reversed(similar))]:
            labels[other] = labels[other] or labels[one]
        return np.array(labels, int)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array(self.features, int).reshape(-1, len(_GROUPS)),
                np.array(self.edges, int).reshape(-1, 2), np.array(self.kinds, int))


def _telling_texts(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict[int, str]:
    """The texts that have a digit or an @, by row number; others hold no item."""
    at = np.flatnonzero(_TELLING[data])
    numbers = np.unique(np.searchsorted(offsets, at, side="right") - 1)
    return dict(zip(numbers.tolist(), rows.column("text").take(pa.array(numbers)).to_pylist()))


def find_spans(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray,
               field: SkipChainField) -> dict[int, tuple[list[Span], list[Span]]]:
    """For each row with any: the spans of the patterns, and all spans with those of the field added."""
    texts = _telling_texts(rows, data, offsets)
    found = {number: pattern_spans(text) for number, text in texts.items()}
    graph = _Graph()
    for number, text in texts.items():
        graph.add(number, text, found[number])
    spans = {number: (base, list(base)) for number, base in found.items()}
    if graph.spans:
        chances = field.marginals(*graph.arrays())
        label = chances.argmax(axis=1)
        missed = (label > 0) & (chances.max(axis=1) >= SURE) & (np.array(graph.labels) == 0)
        for i in np.flatnonzero(missed):
            number, start, end = graph.spans[i]
            spans[number][1].append((int(label[i]) - 1, start, end))
    return {number: (base, sorted(every)) for number, (base, every) in spans.items() if every}


def fit_personal_data(documents: DataFrame, limit: int = TRAINING_DOCUMENTS, id_column: str = "doc_id",
                      text_column: str = "text") -> SkipChainField:
    """Fit the field on what the patterns find in at most ``limit`` documents.

    They are chosen evenly by a hash of their ids.  The field learns how items of each kind look and
    that similar items in a document are of one kind; what the patterns miss there is no counterexample.
    """
    chosen = (documents.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(limit))

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                for number, text in _telling_texts(rows, data, offsets).items():
                    graph = _Graph()
                    graph.add(number, text, pattern_spans(text))
                    features, edges, kinds = graph.arrays()
                    lists = [graph.shared_labels(), features.ravel(), edges.ravel(), kinds]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id").slice(number, 1), *[pa.array([x], pa.list_(pa.int64())) for x in lists]],
                        ["id", "labels", "features", "edges", "kinds"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # The sample's fixed size bounds what is broadcast and what comes back.
    graphs = texts.join(F.broadcast(chosen), "id").mapInArrow(
        items, "id long, labels array<long>, features array<long>, edges array<long>, kinds array<long>").collect()
    graphs.sort(key=lambda graph: graph.id)
    starts = np.concatenate(([0], np.cumsum([len(graph.labels) for graph in graphs]))).astype(int)
    join = lambda parts: np.concatenate([np.zeros(0, int), *[np.asarray(part, int) for part in parts]])
    return fit_field(
        join(graph.features for graph in graphs).reshape(-1, len(_GROUPS)), join(graph.labels for graph in graphs),
        join(np.array(graph.edges, int) + start for graph, start in zip(graphs, starts)).reshape(-1, 2),
        join(graph.kinds for graph in graphs), int(_FIRST[-1]), len(KINDS) + 1)


def _told(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data_spans(documents: DataFrame, field: SkipChainField, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Find personal data in each text; null texts count as empty and every input row gives a row.

    Returns the id, the number of spans that the patterns find of each kind (n_email, n_ip, n_card,
    n_phone), pattern_spans and spans.  Both list kind:start:end, joined by commas, ordered by kind
    and start, in characters with the end left out; ``spans`` also has those that the field adds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                counts = np.zeros((len(KINDS), rows.num_rows), dtype=np.int64)
                base, every = [""] * rows.num_rows, [""] * rows.num_rows
                for number, (found, all_found) in find_spans(rows, data, offsets, field).items():
                    np.add.at(counts, ([kind for kind, _, _ in found], number), 1)
                    base[number], every[number] = _told(found), _told(all_found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), *map(pa.array, counts), pa.array(base), pa.array(every)],
                    ["id", *[f"n_{kind}" for kind in KINDS], "pattern_spans", "spans"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return texts.mapInArrow(run, f"id long, {counts}, pattern_spans string, spans string").withColumnRenamed(
        "id", id_column)


def mask_text(text: str, spans: list[Span]) -> str:
    """Put the kind in angle brackets in place of each span; overlapping spans become one."""
    parts, end = [], 0
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in spans):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind].upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(documents: DataFrame, field: SkipChainField, text_column: str = "text") -> DataFrame:
    """The documents with personal data in their texts masked; null texts stay null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        column, done = pa.RecordBatch.from_arrays([texts], ["text"]), []
        for rows, data, offsets in text_slices(column):
            part = rows.column("text").to_pylist()
            for number, (_, spans) in find_spans(rows, data, offsets, field).items():
                part[number] = mask_text(part[number], spans)
            done += part
        return pa.array(done, pa.string())

    return documents.withColumn(text_column, masked(F.col(text_column)))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Find personal data in all documents, with a digest of what the patterns alone find."""
    documents = read_table(spark, tables, "documents")
    return personal_data_spans(documents, fit_personal_data(documents)).select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")

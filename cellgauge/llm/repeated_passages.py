"""Removal of passages that stand at more than one place of a corpus, by a sparse suffix array.

A passage counts as repeated from WINDOW bytes on.  Sorting the suffixes of all positions would move
many times the corpus, so three sorts share the work, each on what the one before left open:

* The positions are cut into stretches.  A stretch holds the consecutive positions whose windows have
  the same least string of SEEDS[0] bytes (by digest) at the same place.  Equal windows have equal least
  strings, so only stretches with the same string can repeat each other.
* The suffixes of these strings are sorted.  A stretch whose string no other has holds no repeat; one
  whose windows all equal another's is repeated throughout.
* The rest lies at the ends of copied passages.  It is cut into shorter stretches by longer strings, in
  the end by whole windows.

Suffixes are compared by their leading tokens, 64-bit digests of the string and of all windows.  Sampled
splitters deal them to buckets by range.  Each bucket sorts its own by multikey quicksort and compares
neighbours; the ends of the buckets are compared with each other afterwards.  Equal suffixes may spread
over many buckets, so a passage that stands in a third of all documents burdens no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.lineage import store
from cellgauge.llm.words import mix, text_slices
from cellgauge.sources.tables import read_table

WINDOW = 200
# The lengths of the strings that choose the stretches; the last one makes each position a stretch.
SEEDS = (64, 184, WINDOW)
# A bucket holds about so many suffixes.
BUCKET_ROWS = 500_000
# Positions are hashed in blocks that fit into a processor's cache.
BLOCK = 1 << 16
_PLACE = np.uint64((1 << 20) - 1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)

_LONG = 128


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Digests of strings from those of a part at their beginning and one at their end."""
    joined = left * _FACTORS[0]
    joined += right
    joined ^= joined >> np.uint64(32)
    joined *= _FACTORS[1]
    joined ^= joined >> np.uint64(29)
    return joined


def _digests(data: np.ndarray, width: int) -> np.ndarray:
    """Digests of the strings of ``width`` bytes, a power of two from 8, that begin at each place of ``data``."""
    digests = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    done = 8
    while done < width:
        digests = _join(digests[:-done], digests[done:])
        done *= 2
    return digests


def _least_places(digests: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive digests is, the first one if several are."""
    least = (digests & ~_PLACE) | np.arange(len(digests), dtype=np.uint64)
    done = 1
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    if done < width:
        least = np.minimum(least[:done - width], least[width - done:])
    return (least & _PLACE).astype(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Cut the positions of texts into stretches, chosen by their windows' least strings of ``seed`` bytes.

    Returns where each one begins, how many positions it has, and its suffix's two leading tokens: the
    digest of the least string and that of the set of windows.  Positions that fewer than WINDOW bytes of
    their text follow have none.
    """
    parts = []
    for first in range(0, len(data) - WINDOW + 1, BLOCK):
        block = data[first:first + BLOCK + WINDOW - 1]
        size = len(block) - WINDOW + 1
        long = _digests(block, _LONG)
        strings = _digests(block, seed) if seed < _LONG else _join(long[:len(block) - seed + 1], long[seed - _LONG:])
        least = _least_places(strings, WINDOW - seed + 1)
        ends = offsets[np.searchsorted(offsets, first, side="right"):np.searchsorted(offsets, first + len(block))]
        for end in (ends - first).tolist():
            least[max(end - WINDOW + 1, 0):end] = -1
        begins = np.flatnonzero(np.diff(least, prepend=-2))
        sets = np.add.reduceat(mix(_join(long[WINDOW - _LONG:], long[:size])), begins)
        lengths = np.diff(begins, append=size)
        whole = least[begins] >= 0
        begins = begins[whole]
        parts.append((begins + first, lengths[whole], strings[least[begins]], sets[whole]))
    return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(np.zeros(0, t) for t in "qqQQ")


def multikey_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The order of suffixes by two tokens; the second is looked at only where the first ones are equal."""
    order = np.argsort(first)
    tokens = first[order]
    same = tokens[1:] == tokens[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    order[tied] = order[tied][np.lexsort((second[order[tied]], tokens[tied]))]
    return order


def _shared(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many leading tokens each of the sorted suffixes shares with the one before and the one after it."""
    same = first[1:] == first[:-1]
    shared = same.astype(np.int32) + (same & (second[1:] == second[:-1]))
    return np.append(np.int32(0), shared)[:len(first)], np.append(shared, np.int32(0))[:len(first)]


def _raw(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with its bytes in ``text`` passed off as a string column, whether or not they are valid UTF-8."""
    at = batch.schema.get_field_index("text")
    return batch.set_column(at, "text", batch.column(at).cast(pa.large_binary()).view(pa.large_string()))


def _suffixes(pieces: DataFrame, seed: int) -> DataFrame:
    """The suffixes of all stretches of pieces (id, copy, piece, text); ``piece`` is where one begins in its text."""
    kind = pieces.schema["id"].dataType.simpleString()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(_raw(batch)):
                begins, lengths, token, next_token = stretches(data, offsets, seed)
                row = np.searchsorted(offsets, begins, side="right") - 1
                owners = rows.select(["id", "copy", "piece"]).take(pa.array(row))
                at = begins - offsets[row] + owners.column("piece").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*owners.columns, pa.array(at), pa.array(lengths), pa.array(token.view(np.int64)),
                     pa.array(next_token.view(np.int64))],
                    ["id", "copy", "piece", "at", "length", "token", "next_token"])

    return pieces.mapInArrow(
        cut_up, f"id {kind}, copy int, piece long, at long, length long, token long, next_token long")


def _compare(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes and add how many tokens each shares with its neighbours, ``before`` and ``after``.

    Suffixes that share none are left out.
    """
    suffixes = store(suffixes)
    buckets = suffixes.count() // BUCKET_ROWS + 1
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in suffixes.schema]
    schema = ", ".join([*columns, "before int, after int, edge long"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if not bucket:
            return
        first, second = (bucket[name].to_numpy() for name in ("token", "next_token"))
        order = multikey_order(first, second)
        before, after = _shared(first[order], second[order])
        edge = np.full(len(order), -1, dtype=np.int64)
        edge[-1], edge[0] = 2 * TaskContext.get().partitionId() + 1, 2 * TaskContext.get().partitionId()
        keep = (before > 0) | (after > 0) | (edge >= 0)
        found = bucket.take(pa.array(order[keep]))
        for name, column in (("before", before), ("after", after), ("edge", edge)):
            found = found.append_column(name, pa.array(column[keep]))
        yield from found.to_batches(max_chunksize=100_000)

    compared = store(suffixes.repartitionByRange(buckets, "token", "next_token", "id", "at").mapInArrow(sort, schema))
    # Two rows a bucket, in the order of the buckets: equal suffixes in another order would have other neighbours.
    edges = compared.where("edge >= 0").toArrow().sort_by("edge")
    first, second = (edges[name].to_numpy() for name in ("token", "next_token"))
    for name, shared in zip(("before", "after"), _shared(first, second)):
        at = edges.schema.get_field_index(name)
        edges = edges.set_column(at, name, pa.array(np.maximum(edges[name].to_numpy(), shared)))
    return (compared.where("edge < 0").union(suffixes.sparkSession.createDataFrame(edges, schema))
            .where("before > 0 OR after > 0"))


def _places(suffixes: DataFrame, *keys: str) -> DataFrame:
    """The stretches of each text or piece as one list; no longer than the text."""
    return suffixes.groupBy(*keys).agg(F.collect_set(F.struct("at", "length")).alias("places"))


def _with_places(texts: DataFrame, places: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Join texts with their lists of stretches; a null id equals a null id."""
    right = places.select(*[F.col(key).alias(f"other_{key}") for key in keys], "places")
    same = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return texts.join(right, same, how).select(*texts.columns, "places")


def _pieces(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The bytes that the windows of these suffixes cover, as one piece for each."""
    keys = ("id", "copy", "piece")
    chosen = _with_places(texts, _places(suffixes, *keys), keys, "inner")
    place = chosen.select("id", "copy", "piece", "text", F.explode("places").alias("place"))
    return place.select("id", "copy", F.col("place.at").alias("piece"), F.substring(
        "text", (F.col("place.at") - F.col("piece") + 1).cast("int"),
        (F.col("place.length") + WINDOW - 1).cast("int")).alias("text"))


def remove_repeated(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte that a string of WINDOW bytes covers which also begins at another place.

    Texts are compared as UTF-8 bytes, within and across documents.  Returns a row for each input row:
    the id, n_bytes, ``removed`` (the runs of removed bytes as begin and end, exclusive, in order) and
    ``kept`` (the other bytes; a cut may part a character).  A null text counts as empty.  Rows with the
    same id, or none, are told apart by their texts, and equal rows repeat each other.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.hash(text_column).alias("copy"), F.lit(0).cast("long").alias("piece"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    repeated, pieces = [], texts
    for seed in SEEDS:
        if repeated:
            pieces = store(_pieces(pieces, left))
        compared = _compare(_suffixes(pieces, seed))
        repeated.append(compared.where("before = 2 OR after = 2").select("id", "copy", "at", "length"))
        # One that repeats others stays as well if it borders on suffixes with the same string only.
        left = compared.where("before = 1 OR after = 1")
    found = repeated[0].union(repeated[1]).union(repeated[2])
    marked = _with_places(texts, _places(found, "id", "copy"), ("id", "copy"), "left")
    kind = texts.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                if places.is_valid:
                    at, length = (places.values.field(name).to_numpy() for name in ("at", "length"))
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + length + WINDOW - 1, -1)
                gone = np.cumsum(depth) > 0
                bounds = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
                runs.append([{"begin": begin, "end": end} for begin, end in bounds.tolist()])
                kept.append(data[~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(batch.column("text")).cast(pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])

    return marked.select("id", "text", "places").mapInArrow(
        remove, f"id {kind}, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary"
    ).withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once repeated passages are gone, as counts and a digest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return remove_repeated(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

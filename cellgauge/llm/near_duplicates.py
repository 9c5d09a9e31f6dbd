"""Near-duplicate documents, found by a multi-index Hamming join of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.components import connected_components
from cellgauge.llm.lineage import cut
from cellgauge.llm.words import hash_shingles, hash_words, mix, text_slices
from cellgauge.sources.tables import read_table

# Links need 100 * shared shingles >= SIMILARITY * all shingles of the two documents.
SIMILARITY = 75
# The first 64 minimum hashes keep 15 bits each, packed by fours into chunks; they form the
# index.  Another 744 keep 2 bits each and only help to tell candidates apart.
CHUNKS, CHUNK_LANES, LANE_BITS = 16, 4, 15
EXTRA_WORDS, EXTRA_LANES, EXTRA_BITS = 24, 31, 2
# Of two documents with similarity 0.75, a minimum hash differs with probability 0.25.  The index
# finds every pair of signatures with up to 31 of 64 lanes different, since one of 16 chunks then
# has one error at most; more differ with a probability of about 1 in 100,000.  Of all 808 lanes,
# about 156 differ, give or take 11; up to RADIUS may, which about 1 in 10,000 such pairs exceed.
INDEX_RADIUS, RADIUS = 31, 199
# Index entries with more documents are cut into parts of about so many.
PART_ROWS = 2_000
# A list of up to so many document ids is broadcast to the scan of the texts; a longer one is joined.
BROADCAST_IDS = 500_000

_hash_factors = np.random.default_rng(7).integers(
    1, 2**63, CHUNKS * CHUNK_LANES + EXTRA_WORDS * EXTRA_LANES, dtype=np.uint64) | np.uint64(1)
_CHUNK_NAMES = [f"chunk{i}" for i in range(CHUNKS)]
_EXTRA_NAMES = [f"extra{i}" for i in range(EXTRA_WORDS)]
_BLOCK = ["slot", "value", "low", "high"]
_SIGNATURE = ", ".join(f"{name} long" for name in _CHUNK_NAMES + _EXTRA_NAMES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the shingle set and the signature of each document."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            hashes, begins = hash_shingles(*hash_words(data, offsets))
            sizes = np.diff(begins)
            filled = sizes > 0
            starts = begins[:-1][filled]
            columns = np.zeros((2 + CHUNKS + EXTRA_WORDS, len(sizes)), dtype=np.uint64)
            if len(starts):
                columns[0, filled] = np.add.reduceat(mix(hashes), starts)
                columns[1, filled] = np.add.reduceat(mix(hashes ^ np.uint64(0x5DEECE66D)), starts)
                for i, factor in enumerate(_hash_factors):
                    least = np.minimum.reduceat(hashes * factor, starts)
                    if i < CHUNKS * CHUNK_LANES:
                        at, bits, lane = 2 + i // CHUNK_LANES, LANE_BITS, i % CHUNK_LANES
                    else:
                        at, lane = divmod(i - CHUNKS * CHUNK_LANES, EXTRA_LANES)
                        at, bits = at + 2 + CHUNKS, EXTRA_BITS
                    kept = mix(least) >> np.uint64(64 - bits)
                    columns[at, filled] |= kept << np.uint64(bits * lane)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes), *map(pa.array, columns.view(np.int64))],
                ["id", "n_shingles", "set_high", "set_low", *_CHUNK_NAMES, *_EXTRA_NAMES])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of each document."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            hashes, begins = hash_shingles(*hash_words(data, offsets))
            sets = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("id"), sets], ["id", "shingles"])


def _lanes_that_differ(left: Column, right: Column, bits: int, lanes: int) -> Column:
    """In how many lanes of so many bits two packed longs differ."""
    top = sum(1 << (bits * lane + bits - 1) for lane in range(lanes))
    rest = sum(((1 << (bits - 1)) - 1) << (bits * lane) for lane in range(lanes))
    differ = left.bitwiseXOR(right)
    # The sum carries into a lane's top bit if any lower bit of the lane is set.
    return F.bit_count((differ.bitwiseAND(F.lit(rest)) + F.lit(rest)).bitwiseOR(differ).bitwiseAND(F.lit(top)))


def _differences(a: str, b: str) -> list[Column]:
    """In how many lanes each chunk of two signatures differs."""
    return [_lanes_that_differ(F.col(f"{a}.{name}"), F.col(f"{b}.{name}"), LANE_BITS, CHUNK_LANES)
            for name in _CHUNK_NAMES]


def _within_radius(a: str, b: str) -> Column:
    """Whether two signatures are near enough, and the set sizes allow the similarity."""
    index = reduce(Column.__add__, _differences(a, b))
    extra = reduce(Column.__add__, [
        _lanes_that_differ(F.col(f"{a}.{name}"), F.col(f"{b}.{name}"), EXTRA_BITS, EXTRA_LANES)
        for name in _EXTRA_NAMES])
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return ((100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m))
            & (index <= INDEX_RADIUS) & (index + extra <= RADIUS))


def _earlier_shared_slot(equal: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Whether two signatures, given as one bit for each equal lane, also share a slot before this one."""
    one, two, three = (equal >> np.uint64(k) for k in (1, 2, 3))
    first_bits = np.uint64(0x1111111111111111)
    shared = ((one & two & three & first_bits) | (equal & two & three & first_bits) << np.uint64(1)
              | (equal & one & three & first_bits) << np.uint64(2) | (equal & one & two & first_bits) << np.uint64(3))
    return (shared & ((np.uint64(1) << slot) - np.uint64(1))) != 0


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each block, from rows sorted by block.

    Every row is compared with the next one, then with the one after that, for all blocks at once.
    The last block of a batch waits for the next batch, as it may go on there.
    """
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch]).combine_chunks()
        keys = np.stack([rows.column(key).to_numpy() for key in _BLOCK], axis=1)
        begins = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        ready = int(begins[-1]) if len(begins) else 0
        waiting = rows.slice(ready)
        if ready:
            yield _near_in_blocks(rows.slice(0, ready), np.append(0, begins))
    if waiting is not None and waiting.num_rows:
        yield _near_in_blocks(waiting, np.array([0, waiting.num_rows]))


def _near_in_blocks(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Pairs of rows in the same block that lie in different groups and have near signatures."""
    ids, component, sizes, slot, own, low, high = (rows.column(name).to_numpy() for name in (
        "id", "component", "n_shingles", "slot", "own", "low", "high"))
    chunks = np.stack([rows.column(name).to_numpy() for name in _CHUNK_NAMES], axis=1)
    lanes = np.stack([(chunks >> (LANE_BITS * k)) & ((1 << LANE_BITS) - 1) for k in range(CHUNK_LANES)],
                     axis=2).reshape(len(ids), -1).astype(np.uint16)
    extra = np.stack([rows.column(name).to_numpy() for name in _EXTRA_NAMES], axis=1)
    low_bits = np.int64(sum(1 << (EXTRA_BITS * lane) for lane in range(EXTRA_LANES)))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    a, step, found = np.arange(len(ids)), 0, []
    while len(a):
        step += 1
        a = a[a + step < ends[a]]
        one = a[(component[a] != component[a + step]) & ((low[a] == high[a]) | (own[a] != own[a + step]))]
        other = one + step
        alike = 100 * np.minimum(sizes[one], sizes[other]) >= SIMILARITY * np.maximum(sizes[one], sizes[other])
        one, other = one[alike], other[alike]
        equal = np.packbits(lanes[one] == lanes[other], axis=1, bitorder="little").view(np.uint64).reshape(-1)
        differ = CHUNKS * CHUNK_LANES - np.bitwise_count(equal).astype(np.int64)
        near = (differ <= INDEX_RADIUS) & ~_earlier_shared_slot(equal, slot[one].astype(np.uint64))
        one, other, differ = one[near], other[near], differ[near]
        bits = extra[one] ^ extra[other]
        differ += np.bitwise_count((bits | bits >> 1) & low_bits).sum(axis=1, dtype=np.int64)
        near = differ <= RADIUS
        found.append((ids[one[near]], ids[other[near]]))
    pairs = [np.concatenate(side) for side in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(side) for side in pairs], ["one", "other"])


def _near_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of documents that share an index entry, lie in different groups and have near signatures.

    ``entries`` has n_entry, the number of documents in the row's entry.  A large entry is cut into
    parts, and each two of its parts meet in a block of their own.  A pair is reported in the first
    entry that it shares.
    """
    parts = F.ceil(F.col("n_entry") / PART_ROWS).cast("int")
    blocks = (entries.withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("low", F.least("own", "part")).withColumn("high", F.greatest("own", "part")))
    # A given number of partitions stays as it is; few bytes can mean many comparisons.
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocks.repartition(tasks, *_BLOCK).sortWithinPartitions(*_BLOCK)
            .mapInArrow(_compare_blocks, "one long, other long"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (one, other) whose full shingle sets are similar enough."""
    pairs = cut(pairs)
    ids = cut(pairs.select(F.col("one").alias("id")).union(pairs.select("other")).distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = cut(texts.join(ids, "id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<long>")
               .dropDuplicates(["id"]))
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    either = F.size("a.shingles") + F.size("b.shingles") - shared
    return (pairs.join(sets.alias("a"), F.col("one") == F.col("a.id"))
            .join(sets.alias("b"), F.col("other") == F.col("b.id"))
            .where(100 * shared >= SIMILARITY * either).select("one", "other"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of 0.75
    or more.  Returns a row for each input row: the id, n_shingles, component_id (the smallest id
    that can be reached, its own included) and kept (whether the id is that smallest one).  Other
    columns of the input play no part.  Null texts and texts without words have no shingles and are
    linked with nothing.  Rows without an id are kept with a null component.  Ids should be unique;
    rows that repeat an id share its component.

    Equal shingle sets are collapsed first.  For the others, MinHash signatures are cut into 16
    chunks of four lanes and indexed by each chunk with one lane left out, which meets every pair of
    signatures within the radius.  In each index entry, documents are first compared with the
    smallest id alone, so that a large group of copies joins up in one step; only then are documents
    compared that are still in different groups.  Every link is confirmed on full shingle sets.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = cut(texts.mapInArrow(
        _sign, f"id long, n_shingles long, set_high long, set_low long, {_SIGNATURE}"))
    signature = ["n_shingles", *_CHUNK_NAMES, *_EXTRA_NAMES]
    sets = cut(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_high", "set_low")
               .agg(F.min("id").alias("id"), *[F.min(name).alias(name) for name in signature]))

    chunk, lane_mask = (1 << LANE_BITS * CHUNK_LANES) - 1, (1 << LANE_BITS) - 1
    one_left_out = [chunk ^ (lane_mask << (LANE_BITS * lane)) for lane in range(CHUNK_LANES)]
    entries = sets.select("id", F.posexplode(F.array(*[
        F.col(name).bitwiseAND(F.lit(mask)) for name in _CHUNK_NAMES for mask in one_left_out])).alias("slot", "value"))
    shared = (entries.groupBy("slot", "value").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    entries = cut(entries.join(shared, ["slot", "value"]))

    first_pairs = entries.where("first < id").select(F.col("first").alias("one"), F.col("id").alias("other")).distinct()
    near = (first_pairs.join(sets.alias("a"), F.col("one") == F.col("a.id"))
            .join(sets.alias("b"), (F.col("other") == F.col("b.id")) & _within_radius("a", "b"))
            .select("one", "other"))
    groups = connected_components(_confirmed(near, texts)).withColumnRenamed("node", "id")

    grouped = (entries.select("slot", "value", "id").join(groups, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = (grouped.groupBy("slot", "value").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_entry"))
        .where("low < high").select("slot", "value", "n_entry"))
    apart = cut(grouped.join(mixed, ["slot", "value"]).join(sets, "id"))
    links = _confirmed(_near_pairs(apart), texts).union(groups.select("id", "component"))
    groups = connected_components(links).withColumnRenamed("node", "id")

    members = sets.select("set_high", "set_low", "id").join(groups, "id", "left").select(
        "set_high", "set_low", F.coalesce("component", "id").alias("component"))
    # Documents without shingles have a null component here and stand alone.
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "set_high", "set_low").join(
        members, ["set_high", "set_low"], "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))


def deduplicate(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The document with the smallest id stays.  Rows without an id stay, and of rows that share an id
    one stays.
    """
    dropped = near_duplicate_groups(documents, id_column, text_column).where("NOT kept").select(id_column)
    dropped = cut(dropped.distinct())
    dropped = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    kept = documents.join(dropped, id_column, "left_anti")
    repeated = cut(kept.groupBy(id_column).count().where(f"count > 1 AND {id_column} IS NOT NULL").select(id_column))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_column, "left_anti").unionByName(
        kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column]))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by near-equal texts and mark the one to keep of each group."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))

"""Documents that contain benchmark items, found by fingerprints of item-sized windows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.lineage import cut
from cellgauge.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# SimHash fingerprints have 64 bits in 8 blocks.  Two texts of similarity 0.75 differ in about 11 of
# them, give or take 3.  Within a radius of 23, some block has two errors at most.
BLOCKS, BLOCK_BITS, RADIUS = 8, 8, 23
# Up to so many benchmark shingles go to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE_WORDS)])


def _shingle_places(texts: DataFrame) -> DataFrame:
    """Every shingle of texts (key columns, words) with its place; shorter texts have none."""
    return (texts.where(F.size("words") >= SHINGLE_WORDS)
            .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
            .select("*", _shingle("words", F.col("at")).alias("shingle")))


def _fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """Shingle weights and the 64-bit SimHash of texts (keys, words).

    A shingle weighs as much as it has occurrences.  A bit of the fingerprint is set if the shingles
    whose hash has it weigh more than the others.
    """
    weighed = _shingle_places(texts).groupBy(*keys, "shingle").agg(F.count("*").alias("weight"))
    bit = [F.shiftrightunsigned("shingle", k).bitwiseAND(F.lit(1)) for k in range(64)]
    summed = weighed.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"),
        *[F.sum(F.col("weight") * (2 * bit[k] - 1)).alias(f"bit{k}") for k in range(64)])
    blocks = []
    for block in range(BLOCKS):
        value = F.lit(0)
        for k in range(BLOCK_BITS):
            value = value + F.when(F.col(f"bit{block * BLOCK_BITS + k}") > 0, 1 << k).otherwise(0)
        blocks.append(value)
    return summed.select(*keys, "weights", F.array(*blocks).alias("blocks"))


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """Benchmark items that documents contain, whole or with small changes.

    Returns a row for each document and item with a similarity of 0.75 or more: the two ids,
    ``start_word`` (where the best window begins), ``similarity`` and ``distance`` (of the
    fingerprints).  Words are compared without case and punctuation.  The similarity is the weighted
    Jaccard similarity of five-word shingles between the item and a window of the document that has
    as many words, or fewer where it reaches beyond the text's beginning or end.  Texts and items that
    are null or have less than five words match nothing, as do rows without an id.  Rows that share an
    id are compared one by one, and the best match counts.

    A window begins at each shingle that the document shares with items.  That is enough: a window
    moved on to its first shared shingle loses none of them.  In the same way, those that reach beyond
    the text's beginning end with a shared shingle.  Windows with too few shared shingles for
    the similarity are left out at once.  Fingerprints of windows and of equally long items are
    matched by blocks of bits with up to two errors, then by their distance, then exactly.
    """
    def row(name: str, text: str) -> Column:
        return F.struct(F.col(name).alias("id"), F.xxhash64(text).alias("copy"))

    items = cut(benchmark.where(F.col(item_column).isNotNull())
                .select(row(item_column, item_text_column).alias("item"), _words(F.col(item_text_column)).alias("words"))
                .where(F.size("words") >= SHINGLE_WORDS).dropDuplicates(["item"]))
    places = cut(_shingle_places(items).select("shingle", F.size("words").alias("n_words")).distinct())
    places = F.broadcast(places) if places.count() <= BROADCAST_SHINGLES else places

    texts = documents.where(F.col(id_column).isNotNull()).select(
        row(id_column, text_column).alias("doc"), _words(F.col(text_column)).alias("words"))
    # In units of the windows' length, one frame suits all lengths.
    over = f"count(at) OVER (PARTITION BY doc, n_words ORDER BY at / double(n_words - {SHINGLE_WORDS - 1}) RANGE BETWEEN "
    end = F.col("at") + SHINGLE_WORDS
    windows = (_shingle_places(texts).join(places, "shingle")
               .select("doc", "n_words", "at", F.slice("words", F.col("at") + 1, F.col("n_words")).alias("words"),
                       F.when(end < F.col("n_words"), F.slice("words", F.lit(1), end)).alias("opening"))
               .withColumn("ahead", F.expr(over + "CURRENT ROW AND 0.999999999D FOLLOWING)"))
               .withColumn("behind", F.expr(over + "UNBOUNDED PRECEDING AND CURRENT ROW)"))
               .select("doc", "n_words", F.explode(F.array(
                   F.struct(F.col("at").alias("start"), "words", F.col("ahead").alias("shared")),
                   F.struct((end - F.col("n_words")).alias("start"), F.col("opening").alias("words"),
                            F.col("behind").alias("shared")))).alias("window"))
               .select("doc", "n_words", "window.*")
               .where(F.col("words").isNotNull() & (F.col("shared") >= SIMILARITY * (F.col("n_words") - SHINGLE_WORDS + 1)))
               .groupBy("doc", "start", "n_words").agg(F.first("words").alias("words")))
    windows = cut(_fingerprints(windows, "doc", "start", "n_words"))

    lengths = items.select("item", F.size("words").alias("n_words"))
    known = cut(_fingerprints(items, "item").join(lengths, "item"))
    errors = [0, *[sum(1 << bit for bit in bits) for n in (1, 2) for bits in combinations(range(BLOCK_BITS), n)]]
    variants = (known.select("item", "n_words", F.posexplode("blocks").alias("block", "value"))
                .select("item", "n_words", "block", F.explode(F.transform(
                    F.array(*map(F.lit, errors)), lambda error: F.col("value").bitwiseXOR(error))).alias("value")))
    pairs = (windows.select("doc", "start", "n_words", F.posexplode("blocks").alias("block", "value"))
             .join(variants, ["n_words", "block", "value"]).select("doc", "start", "n_words", "item").distinct())

    distance = sum((F.bit_count(F.get("w.blocks", F.lit(b)).bitwiseXOR(F.get("i.blocks", F.lit(b))))
                    for b in range(BLOCKS)), F.lit(0))
    total = lambda weights: F.aggregate(F.map_values(weights), F.lit(0).cast("long"), lambda a, b: a + b)
    shared = F.aggregate(F.map_entries("w.weights"), F.lit(0).cast("long"), lambda sum_, entry: sum_ + F.least(
        entry["value"], F.coalesce(F.try_element_at("i.weights", entry["key"]), F.lit(0))))
    return (pairs.join(windows.alias("w"), ["doc", "start", "n_words"]).join(known.drop("n_words").alias("i"), "item")
            .withColumn("distance", distance).where(F.col("distance") <= RADIUS)
            .withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (total("w.weights") + total("i.weights") - F.col("shared")))
            .where(F.col("similarity") >= SIMILARITY)
            .groupBy(F.col("doc.id").alias(id_column), F.col("item.id").alias(item_column)).agg(F.max(F.struct(
                "similarity", (-F.col("start")).alias("before"), "distance")).alias("best"))
            .select(id_column, item_column, F.greatest(-F.col("best.before"), F.lit(0)).alias("start_word"),
                    "best.similarity", "best.distance"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The documents without any benchmark item, with all their columns; rows without an id stay."""
    leaked = find_benchmark_leaks(documents, benchmark, id_column, text_column).select(id_column).distinct()
    return documents.join(leaked, id_column, "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that contain items of the benchmark, with the items."""
    return find_benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))

"""Placing rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.sources.tables import read_table

# A prime; at least a hundred slots for each shard keep shares within one percent of each other.
TABLE_SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The number of the shard that holds each slot.

    Each shard prefers the slots in an order of its own, which its name determines.  The shards take
    turns at claiming the next free slot that they prefer, so their counts differ by one at most, and
    few slots change hands when a shard comes or goes (Eisenbud et al., Maglev, 2016).  ``slots``
    must be a prime number, and no less than the number of shards.  The order of the names doesn't
    matter for the shares, and names must differ.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need names, all different")
    if slots < max(2, len(shards)) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime and no less than the number of shards")
    digests = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "little") for name in shards]
    steps = [1 + (digest >> 64) % (slots - 1) for digest in digests]
    wanted = [digest % slots for digest in digests]
    table, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot], wanted[shard] = shard, (slot + step) % slots
            free -= 1
            if not free:
                return table


def assign_shards(rows: DataFrame, key_column: str, shards: Sequence[str] = SHARDS,
                  slots: int = TABLE_SLOTS, shard_column: str = "shard") -> DataFrame:
    """Add to each row the shard that holds the slot of its key; a column of that name is replaced.

    Equal keys go to one shard, null keys to the shard of slot 0.  The table has a fixed size and is
    broadcast, so that placing a row is one lookup and moves no data.
    """
    spark = rows.sparkSession
    table = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    lookup = spark.range(1).select(F.posexplode(F.split(F.lit(table), ",")).alias("slot", "number")).select(
        F.col("slot").cast("long"), F.get(names, F.col("number").cast("int")).alias("name"))
    slot = F.when(F.col(key_column).isNull(), F.lit(0).cast("long")).otherwise(
        F.pmod(F.xxhash64(F.col(key_column)), F.lit(slots)))
    kept = rows.drop(shard_column)
    return (kept.select(F.struct(*kept.columns).alias("row"), slot.alias("slot"))
            .join(F.broadcast(lookup), "slot").select("row.*", F.col("name").alias(shard_column)))


def write_shards(rows: DataFrame, key_column: str, path: str, shards: Sequence[str] = SHARDS) -> None:
    """Write the rows as Parquet with a folder for each shard; the target must not exist yet."""
    assign_shards(rows, key_column, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their shard, placed by their ids."""
    return assign_shards(read_table(spark, tables, "documents"), "doc_id")

"""The tower store: cleaned towers as Parquet, one folder per radio value.

Layout under a store root::

    snapshot/radio=<R>/part-*.parquet
    diffs/export_date=<D>/radio=<R>/part-*.parquet

Snapshot and diffs are sibling folders, so each can be read (and replaced) on
its own, and every export date is a folder that a reload replaces whole.

A radio value becomes a folder name.  For values too long for one (exports carry
junk radios thousands of characters long) the folder is named by their SHA-256
digest, and the column ``radio_text`` holds the full text; reading restores it.
As with any Hive-style partition, an empty radio '' reads back as NULL.

Rows are range-partitioned on (radio, lon) before writing and sorted within
each file, so a crowded radio is spread over many writers and each file covers
a narrow band of longitudes, which lets box filters skip files by their
min/max statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgauge.schema import SERVED_RADIOS
from cellgauge.sources.dated import replace_dates
from cellgauge.sources.merging import data_files, finish_merge, merge_files, read_merged

# Longest radio value, in UTF-8 bytes, that is stored as its own folder name.  The
# names of longer ones' folders have 64 characters, so they equal no such value.
MAX_RADIO_FOLDER_BYTES = 60

TOWER_FILE_SCHEMA = T.StructType([
    T.StructField("radio_text", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("range", T.IntegerType()),
    T.StructField("radio", T.StringType()),
])
DATED_FILE_SCHEMA = T.StructType(
    TOWER_FILE_SCHEMA.fields[:-1]
    + [T.StructField("export_date", T.DateType()), T.StructField("radio", T.StringType())])


SNAPSHOT_KEYS, DATED_KEYS = ("radio",), ("export_date", "radio")


def snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/snapshot"


def diffs_path(root: str) -> str:
    return f"{root.rstrip('/')}/diffs"


def date_path(root: str, day) -> str:
    return f"{diffs_path(root)}/export_date={day}"


def _foldable(radio: F.Column) -> F.Column:
    return F.octet_length(radio) <= F.lit(MAX_RADIO_FOLDER_BYTES)


def _to_files(towers: DataFrame, extra: list[str]) -> DataFrame:
    """Split radio into the folder value and, for long values, radio_text."""
    radio = F.col("radio")
    return towers.select(
        F.when(~_foldable(radio), radio).alias("radio_text"),
        "lat", "lon", "range", *extra,
        F.when(_foldable(radio), radio).otherwise(F.sha2(radio, 256)).alias("radio"),
    )


def repartition_by_radio(towers: DataFrame) -> DataFrame:
    """Towers shuffled so that each radio's rows are written together.

    Range partitioning on (radio, position, range) rather than hashing on radio
    alone: a crowded radio spreads over many tasks, and so does a crowded position.
    """
    return _spread(towers, ["radio"])


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition on keys, position and range, sorted within each partition.

    No partition count is fixed, so adaptive execution sizes the write tasks
    from the data (coalescing small ranges).
    """
    return df.repartitionByRange(*keys, "lon", "lat", "range").sortWithinPartitions(*keys, "lon", "lat")


def write_towers(towers: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (radio, lat, lon, range) rows partitioned by radio.

    ``mode`` is explicit: 'overwrite' replaces the folder, 'append' adds files.
    """
    files = _spread(_to_files(towers, []), ["radio"])
    files.write.mode(mode).partitionBy("radio").parquet(path)


def write_dated_towers(towers: DataFrame, path: str, dates: set[dt.date]) -> None:
    """Write (export_date, radio, lat, lon, range) rows under ``path`` by date and radio.

    The rows replace everything stored for ``dates``; all other dates stay untouched.
    """
    finish_merge(towers.sparkSession, path, DATED_FILE_SCHEMA, DATED_KEYS)
    replace_dates(_spread(_to_files(towers, ["export_date"]), ["export_date", "radio"]), path, dates, DATED_KEYS)


def write_one_date(towers: DataFrame, root: str, day) -> None:
    """Replace the whole folder of one export date with ``towers``."""
    finish_merge(towers.sparkSession, diffs_path(root), DATED_FILE_SCHEMA, DATED_KEYS)
    files = _spread(_to_files(towers, []), ["radio"])
    files.write.mode("overwrite").partitionBy("radio").parquet(date_path(root, day))


def merge_small_files(spark: SparkSession, root: str) -> None:
    """Merge the small files of the snapshot and of every export date, within each radio.

    The stored rows stay the same, and later loads replace single dates as before.  Run it while no load
    does.  A catalog table of the store must be registered again to see the new files.
    """
    merge_files(spark, snapshot_path(root), TOWER_FILE_SCHEMA, SNAPSHOT_KEYS)
    merge_files(spark, diffs_path(root), DATED_FILE_SCHEMA, DATED_KEYS)


def file_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and data files of each export (NULL: the snapshot) and radio value."""
    snap = data_files(spark, snapshot_path(root), TOWER_FILE_SCHEMA, SNAPSHOT_KEYS)
    files = snap.withColumn("export_date", F.lit(None).cast("date")).unionByName(
        data_files(spark, diffs_path(root), DATED_FILE_SCHEMA, DATED_KEYS))
    counts = files.groupBy("export_date", F.col("radio").alias("folder")).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"))
    stored = [read_merged(spark, snapshot_path(root), TOWER_FILE_SCHEMA, SNAPSHOT_KEYS),
              read_merged(spark, diffs_path(root), DATED_FILE_SCHEMA, DATED_KEYS)]
    snap_texts, diff_texts = (part.where(~_foldable(F.col("radio"))).select("radio", "radio_text") for part in stored)
    texts = snap_texts.unionByName(diff_texts).groupBy(F.col("radio").alias("folder")).agg(F.min("radio_text").alias("text"))
    return counts.join(texts, "folder", "left").select(
        "export_date", F.coalesce("text", "folder").alias("radio"), "n_rows", "n_files")


def _from_files(df: DataFrame, extra: list[str]) -> DataFrame:
    """Stored rows with their radio restored.

    Written as two branches so that a filter on radio stays a filter on the
    partition column for ordinary values (only matching folders are read),
    while long values come from the folders named by digests alone.
    """
    plain = df.where(F.col("radio_text").isNull()).select(*extra, "radio", "lat", "lon", "range")
    long_values = df.where(~_foldable(F.col("radio"))).select(*extra, F.col("radio_text").alias("radio"), "lat", "lon", "range")
    return plain.unionByName(long_values)


def read_towers(spark: SparkSession, path: str) -> DataFrame:
    """Stored (radio, lat, lon, range) rows; an empty or missing folder gives none."""
    return _from_files(read_merged(spark, path, TOWER_FILE_SCHEMA, SNAPSHOT_KEYS), [])


def read_dated_towers(spark: SparkSession, path: str) -> DataFrame:
    """Stored (export_date, radio, lat, lon, range) rows of a diffs folder."""
    return _from_files(read_merged(spark, path, DATED_FILE_SCHEMA, DATED_KEYS), ["export_date"])


def read_radio(spark: SparkSession, path: str, radio: str) -> DataFrame:
    """(lat, lon, range) of one radio value, compared exactly.

    The value names its folder, so only that is read; a radio without rows
    returns nothing rather than failing.
    """
    folder = F.lit(radio) if len(radio.encode("utf-8")) <= MAX_RADIO_FOLDER_BYTES else F.sha2(F.lit(radio), 256)
    return read_merged(spark, path, TOWER_FILE_SCHEMA, SNAPSHOT_KEYS).where(F.col("radio") == folder).select("lat", "lon", "range")


def served_state_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot rows plus stored diff rows of every date, appended."""
    snap = read_towers(spark, snapshot_path(root))
    diffs = read_dated_towers(spark, diffs_path(root)).drop("export_date")
    return snap.unionByName(diffs)


def served_towers_from_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored state of the served radios, read from their folders only."""
    files = [read_merged(spark, snapshot_path(root), TOWER_FILE_SCHEMA, SNAPSHOT_KEYS),
             read_merged(spark, diffs_path(root), DATED_FILE_SCHEMA, DATED_KEYS)]
    snap, diffs = (part.where(F.col("radio").isin(*SERVED_RADIOS)).select("radio", "lat", "lon", "range") for part in files)
    return snap.unionByName(diffs)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the tower folder at ``path`` as the external catalog table
    ``name``, partitioned by radio.

    One name maps to one path: registering a name that already points
    elsewhere raises instead of moving or wiping either folder.  Registering
    never writes data, so a table's files are only ever changed by the writes
    above; registering again picks up radio folders added since.
    """
    if spark.catalog.tableExists(name):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
            F.col("col_name") == "Location").select("data_type").first()
        current = (location[0] if location else "").rstrip("/")
        if current.removeprefix("file:") != path.rstrip("/").removeprefix("file:"):
            raise ValueError(f"table {name} already points at {current}, not {path}")
    else:
        spark.sql(
            f"CREATE TABLE {name} (radio_text STRING, lat DOUBLE, lon DOUBLE, `range` INT, radio STRING) "
            f"USING parquet PARTITIONED BY (radio) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def read_table_towers(spark: SparkSession, name: str) -> DataFrame:
    """(radio, lat, lon, range) rows of a registered tower table."""
    return _from_files(spark.table(name), [])

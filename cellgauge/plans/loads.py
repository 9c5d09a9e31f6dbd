"""Load jobs: build and update the tower store and the serving tables.

* :func:`load_snapshot` - full load from the full export; replaces the store
  (the snapshot and any diffs loaded before it) and all serving tables.
* :func:`load_daily_diff` - one export date; replaces that date's folder and
  appends its rows to the serving tables.
* :func:`backfill_daily_diffs` - every export date found, each replaced once.
* :func:`load_raw_export_files` - full and diff exports together in one run.
* :func:`rebuild_serving_tables` - serving tables recomputed from the store.
* :func:`build_tower_state`, :func:`merge_diff_into_state` - the merged
  one-row-per-tower state, built from the exports or advanced by one date.
* :func:`land_raw_exports` - exports kept as text, partitioned by date.

Every store write replaces a whole snapshot or whole dates, so rerunning any load
leaves the store unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgauge.functions.files import export_date, file_stem
from cellgauge.operators.clean import clean_dated, clean_towers, rejected_rows
from cellgauge.operators.state import merge_state, upsert_state
from cellgauge.sources import exports, store
from cellgauge.sources.dated import delivered_dates, read_folder, replace_dates
from cellgauge.sources.serving import ServingTarget, publish
from cellgauge.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_SCHEMA


def _retire_diffs(spark: SparkSession, root: str) -> None:
    """Replace the diffs folder with an empty one: diffs loaded before a full
    load are no longer part of the served state."""
    empty = spark.createDataFrame([], store.DATED_FILE_SCHEMA)
    empty.write.mode("overwrite").partitionBy("export_date", "radio").parquet(store.diffs_path(root))


def quarantine_path(root: str) -> str:
    """Folder beside the store holding the rows that cleaning dropped."""
    return f"{root.rstrip('/')}/quarantine"


def write_quarantine(raw_with_dates: DataFrame, root: str, dates: set[dt.date | None]) -> None:
    """Replace the quarantined rows of ``dates`` (None: the snapshot) with those that cleaning drops now."""
    replace_dates(rejected_rows(raw_with_dates), quarantine_path(root), dates)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows: export_date, reason and the 14 raw columns."""
    schema = T.StructType([T.StructField("reason", T.StringType()), *RAW_SCHEMA.fields,
                           T.StructField("export_date", T.DateType())])
    return read_folder(spark, quarantine_path(root), schema).select("export_date", "reason", *RAW_COLUMNS)


def load_snapshot(spark: SparkSession, source: str | list[str], root: str,
                  serving: ServingTarget | None = None, table_name: str | None = None) -> None:
    """Full load: clean every full export under ``source`` into the store.

    The snapshot folder is replaced, earlier diffs are retired, dropped rows
    are kept with their reason in the quarantine beside the store, the store
    may be registered as catalog table ``table_name``, and the four serving
    tables are replaced from the stored rows (read back with radio pruning).
    The typed export is persisted for the two writes, so a gzip file is
    decompressed once.  Without a full export under ``source``, nothing changes
    and FileNotFoundError is raised.
    """
    found = exports.scan_snapshot_csv(spark, source)
    if not found.inputFiles():
        raise FileNotFoundError(f"no full export under {source}")
    raw = found.withColumn("export_date", F.lit(None).cast("date")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_towers(clean_towers(raw), store.snapshot_path(root), mode="overwrite")
        write_quarantine(raw, root, {None})
    finally:
        raw.unpersist()
    _retire_diffs(spark, root)
    if table_name:
        store.register_table(spark, table_name, store.snapshot_path(root))
    if serving is not None:
        publish(store.read_towers(spark, store.snapshot_path(root)), serving, "overwrite")


def load_daily_diff(spark: SparkSession, source_dir: str, day, root: str,
                    serving: ServingTarget | None = None) -> None:
    """Daily load of ``day``: its diff file is cleaned and stored as the whole
    folder of that date (replacing an earlier load of the same date), then its
    served rows are appended to the serving tables.

    A missing file raises before anything changes.  A radio without rows
    publishes nothing.
    """
    raw = exports.scan_daily_diff(spark, source_dir, day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_one_date(clean_towers(raw), root, day)
        write_quarantine(raw, root, {dt.date.fromisoformat(str(day))})
    finally:
        raw.unpersist()
    if serving is not None:
        publish(store.read_towers(spark, store.date_path(root, day)), serving, "append")


def backfill_daily_diffs(spark: SparkSession, source_dir: str, root: str) -> None:
    """Load every export date found under ``source_dir`` in one job; each date
    with a file replaces all that was stored for it, and all other dates stay."""
    raw = exports.scan_all_diffs(spark, source_dir)
    dates = delivered_dates(raw.inputFiles())
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_dated_towers(clean_dated(raw), store.diffs_path(root), dates)
        write_quarantine(raw, root, dates)
    finally:
        raw.unpersist()


def load_raw_export_files(spark: SparkSession, source_dir: str, root: str) -> None:
    """Load every full and diff export under ``source_dir`` in one run.

    All full exports together form the snapshot; each date's diff files, from
    any folder, form that date's replaceable folder; dropped rows go to the
    quarantine beside the store.  Without a full export, the stored snapshot
    stays as it is.
    """
    rows = exports.scan_exports(spark, source_dir)
    dates = delivered_dates(rows.inputFiles())
    rows = rows.where(F.col("export_date").isNotNull() | (F.col("file") == "cell_towers.csv")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        full = rows.where(F.col("export_date").isNull())
        dated = rows.where(F.col("export_date").isNotNull())
        if None in dates:
            store.write_towers(clean_towers(full), store.snapshot_path(root), mode="overwrite")
        store.write_dated_towers(clean_dated(dated), store.diffs_path(root), dates - {None})
        write_quarantine(rows.select("export_date", *RAW_COLUMNS), root, dates)
    finally:
        rows.unpersist()


def build_tower_state(spark: SparkSession, snapshot_source: str | list[str], diff_source: str,
                      state_path: str) -> None:
    """Write the merged tower state (one current row per tower, the latest
    version winning) from the full export and every diff export, replacing
    the table at ``state_path``.  Rebuilding from the same files gives the
    same table."""
    snap = exports.scan_snapshot_csv(spark, snapshot_source).withColumn("export_date", F.lit(None).cast("date"))
    state = upsert_state(snap, exports.scan_all_diffs(spark, diff_source))
    state.write.mode("overwrite").parquet(state_path)


def merge_diff_into_state(spark: SparkSession, state_path: str, source_dir: str, day,
                          out_path: str) -> None:
    """Apply the diff export of ``day`` to the merged state at ``state_path``
    and write the result to ``out_path`` (a new folder: a table is never
    rewritten while it is being read).  Applying the same date again gives
    the same rows."""
    state = spark.read.parquet(state_path)
    merge_state(state, exports.scan_daily_diff(spark, source_dir, day)).write.mode("overwrite").parquet(out_path)


def rebuild_serving_tables(spark: SparkSession, root: str, serving: ServingTarget) -> None:
    """Replace the four serving tables with the stored snapshot plus every
    stored diff (appended), repairing any failed or repeated append."""
    publish(store.served_state_from_store(spark, root), serving, "overwrite")


def land_raw_exports(spark: SparkSession, source_dir: str, raw_root: str) -> None:
    """Keep every export file under ``source_dir`` with all fourteen columns as
    text, partitioned by export date (the full export under a NULL date).

    Landing a date again replaces what was kept of it, also if its file has no rows any more;
    other dates stay.
    """
    text = exports.read_export_text(spark, source_dir)
    landed = text.select(
        file_stem(F.col("path")).alias("file"), *RAW_COLUMNS, export_date(F.col("path")).alias("export_date"))
    replace_dates(landed, raw_root, delivered_dates(text.inputFiles()))


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed export rows: file, export_date and the 14 raw columns as text."""
    schema = T.StructType([T.StructField("file", T.StringType()), *RAW_TEXT_SCHEMA.fields,
                           T.StructField("export_date", T.DateType())])
    return read_folder(spark, raw_root, schema).select("file", "export_date", *RAW_COLUMNS)

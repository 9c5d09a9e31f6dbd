"""Cleaning and routing of tower exports.

Cleaning projects an export to radio, lat, lon and range, drops the excluded
radio and incomplete rows, and keeps everything else untouched: duplicates,
negative ranges, out-of-range or infinite coordinates and unserved radios all
stay.  Routing splits the cleaned rows into the served radios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.towers import drop_reason, is_finite, is_kept, is_served
from cellgauge.schema import EXCLUDED_RADIO, RAW_COLUMNS, SERVED_RADIOS, TOWER_COLUMNS


def project_towers(raw: DataFrame) -> DataFrame:
    """The four kept columns (radio, lat, lon, range) of every row, duplicates kept."""
    return raw.select(*TOWER_COLUMNS)


def exclude_radio(towers: DataFrame, radio: str = EXCLUDED_RADIO) -> DataFrame:
    """Rows whose radio is not exactly ``radio``; a NULL radio fails the test too."""
    return towers.where(F.col("radio") != F.lit(radio))


def drop_incomplete(towers: DataFrame) -> DataFrame:
    """Rows with radio, lat, lon and range present and lat, lon not NaN."""
    return towers.na.drop(subset=TOWER_COLUMNS)


def clean_towers(raw: DataFrame) -> DataFrame:
    """Kept rows of an export as (radio, lat, lon, range), duplicates kept.

    Columns are pruned before the filter runs, so a Parquet or CSV scan reads
    only the four kept columns.
    """
    return raw.select(*TOWER_COLUMNS).where(is_kept())


def clean_dated(raw: DataFrame) -> DataFrame:
    """Kept rows of dated exports as (export_date, radio, lat, lon, range)."""
    return raw.select("export_date", *TOWER_COLUMNS).where(is_kept())


def route_by_radio(towers: DataFrame) -> DataFrame:
    """Cleaned rows whose radio is exactly one of the served radios."""
    return towers.where(is_served())


def serving_tables(towers: DataFrame) -> dict[str, DataFrame]:
    """One (lat, lon, range) table per served radio.

    Each is a filter on the same plan, so a partitioned store prunes to the
    radio's folder.  Rows with infinite coordinates are left out: SQL serving
    databases cannot store them.
    """
    publishable = towers.where(is_finite("lat") & is_finite("lon"))
    return {
        radio: publishable.where(F.col("radio") == radio).select("lat", "lon", "range")
        for radio in SERVED_RADIOS
    }


def served_state(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """The appended state: kept snapshot rows plus kept rows of every diff.

    Rows are appended, never merged; a tower restated k times appears k + 1
    times, exactly as the serving tables hold it.
    """
    return clean_towers(snapshot_raw).unionByName(clean_towers(diffs_raw))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with every raw column and a reason.

    ``raw`` must carry export_date (NULL for the snapshot).  Together with the
    kept rows these are exactly the input.
    """
    return (
        raw.select("export_date", drop_reason().alias("reason"), *RAW_COLUMNS)
        .where(F.col("reason").isNotNull())
    )

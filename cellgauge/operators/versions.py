"""Towers over time: every version with the dates between which it was current, and moves.

Both first pick one row for each tower and export with a ``max`` over an
ordering struct, which combines before the shuffle.  What is left of a tower is
at most one row per export date, so the windows over a tower stay small however
often an export repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.sphere import distance_m, on_globe, unit_vector
from cellgauge.functions.towers import has_tower_key, is_kept
from cellgauge.schema import TOWER_KEY

HISTORY_COLUMNS = [*TOWER_KEY, "lat", "lon", "range", "valid_from", "valid_to"]

# Positions nearer than this to each other count as the same.
SAME_PLACE_M = 0.01


def tower_history(exports: DataFrame) -> DataFrame:
    """Every version of each tower, from kept rows with a full key and ``updated``.

    ``exports`` has the raw columns and export_date, which is NULL for the snapshot; the snapshot
    comes before all dates.  After each export, a tower's state is its row with the greatest
    ``updated`` so far; ties go to the later export, then to the greatest range, lat and lon.  A
    version lasts while lat, lon and range stay equal: from ``valid_from`` (NULL: the snapshot) to
    ``valid_to`` (NULL: it is current).
    """
    rows = exports.where(is_kept() & has_tower_key() & F.col("updated").isNotNull())
    best = rows.groupBy(*TOWER_KEY, "export_date").agg(F.max(F.struct("updated", "range", "lat", "lon")).alias("row"))
    tower = Window.partitionBy(*TOWER_KEY).orderBy(F.asc_nulls_first("export_date"))
    # NULL is lowest in a struct's order too, so the snapshot loses ties to every date.
    state = F.max(F.struct("row.updated", "export_date", "row.range", "row.lat", "row.lon")).over(
        tower.rowsBetween(Window.unboundedPreceding, 0))
    version = F.struct("state.lat", "state.lon", "state.range")
    return (
        best.withColumn("state", state)
        .withColumn("version", version)
        .withColumn("before", F.lag("version").over(tower))
        .where(F.col("before").isNull() | (F.col("before") != F.col("version")))
        .select(*TOWER_KEY, "version.*", F.col("export_date").alias("valid_from"),
                F.lead("export_date").over(tower).alias("valid_to"))
    )


def history_as_of(history: DataFrame, day) -> DataFrame:
    """The versions that were current after the export of ``day`` (None: after the snapshot) was loaded."""
    if day is None:
        return history.where(F.col("valid_from").isNull())
    date = F.lit(day).cast("date")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= date))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))


def tower_moves(diffs: DataFrame) -> DataFrame:
    """Towers whose position differs from that on their last earlier export date.

    A tower's position on a date is that of its row with the greatest ``updated`` (NULL is lowest);
    ties go to the greatest lat, then lon.  Rows without a full tower key or beyond 180 or 90 degrees
    are ignored; radio and range don't matter.
    """
    rows = diffs.where(has_tower_key() & F.col("export_date").isNotNull() & on_globe("lon", "lat"))
    tower = Window.partitionBy(*TOWER_KEY).orderBy("export_date")
    return (
        rows.groupBy(*TOWER_KEY, "export_date").agg(F.max(F.struct("updated", "lat", "lon")).alias("row"))
        .withColumn("at", unit_vector(F.col("row.lon"), F.col("row.lat")))
        .select(*TOWER_KEY, F.lag("export_date").over(tower).alias("from_date"), F.col("export_date").alias("to_date"),
                F.lag("at").over(tower).alias("before"), "at")
        .where("from_date IS NOT NULL")
        .select(*TOWER_KEY, "from_date", "to_date", distance_m("before", "at").alias("distance_m"))
        .where(F.col("distance_m") >= SAME_PLACE_M)
    )

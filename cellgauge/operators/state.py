"""Merged tower state: one current row per tower instead of appended rows.

The serving tables append every diff row, so a restated tower counts once per
appearance.  The merged state keeps one row per tower (radio, mcc, net, area,
cell): the version with the greatest ``updated``, ties going to the later
export date, with the snapshot earlier than every date.  The choice is a
``max`` over an ordering struct, a hash aggregate with map-side partial
aggregation, so a tower restated millions of times is combined before the
shuffle and never sorted whole in one task.  Merging the same rows again is a
no-op, so applying a date twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.towers import has_tower_key, is_kept
from cellgauge.schema import TOWER_KEY

STATE_COLUMNS = [*TOWER_KEY, "lat", "lon", "range", "updated", "source_date"]

# Stands for the snapshot when export dates are ordered: earlier than any date.
_BEFORE_ANY_DATE = "0001-01-01"


def candidate_rows(raw: DataFrame) -> DataFrame:
    """Kept rows with a full tower key and ``updated``, as state columns.

    ``raw`` must carry export_date (NULL for the snapshot).
    """
    return (
        raw.where(is_kept() & has_tower_key() & F.col("updated").isNotNull())
        .select(*TOWER_KEY, "lat", "lon", "range", "updated",
                F.col("export_date").alias("source_date"))
    )


def latest_per_tower(rows: DataFrame) -> DataFrame:
    """One row per tower: greatest updated, then latest source_date."""
    order = F.struct(
        F.col("updated"),
        F.coalesce(F.col("source_date"), F.lit(_BEFORE_ANY_DATE).cast("date")).alias("date_rank"),
        F.col("lat"), F.col("lon"), F.col("range"), F.col("source_date"),
    )
    return (
        rows.groupBy(*TOWER_KEY).agg(F.max(order).alias("best"))
        .select(*TOWER_KEY, "best.lat", "best.lon", "best.range", "best.updated", "best.source_date")
    )


def merge_state(state: DataFrame, diff_raw: DataFrame) -> DataFrame:
    """Apply diff rows to an existing merged state; repeatable."""
    return latest_per_tower(state.select(*STATE_COLUMNS).unionByName(candidate_rows(diff_raw)))


def upsert_state(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """The merged state of a snapshot and all its diffs."""
    snap = snapshot_raw.withColumn("export_date", F.lit(None).cast("date"))
    return latest_per_tower(candidate_rows(snap).unionByName(candidate_rows(diffs_raw)))

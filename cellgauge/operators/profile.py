"""Profiles of tower exports: volumes, duplicates, implausible values, drops.

Every profile is a grouped aggregation with map-side partial aggregation, so
hot groups (a country, a date, a block of copied rows) are combined before the
shuffle and no group is ever gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.towers import has_tower_key, is_finite, is_kept, is_served
from cellgauge.schema import EXCLUDED_RADIO, RAW_COLUMNS, SERVED_RADIOS, TOWER_KEY


def _count_if(cond: F.Column) -> F.Column:
    return F.count_if(cond)


def radio_counts(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """Kept rows per exact radio value in the snapshot and the diffs, with
    whether that value is served."""
    tagged = (
        snapshot_raw.where(is_kept()).select("radio", F.lit(True).alias("in_snapshot"))
        .unionByName(diffs_raw.where(is_kept()).select("radio", F.lit(False).alias("in_snapshot")))
    )
    return tagged.groupBy("radio").agg(
        _count_if(F.col("in_snapshot")).alias("n_snapshot"),
        _count_if(~F.col("in_snapshot")).alias("n_diffs"),
    ).withColumn("served", is_served())


def problems() -> list[tuple[str, F.Column]]:
    """Implausible values that cleaning keeps, as (name, test) pairs."""
    return [
        ("lon_out_of_range", ~F.col("lon").between(F.lit(-180.0), F.lit(180.0))),
        ("lat_out_of_range", ~F.col("lat").between(F.lit(-90.0), F.lit(90.0))),
        ("range_not_positive", F.col("range") <= F.lit(0)),
        ("unserved_radio", ~is_served()),
        ("updated_before_created", F.coalesce(F.col("updated") < F.col("created"), F.lit(False))),
    ]


def invalid_values(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """Kept rows with each implausible value, per source; all pairs present.

    Each source is one global aggregate, which always yields a row, so a
    source without kept rows still reports zeros.
    """
    def per_source(raw: DataFrame, source: str) -> DataFrame:
        tests = problems()
        counts = raw.where(is_kept()).agg(*[_count_if(test).alias(name) for name, test in tests])
        pairs = F.explode(F.array(*[
            F.struct(F.lit(name).alias("problem"), F.col(name).alias("n_rows")) for name, _ in tests
        ]))
        return counts.select(F.lit(source).alias("source"), pairs.alias("p")).select(
            "source", "p.problem", "p.n_rows")

    return per_source(snapshot_raw, "snapshot").unionByName(per_source(diffs_raw, "diffs"))


def exports_of(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """All raw rows of both tables with export_date (NULL for the snapshot)."""
    snap = snapshot_raw.select(F.lit(None).cast("date").alias("export_date"), *RAW_COLUMNS)
    return snap.unionByName(diffs_raw.select("export_date", *RAW_COLUMNS))


def duplicate_rows(exports: DataFrame) -> DataFrame:
    """Per export: all rows, distinct rows and the surplus of exact repeats.

    Rows are grouped on every column (NULL matching NULL, NaN matching NaN),
    so a block of copies collapses in the map-side partial aggregation.
    """
    per_row = exports.groupBy("export_date", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("export_date").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
    ).withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


def snapshot_tower_keys(snapshot_raw: DataFrame) -> DataFrame:
    """Distinct tower identities of the snapshot, with a marker column."""
    return (
        snapshot_raw.where(has_tower_key()).select(*TOWER_KEY).distinct()
        .withColumn("in_snapshot", F.lit(True))
    )


def daily_volume(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """Per export date: rows read and kept, towers restated and new."""
    volume = diffs_raw.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        _count_if(F.coalesce(is_kept(), F.lit(False))).alias("rows_kept"),
    )
    towers = (
        diffs_raw.where(has_tower_key()).select("export_date", *TOWER_KEY).distinct()
        .join(snapshot_tower_keys(snapshot_raw), TOWER_KEY, "left")
        .groupBy("export_date").agg(
            _count_if(F.col("in_snapshot").isNotNull()).alias("towers_restated"),
            _count_if(F.col("in_snapshot").isNull()).alias("towers_new"),
        )
    )
    return (
        volume.join(towers, "export_date", "left")
        .select(
            "export_date", "rows_read", "rows_kept",
            F.coalesce("towers_restated", F.lit(0)).cast("long").alias("towers_restated"),
            F.coalesce("towers_new", F.lit(0)).cast("long").alias("towers_new"),
        )
    )


def missing_dates(diffs_raw: DataFrame) -> DataFrame:
    """Calendar dates between the first and last export date with no export."""
    span = diffs_raw.agg(F.min("export_date").alias("first"), F.max("export_date").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("export_date"))
    present = diffs_raw.select("export_date").distinct()
    return calendar.join(present, "export_date", "left_anti")


def update_counts(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """Per tower restated in the diffs: rows, dates, first and last date, and
    whether the snapshot knows it."""
    per_tower = diffs_raw.where(has_tower_key()).groupBy(*TOWER_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("export_date").alias("n_dates"),
        F.min("export_date").alias("first_date"),
        F.max("export_date").alias("last_date"),
    )
    return (
        per_tower.join(snapshot_tower_keys(snapshot_raw), TOWER_KEY, "left")
        .withColumn("in_snapshot", F.coalesce("in_snapshot", F.lit(False)))
        .select(*TOWER_KEY, "n_rows", "n_dates", "first_date", "last_date", "in_snapshot")
    )


def diff_changes(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """Each diff row restating a snapshot tower with one unambiguous position:
    snapshot and diff range, and whether the position moved."""
    versions = (
        snapshot_raw.where(has_tower_key())
        .select(*TOWER_KEY, "lat", "lon", "range").distinct()
        .groupBy(*TOWER_KEY).agg(
            F.count(F.lit(1)).alias("versions"),
            F.first("lat").alias("s_lat"), F.first("lon").alias("s_lon"),
            F.first("range").alias("range_before"),
        )
        .where(F.col("versions") == 1)
        .drop("versions")
    )
    moved = ~(F.col("lat").eqNullSafe(F.col("s_lat")) & F.col("lon").eqNullSafe(F.col("s_lon")))
    return (
        diffs_raw.where(has_tower_key())
        .select(*TOWER_KEY, "export_date", "lat", "lon", "range")
        .join(versions, TOWER_KEY)
        .select(*TOWER_KEY, "export_date", "range_before",
                F.col("range").alias("range_after"), moved.alias("moved"))
    )


def load_summary(exports: DataFrame) -> DataFrame:
    """Per load (snapshot, then each export date): rows read, kept, dropped
    for the excluded radio or missing values, and kept rows served or not."""
    kept = F.coalesce(is_kept(), F.lit(False))
    nr = F.col("radio").eqNullSafe(F.lit(EXCLUDED_RADIO))
    return exports.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        _count_if(kept).alias("rows_kept"),
        _count_if(nr).alias("dropped_nr"),
        _count_if(~nr & ~kept).alias("dropped_incomplete"),
        _count_if(kept & is_served()).alias("kept_served"),
        _count_if(kept & ~is_served()).alias("kept_unserved"),
    )


def cell_density(towers: DataFrame) -> DataFrame:
    """Served towers with finite coordinates per one-degree cell and radio:
    count and unrounded mean range."""
    return (
        towers.where(is_served() & is_finite("lon") & is_finite("lat"))
        .withColumn("cell_lon", F.floor("lon").try_cast("int"))
        .withColumn("cell_lat", F.floor("lat").try_cast("int"))
        .groupBy("cell_lon", "cell_lat", "radio")
        .agg(F.count(F.lit(1)).alias("n_towers"), F.avg("range").alias("avg_range"))
    )


def dense_cells(towers: DataFrame, one_in: int = 200) -> DataFrame:
    """One-degree cells that hold at least one in ``one_in`` of all served towers on the globe.

    Four rows per cell: each radio's towers there, and their share of all towers of that radio.
    The counts have a row per cell, so at most 65,341 rows at any number of towers.
    """
    counts = (
        towers.where(is_served() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
        .groupBy(F.floor("lon").cast("int").alias("cell_lon"), F.floor("lat").cast("int").alias("cell_lat"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("radio") == r).alias(r) for r in SERVED_RADIOS])
    )
    totals = counts.select(F.struct(*[F.sum(c).alias(c) for c in ("n", *SERVED_RADIOS)])).scalar()
    rows = F.explode(F.array(*[
        F.struct(F.lit(r).alias("radio"), F.col(r).alias("n_towers"),
                 F.coalesce(F.try_divide(F.col(r), F.col("totals")[r]), F.lit(0.0)).alias("share"))
        for r in SERVED_RADIOS]))
    return (counts.withColumn("totals", totals).where(one_in * F.col("n") >= F.col("totals")["n"])
            .select("cell_lon", "cell_lat", rows.alias("row")).select("cell_lon", "cell_lat", "row.*"))

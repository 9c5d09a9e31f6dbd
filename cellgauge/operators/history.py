"""Coverage over time: as of a date, the change one date brings, and the
history after every export date.

The state as of a date is the coverage report over the snapshot and the diffs
up to that date.  Grade changes and the history run a single box join whose
tower side carries the export date (NULL for the snapshot), so the per-date
contributions are summed once; the states after each date are running sums
over a bounded number of dates per probe and radio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.coverage import grade, rounded_mean
from cellgauge.operators.clean import clean_dated, clean_towers
from cellgauge.operators.coverage import coverage_report
from cellgauge.operators.spatial import box_sums
from cellgauge.schema import SERVED_RADIOS


def _dated_towers(snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    snap = clean_towers(snapshot_raw).withColumn("export_date", F.lit(None).cast("date"))
    return snap.unionByName(clean_dated(diffs_raw))


def _probe_radios(probes: DataFrame) -> DataFrame:
    radios = F.explode(F.array(*[F.lit(r) for r in SERVED_RADIOS])).alias("radio")
    return probes.select("probe_id", "plon", "plat", radios)


def _join_sums(rows: DataFrame, sums: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Left-join point sums onto probe rows on (plon, plat) and ``keys``;
    adds ``<prefix>_n`` and ``<prefix>_total``."""
    s = sums.select(F.col("x").alias("_x"), F.col("y").alias("_y"),
                    *[F.col(k).alias(f"_{k}") for k in keys],
                    F.col("n").alias(f"{prefix}_n"), F.col("total").alias(f"{prefix}_total"))
    cond = (F.col("plon") == F.col("_x")) & (F.col("plat") == F.col("_y"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_{k}"))
    return rows.join(s, cond, "left").drop("_x", "_y", *[f"_{k}" for k in keys])


def coverage_as_of(probes: DataFrame, snapshot_raw: DataFrame, diffs_raw: DataFrame,
                   as_of) -> DataFrame:
    """Grades per probe as the serving tables stood after loading date ``as_of``."""
    diffs_upto = diffs_raw.where(F.col("export_date") <= F.lit(as_of).cast("date"))
    towers = clean_towers(snapshot_raw).unionByName(clean_towers(diffs_upto))
    return coverage_report(probes, towers)


def grade_changes(probes: DataFrame, snapshot_raw: DataFrame, diffs_raw: DataFrame,
                  day) -> DataFrame:
    """Probes and radios whose grade changes when the diff of ``day`` is loaded."""
    d = F.lit(day).cast("date")
    towers = (
        _dated_towers(snapshot_raw, diffs_raw.where(F.col("export_date") <= d))
        .withColumn("on_day", F.coalesce(F.col("export_date") == d, F.lit(False)))
        .drop("export_date")
    )
    sums = box_sums(probes.select(F.col("plon").alias("x"), F.col("plat").alias("y")),
                    towers, by=["on_day"])
    per_point = sums.groupBy("x", "y", "radio").agg(
        F.sum(F.when(~F.col("on_day"), F.col("n")).otherwise(F.lit(0))).alias("n"),
        F.sum(F.when(~F.col("on_day"), F.col("total")).otherwise(F.lit(0))).alias("total"),
        F.sum("n").alias("n_after"),
        F.sum("total").alias("total_after"),
    )
    rows = _join_sums(_probe_radios(probes), per_point.drop("n_after", "total_after"), ["radio"], "b")
    after = per_point.select("x", "y", "radio", F.col("n_after").alias("n"),
                             F.col("total_after").alias("total"))
    rows = _join_sums(rows, after, ["radio"], "a")
    rows = (
        rows.withColumn("b_n", F.coalesce("b_n", F.lit(0)))
        .withColumn("a_n", F.coalesce("a_n", F.lit(0)))
        .withColumn("avg_before", rounded_mean("b_total", "b_n"))
        .withColumn("avg_after", rounded_mean("a_total", "a_n"))
        .withColumn("grade_before", grade("avg_before"))
        .withColumn("grade_after", grade("avg_after"))
    )
    return rows.where(F.col("grade_before") != F.col("grade_after")).select(
        "probe_id", "radio", "grade_before", "grade_after", "avg_before", "avg_after")


def coverage_history(probes: DataFrame, snapshot_raw: DataFrame, diffs_raw: DataFrame) -> DataFrame:
    """Per probe, served radio and export date present in the diffs: coverage
    after that date's load.

    The calendar comes from scalar subqueries on the diffs (first and last
    date), so no date list passes through the Spark driver.
    """
    towers = _dated_towers(snapshot_raw, diffs_raw)
    sums = box_sums(probes.select(F.col("plon").alias("x"), F.col("plat").alias("y")),
                    towers, by=["export_date"])
    base = sums.where(F.col("export_date").isNull()).drop("export_date")
    deltas = sums.where(F.col("export_date").isNotNull())

    dates = diffs_raw.select("export_date").distinct()
    first = diffs_raw.select(F.min("export_date")).scalar()
    last = diffs_raw.select(F.max("export_date")).scalar()
    calendar = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("export_date")
    rows = (
        _probe_radios(probes).select("*", calendar)
        .join(dates, "export_date", "left_semi")
    )
    rows = _join_sums(rows, base, ["radio"], "b")
    rows = _join_sums(rows, deltas, ["radio", "export_date"], "d")
    upto = (Window.partitionBy("probe_id", "radio").orderBy("export_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (
        rows.withColumn("n_towers", (F.coalesce("b_n", F.lit(0))
                                     + F.sum(F.coalesce("d_n", F.lit(0))).over(upto)).cast("long"))
        .withColumn("total", F.coalesce("b_total", F.lit(0))
                    + F.sum(F.coalesce("d_total", F.lit(0))).over(upto))
        .withColumn("avg_range", rounded_mean("total", "n_towers"))
        .withColumn("grade", grade("avg_range"))
    )
    return rows.select("probe_id", "radio", "export_date", "n_towers", "avg_range", "grade")

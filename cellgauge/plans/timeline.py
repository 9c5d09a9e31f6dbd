"""Coverage across load dates, over merged state, and on the whole-degree grid.

Each job takes a Spark session and the folder holding ``tower_snapshot``,
``tower_diffs`` and ``probes``; dated jobs also take the export date.  The
``*_SQL`` constants state the same results in plain SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge import sql_fragments as Q
from cellgauge.operators import grid, history
from cellgauge.operators.clean import served_state
from cellgauge.operators.coverage import coverage_means
from cellgauge.operators.state import upsert_state
from cellgauge.plans.quality import UPSERT_TOWER_STATE_SQL
from cellgauge.sources import tables

# Export date used when a dated job is run without one: mid-way through the
# diff exports.
DEFAULT_DATE = "2026-10-31"


def coverage_report_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_DATE) -> DataFrame:
    """Grades per probe as the serving tables stood after loading ``as_of``."""
    return history.coverage_as_of(tables.probes(spark, tables_dir), tables.snapshot(spark, tables_dir),
                                  tables.diffs(spark, tables_dir), as_of)


def coverage_grade_changes(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DATE) -> DataFrame:
    """Probes and radios whose grade changes when the diff of ``day`` is loaded."""
    return history.grade_changes(tables.probes(spark, tables_dir), tables.snapshot(spark, tables_dir),
                                 tables.diffs(spark, tables_dir), day)


def coverage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of every probe and radio after each export date's load."""
    return history.coverage_history(tables.probes(spark, tables_dir), tables.snapshot(spark, tables_dir),
                                    tables.diffs(spark, tables_dir))


def coverage_report_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage means and grades over the merged state, one row per tower."""
    merged = upsert_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))
    return coverage_means(tables.probes(spark, tables_dir), merged)


def coverage_grid_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of each served radio at every whole-degree point of the globe."""
    towers = served_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))
    return grid.coverage_grid(spark, towers)


def approx_coverage_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage map with bounded error.

    The per-cell pre-aggregation already makes the exact map a single cheap
    pass, so the bounded-error map is the exact one (zero error).
    """
    return coverage_grid_map(spark, tables_dir)


def _state_upto(op: str, day: str) -> str:
    return (f"{Q.SNAPSHOT_STATE} UNION ALL SELECT radio, lat, lon, range FROM tower_diffs "
            f"WHERE {Q.kept()} AND export_date {op} DATE '{day}'")


def coverage_report_as_of_sql(as_of: str = DEFAULT_DATE) -> str:
    """Statement of :func:`coverage_report_as_of` for the given date."""
    return Q.pivot(Q.coverage_long(_state_upto("<=", as_of)))


def coverage_grade_changes_sql(day: str = DEFAULT_DATE) -> str:
    """Statement of :func:`coverage_grade_changes` for the given date."""
    return f"""
WITH b AS ({Q.coverage_long(_state_upto('<', day))}),
a AS ({Q.coverage_long(_state_upto('<=', day))})
SELECT b.probe_id, b.radio, b.grade AS grade_before, a.grade AS grade_after,
       b.avg_range AS avg_before, a.avg_range AS avg_after
FROM b JOIN a USING (probe_id, radio) WHERE a.grade <> b.grade
"""


COVERAGE_REPORT_AS_OF_SQL = coverage_report_as_of_sql()
COVERAGE_GRADE_CHANGES_SQL = coverage_grade_changes_sql()

COVERAGE_HISTORY_SQL = f"""
WITH dates AS (SELECT DISTINCT export_date FROM tower_diffs),
towers AS (SELECT radio, lat, lon, range, CAST(NULL AS DATE) AS export_date FROM tower_snapshot
           WHERE {Q.kept()}
           UNION ALL SELECT radio, lat, lon, range, export_date FROM tower_diffs WHERE {Q.kept()}),
m AS (SELECT p.probe_id, d.export_date, t.radio, COUNT(*) AS n, SUM(t.range) AS total
      FROM probes p JOIN towers t ON {Q.in_box('t', 'p.plon', 'p.plat')}
      JOIN dates d ON t.export_date IS NULL OR t.export_date <= d.export_date
      WHERE t.radio IN {Q.SERVED_LIST}
      GROUP BY p.probe_id, d.export_date, t.radio),
dense AS (SELECT p.probe_id, r.radio, d.export_date, COALESCE(m.n, 0) AS n_towers,
                 {Q.rounded_mean('m.total', 'm.n')} AS avg_range
          FROM probes p CROSS JOIN {Q.RADIO_VALUES} CROSS JOIN dates d
          LEFT JOIN m ON m.probe_id = p.probe_id AND m.radio = r.radio AND m.export_date = d.export_date)
SELECT probe_id, radio, export_date, n_towers, avg_range, {Q.grade('avg_range')} AS grade FROM dense
"""

COVERAGE_REPORT_UPSERTED_SQL = Q.coverage_long(
    f"SELECT radio, lat, lon, range FROM ({UPSERT_TOWER_STATE_SQL})")

COVERAGE_GRID_MAP_SQL = f"""
WITH towers AS ({Q.SERVED_STATE}),
pts AS (SELECT CAST(x AS INT) AS lon, CAST(y AS INT) AS lat
        FROM range(-180, 181) a(x) CROSS JOIN range(-90, 91) b(y)),
m AS (SELECT p.lon AS plon, p.lat AS plat, t.radio, COUNT(*) AS n, SUM(t.range) AS total
      FROM pts p JOIN towers t ON t.lon BETWEEN p.lon - 1 AND p.lon + 1 AND t.lat BETWEEN p.lat - 1 AND p.lat + 1
      WHERE t.radio IN {Q.SERVED_LIST}
      GROUP BY ALL),
dense AS (SELECT p.lon, p.lat, r.radio, COALESCE(m.n, 0) AS n_towers,
                 {Q.rounded_mean('m.total', 'm.n')} AS avg_range
          FROM pts p CROSS JOIN {Q.RADIO_VALUES}
          LEFT JOIN m ON m.plon = p.lon AND m.plat = p.lat AND m.radio = r.radio)
SELECT lon, lat, radio, n_towers, avg_range, {Q.grade('avg_range')} AS grade FROM dense
"""
APPROX_COVERAGE_GRID_SQL = COVERAGE_GRID_MAP_SQL

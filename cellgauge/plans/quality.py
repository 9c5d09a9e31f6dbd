"""Cleaning, profiling and tower-state jobs over a folder of tables.

Each job takes a Spark session and the folder holding ``tower_snapshot`` and
``tower_diffs`` and returns a lazy DataFrame.  The ``*_SQL`` constants state
the same results in plain SQL over those tables; the test suite compares them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cellgauge import sql_fragments as Q
from cellgauge.functions.towers import is_kept
from cellgauge.operators import approx, profile
from cellgauge.operators.clean import (
    clean_towers, drop_incomplete, exclude_radio, project_towers, route_by_radio, served_state)
from cellgauge.operators.impute import predict_missing_range
from cellgauge.operators.state import upsert_state
from cellgauge.plans.loads import read_quarantine, write_quarantine
from cellgauge.schema import RAW_COLUMNS
from cellgauge.session import shared_folder
from cellgauge.sources import tables
from cellgauge.sources.store import repartition_by_radio


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir)


def project_towers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row reduced to radio, lat, lon, range."""
    return project_towers(tables.snapshot(spark, tables_dir))


def exclude_radio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected snapshot rows without the excluded radio."""
    return exclude_radio(project_towers(tables.snapshot(spark, tables_dir)))


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected snapshot rows with no NULL or NaN among the four columns."""
    return drop_incomplete(project_towers(tables.snapshot(spark, tables_dir)))


def repartition_by_radio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept snapshot rows, shuffled so each radio's rows sit together."""
    return repartition_by_radio(clean_towers(tables.snapshot(spark, tables_dir)))


def clean_towers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept snapshot rows as radio, lat, lon, range."""
    return clean_towers(tables.snapshot(spark, tables_dir))


def route_by_radio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept snapshot rows of the four served radios."""
    return route_by_radio(clean_towers(tables.snapshot(spark, tables_dir)))


def union_snapshot_and_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended served state: kept snapshot rows plus kept diff rows."""
    return served_state(*_both(spark, tables_dir))


def tower_counts_by_radio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows per exact radio value in snapshot and diffs, and whether served."""
    return profile.radio_counts(*_both(spark, tables_dir))


def invalid_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows with implausible values, per source and kind of problem."""
    return profile.invalid_values(*_both(spark, tables_dir))


def duplicate_tower_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per export."""
    return profile.duplicate_rows(profile.exports_of(*_both(spark, tables_dir)))


def daily_diff_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date: rows read and kept, towers restated and new."""
    return profile.daily_volume(*_both(spark, tables_dir))


def missing_export_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates without any diff export, to be backfilled."""
    return profile.missing_dates(tables.diffs(spark, tables_dir))


def tower_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tower restated in the diffs: rows, dates and whether the snapshot knows it."""
    return profile.update_counts(*_both(spark, tables_dir))


def diff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot and diff range of each restated tower, and whether it moved."""
    return profile.diff_changes(*_both(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and dropped per load."""
    return profile.load_summary(profile.exports_of(*_both(spark, tables_dir)))


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every row that cleaning drops to the quarantine beside the store at ``root``, and read it back.

    ``root`` defaults to a new folder in the session's shared folder.
    """
    root = root or f"{shared_folder(spark)}/towers-{uuid4().hex}"
    exported = profile.exports_of(*_both(spark, tables_dir))
    write_quarantine(exported, root, {row[0] for row in exported.select("export_date").distinct().collect()})
    return read_quarantine(spark, root)


def grid_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served towers and their mean range per one-degree cell and radio."""
    return profile.cell_density(served_state(*_both(spark, tables_dir)))


def dense_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells so crowded with towers that they are hot spots for lookups."""
    return profile.dense_cells(served_state(*_both(spark, tables_dir)))


def approx_range_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of range per served radio."""
    return approx.range_quantiles(served_state(*_both(spark, tables_dir)))


def approx_distinct_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct towers per radio value next to the exact row count."""
    snap, diffs = _both(spark, tables_dir)
    kept = snap.where(is_kept()).select(*RAW_COLUMNS).unionByName(
        diffs.where(is_kept()).select(*RAW_COLUMNS))
    return approx.distinct_towers(kept)


def upsert_tower_state(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the merged state, one current row per tower, the latest version winning, and read it back.

    ``path`` defaults to a new folder in the session's shared folder.
    """
    path = path or f"{shared_folder(spark)}/tower-state-{uuid4().hex}"
    upsert_state(*_both(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def impute_missing_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows missing only their range, with a predicted range from
    known towers of the same radio nearby."""
    exported = profile.exports_of(*_both(spark, tables_dir))
    return predict_missing_range(exported, exported)


PROJECT_TOWERS_SQL = "SELECT radio, lat, lon, range FROM tower_snapshot"
EXCLUDE_RADIO_SQL = "SELECT radio, lat, lon, range FROM tower_snapshot WHERE radio <> 'NR'"
DROP_INCOMPLETE_SQL = ("SELECT radio, lat, lon, range FROM tower_snapshot WHERE radio IS NOT NULL "
                       "AND lat IS NOT NULL AND lon IS NOT NULL AND range IS NOT NULL "
                       "AND CAST(lat AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(lon AS VARCHAR) NOT IN ('nan', '-nan')")
CLEAN_TOWERS_SQL = Q.SNAPSHOT_STATE
REPARTITION_BY_RADIO_SQL = Q.SNAPSHOT_STATE
ROUTE_BY_RADIO_SQL = f"SELECT * FROM ({Q.SNAPSHOT_STATE}) WHERE radio IN {Q.SERVED_LIST}"
UNION_SNAPSHOT_AND_DIFFS_SQL = Q.SERVED_STATE

TOWER_COUNTS_BY_RADIO_SQL = f"""
WITH k AS (SELECT radio, 1 AS s FROM tower_snapshot WHERE {Q.kept()}
           UNION ALL SELECT radio, 0 AS s FROM tower_diffs WHERE {Q.kept()})
SELECT radio, SUM(s) AS n_snapshot, SUM(1 - s) AS n_diffs, radio IN {Q.SERVED_LIST} AS served
FROM k GROUP BY radio
"""

_PROBLEMS_SQL = """
  SELECT 'lon_out_of_range' AS problem, COALESCE(SUM(CASE WHEN NOT (lon BETWEEN -180 AND 180) THEN 1 ELSE 0 END), 0) AS n_rows FROM k
  UNION ALL SELECT 'lat_out_of_range', COALESCE(SUM(CASE WHEN NOT (lat BETWEEN -90 AND 90) THEN 1 ELSE 0 END), 0) FROM k
  UNION ALL SELECT 'range_not_positive', COALESCE(SUM(CASE WHEN range <= 0 THEN 1 ELSE 0 END), 0) FROM k
  UNION ALL SELECT 'unserved_radio', COALESCE(SUM(CASE WHEN radio NOT IN ('GSM', 'UMTS', 'CDMA', 'LTE') THEN 1 ELSE 0 END), 0) FROM k
  UNION ALL SELECT 'updated_before_created', COALESCE(SUM(CASE WHEN updated < created THEN 1 ELSE 0 END), 0) FROM k
"""

INVALID_VALUE_REPORT_SQL = f"""
SELECT 'snapshot' AS source, problem, n_rows FROM (
  WITH k AS (SELECT * FROM tower_snapshot WHERE {Q.kept()}) {_PROBLEMS_SQL})
UNION ALL
SELECT 'diffs' AS source, problem, n_rows FROM (
  WITH k AS (SELECT * FROM tower_diffs WHERE {Q.kept()}) {_PROBLEMS_SQL})
"""

_ALL_RAW = ", ".join(RAW_COLUMNS)
_EXPORTS = (f"SELECT CAST(NULL AS DATE) AS export_date, {_ALL_RAW} FROM tower_snapshot "
            f"UNION ALL SELECT export_date, {_ALL_RAW} FROM tower_diffs")

DUPLICATE_TOWER_ROWS_SQL = f"""
WITH e AS ({_EXPORTS}),
g AS (SELECT export_date, {_ALL_RAW}, COUNT(*) AS copies FROM e GROUP BY ALL)
SELECT export_date, SUM(copies) AS n_rows, COUNT(*) AS n_distinct, SUM(copies) - COUNT(*) AS n_extra
FROM g GROUP BY export_date
"""

_SNAP_KEYS = ("SELECT DISTINCT radio, mcc, net, area, cell FROM tower_snapshot WHERE radio IS NOT NULL "
              "AND mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL AND cell IS NOT NULL")
_HAS_KEY = ("radio IS NOT NULL AND mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL "
            "AND cell IS NOT NULL")

DAILY_DIFF_VOLUME_SQL = f"""
WITH v AS (SELECT export_date, COUNT(*) AS rows_read,
                  COALESCE(SUM(CASE WHEN {Q.kept()} THEN 1 ELSE 0 END), 0) AS rows_kept
           FROM tower_diffs GROUP BY export_date),
t AS (SELECT DISTINCT export_date, radio, mcc, net, area, cell FROM tower_diffs WHERE {_HAS_KEY}),
s AS ({_SNAP_KEYS}),
c AS (SELECT t.export_date, COALESCE(SUM(CASE WHEN s.radio IS NOT NULL THEN 1 ELSE 0 END), 0) AS towers_restated,
             COALESCE(SUM(CASE WHEN s.radio IS NULL THEN 1 ELSE 0 END), 0) AS towers_new
      FROM t LEFT JOIN s USING (radio, mcc, net, area, cell) GROUP BY t.export_date)
SELECT v.export_date, v.rows_read, v.rows_kept, COALESCE(c.towers_restated, 0) AS towers_restated,
       COALESCE(c.towers_new, 0) AS towers_new
FROM v LEFT JOIN c USING (export_date)
"""

MISSING_EXPORT_DATES_SQL = """
WITH span AS (SELECT MIN(export_date) AS a, MAX(export_date) AS b FROM tower_diffs),
cal AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS export_date FROM span)
SELECT export_date FROM cal WHERE export_date NOT IN (SELECT export_date FROM tower_diffs)
"""

TOWER_UPDATE_COUNTS_SQL = f"""
WITH d AS (SELECT radio, mcc, net, area, cell, COUNT(*) AS n_rows, COUNT(DISTINCT export_date) AS n_dates,
                  MIN(export_date) AS first_date, MAX(export_date) AS last_date
           FROM tower_diffs WHERE {_HAS_KEY} GROUP BY radio, mcc, net, area, cell),
s AS ({_SNAP_KEYS})
SELECT d.radio, d.mcc, d.net, d.area, d.cell, n_rows, n_dates, first_date, last_date,
       s.radio IS NOT NULL AS in_snapshot
FROM d LEFT JOIN s USING (radio, mcc, net, area, cell)
"""

DIFF_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT radio, mcc, net, area, cell, lat, lon, range FROM tower_snapshot WHERE {_HAS_KEY}),
one AS (SELECT radio, mcc, net, area, cell, ANY_VALUE(lat) AS s_lat, ANY_VALUE(lon) AS s_lon,
               ANY_VALUE(range) AS range_before, COUNT(*) AS k
        FROM v GROUP BY radio, mcc, net, area, cell HAVING COUNT(*) = 1)
SELECT d.radio, d.mcc, d.net, d.area, d.cell, d.export_date, one.range_before, d.range AS range_after,
       NOT (d.lat IS NOT DISTINCT FROM one.s_lat AND d.lon IS NOT DISTINCT FROM one.s_lon) AS moved
FROM tower_diffs d JOIN one USING (radio, mcc, net, area, cell)
"""

LOAD_SUMMARY_SQL = f"""
WITH e AS ({_EXPORTS})
SELECT export_date, COUNT(*) AS rows_read,
       COALESCE(SUM(CASE WHEN {Q.kept()} THEN 1 ELSE 0 END), 0) AS rows_kept,
       COALESCE(SUM(CASE WHEN radio IS NOT DISTINCT FROM 'NR' THEN 1 ELSE 0 END), 0) AS dropped_nr,
       COALESCE(SUM(CASE WHEN radio IS DISTINCT FROM 'NR' AND NOT COALESCE({Q.kept()}, false) THEN 1 ELSE 0 END), 0) AS dropped_incomplete,
       COALESCE(SUM(CASE WHEN {Q.kept()} AND radio IN {Q.SERVED_LIST} THEN 1 ELSE 0 END), 0) AS kept_served,
       COALESCE(SUM(CASE WHEN {Q.kept()} AND radio NOT IN {Q.SERVED_LIST} THEN 1 ELSE 0 END), 0) AS kept_unserved
FROM e GROUP BY export_date
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH e AS ({_EXPORTS})
SELECT export_date,
       CASE WHEN radio IS NOT DISTINCT FROM 'NR' THEN 'excluded_radio' ELSE 'missing_value' END AS reason,
       {_ALL_RAW}
FROM e WHERE NOT COALESCE({Q.kept()}, false)
"""

GRID_CELL_DENSITY_SQL = f"""
WITH t AS ({Q.SERVED_STATE})
SELECT CAST(floor(lon) AS INT) AS cell_lon, CAST(floor(lat) AS INT) AS cell_lat, radio,
       COUNT(*) AS n_towers, AVG(range) AS avg_range
FROM t WHERE radio IN {Q.SERVED_LIST} AND isfinite(lon) AND isfinite(lat)
GROUP BY ALL
"""

DENSE_CELL_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(floor(lon) AS INT) AS cell_lon, CAST(floor(lat) AS INT) AS cell_lat, radio
  FROM ({Q.SERVED_STATE}) WHERE radio IN {Q.SERVED_LIST} AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
dense AS (SELECT cell_lon, cell_lat FROM t GROUP BY ALL HAVING 200 * COUNT(*) >= (SELECT COUNT(*) FROM t)),
n AS (SELECT cell_lon, cell_lat, radio, COUNT(*) AS n FROM t GROUP BY ALL),
total AS (SELECT radio, COUNT(*) AS n FROM t GROUP BY radio)
SELECT d.cell_lon, d.cell_lat, r.radio, COALESCE(n.n, 0) AS n_towers, COALESCE(n.n / total.n, 0) AS share
FROM dense d CROSS JOIN {Q.RADIO_VALUES}
LEFT JOIN n ON n.cell_lon = d.cell_lon AND n.cell_lat = d.cell_lat AND n.radio = r.radio
LEFT JOIN total ON total.radio = r.radio
"""

UPSERT_TOWER_STATE_SQL = f"""
WITH c AS (
  SELECT radio, mcc, net, area, cell, lat, lon, range, updated, CAST(NULL AS DATE) AS source_date
  FROM tower_snapshot WHERE {Q.kept()} AND {_HAS_KEY} AND updated IS NOT NULL
  UNION ALL
  SELECT radio, mcc, net, area, cell, lat, lon, range, updated, export_date
  FROM tower_diffs WHERE {Q.kept()} AND {_HAS_KEY} AND updated IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY radio, mcc, net, area, cell
        ORDER BY updated DESC, COALESCE(source_date, DATE '0001-01-01') DESC,
                 lat DESC, lon DESC, range DESC) AS rn FROM c)
SELECT radio, mcc, net, area, cell, lat, lon, range, updated, source_date FROM r WHERE rn = 1
"""


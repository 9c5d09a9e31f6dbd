"""Jobs over single towers: the nearest ones, their versions over time and their moves.

Each job takes a Spark session and the folder holding the exports and the
probes.  The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cellgauge import sql_fragments as Q
from cellgauge.operators import nearest, versions
from cellgauge.operators.clean import served_state
from cellgauge.operators.profile import exports_of
from cellgauge.session import shared_folder
from cellgauge.sources import tables


def nearest_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each probe is from the nearest tower of every served radio, and whether its range reaches."""
    towers = served_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))
    return nearest.nearest_towers(tables.probes(spark, tables_dir), towers).select(
        "probe_id", "radio", "distance_m", "in_range")


def write_tower_history(exports: DataFrame, path: str) -> None:
    """Write the history table at ``path``, replacing an earlier one.

    Current versions lie in a folder of their own, so the present state is read without the past.
    """
    history = versions.tower_history(exports)
    (history.withColumn("is_current", history["valid_to"].isNull())
     .write.mode("overwrite").partitionBy("is_current").parquet(path))


def read_tower_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table: the tower's key, lat, lon, range, valid_from and valid_to."""
    return spark.read.parquet(path).select(*versions.HISTORY_COLUMNS)


def tower_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every version of each tower as a table and read it back.

    ``path`` defaults to a new folder in the session's shared folder.
    """
    path = path or f"{shared_folder(spark)}/tower-history-{uuid4().hex}"
    write_tower_history(exports_of(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir)), path)
    return read_tower_history(spark, path)


def tower_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towers whose position moved since their last earlier export date, with the distance."""
    return versions.tower_moves(tables.diffs(spark, tables_dir))


_ON_GLOBE = "{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90"


def _distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle distance in metres by the haversine formula."""
    h = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) "
         f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"2 * 6371000 * asin(sqrt(least(1, {h})))"


NEAREST_TOWERS_SQL = f"""
WITH t AS (SELECT DISTINCT radio, lon, lat, range FROM ({Q.SERVED_STATE}) WHERE {_ON_GLOBE.format(lon='lon', lat='lat')}),
p AS (SELECT probe_id, CAST(plon AS DOUBLE) AS x, CAST(plat AS DOUBLE) AS y FROM probes),
d AS (SELECT p.probe_id, t.radio, t.range, {_distance('p.x', 'p.y', 't.lon', 't.lat')} AS d
      FROM p JOIN t ON {_ON_GLOBE.format(lon='p.x', lat='p.y')}),
m AS (SELECT probe_id, radio, MIN(d) AS d FROM d GROUP BY ALL),
best AS (SELECT m.probe_id, m.radio, m.d, MAX(d.range) AS range
         FROM m JOIN d ON d.probe_id = m.probe_id AND d.radio = m.radio AND d.d < m.d + 0.01 GROUP BY ALL)
SELECT p.probe_id, r.radio, best.d AS distance_m, best.range >= best.d AS in_range
FROM probes p CROSS JOIN {Q.RADIO_VALUES} LEFT JOIN best ON best.probe_id = p.probe_id AND best.radio = r.radio
"""

TOWER_HISTORY_SQL = f"""
WITH rows AS (
  SELECT radio, mcc, net, area, cell, lat, lon, range, updated, NULL::DATE AS export_date FROM tower_snapshot WHERE {Q.kept()}
  UNION ALL
  SELECT radio, mcc, net, area, cell, lat, lon, range, updated, export_date FROM tower_diffs WHERE {Q.kept()}),
k AS (SELECT *, COALESCE(export_date, DATE '0001-01-01') AS loaded FROM rows
      WHERE mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL AND cell IS NOT NULL AND updated IS NOT NULL),
loads AS (SELECT DISTINCT radio, mcc, net, area, cell, loaded FROM k),
s AS (SELECT l.*, (SELECT MAX(row(k.updated, k.loaded, k.range, k.lat, k.lon)) FROM k
                   WHERE k.radio = l.radio AND k.mcc = l.mcc AND k.net = l.net AND k.area = l.area AND k.cell = l.cell
                     AND k.loaded <= l.loaded) AS b FROM loads l),
v AS (SELECT radio, mcc, net, area, cell, b[4] AS lat, b[5] AS lon, b[3] AS range, loaded FROM s),
c AS (SELECT *, LAG(row(lat, lon, range)) OVER w AS before FROM v
      WINDOW w AS (PARTITION BY radio, mcc, net, area, cell ORDER BY loaded))
SELECT radio, mcc, net, area, cell, lat, lon, range, NULLIF(loaded, DATE '0001-01-01') AS valid_from,
       LEAD(loaded) OVER (PARTITION BY radio, mcc, net, area, cell ORDER BY loaded) AS valid_to
FROM c WHERE before IS NULL OR before <> row(lat, lon, range)
"""

TOWER_MOVES_SQL = f"""
WITH k AS (SELECT radio, mcc, net, area, cell, export_date, lon, lat,
                  ROW_NUMBER() OVER (PARTITION BY radio, mcc, net, area, cell, export_date
                                     ORDER BY updated DESC NULLS LAST, lat DESC, lon DESC) AS place
           FROM tower_diffs
           WHERE radio IS NOT NULL AND mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL AND cell IS NOT NULL
             AND {_ON_GLOBE.format(lon='lon', lat='lat')}),
p AS (SELECT *, LAG(export_date) OVER w AS from_date, LAG(lon) OVER w AS lon0, LAG(lat) OVER w AS lat0
      FROM k WHERE place = 1 WINDOW w AS (PARTITION BY radio, mcc, net, area, cell ORDER BY export_date))
SELECT radio, mcc, net, area, cell, from_date, export_date AS to_date, {_distance('lon0', 'lat0', 'lon', 'lat')} AS distance_m
FROM p WHERE from_date IS NOT NULL AND {_distance('lon0', 'lat0', 'lon', 'lat')} >= 0.01
"""

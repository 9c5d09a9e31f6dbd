"""Jobs over the lookup service's request log (``lookup_requests``).

Each job takes a Spark session and the folder holding the log and the tower
exports.  The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge import sql_fragments as Q
from cellgauge.operators import lookups, page_views
from cellgauge.operators.clean import served_state
from cellgauge.sources import tables


def parse_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request validated and typed, or rejected with a reason."""
    return lookups.parse_requests(tables.read_table(spark, tables_dir, "lookup_requests"))


def serve_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean range and grade for every valid logged request."""
    towers = served_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))
    return lookups.answer_requests(parse_lookup_requests(spark, tables_dir), towers)


def lookup_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of arrival, valid and rejected, with distinct points."""
    return lookups.volume_by_hour(parse_lookup_requests(spark, tables_dir))


def lookup_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of the request log with the grade that each radio showed."""
    towers = served_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))
    return page_views.graded_page_views(parse_lookup_requests(spark, tables_dir), towers)


def coverage_demand_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where users ask for coverage and are told None or Poor, per one-degree cell and radio."""
    towers = served_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))
    return lookups.demand_gaps(parse_lookup_requests(spark, tables_dir), towers)


_NUM = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_FITS = r"^[+-]?0*[0-9]{1,3}(\.[0-9]{1,6}0*)?$"

PARSE_LOOKUP_REQUESTS_SQL = f"""
WITH one AS (SELECT request_id, ANY_VALUE(requested_at) AS requested_at, ANY_VALUE(path) AS path
             FROM lookup_requests GROUP BY request_id),
d AS (SELECT request_id, requested_at,
             url_decode(regexp_replace(split_part(path, '?', 1), '/$', '')) AS p FROM one),
s AS (SELECT *, regexp_matches(p, '^/([^/]+)/([^/]+)/([^/]+)$') AS shaped,
             regexp_extract(p, '^/([^/]+)/([^/]+)/([^/]+)$', 1) AS a,
             regexp_extract(p, '^/([^/]+)/([^/]+)/([^/]+)$', 2) AS b,
             regexp_extract(p, '^/([^/]+)/([^/]+)/([^/]+)$', 3) AS c FROM d),
r AS (SELECT *, CASE WHEN NOT shaped THEN 'bad_shape'
                     WHEN NOT (regexp_matches(a, '{_NUM}') AND regexp_matches(a, '{_FITS}')
                           AND regexp_matches(b, '{_NUM}') AND regexp_matches(b, '{_FITS}')) THEN 'bad_number'
                     WHEN c NOT IN {Q.SERVED_LIST} THEN 'unknown_radio' ELSE 'ok' END AS reason FROM s)
SELECT request_id, requested_at,
       CASE WHEN reason = 'ok' THEN CAST(a AS DECIMAL(9,6)) END AS lon,
       CASE WHEN reason = 'ok' THEN CAST(b AS DECIMAL(9,6)) END AS lat,
       CASE WHEN reason = 'ok' THEN c END AS radio, reason
FROM r
"""

SERVE_LOOKUP_REQUESTS_SQL = f"""
WITH v AS (SELECT * FROM ({PARSE_LOOKUP_REQUESTS_SQL}) WHERE reason = 'ok'),
towers AS ({Q.SERVED_STATE}),
m AS (SELECT v.request_id, COUNT(t.radio) AS n, SUM(t.range) AS total
      FROM v LEFT JOIN towers t ON t.radio = v.radio AND {Q.in_box('t', 'v.lon', 'v.lat')}
      GROUP BY v.request_id)
SELECT v.request_id, v.requested_at, v.radio, {Q.rounded_mean('m.total', 'm.n')} AS avg_range,
       {Q.grade(Q.rounded_mean('m.total', 'm.n'))} AS grade
FROM v JOIN m USING (request_id)
"""

LOOKUP_VOLUME_BY_HOUR_SQL = f"""
WITH p AS ({PARSE_LOOKUP_REQUESTS_SQL})
SELECT date_trunc('hour', requested_at) AS hour, COUNT(*) AS n_requests,
       COALESCE(SUM(CASE WHEN reason = 'ok' THEN 1 ELSE 0 END), 0) AS n_valid,
       COALESCE(SUM(CASE WHEN reason <> 'ok' THEN 1 ELSE 0 END), 0) AS n_rejected,
       COUNT(DISTINCT CASE WHEN reason = 'ok' THEN (lon, lat) END) AS n_points
FROM p GROUP BY 1
"""

LOOKUP_PAGE_VIEWS_SQL = f"""
WITH v AS (SELECT * FROM ({PARSE_LOOKUP_REQUESTS_SQL}) JOIN (
             SELECT request_id, grade FROM ({SERVE_LOOKUP_REQUESTS_SQL})) USING (request_id)),
b AS (SELECT *, LAG(requested_at) OVER w AS before FROM v WINDOW w AS (PARTITION BY lon, lat ORDER BY requested_at)),
s AS (SELECT *, SUM(CASE WHEN before IS NULL OR requested_at > before + INTERVAL 2 SECONDS THEN 1 ELSE 0 END)
             OVER (PARTITION BY lon, lat ORDER BY requested_at) AS view FROM b)
SELECT lon, lat, MIN(requested_at) AS started_at, COUNT(*) AS n_requests,
       MAX(CASE WHEN radio = 'GSM' THEN grade END) AS GSM, MAX(CASE WHEN radio = 'UMTS' THEN grade END) AS UMTS,
       MAX(CASE WHEN radio = 'CDMA' THEN grade END) AS CDMA, MAX(CASE WHEN radio = 'LTE' THEN grade END) AS LTE
FROM s GROUP BY lon, lat, view
"""

COVERAGE_DEMAND_GAPS_SQL = f"""
WITH v AS (SELECT lon, lat, radio, grade FROM ({PARSE_LOOKUP_REQUESTS_SQL}) JOIN (
             SELECT request_id, grade FROM ({SERVE_LOOKUP_REQUESTS_SQL})) USING (request_id))
SELECT CAST(floor(lon) AS INT) AS cell_lon, CAST(floor(lat) AS INT) AS cell_lat, radio, COUNT(*) AS n_requests,
       SUM(CASE WHEN grade = 'None' THEN 1 ELSE 0 END) AS n_none, SUM(CASE WHEN grade = 'Poor' THEN 1 ELSE 0 END) AS n_poor,
       COUNT(DISTINCT CASE WHEN grade IN ('None', 'Poor') THEN (lon, lat) END) AS n_points
FROM v GROUP BY ALL
"""

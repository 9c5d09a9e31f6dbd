"""Shared pieces of the SQL statements that state query results independently.

Each query module keeps its own statement as a top-level constant built from
these pieces; the statements are written for DuckDB over the raw tables
(tower_snapshot, tower_diffs, probes, ...) registered as views.
"""

# Predicate of a kept row (cleaning), for a table aliased as given.  NaN is
# tested on the value's text: DuckDB 2.0 mis-applies isnan() when it pushes the
# test into a Parquet scan.
KEPT = ("{t}radio IS NOT NULL AND {t}lat IS NOT NULL AND {t}lon IS NOT NULL "
        "AND {t}range IS NOT NULL AND CAST({t}lat AS VARCHAR) NOT IN ('nan', '-nan') "
        "AND CAST({t}lon AS VARCHAR) NOT IN ('nan', '-nan') AND {t}radio <> 'NR'")


def kept(alias: str = "") -> str:
    """The kept-row predicate, columns prefixed with ``alias.`` when given."""
    return KEPT.format(t=f"{alias}." if alias else "")


SERVED_LIST = "('GSM', 'UMTS', 'CDMA', 'LTE')"

RADIO_VALUES = "(VALUES ('GSM'), ('UMTS'), ('CDMA'), ('LTE')) r(radio)"

# Served state: kept snapshot rows plus kept diff rows, appended.
SERVED_STATE = f"""
SELECT radio, lat, lon, range FROM tower_snapshot WHERE {kept()}
UNION ALL
SELECT radio, lat, lon, range FROM tower_diffs WHERE {kept()}
"""

SNAPSHOT_STATE = f"SELECT radio, lat, lon, range FROM tower_snapshot WHERE {kept()}"


def rounded_mean(total: str, n: str) -> str:
    """Mean rounded half away from zero to four decimals, NULL when n = 0."""
    return (f"CASE WHEN {n} > 0 THEN CAST((CASE WHEN {total} < 0 THEN -1 ELSE 1 END) * "
            f"((abs({total}) * 20000 + {n}) // (2 * {n})) AS DOUBLE) / 10000 END")


def grade(avg: str) -> str:
    """Grade label of a rounded mean."""
    return (f"CASE WHEN {avg} IS NULL THEN 'None' WHEN {avg} <= 1000 THEN 'Poor' "
            f"WHEN {avg} <= 1500 THEN 'Medium' ELSE 'Great' END")


def in_box(t: str, x: str, y: str) -> str:
    """Tower ``t`` lies in the box of half-width 1 around (x, y), edges exact."""
    return (f"{t}.lon BETWEEN CAST({x} - 1 AS DOUBLE) AND CAST({x} + 1 AS DOUBLE) "
            f"AND {t}.lat BETWEEN CAST({y} - 1 AS DOUBLE) AND CAST({y} + 1 AS DOUBLE)")


def coverage_long(towers_sql: str) -> str:
    """Per probe and served radio: n_towers, avg_range, grade over ``towers_sql``."""
    return f"""
WITH towers AS ({towers_sql}),
m AS (
  SELECT p.probe_id, t.radio, COUNT(*) AS n, SUM(t.range) AS total
  FROM probes p JOIN towers t ON {in_box('t', 'p.plon', 'p.plat')}
  WHERE t.radio IN {SERVED_LIST}
  GROUP BY p.probe_id, t.radio
),
dense AS (
  SELECT p.probe_id, r.radio, COALESCE(m.n, 0) AS n_towers,
         {rounded_mean('m.total', 'm.n')} AS avg_range
  FROM probes p CROSS JOIN {RADIO_VALUES}
  LEFT JOIN m ON m.probe_id = p.probe_id AND m.radio = r.radio
)
SELECT probe_id, radio, n_towers, avg_range, {grade('avg_range')} AS grade FROM dense
"""


def pivot(long_sql: str) -> str:
    """One row per probe with the grades of the served radios side by side."""
    return f"""
WITH long AS ({long_sql})
SELECT probe_id,
       MAX(CASE WHEN radio = 'GSM' THEN grade END) AS GSM,
       MAX(CASE WHEN radio = 'UMTS' THEN grade END) AS UMTS,
       MAX(CASE WHEN radio = 'CDMA' THEN grade END) AS CDMA,
       MAX(CASE WHEN radio = 'LTE' THEN grade END) AS LTE
FROM long GROUP BY probe_id
"""

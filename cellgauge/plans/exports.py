"""Jobs over the raw lines of delivered export files (``export_lines``).

Each job takes a Spark session and the folder holding ``export_lines``.  The
``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators import export_lines as ops
from cellgauge.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "export_lines")


def export_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's date and zero-padded year, month and day."""
    return ops.date_parts(_lines(spark, tables_dir))


def export_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with kind, date and line counts."""
    return ops.inventory(_lines(spark, tables_dir))


def validate_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that are malformed or lose values when typed."""
    return ops.line_problems(_lines(spark, tables_dir))


_DIFF = r"(^|/)diff-cell-export-([0-9]{4})-([0-9]{2})-([0-9]{2})-T000000\.csv(\.gz)?$"
_DATE = (f"try_strptime(NULLIF(regexp_extract(path, '{_DIFF}', 2), '') || '-' || "
         f"regexp_extract(path, '{_DIFF}', 3) || '-' || regexp_extract(path, '{_DIFF}', 4), '%Y-%m-%d')::DATE")

EXPORT_DATE_PARTS_SQL = f"""
WITH p AS (SELECT DISTINCT path, {_DATE} AS export_date FROM export_lines)
SELECT path, export_date, strftime(export_date, '%Y') AS year, strftime(export_date, '%m') AS month,
       strftime(export_date, '%d') AS day FROM p
"""

_NO_CR = "regexp_replace(line, '\\r$', '')"
_FIELDS = f"(length(regexp_replace({_NO_CR}, '\"[^\"]*\"', '', 'g')) - length(replace(regexp_replace({_NO_CR}, '\"[^\"]*\"', '', 'g'), ',', '')) + 1)"
_IS_DATA = f"line_no > 1 AND {_NO_CR} <> ''"

EXPORT_FILE_INVENTORY_SQL = f"""
SELECT path,
       CASE WHEN regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.gz$', '') = 'cell_towers.csv'
            THEN 'full' ELSE 'diff' END AS kind,
       {_DATE} AS export_date,
       COUNT(*) AS n_lines,
       COALESCE(SUM(CASE WHEN {_IS_DATA} THEN 1 ELSE 0 END), 0) AS n_data,
       COALESCE(SUM(CASE WHEN {_IS_DATA} AND {_FIELDS} <> 14 THEN 1 ELSE 0 END), 0) AS n_bad_shape
FROM export_lines GROUP BY path
"""

# Field values: quoted fields lose their quotes; `null` and unquoted empty are NULL.
_INT_COLS = [2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14]
_DBL_COLS = [7, 8]


def _val(i: int) -> str:
    f = f"f[{i}]"
    return (f"CASE WHEN {f} IS NULL OR {f} = '' OR {f} = 'null' THEN NULL "
            f"WHEN regexp_matches({f}, '^\".*\"$') THEN regexp_extract({f}, '^\"(.*)\"$', 1) ELSE {f} END")


def _int_ok(i: int) -> str:
    v = _val(i)
    return f"(({v}) IS NULL OR (regexp_matches({v}, '^[+-]?[0-9]+$') AND TRY_CAST({v} AS INTEGER) IS NOT NULL))"


def _dbl_ok(i: int) -> str:
    v = _val(i)
    return (f"(({v}) IS NULL OR regexp_matches({v}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"OR ({v}) IN ('NaN', 'Inf', '-Inf'))")


VALIDATE_EXPORT_LINES_SQL = f"""
WITH d AS (SELECT path, line_no, {_FIELDS} AS n, string_split({_NO_CR}, ',') AS f
           FROM export_lines WHERE {_IS_DATA}),
p AS (SELECT path, line_no,
             CASE WHEN n < 14 THEN 'short_row' WHEN n > 14 THEN 'long_row'
                  WHEN NOT ({' AND '.join(_int_ok(i) for i in _INT_COLS)}) THEN 'bad_integer'
                  WHEN NOT ({' AND '.join(_dbl_ok(i) for i in _DBL_COLS)}) THEN 'bad_double' END AS problem
      FROM d)
SELECT path, line_no, problem FROM p WHERE problem IS NOT NULL
"""

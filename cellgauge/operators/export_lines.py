"""Checks on the raw lines of delivered export files.

These run on a table of lines (path, line_no, line), one row per physical
line, so a file of any size is spread over many tasks; only the per-file
totals are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions import csv_text as T
from cellgauge.functions.files import export_date, export_date_parts, export_kind
from cellgauge.schema import DOUBLE_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than the header (line 1) and blank lines."""
    return lines.where((F.col("line_no") > 1) & ~T.is_blank(F.col("line")))


def date_parts(lines: DataFrame) -> DataFrame:
    """Per distinct path: export_date and its year, month and day."""
    return lines.select("path").distinct().select("path", *export_date_parts(F.col("path")))


def inventory(lines: DataFrame) -> DataFrame:
    """Per file: kind, export date, all lines, data lines, malformed lines."""
    is_data = (F.col("line_no") > 1) & ~T.is_blank(F.col("line"))
    bad_shape = is_data & (T.field_count(F.col("line")) != len(RAW_COLUMNS))
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(is_data, 1).otherwise(0)).cast("long").alias("n_data"),
        F.sum(F.when(bad_shape, 1).otherwise(0)).cast("long").alias("n_bad_shape"),
    )
    return per_file.select(
        "path", export_kind(F.col("path")).alias("kind"), export_date(F.col("path")).alias("export_date"),
        "n_lines", "n_data", "n_bad_shape")


def line_problems(lines: DataFrame) -> DataFrame:
    """Data lines that are malformed or lose values when typed, with the first
    problem: short_row, long_row, bad_integer or bad_double.

    The fields of each kind are tested with one ``exists`` over an array of
    them, which keeps the generated code small for fourteen columns.
    """
    split = data_lines(lines).select(
        "path", "line_no", T.field_count(F.col("line")).alias("n_fields"),
        T.split_fields(F.col("line")).alias("f"))
    ints = F.array(*[F.get(F.col("f"), RAW_COLUMNS.index(c)) for c in INTEGER_COLUMNS])
    doubles = F.array(*[F.get(F.col("f"), RAW_COLUMNS.index(c)) for c in DOUBLE_COLUMNS])
    bad_int = F.exists(ints, lambda v: ~T.is_integer_text(T.field_value(v)))
    bad_double = F.exists(doubles, lambda v: ~T.is_double_text(T.field_value(v)))
    n = len(RAW_COLUMNS)
    problem = (
        F.when(F.col("n_fields") < n, F.lit("short_row"))
        .when(F.col("n_fields") > n, F.lit("long_row"))
        .when(bad_int, F.lit("bad_integer"))
        .when(bad_double, F.lit("bad_double"))
    )
    return split.select("path", "line_no", problem.alias("problem")).where(F.col("problem").isNotNull())

"""Facts carried by export file names.

A diff export is named ``diff-cell-export-YYYY-MM-DD-T000000.csv`` (gzipped
deliveries add ``.gz``); the full export is ``cell_towers.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.schema import SNAPSHOT_FILE_NAME

DIFF_NAME_PATTERN = r"(^|/)diff-cell-export-([0-9]{4})-([0-9]{2})-([0-9]{2})-T000000\.csv(\.gz)?$"


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(path: Column) -> Column:
    """The file name without folders and without a final ``.gz``."""
    return F.regexp_replace(file_name(path), r"\.gz$", "")


def _part(path: Column, group: int) -> Column:
    value = F.regexp_extract(path, DIFF_NAME_PATTERN, group)
    return F.when(value != F.lit(""), value)


def export_date(path: Column) -> Column:
    """The export date in a diff file name, NULL for any other name."""
    y, m, d = _part(path, 2), _part(path, 3), _part(path, 4)
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def export_date_parts(path: Column) -> list[Column]:
    """export_date and its zero-padded year, month and day as text."""
    d = export_date(path)
    return [
        d.alias("export_date"),
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    ]


def export_kind(path: Column) -> Column:
    """'full' for the full export, 'diff' for any other file."""
    return F.when(file_stem(path) == F.lit(SNAPSHOT_FILE_NAME), F.lit("full")).otherwise(F.lit("diff"))

"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; the schema comes from the files."""
    return spark.read.parquet(table_path(tables_dir, name))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full tower export, typed by the raw 14-column schema."""
    return read_table(spark, tables_dir, "tower_snapshot")


def diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily diff exports with their export_date."""
    return read_table(spark, tables_dir, "tower_diffs")


def probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup points (probe_id, plon, plat)."""
    return read_table(spark, tables_dir, "probes")

"""Serving tables: one (lat, lon, range) table per served radio.

The lookup service reads one table per radio.  Where those tables live is a
target object: :class:`JdbcServing` writes them to a SQL database through
Spark's JDBC source, :class:`ParquetServing` keeps them as Parquet folders for
deployments that serve from files (and for local runs without a database).
Both accept the same calls, so the load jobs do not care which one they get.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgauge.operators.clean import serving_tables
from cellgauge.schema import SERVED_RADIOS

SERVING_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("range", T.IntegerType()),
])


class ServingTarget:
    """Where the per-radio serving tables are written and read."""

    def write(self, radio: str, rows: DataFrame, mode: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, radio: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class JdbcServing(ServingTarget):
    """Serving tables in a SQL database reached over JDBC.

    ``properties`` carries the driver class and credentials, supplied by the
    caller.  Writes use ``batchsize`` rows per insert batch and at most
    ``num_partitions`` connections; reads split each table into
    ``num_partitions`` longitude bands that together return every row once.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_template: str = "partition_{radio}"
    batchsize: int = 10000
    num_partitions: int = 8

    def table(self, radio: str) -> str:
        return self.table_template.format(radio=radio)

    def write(self, radio: str, rows: DataFrame, mode: str) -> None:
        props = {**self.properties, "batchsize": str(self.batchsize),
                 "numPartitions": str(self.num_partitions)}
        rows.write.jdbc(self.url, self.table(radio), mode=mode, properties=props)

    def read(self, spark: SparkSession, radio: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, self.table(radio), column="lon", lowerBound=-180, upperBound=180,
            numPartitions=self.num_partitions, properties=self.properties)


@dataclass
class ParquetServing(ServingTarget):
    """Serving tables as Parquet folders ``<root>/<RADIO>``."""

    root: str

    def path(self, radio: str) -> str:
        return f"{self.root.rstrip('/')}/{radio}"

    def write(self, radio: str, rows: DataFrame, mode: str) -> None:
        rows.sortWithinPartitions("lon", "lat").write.mode(mode).parquet(self.path(radio))

    def read(self, spark: SparkSession, radio: str) -> DataFrame:
        try:
            return spark.read.schema(SERVING_SCHEMA).parquet(self.path(radio))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], SERVING_SCHEMA)


def publish(towers: DataFrame, target: ServingTarget, mode: str) -> None:
    """Write each served radio's rows of ``towers`` to its serving table.

    'overwrite' replaces every table, also with no rows for a radio that has
    none; 'append' adds rows (a JDBC append is at-least-once: a rerun adds the
    rows again, and :func:`cellgauge.plans.loads.rebuild_serving_tables`
    repairs the tables).  Rows with infinite coordinates are not published.
    """
    for radio, rows in serving_tables(towers).items():
        target.write(radio, rows, mode)


def read_serving(spark: SparkSession, target: ServingTarget) -> DataFrame:
    """All four serving tables as (radio, lat, lon, range)."""
    parts = [target.read(spark, r).select(F.lit(r).alias("radio"), "lat", "lon", "range")
             for r in SERVED_RADIOS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

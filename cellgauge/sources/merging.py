"""Merging the small files that daily loads leave in a partitioned Parquet folder.

Merged rows are first written to a folder of their own inside the table, whose name file scans skip.
Renaming it to ``_merged`` makes it count: from then on readers take the partitions it holds from there.
Then Spark overwrites these partitions with its rows, and it is renamed again.  A run that stops at any
point therefore loses and doubles no row, and the next merge or load finishes what it began.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgauge.sources.dated import read_folder

MB = 1024 * 1024
# A partition is merged if it has more than one file and fits in ONE_FILE bytes, or has more than one
# file for each SMALLEST bytes.  Merged files are larger than that on average, so that a
# partition that shrinks on the way isn't merged again.
ONE_FILE, SMALLEST, MERGED = 128 * MB, 64 * MB, 192 * MB


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _rename(spark: SparkSession, old: str, new: str) -> None:
    source, system = _path(spark, old)
    if not system.rename(source, _path(spark, new)[0]):
        raise OSError(f"cannot rename {old} to {new}")


def _pending(spark: SparkSession, path: str) -> str | None:
    folder, system = _path(spark, f"{path}/_merged")
    return f"{path}/_merged" if system.exists(folder) else None


def read_merged(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    """The rows of a folder partitioned by ``keys``, also while a merge is unfinished."""
    rows = read_folder(spark, path, schema)
    pending = _pending(spark, path)
    if pending is None:
        return rows
    merged = read_folder(spark, pending, schema)
    held = merged.select(*(F.col(key).alias(f"held_{key}") for key in keys)).distinct()
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"held_{key}"))
    return rows.join(held, same, "left_anti").unionByName(merged)


def _write(rows: DataFrame, path: str, keys: tuple[str, ...], target: str) -> None:
    """Write rows so that those with equal keys and ``target`` share a file."""
    (rows.repartition(*keys, target).sortWithinPartitions(*keys, "lon", "lat").drop(target)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


def _replace(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...]) -> str:
    """Overwrite the partitions that ``_merged`` holds; returns the name it has afterwards."""
    merged = read_folder(spark, f"{path}/_merged", schema)
    _write(merged.withColumn("target", F.col("_metadata.file_path")), path, keys, "target")
    done = f"{path}/_merge-{uuid4().hex}"
    _rename(spark, f"{path}/_merged", done)
    return done


def finish_merge(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...]) -> None:
    """Finish a merge that stopped midway; does nothing if there is none."""
    if _pending(spark, path):
        done = _replace(spark, path, schema, keys)
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(done)


def data_files(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    """Each data file that has rows: its keys, file, bytes and n_rows.  No data column is read."""
    rows = read_folder(spark, path, schema)
    if not rows.inputFiles():
        columns = [*(schema[key] for key in keys), T.StructField("file", T.StringType()),
                   T.StructField("bytes", T.LongType()), T.StructField("n_rows", T.LongType())]
        return spark.createDataFrame([], T.StructType(columns))
    return rows.groupBy(*keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count("*").alias("n_rows"))


def merge_files(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...]) -> None:
    """Merge the small files within each partition of the folder at ``path``; its rows stay the same.

    Partitions that have few enough files aren't touched, so a second merge changes nothing.  Neighbouring
    files are merged whole, which keeps each new file within a narrow band of longitudes, and a large
    partition is spread over as many tasks as it gets files.
    """
    finish_merge(spark, path, schema, keys)
    partition = Window.partitionBy(*keys)
    before = F.sum("bytes").over(partition.orderBy("file")) - F.col("bytes")
    total, count = F.sum("bytes").over(partition), F.count("*").over(partition)
    allowed = F.when(total <= ONE_FILE, 1).otherwise(F.floor(total / SMALLEST))
    merged_files = F.greatest(F.lit(1), F.floor(total / MERGED))
    plan = (data_files(spark, path, schema, keys)
            .select("file", (count > allowed).alias("many"), F.floor(before * merged_files / total).alias("target"))
            .where("many").drop("many"))
    if plan.isEmpty():
        return
    rows = read_folder(spark, path, schema).withColumn("file", F.col("_metadata.file_path"))
    own = f"{path}/_merge-{uuid4().hex}"
    _write(rows.join(plan, "file").drop("file"), own, keys, "target")
    _rename(spark, own, f"{path}/_merged")
    # What is removed is the copy that this call wrote.
    done, system = _path(spark, _replace(spark, path, schema, keys))
    system.delete(done, True)

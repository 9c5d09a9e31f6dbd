"""Serving targets: Parquet round trip, and the JDBC target's calls checked
with stand-in writer and reader objects (no database is started)."""

from __future__ import annotations

import os
import tempfile

from cellgauge.sources.serving import JdbcServing, ParquetServing, publish, read_serving


class _Recorder:
    def __init__(self):
        self.calls = []

    def jdbc(self, *args, **kwargs):
        self.calls.append((args, kwargs))
        return "frame"


class _FakeRows:
    def __init__(self):
        self.write = _Recorder()


class _FakeSpark:
    def __init__(self):
        self.read = _Recorder()


def test_jdbc_target_passes_batching_and_parallel_reads():
    # Connection details made up for the test.
    target = JdbcServing(url="jdbc:test://db/towers", properties={"user": "u", "password": "p"},
                         batchsize=500, num_partitions=4)
    rows = _FakeRows()
    target.write("GSM", rows, "append")
    (args, kwargs), = rows.write.calls
    assert args == ("jdbc:test://db/towers", "partition_GSM")
    assert kwargs["mode"] == "append"
    assert kwargs["properties"] == {"user": "u", "password": "p", "batchsize": "500", "numPartitions": "4"}

    spark = _FakeSpark()
    assert target.read(spark, "LTE") == "frame"
    (args, kwargs), = spark.read.calls
    assert args == ("jdbc:test://db/towers", "partition_LTE")
    assert kwargs["column"] == "lon" and kwargs["numPartitions"] == 4
    assert kwargs["lowerBound"] == -180 and kwargs["upperBound"] == 180


def test_parquet_target_overwrite_append_and_empty_radio(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-serving-"), "serving")
    target = ParquetServing(root)
    towers = spark.createDataFrame(
        [("GSM", 1.0, 2.0, 3), ("LTE", 1.0, float("inf"), 4), ("WIMAX", 1.0, 2.0, 5), ("GSM", 1.0, 2.0, 3)],
        "radio string, lat double, lon double, range int")
    publish(towers, target, "overwrite")
    publish(towers, target, "overwrite")
    got = sorted(tuple(r) for r in read_serving(spark, target).collect())
    assert got == [("GSM", 1.0, 2.0, 3), ("GSM", 1.0, 2.0, 3)]
    publish(towers.where("radio = 'GSM'").limit(1), target, "append")
    assert read_serving(spark, target).count() == 3
    assert target.read(spark, "CDMA").count() == 0

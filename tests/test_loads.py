"""Scans, store layout and load sequences on small hand-made exports.

The CSV rows below are made up for the test; each ``area`` value labels one
case of dirty input.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellgauge.plans import loads
from cellgauge.sources import serving, store

HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal"
DIRTY = [
    "GSM,262,1,1,1,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,1,1,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    "NR,262,1,2,2,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    "null,262,1,3,3,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    ",262,1,4,4,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    '"",262,1,5,5,0,9.0,48.0,1000,5,1,1600000000,1600000100,0',
    "nr,262,1,6,6,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    "WIMAX,262,1,7,7,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,8,8,0,null,48.0,1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,9,9,0,9.0,,1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,10,10,0,9.0,NaN,1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,11,11,0,9.0,48.0,abc,5,1,1600000000,1600000100,0",
    "GSM,262,1,12,12,0,9.0,48.0,1000.5,5,1,1600000000,1600000100,0",
    "LTE,262,1,13,68719476735,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,14,14,0,9.0,48.0,-5,5,1,1600000000,1600000100,0",
    "GSM,262,1,15,15,0,200.0,95.0,1000,5,1,1600000000,1600000100,0",
    "UMTS,262,1,16,16,0,9.0,48.0,1200",
    "UMTS,262,1,17",
    "CDMA,262,1,18,18,0,9.0,48.0,1000,5,1,1600000000,1600000100,0,extra",
    "GSM,262,1,19,19,0,9.0,48.0, 1000,5,1,1600000000,1600000100,0",
    "GSM,262,1,20,20,0,Inf,48.0,1000,5,1,1600000000,1600000100,0",
    "X" * 3000 + ",262,1,21,21,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
]
KEPT_AREAS = [1, 1, 5, 6, 7, 13, 14, 15, 16, 18, 20, 21]


def _write(path: str, lines: list[str], compress: bool, crlf: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    data = ("﻿" + end.join([HEADER, *lines, ""]) + end).encode("utf-8")
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-loads-")


def test_store_round_trip_with_long_radio(spark, folder):
    _write(os.path.join(folder, "src", "cell_towers.csv.gz"), DIRTY, True)
    root = os.path.join(folder, "store")
    loads.load_snapshot(spark, os.path.join(folder, "src"), root)
    back = store.read_towers(spark, store.snapshot_path(root))
    radios = sorted((r.radio or "<null>") for r in back.collect())
    assert radios.count("GSM") == 5 and "X" * 3000 in radios and "<null>" in radios
    assert store.read_radio(spark, store.snapshot_path(root), "NR").count() == 0
    assert store.read_radio(spark, store.snapshot_path(root), "X" * 3000).count() == 1
    assert store.read_radio(spark, store.snapshot_path(root), "gsm").count() == 0


def _diff(folder: str, day: str, lines: list[str]) -> None:
    _write(os.path.join(folder, "diffs", day, f"diff-cell-export-{day}-T000000.csv.gz"), lines, True)


def _towers(spark, root):
    return sorted((r.radio, r.lat, r.lon, r.range) for r in store.served_state_from_store(spark, root).collect())


def test_load_sequences(spark, folder):
    _write(os.path.join(folder, "full", "cell_towers.csv.gz"), DIRTY[:2] + DIRTY[13:16], True)
    day1 = ["GSM,262,1,1,1,0,8.0,47.0,1300,5,1,1600000000,1700000100,0"]
    day2 = ["LTE,262,1,13,13,0,9.5,48.5,1501,5,1,1600000000,1700000200,0",
            "LTE,262,1,13,13,0,9.5,48.5,1501,5,1,1600000000,1700000200,0"]
    _diff(folder, "2026-10-01", day1)
    _diff(folder, "2026-10-02", day2)
    root = os.path.join(folder, "store")
    target = serving.ParquetServing(os.path.join(folder, "serving"))
    src = os.path.join(folder, "full")

    loads.load_snapshot(spark, src, root, serving=target)
    once = _towers(spark, root)
    loads.load_snapshot(spark, src, root, serving=target)
    assert _towers(spark, root) == once

    loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-01", root, serving=target)
    loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-02", root, serving=target)
    after_two = _towers(spark, root)
    assert len(after_two) == len(once) + 3
    loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-02", root)
    assert _towers(spark, root) == after_two

    served = serving.read_serving(spark, target)
    assert served.where(F.col("radio") == "CDMA").count() == 0
    assert served.count() == len([t for t in after_two if t[0] in ("GSM", "LTE", "UMTS", "CDMA")])

    with pytest.raises(FileNotFoundError):
        loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-09", root)
    assert _towers(spark, root) == after_two

    fresh = spark.newSession()
    _diff(folder, "2026-10-03", day1)
    loads.load_daily_diff(fresh, os.path.join(folder, "diffs"), "2026-10-03", root)
    assert len(_towers(fresh, root)) == len(after_two) + 1

    loads.rebuild_serving_tables(spark, root, target)
    assert serving.read_serving(spark, target).count() == len(
        [t for t in _towers(spark, root) if t[0] in ("GSM", "LTE", "UMTS", "CDMA")])

    loads.load_snapshot(spark, src, root, serving=target)
    assert _towers(spark, root) == once


def test_catalog_names_keep_their_paths(spark, folder):
    df = spark.createDataFrame([("GSM", 1.0, 2.0, 3), ("", 1.0, 2.0, 4)],
                               "radio string, lat double, lon double, range int")
    a, b = os.path.join(folder, "a"), os.path.join(folder, "b")
    store.write_towers(df, a)
    store.write_towers(df, b)
    store.register_table(spark, "towers_a_test", a)
    store.register_table(spark, "towers_a_test", a)
    with pytest.raises(ValueError):
        store.register_table(spark, "towers_a_test", b)
    rows = sorted((r.radio or "", r.range) for r in store.read_table_towers(spark.newSession(), "towers_a_test").collect())
    assert rows == [("", 4), ("GSM", 3)]
    assert store.read_towers(spark, b).count() == 2


def test_loads_quarantine_dropped_rows(spark, folder):
    _write(os.path.join(folder, "full", "cell_towers.csv.gz"), DIRTY, True)
    _diff(folder, "2026-10-01", DIRTY[:4])
    root = os.path.join(folder, "store")
    loads.load_snapshot(spark, os.path.join(folder, "full"), root)
    loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-01", root)
    loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-01", root)
    q = loads.read_quarantine(spark, root).collect()
    snap = [r for r in q if r.export_date is None]
    assert len(snap) == len(DIRTY) - len(KEPT_AREAS)
    assert sorted(r.area for r in snap if r.reason == "excluded_radio") == [2]
    day = [r for r in q if r.export_date is not None]
    assert sorted((r.area, r.reason) for r in day) == [(2, "excluded_radio"), (3, "missing_value")]


def test_tower_state_build_and_repeatable_merge(spark, folder):
    snap_lines = ["GSM,262,1,1,1,0,9.0,48.0,1000,5,1,1600000000,1600000100,0",
                  "LTE,262,1,2,2,0,9.0,48.0,1200,5,1,1600000000,1600000100,0"]
    day1 = ["GSM,262,1,1,1,0,9.1,48.1,1300,6,1,1600000000,1700000100,0",
            "UMTS,262,1,3,3,0,9.2,48.2,900,6,1,1600000000,1700000100,0"]
    day2 = ["GSM,262,1,1,1,0,9.3,48.3,1400,7,1,1600000000,1700000000,0"]
    _write(os.path.join(folder, "full", "cell_towers.csv.gz"), snap_lines, True)
    _diff(folder, "2026-10-01", day1)
    _diff(folder, "2026-10-02", day2)
    state = os.path.join(folder, "state")
    loads.build_tower_state(spark, os.path.join(folder, "full"), os.path.join(folder, "diffs"), state)
    rows = {r.cell: (r.range, str(r.source_date)) for r in spark.read.parquet(state).collect()}
    assert rows == {1: (1300, "2026-10-01"), 2: (1200, "None"), 3: (900, "2026-10-01")}
    once, twice = os.path.join(folder, "s1"), os.path.join(folder, "s2")
    loads.merge_diff_into_state(spark, state, os.path.join(folder, "diffs"), "2026-10-02", once)
    loads.merge_diff_into_state(spark, once, os.path.join(folder, "diffs"), "2026-10-02", twice)
    a = sorted(tuple(r) for r in spark.read.parquet(once).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(twice).collect())
    assert a == b and len(a) == 3


def test_loads_without_a_full_export_keep_the_snapshot(spark, folder):
    _write(os.path.join(folder, "full", "cell_towers.csv.gz"), DIRTY[:2], True)
    _write(os.path.join(folder, "full", "cell_towers.csv.bak"), DIRTY[:2], False)
    _diff(folder, "2026-10-01", ["GSM,262,1,1,1,0,8.0,47.0,1300,5,1,1600000000,1700000100,0"])
    root = os.path.join(folder, "store")
    loads.load_snapshot(spark, os.path.join(folder, "full"), root)
    loads.load_daily_diff(spark, os.path.join(folder, "diffs"), "2026-10-01", root)
    before = _towers(spark, root)
    assert len(before) == 3  # the copy named .bak isn't read
    with pytest.raises(FileNotFoundError):
        loads.load_snapshot(spark, os.path.join(folder, "diffs"), root)
    assert _towers(spark, root) == before
    loads.load_raw_export_files(spark, os.path.join(folder, "diffs"), root)
    assert _towers(spark, root) == before


def test_towers_at_one_position_are_written_by_several_tasks(spark):
    towers = spark.range(20_000).selectExpr("'LTE' AS radio", "0D AS lat", "0D AS lon", "CAST(id AS INT) AS range")
    path = tempfile.mkdtemp(prefix="store-") + "/snapshot"
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write_towers(towers, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len([f for f in os.listdir(f"{path}/radio=LTE") if f.endswith(".parquet")]) > 1
    assert store.read_towers(spark, path).distinct().count() == 20_000

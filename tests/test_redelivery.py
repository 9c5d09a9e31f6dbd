"""Deliveries that replace earlier ones, long radio values, and streams without usable input.

All export lines and requests are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from cellgauge.plans import exports as export_jobs, loads, quality
from cellgauge.sources import store

HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal"
TOWERS = "radio string, lat double, lon double, range int"


def line(radio, reach=1000):
    return f"{radio},262,1,1,1,0,9.0,48.0,{reach},5,1,1600000000,1700000100,0"


def deliver(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, f"{name}.csv.gz"), "wt") as file:
        file.write("\n".join([HEADER, *lines, ""]))


def diff(day):
    return f"diff-cell-export-2026-10-{day:02}-T000000"


def stored(spark, root):
    return sorted((str(r.export_date)[-2:], r.radio, r.range) for r in store.read_dated_towers(spark, store.diffs_path(root)).collect())


def dropped(spark, root):
    return sorted((str(r.export_date)[-2:], r.reason) for r in loads.read_quarantine(spark, root).collect())


@pytest.mark.parametrize("load", [loads.backfill_daily_diffs, loads.load_raw_export_files])
def test_a_date_delivered_again_leaves_nothing_behind(spark, tmp_path, load):
    first, second, root = (str(tmp_path / name) for name in ("first", "second", "store"))
    deliver(first, diff(1), [line("GSM"), line("LTE"), line("a/b=c%20 d"), line("NR")])
    deliver(first, diff(2), [line("LTE"), line("NR")])
    deliver(first, diff(3), [line("CDMA"), line("NR")])
    load(spark, first, root)
    assert len(stored(spark, root)) == 5 and len(dropped(spark, root)) == 3
    deliver(second, diff(1), [line("GSM", 1200)])
    deliver(second, diff(2), [])
    for _ in range(2):
        load(spark, second, root)
        assert stored(spark, root) == [("01", "GSM", 1200), ("03", "CDMA", 1000)]
        assert dropped(spark, root) == [("03", "excluded_radio")]


def test_a_file_landed_again_without_rows_clears_its_date(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "raw")
    deliver(source, diff(1), [line("GSM")])
    deliver(source, diff(2), [line("LTE")])
    deliver(source, "cell_towers", [line("UMTS")])
    loads.land_raw_exports(spark, source, root)
    assert {r.radio for r in loads.read_landed(spark, root).collect()} == {"GSM", "LTE", "UMTS"}
    deliver(source, diff(1), [])
    loads.land_raw_exports(spark, source, root)
    assert {r.radio for r in loads.read_landed(spark, root).collect()} == {"LTE", "UMTS"}


def test_a_corrected_snapshot_clears_its_quarantine(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "store")
    deliver(source, "cell_towers", [line("GSM"), line("NR")])
    loads.load_snapshot(spark, source, root)
    assert dropped(spark, root) == [("ne", "excluded_radio")]
    deliver(source, "cell_towers", [line("GSM")])
    loads.load_snapshot(spark, source, root)
    assert dropped(spark, root) == []


def test_long_radios_have_their_own_folders(spark, tmp_path):
    path, names = str(tmp_path / "towers"), ["x" * 3000, "x" * 3000 + "y", "ß" * 31, "GSM", None]
    store.write_towers(spark.createDataFrame([(name, 1.0, 2.0, i) for i, name in enumerate(names)], TOWERS), path)
    assert len([name for name in os.listdir(path) if name.startswith("radio=")]) == 5
    assert {(r.radio, r.range) for r in store.read_towers(spark, path).collect()} == {(name, i) for i, name in enumerate(names)}
    for i, name in enumerate(names[:4]):
        assert [r.range for r in store.read_radio(spark, path, name).collect()] == [i]


def test_served_towers_are_read_from_their_folders_alone(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = [("GSM", 48.0, 9.0, 900), (None, 48.0, 9.0, 1), ("z" * 99, 48.0, 9.0, 1), ("WIMAX", 48.0, 9.0, 1)]
    store.write_towers(spark.createDataFrame(rows, TOWERS), store.snapshot_path(root))
    read = store.served_towers_from_store(spark, root).select("radio", "range", F.input_file_name().alias("file")).collect()
    assert [(r.radio, r.range) for r in read] == [("GSM", 900)]
    plan = store.served_towers_from_store(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [radio" in plan


def test_tables_are_written_where_asked(spark, tmp_path, sf0001):
    root, state = str(tmp_path / "store"), str(tmp_path / "state")
    rows = quality.quarantine_rejected_rows(spark, sf0001, root).count()
    assert rows == loads.read_quarantine(spark, root).count() > 0
    assert quality.upsert_tower_state(spark, sf0001, state).count() == spark.read.parquet(state).count() > 0


def test_a_number_before_a_second_carriage_return_is_bad(spark, tmp_path):
    text = line("GSM").replace(",0,9.0", ",7\r,9.0")
    table = spark.createDataFrame([("full/1/cell_towers.csv", 1, HEADER), ("full/1/cell_towers.csv", 2, text),
                                   ("full/1/cell_towers.csv", 3, line("GSM") + "\r\r")], "path string, line_no long, line string")
    table.write.parquet(str(tmp_path / "export_lines.parquet"))
    found = export_jobs.validate_export_lines(spark, str(tmp_path)).collect()
    assert {r.line_no: r.problem for r in found} == {2: "bad_integer", 3: "bad_integer"}

"""Merging small files keeps every stored row, also if it stops midway.

All towers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from cellgauge.sources import merging, store

TOWERS = "radio string, lat double, lon double, range int"
DAY, NEXT = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
LONG = "x" * 70


def write_small_files(spark, rows, path, keys, schema):
    """One file for every row."""
    spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schema).write.partitionBy(*keys).parquet(path)


def fill(spark, root):
    """A snapshot and two export dates, with one file for every row."""
    snap = [(text, 1.0 * (i // 2), 2.0, 100, radio) for i in range(5)
            for text, radio in ((None, "LTE"), (None, None), (LONG, hashlib.sha256(LONG.encode()).hexdigest()))]
    write_small_files(spark, snap, store.snapshot_path(root), store.SNAPSHOT_KEYS, store.TOWER_FILE_SCHEMA)
    diffs = [(None, 1.0, 2.0, i, day, radio) for day, times in ((DAY, 3), (NEXT, 1)) for i in range(times)
             for radio in ("GSM", "a/b=c %")]
    write_small_files(spark, diffs, store.diffs_path(root), store.DATED_KEYS, store.DATED_FILE_SCHEMA)


def stored(spark, root):
    diffs = store.read_dated_towers(spark, store.diffs_path(root)).collect()
    return sorted(map(repr, store.read_towers(spark, store.snapshot_path(root)).collect())), sorted(map(repr, diffs))


def report(spark, root):
    return {(r.export_date, r.radio): (r.n_rows, r.n_files) for r in store.file_report(spark, root).collect()}


def test_rows_stay_and_files_become_few(spark, tmp_path):
    root = str(tmp_path / "store")
    fill(spark, root)
    before = stored(spark, root)
    assert report(spark, root)[None, LONG] == (5, 5)
    store.merge_small_files(spark, root)
    merged = {(None, "LTE"): (5, 1), (None, None): (5, 1), (None, LONG): (5, 1), (DAY, "GSM"): (3, 1),
              (DAY, "a/b=c %"): (3, 1), (NEXT, "GSM"): (1, 1), (NEXT, "a/b=c %"): (1, 1)}
    assert stored(spark, root) == before and report(spark, root) == merged
    files = sorted(tmp_path.rglob("*.parquet"))
    store.merge_small_files(spark, root)
    assert sorted(tmp_path.rglob("*.parquet")) == files and not list(tmp_path.rglob("_merge*"))
    store.write_one_date(spark.createDataFrame([("GSM", 1.0, 2.0, 9)], TOWERS), root, DAY)
    assert report(spark, root) == {key: n for key, n in merged.items() if key != (DAY, "a/b=c %")} | {(DAY, "GSM"): (1, 1)}


def test_large_partitions_keep_several_files(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "towers")
    for name, size in (("ONE_FILE", 5_000), ("SMALLEST", 2_500), ("MERGED", 5_000)):
        monkeypatch.setattr(merging, name, size)
    rows = [(None, 1.0, 1.0 * i, 1, "UMTS") for i in range(15)]
    write_small_files(spark, rows, path, store.SNAPSHOT_KEYS, store.TOWER_FILE_SCHEMA)
    # Tasks as small as these would otherwise be joined into one, which writes one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        merging.merge_files(spark, path, store.TOWER_FILE_SCHEMA, store.SNAPSHOT_KEYS)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 1 < len(list(tmp_path.rglob("*.parquet"))) < 8
    assert sorted(row.lon for row in store.read_towers(spark, path).collect()) == [1.0 * i for i in range(15)]


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_merge_that_stops_loses_nothing(spark, tmp_path, monkeypatch, writes):
    """Stops before the copy, before the stored folders are replaced, and after that."""
    root = str(tmp_path / "store")
    fill(spark, root)
    before, write, rename, done = stored(spark, root), merging._write, merging._rename, []

    def stopping_write(*args):
        if len(done) == writes:
            raise InterruptedError
        write(*args)
        done.append(1)

    def stopping_rename(spark, old, new):
        if len(done) == 2:
            raise InterruptedError
        rename(spark, old, new)

    monkeypatch.setattr(merging, "_write", stopping_write)
    monkeypatch.setattr(merging, "_rename", stopping_rename)
    with pytest.raises(InterruptedError):
        merging.merge_files(spark, store.diffs_path(root), store.DATED_FILE_SCHEMA, store.DATED_KEYS)
    assert stored(spark, root) == before
    monkeypatch.undo()
    # A load that comes next replaces its date, and nothing of the stopped merge returns.
    store.write_one_date(spark.createDataFrame([("GSM", 1.0, 2.0, 9)], TOWERS), root, DAY)
    store.merge_small_files(spark, root)
    assert stored(spark, root)[1] == sorted([row for row in before[1] if "10, 2)" in row] + [
        f"Row(export_date={DAY!r}, radio='GSM', lat=1.0, lon=2.0, range=9)"])

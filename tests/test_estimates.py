"""Approximate statistics against exact brute force, and range estimates
against held-out known ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellgauge.operators import approx
from cellgauge.operators.clean import served_state
from cellgauge.operators.impute import predict_missing_range
from cellgauge.plans import quality
from cellgauge.sources import tables


def _state(spark, tables_dir):
    return served_state(tables.snapshot(spark, tables_dir), tables.diffs(spark, tables_dir))


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.radio: r for r in quality.approx_range_quantiles(spark, sf001).collect()}
    assert sorted(got) == sorted(["GSM", "UMTS", "CDMA", "LTE"])
    ranges = {}
    for r in _state(spark, sf001).select("radio", "range").collect():
        ranges.setdefault(r.radio, []).append(r.range)
    for radio, row in got.items():
        values = ranges.get(radio, [])
        assert row.n_rows == len(values)
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_most >= q * n - 0.01 * n


def test_radio_without_rows_has_null_quantiles(spark):
    df = spark.createDataFrame([("GSM", 1.0, 2.0, 500), ("GSM", 1.0, 2.0, 700)],
                               "radio string, lat double, lon double, range int")
    got = {r.radio: r for r in approx.range_quantiles(df).collect()}
    assert got["CDMA"].n_rows == 0 and got["CDMA"].p50 is None
    assert got["GSM"].n_rows == 2


def test_distinct_towers_within_two_percent(spark, sf001):
    got = {r.radio: r for r in quality.approx_distinct_towers(spark, sf001).collect()}
    rows = {}
    kept = quality.union_snapshot_and_diffs(spark, sf001)
    assert sum(r.n_rows for r in got.values()) == kept.count()
    snap, diffs = tables.snapshot(spark, sf001), tables.diffs(spark, sf001)
    from cellgauge.functions.towers import is_kept
    both = snap.where(is_kept()).select("radio", "mcc", "net", "area", "cell").unionByName(
        diffs.where(is_kept()).select("radio", "mcc", "net", "area", "cell"))
    for r in both.collect():
        if None not in (r.mcc, r.net, r.area, r.cell):
            rows.setdefault(r.radio, set()).add((r.mcc, r.net, r.area, r.cell))
    for radio, row in got.items():
        exact = len(rows.get(radio, set()))
        assert abs(row.n_towers - exact) <= 0.02 * exact + 1e-9, radio


def test_estimates_beat_one_overall_median_on_held_out_rows(spark, sf001):
    state = tables.snapshot(spark, sf001).unionByName(
        tables.diffs(spark, sf001).drop("export_date"))
    known = state.where(F.col("range").isNotNull() & (F.col("range") > 0) & (F.col("range") < 100000))
    held = F.abs(F.xxhash64("mcc", "cell", "lat", "lon")) % 5 == 0
    train, test = known.where(~held), known.where(held)
    hidden = test.withColumn("truth", F.col("range")).withColumn("range", F.lit(None).cast("int"))
    pred = predict_missing_range(hidden, train).where(F.col("truth").isNotNull())
    rows = pred.select("truth", "predicted_range", "basis").collect()
    assert len(rows) > 100
    ranges = sorted(r.range for r in train.select("range").collect())
    overall = ranges[len(ranges) // 2]
    err_model = sorted(abs(r.truth - r.predicted_range) for r in rows)[len(rows) // 2]
    err_flat = sorted(abs(r.truth - overall) for r in rows)[len(rows) // 2]
    assert err_model < err_flat
    assert {r.basis for r in rows} <= {"cell", "country", "radio", "all"}


def test_every_imputable_row_gets_one_estimate(spark, odd):
    job = quality.impute_missing_range(spark, odd)
    assert job.where(F.col("predicted_range").isNull()).count() == 0
    exported = quality.load_summary(spark, odd)
    assert job.count() <= sum(r.rows_read for r in exported.collect())

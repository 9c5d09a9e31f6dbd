"""Cases with literal answers: empty inputs, line ends in numbers, exact edges, sketches, late requests."""

from __future__ import annotations
from cellgauge.operators.approx import distinct_towers, range_quantiles
from cellgauge.operators.profile import invalid_values
from cellgauge.schema import RAW_SCHEMA

TOWERS = "radio string, lat double, lon double, range int"


def test_empty_profiles_count_zero(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    assert {r.n_rows for r in invalid_values(raw, raw).collect()} == {0}
    assert {r.n_rows for r in range_quantiles(spark.createDataFrame([], TOWERS)).collect()} == {0}


def test_few_towers_are_counted_exactly(spark):
    rows = spark.range(120_000).selectExpr(
        "'GSM' AS radio", "1 AS mcc", "1 AS net", "int(id % 9) AS area", "int(id % 5) AS cell")
    odd = spark.sql("SELECT 'LTE' AS radio, int(NULL) AS mcc, 1 AS net, 1 AS area, 1 AS cell")
    assert sorted(map(tuple, distinct_towers(rows.union(odd)).collect())) == [("GSM", 120_000, 45), ("LTE", 1, 0)]

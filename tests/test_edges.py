"""Box edges, rounding and grading on small made-up tower sets."""

from __future__ import annotations

from decimal import Decimal
from cellgauge.operators.clean import clean_towers

TOWER_SCHEMA = "radio string, lat double, lon double, range int"
PROBE_SCHEMA = "probe_id long, plon decimal(9,6), plat decimal(9,6)"

# Towers made up for the test: corners, a point just outside, equal limits.
TOWERS = [
    ("GSM", 47.0, 8.0, 900),
    ("GSM", 49.0, 10.0, 1100),
    ("GSM", 48.0, 10.000001, 99999),
    ("UMTS", 48.0, 9.0, 1500),
    ("LTE", 48.0, 9.0, 1500),
    ("LTE", 48.5, 9.5, 1501),
    ("CDMA", 0.0, 0.1, 1001),
    ("LTE", 0.0, -179.9, 2000),
]
PROBES = [
    (1, Decimal("9"), Decimal("48")),
    (2, Decimal("1.1"), Decimal("0")),
    (3, Decimal("179.9"), Decimal("0")),
    (4, None, Decimal("0")),
]


def test_cleaning_twice_equals_once(spark, sf001):
    from cellgauge.sources import tables
    once = clean_towers(tables.snapshot(spark, sf001))
    twice = clean_towers(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0

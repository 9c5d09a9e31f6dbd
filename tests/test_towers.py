"""Nearest towers, tower versions, moves and page views: literal answers, brute force and SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal

import pytest

from cellgauge.operators import nearest, page_views, versions
from cellgauge.plans import towers

TOWERS = "radio string, lat double, lon double, range int"
ROWS = "radio string, mcc int, net int, area int, cell int, lat double, lon double, range int, updated int, export_date date"


def arc(lon1, lat1, lon2, lat2):
    """Great-circle distance by the spherical law of cosines' stable form (Vincenty)."""
    a, b, d = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    across = math.hypot(math.cos(b) * math.sin(d), math.cos(a) * math.sin(b) - math.sin(a) * math.cos(b) * math.cos(d))
    return 6_371_000 * math.atan2(across, math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(d))


def test_nearest_tower_equals_brute_force_anywhere(spark):
    source = random.Random(7)
    placed = [("GSM", 10 + source.gauss(0, 0.02), 50 + source.gauss(0, 0.02), source.randrange(5000)) for _ in range(400)]
    placed += [("GSM", source.uniform(-180, 180), source.choice((89.9, -89.95, 80.0)), 100_000) for _ in range(30)]
    placed += [("GSM", 179.99, 0.0, 3000), ("GSM", -179.98, 1.0, 10), ("GSM", 180.0, -30.0, 500), ("LTE", 0.0, 90.0, 7)]
    known = spark.createDataFrame([(radio, lat, lon, reach) for radio, lon, lat, reach in placed]
                                  + [("GSM", 95.0, 0.0, 9), ("UMTS", 0.0, 181.0, 9), ("gsm", 0.0, 0.0, 9)], TOWERS)
    points = [(source.uniform(-180, 180), source.uniform(-90, 90)) for _ in range(60)]
    points += [(180, 0), (-180, 0), (-180, -30), (0, 90), (77, 90), (33, -90), (10, 50), (10.01, 50.005), (-170, -50)]
    asked = [(i, Decimal(f"{lon:.6f}"), Decimal(f"{lat:.6f}")) for i, (lon, lat) in enumerate(points)]
    odd = [(900, None, Decimal(1)), (901, Decimal(200), Decimal(1)), (902, asked[3][1], asked[3][2])]
    probes = spark.createDataFrame(asked + odd, "probe_id long, plon decimal(9,6), plat decimal(9,6)")
    found = {(r.probe_id, r.radio): (r.distance_m, r.in_range) for r in nearest.nearest_towers(probes, known).collect()}
    assert len(found) == 4 * (len(asked) + 3)
    for i, x, y in asked:
        for radio in ("GSM", "LTE"):
            all_ = [(arc(float(x), float(y), lon, lat), reach) for name, lon, lat, reach in placed if name == radio]
            least = min(all_)[0]
            distance, reaches = found[i, radio]
            assert distance == pytest.approx(least, abs=1e-3)
            assert reaches == (max(reach for d, reach in all_ if d < least + 0.01) >= distance)
        assert found[i, "UMTS"] == found[i, "CDMA"] == (None, None)
    assert found[900, "GSM"] == found[901, "GSM"] == (None, None) and found[902, "GSM"] == found[3, "GSM"]


def test_versions_of_a_tower(spark):
    def day(n):
        return dt.date(2026, 10, n) if n else None

    def row(lat, reach, updated, n, cell=1):
        return ("GSM", 262, 1, 1, cell, lat, 9.0, reach, updated, day(n))

    rows = [row(48.0, 900, 100, None), row(48.0, 900, 100, None),
            row(48.1, 900, 200, 1), row(48.2, 900, 150, 1),   # the older row of the same day loses
            row(48.5, 100, 120, 2),                           # a late old row changes nothing
            row(48.1, 900, 250, 3),                           # restated without a change
            row(48.0, 900, 250, 5), row(48.0, 900, 250, 5),   # a tie goes to the later export
            row(40.0, 500, 5, 2, cell=2), row(41.0, 500, 5, None, cell=3)]
    rows += [row(1.0, 1, None, 4), ("GSM", None, 1, 1, 1, 1.0, 1.0, 1, 999, day(4)), ("NR", 262, 1, 1, 1, 1.0, 1.0, 1, 999, day(4))]
    history = versions.tower_history(spark.createDataFrame(rows, ROWS))
    found = {(r.cell, r.valid_from): (r.lat, r.valid_to) for r in history.collect()}
    assert found == {(1, None): (48.0, day(1)), (1, day(1)): (48.1, day(5)), (1, day(5)): (48.0, None),
                     (2, day(2)): (40.0, None), (3, None): (41.0, None)}
    past = {date: sorted((r.cell, r.lat) for r in versions.history_as_of(history, date).collect())
            for date in (None, "2026-10-01", "2026-10-04", "2026-10-05")}
    assert past == {None: [(1, 48.0), (3, 41.0)], "2026-10-01": [(1, 48.1), (3, 41.0)],
                    "2026-10-04": [(1, 48.1), (2, 40.0), (3, 41.0)], "2026-10-05": [(1, 48.0), (2, 40.0), (3, 41.0)]}


def test_moves_skip_dates_and_cross_the_date_line(spark):
    def row(cell, lon, updated, day):
        return ("NR", 1, 1, 1, cell, 0.0, lon, None, updated, dt.date(2026, 10, day))

    rows = [row(1, 179.999, 5, 1), row(1, -179.999, 6, 4), row(1, -179.999, 7, 4), row(1, 10.0, None, 4),
            row(2, 180.0, 1, 1), row(2, -180.0, 1, 2), row(3, 5.0, 1, 1), row(3, 500.0, 2, 2), row(3, 6.0, 2, 3)]
    found = versions.tower_moves(spark.createDataFrame(rows, ROWS)).collect()
    assert {(r.cell, r.from_date.day, r.to_date.day, round(r.distance_m, 2)) for r in found} == {
        (1, 1, 4, round(math.radians(0.002) * 6_371_000, 2)), (3, 1, 3, round(math.radians(1) * 6_371_000, 2))}


def test_page_views_across_hours(spark):
    start = dt.datetime(2026, 10, 5, 11, 59, 55, tzinfo=dt.timezone.utc)

    def ask(seconds, radio, lon="9.5"):
        return (Decimal(lon), Decimal("48"), radio, start + dt.timedelta(seconds=seconds))

    # A run over two full hours, gaps of exactly two seconds, and one just longer.
    run = [ask(2 * i, "GSM") for i in range(4000)]
    requests = run + [ask(8000.000001, "LTE"), ask(8000.000001, "LTE"), ask(4, "UMTS", "9.6"), ask(90_000, "CDMA")]
    random.Random(1).shuffle(requests)
    table = spark.createDataFrame(requests, "lon decimal(9,6), lat decimal(9,6), radio string, requested_at timestamp")
    found = sorted((float(r.lon), (r.started_at.astimezone(dt.timezone.utc) - start).total_seconds(), r.n_requests,
                    r.asked_GSM, r.asked_LTE) for r in page_views.find_page_views(table).collect())
    assert found == [(9.5, 0, 4000, True, False), (9.5, 8000.000001, 2, False, True), (9.5, 90_000, 1, False, False),
                     (9.6, 4, 1, False, False)]


def test_cells_are_shuffled_as_one_number_each(spark, sf001):
    """Most of the smallest cells hold one tower, so what is known of a cell is shuffled for nearly every tower."""
    job = towers.nearest_towers(spark, sf001)
    plan = spark._jvm.PythonSQLUtils.explainString(job._jdf.queryExecution(), "formatted")
    cells = re.findall(r"Exchange\nInput \[(\d+)\]: \[radio#\w+, _groupingexpression#\w+, bit_or#", plan)
    assert cells == ["3"] * nearest.LEVELS

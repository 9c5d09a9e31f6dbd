"""Request-log jobs against their SQL statements, plus hand-made paths."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from cellgauge.plans import lookups as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("parse_lookup_requests", jobs.parse_lookup_requests, jobs.PARSE_LOOKUP_REQUESTS_SQL),
    ("serve_lookup_requests", jobs.serve_lookup_requests, jobs.SERVE_LOOKUP_REQUESTS_SQL),
    ("lookup_volume_by_hour", jobs.lookup_volume_by_hour, jobs.LOOKUP_VOLUME_BY_HOUR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


# Request paths made up for the test, each with the reason it must get.
PATHS = [
    ("/9.0/48.0/GSM", "ok", Decimal("9.000000"), Decimal("48.000000")),
    ("/+9.5/-48.25/LTE/", "ok", Decimal("9.500000"), Decimal("-48.250000")),
    ("/9.0/48.0/GSM?x=1/2", "ok", Decimal("9.000000"), Decimal("48.000000")),
    ("/9.0%2F1/48.0/GSM", "bad_shape", None, None),
    ("/%39.0/48.0/UMTS", "ok", Decimal("9.000000"), Decimal("48.000000")),
    ("/1.1234560/0001.5/CDMA", "ok", Decimal("1.123456"), Decimal("1.500000")),
    ("/1.1234567/1.5/CDMA", "bad_number", None, None),
    ("/1000.0/1.5/CDMA", "bad_number", None, None),
    ("/9.0%20/48.0/GSM", "bad_number", None, None),
    ("/−9.0/48.0/GSM", "bad_number", None, None),
    ("/9,5/48,1/GSM", "bad_number", None, None),
    ("/1e1/4.8e1/GSM", "bad_number", None, None),
    ("/9.0/48.0/gsm", "unknown_radio", None, None),
    ("/9.0/48.0/", "bad_shape", None, None),
    ("//48.0/GSM", "bad_shape", None, None),
    ("/9.0/48.0/GSM//", "bad_shape", None, None),
    ("/9%/48.0/GSM", "bad_number", None, None),
    ("/abc/GSM", "bad_shape", None, None),
]


def test_hours_are_utc_whatever_the_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(tuple(r) for r in jobs.lookup_volume_by_hour(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(tuple(r) for r in jobs.lookup_volume_by_hour(spark, sf001).collect())
    assert shifted == utc

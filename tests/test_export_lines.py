"""Raw-line jobs against their SQL statements, plus hand-made lines."""

from __future__ import annotations

import pytest

from cellgauge.operators.export_lines import line_problems
from cellgauge.plans import exports as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("export_date_parts", jobs.export_date_parts, jobs.EXPORT_DATE_PARTS_SQL),
    ("export_file_inventory", jobs.export_file_inventory, jobs.EXPORT_FILE_INVENTORY_SQL),
    ("validate_export_lines", jobs.validate_export_lines, jobs.VALIDATE_EXPORT_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal"
# Export lines made up for the test, each with the problem it must get.
LINES = [
    ("GSM,262,1,1,1,0,9.0,48.0,1000,5,1,1600000000,1600000100,0", None),
    ('"GSM",262,1,1,1,null,9.0,48.0,,5,1,1600000000,1600000100,0\r', None),
    ('"G,SM",262,1,1,1,null,9.0,48.0,,5,1,1600000000,1600000100,0', None),
    ("UMTS,262,1,17", "short_row"),
    ("CDMA,262,1,18,18,0,9.0,48.0,1000,5,1,1600000000,1600000100,0,extra", "long_row"),
    ("GSM,262,1,1,1,0,9.0,48.0, 1000,5,1,1600000000,1600000100,0", "bad_integer"),
    ("GSM,262,1,1,1,0,9.0,48.0,1000.5,5,1,1600000000,1600000100,0", "bad_integer"),
    ("LTE,262,1,13,68719476735,0,9.0,48.0,1000,5,1,1600000000,1600000100,0", "bad_integer"),
    ("GSM,262,1,1,1,0,Inf,-Inf,1000,5,1,1600000000,1600000100,0", None),
    ("GSM,262,1,1,1,0,NaN,abc,1000,5,1,1600000000,1600000100,0", "bad_double"),
    ("", None),
    ("\r", None),
]


def test_problems_of_hand_made_lines(spark):
    rows = [("f.csv", 1, HEADER)] + [("f.csv", i + 2, line) for i, (line, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r.line_no: r.problem for r in line_problems(df).collect()}
    want = {i + 2: p for i, (_, p) in enumerate(LINES) if p}
    assert got == want

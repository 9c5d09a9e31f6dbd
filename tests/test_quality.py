"""Cleaning, profiling, state and timeline jobs against their SQL statements."""

from __future__ import annotations

import pytest

from cellgauge.plans import quality as q
from cellgauge.plans import timeline as tl
from tests.oracle import assert_same_rows, duck

CASES = [
    ("project_towers", q.project_towers_job, q.PROJECT_TOWERS_SQL),
    ("exclude_radio", q.exclude_radio_job, q.EXCLUDE_RADIO_SQL),
    ("drop_incomplete", q.drop_incomplete_job, q.DROP_INCOMPLETE_SQL),
    ("repartition_by_radio", q.repartition_by_radio_job, q.REPARTITION_BY_RADIO_SQL),
    ("clean_towers", q.clean_towers_job, q.CLEAN_TOWERS_SQL),
    ("route_by_radio", q.route_by_radio_job, q.ROUTE_BY_RADIO_SQL),
    ("union_snapshot_and_diffs", q.union_snapshot_and_diffs, q.UNION_SNAPSHOT_AND_DIFFS_SQL),
    ("tower_counts_by_radio", q.tower_counts_by_radio, q.TOWER_COUNTS_BY_RADIO_SQL),
    ("invalid_value_report", q.invalid_value_report, q.INVALID_VALUE_REPORT_SQL),
    ("duplicate_tower_rows", q.duplicate_tower_rows, q.DUPLICATE_TOWER_ROWS_SQL),
    ("daily_diff_volume", q.daily_diff_volume, q.DAILY_DIFF_VOLUME_SQL),
    ("missing_export_dates", q.missing_export_dates, q.MISSING_EXPORT_DATES_SQL),
    ("tower_update_counts", q.tower_update_counts, q.TOWER_UPDATE_COUNTS_SQL),
    ("diff_changes", q.diff_changes, q.DIFF_CHANGES_SQL),
    ("load_summary", q.load_summary, q.LOAD_SUMMARY_SQL),
    ("quarantine_rejected_rows", q.quarantine_rejected_rows, q.QUARANTINE_REJECTED_ROWS_SQL),
    ("grid_cell_density", q.grid_cell_density, q.GRID_CELL_DENSITY_SQL),
    ("dense_cell_report", q.dense_cell_report, q.DENSE_CELL_REPORT_SQL),
    ("upsert_tower_state", q.upsert_tower_state, q.UPSERT_TOWER_STATE_SQL),
    ("coverage_report_as_of", tl.coverage_report_as_of, tl.COVERAGE_REPORT_AS_OF_SQL),
    ("coverage_grade_changes", tl.coverage_grade_changes, tl.COVERAGE_GRADE_CHANGES_SQL),
    ("coverage_history", tl.coverage_history, tl.COVERAGE_HISTORY_SQL),
    ("coverage_report_upserted", tl.coverage_report_upserted, tl.COVERAGE_REPORT_UPSERTED_SQL),
    ("coverage_grid_map", tl.coverage_grid_map, tl.COVERAGE_GRID_MAP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)

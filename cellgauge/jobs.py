"""Named jobs over a folder of tables, for running from the command line.

Each name maps to a function (spark, tables folder) -> DataFrame from
:mod:`cellgauge.plans`; ``python -m cellgauge`` runs one and writes its
result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellgauge.plans import coverage, exports, lookups, quality, timeline, towers

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "coverage_report": coverage.coverage_report,
    "coverage_means": coverage.coverage_means,
    "coverage_report_snapshot": coverage.coverage_report_snapshot,
    "average_range_by_radio": coverage.average_range_by_radio,
    "grade_coverage": coverage.grade_coverage,
    "pivot_coverage_report": coverage.pivot_coverage_report,
    "join_probes_to_towers": coverage.join_probes_to_towers,
    "box_bounds": coverage.box_bounds,
    "coverage_lookup_point": coverage.coverage_lookup_point,
    "filter_bounding_box": coverage.filter_bounding_box,
    "average_range": coverage.average_range,
    "project_towers": quality.project_towers_job,
    "exclude_radio": quality.exclude_radio_job,
    "drop_incomplete": quality.drop_incomplete_job,
    "clean_towers": quality.clean_towers_job,
    "route_by_radio": quality.route_by_radio_job,
    "union_snapshot_and_diffs": quality.union_snapshot_and_diffs,
    "tower_counts_by_radio": quality.tower_counts_by_radio,
    "invalid_value_report": quality.invalid_value_report,
    "duplicate_tower_rows": quality.duplicate_tower_rows,
    "daily_diff_volume": quality.daily_diff_volume,
    "missing_export_dates": quality.missing_export_dates,
    "tower_update_counts": quality.tower_update_counts,
    "diff_changes": quality.diff_changes,
    "load_summary": quality.load_summary,
    "quarantine_rejected_rows": quality.quarantine_rejected_rows,
    "grid_cell_density": quality.grid_cell_density,
    "dense_cell_report": quality.dense_cell_report,
    "approx_range_quantiles": quality.approx_range_quantiles,
    "approx_distinct_towers": quality.approx_distinct_towers,
    "upsert_tower_state": quality.upsert_tower_state,
    "impute_missing_range": quality.impute_missing_range,
    "coverage_report_as_of": timeline.coverage_report_as_of,
    "coverage_grade_changes": timeline.coverage_grade_changes,
    "coverage_history": timeline.coverage_history,
    "coverage_report_upserted": timeline.coverage_report_upserted,
    "coverage_grid_map": timeline.coverage_grid_map,
    "parse_lookup_requests": lookups.parse_lookup_requests,
    "serve_lookup_requests": lookups.serve_lookup_requests,
    "lookup_volume_by_hour": lookups.lookup_volume_by_hour,
    "lookup_page_views": lookups.lookup_page_views,
    "coverage_demand_gaps": lookups.coverage_demand_gaps,
    "coverage_by_country": coverage.coverage_by_country,
    "nearest_towers": towers.nearest_towers,
    "tower_history": towers.tower_history,
    "tower_moves": towers.tower_moves,
    "export_date_parts": exports.export_date_parts,
    "export_file_inventory": exports.export_file_inventory,
    "validate_export_lines": exports.validate_export_lines,
}

# Jobs that also take the folder of loaded towers.
STORE_JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "coverage_from_store": coverage.coverage_from_store,
}

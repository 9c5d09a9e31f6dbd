"""Run one named job and write its result as Parquet.

    python -m cellgauge coverage_report /data/tables /data/out/report
    spark-submit --py-files cellgauge.zip cellgauge/__main__.py coverage_report /data/tables /data/out/report

    python -m cellgauge coverage_from_store /data/tables /data/out/report --store /data/towers

Load jobs (full, daily, backfill) are called from Python; see README.
"""

from __future__ import annotations

import argparse

from cellgauge.jobs import JOBS, STORE_JOBS
from cellgauge.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellgauge", description="Run a cell-coverage job.")
    parser.add_argument("job", choices=sorted(JOBS | STORE_JOBS))
    parser.add_argument("tables", help="folder holding tower_snapshot, tower_diffs, probes, ... as Parquet")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--store", help="folder of loaded towers, for jobs that answer from them")
    args = parser.parse_args(argv)
    if (args.job in STORE_JOBS) != (args.store is not None):
        parser.error(f"--store belongs to these jobs, which need it: {', '.join(sorted(STORE_JOBS))}")
    spark = build_session(f"cellgauge-{args.job}")
    result = STORE_JOBS[args.job](spark, args.tables, args.store) if args.store else JOBS[args.job](spark, args.tables)
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

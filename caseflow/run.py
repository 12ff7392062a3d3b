"""Run one job from the command line, e.g. under spark-submit:

    spark-submit caseflow/run.py daily_run --root s3a://bucket/cases --as-of 2027-01-06

The job's outputs go below --out, or below ``spark.checkpoint.dir`` when --out
is not given. Jobs that return a small table (reports, metrics) print it.
"""

from __future__ import annotations

import argparse

from caseflow.plans import jobs, place_queries, workload_jobs
from caseflow.session import build_session
from caseflow.streaming import refresh

JOBS = {
    "typed_case_snapshot": jobs.typed_case_snapshot,
    "daily_ingest": jobs.daily_ingest,
    "ingest_json_pages": jobs.ingest_json_pages,
    "case_history": jobs.case_history,
    "daily_reports": jobs.daily_reports,
    "day_map": jobs.day_map,
    "feature_job": jobs.feature_job,
    "training_job": jobs.training_job,
    "training_dev_run": jobs.training_dev_run,
    "yearly_backtest": jobs.yearly_backtest,
    "duration_bin_job": jobs.duration_bin_job,
    "workload_feature_job": workload_jobs.workload_feature_job,
    "workload_training_job": workload_jobs.workload_training_job,
    "history_map": place_queries.history_map,
    "describe_features": jobs.describe_features,
    "predict_open_cases": jobs.predict_open_cases,
    "daily_run": jobs.daily_run,
    "incremental_refresh": refresh.incremental_refresh,
}

# Jobs whose result is small enough to print.
PRINTED = {"daily_reports", "training_job", "training_dev_run", "yearly_backtest", "duration_bin_job", "workload_training_job", "describe_features", "daily_run"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a case-data job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the case tables")
    parser.add_argument("--out", default=None, help="output folder for this run")
    parser.add_argument("--as-of", default=None, help="ingest day, yyyy-MM-dd")
    parser.add_argument("--day", default=None, help="map day, yyyy-MM-dd")
    parser.add_argument("--store", default=None, help="daily_ingest, daily_run, ingest_json_pages: folder of an earlier run's store")
    parser.add_argument("--pages", default=None, help="ingest_json_pages: folder of files that each hold one JSON array")
    parser.add_argument("--earlier", default=None, help="case_history: history folder of an earlier run, to extend")
    parser.add_argument("--landing", default=None, help="incremental_refresh: folder where feed files land")
    parser.add_argument("--files-per-batch", type=int, default=None, help="incremental_refresh: files per micro-batch")
    args = parser.parse_args(argv)

    spark = build_session(f"caseflow-{args.job}")
    kwargs = {"out": args.out}
    if args.as_of and args.job in ("daily_ingest", "daily_run"):
        kwargs["as_of"] = args.as_of
    if args.day and args.job in ("day_map", "daily_run"):
        kwargs["day"] = args.day
    if args.store and args.job in ("daily_ingest", "daily_run", "ingest_json_pages"):
        kwargs["store"] = args.store
    if args.job == "ingest_json_pages":
        if not args.pages:
            parser.error("ingest_json_pages needs --pages, the folder where the feed's files land")
        kwargs["pages"] = args.pages
    if args.earlier and args.job == "case_history":
        kwargs["earlier"] = args.earlier
    if args.job == "incremental_refresh" and args.landing:
        if not args.out:
            parser.error("--landing needs --out, the folder that keeps the store and progress")
        result = refresh.refresh_from_landing(
            spark, args.root, args.landing, args.out, files_per_batch=args.files_per_batch
        )
    else:
        result = JOBS[args.job](spark, args.root, **kwargs)
    if args.job in PRINTED:
        result.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

"""The command-line runner runs a job into the folder it is given."""

from __future__ import annotations

from caseflow import run
from caseflow.sources.storage import read_parquet


def test_cli_runs_report_job(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(run, "build_session", lambda name: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    out = tmp_path / "reports"
    run.main(["daily_reports", "--root", sf0001, "--out", str(out)])
    saved = read_parquet(spark, str(out / "resolution_by_category"))
    assert saved.count() > 0
    for name in ("volume_by_neighborhood", "monthly_seasonality", "resolution_by_neighborhood"):
        assert (out / name).exists()


def test_cli_refresh_resumes_from_landing(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(run, "build_session", lambda name: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    landing = tmp_path / "landing"
    lines = spark.read.parquet(f"{sf0001}/feed_records.parquet")
    lines.coalesce(1).write.parquet(str(landing / "all"))
    out = str(tmp_path / "state")
    args = ["incremental_refresh", "--root", sf0001, "--landing", str(landing / "all"), "--out", out]
    run.main(args)
    first = read_parquet(spark, f"{out}/batches").count()
    run.main(args)
    assert read_parquet(spark, f"{out}/batches").count() == first

"""Writers replace earlier output, round trips are exact, and plans stay in the JVM."""

from __future__ import annotations

import os

from caseflow.plans import feed_queries as dq
from caseflow.plans import jobs
from caseflow.plans import report_queries as rq
from caseflow.plans import store_queries as sq
from caseflow.sources.storage import read_parquet
from caseflow.schema import CASE_SCHEMA


def _data_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet") or f.endswith(".json")]


def test_parquet_overwrite_leaves_one_copy(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    first = jobs.write_parquet_roundtrip(spark, sf001, out=out)
    rows = sorted(map(repr, first.collect()))
    second = jobs.write_parquet_roundtrip(spark, sf001, out=out)
    assert sorted(map(repr, second.collect())) == rows
    assert second.count() == rq.resolution_by_category(spark, sf001).count()


def test_feature_documents_round_trip_exactly(spark, sf001, tmp_path):
    out = str(tmp_path / "docs")
    jobs.write_feature_documents(spark, sf001, out=out)
    back = jobs.write_feature_documents(spark, sf001, out=out)
    want = sorted(map(repr, spark.read.parquet(f"{sf001}/feature_rows.parquet").collect()))
    got = sorted(map(repr, back.collect()))
    assert got == want


def test_metrics_json_round_trip(spark, sf001, tmp_path):
    back = jobs.write_metrics_json(spark, sf001, out=str(tmp_path / "m"))
    assert back.count() == 3
    assert _data_files(str(tmp_path / "m"))


def test_daily_ingest_is_repeatable(spark, sf0001, tmp_path):
    first = jobs.daily_ingest(spark, sf0001, out=str(tmp_path / "a"))
    again = jobs.daily_ingest(spark, sf0001, out=str(tmp_path / "b"))
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))
    audit = read_parquet(spark, str(tmp_path / "a" / "audit")).first()
    assert audit["matched"] + audit["inserted"] >= audit["modified"]


def test_daily_run_writes_every_step(spark, sf0001, tmp_path):
    out = tmp_path / "day"
    metrics = jobs.daily_run(spark, sf0001, out=str(out)).collect()
    assert {r["split"] for r in metrics} <= {"validation", "test"}
    for sub in ("ingest/store", "ingest/rejects", "ingest/audit", "reports/resolution_by_category",
                "reports/volume_by_neighborhood", "reports/monthly_seasonality",
                "reports/resolution_by_neighborhood", "map", "feature_job/codes", "feature_job/features",
                "training/model", "training/metrics"):
        assert (out / sub).exists(), sub
    store = read_parquet(spark, str(out / "ingest" / "store"), CASE_SCHEMA)
    assert store.select("case_id").distinct().count() == store.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_plans(spark, sf001):
    for q in (sq.map_points, sq.parse_timestamps, dq.upsert_cases, dq.conform_feed, rq.volume_by_neighborhood):
        plan = _plan(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_reaches_parquet_scan(spark, sf001, tmp_path):
    snap = jobs.typed_case_snapshot(spark, sf001, out=str(tmp_path / "snap"))
    from caseflow.operators.points import cases_on_day

    plan = _plan(cases_on_day(snap, "2025-02-10"))
    assert "PushedFilters: [IsNotNull(opened), GreaterThanOrEqual(opened" in plan


def test_landing_day_filter_reaches_parquet_scan(spark, sf001):
    from caseflow.sources.tables import read_feed_lines

    plan = _plan(jobs.landed_on(read_feed_lines(spark, sf001), "2027-01-06"))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in plan


def test_store_scan_same_with_inferred_schema(spark, sf001):
    from caseflow.sources.tables import read_case_documents

    explicit = read_case_documents(spark, sf001)
    inferred = read_case_documents(spark, sf001, infer=True)
    assert [f.name for f in explicit.schema.fields] == [f.name for f in inferred.schema.fields]
    assert sorted(map(repr, explicit.collect())) == sorted(map(repr, inferred.collect()))


def test_documents_read_back_with_inferred_schema(spark, sf0001, tmp_path):
    from caseflow.schema import FEATURE_TABLE_SCHEMA
    from caseflow.sources.storage import read_documents, write_documents
    from caseflow.sources.tables import read_feature_table

    path = str(tmp_path / "docs")
    table = read_feature_table(spark, sf0001)
    write_documents(table, path)
    inferred = read_documents(spark, path, None).select("case_id", "features", "resolution_hours")
    typed = read_documents(spark, path, FEATURE_TABLE_SCHEMA)
    assert sorted(map(repr, inferred.collect())) == sorted(map(repr, typed.collect()))


def test_ingest_chains_days_through_written_stores(spark, sf001, tmp_path):
    from caseflow.operators import feed, upsert
    from caseflow.plans.store_queries import typed_cases
    from caseflow.sources.tables import read_feed_lines

    first = str(tmp_path / "day1")
    jobs.daily_ingest(spark, sf001, as_of="2027-01-05", out=first)
    second = jobs.daily_ingest(spark, sf001, as_of="2027-01-06", out=str(tmp_path / "day2"), store=f"{first}/store")
    # The same two batches folded in one go from the export.
    lines = read_feed_lines(spark, sf001)
    batches = [
        feed.changed_since(feed.valid_changes(feed.classify_lines(jobs.landed_on(lines, day))), day, 2)
        for day in ("2027-01-05", "2027-01-06")
    ]
    want = upsert.upsert_cases(typed_cases(spark, sf001), batches[0].unionByName(batches[1]))
    assert sorted(map(repr, second.collect())) == sorted(map(repr, want.collect()))
    plan = _plan(upsert.upsert_cases(read_parquet(spark, f"{first}/store"), batches[1], store_unique=True))
    assert "BroadcastHashJoin" in plan

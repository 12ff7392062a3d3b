"""Each query equals its DuckDB statement over the same tables.

Run on the regular tables and on a small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_root

from caseflow.plans import feature_queries as fq
from caseflow.plans import feed_queries as dq
from caseflow.plans import jobs
from caseflow.plans import place_queries as pq
from caseflow.plans import report_queries as rq
from caseflow.plans import store_queries as sq
from caseflow.plans import workload_jobs
from caseflow.streaming import refresh

CASES = [
    (sq.scan_case_documents, sq.SCAN_CASE_DOCUMENTS_SQL),
    (sq.parse_timestamps, sq.PARSE_TIMESTAMPS_SQL),
    (sq.days_to_close, sq.DAYS_TO_CLOSE_SQL),
    (sq.resolution_hours, sq.RESOLUTION_HOURS_SQL),
    (sq.calendar_parts, sq.CALENDAR_PARTS_SQL),
    (sq.require_present, sq.REQUIRE_PRESENT_SQL),
    (sq.complete_rows, sq.COMPLETE_ROWS_SQL),
    (sq.resolved_only, sq.RESOLVED_ONLY_SQL),
    (sq.drop_non_features, sq.DROP_NON_FEATURES_SQL),
    (sq.fill_defaults, sq.FILL_DEFAULTS_SQL),
    (sq.newest_first, sq.NEWEST_FIRST_SQL),
    (sq.limit_rows, sq.LIMIT_ROWS_SQL),
    (sq.store_duplicate_keys, sq.STORE_DUPLICATE_KEYS_SQL),
    (sq.neighborhood_counts, sq.NEIGHBORHOOD_COUNTS_SQL),
    (sq.cases_on_day, sq.CASES_ON_DAY_SQL),
    (sq.map_points, sq.MAP_POINTS_SQL),
    (sq.scatter_points, sq.SCATTER_POINTS_SQL),
    (sq.category_code_map, sq.CATEGORY_CODE_MAP_SQL),
    (sq.index_categories, sq.INDEX_CATEGORIES_SQL),
    (sq.assemble_features, sq.ASSEMBLE_FEATURES_SQL),
    (rq.resolution_by_category, rq.RESOLUTION_BY_CATEGORY_SQL),
    (rq.volume_by_neighborhood, rq.VOLUME_BY_NEIGHBORHOOD_SQL),
    (rq.year_month_counts, rq.YEAR_MONTH_COUNTS_SQL),
    (rq.monthly_seasonality, rq.MONTHLY_SEASONALITY_SQL),
    (rq.resolution_by_neighborhood, rq.RESOLUTION_BY_NEIGHBORHOOD_SQL),
    (rq.report_top_k, rq.REPORT_TOP_K_SQL),
    (rq.busiest_neighborhoods_top10, rq.BUSIEST_NEIGHBORHOODS_TOP10_SQL),
    (rq.slowest_neighborhoods_top10, rq.SLOWEST_NEIGHBORHOODS_TOP10_SQL),
    (rq.sql_case_view, rq.RESOLUTION_BY_NEIGHBORHOOD_SQL),
    (rq.row_counts, rq.ROW_COUNTS_SQL),
    (rq.open_case_backlog, rq.OPEN_CASE_BACKLOG_SQL),
    (rq.agency_resolution_trend, rq.AGENCY_RESOLUTION_TREND_SQL),
    (rq.category_resolution_quantiles, rq.CATEGORY_RESOLUTION_QUANTILES_SQL),
    (rq.closure_curve, rq.CLOSURE_CURVE_SQL),
    (dq.scan_change_feed, dq.SCAN_CHANGE_FEED_SQL),
    (dq.changed_since, dq.CHANGED_SINCE_SQL),
    (dq.feed_rejects, dq.FEED_REJECTS_SQL),
    (dq.latest_change_per_case, dq.LATEST_CHANGE_PER_CASE_SQL),
    (dq.inserted_keys, dq.INSERTED_KEYS_SQL),
    (sq.dedupe_store, dq.DEDUPE_STORE_SQL),
    (dq.upsert_cases, dq.UPSERT_CASES_SQL),
    (dq.upsert_audit, dq.UPSERT_AUDIT_SQL),
    (dq.feed_lag, dq.FEED_LAG_SQL),
    (fq.scan_feature_table, fq.SCAN_FEATURE_TABLE_SQL),
    (fq.expand_features, fq.EXPAND_FEATURES_SQL),
    (fq.temporal_split, fq.TEMPORAL_SPLIT_SQL),
    (fq.array_vector_roundtrip, fq.ARRAY_VECTOR_ROUNDTRIP_SQL),
    (fq.target_quantiles_exact, fq.TARGET_QUANTILES_EXACT_SQL),
    (jobs.typed_case_snapshot, jobs.TYPED_CASE_SNAPSHOT_SQL),
    (jobs.write_parquet_roundtrip, rq.RESOLUTION_BY_CATEGORY_SQL),
    (jobs.write_feature_documents, fq.SCAN_FEATURE_TABLE_SQL),
    (jobs.daily_ingest, jobs.DAILY_INGEST_SQL),
    (jobs.case_history, jobs.CASE_HISTORY_SQL),
    (jobs.daily_reports, jobs.DAILY_REPORTS_SQL),
    (jobs.day_map, jobs.DAY_MAP_SQL),
    (jobs.feature_job, jobs.FEATURE_JOB_SQL),
    (refresh.incremental_refresh, refresh.INCREMENTAL_REFRESH_SQL),
    (sq.store_profile, sq.STORE_PROFILE_SQL),
    (pq.history_map, pq.HISTORY_MAP_SQL),
    (pq.recurring_problems, pq.RECURRING_PROBLEMS_SQL),
    (workload_jobs.workload_feature_job, workload_jobs.WORKLOAD_FEATURE_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_equals_reference_sql(spark, folder, query, sql):
    root = f"{data_root()}/{folder}"
    assert_same_rows(query(spark, root), root, sql)


TIME_SENSITIVE = [
    (sq.parse_timestamps, sq.PARSE_TIMESTAMPS_SQL),
    (sq.resolution_hours, sq.RESOLUTION_HOURS_SQL),
    (sq.cases_on_day, sq.CASES_ON_DAY_SQL),
    (sq.map_points, sq.MAP_POINTS_SQL),
    (dq.changed_since, dq.CHANGED_SINCE_SQL),
    (jobs.daily_ingest, jobs.DAILY_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", TIME_SENSITIVE, ids=[f.__name__ for f, _ in TIME_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, query, sql):
    root = f"{data_root()}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(query(spark, root), root, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

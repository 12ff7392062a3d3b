"""Results do not depend on how tables are laid out in files or on the session's time zone."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from caseflow.functions.timefmt import elapsed_hours
from caseflow.operators.feed import classify_lines
from caseflow.operators.points import popup_html
from caseflow.plans.feed_queries import upsert_cases
from caseflow.streaming.refresh import incremental_refresh, stream_audit_per_batch


def test_refresh_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    for table in ("service_requests", "feed_records"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    want = rows_of_spark(upsert_cases(spark, sf0001))
    assert rows_of_spark(incremental_refresh(spark, str(tmp_path))) == want
    assert stream_audit_per_batch(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_night_of_the_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql(
            "SELECT 'a' category, 'b' neighborhood, TIMESTAMP_NTZ '2025-03-09 02:30:00' opened, "
            "TIMESTAMP_NTZ '2025-03-09 03:15:00' closed"
        )
        row = times.select(elapsed_hours("opened", "closed").alias("h"), popup_html().alias("p")).first()
        back = times.select(elapsed_hours("closed", "opened").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["h"], back["h"]) == (0.75, -0.75)
    assert row["p"] == "<b>a</b><br>b<br>2025-03-09 02:30:00<br>2025-03-09 03:15:00"


def test_only_one_whole_object_is_a_record(spark):
    # Made-up lines: one good record, then text that is no single JSON object.
    good = '{"service_request_id":"1","updated_datetime":"2026-12-10T00:00:00.000"}'
    bodies = [good, good + " ", good + good, good + " x}", good.replace('"', "'"), "[1]", ""]
    rows = [(i, datetime(2026, 12, 10), datetime(2026, 12, 8).date(), "f", b) for i, b in enumerate(bodies)]
    lines = spark.createDataFrame(rows, "record_id long, landed_at timestamp_ntz, since_date date, source_file string, body string")
    reasons = {r["record_id"]: r["reason"] for r in classify_lines(lines).select("record_id", F.col("reason")).collect()}
    assert [reasons[i] == "bad_json" for i in range(len(bodies))] == [False, False, True, True, True, True, True]

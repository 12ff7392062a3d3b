"""Versions of cases: equal to one pass over everything, in whatever batches changes come."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow.operators import history
from caseflow.plans import feed_queries as dq
from caseflow.plans import jobs
from caseflow.plans.store_queries import typed_cases
from caseflow.schema import CASE_COLUMNS, CASE_SCHEMA


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def whole(spark, sf0001):
    found = history.case_history(typed_cases(spark, sf0001), dq.valid_changes(spark, sf0001)).persist()
    yield found
    found.unpersist()


def test_last_version_is_the_row_the_upsert_keeps(spark, sf0001, whole):
    columns = ["case_id", "updated", "status", "opened", "closed", "responsible_agency"]
    last = whole.filter("valid_to is null").withColumnRenamed("valid_from", "updated").select(columns)
    assert _rows(last) == _rows(dq.upsert_cases(spark, sf0001).select(columns))
    assert whole.filter("version > 1").count() > 0


def test_batches_in_any_order_and_again_give_the_same_history(spark, sf0001, whole, tmp_path):
    changes = dq.valid_changes(spark, sf0001)
    late = F.to_date("landed_at") >= "2026-12-22"
    built = history.case_history(typed_cases(spark, sf0001), changes.filter(late))
    for n, batch in enumerate((changes.filter(~late), changes.limit(50))):
        built.write.parquet(f"{tmp_path}/{n}")
        built = history.extend_history(spark.read.parquet(f"{tmp_path}/{n}"), batch)
    assert _rows(built) == _rows(whole)
    assert _rows(history.case_history(typed_cases(spark, sf0001), changes, limit=0).select(whole.columns)) == _rows(whole)


def test_a_later_run_extends_the_written_history(spark, sf0001, tmp_path):
    first = jobs.case_history(spark, sf0001, out=f"{tmp_path}/a")
    again = jobs.case_history(spark, sf0001, out=f"{tmp_path}/b", earlier=f"{tmp_path}/a/history")
    assert again.columns == history.HISTORY_COLUMNS and _rows(again) == _rows(first)


def test_reopened_case(spark):
    """Invented versions: a missing time comes first, a record beats a stored row of its time."""
    cases = spark.createDataFrame([(1, None, "old"), (1, "2026-01-01", "Open"), (1, "2026-01-01", "Closed"), (2, "2026-01-03", "Open")], "case_id long, u string, status string")
    types = {f.name: f.dataType for f in CASE_SCHEMA}
    full = lambda df: df.select(*[
        F.col(c) if c in ("case_id", "status") else F.to_timestamp_ntz(F.col("u")).alias(c) if c == "updated" else F.lit(None).cast(types[c]).alias(c)
        for c in CASE_COLUMNS
    ])
    changes = spark.createDataFrame([(1, "2026-01-01", "Reopened"), (1, "2026-01-02", "Closed")], "case_id long, u string, status string")
    found = history.case_history(full(cases), full(changes).withColumn("body", F.lit("{}")))
    got = sorted((r["case_id"], r["version"], r["status"], r["valid_to"] and r["valid_to"].day) for r in found.collect())
    assert got == [(1, 1, "old", 1), (1, 2, "Reopened", 2), (1, 3, "Closed", None), (2, 1, "Open", None)]

"""A store in key ranges: only changed ranges are written, however a day's lines arrive."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseflow.operators import upsert
from caseflow.plans import feed_queries as dq
from caseflow.plans.store_queries import typed_cases
from caseflow.sources.storage import LISTING_TASKS_CONF
from caseflow.sources.tables import read_feed_lines
from caseflow.streaming import ranges

KEYS = 400


def _rows(df):
    return sorted(map(repr, df.collect()))


def _files(out: str) -> set[str]:
    return {str(p) for p in Path(out, "store").rglob("*.parquet")}


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    """The feed's first days, with a tie: another record of a case at the same time."""
    rows = read_feed_lines(spark, sf0001).filter(F.to_date("landed_at") <= "2026-12-16")
    # A made-up record whose body is greater than the landed one.
    tie = rows.filter("body like '{%'").limit(1).withColumn("body", F.replace("body", F.lit('"source"'), F.lit('"zource"')))
    return rows.unionByName(tie).persist()


@pytest.fixture(scope="module")
def at_once(spark, sf0001, lines, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ranges"))
    ranges.start_store(spark, typed_cases(spark, sf0001), out, KEYS)
    ranges.apply_batch(spark, lines, 0, out, KEYS)
    return out


def test_ranges_together_equal_the_upsert(spark, sf0001, lines, at_once):
    changes = dq.feed.valid_changes(dq.feed.classify_lines(lines))
    want = upsert.upsert_cases(typed_cases(spark, sf0001), changes)
    assert _rows(ranges.latest_store(spark, at_once)) == _rows(want)
    sums = ranges.range_changes(spark, at_once).groupBy("landed_day").agg(F.sum("modified"), F.sum("inserted"))
    audit = ranges.day_audit(spark, at_once).filter("modified + inserted > 0").select("landed_day", "modified", "inserted")
    assert {tuple(r) for r in sums.collect()} == {tuple(r) for r in audit.collect()}
    # After the last day, each range's cases are those in the store.
    last = {r["key_range"]: r["cases"] for r in ranges.range_changes(spark, at_once).orderBy("landed_day").collect()}
    stored = {r[0]: r[1] for r in want.groupBy(ranges.range_of(KEYS).alias("r")).count().collect()}
    assert last and all(stored[k] == n for k, n in last.items())


def test_days_split_over_batches_count_as_one(spark, sf0001, lines, at_once, tmp_path):
    out = str(tmp_path)
    ranges.start_store(spark, typed_cases(spark, sf0001), out, KEYS)
    part = F.pmod(F.xxhash64("record_id", "body"), F.lit(3))
    for n in range(3):
        ranges.apply_batch(spark, lines.filter(part == n), n, out, KEYS)
    # A batch that is repeated after a failure, and one that brings known lines again.
    ranges.apply_batch(spark, lines.filter(part == 2), 2, out, KEYS)
    before = _files(out)
    ranges.apply_batch(spark, lines.filter(part == 0).withColumn("record_id", F.lit(0)), 3, out, KEYS)
    assert _files(out) == before
    assert _rows(ranges.latest_store(spark, out)) == _rows(ranges.latest_store(spark, at_once))
    assert _rows(ranges.range_changes(spark, out)) == _rows(ranges.range_changes(spark, at_once))
    counts = lambda path: _rows(ranges.day_audit(spark, path).select("landed_day", "matched", "modified", "inserted"))
    assert counts(out) == counts(at_once)


def test_one_day_leaves_other_ranges_unwritten(spark, sf0001, lines, tmp_path):
    out = str(tmp_path)
    ranges.start_store(spark, typed_cases(spark, sf0001), out, KEYS)
    started = {p.name for p in Path(out, "store", "batch_id=-1").glob("key_range=*")}
    first = lines.filter(F.to_date("landed_at") == "2026-12-11").limit(2)
    ranges.apply_batch(spark, first, 0, out, KEYS)
    written = {p.name for p in Path(out, "store", "batch_id=0").glob("key_range=*")}
    changed = {f"key_range={r['key_range']}" for r in ranges.range_changes(spark, out).collect()}
    assert written == changed and len(written) <= 2 < len(started)
    ranges.apply_batch(spark, lines.limit(0), 1, out, KEYS)
    assert ranges.latest_store(spark, out).count() >= typed_cases(spark, sf0001).select("case_id").distinct().count()


def test_opening_many_ranges_takes_few_tasks(spark, tmp_path):
    context = spark.sparkContext
    count = 4 * context.defaultParallelism + 30
    rows = spark.range(count).withColumnRenamed("id", "case_id").withColumn(ranges.RANGE, F.col("case_id"))
    rows.coalesce(1).write.partitionBy(ranges.RANGE).parquet(ranges.folder(str(tmp_path), "store", 0))
    before = spark.conf.get(LISTING_TASKS_CONF)
    context.setJobGroup("open-ranges", "open a store of many ranges")
    try:
        ranges._read_ranges(spark, str(tmp_path), dict.fromkeys(range(count), 0))
        status = context.statusTracker()
        stages = [s for j in status.getJobIdsForGroup("open-ranges") for s in status.getJobInfo(j).stageIds]
        tasks = [status.getStageInfo(s).numTasks for s in stages]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 4 * context.defaultParallelism
    assert spark.conf.get(LISTING_TASKS_CONF) == before

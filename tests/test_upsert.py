"""Upsert and stream folding: laws, and a brute-force replay in plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from caseflow.operators import feed, upsert
from caseflow.plans import feed_queries as dq
from caseflow.plans.store_queries import typed_cases
from caseflow.schema import CASE_COLUMNS, JSON_COLUMNS
from caseflow.streaming import ranges, refresh

PAYLOAD = [c for c in CASE_COLUMNS if c != "case_id"]


def _cmp_value(v):
    if v is None:
        return (0,)
    if isinstance(v, float) and math.isnan(v):
        return (2,)
    return (1, v)


def _rank(row: dict, src: int, body):
    return (
        _cmp_value(row["updated"]),
        src,
        _cmp_value(body),
        tuple(_cmp_value(row[c]) for c in PAYLOAD),
    )


def _json_form(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def _same(a: dict, b: dict) -> bool:
    for c in PAYLOAD:
        x, y = a[c], b[c]
        if c in JSON_COLUMNS:
            x, y = _json_form(x), _json_form(y)
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y):
            continue
        if x != y:
            return False
    return True


def _python_replay(spark, root):
    """Fold the feed into the reduced store day by day, in plain Python."""
    store = {}
    for r in typed_cases(spark, root).collect():
        d = r.asDict()
        key = _rank(d, 0, None)
        if d["case_id"] not in store or key > store[d["case_id"]][0]:
            store[d["case_id"]] = (key, d)
    classified = feed.classify_lines(spark.read.parquet(f"{root}/feed_records.parquet"))
    lines = classified.withColumn("day", F.to_date("landed_at")).collect()
    by_day = defaultdict(list)
    for r in lines:
        by_day[r["day"]].append(r.asDict())
    audit = {}
    for day in sorted(by_day):
        rows = by_day[day]
        valid = [r for r in rows if r["reason"] is None]
        best = {}
        for r in valid:
            key = _rank(r, 1, r["body"])
            if r["case_id"] not in best or key > best[r["case_id"]][0]:
                best[r["case_id"]] = (key, r)
        matched = modified = inserted = 0
        for k, cand in best.items():
            before = store.get(k)
            after = cand if before is None or cand[0] > before[0] else before
            if before is None:
                inserted += 1
            else:
                matched += 1
                modified += 0 if _same(before[1], after[1]) else 1
            store[k] = after
        audit[day] = (len(valid), len(rows) - len(valid), matched, modified, inserted)
    return store, audit


def _rows(df):
    out = {}
    for r in df.collect():
        out[r["case_id"]] = r.asDict()
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_matches_python_replay(spark, folder):
    root = f"{data_root()}/{folder}"
    store, audit = _python_replay(spark, root)
    got_audit = {
        r["landed_day"]: (r["received"], r["rejected"], r["matched"], r["modified"], r["inserted"])
        for r in refresh.stream_audit_per_batch(spark, root).collect()
    }
    assert got_audit == audit
    got_store = _rows(refresh.incremental_refresh(spark, root))
    assert set(got_store) == set(store)
    for k, (_, row) in store.items():
        assert _same(got_store[k], row), k


def test_stream_resumes_without_reapplying(spark, sf0001, tmp_path):
    out = str(tmp_path / "refresh")
    refresh.start_store(spark, typed_cases(spark, sf0001), out)
    first = refresh.run_refresh(spark, sf0001, out, pattern="feed_records.parquet")
    again = refresh.run_refresh(spark, sf0001, out, pattern="feed_records.parquet")
    assert first and not again
    once = _rows(refresh.latest_store(spark, out))
    assert set(once) == set(_rows(dq.upsert_cases(spark, sf0001)))


def test_upsert_laws(spark, sf001):
    store = typed_cases(spark, sf001)
    changes = dq.valid_changes(spark, sf001)
    after = upsert.upsert_cases(store, changes).persist()
    keys = after.select("case_id")
    assert keys.count() == keys.distinct().count()
    audit = dq.upsert_audit(spark, sf001).first()
    stored_keys = store.select("case_id").distinct().count()
    assert after.count() == stored_keys + audit["inserted"]
    distinct_valid = changes.select("case_id").distinct().count()
    assert audit["matched"] + audit["inserted"] == distinct_valid
    again = upsert.upsert_audit(upsert.fold(after, changes), audit["received"], audit["rejected"]).first()
    assert again["modified"] == 0 and again["inserted"] == 0
    after.unpersist()


def test_fold_prefers_change_on_equal_updated(spark):
    # Invented cases: 1 ties on updated (the change wins), 2 has an older change
    # (the stored row stays), 3 is new.
    cols = ", ".join(
        f"{c} {'bigint' if c == 'case_id' else 'timestamp_ntz' if c in ('opened', 'closed', 'updated', 'data_as_of', 'data_loaded_at') else 'double' if c in ('supervisor_district', 'latitude', 'longitude', 'bos_2012') else 'string'}"
        for c in CASE_COLUMNS
    )
    t1 = "2026-01-01 00:00:00"
    t0 = "2025-01-01 00:00:00"
    base = {c: None for c in CASE_COLUMNS}
    stored = [dict(base, case_id=1, updated=t1, status="Open"), dict(base, case_id=2, updated=t1, status="Open")]
    changes = [
        dict(base, case_id=1, updated=t1, status="Closed", body="b"),
        dict(base, case_id=2, updated=t0, status="Closed", body="a"),
        dict(base, case_id=3, updated=t0, status="Open", body="c"),
    ]
    store_df = spark.createDataFrame([tuple(r[c] for c in CASE_COLUMNS) for r in stored], cols.replace("timestamp_ntz", "string"))
    store_df = store_df.select(*[F.col(c).cast("timestamp_ntz") if c in ("opened", "closed", "updated", "data_as_of", "data_loaded_at") else F.col(c) for c in CASE_COLUMNS])
    ch_df = spark.createDataFrame(
        [tuple(r[c] for c in CASE_COLUMNS) + (r["body"],) for r in changes],
        cols.replace("timestamp_ntz", "string") + ", body string",
    )
    ch_df = ch_df.select(*[F.col(c).cast("timestamp_ntz") if c in ("opened", "closed", "updated", "data_as_of", "data_loaded_at") else F.col(c) for c in CASE_COLUMNS], "body")
    got = {r["case_id"]: r["status"] for r in upsert.upsert_cases(store_df, ch_df).collect()}
    assert got == {1: "Closed", 2: "Open", 3: "Open"}


def test_stream_one_day_per_micro_batch(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    lines = spark.read.parquet(f"{sf0001}/feed_records.parquet")
    days = sorted(r[0] for r in lines.select(F.to_date("landed_at")).distinct().collect())
    for day in days:
        lines.filter(F.to_date("landed_at") == F.lit(day)).coalesce(1).write.mode("append").parquet(landing)
    out = str(tmp_path / "refresh")
    refresh.start_store(spark, typed_cases(spark, sf0001), out)
    applied = refresh.run_refresh(spark, landing, out, pattern="*.parquet", files_per_batch=1)
    assert len(applied) == len(days)
    got = _rows(refresh.latest_store(spark, out))
    want = _rows(dq.upsert_cases(spark, sf0001))
    assert set(got) == set(want)
    for k in want:
        assert _same(got[k], want[k]), k
    _, audit = _python_replay(spark, sf0001)
    got_audit = {
        r["landed_day"]: (r["received"], r["rejected"], r["matched"], r["modified"], r["inserted"])
        for r in ranges.day_audit(spark, out).collect()
    }
    assert got_audit == audit

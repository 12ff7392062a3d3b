"""Property tests: time parsing round trips, and folding under a hot key."""

from __future__ import annotations

import string
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions.timefmt import parse_wallclock
from caseflow.operators import upsert
from caseflow.schema import CASE_COLUMNS

MOMENTS = st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2040, 12, 31))


def _us(t: datetime) -> str:
    return t.strftime("%m/%d/%Y %I:%M:%S %p")


def _ymd(t: datetime) -> str:
    return t.strftime("%Y/%m/%d %I:%M:%S %p")


def _iso(t: datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MOMENTS, min_size=50, max_size=200))
def test_every_encoding_round_trips(spark, moments):
    rows = [(_us(t), _ymd(t), _iso(t), t.replace(microsecond=0), t.replace(microsecond=t.microsecond // 1000 * 1000)) for t in moments]
    df = spark.createDataFrame(rows, "a string, b string, c string, whole timestamp_ntz, millis timestamp_ntz")
    bad = df.filter(
        ~parse_wallclock("a").eqNullSafe(F.col("whole"))
        | ~parse_wallclock("b").eqNullSafe(F.col("whole"))
        | ~parse_wallclock("c").eqNullSafe(F.col("millis"))
    )
    assert bad.count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=string.digits + "/:- APMT.x", max_size=25), min_size=50, max_size=200))
def test_junk_never_raises(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = df.select("t", parse_wallclock("t").alias("p")).collect()
    for r in parsed:
        if r["p"] is not None:
            t = r["t"]
            assert t in (_us(r["p"]), _ymd(r["p"]), _iso(r["p"]))


def test_fold_with_a_hot_key(spark):
    # Invented store: a third of the rows share case_id 7, with many versions.
    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).cast("long").alias("case_id"),
        (F.lit("2020-01-01 00:00:00").cast("timestamp_ntz") + F.make_interval(mins=(F.col("id") % 5000).cast("int"))).alias("updated"),
        (F.col("id") % 11).cast("string").alias("status"),
    )
    cols = [
        F.col(c) if c in ("case_id", "updated", "status") else F.lit(None).cast(t).alias(c)
        for c, t in (
            (c, "timestamp_ntz" if c in ("opened", "closed", "data_as_of", "data_loaded_at") else
             "double" if c in ("supervisor_district", "latitude", "longitude", "bos_2012") else "string")
            for c in CASE_COLUMNS
        )
    ]
    store = base.select(*cols).repartition(8)
    deduped = upsert.dedupe_store(store)
    hot = deduped.filter("case_id = 7").collect()
    assert len(hot) == 1
    rows = [r for r in store.filter("case_id = 7").collect()]
    want = max(rows, key=lambda r: (r["updated"], r["status"]))
    assert (hot[0]["updated"], hot[0]["status"]) == (want["updated"], want["status"])
    assert deduped.count() == store.select("case_id").distinct().count()
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan

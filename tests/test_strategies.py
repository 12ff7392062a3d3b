"""Alternate physical strategies give the same rows as the default ones."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.operators import keysets, upsert
from caseflow.operators.ordering import with_positions
from caseflow.plans import feed_queries as dq
from caseflow.plans.store_queries import typed_cases


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_key_set_joins_same_with_and_without_broadcast(spark):
    big = spark.range(0, 5000).select((F.col("id") % 700).alias("case_id"), F.col("id").alias("v"))
    keys = spark.range(0, 1000, 3).select(F.col("id").alias("case_id"))
    for fn in (keysets.keep_keys, keysets.drop_keys):
        broadcast = fn(big, keys)
        shuffled = fn(big, keys, limit=0)
        assert _rows(broadcast) == _rows(shuffled)
        assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()


def test_fold_paths_agree(spark, sf0001):
    store = upsert.dedupe_store(typed_cases(spark, sf0001))
    changes = dq.valid_changes(spark, sf0001).withColumn("day", F.to_date("landed_at"))
    runs = {}
    for name, kwargs in {
        "whole": {},
        "touched": {"store_unique": True},
        "touched-shuffle": {"store_unique": True, "limit": 0},
    }.items():
        running, new_store = upsert.fold_batches(store, changes, "day", **kwargs)
        audit = upsert.batch_audit(running, "day")
        runs[name] = (_rows(new_store), _rows(audit))
    assert runs["whole"] == runs["touched"] == runs["touched-shuffle"]


def test_positions_match_row_number_with_ties(spark):
    # Invented rows with repeated sort keys, spread over several partitions.
    df = spark.range(0, 3000).select(
        (F.col("id") % 37).alias("a"), (F.col("id") % 5).alias("b"), F.col("id")
    ).repartition(6)
    order = [F.desc("a"), F.asc("b")]
    got = with_positions(df, order).select("position", "a", "b")
    want = df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "a", "b")
    assert _rows(got) == _rows(want)
    assert got.count() == 3000


def test_upsert_on_unique_store_touches_only_changed_keys(spark, sf0001):
    store = upsert.dedupe_store(typed_cases(spark, sf0001))
    changes = dq.valid_changes(spark, sf0001)
    whole = upsert.upsert_cases(store, changes)
    touched = upsert.upsert_cases(store, changes, store_unique=True)
    assert _rows(whole) == _rows(touched)
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def _under_exchange(df, marker: str) -> bool:
    """Whether a plan node naming ``marker`` feeds a hash exchange of rows."""
    path: list[tuple[int, str]] = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [step for step in path if step[0] < depth] + [(depth, line)]
        if marker in line and any("Exchange hashpartitioning" in above for _, above in path[:-1]):
            return True
    return False


def test_single_unchanged_rows_are_not_shuffled(spark, sf0001):
    store, changes = typed_cases(spark, sf0001), dq.valid_changes(spark, sf0001)
    for narrow, whole in (
        (upsert.dedupe_store(store), upsert.dedupe_store(store, limit=0)),
        (upsert.upsert_cases(store, changes), upsert.upsert_cases(store, changes, limit=0)),
    ):
        assert _rows(narrow) == _rows(whole)
        # The rows that stay come from the anti join; those that are folded from the semi join.
        assert "LeftAnti" in narrow._jdf.queryExecution().executedPlan().toString()
        assert _under_exchange(narrow, "LeftSemi") and not _under_exchange(narrow, "LeftAnti")

"""Models by year and by range of durations."""

from __future__ import annotations

from collections import Counter
from math import log1p, sqrt

import pytest
from pyspark.sql import functions as F

from caseflow.operators import model
from caseflow.plans import jobs
from caseflow.schema import FEATURE_TABLE_SCHEMA
from caseflow.sources.tables import read_feature_table

SMALL = {"trees": 8, "depth": 5}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backtest_counts_and_bounds(spark, sf001, tmp_path):
    found = {r["year"]: r for r in jobs.yearly_backtest(spark, sf001, out=str(tmp_path), **SMALL).collect()}
    rows = [(int(r["features"][7]), log1p(min(r["resolution_hours"], 8760))) for r in read_feature_table(spark, sf001).collect()]
    assert set(found) == {y for y, _ in rows if y >= 2022}
    for year, r in found.items():
        before, own = [x for y, x in rows if y < year], [x for y, x in rows if y == year]
        mean = sum(before) / len(before)
        assert (r["train_rows"], r["rows"]) == (len(before), len(own))
        assert r["baseline_rmse"] == pytest.approx(sqrt(sum((x - mean) ** 2 for x in own) / len(own)))
        assert 0 <= r["mae"] <= r["rmse"] < r["baseline_rmse"] and r["r2"] <= 1
    assert spark.read.json(f"{tmp_path}/metrics").count() == len(found)
    # Each fit and each score reads the folders of its own years only.
    stored = spark.read.parquet(f"{tmp_path}/features")
    train, scored = jobs.rows_to_backtest(stored, 2023)
    assert "PartitionFilters: [isnotnull(year" in _plan(train) and "< 2023)" in _plan(train)
    assert "PartitionFilters: [isnotnull(year" in _plan(scored) and "= 2023)" in _plan(scored)


def test_splits_of_a_table_stored_by_year_read_their_years(spark, sf0001, tmp_path):
    from caseflow.plans.store_queries import typed_cases

    table = jobs.build_feature_table(typed_cases(spark, sf0001), str(tmp_path))
    assert table.columns == [*FEATURE_TABLE_SCHEMA.fieldNames(), "year"]
    train = jobs.labelled_splits_from(table).filter(F.col("split") == model.TRAIN)
    filters = _plan(train).split("PartitionFilters: [")[1].split("]")[0]
    assert "2021" in filters
    again = model.temporal_split(table.drop("year")).filter(F.col("split") == model.TRAIN)
    assert train.count() == again.count() > 0


def test_duration_bins(spark, sf001, tmp_path):
    found = jobs.duration_bin_job(spark, sf001, out=str(tmp_path), **SMALL).collect()
    forest, bounds = jobs.load_bin_forest(spark, f"{tmp_path}/model")
    split = model.temporal_split(read_feature_table(spark, sf001)).filter("split <> 'train'")
    again = model.predict_bins(forest, split.withColumn("bin", model.duration_bin("resolution_hours", bounds))).collect()
    true, guessed = Counter((r["split"], r["bin"]) for r in again), Counter((r["split"], r["predicted_bin"]) for r in again)
    both = Counter((r["split"], r["bin"]) for r in again if r["bin"] == r["predicted_bin"])
    assert {(r["split"], r["bin"]): (r["rows"], r["predicted_rows"], r["correct_rows"]) for r in found} == {
        (s, b): (true[s, b], guessed[s, b], both[s, b]) for s in ("validation", "test") for b in range(1, 5)
    }
    edges = [None, *bounds, None]
    assert all((r["from_hours"], r["to_hours"]) == (edges[r["bin"] - 1], edges[r["bin"]]) for r in found)
    for r in again:
        low, high = edges[r["bin"] - 1], edges[r["bin"]]
        assert (low is None or r["resolution_hours"] > low) and (high is None or r["resolution_hours"] <= high)
    for s in ("validation", "test"):
        assert sum(both[s, b] for b in range(1, 5)) > max(true[s, b] for b in range(1, 5))


def test_no_rows(spark, sf0001, tmp_path):
    read_feature_table(spark, sf0001).limit(0).write.parquet(f"{tmp_path}/feature_rows.parquet")
    assert jobs.yearly_backtest(spark, str(tmp_path), out=f"{tmp_path}/a").count() == 0
    assert jobs.duration_bin_job(spark, str(tmp_path), out=f"{tmp_path}/b").count() == 0

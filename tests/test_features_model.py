"""Category codes, feature arrays, profiling bounds, sampling and the forest."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from caseflow.operators import features, model, profile, reports
from caseflow.operators.quantiles import group_quantiles
from caseflow.plans import feature_queries as fq
from caseflow.plans import jobs
from caseflow.plans import store_queries as sq
from caseflow.schema import FEATURE_SLOTS


def test_codes_rank_by_count_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "category string")
    codes = features.fit_codes(df, ["category"])
    coded = features.apply_codes(df, codes, ["category"])
    got = {r["category"]: r["category_idx"] for r in coded.collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, None: 3.0}
    unseen = spark.createDataFrame([("z",)], "category string")
    assert features.apply_codes(unseen, codes, ["category"]).first()["category_idx"] == 3.0


def test_assemble_keeps_nulls_as_nan(spark, sf001):
    out = sq.assemble_features(spark, sf001)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/service_requests.parquet").count()
    assert all(len(r["features"]) == 14 for r in rows)
    typed = {r["case_id"]: r for r in sq.typed_cases(spark, sf001).collect()}
    nan_lat = sum(1 for r in rows if math.isnan(r["features"][0]))
    null_lat = sum(1 for r in typed.values() if r["latitude"] is None or math.isnan(r["latitude"]))
    assert nan_lat >= null_lat > 0 or null_lat == 0


def test_index_categories_uses_filled_rows(spark, sf001):
    idx = sq.index_categories(spark, sf001)
    codes = sq.category_code_map(spark, sf001)
    counts = {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count("*").alias("n")).collect()}
    # Filled columns have no null, so no row takes the label count there.
    for c in ("neighborhood", "police_district", "source"):
        assert idx.filter(F.col(f"{c}_idx") == counts[c]).count() == 0
    assert idx.count() == spark.read.parquet(f"{sf001}/service_requests.parquet").count()


def _within_rank(values, v, p, n, slack):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - slack <= p * n <= at_or_below + slack and v in set(values)


def test_summaries_match_exact_statistics(spark, sf001):
    con = duckdb.connect()
    table = f"read_parquet('{sf001}/feature_rows.parquet')"
    n, mean, sd, lo, hi = con.execute(
        f"SELECT count(resolution_hours), avg(resolution_hours), stddev_samp(resolution_hours), "
        f"min(resolution_hours), max(resolution_hours) FROM {table}"
    ).fetchone()
    row = fq.target_summary(spark, sf001).first()
    assert row["count"] == n
    assert row["mean"] == pytest.approx(mean, rel=1e-9)
    assert row["stddev"] == pytest.approx(sd, rel=1e-9)
    assert (row["min"], row["max"]) == (lo, hi)
    values = sorted(r[0] for r in con.execute(f"SELECT resolution_hours FROM {table}").fetchall())
    for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert _within_rank(values, row[key], p, n, 0.01 * n)
    per_slot = {r["feature"]: r for r in fq.feature_summary(spark, sf001).collect()}
    assert list(per_slot) == FEATURE_SLOTS
    for i, name in enumerate(FEATURE_SLOTS):
        want = con.execute(f"SELECT count(features[{i + 1}]), avg(features[{i + 1}]) FROM {table}").fetchone()
        assert per_slot[name]["count"] == want[0]
        assert per_slot[name]["mean"] == pytest.approx(want[1], rel=1e-9)


def test_approximate_quantiles_meet_rank_bound(spark, sf001):
    con = duckdb.connect()
    values = sorted(
        r[0] for r in con.execute(f"SELECT resolution_hours FROM read_parquet('{sf001}/feature_rows.parquet')").fetchall()
    )
    n = len(values)
    for r in fq.target_quantiles(spark, sf001).collect():
        assert _within_rank(values, r["hours"], r["probability"], n, 0.01 * n)
        assert r["days"] == pytest.approx(r["hours"] / 24)


def test_exact_quantiles_do_not_depend_on_slices(spark, sf001):
    rows = fq.feature_rows(spark, sf001)
    direct = profile.exact_quantiles(rows, "resolution_hours").collect()
    narrowed = profile.exact_quantiles(rows, "resolution_hours", slices=40).collect()
    assert sorted(direct) == sorted(narrowed)


def test_sample_per_split_size_and_partition_independence(spark, sf001):
    split = model.temporal_split(fq.feature_rows(spark, sf001))
    sizes = model.split_sizes(split)
    sample = model.sample_per_split(split, target=1000, sizes=sizes)
    got = {r["split"]: r["count"] for r in sample.groupBy("split").count().collect()}
    for s, n in sizes.items():
        if n <= 1000:
            assert got.get(s, 0) == n
        else:
            assert abs(got[s] - 1000) <= 4 * math.sqrt(1000)
    again = model.sample_per_split(split.repartition(5), target=1000, sizes=sizes)
    assert sorted(r["case_id"] for r in sample.collect()) == sorted(r["case_id"] for r in again.collect())


def test_temporal_split_disjoint_and_complete(spark, sf001):
    split = fq.temporal_split(spark, sf001)
    with_year = split.filter(F.col("year").isNotNull())
    assert with_year.filter(F.col("split").isNull()).count() == 0
    assert split.count() == fq.feature_rows(spark, sf001).count()


def test_forest_laws_and_reload(spark, sf0001):
    pred = jobs.persist_model(spark, sf0001).collect()
    assert pred and all(r["prediction"] == r["reloaded_prediction"] for r in pred)
    labelled = fq.labelled_splits(spark, sf0001)
    train_labels = [r["label"] for r in labelled.filter("split = 'train'").collect()]
    lo, hi = min(train_labels), max(train_labels)
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in pred)
    metrics = {r["split"]: r for r in jobs.training_job(spark, sf0001).collect()}
    base = {r["split"]: r for r in fq.baseline_metrics(spark, sf0001).collect()}
    counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    for s, m in metrics.items():
        assert 0 <= m["mae"] <= m["rmse"]
        assert m["r2"] is None or m["r2"] <= 1
        if counts.get(s, 0) >= 100:
            assert m["rmse"] < base[s]["rmse"]


def test_regression_metrics_against_direct_formulas(spark):
    rows = [("validation", 1.0, 1.5), ("validation", 2.0, 1.0), ("validation", 4.0, 3.0), ("test", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "split string, label double, prediction double")
    got = {r["split"]: r for r in model.regression_metrics(df).collect()}
    errs = [-0.5, 1.0, 1.0]
    labels = [1.0, 2.0, 4.0]
    mean = sum(labels) / 3
    assert got["validation"]["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / 3))
    assert got["validation"]["mae"] == pytest.approx(sum(abs(e) for e in errs) / 3)
    assert got["validation"]["r2"] == pytest.approx(1 - sum(e * e for e in errs) / sum((x - mean) ** 2 for x in labels))
    assert got["test"]["r2"] is None


def test_predict_open_cases_in_range(spark, sf0001):
    rows = jobs.predict_open_cases(spark, sf0001).collect()
    assert rows and all(0 <= r["predicted_hours"] <= 8760 for r in rows)


def test_clipped_log_label_matches_python(spark, odd):
    rows = fq.clipped_log_label(spark, odd).collect()
    assert len(rows) == fq.feature_rows(spark, odd).count()
    for r in rows:
        h = r["resolution_hours"]
        if h is None or h <= -1:
            assert r["label"] is None
        else:
            assert r["label"] == pytest.approx(math.log1p(min(h, 8760.0)), rel=1e-12, abs=1e-15)


def test_baseline_metrics_against_python(spark, sf001):
    labelled = [r.asDict() for r in fq.labelled_splits(spark, sf001).collect()]
    labelled = [r for r in labelled if r["label"] is not None and r["split"] is not None]
    train = [r["label"] for r in labelled if r["split"] == "train"]
    m = sum(train) / len(train)
    got = {r["split"]: r for r in fq.baseline_metrics(spark, sf001).collect()}
    for split in {r["split"] for r in labelled}:
        ys = [r["label"] for r in labelled if r["split"] == split]
        mean = sum(ys) / len(ys)
        sse = sum((y - m) ** 2 for y in ys)
        sst = sum((y - mean) ** 2 for y in ys)
        assert got[split]["rmse"] == pytest.approx(math.sqrt(sse / len(ys)), rel=1e-9)
        assert got[split]["mae"] == pytest.approx(sum(abs(y - m) for y in ys) / len(ys), rel=1e-9)
        assert got[split]["r2"] == pytest.approx(1 - sse / sst, rel=1e-9)


def _exact_quantile(values, p):
    from fractions import Fraction

    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    k = max(1, math.ceil(Fraction(str(p)) * len(ordered)))
    return ordered[k - 1]


@pytest.mark.parametrize("slices", [None, 1, 30])
def test_exact_quantiles_brute_force_with_odd_values(spark, slices):
    # Invented values: repeats, a hot value, infinities, NaN and the largest doubles.
    values = [1.0, 1.0, 2.5, -3.0, 7.0] * 40 + [5.0] * 300 + [float("inf"), float("-inf"), float("nan")] * 3
    values += [1.7e308, -1.7e308, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = (0.001, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999, 1.0)
    got = profile.exact_quantiles(df, "x", probs, slices=slices).collect()
    assert len(got) == len(probs)
    for r in got:
        want = _exact_quantile(values, r["probability"])
        if math.isnan(want):
            assert math.isnan(r["hours"])
        else:
            assert r["hours"] == want, r["probability"]


@pytest.mark.parametrize("slices", [None, 25])
def test_quantiles_of_groups_equal_a_plain_sort(spark, slices):
    # Invented rows: one group holds most of them, another a single one, a third only nulls.
    rows = [("hot", float(i * 7919 % 4_001) / 4) for i in range(6_000)] + [("one", 3.0), ("none", None), (None, 2.0), (None, 1.0)]
    rows += [(f"g{i % 40}", float(i % 13)) for i in range(900)]
    df = spark.createDataFrame(rows, "name string, x double").repartition(7)
    probs = (0.1, 0.5, 0.9, 1.0)
    got = {(r["name"], r["probability"]): (r["quantile"], r["n"]) for r in group_quantiles(df, "name", "x", probs, slices).collect()}
    groups = {g: [x for name, x in rows if name == g and x is not None] for g, _ in rows}
    assert got == {(g, p): (_exact_quantile(v, p), len(v)) for g, v in groups.items() if v for p in probs}


def test_quantiles_read_their_rows_once(spark, sf0001):
    """The rows are scanned to count values; later steps read the written counts."""
    plan = profile.exact_quantiles(fq.feature_rows(spark, sf0001), "resolution_hours")._jdf.queryExecution().executedPlan().toString()
    assert "feature_rows.parquet" not in plan


def test_share_open_counts_open_cases(spark):
    # Invented cases: three closed after 1, 1 and 4 days, one open for 2 days.
    rows = [("a", "01", "02"), ("a", "01", "02"), ("a", "01", "05"), ("a", "08", None), ("b", "09", "08"), ("a", None, "02")]
    cases = spark.createDataFrame(rows, "category string, o string, c string").select(
        "category", *[F.to_timestamp_ntz(F.concat(F.lit("2026-01-"), x)).alias(n) for x, n in (("o", "opened"), ("c", "closed"))]
    )
    found = reports.closure_curve(cases, F.lit("2026-01-10").cast("date")).collect()
    assert [tuple(r) for r in found] == [("a", 1, 4, 2, 0.5), ("a", 4, 1, 1, 0.0)]


def test_a_fit_gets_even_partitions_of_all_rows(spark):
    # Invented rows, stored unevenly: nearly all in one partition, the others in many small ones.
    row = lambda i: ([float(i % 7)] * 14, float(i % 50))
    parts = [[row(i) for i in range(30_000)]] + [[row(i)] for i in range(40)]
    stored = spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda p: p)
    train = spark.createDataFrame(stored, "features array<double>, label double")
    spread = model.spread_for_fit(train)
    sizes = spread.rdd.mapPartitions(lambda p: [sum(1 for _ in p)]).collect()
    assert len(sizes) == model.fit_tasks(30_040, spark.sparkContext.defaultParallelism)
    assert max(sizes) - min(sizes) <= len(parts)
    assert spread.exceptAll(train).isEmpty() and train.exceptAll(spread).isEmpty()
    spread.unpersist()


def test_tasks_of_a_fit_follow_cores_until_rows_are_too_many():
    assert [model.fit_tasks(n, 12) for n in (0, 1, 25_000, 5_000_000, 60_000_000)] == [1, 1, 3, 12, 30]


def test_a_fit_can_be_repeated(spark, sf0001):
    train = fq.labelled_splits(spark, sf0001).filter("split = 'train'")
    first, again = (model.train_forest(train, trees=3, depth=4) for _ in range(2))
    assert first.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]


def test_forest_for_open_cases_does_not_parse_the_store_again(spark, sf0001, tmp_path, monkeypatch):
    read, fit = [], model.train_forest
    monkeypatch.setattr(model, "train_forest", lambda train: read.extend(train.inputFiles()) or fit(train, trees=2, depth=2))
    jobs.predict_open_cases(spark, sf0001, out=str(tmp_path))
    assert read and all(f"{tmp_path}/train/" in name for name in read)

"""Jobs that add what was known when a case was opened to the resolution-time model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import features, model, upsert, workload
from caseflow.plans.feature_queries import fitted_forest, scored_splits
from caseflow.plans.feed_queries import DEDUPE_STORE_SQL
from caseflow.plans.jobs import save_bundle
from caseflow.plans.store_queries import typed_cases
from caseflow.schema import CATEGORICAL_FEATURES
from caseflow.sources.storage import new_run_folder, read_json, read_parquet, write_json, write_parquet

# What the features need of a case.
_INPUT = ["case_id", "opened", "closed", "latitude", "longitude", "supervisor_district", "bos_2012", *CATEGORICAL_FEATURES]

METRICS_SCHEMA = "split string, feature_set string, rows bigint, rmse double, mae double, r2 double"


def workload_feature_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each case's agency queue and its category's recent speed at its opening, written
    to ``out/workload``."""
    path = (out or new_run_folder(spark, "workload_feature_job")).rstrip("/")
    write_parquet(workload.workload_features(upsert.dedupe_store(typed_cases(spark, root))), f"{path}/workload")
    return read_parquet(spark, f"{path}/workload")


WORKLOAD_FEATURE_JOB_SQL = (
    f"WITH c AS (SELECT * FROM ({DEDUPE_STORE_SQL}) WHERE opened IS NOT NULL), "
    "q AS (SELECT a.case_id, count(b.case_id) AS n FROM c a LEFT JOIN c b "
    "ON a.responsible_agency IS NOT DISTINCT FROM b.responsible_agency AND b.opened < a.opened "
    "AND (b.closed IS NULL OR b.closed > a.opened) GROUP BY a.case_id), "
    "d AS (SELECT category, closed, ln(1 + least(date_sub('second', opened, closed) / 3600, 8760)) AS label "
    "FROM c WHERE date_sub('second', opened, closed) > 0), "
    "r AS (SELECT a.case_id, count(d.label) AS n, avg(d.label) AS label FROM c a LEFT JOIN d "
    "ON a.category IS NOT DISTINCT FROM d.category AND d.closed <= a.opened "
    "AND d.closed > a.opened - INTERVAL 90 DAY GROUP BY a.case_id) "
    "SELECT case_id, q.n AS queue_cases, r.n AS recent_closed, r.label AS recent_label FROM q JOIN r USING (case_id)"
)


def workload_training_job(spark: SparkSession, root: str, out: str | None = None, **forest) -> DataFrame:
    """Train the resolution-time forest without and with the workload features and compare.

    Category codes are fitted on the train years only. Both forests see the same rows; each
    is saved with its codes (``out/base``, ``out/workload``). One row of errors per held-out
    split and feature set, written to ``out/metrics`` as JSON; none without train rows.
    """
    path = (out or new_run_folder(spark, "workload_training_job")).rstrip("/")
    write_parquet(upsert.dedupe_store(typed_cases(spark, root)).select(*_INPUT), f"{path}/cases")
    cases = read_parquet(spark, f"{path}/cases")
    rows = features.prepare_feature_rows(cases)
    write_parquet(features.fit_codes(rows.filter(F.col("year") <= model.LAST_TRAIN_YEAR)), f"{path}/codes")
    codes = read_parquet(spark, f"{path}/codes")

    known = features.apply_codes(rows, codes).join(workload.workload_features(cases), "case_id")
    added = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in workload.WORKLOAD_COLUMNS])
    table = known.select("case_id", features.feature_array().alias("base"), added.alias("added"), "resolution_hours", "year")
    write_parquet(table.select("*", F.concat("base", "added").alias("workload")).drop("added"), f"{path}/features", ["year"])
    labelled = model.with_label(model.temporal_split(read_parquet(spark, f"{path}/features")))

    errors = spark.createDataFrame([], METRICS_SCHEMA)
    if not labelled.filter(F.col("split") == model.TRAIN).isEmpty():
        for name in ("base", "workload"):
            chosen = labelled.select("case_id", F.col(name).alias("features"), "label", "split")
            fitted = fitted_forest(chosen, **forest)
            save_bundle(fitted, codes, f"{path}/{name}")
            scored = scored_splits(chosen, fitted)
            sizes = scored.groupBy("split").agg(F.count("label").alias("rows"))
            found = sizes.join(model.regression_metrics(scored), "split").withColumn("feature_set", F.lit(name))
            errors = errors.unionByName(found)
    write_json(errors, f"{path}/metrics")
    return read_json(spark, f"{path}/metrics", METRICS_SCHEMA)

"""Queries over the archived feature table: profile, split, label, model.

Every function takes a session and a table root and returns a DataFrame.
``_SQL`` constants state the result in DuckDB SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import features as feats
from caseflow.operators import model, profile
from caseflow.schema import FEATURE_SLOTS
from caseflow.sources.tables import read_feature_table


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with its explicit schema."""
    return read_feature_table(spark, root)


def scan_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as stored: case_id, features, resolution_hours."""
    return read_feature_table(spark, root)


SCAN_FEATURE_TABLE_SQL = "SELECT case_id, features, resolution_hours FROM feature_rows"


def target_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and approximate quartiles of the target."""
    return profile.target_summary(feature_rows(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics for each of the 14 slots, named by their content."""
    return profile.feature_summary(feature_rows(spark, root))


def target_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles of the target (rank error at most 1/10,000), in hours and days."""
    return profile.approx_quantiles(feature_rows(spark, root), "resolution_hours")


def target_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact quantiles of the target, in hours and days, by distributed selection."""
    return profile.exact_quantiles(feature_rows(spark, root), "resolution_hours")


TARGET_QUANTILES_EXACT_SQL = """
WITH v AS (
  SELECT resolution_hours AS h,
         row_number() OVER (ORDER BY resolution_hours) AS r,
         count(*) OVER () AS n
  FROM feature_rows WHERE resolution_hours IS NOT NULL
), p AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS probability)
SELECT CAST(probability AS DOUBLE) AS probability, h AS hours, h / 24.0 AS days
FROM p JOIN v ON v.r = greatest(1, CAST(ceil(probability * v.n) AS BIGINT))
"""


def clipped_log_label(spark: SparkSession, root: str) -> DataFrame:
    """The training label ln(1 + min(hours, 8760)) beside the hours."""
    rows = feature_rows(spark, root)
    return model.with_label(rows).select("case_id", "resolution_hours", "label")


def expand_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14 slots as named columns, year as an integer."""
    return feats.expand_features(feature_rows(spark, root))


EXPAND_FEATURES_SQL = (
    "SELECT case_id, "
    + ", ".join(
        (f"TRY_CAST(trunc(features[{i + 1}]) AS INTEGER) AS {n}" if n == "year" else f"features[{i + 1}] AS {n}")
        for i, n in enumerate(FEATURE_SLOTS)
    )
    + ", resolution_hours FROM feature_rows"
)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Year and train/validation/test split of each feature row."""
    return model.temporal_split(feature_rows(spark, root)).select("case_id", "year", "split")


TEMPORAL_SPLIT_SQL = (
    "SELECT case_id, y AS year, CASE WHEN y <= 2021 THEN 'train' WHEN y = 2022 THEN 'validation' "
    "WHEN y >= 2023 THEN 'test' END AS split "
    "FROM (SELECT case_id, TRY_CAST(trunc(features[8]) AS INTEGER) AS y FROM feature_rows)"
)


def sample_per_split(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of about 5,000 rows per split."""
    split = model.temporal_split(feature_rows(spark, root))
    return model.sample_per_split(split).select("case_id", "split")


def array_vector_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Feature arrays through dense vectors and back."""
    return model.array_vector_roundtrip(feature_rows(spark, root))


ARRAY_VECTOR_ROUNDTRIP_SQL = "SELECT case_id, features FROM feature_rows"


def labelled_splits(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with year, split and the clipped log label."""
    return model.with_label(model.temporal_split(feature_rows(spark, root)))


def baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Errors of predicting the train split's mean label, per split."""
    return model.baseline_metrics(labelled_splits(spark, root))


def fitted_forest(labelled: DataFrame, **forest):
    """Fit the forest on the train split of labelled feature rows."""
    train = labelled.filter(F.col("split") == model.TRAIN)
    return model.train_forest(train, **forest)


def scored_splits(labelled: DataFrame, forest) -> DataFrame:
    """Validation and test rows scored by ``forest``."""
    held_out = labelled.filter(F.col("split").isin(model.VALIDATION, model.TEST))
    return model.predict(forest, held_out)


def predict_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test rows scored by the forest fitted on the train split."""
    labelled = labelled_splits(spark, root)
    scored = scored_splits(labelled, fitted_forest(labelled))
    return scored.select("case_id", "split", "label", "prediction")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R² of the forest per held-out split."""
    labelled = labelled_splits(spark, root)
    scored = scored_splits(labelled, fitted_forest(labelled))
    return model.regression_metrics(scored)

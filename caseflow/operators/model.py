"""Time split, sampling, the resolution-time forest and its error metrics.

Training grows the trees over all rows at once (see ``forest``).
Metrics are one grouped aggregation over all splits at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import HOURS_CAP, clipped_log_label, unit_hash
from caseflow.operators.forest import Forest, grow_forest
from caseflow.schema import CODE_SUFFIX, FEATURE_SLOTS, YEAR_SLOT

TRAIN, VALIDATION, TEST = "train", "validation", "test"
SPLITS = (TRAIN, VALIDATION, TEST)
LAST_TRAIN_YEAR = 2021
VALIDATION_YEAR = 2022

FOREST_TREES = 100
FOREST_DEPTH = 10
SEED = 42
SAMPLE_TARGET = 5000

# A fit sends the statistics of every tree node once per task, so it gets one task per core,
# fewer for small tables, and more only where a task would hold too many rows.
LEAST_TASK_ROWS = 10_000
MOST_TASK_ROWS = 2_000_000

# Rows alike in these take the same way through most trees.
_SPLIT_FIRST = [FEATURE_SLOTS.index(c + CODE_SUFFIX) for c in ("request_type", "category", "responsible_agency")] + [YEAR_SLOT]


def feature_year(features: str = "features") -> F.Column:
    """Year of the open time, slot 7 of the feature array, as an integer."""
    return F.get(F.col(features), YEAR_SLOT).try_cast("int")


def split_of(year: F.Column, last_train: int = LAST_TRAIN_YEAR, validation: int = VALIDATION_YEAR) -> F.Column:
    return (
        F.when(year <= last_train, F.lit(TRAIN))
        .when(year == validation, F.lit(VALIDATION))
        .when(year > validation, F.lit(TEST))
    )


def temporal_split(
    features: DataFrame, last_train: int = LAST_TRAIN_YEAR, validation: int = VALIDATION_YEAR
) -> DataFrame:
    """Adds ``year`` and ``split`` (train up to ``last_train``, validation in
    ``validation``, test after; null without a year). A table stored by year
    already has its ``year``, and a filter on ``split`` then reads only the
    years it needs."""
    with_year = features if "year" in features.columns else features.withColumn("year", feature_year())
    return with_year.withColumn("split", split_of(F.col("year"), last_train, validation))


def with_label(df: DataFrame, cap: float = HOURS_CAP) -> DataFrame:
    return df.withColumn("label", clipped_log_label("resolution_hours", cap))


def split_sizes(split_df: DataFrame) -> dict[str, int]:
    rows = split_df.filter(F.col("split").isNotNull()).groupBy("split").count().collect()
    return {r["split"]: int(r["count"]) for r in rows}


def sample_per_split(
    split_df: DataFrame, target: int = SAMPLE_TARGET, seed: int = SEED, sizes: dict[str, int] | None = None
) -> DataFrame:
    """Keep each row of a split of n rows with probability min(1, target / n),
    decided by a hash of its case_id and the seed, so repeated rows share their
    fate and the sample does not depend on partitioning."""
    sizes = sizes if sizes is not None else split_sizes(split_df)
    fraction = F.lit(None).cast("double")
    for split, n in sizes.items():
        fraction = F.when(F.col("split") == F.lit(split), F.lit(min(1.0, target / max(1, n)))).otherwise(fraction)
    return split_df.filter(unit_hash("case_id", seed) < fraction)


def with_vector(df: DataFrame, features: str = "features", out: str = "features_vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def array_vector_roundtrip(df: DataFrame) -> DataFrame:
    """Features to a dense vector and back to an array of doubles."""
    vec = with_vector(df)
    return vec.select("case_id", vector_to_array(F.col("features_vec"), "float64").alias("features"))


def fit_tasks(rows: int, cores: int) -> int:
    """Number of tasks that a forest is fitted with."""
    return max(1, min(cores, -(-rows // LEAST_TASK_ROWS)), -(-rows // MOST_TASK_ROWS))


def spread_for_fit(train: DataFrame) -> DataFrame:
    """The same rows in even partitions, however they were stored, with similar rows side by side.

    A tree's pass over neighbours then finds the nodes and statistics it needs in the
    processor's cache. The order is total, so a fit with a seed can be repeated. The rows
    are persisted, for a fit reads its input several times; unpersist them after it.
    """
    tasks = fit_tasks(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    rows = train.select("features", "label").repartition(tasks)
    return rows.sortWithinPartitions(*[F.get("features", i) for i in _SPLIT_FIRST], "features", "label").persist()


def train_forest(
    train: DataFrame,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> Forest:
    """Fit the regression forest to ``label`` on the feature arrays; each node tries a third of the slots."""
    rows = spread_for_fit(train.filter(F.col("label").isNotNull()))
    try:
        return grow_forest(rows, trees, depth, seed, lambda slots: -(-slots // 3))
    finally:
        rows.unpersist()


def duration_bin(hours: str, bounds: Sequence[float]) -> F.Column:
    """1 for hours up to the first bound, 2 up to the second, and so on; null hours have no bin."""
    above = [F.when(F.col(hours) > F.lit(float(b)), 1).otherwise(0) for b in bounds]
    return F.when(F.col(hours).isNotNull(), sum(above, F.lit(1)))


def train_bin_forest(
    train: DataFrame, bins: int, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = SEED
) -> Forest:
    """Fit the classification forest to ``bin`` (1 to ``bins``); each node tries the square root of the slots."""
    known = train.filter(F.col("bin").isNotNull()).select("features", (F.col("bin") - 1.0).alias("label"))
    rows = spread_for_fit(known)
    try:
        return grow_forest(rows, trees, depth, seed, lambda slots: ceil(sqrt(slots)), classes=bins)
    finally:
        rows.unpersist()


def predict_bins(forest: Forest, df: DataFrame) -> DataFrame:
    """``df`` with the ``predicted_bin`` of each row, the lowest of the likeliest."""
    shares = df.withColumn("shares", forest.predicted())
    likeliest = F.array_position("shares", F.array_max("shares")).cast("int")
    return shares.withColumn("predicted_bin", likeliest).drop("shares")


def predict(forest: Forest, df: DataFrame) -> DataFrame:
    """``df`` with a ``prediction`` in label space."""
    return df.withColumn("prediction", F.get(forest.predicted(), F.lit(0)))


def regression_metrics(scored: DataFrame, group: str = "split") -> DataFrame:
    """rmse, mae and r2 of ``prediction`` against ``label`` per group, in one pass.

    r2 = 1 - SSE / (n * population variance of the label), null when the label
    does not vary.
    """
    err = F.col("label") - F.col("prediction")
    sse = F.sum(err * err)
    n = F.count(F.lit(1))
    sst = F.var_pop("label") * n
    return (
        scored.filter(F.col("label").isNotNull())
        .groupBy(group)
        .agg(
            F.sqrt(sse / n).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
        )
    )


def baseline_metrics(labelled: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Errors of always predicting the train split's mean label, per split."""
    known = labelled.filter(F.col("label").isNotNull() & F.col("split").isin(*splits))
    mean = known.filter(F.col("split") == TRAIN).agg(F.avg("label")).first()[0]
    scored = known.withColumn("prediction", F.lit(mean).cast("double"))
    return regression_metrics(scored)


def order_splits(df: DataFrame) -> DataFrame:
    pos = F.when(F.col("split") == TRAIN, 0).when(F.col("split") == VALIDATION, 1).otherwise(2)
    return df.orderBy(pos)

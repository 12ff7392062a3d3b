"""Summary statistics and quantiles of the target and the feature slots.

Statistics are computed as one wide aggregation (a single pass, partial
aggregation in every task, a handful of bytes per task shuffled) and then
turned into one row per measured column. Approximate quartiles use Spark's
mergeable quantile sketch. Exact quantiles use a distributed selection, which
never gathers the column in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.timefmt import parse_wallclock
from caseflow.operators.quantiles import group_quantiles
from caseflow.schema import FEATURE_SLOTS

QUARTILES = (0.25, 0.5, 0.75)
TARGET_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
# Sketch accuracy: rank error at most 1/accuracy of the count.
DEFAULT_ACCURACY = 10_000

STAT_COLUMNS = ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def _stats(col: Column, prefix: str, accuracy: int) -> list[Column]:
    q = F.percentile_approx(col, list(QUARTILES), accuracy)
    return [
        F.count(col).alias(f"{prefix}count"),
        F.avg(col).alias(f"{prefix}mean"),
        F.stddev_samp(col).alias(f"{prefix}stddev"),
        F.min(col).alias(f"{prefix}min"),
        q.alias(f"{prefix}q"),
        F.max(col).alias(f"{prefix}max"),
    ]


def _one_row_per_column(wide: DataFrame, names: Sequence[str], key: str) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias(key),
                F.col(f"c{i}_count").alias("count"),
                F.col(f"c{i}_mean").alias("mean"),
                F.col(f"c{i}_stddev").alias("stddev"),
                F.col(f"c{i}_min").alias("min"),
                F.get(F.col(f"c{i}_q"), 0).alias("p25"),
                F.get(F.col(f"c{i}_q"), 1).alias("p50"),
                F.get(F.col(f"c{i}_q"), 2).alias("p75"),
                F.col(f"c{i}_max").alias("max"),
            )
            for i, n in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


def column_aggregates(columns: dict[str, Column], accuracy: int = DEFAULT_ACCURACY) -> list[Column]:
    """The aggregates behind ``describe_columns``, for use in a wider ``agg``."""
    aggs = []
    for i, expr in enumerate(columns.values()):
        aggs.extend(_stats(expr.cast("double"), f"c{i}_", accuracy))
    return aggs


def summary_rows(wide: DataFrame, names: Sequence[str], key: str = "column") -> DataFrame:
    """One row per column from a one-row result of ``column_aggregates``."""
    return _one_row_per_column(wide, list(names), key)


def describe_columns(
    df: DataFrame, columns: dict[str, Column], key: str = "column", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max of each
    named column expression, one row per column in the given order."""
    wide = df.agg(*column_aggregates(columns, accuracy))
    return summary_rows(wide, list(columns), key)


def target_summary(features: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Summary statistics of ``resolution_hours``."""
    return describe_columns(features, {"resolution_hours": F.col("resolution_hours")}, "column", accuracy).drop(
        "column"
    )


def slot_columns(slots: Sequence[str] = tuple(FEATURE_SLOTS)) -> dict[str, Column]:
    return {name: F.get(F.col("features"), i) for i, name in enumerate(slots)}


def feature_summary(features: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Summary statistics of each of the 14 slots, named by their content."""
    return describe_columns(features, slot_columns(), "feature", accuracy)


def describe_features(features: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The target, then each slot: one row of summary statistics per column."""
    return describe_columns(features, profile_columns(), "column", accuracy)


def feature_profile(features: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Everything the profile reports, in one pass: a single row with the row
    count (``rows``), the statistics of the target and each slot, and the
    target quantiles (``target_q``)."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        *column_aggregates(profile_columns(), accuracy),
        quantile_aggregate("resolution_hours", TARGET_PROBABILITIES, accuracy).alias("target_q"),
    )


def quantile_aggregate(
    col: str, probabilities: Sequence[float] = TARGET_PROBABILITIES, accuracy: int = DEFAULT_ACCURACY
) -> Column:
    return F.percentile_approx(col, list(probabilities), accuracy)


def quantile_rows(wide: DataFrame, q: str, probabilities: Sequence[float] = TARGET_PROBABILITIES) -> DataFrame:
    """probability, hours and days from a one-row result holding quantiles ``q``."""
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"), F.col(q).alias("hours")
    )
    return wide.select(F.inline(pairs)).select(
        F.col("probability"), F.col("hours"), (F.col("hours") / F.lit(24.0)).alias("days")
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    probabilities: Sequence[float] = TARGET_PROBABILITIES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Sketch quantiles of ``col`` in hours and days, one row per probability."""
    wide = df.agg(quantile_aggregate(col, probabilities, accuracy).alias("q"))
    return quantile_rows(wide, "q", probabilities)


def profile_columns() -> dict[str, Column]:
    """The target, then each slot, as profiled by ``describe_features``."""
    cols = {"resolution_hours": F.col("resolution_hours")}
    cols.update(slot_columns())
    return cols


def exact_quantiles(
    df: DataFrame,
    col: str,
    probabilities: Sequence[float] = TARGET_PROBABILITIES,
    slices: int | None = None,
) -> DataFrame:
    """For each p, the smallest value v with at least p*n of the n non-null values
    at or below v; in hours and days. Null hours when there are no values.

    One pass for all probabilities (see ``caseflow.operators.quantiles``).
    """
    rows = df.select(F.lit(0).alias("every"), F.col(col).cast("double").alias("v"))
    found = group_quantiles(rows, "every", "v", probabilities, slices).select("probability", F.col("quantile").alias("hours"))
    asked = df.sparkSession.createDataFrame([(float(p),) for p in probabilities], "probability double")
    return asked.join(F.broadcast(found), "probability", "left").select(
        "probability", "hours", (F.col("hours") / F.lit(24.0)).alias("days")
    )


def column_profile(df: DataFrame, times: Sequence[str] = ()) -> DataFrame:
    """One row per column of ``df``: nulls, distinct values and the most frequent value.

    ``unparsed`` counts the texts of the ``times`` columns that are not a time, and is
    null for other columns. ``top_count`` is 0 without values. ``top_value`` is given for
    text only, ties to the first in code-point order. NaN counts as one value, as do 0 and -0.

    Each column is read and counted by itself, so the table is read once in all and a
    long text moves only with its own count. Texts are parsed once per distinct value.
    """
    reports = []
    for field in df.schema.fields:
        is_text = field.dataType.typeName() == "string"
        counted = df.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        present = F.col("value").isNotNull()
        unparsed = F.coalesce(F.sum(F.when(present & parse_wallclock("value").isNull(), F.col("n"))), F.lit(0))
        top = F.min(F.when(present, F.struct(-F.col("n"), "value")))["value"]
        reports.append(
            counted.agg(
                F.lit(field.name).alias("column_name"),
                F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"),
                (unparsed if field.name in times else F.lit(None)).cast("long").alias("unparsed"),
                (top if is_text else F.lit(None)).cast("string").alias("top_value"),
                F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_count"),
            )
        )
    return reduce(DataFrame.unionByName, reports)

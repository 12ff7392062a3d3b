"""Category codes and the 14-slot feature array.

Codes are fitted as a small table ``(column, label, code, rows)``: labels of
each categorical column ranked by row count, ties in code-point order. Fitting
is one aggregation over the unpivoted columns, so its size follows the number
of distinct labels, not of rows. Applying the codes is a join per column with
that table; the table is broadcast only when its measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.timefmt import calendar_parts
from caseflow.operators.cleaning import fill_defaults, resolved_only
from caseflow.schema import CATEGORICAL_FEATURES, CODE_SUFFIX, FEATURE_SLOTS

# Code tables with at most this many labels are broadcast to the join; larger
# ones are joined with a shuffle.
BROADCAST_LABELS = 2_000_000


def fit_codes(df: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL_FEATURES)) -> DataFrame:
    """The code table: one row per (column, non-null label) with ``code`` (0 for
    the most frequent label, ties in code-point order) and ``rows``."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("label")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.label")
    counts = (
        stacked.filter(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("label"))
    return counts.select(
        "column",
        "label",
        (F.row_number().over(rank) - 1).cast("double").alias("code"),
        "rows",
    )


def label_counts(codes: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of labels per column; a null or unseen label gets this code."""
    found = {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {c: int(found.get(c, 0)) for c in columns}


def apply_codes(
    df: DataFrame,
    codes: DataFrame,
    columns: Sequence[str] = tuple(CATEGORICAL_FEATURES),
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Add ``<column>_idx`` codes; null and unseen labels get the label count."""
    counts = counts if counts is not None else label_counts(codes, columns)
    small = sum(counts.values()) <= BROADCAST_LABELS
    out = df
    for c in columns:
        table = codes.filter(F.col("column") == F.lit(c)).select(
            F.col("label").alias(f"__label_{c}"), F.col("code").alias(f"__code_{c}")
        )
        if small:
            table = F.broadcast(table)
        out = out.join(table, out[c].cast("string") == table[f"__label_{c}"], "left")
        out = out.withColumn(
            c + CODE_SUFFIX, F.coalesce(F.col(f"__code_{c}"), F.lit(float(counts[c])))
        ).drop(f"__label_{c}", f"__code_{c}")
    return out


def with_calendar_parts(df: DataFrame, ts: str = "opened") -> DataFrame:
    return df.withColumns(calendar_parts(ts))


def feature_array(slots: Sequence[str] = tuple(FEATURE_SLOTS)) -> Column:
    """The slots packed in order into ``array<double>``; a null becomes NaN."""
    return F.array(*[F.coalesce(F.col(s).cast("double"), F.lit(float("nan"))) for s in slots])


def assemble_features(df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """case_id and the 14-slot features of typed cases, without filtering or
    filling; codes are fitted on ``df`` unless given (pass a stored code table
    so the six joins share one fit)."""
    codes = codes if codes is not None else fit_codes(df)
    coded = apply_codes(with_calendar_parts(df), codes)
    return coded.select("case_id", feature_array().alias("features"))


def prepare_feature_rows(cases: DataFrame) -> DataFrame:
    """Closed cases with a positive duration, filled with the defaults, with
    calendar parts of their open time."""
    kept = resolved_only(cases)
    return with_calendar_parts(fill_defaults(kept))


def feature_table(cases: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The feature table of typed cases: case_id, features and resolution_hours.

    Keeps cases whose duration is above 0, fills defaults, fits the category
    codes on the kept rows (unless ``codes`` is given; pass a stored code table
    so the six joins share one fit) and packs the slots.
    """
    rows = prepare_feature_rows(cases)
    codes = codes if codes is not None else fit_codes(rows)
    coded = apply_codes(rows, codes)
    return coded.select("case_id", feature_array().alias("features"), "resolution_hours")


def expand_features(features: DataFrame, slots: Sequence[str] = tuple(FEATURE_SLOTS)) -> DataFrame:
    """Array slots as named columns (year as an integer); a missing slot is null."""
    cols = []
    for i, name in enumerate(slots):
        v = F.get(F.col("features"), i)
        cols.append((v.try_cast("int") if name == "year" else v).alias(name))
    return features.select("case_id", *cols, "resolution_hours")


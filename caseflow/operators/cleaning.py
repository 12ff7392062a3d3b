"""Typing the exported store and the row filters and fills the jobs apply.

All operators take and return DataFrames, keep column order, and add no
shuffle: they are projections and filters that Catalyst fuses into the scan's
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import is_missing
from caseflow.functions.timefmt import elapsed_hours, parse_wallclock
from caseflow.schema import (
    CASE_COLUMNS,
    MAP_COLUMNS,
    NON_FEATURE_COLUMNS,
    NUMERIC_FILL_COLUMNS,
    TEXT_DEFAULT,
    TEXT_FILL_COLUMNS,
    TIME_COLUMNS,
)


def type_cases(stored: DataFrame) -> DataFrame:
    """Parse the five time texts of stored cases; every other value is unchanged.

    This is the typed case table the reports, the map and the feature job read.
    Rows are neither dropped nor merged.
    """
    return stored.select(
        *[
            parse_wallclock(F.col(c)).alias(c) if c in TIME_COLUMNS else F.col(c)
            for c in CASE_COLUMNS
        ]
    )


def parsed_times(stored: DataFrame) -> DataFrame:
    """case_id and the five parsed times, one row per stored row."""
    return stored.select("case_id", *[parse_wallclock(F.col(c)).alias(c) for c in TIME_COLUMNS])


def require_present(df: DataFrame, columns: Sequence[str] = ("neighborhood",)) -> DataFrame:
    """Drop rows that are null in any of ``columns``; empty text is kept."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def complete_rows(df: DataFrame, columns: Sequence[str] = tuple(MAP_COLUMNS)) -> DataFrame:
    """Keep rows with no null (and no NaN in floating columns) in ``columns``."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~(is_missing(c) if c in floating else F.col(c).isNull())
    return df.filter(cond)


def with_resolution_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("resolution_hours", elapsed_hours("opened", "closed"))


def resolved_only(df: DataFrame) -> DataFrame:
    """Keep rows with a positive resolution time; open, instant and backdated
    cases go. Adds ``resolution_hours`` when it is not there yet."""
    if "resolution_hours" not in df.columns:
        df = with_resolution_hours(df)
    return df.filter(F.col("resolution_hours") > 0)


def drop_non_features(df: DataFrame, names: Sequence[str] = tuple(NON_FEATURE_COLUMNS)) -> DataFrame:
    """Drop identifier, free-text and outcome-revealing columns that are present."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def fill_defaults(
    df: DataFrame,
    text_columns: Sequence[str] = tuple(TEXT_FILL_COLUMNS),
    numeric_columns: Sequence[str] = tuple(NUMERIC_FILL_COLUMNS),
    text_default: str = TEXT_DEFAULT,
    numeric_default: float = 0.0,
) -> DataFrame:
    """Fill null text with ``Unknown`` and null or NaN numbers with 0.

    Only columns present are filled, and non-null text (empty included) stays.
    """
    text = [c for c in text_columns if c in df.columns]
    nums = [c for c in numeric_columns if c in df.columns]
    replacements = {c: F.coalesce(F.col(c), F.lit(text_default)) for c in text}
    replacements.update(
        {c: F.when(is_missing(c), F.lit(numeric_default)).otherwise(F.col(c)) for c in nums}
    )
    return df.withColumns(replacements)

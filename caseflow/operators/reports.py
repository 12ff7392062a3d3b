"""Resolution time, volume and seasonality reports over typed cases.

Each report is one grouped aggregation: Spark aggregates partially inside each
task, so a category or neighborhood holding a large share of all cases is
reduced before the shuffle, and only one row per group and task moves.
Averages of whole days are rounded half up exactly (see
``round_half_up_ratio``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import is_missing, round_half_up_ratio
from caseflow.functions.timefmt import days_between, elapsed_hours
from caseflow.operators.quantiles import group_quantiles


def _days() -> Column:
    return days_between("opened", "closed")


def _avg_days() -> Column:
    days = _days()
    return round_half_up_ratio(F.sum(days), F.count(days), 1)


def resolution_by_category(cases: DataFrame) -> DataFrame:
    """Per category (null is its own group), over cases with both times:
    ``avg_days_to_close`` and ``total_cases``; slowest first."""
    both = cases.filter(F.col("opened").isNotNull() & F.col("closed").isNotNull())
    return (
        both.groupBy("category")
        .agg(_avg_days().alias("avg_days_to_close"), F.count("case_id").alias("total_cases"))
        .orderBy(F.desc_nulls_last("avg_days_to_close"), F.asc_nulls_last("category"))
    )


def volume_by_neighborhood(cases: DataFrame) -> DataFrame:
    """Per non-null neighborhood: all its cases (open ones too), average days to
    close over cases with both times, and the coordinate of its lowest-keyed case
    that has both coordinates; busiest first."""
    has_point = ~is_missing("latitude") & ~is_missing("longitude")
    point = F.min(F.when(has_point, F.struct("case_id", "latitude", "longitude")))
    return (
        cases.filter(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(
            F.count("case_id").alias("total_cases"),
            _avg_days().alias("avg_days_to_close"),
            point.alias("p"),
        )
        .select(
            "neighborhood",
            "total_cases",
            "avg_days_to_close",
            F.col("p.latitude").alias("latitude"),
            F.col("p.longitude").alias("longitude"),
        )
        .orderBy(F.desc("total_cases"), F.asc("neighborhood"))
    )


def year_month_counts(cases: DataFrame) -> DataFrame:
    """Cases opened per (year, month); months without cases are absent."""
    return (
        cases.filter(F.col("opened").isNotNull())
        .groupBy(F.year("opened").alias("year"), F.month("opened").alias("month"))
        .agg(F.count("case_id").alias("total_cases"))
    )


def monthly_seasonality(cases: DataFrame) -> DataFrame:
    """Average of the per-year counts for each calendar month; highest first."""
    return (
        year_month_counts(cases)
        .groupBy("month")
        .agg(round_half_up_ratio(F.sum("total_cases"), F.count("total_cases"), 1).alias("avg_cases"))
        .orderBy(F.desc("avg_cases"), F.asc("month"))
    )


def resolution_by_neighborhood(cases: DataFrame) -> DataFrame:
    """Per non-null neighborhood: average days to close and all its cases;
    slowest first, groups without a closed case last."""
    return (
        cases.filter(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(_avg_days().alias("avg_days_to_close"), F.count("case_id").alias("total_cases"))
        .orderBy(F.desc_nulls_last("avg_days_to_close"), F.asc("neighborhood"))
    )


def neighborhood_counts(documents: DataFrame, drop_missing: bool = False) -> DataFrame:
    """Stored documents per neighborhood, null as one group (or left out with
    ``drop_missing``); largest first."""
    if drop_missing:
        documents = documents.filter(F.col("neighborhood").isNotNull())
    return (
        documents.groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("neighborhood"))
    )


def top_k(report: DataFrame, measure: str, group: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``measure`` (nulls last), ties to the group
    first in code-point order (null group last), numbered by ``rank``.

    The limit is taken with a bounded top-k per task before any row moves; only
    the ``k`` survivors are numbered.
    """
    order = [F.desc_nulls_last(measure), F.asc_nulls_last(group)]
    top = report.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in report.columns]).orderBy("rank")


# Age buckets of open cases, in whole days since opening: (label, first day, last day).
BACKLOG_BUCKETS = [
    ("0-7", 0, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
    ("over 365", 366, None),
]


def open_case_backlog(cases: DataFrame, as_of: Column) -> DataFrame:
    """Open cases (no close time, with an open time) per neighborhood and age
    bucket, age being calendar days from opening to ``as_of``; null
    neighborhoods form one group. Largest groups first."""
    age = days_between("opened", as_of)
    bucket = F.lit(None).cast("string")
    for label, lo, hi in reversed(BACKLOG_BUCKETS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    bucket = F.when(age < 0, F.lit("opened after export")).otherwise(bucket)
    open_cases = cases.filter(F.col("closed").isNull() & F.col("opened").isNotNull())
    return (
        open_cases.groupBy("neighborhood", bucket.alias("age_bucket"))
        .agg(F.count("case_id").alias("open_cases"))
        .orderBy(F.desc("open_cases"), F.asc_nulls_last("neighborhood"), F.asc("age_bucket"))
    )


def agency_resolution_trend(cases: DataFrame) -> DataFrame:
    """Average days to close per responsible agency and month opened, over
    cases with both times, with the number of cases."""
    both = cases.filter(F.col("opened").isNotNull() & F.col("closed").isNotNull())
    return both.groupBy(
        "responsible_agency", F.year("opened").alias("year"), F.month("opened").alias("month")
    ).agg(_avg_days().alias("avg_days_to_close"), F.count("case_id").alias("total_cases"))


def category_resolution_quantiles(cases: DataFrame, slices: int | None = None) -> DataFrame:
    """Per category (null is its own group), over cases with both times: the exact
    median and 90th percentile of elapsed hours, each a value that occurs, and the
    number of cases. Repeated rows count each time."""
    both = cases.filter(F.col("opened").isNotNull() & F.col("closed").isNotNull())
    hours = both.select("category", elapsed_hours("opened", "closed").alias("hours"))
    found = group_quantiles(hours, "category", "hours", (0.5, 0.9), slices)
    of = lambda p: F.max(F.when(F.col("probability") == p, F.col("quantile")))
    return found.groupBy("category").agg(
        of(0.5).alias("median_hours"), of(0.9).alias("p90_hours"), F.first("n").alias("total_cases")
    )


def closure_curve(cases: DataFrame, as_of: Column) -> DataFrame:
    """Share of each category's cases still open after each number of days.

    ``cases`` holds one row per case. Open cases count for as long as they have been
    open on the date ``as_of``: they are at risk of closing up to then and say nothing
    about later days. One row per category and number of days on which a case closed:
    ``at_risk`` (cases with at least that many days), ``closed_cases`` and
    ``share_open``, the running product of the shares that did not close.

    Cases are counted per category and day first, so each category's running
    product covers at most one row per day however many cases it has.
    """
    days = F.datediff(F.coalesce(F.to_date("closed"), as_of), F.to_date("opened"))
    counted = (
        cases.filter(F.col("opened").isNotNull())
        .select("category", days.alias("days"), F.col("closed").isNotNull().alias("is_closed"))
        .filter(F.col("days") >= 0)
        .groupBy("category", "days")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if("is_closed").alias("closed_cases"))
    )
    longest_first = Window.partitionBy("category").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("category").orderBy("days")
    at_risk = counted.withColumn("at_risk", F.sum("cases").over(longest_first)).filter(F.col("closed_cases") > 0)
    stayed = F.lit(1.0) - F.col("closed_cases") / F.col("at_risk")
    return at_risk.select(
        "category", "days", "at_risk", "closed_cases", F.product(stayed).over(shortest_first).alias("share_open")
    )

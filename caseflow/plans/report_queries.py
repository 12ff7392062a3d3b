"""Report queries over the typed case table, plus row counts.

Each function takes a session and a table root and returns a lazy DataFrame;
``_SQL`` constants state the same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import reports, upsert
from caseflow.operators.model import TEST, TRAIN, VALIDATION, temporal_split
from caseflow.operators.points import opened_on
from caseflow.plans.feed_queries import DEDUPE_STORE_SQL
from caseflow.plans.sql_fragments import TYPED_CASES_SELECT, WITH_TYPED, half_up_ratio_sql
from caseflow.plans.store_queries import MAP_DAY, typed_cases
from caseflow.sources.tables import read_feature_table

CASES_VIEW = "cases"

_DAYS = "date_diff('day', opened::DATE, closed::DATE)"


def resolution_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Average days to close and cases per category; slowest first."""
    return reports.resolution_by_category(typed_cases(spark, root))


RESOLUTION_BY_CATEGORY_SQL = WITH_TYPED + (
    f"SELECT category, {half_up_ratio_sql(f'sum({_DAYS})', f'count({_DAYS})')} AS avg_days_to_close, "
    "count(case_id) AS total_cases FROM typed WHERE opened IS NOT NULL AND closed IS NOT NULL "
    "GROUP BY category ORDER BY avg_days_to_close DESC"
)


def volume_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Cases, average days to close and a representative point per neighborhood."""
    return reports.volume_by_neighborhood(typed_cases(spark, root))


_HAS_POINT = (
    "latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"
)

VOLUME_BY_NEIGHBORHOOD_SQL = WITH_TYPED + (
    f"SELECT neighborhood, count(case_id) AS total_cases, "
    f"{half_up_ratio_sql(f'sum({_DAYS})', f'count({_DAYS})')} AS avg_days_to_close, "
    f"struct_extract(min({{'k': case_id, 'lat': latitude, 'lon': longitude}}) FILTER (WHERE {_HAS_POINT}), 'lat') AS latitude, "
    f"struct_extract(min({{'k': case_id, 'lat': latitude, 'lon': longitude}}) FILTER (WHERE {_HAS_POINT}), 'lon') AS longitude "
    "FROM typed WHERE neighborhood IS NOT NULL GROUP BY neighborhood ORDER BY total_cases DESC"
)


def year_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases opened per calendar year and month."""
    return reports.year_month_counts(typed_cases(spark, root))


YEAR_MONTH_COUNTS_SQL = WITH_TYPED + (
    "SELECT CAST(year(opened) AS INTEGER) AS year, CAST(month(opened) AS INTEGER) AS month, "
    "count(case_id) AS total_cases FROM typed WHERE opened IS NOT NULL GROUP BY 1, 2"
)


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Average cases opened per calendar month over the years it has cases."""
    return reports.monthly_seasonality(typed_cases(spark, root))


MONTHLY_SEASONALITY_SQL = WITH_TYPED + (
    "SELECT month, " + half_up_ratio_sql("sum(total_cases)", "count(total_cases)") + " AS avg_cases FROM ("
    "SELECT CAST(year(opened) AS INTEGER) AS year, CAST(month(opened) AS INTEGER) AS month, "
    "count(case_id) AS total_cases FROM typed WHERE opened IS NOT NULL GROUP BY 1, 2) "
    "GROUP BY month ORDER BY avg_cases DESC"
)


def resolution_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Average days to close and cases per neighborhood; slowest first."""
    return reports.resolution_by_neighborhood(typed_cases(spark, root))


RESOLUTION_BY_NEIGHBORHOOD_SQL = WITH_TYPED + (
    f"SELECT neighborhood, {half_up_ratio_sql(f'sum({_DAYS})', f'count({_DAYS})')} AS avg_days_to_close, "
    "count(case_id) AS total_cases FROM typed WHERE neighborhood IS NOT NULL "
    "GROUP BY neighborhood ORDER BY avg_days_to_close DESC NULLS LAST"
)


def report_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest categories, as the report job shows them."""
    return reports.top_k(resolution_by_category(spark, root), "avg_days_to_close", "category", k)


REPORT_TOP_K_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY avg_days_to_close DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) "
    f"AS rank, category, avg_days_to_close, total_cases FROM ({RESOLUTION_BY_CATEGORY_SQL}) "
    "ORDER BY avg_days_to_close DESC NULLS LAST, category ASC NULLS LAST LIMIT 10"
)


def busiest_neighborhoods_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten neighborhoods with the most cases."""
    return reports.top_k(volume_by_neighborhood(spark, root), "total_cases", "neighborhood", k)


BUSIEST_NEIGHBORHOODS_TOP10_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, neighborhood ASC) AS INTEGER) AS rank, "
    f"neighborhood, total_cases, avg_days_to_close, latitude, longitude FROM ({VOLUME_BY_NEIGHBORHOOD_SQL}) "
    "ORDER BY total_cases DESC, neighborhood ASC LIMIT 10"
)


def slowest_neighborhoods_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten neighborhoods with the highest average days to close."""
    return reports.top_k(resolution_by_neighborhood(spark, root), "avg_days_to_close", "neighborhood", k)


SLOWEST_NEIGHBORHOODS_TOP10_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY avg_days_to_close DESC NULLS LAST, neighborhood ASC) AS INTEGER) AS rank, "
    f"neighborhood, avg_days_to_close, total_cases FROM ({RESOLUTION_BY_NEIGHBORHOOD_SQL}) "
    "ORDER BY avg_days_to_close DESC NULLS LAST, neighborhood ASC LIMIT 10"
)


# The resolution-by-neighborhood report in Spark SQL over the view ``cases``.
CASES_VIEW_REPORT = """
SELECT neighborhood,
       CASE WHEN count(d) > 0 THEN
         CAST(sign(sum(d)) * ((20 * abs(sum(d)) + count(d)) div (2 * count(d))) AS DOUBLE) / 10
       END AS avg_days_to_close,
       count(case_id) AS total_cases
FROM (SELECT neighborhood, case_id, datediff(CAST(closed AS DATE), CAST(opened AS DATE)) AS d FROM cases)
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood
ORDER BY avg_days_to_close DESC NULLS LAST, neighborhood
"""


def sql_case_view(spark: SparkSession, root: str) -> DataFrame:
    """Register typed cases as the view ``cases`` and run the report in SQL."""
    typed_cases(spark, root).createOrReplaceTempView(CASES_VIEW)
    return spark.sql(CASES_VIEW_REPORT)


def row_counts(spark: SparkSession, root: str, day: str = MAP_DAY) -> DataFrame:
    """The counts the jobs print: one day's cases, the feature table and each split.

    One aggregation per table, each a single pass with partial counts.
    """
    day_rows = opened_on(typed_cases(spark, root).select("opened"), day).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("day_slice").alias("what"), "rows")
    split = temporal_split(read_feature_table(spark, root).select("features"))
    per_split = split.agg(
        F.count(F.lit(1)).alias("feature_table"),
        F.count_if(F.col("split") == TRAIN).alias(TRAIN),
        F.count_if(F.col("split") == VALIDATION).alias(VALIDATION),
        F.count_if(F.col("split") == TEST).alias(TEST),
    )
    stacked = per_split.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("what"), F.col(n).cast("long").alias("rows"))
                    for n in ("feature_table", TRAIN, VALIDATION, TEST)
                ]
            )
        )
    )
    return day_rows.unionByName(stacked)


ROW_COUNTS_SQL = WITH_TYPED + (
    "SELECT 'day_slice' AS what, count(*) AS rows FROM typed "
    "WHERE opened >= TIMESTAMP '2025-02-10 00:00:00' AND opened < TIMESTAMP '2025-02-11 00:00:00' "
    "UNION ALL SELECT 'feature_table', count(*) FROM feature_rows "
    "UNION ALL SELECT 'train', count(*) FROM feature_rows WHERE TRY_CAST(trunc(features[8]) AS INTEGER) <= 2021 "
    "UNION ALL SELECT 'validation', count(*) FROM feature_rows WHERE TRY_CAST(trunc(features[8]) AS INTEGER) = 2022 "
    "UNION ALL SELECT 'test', count(*) FROM feature_rows WHERE TRY_CAST(trunc(features[8]) AS INTEGER) >= 2023"
)


def export_time(cases: DataFrame):
    """The store's export time as text: the latest load time of any stored row."""
    return cases.agg(F.max("data_loaded_at").cast("string")).first()[0]


def open_case_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open cases per neighborhood and age bucket as of the store's export time."""
    cases = typed_cases(spark, root)
    as_of = export_time(cases)
    return reports.open_case_backlog(cases, F.lit(as_of).cast("timestamp_ntz"))


OPEN_CASE_BACKLOG_SQL = WITH_TYPED + (
    ", aged AS (SELECT neighborhood, case_id, "
    "date_diff('day', opened::DATE, (SELECT max(data_loaded_at) FROM typed)::DATE) AS age "
    "FROM typed WHERE closed IS NULL AND opened IS NOT NULL) "
    "SELECT neighborhood, CASE WHEN age < 0 THEN 'opened after export' WHEN age <= 7 THEN '0-7' "
    "WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' "
    "ELSE 'over 365' END AS age_bucket, count(case_id) AS open_cases FROM aged GROUP BY 1, 2"
)


def agency_resolution_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average days to close per agency and month opened."""
    return reports.agency_resolution_trend(typed_cases(spark, root))


AGENCY_RESOLUTION_TREND_SQL = WITH_TYPED + (
    f"SELECT responsible_agency, CAST(year(opened) AS INTEGER) AS year, CAST(month(opened) AS INTEGER) AS month, "
    f"{half_up_ratio_sql(f'sum({_DAYS})', f'count({_DAYS})')} AS avg_days_to_close, count(case_id) AS total_cases "
    "FROM typed WHERE opened IS NOT NULL AND closed IS NOT NULL GROUP BY 1, 2, 3"
)


def category_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of hours to close per category, which a few
    very long cases cannot skew."""
    return reports.category_resolution_quantiles(typed_cases(spark, root))


CATEGORY_RESOLUTION_QUANTILES_SQL = WITH_TYPED + (
    ", h AS (SELECT category, CAST(date_sub('second', opened, closed) AS DOUBLE) / 3600.0 AS hours "
    "FROM typed WHERE opened IS NOT NULL AND closed IS NOT NULL), "
    "r AS (SELECT category, hours, row_number() OVER (PARTITION BY category ORDER BY hours) AS r, "
    "count(*) OVER (PARTITION BY category) AS n FROM h) "
    "SELECT category, max(hours) FILTER (r = (n + 1) // 2) AS median_hours, "
    "max(hours) FILTER (r = (9 * n + 9) // 10) AS p90_hours, max(n) AS total_cases FROM r GROUP BY category"
)


def closure_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of cases still open after each number of days, per category. Cases that
    are still open count up to the store's last load."""
    cases = typed_cases(spark, root)
    loaded = cases.agg(F.to_date(F.max("data_loaded_at"))).first()[0]
    one_each = upsert.dedupe_store(cases).select("category", "opened", "closed")
    return reports.closure_curve(one_each, F.lit(loaded).cast("date"))


CLOSURE_CURVE_SQL = (
    f"WITH one_each AS ({DEDUPE_STORE_SQL}), typed AS ({TYPED_CASES_SELECT}), "
    "d AS (SELECT category, closed IS NOT NULL AS done, CAST(coalesce(closed, (SELECT max(data_loaded_at) FROM typed)) AS DATE) "
    "- CAST(opened AS DATE) AS days FROM one_each WHERE opened IS NOT NULL), "
    "c AS (SELECT category, CAST(days AS INTEGER) AS days, count(*) AS cases, count(*) FILTER (done) AS closed_cases "
    "FROM d WHERE days >= 0 GROUP BY ALL), "
    "r AS (SELECT *, CAST(sum(cases) OVER (PARTITION BY category ORDER BY days DESC) AS BIGINT) AS at_risk FROM c) "
    "SELECT category, days, at_risk, closed_cases, "
    "product(1.0::DOUBLE - closed_cases / at_risk) OVER (PARTITION BY category ORDER BY days) AS share_open "
    "FROM r WHERE closed_cases > 0"
)

"""Queries over the exported case store.

Every function takes a session and a table root (a folder with one Parquet
dataset per table) and returns a lazy DataFrame. Constants ending in ``_SQL``
state the same result in DuckDB SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.timefmt import calendar_parts as _calendar_parts
from caseflow.functions.timefmt import days_between, elapsed_hours
from caseflow.operators import cleaning, features, keysets, points, profile, upsert
from caseflow.operators.ordering import with_positions
from caseflow.operators.reports import neighborhood_counts as _neighborhood_counts
from caseflow.plans.sql_fragments import WITH_TYPED, parse_time_sql
from caseflow.schema import CASE_COLUMNS, CATEGORICAL_FEATURES, CODE_SUFFIX, MAP_COLUMNS, NUMERIC_CASE_COLUMNS, TIME_COLUMNS
from caseflow.sources.storage import new_run_folder, read_parquet, write_parquet
from caseflow.sources.tables import read_case_documents

MAP_DAY = "2025-02-10"
DEV_ROW_LIMIT = 10_000


def case_documents(spark: SparkSession, root: str) -> DataFrame:
    """The store export as stored, with an explicit schema."""
    return read_case_documents(spark, root)


def typed_cases(spark: SparkSession, root: str) -> DataFrame:
    """The typed case table: store rows with the five times parsed."""
    return cleaning.type_cases(read_case_documents(spark, root))


def scan_case_documents(spark: SparkSession, root: str) -> DataFrame:
    """The exported store as stored, times still text."""
    return case_documents(spark, root)


SCAN_CASE_DOCUMENTS_SQL = "SELECT * FROM service_requests"


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """case_id and the five parsed times of every stored row."""
    return cleaning.parsed_times(read_case_documents(spark, root))


PARSE_TIMESTAMPS_SQL = (
    "SELECT case_id, "
    + ", ".join(f"{parse_time_sql(c)} AS {c}" for c in ["opened", "closed", "updated", "data_as_of", "data_loaded_at"])
    + " FROM service_requests"
)


def days_to_close(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days from open date to close date per stored row."""
    return typed_cases(spark, root).select("case_id", days_between("opened", "closed").alias("days"))


DAYS_TO_CLOSE_SQL = WITH_TYPED + (
    "SELECT case_id, CAST(date_diff('day', opened::DATE, closed::DATE) AS INTEGER) AS days FROM typed"
)


def resolution_hours(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed wall-clock hours from open to close per stored row."""
    return typed_cases(spark, root).select(
        "case_id", elapsed_hours("opened", "closed").alias("resolution_hours")
    )


RESOLUTION_HOURS_SQL = WITH_TYPED + (
    "SELECT case_id, CAST(date_sub('second', opened, closed) AS DOUBLE) / 3600.0 AS resolution_hours FROM typed"
)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day of week (1 = Sunday), month and year of each open time."""
    parts = _calendar_parts("opened")
    return typed_cases(spark, root).select("case_id", *[v.alias(k) for k, v in parts.items()])


CALENDAR_PARTS_SQL = WITH_TYPED + (
    "SELECT case_id, CAST(hour(opened) AS INTEGER) AS hour_of_day, "
    "CAST(dayofweek(opened) + 1 AS INTEGER) AS day_of_week, "
    "CAST(month(opened) AS INTEGER) AS month, CAST(year(opened) AS INTEGER) AS year FROM typed"
)


def require_present(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows that have a neighborhood."""
    return cleaning.require_present(typed_cases(spark, root), ["neighborhood"])


REQUIRE_PRESENT_SQL = WITH_TYPED + "SELECT * FROM typed WHERE neighborhood IS NOT NULL"


def complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows complete in the six map columns."""
    return cleaning.complete_rows(typed_cases(spark, root), MAP_COLUMNS).select("case_id", *MAP_COLUMNS)


COMPLETE_ROWS_SQL = WITH_TYPED + (
    "SELECT case_id, opened, closed, latitude, longitude, category, neighborhood FROM typed "
    "WHERE opened IS NOT NULL AND closed IS NOT NULL AND category IS NOT NULL AND neighborhood IS NOT NULL "
    "AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"
)


def resolved_only(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a positive resolution time, with that time."""
    return cleaning.resolved_only(typed_cases(spark, root)).select("case_id", "resolution_hours")


RESOLVED_ONLY_SQL = WITH_TYPED + (
    "SELECT case_id, CAST(date_sub('second', opened, closed) AS DOUBLE) / 3600.0 AS resolution_hours "
    "FROM typed WHERE date_sub('second', opened, closed) > 0"
)


def drop_non_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows without identifier, free-text and outcome columns."""
    return cleaning.drop_non_features(typed_cases(spark, root))


DROP_NON_FEATURES_SQL = (
    "SELECT case_id, responsible_agency, category, request_type, request_details, street, "
    "supervisor_district, neighborhood, analysis_neighborhood, police_district, latitude, longitude, "
    "source, bos_2012 FROM service_requests"
)


FILL_DEFAULT_COLUMNS = [
    "case_id",
    "street",
    "neighborhood",
    "analysis_neighborhood",
    "police_district",
    "source",
    "request_details",
    "supervisor_district",
    "bos_2012",
    "latitude",
    "longitude",
]


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The ten filled columns after the feature job's defaults."""
    return cleaning.fill_defaults(typed_cases(spark, root)).select(*FILL_DEFAULT_COLUMNS)


FILL_DEFAULTS_SQL = (
    "SELECT case_id, coalesce(street, 'Unknown') AS street, coalesce(neighborhood, 'Unknown') AS neighborhood, "
    "coalesce(analysis_neighborhood, 'Unknown') AS analysis_neighborhood, "
    "coalesce(police_district, 'Unknown') AS police_district, coalesce(source, 'Unknown') AS source, "
    "coalesce(request_details, 'Unknown') AS request_details, "
    "CASE WHEN supervisor_district IS NULL OR isnan(supervisor_district) THEN 0.0 ELSE supervisor_district END AS supervisor_district, "
    "CASE WHEN bos_2012 IS NULL OR isnan(bos_2012) THEN 0.0 ELSE bos_2012 END AS bos_2012, "
    "CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude, "
    "CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude "
    "FROM service_requests"
)


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Stored cases numbered newest first by parsed open time, then case_id,
    then updated (nulls last). Positions come from a distributed sort."""
    order = [F.desc_nulls_last("opened"), F.asc("case_id"), F.desc_nulls_last("updated")]
    cases = typed_cases(spark, root).select("case_id", "opened", "updated")
    ranked = with_positions(cases, order)
    return ranked.select("position", "case_id", "opened", "updated")


NEWEST_FIRST_SQL = WITH_TYPED + (
    "SELECT CAST(row_number() OVER (ORDER BY opened DESC NULLS LAST, case_id ASC, updated DESC NULLS LAST) AS BIGINT) "
    "AS position, case_id, opened, updated FROM typed"
)


def limit_rows(spark: SparkSession, root: str, limit: int = DEV_ROW_LIMIT) -> DataFrame:
    """The first ``limit`` typed rows by case_id, then updated (nulls first)."""
    cases = typed_cases(spark, root).select("case_id", "opened", "updated", "status")
    return cases.orderBy(F.asc("case_id"), F.asc_nulls_first("updated")).limit(limit)


LIMIT_ROWS_SQL = WITH_TYPED + (
    "SELECT case_id, opened, updated, status FROM typed ORDER BY case_id, updated ASC NULLS FIRST LIMIT 10000"
)


def store_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by more than one stored document: copies and distinct versions.

    Keys with copies are found from the key column alone (a hash aggregate on
    a long); only those keys' documents are then grouped by their full content,
    so wide rows move only for duplicated keys.
    """
    docs = read_case_documents(spark, root)
    repeated = docs.groupBy("case_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    dup_docs = keysets.keep_keys(docs, repeated.select("case_id"))
    versions = (
        dup_docs.groupBy(*docs.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("case_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return repeated.join(versions, "case_id").select("case_id", "copies", "versions")


STORE_DUPLICATE_KEYS_SQL = (
    "SELECT case_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM ("
    " SELECT case_id, count(*) AS n FROM service_requests GROUP BY "
    + ", ".join(CASE_COLUMNS)
    + ") GROUP BY case_id HAVING sum(n) > 1"
)


def dedupe_store(spark: SparkSession, root: str) -> DataFrame:
    """The exported store reduced to one typed row per case key."""
    return upsert.dedupe_store(typed_cases(spark, root))


def neighborhood_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents per neighborhood, missing ones as one group."""
    return _neighborhood_counts(read_case_documents(spark, root).select("neighborhood"))


NEIGHBORHOOD_COUNTS_SQL = (
    "SELECT neighborhood, count(*) AS count FROM service_requests GROUP BY neighborhood ORDER BY count DESC"
)


def cases_on_day(spark: SparkSession, root: str, day: str = MAP_DAY) -> DataFrame:
    """The six map columns of the cases opened on the map day."""
    return points.cases_on_day(typed_cases(spark, root), day)


CASES_ON_DAY_SQL = WITH_TYPED + (
    "SELECT opened, closed, latitude, longitude, category, neighborhood FROM typed "
    "WHERE opened >= TIMESTAMP '2025-02-10 00:00:00' AND opened < TIMESTAMP '2025-02-11 00:00:00'"
)


def map_points(spark: SparkSession, root: str) -> DataFrame:
    """One map marker per complete case: coordinates and an escaped popup."""
    return points.map_points(typed_cases(spark, root))


def _escape_sql(col: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({col}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
        f"'\"', '&quot;'), '''', '&#39;')"
    )


MAP_POINTS_SQL = WITH_TYPED + (
    "SELECT case_id, latitude, longitude, '<b>' || "
    + _escape_sql("category")
    + " || '</b><br>' || "
    + _escape_sql("neighborhood")
    + " || '<br>' || strftime(opened, '%Y-%m-%d %H:%M:%S') || '<br>' || strftime(closed, '%Y-%m-%d %H:%M:%S') AS popup "
    "FROM typed WHERE opened IS NOT NULL AND closed IS NOT NULL AND category IS NOT NULL AND neighborhood IS NOT NULL "
    "AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"
)


def scatter_points(spark: SparkSession, root: str, day: str = MAP_DAY) -> DataFrame:
    """Coordinates of the cases opened on the map day."""
    return points.scatter_points(typed_cases(spark, root), day)


SCATTER_POINTS_SQL = WITH_TYPED + (
    "SELECT latitude, longitude FROM typed "
    "WHERE opened >= TIMESTAMP '2025-02-10 00:00:00' AND opened < TIMESTAMP '2025-02-11 00:00:00' "
    "AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"
)


def _filled(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_defaults(typed_cases(spark, root))


def written_codes(rows: DataFrame, job: str) -> DataFrame:
    """Fit the code table on ``rows``, write it to a run folder and read it back.

    The table is small (one row per label); reading it back means the six
    code joins broadcast a stored table instead of refitting it six times.
    """
    spark = rows.sparkSession
    path = f"{new_run_folder(spark, job)}/codes"
    write_parquet(features.fit_codes(rows), path)
    return read_parquet(spark, path)


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Six category codes per stored row, fitted on all filled store rows."""
    rows = _filled(spark, root)
    coded = features.apply_codes(rows, written_codes(rows, "index_categories"))
    return coded.select("case_id", *[c + CODE_SUFFIX for c in CATEGORICAL_FEATURES])


def category_code_map(spark: SparkSession, root: str) -> DataFrame:
    """The fitted code table behind ``index_categories``."""
    return features.fit_codes(_filled(spark, root))


def code_map_sql(source: str) -> str:
    """DuckDB SQL of the code table fitted on the relation ``source``."""
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS label FROM {source}" for c in CATEGORICAL_FEATURES
    )
    return (
        "SELECT \"column\", label, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, label) - 1 "
        f"AS DOUBLE) AS code, count(*) AS rows FROM ({parts}) WHERE label IS NOT NULL GROUP BY \"column\", label"
    )


CATEGORY_CODE_MAP_SQL = (
    WITH_TYPED
    + ", filled AS (SELECT case_id, responsible_agency, category, request_type, "
    "coalesce(neighborhood, 'Unknown') AS neighborhood, coalesce(police_district, 'Unknown') AS police_district, "
    "coalesce(source, 'Unknown') AS source FROM typed)\n"
    + code_map_sql("filled")
)


def _code_of(col: str, alias: str) -> str:
    return (
        f"coalesce({alias}.code, (SELECT CAST(count(*) AS DOUBLE) FROM codes WHERE \"column\" = '{col}')) "
        f"AS {col}{CODE_SUFFIX}"
    )


INDEX_CATEGORIES_SQL = (
    WITH_TYPED
    + ", filled AS (SELECT case_id, responsible_agency, category, request_type, "
    "coalesce(neighborhood, 'Unknown') AS neighborhood, coalesce(police_district, 'Unknown') AS police_district, "
    "coalesce(source, 'Unknown') AS source FROM typed), "
    f"codes AS ({code_map_sql('filled')}) "
    "SELECT f.case_id, "
    + ", ".join(_code_of(c, f"c{i}") for i, c in enumerate(CATEGORICAL_FEATURES))
    + " FROM filled f "
    + " ".join(
        f"LEFT JOIN codes c{i} ON c{i}.\"column\" = '{c}' AND c{i}.label = f.{c}"
        for i, c in enumerate(CATEGORICAL_FEATURES)
    )
)


def _nan_if_null(expr: str) -> str:
    return f"coalesce(CAST({expr} AS DOUBLE), 'NaN'::DOUBLE)"


# The 14-slot array of every typed row, unfilled, codes fitted on all rows;
# null slots are NaN.
ASSEMBLE_FEATURES_SQL = (
    WITH_TYPED
    + f", codes AS ({code_map_sql('typed')}) "
    "SELECT t.case_id, ["
    + ", ".join(
        _nan_if_null(e)
        for e in (
            "t.latitude",
            "t.longitude",
            "t.supervisor_district",
            "t.bos_2012",
            "hour(t.opened)",
            "dayofweek(t.opened) + 1",
            "month(t.opened)",
            "year(t.opened)",
        )
    )
    + ", "
    + ", ".join(_code_of(c, f"c{i}").replace(f" AS {c}{CODE_SUFFIX}", "") for i, c in enumerate(CATEGORICAL_FEATURES))
    + "] AS features FROM typed t "
    + " ".join(
        f"LEFT JOIN codes c{i} ON c{i}.\"column\" = '{c}' AND c{i}.label = t.{c}"
        for i, c in enumerate(CATEGORICAL_FEATURES)
    )
)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14-slot array of every stored row, unfilled, codes fitted on them."""
    cases = typed_cases(spark, root)
    return features.assemble_features(cases, written_codes(cases, "assemble_features"))


def store_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values, unreadable times and the most frequent value of every
    column of the export, to see what changed before reports run on it."""
    return profile.column_profile(case_documents(spark, root), TIME_COLUMNS)


def _column_profile_sql(col: str) -> str:
    is_text = col not in ("case_id", *NUMERIC_CASE_COLUMNS)
    # Adding 0 turns -0 into 0.
    value = col if is_text else f"{col} + 0"
    unparsed = f"(SELECT count(*) FROM service_requests WHERE {col} IS NOT NULL AND {parse_time_sql(col)} IS NULL)"
    top = "(SELECT v FROM c WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1)"
    return (
        f"(WITH c AS (SELECT {value} AS v, count(*) AS n FROM service_requests GROUP BY 1) SELECT '{col}' AS column_name, "
        "CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls, count(v) AS distinct_values, "
        f"{unparsed if col in TIME_COLUMNS else 'NULL::BIGINT'} AS unparsed, "
        f"{top if is_text else 'NULL::VARCHAR'} AS top_value, "
        "coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count FROM c)"
    )


STORE_PROFILE_SQL = " UNION ALL ".join(_column_profile_sql(c) for c in CASE_COLUMNS)

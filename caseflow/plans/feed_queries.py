"""Queries over the landed change feed and its upsert into the case store.

Every function takes a session and a table root and returns a DataFrame.
``_SQL`` constants state the result in DuckDB SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import feed, keysets, upsert
from caseflow.plans.sql_fragments import WITH_TYPED, parse_time_sql
from caseflow.schema import CASE_COLUMNS, FEED_FIELDS, JSON_COLUMNS
from caseflow.plans.store_queries import typed_cases
from caseflow.sources.storage import new_run_folder, read_parquet, write_parquet
from caseflow.sources.tables import FEED_TABLE, read_feed_lines, stored_rows

AS_OF = "2027-01-06"
LOOKBACK_DAYS = 2


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line, conformed, with the first check it fails."""
    return feed.classify_lines(read_feed_lines(spark, root))


def stage_classified(lines: DataFrame, path: str) -> DataFrame:
    """Classify landed lines once and keep the result as a written table.

    Every later step (counts, rejects, the fold, the touched keys) reads the
    staged table instead of parsing the bodies again, and a lost executor
    recomputes nothing upstream of it.
    """
    write_parquet(feed.classify_lines(lines), path)
    return read_parquet(lines.sparkSession, path)


def valid_changes(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed lines, conformed to the case schema, re-deliveries kept."""
    return feed.valid_changes(classified_lines(spark, root))


def scan_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON objects under the feed's own field names, as text."""
    return feed.feed_fields(read_feed_lines(spark, root))


def conform_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records renamed to store names and typed, with the extra fields."""
    return feed.conform_feed(read_feed_lines(spark, root))


def changed_since(spark: SparkSession, root: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Valid changes updated at or after the as-of day minus the lookback."""
    recent = feed.changed_since(valid_changes(spark, root), as_of, lookback_days)
    return recent.select("record_id", "case_id", "updated")


def feed_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine the lines that cannot be applied, with their reason, and
    return the quarantine as written."""
    path = quarantine or new_run_folder(spark, "feed_rejects")
    write_parquet(feed.rejected_lines(classified_lines(spark, root)), path)
    return read_parquet(spark, path)


def latest_change_per_case(spark: SparkSession, root: str) -> DataFrame:
    """Each case's winning feed record and its number of records."""
    return feed.latest_change_per_case(valid_changes(spark, root))


def upsert_cases(spark: SparkSession, root: str) -> DataFrame:
    """The store, reduced to one row per key, after upserting every valid line."""
    classified = stage_classified(read_feed_lines(spark, root), f"{new_run_folder(spark, 'upsert_cases')}/classified")
    return upsert.upsert_cases(typed_cases(spark, root), feed.valid_changes(classified))


def line_counts(classified: DataFrame) -> tuple[int, int]:
    """(valid, rejected) line counts: one small aggregation."""
    row = classified.agg(
        F.count_if(F.col("reason").isNull()).alias("ok"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
    ).first()
    return int(row["ok"]), int(row["bad"])


def upsert_audit(spark: SparkSession, root: str) -> DataFrame:
    """Received, rejected, matched, modified and inserted counts of the upsert."""
    staged = new_run_folder(spark, "upsert_audit")
    classified = stage_classified(read_feed_lines(spark, root), f"{staged}/classified")
    received, rejected = line_counts(classified)
    folded = upsert.touched_fold(typed_cases(spark, root), feed.valid_changes(classified), received)
    return upsert.upsert_audit(folded, received, rejected)


def inserted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of valid lines that the store does not hold, with their first landing.

    The feed's key set is small next to the store: store keys are matched
    against it where they lie, and only the matched keys (at most the feed's)
    are used to drop known keys.
    """
    changes = valid_changes(spark, root).groupBy("case_id").agg(F.min("landed_at").alias("first_landed_at"))
    stored = typed_cases(spark, root).select("case_id")
    # The feed has no more distinct keys than lines.
    bound = stored_rows(spark, root, FEED_TABLE)
    known = keysets.keep_keys(stored, changes.select("case_id"), bound=bound).distinct()
    return keysets.drop_keys(changes, known, bound=bound)


# Valid feed lines in DuckDB: JSON objects with a 1-18 digit key and a parseable
# updated time.
_PARSED_LINES = (
    "SELECT record_id, landed_at, source_file, body, "
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj FROM feed_records"
)
_FIELDS = (
    f"SELECT *, CASE WHEN is_obj THEN json_extract_string(body, '$.service_request_id') END AS raw_key, "
    f"CASE WHEN is_obj THEN json_extract_string(body, '$.updated_datetime') END AS raw_updated, "
    f"CASE WHEN is_obj THEN json_extract_string(body, '$.status_description') END AS status "
    f"FROM ({_PARSED_LINES})"
)
_CHECKED = (
    "SELECT *, CASE WHEN regexp_full_match(raw_key, '\\s*[0-9]{1,18}\\s*') THEN CAST(trim(raw_key, ' \t\n\r\f\v') AS BIGINT) END AS case_id, "
    f"{parse_time_sql('raw_updated')} AS updated FROM ({_FIELDS})"
)
_CLASSIFIED = (
    "SELECT *, CASE WHEN NOT is_obj THEN 'bad_json' WHEN case_id IS NULL THEN 'bad_key' "
    f"WHEN updated IS NULL THEN 'bad_updated' END AS reason FROM ({_CHECKED})"
)
VALID_FEED_SQL = f"SELECT * FROM ({_CLASSIFIED}) WHERE reason IS NULL"

FEED_REJECTS_SQL = (
    f"SELECT record_id, landed_at, source_file, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL"
)

CHANGED_SINCE_SQL = (
    f"SELECT record_id, case_id, updated FROM ({VALID_FEED_SQL}) WHERE updated >= TIMESTAMP '2027-01-04 00:00:00'"
)

LATEST_CHANGE_PER_CASE_SQL = (
    "SELECT case_id, record_id, updated, status, records FROM ("
    "SELECT case_id, record_id, updated, status, count(*) OVER (PARTITION BY case_id) AS records, "
    "row_number() OVER (PARTITION BY case_id ORDER BY updated DESC, body DESC, record_id ASC) AS rn "
    f"FROM ({VALID_FEED_SQL})) WHERE rn = 1"
)

INSERTED_KEYS_SQL = (
    f"SELECT case_id, min(landed_at) AS first_landed_at FROM ({VALID_FEED_SQL}) "
    "WHERE case_id NOT IN (SELECT case_id FROM service_requests) GROUP BY case_id"
)


def _feed_text(field: str) -> str:
    return f"json_extract_string(body, '$.{field}')"


def _feed_number(field: str) -> str:
    raw = _feed_text(field)
    return (
        f"CASE WHEN regexp_full_match({raw}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({raw} AS DOUBLE) END"
    )


# Valid feed lines with the 25 typed case columns, in DuckDB.
CONFORMED_VALID_FEED_SQL = (
    "SELECT record_id, landed_at, body, case_id, "
    f"{parse_time_sql(_feed_text('requested_datetime'))} AS opened, "
    f"{parse_time_sql(_feed_text('closed_date'))} AS closed, updated, "
    f"{_feed_text('status_description')} AS status, {_feed_text('status_notes')} AS status_notes, "
    f"{_feed_text('agency_responsible')} AS responsible_agency, {_feed_text('service_name')} AS category, "
    f"{_feed_text('service_subtype')} AS request_type, {_feed_text('service_details')} AS request_details, "
    f"{_feed_text('address')} AS address, {_feed_text('street')} AS street, "
    f"{_feed_number('supervisor_district')} AS supervisor_district, "
    f"{_feed_text('neighborhoods_sffind_boundaries')} AS neighborhood, "
    f"{_feed_text('analysis_neighborhood')} AS analysis_neighborhood, "
    f"{_feed_text('police_district')} AS police_district, "
    f"{_feed_number('lat')} AS latitude, {_feed_number('long')} AS longitude, "
    f"{_feed_text('point')} AS point, {_feed_text('point_geom')} AS point_geom, {_feed_text('source')} AS source, "
    f"{parse_time_sql(_feed_text('data_as_of'))} AS data_as_of, "
    f"{parse_time_sql(_feed_text('data_loaded_at'))} AS data_loaded_at, "
    f"{_feed_text('media_url')} AS media_url, {_feed_number('BOS_2012')} AS bos_2012 "
    f"FROM ({VALID_FEED_SQL})"
)

_PAYLOAD_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in CASE_COLUMNS if c != "case_id")


def winner_sql(candidates: str, key: str = "case_id") -> str:
    """DuckDB SQL keeping, per ``key``, the greatest row of ``candidates``."""
    return (
        f"SELECT {', '.join(CASE_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY updated DESC NULLS LAST, src DESC, body DESC NULLS LAST, {_PAYLOAD_ORDER}) AS rn "
        f"FROM ({candidates})) WHERE rn = 1"
    )


DEDUPE_STORE_SQL = WITH_TYPED + winner_sql(
    f"SELECT {', '.join(CASE_COLUMNS)}, 0 AS src, NULL::VARCHAR AS body FROM typed"
)

UPSERT_CASES_SQL = WITH_TYPED + winner_sql(
    f"SELECT {', '.join(CASE_COLUMNS)}, 0 AS src, NULL::VARCHAR AS body FROM typed UNION ALL "
    f"SELECT {', '.join(CASE_COLUMNS)}, 1 AS src, body FROM ({CONFORMED_VALID_FEED_SQL})"
)


SCAN_CHANGE_FEED_SQL = (
    "SELECT record_id, landed_at, "
    + ", ".join(f"{_feed_text(f)} AS \"{f}\"" for f in FEED_FIELDS)
    + f" FROM ({_PARSED_LINES}) WHERE is_obj"
)


def _json_cmp(col: str) -> str:
    return f"CASE WHEN json_valid({col}) THEN CAST(json({col}) AS VARCHAR) ELSE {col} END"


def _differs_sql(a: str, b: str) -> str:
    parts = []
    for c in CASE_COLUMNS:
        if c == "case_id":
            continue
        if c in JSON_COLUMNS:
            parts.append(f"{_json_cmp(f'{a}.{c}')} IS DISTINCT FROM {_json_cmp(f'{b}.{c}')}")
        else:
            parts.append(f"{a}.{c} IS DISTINCT FROM {b}.{c}")
    return "(" + " OR ".join(parts) + ")"


UPSERT_AUDIT_SQL = (
    f"WITH stored AS ({DEDUPE_STORE_SQL}), after AS ({UPSERT_CASES_SQL}), "
    f"keys AS (SELECT DISTINCT case_id FROM ({VALID_FEED_SQL})) "
    f"SELECT (SELECT count(*) FROM ({VALID_FEED_SQL})) AS received, "
    f"(SELECT count(*) FROM ({FEED_REJECTS_SQL})) AS rejected, "
    "count(s.case_id) AS matched, "
    f"count(*) FILTER (WHERE s.case_id IS NOT NULL AND {_differs_sql('s', 'a')}) AS modified, "
    "count(*) FILTER (WHERE s.case_id IS NULL) AS inserted "
    "FROM keys k LEFT JOIN stored s ON s.case_id = k.case_id JOIN after a ON a.case_id = k.case_id"
)


def feed_lag(spark: SparkSession, root: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """How late valid feed lines land, per landing day, and how many a daily
    ingest with the lookback would drop."""
    return feed.feed_lag(valid_changes(spark, root), lookback_days)


FEED_LAG_SQL = (
    "SELECT CAST(landed_at AS DATE) AS landed_day, count(*) AS valid_lines, "
    "min(CAST(date_sub('second', updated, landed_at) AS DOUBLE) / 3600.0) AS min_lag_hours, "
    "max(CAST(date_sub('second', updated, landed_at) AS DOUBLE) / 3600.0) AS max_lag_hours, "
    "count(*) FILTER (WHERE updated < CAST(CAST(landed_at AS DATE) - INTERVAL 2 DAY AS TIMESTAMP)) AS outside_lookback "
    f"FROM ({VALID_FEED_SQL}) GROUP BY 1"
)

"""Queries over the places of all cases: map tiles and problems that return.

Every function takes a session and a table root; ``_SQL`` constants state the same
result in DuckDB SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import places, upsert
from caseflow.plans.feed_queries import DEDUPE_STORE_SQL
from caseflow.plans.sql_fragments import TYPED_CASES_SELECT
from caseflow.plans.store_queries import typed_cases
from caseflow.sources.storage import new_run_folder, read_parquet, write_parquet


def history_map(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Case counts per map tile and zoom level over the whole history, written to ``out/tiles``."""
    path = (out or new_run_folder(spark, "history_map")).rstrip("/")
    write_parquet(places.map_tiles(upsert.dedupe_store(typed_cases(spark, root))), f"{path}/tiles")
    return read_parquet(spark, f"{path}/tiles")


HISTORY_MAP_SQL = (
    f"WITH one_each AS ({DEDUPE_STORE_SQL}), "
    "p AS (SELECT z AS zoom, closed, category, CAST(floor((longitude + 180) / 360 * (1 << z)) AS INTEGER) AS x, "
    "CAST(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * (1 << z)) AS INTEGER) AS y "
    "FROM one_each, (SELECT CAST(unnest(range(10, 17)) AS INTEGER) AS z) "
    "WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180), "
    "c AS (SELECT zoom, x, y, category, count(*) AS n, count(*) FILTER (closed IS NULL) AS o FROM p GROUP BY ALL) "
    "SELECT zoom, x, y, CAST(sum(n) AS BIGINT) AS cases, CAST(sum(o) AS BIGINT) AS open_cases, "
    "first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS main_category FROM c GROUP BY zoom, x, y"
)


def recurring_problems(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how many closed cases were followed by another one at the same spot
    within 90 days. Cases closed in the last 90 days before the store's last load are too
    recent to tell."""
    cases = typed_cases(spark, root)
    loaded = cases.agg(F.max("data_loaded_at").cast("string")).first()[0]
    path = new_run_folder(spark, "recurring_problems")
    write_parquet(places.placed_cases(upsert.dedupe_store(cases)), path)
    return places.recurring_problems(read_parquet(spark, path), F.lit(loaded).cast("timestamp_ntz"))


RECURRING_PROBLEMS_SQL = (
    f"WITH one_each AS ({DEDUPE_STORE_SQL}), typed AS ({TYPED_CASES_SELECT}), "
    "p AS (SELECT case_id, category, opened, closed, radians(latitude) AS lat, radians(longitude) AS lon FROM one_each "
    "WHERE opened IS NOT NULL AND category IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
    "AND NOT (latitude = 0 AND longitude = 0)), "
    "counted AS (SELECT * FROM p WHERE closed >= opened "
    "AND closed + INTERVAL 90 DAY <= (SELECT max(data_loaded_at) FROM typed)), "
    "again AS (SELECT DISTINCT a.case_id FROM counted a JOIN p b ON a.category = b.category AND a.case_id <> b.case_id "
    "AND b.opened >= a.closed AND b.opened <= a.closed + INTERVAL 90 DAY "
    "AND 2 * 6371000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 "
    "+ cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 100) "
    "SELECT category, count(*) AS closed_cases, count(g.case_id) AS recurring_cases, "
    "count(g.case_id) / count(*) AS recurring_share FROM counted c LEFT JOIN again g USING (case_id) GROUP BY category"
)

"""One day's cases as map points.

The day filter is a half-open range on the parsed open time, so on a typed
table it reaches the Parquet scan as a pushed filter and row groups outside the
day are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import html_escape, is_missing
from caseflow.functions.timefmt import day_range
from caseflow.operators.cleaning import complete_rows
from caseflow.schema import MAP_COLUMNS

# Characters of yyyy-MM-dd HH:mm:ss, how a zone-less time is written as text.
POPUP_TIME_LENGTH = 19


def opened_on(cases: DataFrame, day: str) -> DataFrame:
    """Cases whose open time is at or after ``day``'s midnight and before the next."""
    start, end = day_range(day)
    return cases.filter((F.col("opened") >= start) & (F.col("opened") < end))


def cases_on_day(cases: DataFrame, day: str) -> DataFrame:
    """The six map columns of the cases opened on ``day``."""
    return opened_on(cases, day).select(*MAP_COLUMNS)


def popup_html() -> F.Column:
    """``<b>category</b><br>neighborhood<br>opened<br>closed`` with the text escaped."""
    return F.concat(
        F.lit("<b>"),
        html_escape("category"),
        F.lit("</b><br>"),
        html_escape("neighborhood"),
        F.lit("<br>"),
        F.substring(F.col("opened").cast("string"), 1, POPUP_TIME_LENGTH),
        F.lit("<br>"),
        F.substring(F.col("closed").cast("string"), 1, POPUP_TIME_LENGTH),
    )


def map_points(cases: DataFrame, keep_key: bool = True) -> DataFrame:
    """One marker per case complete in the six map columns: latitude,
    longitude and an escaped HTML popup. Open cases never appear."""
    complete = complete_rows(cases, MAP_COLUMNS)
    key = ["case_id"] if keep_key else []
    return complete.select(*key, "latitude", "longitude", popup_html().alias("popup"))


def scatter_points(cases: DataFrame, day: str) -> DataFrame:
    """Bare coordinates of the cases opened on ``day`` that have both."""
    on_day = opened_on(cases, day)
    return on_day.filter(~is_missing("latitude") & ~is_missing("longitude")).select(
        "latitude", "longitude"
    )

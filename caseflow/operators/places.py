"""Where cases happen: map tiles of the whole history, and problems that return.

Both work on one row per case and reduce the rows of a place before anything
compares places, so a corner that holds a large share of all cases costs one row
per tile, or one per period, from the first shuffle on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Web-map tiles: the zoom levels drawn, and the latitudes the projection covers.
ZOOMS = range(10, 17)
MAX_LATITUDE = 85.0

EARTH_RADIUS_M = 6_371_000.0
NEAR_M = 100.0
RETURN_DAYS = 90

# Cubes of this side are under 100 m across, so all their points are near each other.
_CUBE_M = 57.0
# Cubes of this side meet the 100 m around a point in at most two per axis.
_WIDE_M = 200.0


def map_tiles(cases: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Cases per web-map tile and zoom level.

    One row per ``zoom``, ``x`` and ``y`` with a case: ``cases``, ``open_cases`` (no
    close time) and ``main_category``, the most frequent one that is not null, ties to
    the first in code-point order. Rows without coordinates, or outside the map, are
    left out. Tiles of the deepest level are counted from the cases; all others are
    sums over those counts.
    """
    deepest = max(zooms)
    side = float(1 << deepest)
    lat = F.radians("latitude")
    down = (F.lit(1.0) - F.log(F.tan(lat) + F.lit(1.0) / F.cos(lat)) / F.lit(math.pi)) / F.lit(2.0)
    across = (F.col("longitude") + F.lit(180.0)) / F.lit(360.0)
    tile = lambda share: F.least(F.floor(share * F.lit(side)), F.lit(int(side) - 1)).cast("int")
    on_map = F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE) & (
        (F.col("longitude") >= -180.0) & (F.col("longitude") < 180.0)
    )
    counted = (
        cases.filter(on_map)
        .select(tile(across).alias("x"), tile(down).alias("y"), "category", F.col("closed").isNull().alias("is_open"))
        .groupBy("x", "y", "category")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if("is_open").alias("open_cases"))
    )
    levels = F.array(
        *[
            F.struct(
                F.lit(z).alias("zoom"),
                F.shiftright("x", deepest - z).alias("tile_x"),
                F.shiftright("y", deepest - z).alias("tile_y"),
            )
            for z in zooms
        ]
    )
    per_category = (
        counted.select(F.inline(levels), "category", "cases", "open_cases")
        .groupBy("zoom", F.col("tile_x").alias("x"), F.col("tile_y").alias("y"), "category")
        .agg(F.sum("cases").alias("cases"), F.sum("open_cases").alias("open_cases"))
    )
    most_first = F.when(F.col("category").isNotNull(), F.struct(-F.col("cases"), F.col("category").alias("category")))
    return per_category.groupBy("zoom", "x", "y").agg(
        F.sum("cases").alias("cases"),
        F.sum("open_cases").alias("open_cases"),
        F.min(most_first)["category"].alias("main_category"),
    )


def _position() -> dict[str, Column]:
    """Metres from the earth's centre along three axes: no seam at the poles or the date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {
        "px": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "py": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "pz": F.sin(lat) * EARTH_RADIUS_M,
    }


def _cube(side: float, shift: tuple[float, float, float] = (0.0, 0.0, 0.0)) -> Column:
    return F.struct(
        *[F.floor((F.col(p) + F.lit(s)) / F.lit(side)).alias(p) for p, s in zip(("px", "py", "pz"), shift)]
    )


def _metres(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance of two points."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    h = half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) ** 2
    return F.asin(F.least(F.sqrt(h), F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def _period(time: str) -> Column:
    """Number of the 90-day period that a time lies in, counted from midnight to midnight."""
    return F.floor(F.unix_date(F.to_date(time)) / F.lit(RETURN_DAYS)).cast("int")


def _openings(cases: DataFrame, place: list[str]) -> DataFrame:
    """What a place knows about reported problems, one row per category, place and ``period``:
    the ``latest`` opening of that period with the number of cases opened just then, and
    the first opening of the period after it, ``following``."""
    known = (
        cases.groupBy("category", *place, "opened")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("category", *place, _period("opened").alias("p"))
        .agg(F.max(F.struct("opened", "n")).alias("last"), F.min("opened").alias("first"))
    )
    none = F.lit(None)
    views = F.array(
        F.struct(F.col("p").alias("period"), F.col("last").alias("latest"), none.cast("timestamp_ntz").alias("following")),
        F.struct((F.col("p") - 1).alias("period"), none.alias("latest"), F.col("first").alias("following")),
    )
    return (
        known.select("category", *place, F.inline(views))
        .groupBy("category", *place, "period")
        .agg(F.max("latest").alias("latest"), F.min("following").alias("following"))
    )


def _returned(own: Column) -> Column:
    """True when a place's openings hold one from ``closed`` to 90 days later.

    A period is as long as the wait, so the wait covers the rest of one period and the
    start of the next. ``own`` is the number of openings at ``closed`` that are the case
    itself.
    """
    in_period = (F.col("latest.opened") > F.col("closed")) | (
        (F.col("latest.opened") == F.col("closed")) & (F.col("latest.n") > own)
    )
    in_next = F.col("following") <= F.col("closed") + F.expr(f"INTERVAL {RETURN_DAYS} DAY")
    return F.coalesce(in_period, F.lit(False)) | F.coalesce(in_next, F.lit(False))


def placed_cases(cases: DataFrame) -> DataFrame:
    """Cases with an open time, a category and usable coordinates: five columns and the key."""
    usable = (
        F.col("opened").isNotNull()
        & F.col("category").isNotNull()
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return cases.filter(usable).select("case_id", "category", "opened", "closed", "latitude", "longitude")


def recurring_problems(placed: DataFrame, as_of: Column) -> DataFrame:
    """Per category, how many closed cases were followed by another one nearby.

    ``placed`` holds one row per case (see ``placed_cases``) and is read several times,
    so pass a written table. A case counts if it closed at or after its opening and at
    least 90 days before ``as_of``. It recurs if another case of its category was opened
    within 90 days of its closing and 100 m of its place.

    Space is cut into cubes whose points are all near each other. A cube's earliest and
    latest openings per period settle most cases without comparing any two. Only cases
    without a successor in their own cube are compared with the places around it,
    and each place has one row per period there, however many cases it holds.
    """
    located = placed.withColumns(_position()).withColumn("cube", _cube(_CUBE_M))
    waited = F.col("closed") + F.expr(f"INTERVAL {RETURN_DAYS} DAY") <= as_of
    counted = located.filter((F.col("closed") >= F.col("opened")) & waited).withColumn("period", _period("closed"))

    # A case opened and closed at once is among its own cube's openings.
    itself = F.when(F.col("opened") == F.col("closed"), 1).otherwise(0)
    judged = counted.join(_openings(located, ["cube"]), ["category", "cube", "period"], "left").withColumn(
        "recurs", _returned(itself)
    )
    settled = judged.filter("recurs").groupBy("category").agg(F.count(F.lit(1)).alias("recurring"))

    # A wide cube holds each place once; a case looks into those that its 100 m touch.
    places = _openings(placed, ["latitude", "longitude"]).withColumns(_position()).select(
        "category",
        "period",
        "latest",
        "following",
        _cube(_WIDE_M).alias("wide"),
        F.col("latitude").alias("other_latitude"),
        F.col("longitude").alias("other_longitude"),
    )
    reach = (-NEAR_M, NEAR_M)
    around = F.array_distinct(F.array(*[_cube(_WIDE_M, (a, b, c)) for a in reach for b in reach for c in reach]))
    left = judged.filter(~F.col("recurs")).select(
        "case_id", "category", "period", "opened", "closed", "latitude", "longitude", F.explode(around).alias("wide")
    )
    elsewhere = (F.col("latitude") != F.col("other_latitude")) | (F.col("longitude") != F.col("other_longitude"))
    near = _metres("latitude", "longitude", "other_latitude", "other_longitude") <= NEAR_M
    pair = left.alias("l").join(
        places.alias("r"),
        (F.col("l.category") == F.col("r.category"))
        & (F.col("l.period") == F.col("r.period"))
        & (F.col("l.wide") == F.col("r.wide"))
        & elsewhere
        & near
        & _returned(F.lit(0)),
        "left_semi",
    )
    found_around = pair.groupBy("category").agg(F.count_distinct("case_id").alias("recurring"))

    total = counted.groupBy("category").agg(F.count(F.lit(1)).alias("closed_cases"))
    recurring = settled.unionByName(found_around).groupBy("category").agg(F.sum("recurring").alias("recurring"))
    cases = F.coalesce("recurring", F.lit(0)).cast("long")
    return total.join(recurring, "category", "left").select(
        "category",
        "closed_cases",
        cases.alias("recurring_cases"),
        (cases / F.col("closed_cases")).alias("recurring_share"),
    )

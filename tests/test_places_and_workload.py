"""Problems that return, map tiles, column profile and workload features on small rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from caseflow.operators import model, places, profile, workload
from caseflow.plans import jobs, workload_jobs

CASES = (
    "case_id bigint, category string, responsible_agency string, opened timestamp_ntz, closed timestamp_ntz, "
    "latitude double, longitude double"
)
START = datetime(2020, 1, 1)


def _metres(a, b):
    la, lb = radians(a[5]), radians(b[5])
    h = sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin(radians(b[6] - a[6]) / 2) ** 2
    return 2 * 6371000 * asin(min(1, sqrt(h)))


def _crowded(n: int, seed: int) -> list[tuple]:
    """Made-up cases around a few corners, among them a pole and the date line, with equal times."""
    draw = random.Random(seed)
    corners = [(37.75, -122.44), (0.0, 180.0), (0.0, -180.0), (89.9999, 10.0), (89.9999, -170.0), (-33.0, 0.0)]
    rows = []
    for i in range(n):
        lat, lon = draw.choice(corners)
        spread = draw.choice([0, 0.0004, 0.002])
        opened = START + timedelta(hours=6 * draw.randrange(2400))
        closed = draw.choice([None, opened, opened + timedelta(hours=6 * draw.randrange(-4, 400))])
        lon = max(-180.0, min(180.0, lon + draw.uniform(-spread, spread)))
        lat = min(90.0, lat + draw.uniform(-spread, spread))
        rows.append((i, draw.choice("ab"), draw.choice(["x", "y", None]), opened, closed, lat, lon))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_recurring_problems_equal_all_pairs(spark, seed):
    rows, wait = _crowded(500, seed), timedelta(days=90)
    as_of = START + timedelta(days=600)
    want = {}
    for a in rows:
        if a[4] is None or a[4] < a[3] or a[4] + wait > as_of:
            continue
        again = any(
            b[0] != a[0] and b[1] == a[1] and a[4] <= b[3] <= a[4] + wait and _metres(a, b) <= 100 for b in rows
        )
        total, recurring = want.get(a[1], (0, 0))
        want[a[1]] = (total + 1, recurring + again)
    placed = places.placed_cases(spark.createDataFrame(rows, CASES))
    found = places.recurring_problems(placed, F.lit(str(as_of)).cast("timestamp_ntz")).collect()
    assert {r["category"]: (r["closed_cases"], r["recurring_cases"]) for r in found} == want
    assert all(0 < recurring < total for total, recurring in want.values())


def test_neighbours_in_another_cube_count_and_a_case_does_not_follow_itself(spark):
    day = lambda n: START + timedelta(days=n)
    rows = [
        (1, "near", None, day(0), day(1), 37.75, -122.44),
        (2, "near", None, day(91), None, 37.75 + 95 / 111195, -122.44),
        (3, "far", None, day(0), day(1), 37.75, -122.44),
        (4, "far", None, day(2), None, 37.75 + 105 / 111195, -122.44),
        (5, "late", None, day(0), day(1), 37.75, -122.44),
        (6, "late", None, day(92), None, 37.75, -122.44),
        (7, "alone", None, day(5), day(5), 37.75, -122.44),
        (8, "twice", None, day(5), day(5), 37.75, -122.44),
        (9, "twice", None, day(5), day(5), 37.75, -122.44),
        (10, "nowhere", None, day(5), day(5), 0.0, 0.0),
        (11, None, None, day(5), day(5), 37.75, -122.44),
        (12, "nowhere", None, day(5), day(5), float("nan"), 1.0),
    ]
    placed = places.placed_cases(spark.createDataFrame(rows, CASES))
    found = places.recurring_problems(placed, F.lit(str(day(400))).cast("timestamp_ntz")).collect()
    assert {r["category"]: r["recurring_cases"] for r in found} == {"near": 1, "far": 0, "late": 0, "alone": 0, "twice": 2}
    assert places.recurring_problems(placed.limit(0), F.lit(None).cast("timestamp_ntz")).count() == 0


def test_each_tile_is_the_sum_of_its_four_parts(spark):
    rows = _crowded(400, 3) + [(900, "a", None, START, None, 37.0, 179.99999999999997), (901, "a", None, START, None, None, 1.0)]
    tiles = {(r["zoom"], r["x"], r["y"]): r for r in places.map_tiles(spark.createDataFrame(rows, CASES)).collect()}
    on_map = [r for r in rows if r[5] is not None and abs(r[5]) <= 85 and r[6] < 180]
    for zoom in places.ZOOMS:
        level = [r for (z, x, y), r in tiles.items() if z == zoom and 0 <= x < 2**z and 0 <= y < 2**z]
        assert sum(r["cases"] for r in level) == len(on_map)
        assert sum(r["open_cases"] for r in level) == sum(r[4] is None for r in on_map)
    for (z, x, y), r in tiles.items():
        parts = [tiles.get((z + 1, 2 * x + i, 2 * y + j)) for i in (0, 1) for j in (0, 1)]
        if z < max(places.ZOOMS):
            assert r["cases"] == sum(p["cases"] for p in parts if p)


def test_column_profile(spark):
    nan = float("nan")
    rows = [("b", 0.0, "01/02/2020 03:04:05 AM"), ("a", -0.0, "soon"), ("a ", nan, ""), (None, nan, None), ("b", nan, "soon"), ("a", None, None)]
    df = spark.createDataFrame(rows, "word string, number double, at string")
    found = {r["column_name"]: tuple(r)[1:] for r in profile.column_profile(df, ["at"]).collect()}
    # nulls, distinct, unparsed, most frequent value, its rows
    assert found == {"word": (1, 3, None, "a", 2), "number": (1, 2, None, None, 3), "at": (2, 3, 3, "soon", 2)}
    empty = profile.column_profile(df.limit(0), ["at"]).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, None, None, 0), (0, 0, 0, None, 0)}


def _workload(spark, rows):
    found = workload.workload_features(spark.createDataFrame(rows, CASES)).collect()
    return {r["case_id"]: tuple(r)[1:] for r in found}


def test_workload_equals_plain_counts_and_does_not_look_ahead(spark):
    rows = _crowded(400, 4)
    found = _workload(spark, rows)
    for case in rows:
        t = case[3]
        queue = sum(b[2] == case[2] and b[3] < t and (b[4] is None or b[4] > t) for b in rows)
        recent = [b for b in rows if b[1] == case[1] and b[4] and b[4] > b[3] and t - timedelta(days=90) < b[4] <= t]
        assert found[case[0]][:2] == (queue, len(recent))
        assert (found[case[0]][2] is None) == (not recent)
    # What is closed or opened after a moment changes nothing known at it.
    moment = START + timedelta(days=300)
    then = [(*r[:4], None if r[4] and r[4] > moment else r[4], *r[5:]) for r in rows if r[3] <= moment]
    assert _workload(spark, then) == {r[0]: found[r[0]] for r in then}


def test_both_forests_score_the_same_rows(spark, sf0001, tmp_path):
    found = workload_jobs.workload_training_job(spark, sf0001, out=str(tmp_path), trees=5, depth=4).collect()
    assert {(r["split"], r["feature_set"]) for r in found} == {
        (s, f) for s in (model.VALIDATION, model.TEST) for f in ("base", "workload")
    }
    for split in (model.VALIDATION, model.TEST):
        assert len({r["rows"] for r in found if r["split"] == split}) == 1
    assert all(0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1 for r in found)
    for name, slots in (("base", 14), ("workload", 17)):
        forest, codes = jobs.load_bundle(spark, f"{tmp_path}/{name}")
        assert forest.numFeatures == slots and codes.count() > 0

"""Time parsing, durations, escaping, rounding and labels on handwritten rows."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caseflow.functions.columns import canonical_json, html_escape, round_half_up_ratio
from caseflow.functions.labels import clipped_log_label, unit_hash
from caseflow.functions.timefmt import calendar_parts, days_between, elapsed_hours, parse_wallclock

# (raw opened, raw closed, days, hours, label) -- invented edge rows.
EDGE_ROWS = [
    ("02/09/2025 11:59:00 PM", "02/10/2025 12:01:00 AM", 1, 0.033333, 0.032790),
    ("02/10/2025 08:00:00 AM", None, None, None, None),
    ("02/10/2025 08:00:00 AM", "02/10/2025 08:00:00 AM", 0, 0.0, 0.0),
    ("02/10/2025 08:00:00 AM", "02/09/2025 08:00:00 AM", -1, -24.0, None),
    ("12/31/2021 11:00:00 PM", "01/01/2023 11:00:00 PM", 366, 8784.0, 9.078065),
    ("01/01/2022 12:00:00 AM", "01/01/2022 12:00:01 AM", 0, 0.000278, 0.000278),
    ("03/10/2024 12:00:00 AM", "03/10/2024 04:00:00 AM", 0, 4.0, 1.609438),
    ("2025-02-10T08:00:00.000", "2025-02-10T09:30:00.000", 0, 1.5, 0.916291),
    ("not a date", "02/10/2025 08:00:00 AM", None, None, None),
]


def test_edge_rows(spark):
    df = spark.createDataFrame(EDGE_ROWS, "o string, c string, days int, hours double, label double")
    typed = df.select(
        parse_wallclock("o").alias("opened"), parse_wallclock("c").alias("closed"), "days", "hours", "label"
    )
    out = typed.select(
        days_between("opened", "closed").alias("d"),
        elapsed_hours("opened", "closed").alias("h"),
        clipped_log_label(elapsed_hours("opened", "closed")).alias("l"),
        "days",
        "hours",
        "label",
    ).collect()
    for r in out:
        assert r["d"] == r["days"]
        for got, want in ((r["h"], r["hours"]), (r["l"], r["label"])):
            if want is None:
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1e-6)


def test_parse_patterns_and_junk(spark):
    texts = [
        ("01/01/2022 12:00:00 AM", datetime(2022, 1, 1, 0, 0, 0)),
        ("01/01/2022 12:30:00 PM", datetime(2022, 1, 1, 12, 30, 0)),
        ("2026/12/09 01:00:00 AM", datetime(2026, 12, 9, 1, 0, 0)),
        ("2025-02-10T08:00:00.250", datetime(2025, 2, 10, 8, 0, 0, 250000)),
        ("02/30/2025 08:00:00 AM", None),  # impossible date
        ("13/01/2025 08:00:00 AM", None),
        ("01/01/2025 00:00:00 AM", None),  # no hour 0 on a 12-hour clock
        ("01/01/2025 8:00:00 AM", None),  # not fixed width
        ("2025-02-10 08:00:00", None),
        ("", None),
        ("N/A", None),
        ("TBD", None),
        ("0000-00-00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_wallclock("t")).collect()]
    assert got == [w for _, w in texts]


def test_times_are_cast_and_stay_strict(spark):
    """A cast takes less time than a parser for a pattern, and must refuse the same text."""
    texts = {
        "02/29/2024 12:00:05 AM": "2024-02-29 00:00:05",
        "2024/02/29 12:59:59 PM": "2024-02-29 12:59:59",
        "2024/02/29 01:00:00 PM": "2024-02-29 13:00:00",
        "2024-02-29T23:59:59.120": "2024-02-29 23:59:59.12",
        "02/29/2023 01:00:00 AM": None,
        "02/28/2024 00:10:00 AM": None,
        "2024/02/28 13:10:00 PM": None,
        "2024/02/28 01:60:00 PM": None,
        "2024-02-28T24:00:00.000": None,
        "02/28/2024 01:10:00 AM\n": None,
    }
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_wallclock("t").cast("string").alias("p"))
    assert {r["t"]: r["p"] for r in parsed.collect()} == texts
    assert "hh:mm:ss" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_parse_round_trips_to_text(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/service_requests.parquet").select("opened")
    shapes = {
        r"^[0-9]{2}/": "MM/dd/yyyy hh:mm:ss a",
        r"^[0-9]{4}/": "yyyy/MM/dd hh:mm:ss a",
        r"^[0-9]{4}-": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    }
    for pattern, fmt in shapes.items():
        parsed = raw.filter(F.col("opened").rlike(pattern)).select(
            "opened", F.date_format(parse_wallclock("opened"), fmt).alias("back")
        )
        bad = parsed.filter(F.col("back").isNotNull() & (F.col("back") != F.col("opened"))).count()
        assert bad == 0


def test_calendar_parts_sunday_is_one(spark):
    df = spark.createDataFrame([("02/09/2025 11:59:00 PM",)], "t string")
    parts = calendar_parts(parse_wallclock("t"))
    row = df.select(*[v.alias(k) for k, v in parts.items()]).first()
    assert (row["hour_of_day"], row["day_of_week"], row["month"], row["year"]) == (23, 1, 2, 2025)


def test_html_escape_only_five_characters(spark):
    # Invented neighborhood text with markup characters and an accent.
    df = spark.createDataFrame([("Café <Bay> & \"North\" 'Side'",)], "t string")
    assert df.select(html_escape("t")).first()[0] == (
        "Café &lt;Bay&gt; &amp; &quot;North&quot; &#39;Side&#39;"
    )


def test_canonical_json_ignores_spacing_and_key_order(spark):
    df = spark.createDataFrame(
        [('{"type": "Point", "coordinates": [1.50, 2]}', '{"coordinates":[1.5,2],"type":"Point"}', "plain text")],
        "a string, b string, c string",
    )
    row = df.select(canonical_json("a").alias("a"), canonical_json("b").alias("b"), canonical_json("c").alias("c")).first()
    assert row["a"] == row["b"]
    assert row["c"] == "plain text"


@pytest.mark.parametrize(
    "total,count,want",
    [(461, 10, 46.1), (923, 20, 46.2), (-923, 20, -46.2), (1, 3, 0.3), (2, 3, 0.7), (0, 5, 0.0), (5, 0, None)],
)
def test_round_half_up_ratio(spark, total, count, want):
    df = spark.createDataFrame([(total, count)], "t long, n long")
    got = df.select(round_half_up_ratio(F.col("t"), F.col("n"), 1)).first()[0]
    assert got == want


def test_label_null_guard(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (-2.0,), (10000.0,)], "h double")
    got = [r[0] for r in df.select(clipped_log_label("h")).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == pytest.approx(math.log1p(8760.0))


def test_unit_hash_is_stable_and_uniform(spark):
    df = spark.range(20000).select(unit_hash("id", 42).alias("u"))
    a = [r[0] for r in df.collect()]
    b = [r[0] for r in df.repartition(7).orderBy(F.monotonically_increasing_id()).collect()]
    assert all(0.0 <= u < 1.0 for u in a)
    assert sum(a) / len(a) == pytest.approx(0.5, abs=0.02)
    assert sorted(a) == sorted(b)


def test_neighborhood_counts_can_leave_out_missing(spark):
    from caseflow.operators.reports import neighborhood_counts

    # Invented documents: two in one neighborhood, one without.
    df = spark.createDataFrame([("A",), ("A",), (None,)], "neighborhood string")
    assert {r[0]: r[1] for r in neighborhood_counts(df).collect()} == {"A": 2, None: 1}
    assert {r[0]: r[1] for r in neighborhood_counts(df, drop_missing=True).collect()} == {"A": 2}

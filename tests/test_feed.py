"""Feed line validation and conforming on handwritten lines."""

from __future__ import annotations

import json
from datetime import datetime

from caseflow.operators import feed

# Invented landed lines: each body is made up for the test.
GOOD = {
    "service_request_id": "  101 ",
    "requested_datetime": "2026-12-19T00:29:47.000",
    "updated_datetime": "2026-12-23T22:49:44.000",
    "lat": "37.5",
    "long": "-122.25",
    "supervisor_district": "n/a",
    "point": {"type": "Point", "coordinates": [-122.25, 37.5]},
    "status_description": "Closed ",
    ":@computed_region_zone": "28",
}
LINES = [
    (1, json.dumps(GOOD)),
    (2, '{"service_request_id": "102", "updated_datetime": "2026-12-2'),
    (3, "[1, 2]"),
    (4, "5"),
    (5, json.dumps({"service_request_id": "SR-904196", "updated_datetime": "2026-12-23T22:49:44.000"})),
    (6, json.dumps({"service_request_id": "", "updated_datetime": "2026-12-23T22:49:44.000"})),
    (7, json.dumps({"service_request_id": "103", "updated_datetime": "yesterday"})),
    (8, json.dumps({"service_request_id": "104"})),
    (9, json.dumps({"service_request_id": "1234567890123456789", "updated_datetime": "2026-12-23T22:49:44.000"})),
    (10, json.dumps({"service_request_id": "105", "updated_datetime": "12/23/2026 10:49:44 PM", "closed_date": "junk"})),
]


def _lines(spark):
    rows = [(rid, datetime(2026, 12, 25, 2, 0), None, "landing/f.json", body) for rid, body in LINES]
    return spark.createDataFrame(rows, "record_id bigint, landed_at timestamp_ntz, since_date date, source_file string, body string")


def test_reasons_in_check_order(spark):
    got = {r["record_id"]: r["reason"] for r in feed.classify_lines(_lines(spark)).collect()}
    assert got == {
        1: None,
        2: "bad_json",
        3: "bad_json",
        4: "bad_json",
        5: "bad_key",
        6: "bad_key",
        7: "bad_updated",
        8: "bad_updated",
        9: "bad_key",
        10: None,
    }


def test_conformed_values(spark):
    rows = {r["record_id"]: r for r in feed.conform_feed(_lines(spark)).collect()}
    assert set(rows) == {1, 5, 6, 7, 8, 9, 10}
    good = rows[1]
    assert good["case_id"] == 101
    assert good["opened"] == datetime(2026, 12, 19, 0, 29, 47)
    assert (good["latitude"], good["longitude"]) == (37.5, -122.25)
    assert good["supervisor_district"] is None
    assert good["status"] == "Closed "
    assert json.loads(good["point"]) == GOOD["point"]
    assert good["extra"] == {":@computed_region_zone": "28"}
    assert rows[10]["extra"] == {}
    assert rows[10]["closed"] is None
    assert rows[10]["updated"] == datetime(2026, 12, 23, 22, 49, 44)


def test_scan_keeps_feed_names_and_raw_text(spark):
    rows = {r["record_id"]: r for r in feed.feed_fields(_lines(spark)).collect()}
    assert rows[1]["service_request_id"] == "  101 "
    assert rows[1]["supervisor_district"] == "n/a"
    assert 2 not in rows and 3 not in rows and 4 not in rows

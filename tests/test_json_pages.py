"""Change records in files that each hold one JSON array."""

from __future__ import annotations

import json
import random

import pytest
from test_feed import GOOD

from caseflow.operators import feed
from caseflow.plans import feed_queries as dq
from caseflow.plans import jobs
from caseflow.sources.json_pages import array_elements, json_pages_stream, read_json_pages
from caseflow.sources.tables import read_feed_lines
from caseflow.streaming import refresh


def test_elements_keep_their_text():
    # Invented values with every sign that could be taken for a border.
    values = ['{"a": "],[}{\\\\\\" ,"}', "37.70", '{"b":[1,[2, {}]],\n "c" : -1e5}', "null", '"x, y]"', "{}", "[ ]", "[1 , 2]"]
    chance = random.Random(3)
    for _ in range(200):
        some = chance.choices(values, k=chance.randrange(6))
        text = "".join(chance.choice(["", " ", "\r\n\t"]) + v + chance.choice([",", " ,\n"]) for v in some[:-1]) + "".join(some[-1:])
        assert list(array_elements(f" [ {text}\n] ")) == some
    assert list(array_elements("")) == list(array_elements("[ ]")) == []
    # What is cut off or stands outside comes out for the checks to reject.
    assert list(array_elements('[{"a":1}, {"b": "no end')) == ['{"a":1}', '{"b": "no end']
    assert list(array_elements('[{"a":1},]')) == ['{"a":1}', ""]
    assert list(array_elements('{"a":[1]}')) == ['{"a":[1]}']
    assert list(array_elements("[1] rest")) == ["1", "rest"]


def test_numbers_keep_their_digits(spark):
    # Invented records: bare numbers, one of them after text that looks like fields.
    body = json.dumps(GOOD | {"status_notes": 'a "lat": 1.50, \\ "', "extra_text": "5.10"}).replace('"37.5"', "37.70").replace('"28"', "2.80")
    body = body.replace('"-122.25"', "-122.4194155000000001")
    line = spark.createDataFrame([(1, None, None, "f", body), (2, None, None, "f", '{"lat": 1.50, "lat2": 01}'), (3, None, None, "f", '{"status_notes": "' + '\\n9' * 20_000 + '", "lat": 2.50}')], "record_id long, landed_at timestamp_ntz, since_date date, source_file string, body string")
    found = {r["record_id"]: r for r in feed.feed_fields(line).collect()}
    assert set(found) == {1, 3} and found[3]["lat"] == "2.50" and found[3]["status_notes"] == "\n9" * 20_000
    assert (found[1]["lat"], found[1]["long"]) == ("37.70", "-122.4194155000000001")
    assert found[1]["status_notes"] == 'a "lat": 1.50, \\ "' and json.loads(found[1]["point"]) == GOOD["point"]
    extra = feed.conform_feed(line.filter("record_id = 1")).first()["extra"]
    assert extra == {":@computed_region_zone": "2.80", "extra_text": "5.10"}


@pytest.fixture(scope="module")
def pages(spark, sf0001, tmp_path_factory):
    """The feed's records dealt to files in random order, some repeated, with a record cut off."""
    folder = tmp_path_factory.mktemp("pages")
    objects = feed.parse_lines(read_feed_lines(spark, sf0001)).filter("is_object").select("body").collect()
    bodies = [r["body"] for r in objects]
    chance = random.Random(1)
    chance.shuffle(bodies)
    bodies += bodies[:20]
    for n in range(5):
        end = '\n, {"service_request_id": "1' if n == 0 else "]"
        (folder / f"page{n}.json").write_text("[" + chance.choice([",", " ,\r\n"]).join(bodies[n::5]) + end, encoding="utf-8")
    return str(folder)


def test_pages_give_the_store_of_the_upsert(spark, sf0001, pages, tmp_path):
    want = sorted(map(repr, dq.upsert_cases(spark, sf0001).collect()))
    store = jobs.ingest_json_pages(spark, sf0001, pages, out=f"{tmp_path}/once")
    assert sorted(map(repr, store.collect())) == want
    rejects = spark.read.parquet(f"{tmp_path}/once/rejects")
    assert rejects.filter("reason = 'bad_json'").count() == 1 and rejects.filter("source_file like '%page0.json'").count() >= 1
    again = jobs.ingest_json_pages(spark, sf0001, pages, out=f"{tmp_path}/again", store=f"{tmp_path}/once/store")
    assert sorted(map(repr, again.collect())) == want
    streamed = refresh.refresh_from_landing(spark, sf0001, pages, f"{tmp_path}/stream", files_per_batch=3, stream=json_pages_stream)
    assert sorted(map(repr, streamed.collect())) == want


def test_empty_folder_of_pages(spark, tmp_path):
    (tmp_path / "page.json").write_text("[]")
    assert read_json_pages(spark, str(tmp_path)).count() == 0

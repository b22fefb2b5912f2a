"""Geocoding jobs against their reference SQL, plus literal reply and address cases."""

from __future__ import annotations

import io
import itertools
import json
import uuid
from urllib.error import HTTPError
from urllib.parse import parse_qs, quote_plus, urlsplit

import pytest

from geoenrich.functions.replies import parse_reply
from geoenrich.functions.text import build_address
from geoenrich.operators import geocode as geo
from geoenrich.operators.geocode_requests import ask_once, http_sender, request_text, with_points
from geoenrich.plans import geocoding as g
from tests.conftest import assert_same_rows, compare_with_sql, rows_of

CASES = [
    ("clean_restaurants", g.CLEANED_RESTAURANTS_SQL),
    ("geocode_addresses", g.ADDRESSES_TO_GEOCODE_SQL),
    ("parse_geocode_replies", g.PARSED_REPLIES_SQL),
    ("best_geocode_hit_per_address", g.BEST_HITS_SQL),
    ("backfill_coordinates", g.BACKFILLED_SQL),
    ("backfill_from_city_centroid", g.BACKFILL_WITH_SOURCE_SQL),
    ("missing_coordinate_count", g.MISSING_COORDINATE_COUNT_SQL),
    ("geocode_outcome_counts", g.GEOCODE_OUTCOME_COUNTS_SQL),
    ("geocode_retry_queue", g.RETRY_QUEUE_SQL),
    ("geocode_status_by_day", g.STATUS_BY_DAY_SQL),
    ("geocode_quota_plan", g.QUOTA_PLAN_SQL),
    ("geocode_accuracy_check", g.GEOCODE_ACCURACY_SQL),
    ("request_geocodes", g.REQUESTED_GEOCODES_SQL),
    ("geocode_request_batches", g.REQUEST_BATCHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, odd_dir, name, sql):
    compare_with_sql(getattr(g, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cache_upsert_and_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    replies = g.geocode_replies(spark, d)
    once = g.merge_cache_by_day(spark, replies)
    twice = g.merge_cache_by_day(spark, replies, replay_each_day=True)
    compare_with_sql(once, d, g.CACHE_SQL)
    compare_with_sql(twice, d, g.CACHE_SQL)
    # the one-pass build ends where the day-by-day fold does
    assert_same_rows(rows_of(g.geocode_cache_upsert(spark, d)), rows_of(once))


def body(total: object, *points: object, tail: str = "") -> str:
    """A made-up reply body with one result per point, and perhaps text after it."""
    return json.dumps({"total_results": total, "results": [{"geometry": p} for p in points]}) + tail


NORTH, SOUTH = {"lat": 10.5, "lng": -20.25}, {"lat": -30.5, "lng": 40.75}
REPLIES = [
    (200, body(2, NORTH, SOUTH), "ok", 10.5, -20.25),  # the first result counts
    (200, body("1", {"lat": "-7", "lng": "1e1"}), "ok", -7.0, 10.0),  # numbers may come as text
    (200, body(1, NORTH, tail=" \n"), "ok", 10.5, -20.25),
    *[(200, body(1, NORTH, tail=t), "bad_reply", None, None) for t in (" and more", "]", "}", ",1", body(1, SOUTH), "}]")],
    *[(200, body(1, p), "bad_reply", None, None) for p in ({"lat": 3}, {"lat": "north", "lng": 3}, {}, None)],
    *[(200, t, "bad_reply", None, None) for t in ("", " ", "<p>busy</p>", body(1, NORTH)[:-3])],
    *[(200, t, "no_result", None, None) for t in (body(0), body(None, NORTH), body(3), "{}")],
    *[(status, body(1, NORTH), "http_error", None, None) for status in (201, 402, 429, 500)],
    (None, body(1, NORTH), "timeout", None, None),
]


def test_reply_literals(spark):
    df = spark.createDataFrame(
        [(s, b) for s, b, *_ in REPLIES], "http_status int, body string"
    ).select(parse_reply("http_status", "body").alias("p"))
    got = [(r.p.outcome, r.p.lat, r.p.lng) for r in df.collect()]
    assert got == [(o, a, b) for _, _, o, a, b in REPLIES]


def test_addresses_skip_absent_parts(spark):
    parts = [None, "", " ", "x, y"]
    rows = list(itertools.product(parts, repeat=3))
    df = spark.createDataFrame(rows, "franchise_name string, city string, country string")
    expected = [", ".join(p for p in row if p) if row[1] or row[2] else None for row in rows]
    assert [r.a for r in df.select(build_address().alias("a")).collect()] == expected


def test_request_text_decodes_to_the_address(spark):
    addresses = ["a b+c", "~-._*", "Ünï & Çö, 100%", "日本\n\t", "%7E%20", '"quoted"', ""]
    texts = [r.t for r in spark.createDataFrame([(a,) for a in addresses], "address string").select(request_text().alias("t")).collect()]
    assert [t.removeprefix("q=").removesuffix("&limit=1&no_annotations=1") for t in texts] == [quote_plus(a) for a in addresses]


class Reply(io.BytesIO):
    """What the made-up service below answers with."""

    status = 200


def test_each_address_is_asked_once(spark, tmp_path):
    log = tmp_path / "asked"
    log.mkdir()

    def service(url: str, timeout: float) -> Reply:  # stands in for the network; notes every request
        query = parse_qs(urlsplit(url).query)
        assert timeout == 10 and query["key"] == ["a&b"] and query["limit"] == query["no_annotations"] == ["1"]
        (log / uuid.uuid4().hex).write_text(query["q"][0])
        if query["q"] == ["slow"]:
            raise TimeoutError(url)
        if query["q"] == ["busy"]:
            raise HTTPError(url, 429, "too many", None, None)
        return Reply(body(1, NORTH).encode())

    send = http_sender("http://geocoder", "a&b", open_url=service)
    table = lambda *addresses: spark.createDataFrame([(a,) for a in addresses], "address string")
    asked = lambda: sorted(f.read_text() for f in log.iterdir())
    answers = with_points(ask_once(table("x, y", "slow", "busy", "x, y", None), send, str(tmp_path / "store")))
    expected = {("x, y", 200, "ok", 10.5), ("slow", None, "timeout", None), ("busy", 429, "http_error", None)}
    for _ in range(2):  # the second reading sends nothing
        assert {(r.address, r.http_status, r.outcome, r.lat) for r in answers.collect()} == expected
    assert asked() == ["busy", "slow", "x, y"]
    assert ask_once(table("slow", "new"), send, str(tmp_path / "store")).count() == 2
    assert asked() == ["busy", "new", "slow", "x, y"]
    assert ask_once(table(), send, str(tmp_path / "store")).count() == 0


def test_backfill_replaces_both_halves(spark):
    sites = spark.createDataFrame(
        [
            (1, 1, "A", 1, "NL", "X", None, 4.9),
            (2, 1, "B", 1, "NL", "X", 52.0, None),
            (3, 1, "C", 1, "NL", "X", float("nan"), 5.0),
        ],
        "id long, franchise_id long, franchise_name string, restaurant_franchise_id long, "
        "country string, city string, lat double, lng double",
    )
    lookup = spark.createDataFrame([("A, X, NL", 1.0, 2.0)], "address string, lat double, lng double")
    out = {r.id: (r.lat, r.lng) for r in geo.backfill_coordinates(sites, lookup).collect()}
    assert out[1] == (1.0, 2.0)
    assert out[2] == (None, None)  # an unknown address erases the known half
    assert out[3][1] == 5.0  # NaN counts as present: untouched


def test_lookup_table_parses_each_reply_once(spark, small_dir):
    hits = g.best_geocode_hit_per_address(spark, small_dir)
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

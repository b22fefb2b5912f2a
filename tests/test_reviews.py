"""Past weather, join precisions and filled places, against their reference SQL and their own laws."""

from __future__ import annotations

import pytest

from geoenrich.operators.place_votes import fill_places
from geoenrich.operators.weather_versions import published_versions
from geoenrich.schemas import RESTAURANT_SCHEMA, WEATHER_SCHEMA


def test_a_version_begins_only_when_the_kept_reading_changes(spark):
    nan = float("nan")
    reading = {"lng": 5.0, "lat": 52.0, "avg_tmpr_f": nan, "avg_tmpr_c": None, "wthr_date": None, "year": 2017, "month": 8}
    rows = [
        {**reading, "day": 1},
        {**reading, "day": 2},  # the same again
        {**reading, "day": 3, "avg_tmpr_c": 20.0},  # a number comes before null
        {**reading, "day": 4, "lat": 52.01},  # a later point of the cell is not kept
        {**reading, "day": 5, "lat": None},
    ]
    weather = spark.createDataFrame([tuple(r[f.name] for f in WEATHER_SCHEMA) for r in rows], WEATHER_SCHEMA)
    found = published_versions(weather).orderBy("version").collect()
    assert [(r.version, r.day, r.avg_tmpr_c, r.is_current) for r in found] == [(1, 1, None, False), (2, 3, 20.0, True)]


def test_votes_follow_the_part_that_is_known(spark):
    complete = [(i, 1, "a", 1, country, city, 50.0, 4.0) for i, (country, city) in enumerate([("BE", "Aalst"), ("BE", "Aalst"), ("NL", "Breda"), ("NL", "Breda"), ("NL", "Breda")])]
    asking = [
        (10, 1, "a", 1, " be ", None, 50.01, 4.0),
        (11, 1, "a", 1, None, None, 50.01, 4.0),
        (12, 1, "a", 1, None, "Breda", 51.0, 4.0),  # too far away
        (13, 1, "a", 1, None, "Breda", None, 4.0),
    ]
    found = fill_places(spark.createDataFrame(complete + asking, RESTAURANT_SCHEMA))
    assert sorted((r.id, r.country, r.city, r.n_votes) for r in found.collect()) == [(10, " be ", "Aalst", 2), (11, "NL", "Breda", 3), (12, None, "Breda", 0), (13, None, "Breda", 0)]

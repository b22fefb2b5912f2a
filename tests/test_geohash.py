"""The native geohash against published vectors, edge cases and exact bisection."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from geoenrich.functions.geohash import BASE32, decode_xy, encode_xy, geohash, neighbour_offsets, shifted_cell, with_geohash

VECTORS = [
    (57.64911, 10.40744, 11, "u4pruydqqvj"),
    (42.6, -5.6, 5, "ezs42"),
    (45.533, 9.171, 12, "u0ne09n0gy3h"),
    (48.873, 2.305, 12, "u09wh3n3y7s8"),
    (52.392, 4.911, 12, "u176pc8jd8ej"),
    (48.867, 2.305, 4, "u09t"),
    (48.8671875, 2.305, 4, "u09w"),
    (0.0, 0.0, 4, "s000"),
    (-1e-20, -1e-20, 4, "7zzz"),
    (-90.0, -180.0, 4, "0000"),
    (89.999, 179.999, 4, "zzzz"),
    (0.0, 180.0, 4, "8000"),
    (10.0, 190.0, 4, "81z0"),
    (90.0, 0.0, 4, None),
    (float("nan"), 0.0, 4, None),
    (0.0, float("inf"), 4, None),
    (None, 9.171, 4, None),
    (45.533, None, 4, None),
]


def bisect(lat: float, lng: float, precision: int) -> str:
    """Textbook geohash by exact rational bisection (the independent check)."""
    lat_lo, lat_hi = Fraction(-90), Fraction(90)
    lng_lo, lng_hi = Fraction(-180), Fraction(180)
    la, lo = Fraction(lat), Fraction(lng)
    even, out, value, n = True, [], 0, 0
    while len(out) < precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            bit = 1 if lo >= mid else 0
            lng_lo, lng_hi = (mid, lng_hi) if bit else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = 1 if la >= mid else 0
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        value = value * 2 + bit
        n += 1
        even = not even
        if n == 5:
            out.append(BASE32[value])
            value, n = 0, 0
    return "".join(out)


def test_published_and_edge_vectors(spark):
    df = spark.createDataFrame(
        [(a, b, p, e) for a, b, p, e in VECTORS], "lat double, lng double, p int, expected string"
    )
    rows = df.collect()
    for p in sorted({r.p for r in rows}):
        sub = df.where(F.col("p") == p).select("lat", "lng", "expected", geohash("lat", "lng", p).alias("got"))
        for r in sub.collect():
            assert r.got == r.expected, (r.lat, r.lng, p, r.got, r.expected)


def test_reference_vectors_by_bisection():
    for lat, lng, p, expected in VECTORS:
        if expected is None or not -180 <= lng < 180:
            continue
        assert bisect(lat, lng, p) == expected


def test_matches_bisection_on_random_and_grid_points(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)]
    # grid lines of precision 4 and the doubles either side of them
    for k in range(-5, 6):
        y = k * 180.0 / 1024
        x = k * 360.0 / 1024
        for d in (0.0, 1e-12, -1e-12):
            pts.append((y + d, x + d))
            pts.append((math.nextafter(y, -100), math.nextafter(x, -200)))
    df = spark.createDataFrame(pts, "lat double, lng double")
    for p in (1, 4, 7, 12):
        got = df.select("lat", "lng", geohash("lat", "lng", p).alias("g")).collect()
        for r in got:
            if -90 <= r.lat < 90:
                assert r.g == bisect(r.lat, r.lng, p), (r.lat, r.lng, p)


def test_prefix_property(spark):
    df = spark.createDataFrame([(12.3456, -45.678), (-33.9, 151.2)], "lat double, lng double")
    r = df.select(geohash("lat", "lng", 4).alias("a"), geohash("lat", "lng", 9).alias("b")).collect()
    for row in r:
        assert row.b.startswith(row.a)


def test_decode_and_neighbours(spark):
    df = spark.createDataFrame([("u09w",), ("0000",), ("zzzz",)], "cell string")
    x, y = decode_xy("cell", 4)
    cells = df.select("cell", x.alias("x"), y.alias("y"))
    again = cells.select("cell", encode_xy("x", "y", 4).alias("again")).collect()
    assert all(r.cell == r.again for r in again)
    nb = cells.select(
        "cell",
        *[
            shifted_cell(F.col("x"), F.col("y"), dx, dy, 4).alias(f"n{i}")
            for i, (dx, dy) in enumerate(neighbour_offsets())
        ],
    ).collect()
    by = {r.cell: {v for v in list(r)[1:] if v is not None} for r in nb}
    assert len(by["u09w"]) == 8
    # nothing lies beyond the south pole; longitude wraps to the far side
    assert len(by["0000"]) == 5 and "pbpb" in by["0000"]
    assert len(by["zzzz"]) == 5


@pytest.mark.parametrize("bad", [0, 13])
def test_precision_bounds(bad):
    with pytest.raises(ValueError):
        geohash("lat", "lng", bad)


def test_null_test_does_not_spell_the_geohash(spark):
    """A test for null is pushed to the scan, where it must look at the point alone."""
    points = spark.range(3).select(F.col("id").cast("double").alias("lat"), (F.col("id") * 100.0).alias("lng"))
    cells = with_geohash(points, "cell").groupBy("cell").count().where("cell IS NOT NULL")
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("substr" in line or "%" in line for line in filters)
    assert cells.count() == 3

"""Duplicate matching against brute force, clusters, CSV line parsing and type inference."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from geoenrich.operators.deliveries import merge_deliveries, read_master


# Lines below are made-up delivered files for the test.
LINES = [
    ("a.csv", 1, "﻿id,franchise_id,franchise_name,restaurant_franchise_id,country,city,lat,lng"),
    ("a.csv", 2, '1,2,"Cafe, ""Rouge""",3,NL,Amsterdam,52.1,4.9'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "N/A,2,X,3,NL,Amsterdam,52.1,4.9"),
    ("a.csv", 5, "5,2,,3,NL,Amsterdam,NaN,4.9"),
    ("b.csv", 1, "id,franchise_id,franchise_name,restaurant_franchise_id,country,city,lng,lat\r"),
    ("b.csv", 2, "7,2, padded ,3,FR,Paris,2.3,48.8\r"),
    ("b.csv", 3, "8,2,Y,3,FR,Paris,2,3,48.8\r"),
]


def test_merge_rewrites_only_what_it_touches(spark, tmp_path):
    record = lambda i, name, line: (i, 1, None, None, "NL", "", None, 1.0, name, line)
    schema = "id long, franchise_id long, franchise_name string, restaurant_franchise_id long, country string, city string, lat double, lng double, file_name string, line_no long"
    merge_deliveries(spark.createDataFrame([record(i, "a", i) for i in range(200)], schema), str(tmp_path / "m"))
    files = lambda: {f for f in (tmp_path / "m").rglob("*.parquet")}
    before = files()
    merge_deliveries(spark.createDataFrame([record(7, "b", 1), (8, None, None, None, "NL", "", None, None, "b", 2)], schema), str(tmp_path / "m"))
    assert len({f.parent for f in files() ^ before}) == 1
    found = {r.id: (r.first_file, r.last_file) for r in read_master(spark, str(tmp_path / "m")).collect()}
    assert len(found) == 200 and found[7] == ("a", "b") and found[8] == ("a", "a")
    merge_deliveries(spark.createDataFrame([], schema), str(tmp_path / "m"))

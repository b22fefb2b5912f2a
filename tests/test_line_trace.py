"""The account of delivered lines, against SQL over the same tables and against the job's output."""

from __future__ import annotations

import pytest

from geoenrich.operators.line_trace import trace_lines
from geoenrich.sources.tables import geocode_replies, weather

HEADER = "id,franchise_id,franchise_name,restaurant_franchise_id,country,city,lat,lng"


def test_equal_records_in_other_spellings(spark, small_dir):
    """Lines made up for this test: signed zeros, NaN and another column order do not tell records apart."""
    a = [HEADER, "1,2,Soup,,FR,Lyon,0.0,NaN", " ", "1,2,Soup,,FR,,1,1", "x,2,Soup,,FR,Lyon,1,1"]
    b = ["lng,lat," + HEADER.removesuffix(",lat,lng"), 'NaN,-0.0,1,2,"Soup",,FR,Lyon', "5,45,3,2,Soup,7,FR,Lyon"]
    rows = [(name, i, line) for name, lines in (("b.csv", b), ("a.csv", a)) for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    traced = trace_lines(lines, weather(spark, small_dir).limit(0), geocode_replies(spark, small_dir).limit(0))
    found = {(r.file_name[0], r.line_no): (r.fate, r.kept_file, r.kept_line, r.point_source, r.n_rows) for r in traced.collect()}
    assert found == {
        ("a", 1): ("header", None, None, None, 0),
        ("a", 2): ("kept", "a.csv", 2, "file", 1),
        ("a", 3): ("blank", None, None, None, 0),
        ("a", 4): ("incomplete", None, None, None, 0),
        ("a", 5): ("rejected", None, None, None, 0),
        ("b", 1): ("header", None, None, None, 0),
        ("b", 2): ("repeated", "a.csv", 2, None, 0),
        ("b", 3): ("kept", "b.csv", 3, "file", 1),
    }

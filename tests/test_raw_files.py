"""The whole job from delivered files to partitioned output."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from geoenrich.plans import pipeline
from geoenrich.plans.enrichment import ENRICHED_ROWS_SQL
from geoenrich.sources.files import read_partitioned, write_partitioned
from geoenrich.sources.tables import geocode_replies, restaurant_csv, weather
from tests.conftest import rows_of


@pytest.fixture
def delivery(spark, odd_dir, tmp_path):
    """A folder of CSV files and a weather tree with the rows of the odd tables."""
    files = defaultdict(dict)
    for r in restaurant_csv(spark, odd_dir).collect():
        files[r.file_name][r.line_no] = r.line
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / name).write_bytes("".join(lines[i] + "\n" for i in sorted(lines)).encode())
    write_partitioned(weather(spark, odd_dir), str(tmp_path / "weather"))
    return tmp_path


def run(spark, tables_dir, delivery):
    paths = [str(delivery / name) for name in ("csv", "weather", "out", "work")]
    counts = pipeline.run_from_files(spark, *paths[:2], geocode_replies(spark, tables_dir), *paths[2:])
    return {r.stage: r.n_rows for r in counts.collect()}, rows_of(read_partitioned(spark, paths[2]))


def test_first_failing_stage_stops_the_job(spark, odd_dir, delivery):
    (delivery / "csv" / "bad.csv").write_text("no,header\n1,2\n")
    with pytest.raises(pipeline.StageFailed) as failure:
        run(spark, odd_dir, delivery)
    assert failure.value.stage == "read" and not (delivery / "out").exists()

"""Reports over the enrichment flow, and rerun semantics, against reference SQL."""

from __future__ import annotations

import pytest

from geoenrich.operators.enrich import add_geohash, weather_for_sites
from geoenrich.plans import enrichment as e
from geoenrich.schemas import GEOCODE_REPLY_SCHEMA, RESTAURANT_SCHEMA, WEATHER_SCHEMA
from geoenrich.sources.tables import restaurants, weather
from tests.conftest import compare_with_sql, rows_of

CASES = [
    ("stage_row_counts", e.STAGE_ROW_COUNTS_SQL),
    ("geohash_coverage", e.GEOHASH_COVERAGE_SQL),
    ("key_preservation_check", e.KEY_PRESERVATION_SQL),
    ("grain_uniqueness_check", e.GRAIN_UNIQUENESS_SQL),
    ("preview_enriched_rows", e.PREVIEW_SQL),
    ("enriched_partition_counts", e.PARTITION_COUNTS_SQL),
    ("unmatched_restaurants", e.UNMATCHED_SQL),
    ("restaurants_per_cell", e.RESTAURANTS_PER_CELL_SQL),
    ("fill_default_coordinates", e.FILL_DEFAULTS_SQL),
    ("enrich_date_window", e.ENRICH_DATE_WINDOW_SQL),
    ("partial_rerun_overwrite", e.PARTIAL_RERUN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, odd_dir, name, sql):
    compare_with_sql(getattr(e, name)(spark, odd_dir), odd_dir, sql)


@pytest.fixture
def twenty_sites(spark, tmp_path, monkeypatch):
    """Tables of 20 restaurants in one cell, the last one twice, with two days of weather; and the sites joined with it."""
    sites = [(i, 1, f"name {k}", i, "FR", "Paris", 48.85, 2.35) for i, k in [*((i, 0) for i in range(20)), (19, 1)]]
    observed = [(2.35, 48.85, 50.0, 10.0, f"2017-08-0{d}", 2017, 8, d) for d in (1, 2)]
    for name, rows, schema in (("restaurants", sites, RESTAURANT_SCHEMA), ("weather", observed, WEATHER_SCHEMA), ("geocode_replies", [], GEOCODE_REPLY_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    joined, join = [], e.enrich_op
    monkeypatch.setattr(e, "enrich_op", lambda sites, *rest: joined.append(sites.count()) or join(sites, *rest))
    return str(tmp_path), joined


def test_key_counts_join_one_of_many_equal_restaurants(spark, twenty_sites):
    folder, joined = twenty_sites
    assert rows_of(e.grain_uniqueness_check(spark, folder)) == [(42, 40, 2, False)] and joined == [3]


def test_date_counts_join_one_of_many_equal_restaurants(spark, twenty_sites):
    folder, joined = twenty_sites
    assert sorted(rows_of(e.enriched_partition_counts(spark, folder))) == [(2017, 8, d, 21, 21, 20) for d in (1, 2)] and joined == [3]


def test_preview_joins_only_the_first_restaurants(spark, twenty_sites):
    folder, joined = twenty_sites
    found = [(r.id, r.wthr_date) for r in e.preview_enriched_rows(spark, folder, 3).collect()]
    assert found == [(0, "2017-08-01"), (0, "2017-08-02"), (1, "2017-08-01")] and joined == [3]


def test_geohash_is_spelled_only_for_weather_that_meets_a_site(spark, odd_dir):
    sites = add_geohash(restaurants(spark, odd_dir))
    plan = weather_for_sites(sites.localCheckpoint(), weather(spark, odd_dir))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join LeftSemi")
    assert "substr" in above
    assert "substr" not in below.split("Relation")[0]

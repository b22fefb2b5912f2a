"""The enrichment flow against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich.operators import enrich
from geoenrich.plans import enrichment
from geoenrich.schemas import FOLDER_COLUMNS
from geoenrich.sources.files import write_partitioned
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_full_job_matches_reference(spark, request, folder):
    d = request.getfixturevalue(folder)
    compare_with_sql(enrichment.run_all_jobs(spark, d), d, enrichment.ENRICHED_ROWS_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_enrich_with_weather_matches_reference(spark, request, folder):
    d = request.getfixturevalue(folder)
    compare_with_sql(enrichment.enrich_with_weather(spark, d), d, enrichment.RAW_ENRICHED_ROWS_SQL)


def test_weather_one_per_cell_day(spark, odd_dir):
    compare_with_sql(
        enrichment.weather_one_per_cell_day(spark, odd_dir), odd_dir, enrichment.WEATHER_ONE_PER_CELL_DAY_SQL
    )


def test_add_geohash(spark, odd_dir):
    compare_with_sql(enrichment.add_geohash(spark, odd_dir), odd_dir, enrichment.RESTAURANTS_WITH_GEOHASH_SQL)


def test_a_dense_cell_is_joined_in_parts(spark, monkeypatch, request):
    monkeypatch.setattr(enrich, "SITES_PER_PART", 100)
    sites = spark.range(2000).select("id", F.when(F.col("id") < 1990, "u000").alias("geohash"))
    days = [("u000", f"2017-09-{d:02}", 1.0, 2.0) for d in range(1, 31)]
    weather = spark.createDataFrame(days, "geohash string, wthr_date string, lat double, lng double")
    joined = enrich.cell_join(sites, weather)
    rows = joined.groupBy("id").agg(F.count_distinct("wthr_date").alias("days"), F.count("*").alias("n")).collect()
    assert {(r.id, r.days, r.n) for r in rows} == {(i, 30, 30) if i < 1990 else (i, 0, 1) for i in range(2000)}
    for setting, value in {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}.items():
        before = spark.conf.get(setting)
        spark.conf.set(setting, value)
        request.addfinalizer(lambda setting=setting, before=before: spark.conf.set(setting, before))
    tasks = enrich.cell_join(sites, weather).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()
    assert max(r.n for r in tasks) < 1990 * 30 / 2


def test_rows_are_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(1000, numPartitions=2).select("id", *[F.when(F.col("id") > 9, F.col("id") % 7).cast("int").alias(c) for c in FOLDER_COLUMNS])
    write_partitioned(rows, str(tmp_path / "out"), overwrite="static", gather=False)
    found = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(str, found.select(rows.columns).collect())) == sorted(map(str, rows.collect()))
    assert all(len(list(day.glob("*.parquet"))) <= 2 for day in (tmp_path / "out").glob("*/*/*"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

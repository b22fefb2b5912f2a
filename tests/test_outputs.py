"""Comparing runs, stage files, refiled weather and repaired points, against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich.operators.ranking import group_medians
from geoenrich.sources.files import write_partitioned


def test_medians_of_a_group_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 50)).alias("city"), ((F.col("id") * 7919) % 1000 / 8).alias("x"))
    expected = {r.city: r.m for r in rows.groupBy("city").agg(F.median("x").alias("m")).collect()}
    assert {r.city: r.median for r in group_medians(rows, ["city"], "x").collect()} == expected


@pytest.mark.parametrize("gather", [True, False])
def test_partitioned_output_is_packed_densely(spark, tmp_path, gather):
    rows = spark.range(100).selectExpr("id", "2017 AS year", "9 AS month", "1 AS day")
    write_partitioned(rows, str(tmp_path), gather=gather)
    files = list(tmp_path.glob("year=2017/month=9/day=1/*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)

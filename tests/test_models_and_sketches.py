"""Model quality on held-out days, sketch error bounds and sampling laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geoenrich.operators.weather import usable_observations
from geoenrich.plans import models, sketches
from geoenrich.sources.tables import weather


def test_model_beats_band_mean_on_later_days(spark, odd_dir):
    rows = {r.split: r for r in models.temperature_model(spark, odd_dir).collect()}
    assert rows["test"].rmse_c < rows["test"].baseline_rmse_c
    assert rows["train"].n_rows > 0 and rows["test"].n_rows > 0


def test_imputation_holdout_and_coverage(spark, odd_dir):
    check = {r.split: r for r in models.imputation_holdout_check(spark, odd_dir).collect()}
    assert check["test"].rmse_c < check["test"].baseline_rmse_c
    filled = models.missing_temperature_imputation(spark, odd_dir)
    todo = models.rows_to_fill(weather(spark, odd_dir))
    assert filled.count() == todo.count()
    assert filled.where(F.col("pred_c").isNull()).count() == 0


def test_quantiles_within_rank_error(spark, small_dir):
    got = {r.geohash: r for r in sketches.approx_cell_temperature_quantiles(spark, small_dir).collect()}
    values: dict[str, list[float]] = {}
    for r in usable_observations(weather(spark, small_dir)).select("geohash", "avg_tmpr_c").collect():
        values.setdefault(r.geohash, []).append(r.avg_tmpr_c)
    assert set(got) == set(values)
    for cell, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cell].n_obs == n
        for q, v in ((0.1, got[cell].p10), (0.5, got[cell].p50), (0.9, got[cell].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (cell, v)
            assert min(abs(r - exact) for r in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_distinct_points_within_two_percent(spark, mid_dir):
    est = {r.obs_date: r.n_points for r in sketches.approx_distinct_points_per_day(spark, mid_dir).collect()}
    exact = {
        r.obs_date: r.n
        for r in usable_observations(weather(spark, mid_dir))
        .groupBy("obs_date")
        .agg(F.count_distinct("lat", "lng").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.02 * n


def test_heavy_hitters_exact(spark, mid_dir):
    from geoenrich.operators.weather import with_cell

    w = with_cell(weather(spark, mid_dir))
    total = w.count()
    counts = {r.geohash: r.n for r in w.groupBy("geohash").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.geohash: r.n_rows for r in sketches.heavy_hitter_cells(spark, mid_dir).collect()}
    want = {c: n for c, n in counts.items() if c is not None and n >= 0.01 * total}
    assert got == want and want


def test_stratified_sample_size_and_repeatability(spark, small_dir):
    a = sketches.stratified_weather_sample(spark, small_dir, seed=5)
    b = sketches.stratified_weather_sample(spark, small_dir, seed=5)
    c = sketches.stratified_weather_sample(spark, small_dir, seed=6)
    sizes = {r.geohash: r.n for r in a.groupBy("geohash").agg(F.count(F.lit(1)).alias("n")).collect()}
    avail = {
        r.geohash: r.n
        for r in usable_observations(weather(spark, small_dir)).groupBy("geohash").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert sizes == {k: min(100, v) for k, v in avail.items()}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    assert a.distinct().count() == a.count()

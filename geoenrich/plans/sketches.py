"""Approximate and sampled summaries of the weather.

Quantiles and distinct counts use Spark's mergeable sketches (Greenwald-
Khanna summaries, HyperLogLog++), which aggregate partially on every task
and merge after the shuffle, so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.operators.weather import usable_observations, with_cell
from geoenrich.sources.tables import weather

# Rank error of the quantile sketch: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.004
HEAVY_SHARE = 0.01
SAMPLE_PER_CELL = 100


def approx_cell_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile of usable Celsius per cell, rank error under 0.1 %."""
    u = usable_observations(weather(spark, tables_dir))
    q = F.percentile_approx("avg_tmpr_c", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return u.groupBy("geohash").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_q")).select(
        "geohash",
        "n_obs",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def approx_distinct_points_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct observation points reporting usable weather each day."""
    u = usable_observations(weather(spark, tables_dir))
    return u.groupBy("obs_date").agg(
        F.approx_count_distinct(F.struct("lat", "lng"), DISTINCT_RSD).alias("n_points")
    )


def heavy_hitter_cells(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Cells holding at least ``share`` of all weather rows (null cells count in the total).

    Counts per cell are exact: a partial aggregate leaves at most one row per
    cell per task, and the grid has at most 2**20 cells, so the shuffle is
    bounded by the grid rather than by the rows.  The total is a single
    number computed by its own job.
    """
    counts = with_cell(weather(spark, tables_dir)).groupBy("geohash").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).collect()[0][0] or 0
    return counts.where(F.col("geohash").isNotNull() & (F.col("n_rows") >= F.lit(share * total)))


def stratified_weather_sample(
    spark: SparkSession, tables_dir: str, seed: int = 17, per_cell: int = SAMPLE_PER_CELL
) -> DataFrame:
    """A uniform random sample of up to ``per_cell`` usable observations per cell.

    Each observation draws a pseudo-random key from a hash of the seed and
    its own values, so the sample does not depend on partitioning or task
    retries and the same seed gives the same sample.  Keeping the
    ``per_cell`` smallest keys picks every subset of that size with equal
    probability.  The ``row_number`` filter runs as a window group limit, so
    each task forwards at most ``per_cell`` rows per cell: a hot cell never
    reaches one task whole.
    """
    u = usable_observations(weather(spark, tables_dir))
    key = F.xxhash64(F.lit(seed), "lat", "lng", "obs_date", "avg_tmpr_c")
    w = Window.partitionBy("geohash").orderBy("_k", "lat", "lng", "obs_date", "avg_tmpr_c")
    return (
        u.withColumn("_k", key)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= per_cell)
        .select("geohash", "lat", "lng", "obs_date", "avg_tmpr_c")
    )

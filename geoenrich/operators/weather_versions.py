"""Which weather was published for a cell and date, and since which delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.functions.geohash import valid_point
from geoenrich.operators.weather import reading_order, with_cell

READING = ["lat", "lng", "avg_tmpr_f", "avg_tmpr_c"]
FOLDER = ["year", "month", "day"]


def published_versions(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Every reading that was ever the kept one of its (geohash, raw date), with the folder that brought it.

    Folders arrive in order of date, and after each the kept reading is the
    least of all delivered so far (see ``one_per_cell_day``).  Each task
    first reduces a folder to its least reading, so the window over a cell and
    date sees at most one row per folder, however many rows were delivered.
    Points without a geohash take no part; a null date is a date of its own.
    """
    located = with_cell(weather.where(valid_point("lat", "lng")), precision)
    per_folder = located.groupBy("geohash", "wthr_date", *FOLDER).agg(F.min(reading_order()).alias("_least"))
    pair = W.partitionBy("geohash", "wthr_date").orderBy(*FOLDER)
    so_far = per_folder.withColumn("_kept", F.min("_least").over(pair.rowsBetween(W.unboundedPreceding, 0)))
    before = so_far.withColumn("_before", F.lag("_kept").over(pair))
    versions = before.where(~F.col("_kept").eqNullSafe(F.col("_before")))
    return versions.select(
        "geohash",
        "wthr_date",
        F.row_number().over(pair).alias("version"),
        *FOLDER,
        *[F.col(f"_kept.{c}").alias(c) for c in READING],
        F.lead("day").over(pair).isNull().alias("is_current"),
    )

"""Attaching daily weather to restaurants through their geohash cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.dates import parse_ymd
from geoenrich.functions.geohash import cell_xy, decode_xy, encode_xy, with_geohash
from geoenrich.operators.weather import first_per_cell_day, with_cell
from geoenrich.schemas import ENRICHED_COLUMNS

# Sites of one cell that a task joins with the cell's weather.
SITES_PER_PART = 4096


def add_geohash(sites: DataFrame, precision: int = 4) -> DataFrame:
    """Append ``geohash`` of each row's point; null for unusable points, row count unchanged."""
    return with_geohash(sites, "geohash", precision=precision)


def prefix_collisions(weather: DataFrame, cols=("lat", "lng"), prefix: str = "wthr_") -> DataFrame:
    """Rename the weather point so that both points survive the join."""
    return weather.withColumnsRenamed({c: f"{prefix}{c}" for c in cols})


def add_date_parts(df: DataFrame, date_col: str = "wthr_date") -> DataFrame:
    """year, month and day of a valid trimmed ``YYYY-MM-DD`` date, else null."""
    d = parse_ymd(date_col)
    return df.withColumns(
        {"year": F.year(d).cast("int"), "month": F.month(d).cast("int"), "day": F.dayofmonth(d).cast("int")}
    )


def cell_join(sites: DataFrame, kept_weather: DataFrame, how: str = "left") -> DataFrame:
    """Join of geohashed sites with one-per-cell-day weather on the cell.

    A left join keeps every site row, an inner one those with weather; a null
    cell never matches.  Each site gives a row per day, so the sites of a dense city are dealt into parts of
    ``SITES_PER_PART`` that each meet a copy of their cell's few weather rows:
    no task has to make a whole city's rows.
    """
    w = prefix_collisions(kept_weather).withColumnRenamed("geohash", "_cell")
    count = F.ceil(F.count(F.lit(1)) / SITES_PER_PART).cast("int").alias("_parts")
    # only cells of more than one part, so this stays thousands of times smaller than the sites
    dense = F.broadcast(sites.groupBy(F.col("geohash").alias("_dense")).agg(count).where("_parts > 1 AND _dense IS NOT NULL"))
    parts = F.coalesce("_parts", F.lit(1))
    s = sites.join(dense, F.col("geohash") == F.col("_dense"), "left")
    s = s.withColumn("_part", F.pmod(F.xxhash64(*sites.columns), parts).cast("int")).drop("_dense", "_parts")
    w = w.join(dense, F.col("_cell") == F.col("_dense"), "left")
    w = w.withColumn("_copy", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_dense", "_parts")
    return s.join(w, (s["geohash"] == w["_cell"]) & (s["_part"] == w["_copy"]), how).drop("_cell", "_part", "_copy")


def weather_for_sites(sites: DataFrame, weather: DataFrame, precision: int = 4) -> DataFrame:
    """Weather rows whose cell holds a site, with that cell as ``geohash``, found before any weather shuffle.

    A precision-``p`` grid has at most ``32**p`` cells, so for ``p <= 4`` the
    distinct site cells are at most 2**20 short strings: a proven bound that
    makes broadcasting them safe however large the inputs grow.  The weather
    side is then filtered map-side and only cells that can match are
    deduplicated and shuffled.
    """
    cells = sites.select("geohash").where(F.col("geohash").isNotNull()).distinct()
    # cells meet as numbers, and only weather that stays has its geohash spelled
    cells = cells.select(*[n.alias(c) for n, c in zip(decode_xy("geohash", precision), ("_cx", "_cy"))])
    if 32**precision <= 2**20:
        cells = F.broadcast(cells)
    w = weather.withColumns(dict(zip(("_gx", "_gy"), cell_xy("lat", "lng", precision))))
    w = w.join(cells, (F.col("_gx") == F.col("_cx")) & (F.col("_gy") == F.col("_cy")), "left_semi")
    return w.withColumn("geohash", encode_xy("_gx", "_gy", precision)).drop("_gx", "_gy")


def enrich_with_weather(
    sites: DataFrame, weather: DataFrame, precision: int = 4, prune_cells: bool = True
) -> DataFrame:
    """Every site row with the weather of its cell, one kept reading per cell and raw date.

    ``sites`` carry the restaurant columns and ``geohash``; ``weather`` is the
    raw observations.  A site whose cell has no weather appears once with
    null weather columns.  Folder columns of the weather are not carried.
    With ``prune_cells`` the weather is first cut to cells that hold a site,
    which changes no output row.
    """
    celled = weather_for_sites(sites, weather, precision) if prune_cells else with_cell(weather, precision)
    # dates are parsed once per reading, not once per site and reading
    kept = add_date_parts(first_per_cell_day(celled))
    return cell_join(sites, kept).select(*ENRICHED_COLUMNS)

"""Repairing restaurant points that lie far from their city because of a known slip of the pen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.geo import haversine_km, is_valid_point
from geoenrich.operators.ranking import group_medians

#: A point this far from its city's centre, or nearer, is taken to be right.
NEAR_KM = 50.0


def city_centres(sites: DataFrame) -> DataFrame:
    """``country, city, _lat, _lng``: the median latitude and longitude of each city's valid points."""
    axes = F.explode(F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("degrees")) for c in ("lat", "lng")])).alias("a")
    values = sites.where(is_valid_point("lat", "lng")).select("country", "city", axes).select("country", "city", "a.axis", "a.degrees")
    medians = group_medians(values, ["country", "city", "axis"], "degrees")
    pick = [F.max(F.when(F.col("axis") == c, F.col("median"))).alias(f"_{c}") for c in ("lat", "lng")]
    return medians.groupBy("country", "city").agg(*pick)


def repair_points(sites: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """Every row with its point, repaired where one known slip explains it, and ``repair``.

    ``repair`` is ``missing`` without a point, ``none`` if the point fits its
    city, else the first repair whose point fits: ``swapped`` coordinates,
    ``lat_tenth`` (a lost decimal point) or ``lng_turn`` (a full turn off);
    ``unrepaired`` if none does.  The median keeps wrong points from moving a
    city's centre.
    """

    def fits(lat: Column, lng: Column) -> Column:
        near = haversine_km(lat, lng, "_lat", "_lng") <= near_km
        return is_valid_point(lat, lng) & F.coalesce(near, F.lit(False))

    lat, lng = F.col("lat"), F.col("lng")
    turned = F.when(lng > 0, lng - 360).otherwise(lng + 360)
    tries = [("none", lat, lng), ("swapped", lng, lat), ("lat_tenth", lat / 10, lng), ("lng_turn", lat, turned)]
    point = lambda name, a, b: F.struct(F.lit(name).alias("repair"), a.alias("lat"), b.alias("lng"))
    choice = F.when(lat.isNull() | lng.isNull(), point("missing", lat, lng))
    for name, a, b in tries:
        choice = choice.when(fits(a, b), point(name, a, b))
    judged = sites.join(city_centres(sites), ["country", "city"], "left").withColumn("_p", choice.otherwise(point("unrepaired", lat, lng)))
    return judged.select(*[F.col(f"_p.{c}") if c in ("lat", "lng") else F.col(c) for c in sites.columns], "_p.repair")

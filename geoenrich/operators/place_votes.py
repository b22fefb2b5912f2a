"""Countries and cities of restaurants that lack one, taken from the restaurants around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.geo import is_valid_point
from geoenrich.operators.clean import clean_restaurants, drop_exact_duplicates, require_fields
from geoenrich.operators.spatial import pairs_within
from geoenrich.schemas import RESTAURANT_COLUMNS

PLACE = ["lat", "lng", "country", "city"]


def _folded(c: str) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def fill_places(raw: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Distinct restaurants without a country or city, the missing part filled by vote, with ``n_votes``.

    Complete restaurants within ``radius_km`` vote with their own text; where
    the restaurant has one of the two itself, only those that agree on it
    vote.  Ties go to the smaller country, then city.  Nothing is filled
    without voters (0 votes) or without a valid point.

    Restaurants of one point and place vote and ask together, so a crowded
    address is compared once.
    """
    incomplete = require_fields(raw.select(*RESTAURANT_COLUMNS), ["id", "franchise_id"])
    incomplete = drop_exact_duplicates(incomplete.where("country IS NULL OR city IS NULL"))
    asking = incomplete.where(is_valid_point("lat", "lng")).select(*PLACE).distinct()
    voters = clean_restaurants(raw).where(is_valid_point("lat", "lng") & (F.col("country") != "") & (F.col("city") != ""))
    voters = voters.groupBy(*PLACE).agg(F.count("*").alias("_n")).withColumnsRenamed({c: f"_{c}" for c in PLACE})

    agrees = [F.col(c).isNull() | (_folded(c) == _folded(f"_{c}")) for c in ("country", "city")]
    near = pairs_within(asking, "lat", "lng", voters, "_lat", "_lng", radius_km).where(agrees[0] & agrees[1])
    offers = [F.when(F.col(c).isNull(), F.col(f"_{c}")).alias(f"_{c}") for c in ("country", "city")]
    votes = near.groupBy(*PLACE, *offers).agg(F.sum("_n").alias("_votes"))
    winner = F.min(F.struct((-F.col("_votes")).alias("less"), F.col("_country").alias("country"), F.col("_city").alias("city")))
    won = votes.groupBy(*PLACE).agg(winner.alias("_won")).withColumnsRenamed({c: f"_{c}" for c in PLACE})

    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    filled = {c: F.coalesce(c, f"_won.{c}") for c in ("country", "city")}
    rows = incomplete.join(won, same, "left").withColumns(filled)
    return rows.select(*RESTAURANT_COLUMNS, F.coalesce(-F.col("_won.less"), F.lit(0)).alias("n_votes"))

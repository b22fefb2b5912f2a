"""What became of every delivered line on its way to the enriched output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import build_address
from geoenrich.operators.clean import split_complete
from geoenrich.operators.enrich import add_geohash
from geoenrich.operators.geocode import best_hits
from geoenrich.operators.weather import with_cell
from geoenrich.schemas import REQUIRED_RESTAURANT_FIELDS, RESTAURANT_COLUMNS
from geoenrich.sources.csv_lines import BLANK_LINE, typed_records
from geoenrich.sources.scratch import materialize


def with_point_source(sites: DataFrame, hits: DataFrame) -> DataFrame:
    """Backfilled ``sites`` with ``point_source`` ('file', 'geocoder' or 'none') and the ``request_id`` that gave the point."""
    located, missing = split_complete(sites)
    hits = hits.select("address", "request_id", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    looked_up = missing.withColumn("_address", build_address()).join(hits, F.col("_address") == F.col("address"), "left")
    source = F.when(F.col("request_id").isNull(), "none").otherwise("geocoder")
    looked_up = looked_up.withColumns({"lat": F.col("_lat"), "lng": F.col("_lng"), "point_source": source})
    return located.withColumn("point_source", F.lit("file")).unionByName(
        looked_up.drop("_address", "address", "_lat", "_lng"), allowMissingColumns=True
    )


def rows_per_cell(weather: DataFrame, precision: int = 4) -> DataFrame:
    """``geohash, n_rows``: output rows that the weather join makes of a restaurant in each cell, one per raw date."""
    days = with_cell(weather, precision).where("geohash IS NOT NULL").select("geohash", "wthr_date").distinct()
    return days.groupBy("geohash").agg(F.count(F.lit(1)).alias("n_rows"))


def trace_lines(lines: DataFrame, weather: DataFrame, replies: DataFrame, precision: int = 4) -> DataFrame:
    """One row per delivered line (``file_name, line_no, line``): its fate, its point's source and its output rows.

    ``fate`` is 'header', 'blank', 'rejected' (does not parse), 'incomplete'
    (lacks a required field), 'repeated' (an earlier line holds the same
    record) or 'kept'.  ``kept_file`` and ``kept_line`` name the line that
    stands for the record.  Each fate is worked out from the lines that can
    have it, so only repeated records are joined, and a record delivered very
    often is reduced on every task before it is shuffled.  The sum of
    ``n_rows`` is the row count of the enriched output.
    """
    records, rejected = typed_records(lines)
    complete, incomplete = split_complete(materialize(records), REQUIRED_RESTAURANT_FIELDS)
    first = F.min(F.struct("file_name", "line_no")).alias("_first")
    kept = materialize(complete.groupBy(*RESTAURANT_COLUMNS).agg(first))

    def ended(df: DataFrame, fate: str) -> DataFrame:
        return df.select("file_name", "line_no", F.lit(fate).alias("fate"))

    blank = F.coalesce(F.col("line").rlike(BLANK_LINE), F.lit(True))
    same = [complete[c].eqNullSafe(kept[c]) for c in RESTAURANT_COLUMNS]
    repeated = complete.join(kept, same).where(F.struct("file_name", "line_no") != F.col("_first")).select(
        "file_name", "line_no", F.lit("repeated").alias("fate"), F.col("_first.file_name").alias("kept_file"), F.col("_first.line_no").alias("kept_line")
    )
    placed = add_geohash(with_point_source(kept, best_hits(replies)), precision)
    used = placed.join(rows_per_cell(weather, precision), "geohash", "left").select(
        F.col("_first.file_name").alias("file_name"),
        F.col("_first.line_no").alias("line_no"),
        F.lit("kept").alias("fate"),
        F.col("_first.file_name").alias("kept_file"),
        F.col("_first.line_no").alias("kept_line"),
        "point_source",
        "request_id",
        "geohash",
        F.coalesce("n_rows", F.lit(1)).alias("n_rows"),  # a restaurant without weather is one row
    )
    traced = used
    for part in (
        repeated,
        ended(incomplete, "incomplete"),
        ended(rejected, "rejected"),
        ended(lines.where((F.col("line_no") > 1) & blank), "blank"),
        ended(lines.where("line_no = 1"), "header"),
    ):
        traced = traced.unionByName(part, allowMissingColumns=True)
    return traced.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))

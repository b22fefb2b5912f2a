"""Column layouts shared by the jobs.

Schemas are declared rather than inferred: a CSV round trip would turn small
ids into ints, all-null columns into strings and geohashes such as ``9e12``
into numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RESTAURANT_COLUMNS = [
    "id",
    "franchise_id",
    "franchise_name",
    "restaurant_franchise_id",
    "country",
    "city",
    "lat",
    "lng",
]

RESTAURANT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("franchise_id", LongType()),
        StructField("franchise_name", StringType()),
        StructField("restaurant_franchise_id", LongType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
    ]
)

# Fields without which a restaurant record is dropped by cleaning.
REQUIRED_RESTAURANT_FIELDS = ["id", "franchise_id", "country", "city"]

WEATHER_COLUMNS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]
FOLDER_COLUMNS = ["year", "month", "day"]

WEATHER_SCHEMA = StructType(
    [
        StructField("lng", DoubleType()),
        StructField("lat", DoubleType()),
        StructField("avg_tmpr_f", DoubleType()),
        StructField("avg_tmpr_c", DoubleType()),
        StructField("wthr_date", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

GEOCODE_REPLY_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("address", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

ENRICHED_COLUMNS = RESTAURANT_COLUMNS + [
    "geohash",
    "wthr_lat",
    "wthr_lng",
    "avg_tmpr_f",
    "avg_tmpr_c",
    "wthr_date",
    "year",
    "month",
    "day",
]

ENRICHED_SCHEMA = StructType(
    list(RESTAURANT_SCHEMA.fields)
    + [
        StructField("geohash", StringType()),
        StructField("wthr_lat", DoubleType()),
        StructField("wthr_lng", DoubleType()),
        StructField("avg_tmpr_f", DoubleType()),
        StructField("avg_tmpr_c", DoubleType()),
        StructField("wthr_date", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a ``name.parquet`` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet footers give the schema, so nothing is inferred."""
    return spark.read.parquet(table_path(base_dir, name))


def restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "restaurants")


def weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather")


def geocode_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geocode_replies")


def restaurant_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "restaurant_csv")

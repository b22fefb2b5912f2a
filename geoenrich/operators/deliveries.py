"""A master table of restaurants, kept current by merging delivered files.

The table holds one row per id and lies in buckets of ids.  A merge reads and
rewrites only the buckets that hold ids of the new files; earlier files are
never read again.  The later of two records (by file name, then line) wins
whole, which does not depend on the order of merges, so files may be merged
one by one, all at once or again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators.clean import require_fields
from geoenrich.schemas import RESTAURANT_COLUMNS, RESTAURANT_SCHEMA
from geoenrich.sources.scratch import materialize

#: Folders that ids are dealt into.  A table keeps the number it was begun with.
BUCKETS = 64
_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESTAURANT_SCHEMA.fields)
MASTER_SCHEMA = f"{_DDL}, first_file string, last_file string, last_line bigint, bucket int"


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master table; empty before the first merge."""
    try:
        return spark.read.schema(MASTER_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], MASTER_SCHEMA)
        raise


def _current(rows: DataFrame) -> DataFrame:
    """One row per id: its last record, and the first file that had the id."""
    last = F.max(F.struct("last_file", "last_line", *[c for c in RESTAURANT_COLUMNS if c != "id"])).alias("_last")
    found = rows.groupBy("bucket", "id").agg(last, F.min("first_file").alias("first_file"))
    columns = [F.col("id") if c == "id" else F.col(f"_last.{c}") for c in RESTAURANT_COLUMNS]
    return found.select(*columns, "first_file", "_last.last_file", "_last.last_line", "bucket")


def bucket_of(buckets: int, key: str = "id") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_deliveries(records: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Merge records (restaurant columns, ``file_name``, ``line_no``) into the master table in ``folder``.

    Records without a required field are left out.  The new state of the
    touched buckets is written to the checkpoint folder before it replaces the
    old one; a merge stopped half-way is completed by merging the files again.
    """
    spark = records.sparkSession
    new = require_fields(records).select(
        *RESTAURANT_COLUMNS,
        F.col("file_name").alias("first_file"),
        F.col("file_name").alias("last_file"),
        F.col("line_no").alias("last_line"),
        bucket_of(buckets).alias("bucket"),
    )
    new = materialize(_current(new))
    touched = [row.bucket for row in new.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
    if touched:
        merged = materialize(_current(read_master(spark, folder).where(F.col("bucket").isin(touched)).unionByName(new)))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(folder)

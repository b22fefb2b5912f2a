"""File sources and sinks: CSV folders, date-partitioned Parquet and safe overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoenrich.schemas import ENRICHED_SCHEMA, FOLDER_COLUMNS


#: Options under which a CSV file keeps every value: quotes are doubled, an absent value is a null and ``""`` an empty text.
_EXACT_CSV = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: On reading, a text equal to this one would count as null; it uses characters that Unicode gives no meaning.
_NO_TEXT = "\ue000null\ue001"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Files that a task fills side by side before it sorts the rest, and the rows that each holds in memory.
MAX_OPEN_FILES, OPEN_FILE_BYTES = 256, 4 << 20


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing ``folder``; :func:`read_csv` gives back the same values.

    ``single_file`` gives one part file, as downstream tools often expect:
    upstream work stays parallel and only the final write runs in one task.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**_EXACT_CSV, emptyValue='""', nullValue="").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote, with declared types.

    A header that does not name the schema's columns is an error.  Values may
    span lines, so each file is read by one task.
    """
    reader = spark.read.schema(schema).options(**_EXACT_CSV, emptyValue="", nullValue=_NO_TEXT, enforceSchema=False, multiLine=True)
    return reader.csv(folder)


def write_partitioned(
    df: DataFrame,
    folder: str,
    by: list[str] = FOLDER_COLUMNS,
    overwrite: str = "dynamic",
    gather: bool = True,
) -> None:
    """Write Parquet with one folder per value of ``by``; null values get their own folder.

    ``overwrite="dynamic"`` replaces only the partitions this write has rows
    for and leaves every other partition as it was: a rerun over some days
    refreshes those days.  Note that the null-date partition is shared by all
    days, so a partial rerun replaces it with that run's unmatched rows.
    ``"static"`` replaces the whole output (a full rebuild).

    With ``gather`` the rows are rebalanced by the partition columns first, so
    each date is written by a few tasks of sensible size instead of every task
    writing a small file into every folder; AQE splits an oversized date.
    Without it every task keeps a file open per folder and rows go straight to
    them, neither shuffled nor sorted: for outputs much larger than what they
    are made from.  Spark's
    commit protocol stages files and moves them into place only when the job
    commits, so readers never see a partial file and a stopped run leaves
    nothing that a rerun must clean up.
    """
    if overwrite not in ("dynamic", "static"):
        raise ValueError("overwrite must be 'dynamic' or 'static'")
    writer = (df.hint("rebalance", *by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", overwrite).option("compression", "zstd")
    if gather:
        writer.partitionBy(*by).parquet(folder)
        return
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, str(MAX_OPEN_FILES))
    try:
        writer.option("parquet.block.size", OPEN_FILE_BYTES).partitionBy(*by).parquet(folder)
    finally:
        conf.set(_OPEN_FILES, before)


def write_null_partition(df: DataFrame, folder: str, by: list[str] = FOLDER_COLUMNS) -> None:
    """Replace the rows of ``folder`` whose ``by`` columns are all null with ``df``, also when ``df`` is empty.

    A dynamic overwrite leaves a partition as it was when it has no rows for it.
    """
    path = "/".join([folder.rstrip("/"), *(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in by)])
    df.drop(*by).write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, folder: str, schema: StructType = ENRICHED_SCHEMA) -> DataFrame:
    """Read a partitioned output back with a declared schema.

    Declaring it keeps the partition columns typed even when a folder holds
    only the null partition, whose type Spark could not infer.
    """
    return spark.read.schema(schema).parquet(folder)

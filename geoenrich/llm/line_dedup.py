"""Remove boilerplate lines that spread over many sites.

Each line gets a HyperLogLog sketch of the sites it appears on; sketches are
built on every task and merged by the aggregation.  Where an estimate is too
near the threshold to trust, the distinct sites are counted exactly.  The
first document that holds a boilerplate line keeps it, so no text is lost from
the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.sources.scratch import materialize
from geoenrich.sources.tables import read_table

#: A line on at least this many sites is boilerplate.  Few are enough: where most documents come from
#: one large site, or there are few sites at all, shared lines reach only some of them.
MIN_SITES = 5
#: Sketches hold 2^10 registers: a standard error of about 3 %.
SKETCH_BITS = 10
#: Estimates within this share of the threshold (over six standard errors) are counted exactly.
UNSURE = 0.2


def trimmed(text: Column | str) -> Column:
    """Text less the spaces and control characters (tabs and line ends) around it."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\v\f\r"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines (``line, site, document``; the line as a hash) on ``min_sites`` sites or more.

    Returns ``line`` and ``keeper``, the least document that holds it.
    """
    spread = (
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("document").alias("keeper"), F.count("*").alias("rows"))
        .where(F.col("rows") >= min_sites)
        .withColumn("sites", F.hll_sketch_estimate("sketch"))
        .where(F.col("sites") >= min_sites * (1 - UNSURE))
        .select("line", "keeper", "sites")
    )
    spread = materialize(spread)
    unsure = spread.where(F.col("sites") <= min_sites * (1 + UNSURE))
    exact = (
        lines.join(unsure.select("line"), "line", "left_semi")
        .groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("*").alias("exact_sites"))
    )
    return spread.join(exact, "line", "left").where(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "keeper")


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """All rows of ``docs`` (``doc_id, text, source``) less their boilerplate lines.

    Returns ``document``, the whole input row, with ``clean_text``, ``n_lines``
    and ``n_removed``.  Lines are compared without outer white space; blank
    lines stay.  A null text stays null; a null source is one more site;
    repeated rows fare alike.  A document made of boilerplate alone that
    other documents keep ends as an empty text.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.struct(F.col("doc_id"), F.xxhash64("text").alias("content")).alias("key"),
        F.col("source").cast("string").alias("source"),
        F.split("text", "\n").alias("lines"),
    )
    split = rows.select("key", "source", F.posexplode("lines").alias("place", "words")).withColumn("words", trimmed("words"))
    lines = split.where("words <> ''").select(
        F.xxhash64("words").alias("line"), F.coalesce("source", F.lit("")).alias("site"), F.col("key").alias("document"), "place"
    )
    spread = boilerplate_lines(lines, min_sites)
    removed = (
        lines.join(spread, "line")
        .where(F.col("document") != F.col("keeper"))
        .groupBy(F.col("document").alias("key"))
        .agg(F.collect_set("place").alias("places"))
    )
    none = F.expr("CAST(array() AS array<int>)")
    kept_places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")  # by hashing, so in one pass
    kept = F.transform(kept_places, lambda place: F.get("lines", place))
    return (
        rows.join(removed.select("places", F.col("key.doc_id").alias("_id"), F.col("key.content").alias("_content")),
                  F.col("key.doc_id").eqNullSafe(F.col("_id")) & (F.col("key.content") == F.col("_content")), "left")
        .withColumn("places", F.coalesce("places", none))
        .select(
            "document",
            F.when(F.size("places") == 0, F.col("document.text")).otherwise(F.array_join(kept, "\n")).alias("clean_text"),
            F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
            F.size("places").alias("n_removed"),
        )
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text free of cross-site boilerplate, and how many lines went."""
    cleaned = without_boilerplate(read_table(spark, tables_dir, "documents"))
    return cleaned.select("document.doc_id", F.col("clean_text").alias("text"), "n_lines", "n_removed")

"""Mix document sources to target shares of words.

Every document gets a hash-random key.  Within its source, documents are
sorted by that key in ranges, running word counts are summed range by range,
and the source is cut at exactly its target; a target above the source's size
repeats the source in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: No source is repeated more often than this.
MOST_EPOCHS = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges per source; one task sorts one range.
RANGES = 1024


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``_null, _source, source_size``).

    Weights go round over the sources in code-point order, null last.  A
    source's target stops at ``most_epochs`` times its size and what is over
    is shared among the others by weight, until none is above.  Sources are
    taken in order of size per weight: the first ones reach their bound, and
    the first that does not ends the search.
    """
    place = F.row_number().over(W.orderBy("_null", "_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * float(most_epochs)
    by_need = W.orderBy("_need", "_null", "_source")
    before, onward = by_need.rowsBetween(W.unboundedPreceding, -1), by_need.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_bound", bound)
        .withColumn("_need", F.col("_bound") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_bound").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(onward))
        # the level at the first source below its bound holds for all that follow
        .withColumn("_level", F.min(F.when(F.col("_need") > F.col("_level"), F.struct("_need", "_null", "_source", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least("_bound", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_bound"))))
        .select("_null", "_source", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = 11,
) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id, size, source_size, target, taken`` and ``document``, the
    whole input row.  ``taken`` is the document's size once per epoch; the one
    document at a source's cut gives just the words still missing, so a
    source's sum is its target rounded down.  A null text has no words; a null
    source is a source of its own; repeated rows are taken one by one; an
    empty table gives an empty result.  The same input gives the same mix.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col("source").isNull().alias("_null"),
        F.coalesce(F.col("source"), F.lit("")).alias("_source"),
        key.alias("_key"),
        F.floor((key / 2.0**64 + 0.5) * RANGES).alias("_range"),
    )
    source = W.partitionBy("_null", "_source")
    ranges = (
        rows.groupBy("_null", "_source", "_range")
        .agg(F.sum("size").alias("_words"))
        .withColumn("source_size", F.sum("_words").over(source))
        .withColumn("_earlier", F.sum("_words").over(source.orderBy("_range")) - F.col("_words"))
    )
    sources = ranges.groupBy("_null", "_source").agg(F.max("source_size").alias("source_size"))
    ranges = ranges.join(source_targets(sources, weights, share, most_epochs), ["_null", "_source"]).drop("_words")
    in_range = W.partitionBy("_null", "_source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - F.col("_epochs") * F.col("source_size")
    return (
        rows.join(ranges, ["_null", "_source", "_range"])
        .withColumn("_before", F.col("_earlier") + F.sum("size").over(in_range) - F.col("size"))
        .withColumn("_epochs", epochs)
        .withColumn("taken", F.col("_epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("_before"))))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "document")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row per copy taken, the last one cut to the words still taken.

    Documents without words take part in no epoch and are left out.
    """
    copies = F.transform(
        F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")),
        lambda i: F.least(F.col("size"), F.col("taken") - (i - 1) * F.col("size")),
    )
    rows = mix_sources(docs, **settings).where("taken > 0").withColumn("_words", F.explode(copies))
    words = F.slice(F.regexp_extract_all("document.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("_words").cast("int"))
    text = F.when(F.col("_words") < F.col("size"), F.array_join(words, "")).otherwise(F.col("document.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the standard mix takes of every row of the ``documents`` table."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("document")

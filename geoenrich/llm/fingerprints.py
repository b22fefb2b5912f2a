"""I-Match fingerprints that tell near copies of a document.

Only terms within a band of inverse document frequency count: neither the
words of every text nor those of few.  Each hash covers all of a document's
distinct terms that lie in one fixed random subset of this lexicon.  An edit
changes the hashes of those subsets that hold an edited term: large subsets
tell texts apart, small ones outlast edits of long texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.sources.scratch import fresh_dir
from geoenrich.sources.tables import read_table

#: Terms are hashed to so many places, whatever the corpus holds.
PLACES = 1 << 20
#: Share of documents that hold a term of the lexicon.
RAREST, COMMONEST = 0.001, 0.1
#: Subsets of the lexicon: hashes in a fingerprint.  The first two hold half of its terms, each further two half as many.
FAMILIES = 16
#: Documents by id in ranges of about this many rows; one task sorts a range.
RANGE = 4096
SPACE = r"[\x20\x09-\x0D]+"


def terms(text: Column) -> Column:
    """The distinct hashed terms of a text; null and empty texts have none."""
    words = F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")
    return F.coalesce(F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PLACES)).cast("int"))), F.expr("CAST(array() AS array<int>)"))


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> bytes:
    """One bit per hashed term, set if the share of documents that hold it lies in the band.

    Document frequencies cover every row.  The result has the same size for
    any corpus: ``PLACES`` bits, seven to a byte, so that each byte is an ASCII character.
    """
    n_docs = docs.count()
    frequency = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = bytearray(PLACES // 7 + 1)
    for row in frequency.where(F.col("count").between(rarest * n_docs, commonest * n_docs)).select("term").toLocalIterator():
        band[row.term // 7] |= 1 << row.term % 7
    return bytes(band)


def fingerprint(text: Column, band: bytes) -> Column:
    """``FAMILIES`` hashes of a text, equal for equal texts.

    A text without a term in the band is judged by all its terms; one without
    any term has a fingerprint of its own kind.
    """
    inside = F.lit(bytearray(band))

    def known(term: Column) -> Column:
        seven = F.ascii(F.substring(inside, F.floor(term / 7).cast("int") + 1, F.lit(1)).cast("string"))
        return F.getbit(seven, term % 7) == 1

    chosen = _with(terms(text), lambda t: _with(F.filter(t, known), lambda k: F.when(F.size(k) > 0, k).otherwise(t)))
    return _with(F.sort_array(chosen), lambda t: F.array(*[_subset_hash(t, family) for family in range(FAMILIES)]))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _subset_hash(chosen: Column, family: int) -> Column:
    """Hash of the sorted terms that lie in a fixed random subset; of all terms if none does."""
    bits = F.lit((2 << family // 2) - 1)
    held = F.filter(chosen, lambda t: F.xxhash64(t, F.lit(family)).bitwiseAND(bits) == 0)
    return _with(held, lambda h: F.hash(F.when(F.size(h) > 0, h).otherwise(chosen)))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes in two fingerprints, 0 to 1."""
    same = F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda x: x)
    return F.size(same) / F.lit(float(FAMILIES))


def readable(hashes: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "").cast("string")


def in_ranges(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id, text`` into ranges of ids (``_range``), with the first row of each also at the end of the one before.

    Ranges are cut at quantiles, so their number follows the rows, however far apart the ids lie.
    The copies are marked ``_guest``; the last range gets the first of all.
    The table of first rows is written out, so the join knows its size and
    moves texts only where it is too large to send everywhere.
    """
    placed = docs.withColumn("_place", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double"))
    count = max(2, -(-docs.count() // RANGE))
    cuts = placed.approxQuantile("_place", [i / count for i in range(1, count)], 0.25 / count) or [0.0]
    ranges = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="_place", outputCol="_range")
    rows = ranges.transform(placed).drop("_place")
    everything = W.orderBy("_range").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    firsts = rows.groupBy("_range").agg(F.min(F.struct("doc_id", F.xxhash64("text").alias("content"))).alias("_first"))
    before = F.coalesce(F.lag("_range").over(W.orderBy("_range")), F.max("_range").over(everything))
    path = fresh_dir(docs.sparkSession, "firsts")
    firsts.withColumn("_to", before).write.parquet(path)
    first = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.xxhash64("text") == F.col("_first.content"))
    guests = rows.join(docs.sparkSession.read.parquet(path), "_range").where(first)
    return rows.withColumn("_guest", F.lit(False)).unionByName(
        guests.select(*docs.columns, F.col("_to").alias("_range"), F.lit(True).alias("_guest"))
    )


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next higher ``doc_id``; the last row gets the first.

    ``rows`` come from ``in_ranges``.  Equal ids follow each other by text, null ids come first.
    """
    order = W.partitionBy("_range").orderBy("_guest", "doc_id", F.xxhash64("text"))
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_guest")).drop("_range", "_guest")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of a copy of each whose second half comes from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts count as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon(docs)
    rows = with_next(in_ranges(docs).withColumn("hashes", fingerprint(F.col("text"), band)), ["text", "hashes"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next.text"), F.lit(1), half))
    return (
        rows.withColumn("edited", edited)
        .withColumn("edited_hashes", fingerprint(F.col("edited"), band))
        .select(
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            readable(F.col("hashes")).alias("fingerprint"),
            readable(F.col("edited_hashes")).alias("edited_fingerprint"),
            likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
            likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table, held against edited copies and neighbours."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))

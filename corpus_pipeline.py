"""From raw documents to packed training windows, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the rows it keeps,
with the columns of ``docs`` (the last one: packed pieces).  ``run`` writes
each result to the shared checkpoint folder and reads it back for the next
stage, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.llm.jaccard_join import near_duplicates, with_ids, written
from geoenrich.llm.line_dedup import trimmed, without_boilerplate
from geoenrich.llm.mixing import mixed_documents
from geoenrich.llm.packing import pack_texts
from geoenrich.llm.quality import resampled
from geoenrich.sources.scratch import fresh_dir
from geoenrich.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resampling towards the documents labelled good does not draw."""
    return resampled(docs, read_table(spark, tables_dir, "labels")).where("kept").select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut boilerplate lines; a document of nothing else goes, as others keep each of its lines."""
    cleaned = without_boilerplate(docs)
    columns = [F.col("clean_text").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    n_chars = [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return cleaned.where((F.col("n_removed") == 0) | (trimmed("clean_text") != "")).select(*columns).select(*n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies, once if its row repeats.

    Documents without an id cannot be told apart and stay.
    """
    apart = F.bool_and(F.col("component_id") == F.col("doc_id")).alias("apart")
    kept = written(near_duplicates(docs).groupBy("doc_id").agg(apart, F.count("*").alias("n")).where("apart"), "kept-ids")
    # texts are moved only to tell apart rows that share an id
    same = W.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    shared = with_ids(docs, kept.where("n > 1")).where("doc_id IS NOT NULL").withColumn("_repeat", F.row_number().over(same))
    return with_ids(docs, kept.where("n = 1")).unionByName(shared.where("_repeat = 1").select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut sources to their target shares of words."""
    return mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place them in training windows."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

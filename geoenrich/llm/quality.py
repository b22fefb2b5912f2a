"""Quality filter by importance resampling.

Two generative models count hashed words and word pairs: one of target text
(documents labelled good), one of all text.  A document's weight is the ratio
of its likelihoods under both.  Gumbel noise is added to the log weights and
the k highest are taken, which draws k documents by weight without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.words import mix, word_hashes
from geoenrich.sources.scratch import materialize
from geoenrich.sources.tables import read_table

#: Places that words and word pairs are hashed to; the models have this size for any corpus.
PLACES = 1 << 18
#: Labelled documents that the target model and the choice of k are fitted on; all others are only counted and scored.
LABELLED = 20_000
#: Both models agree on n-grams they know little of: this many are assumed seen as expected.
PRIOR = 10
#: Log weights are means over the n-grams of a document, for texts of so many.
STANDARD_LENGTH = 100
#: Share of held-out good documents that the choice of k may lose.
LOSS = 0.005


def ngram_places(words: np.ndarray) -> np.ndarray:
    """The hashed places of a text's words and pairs of neighbours."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    return (np.concatenate([words, pairs]) % np.uint64(PLACES)).astype(np.int64)


def labelled_sample(labels: DataFrame, size: int = LABELLED) -> DataFrame:
    """Up to ``size`` labelled ids (``doc_id, good, fit``), half to fit on and half held out.

    Good is quality 1 and not toxic; several labels of one id count as the worst.
    """
    good = F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    order = F.xxhash64("doc_id", F.lit(5))
    sample = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(good.alias("good"))
    return sample.orderBy(order, "doc_id").limit(size).withColumn("fit", F.xxhash64("doc_id", F.lit(6)) % 2 == 0)


def log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Per hashed n-gram, the log of its share in target text over that in all text; counts cover every document."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
        for batch in batches:
            for words, wanted in zip(word_hashes(batch["text"].tolist(), False), batch["target"]):
                places = ngram_places(words)
                np.add.at(raw, places, 1)
                if wanted:
                    np.add.at(target, places, 1)
        seen = np.flatnonzero(raw)
        yield pd.DataFrame({"place": seen, "raw": raw[seen], "target": target[seen]})

    wanted = F.broadcast(sample.where("good AND fit").select("doc_id", F.lit(True).alias("target")))
    rows = docs.select("doc_id", "text").join(wanted, "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = (
        rows.mapInPandas(count, "place long, raw long, target long")
        .groupBy("place").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros(PLACES), np.zeros(PLACES)
    raw[counts["place"]], target[counts["place"]] = counts["raw"], counts["target"]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32)


def kth_highest(keys: DataFrame, k: int) -> float:
    """The k-th highest value of column ``key``, by counting in ever narrower bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        inside = keys.where(F.col("key").between(low, high))
        if high <= low or inside.count() <= 10_000:
            return sorted((r.key for r in inside.select("key").toLocalIterator()), reverse=True)[k - 1] if high > low else low
        width = (high - low) / 1000
        bins = inside.groupBy(F.floor((F.col("key") - low) / width).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        for row in sorted(bins.collect(), reverse=True):
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n


def resampled(docs: DataFrame, labels: DataFrame, loss: float = LOSS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) as ``document`` with ``log_weight``, ``key`` and whether it is ``kept``.

    ``labels`` has ``doc_id, quality, toxic``.  k is the number of documents
    that weigh at least as much as all but a share ``loss`` of the held-out
    good ones, so it grows with the corpus.  Texts without words weigh as
    neutral ones.  Without good labelled documents every document stays.
    Rows that tie with the k-th all stay.
    """
    sample = materialize(labelled_sample(labels))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, sample))

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        means = (float(ratios.value[ngram_places(words)].mean()) if len(words) else 0.0 for words in word_hashes(texts.tolist(), False))
        return pd.Series([STANDARD_LENGTH * mean for mean in means], dtype=float)

    chance = (F.xxhash64("document.doc_id", F.lit(7)) / 2.0**64 + 0.5) * (1 - 2e-16) + 1e-16
    scored = (
        docs.select(F.struct("*").alias("document"))
        .withColumn("log_weight", log_weight(F.col("document.text").cast("string")))
        .withColumn("key", F.col("log_weight") - F.log(-F.log(chance)))
    )
    keys = materialize(scored.select("document.doc_id", "log_weight", "key"))
    held_out = keys.join(F.broadcast(sample.where("good AND NOT fit")), "doc_id")
    least = held_out.agg(F.percentile("log_weight", F.lit(loss))).first()[0]
    k = keys.where(F.col("log_weight") >= least).count() if least is not None else 0
    return scored.withColumn("kept", F.col("key") >= kth_highest(keys, k) if k else F.lit(True))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and verdict for every row of the ``documents`` table."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return resampled(docs.select("doc_id", "text"), labels).select("document.doc_id", "log_weight", "key", "kept")

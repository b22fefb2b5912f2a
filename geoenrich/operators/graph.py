"""Connected components of an edge list, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.scratch import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``src``, ``dst``) with the smallest vertex
    of its component.

    Each round every vertex takes the smallest label among itself and its
    neighbours (min-label propagation), then the label of that label
    (pointer jumping); it stops when no label changes.  The
    labels are checkpointed to the shared checkpoint folder every round, so
    lineage stays one round deep and a lost executor costs one round.  The
    driver only ever learns whether a label changed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # a self-loop (src = dst) only declares a vertex; it carries no label
    labels = both.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")).checkpoint()
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    while True:  # labels only fall, so this ends
        offers = both.join(labels.withColumnRenamed("v", "src"), "src").select(F.col("dst").alias("v"), "label")
        # a vertex carries its old label along, so that no join is needed to see what changed
        known = labels.withColumn("_old", F.col("label")).unionByName(offers, allowMissingColumns=True)
        new = known.groupBy("v").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        # shortcut: adopt the label of your label, which halves long chains every round
        hop = new.select(F.col("v").alias("label"), F.col("label").alias("_hop"))
        new = new.join(hop, "label", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"), "_old"
        ).checkpoint()
        labels = new.drop("_old")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels

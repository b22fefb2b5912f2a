"""Global ranking without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.sources.scratch import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Append the 1-based position of every row in ``order``, which must be a total order.

    ``orderBy`` range-partitions the rows, so each task sorts one slice.  The
    id Spark gives rows after the sort carries (partition, row-in-partition);
    counting rows per partition yields one small row per partition, whose
    running sum is the offset of that slice.  The sorted rows are
    checkpointed first, so both uses see the very same ids even if a task is
    retried.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumns(
        {"_part": F.shiftright("_mid", _ROW_BITS), "_row": F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)}
    )
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition of the sort: the offsets table is as small as the partition count.
    ranked = ids.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_row") + 1).drop(
        "_mid", "_part", "_row", "_off"
    )


def running_sum(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Append the sum of ``amount`` over all rows up to and including this one in ``order``, a total order.

    Works as :func:`global_rank` does: slices are summed apart, and one small
    row per slice tells what came before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    before = F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ids.groupBy("_part").agg(F.sum(amount).alias("_sum")).select("_part", F.coalesce(before, F.lit(0)).alias("_off"))
    within = F.sum(amount).over(Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0))
    return ids.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + within).drop("_mid", "_part", "_off")


def group_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group (of an even number, the mean of the middle two), as ``median``.

    Equal values are counted first and then sorted across all groups at once,
    so no task holds a large group whole.  Nulls in ``value`` do not count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    summed = running_sum(counts, [F.col(c) for c in (*keys, value)], "_n", "_upto")
    groups = summed.groupBy(*keys).agg(F.max("_upto").alias("_end"), F.sum("_n").alias("_size"))
    placed = summed.join(groups, keys).withColumn("_upto", F.col("_upto") - F.col("_end") + F.col("_size"))
    middle = [
        F.max(F.when((F.col("_upto") - F.col("_n") < place) & (place <= F.col("_upto")), F.col(value)))
        for place in (F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1)
    ]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median"))

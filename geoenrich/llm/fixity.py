"""Fixity audit of replicated web archives by Merkle trees.

Pages are rendered as WARC records and laid end to end in archive files.  A
tree over a replica has the records' hashes at its leaves; a node covers an
ordered range of byte offsets and hashes what its children hash.  Two replicas
are compared from the roots down, and only ranges whose hashes differ are
opened, so an audit of mostly sound copies touches few records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.sources.scratch import materialize

#: Records are dealt into archive files of about this many bytes.
FILE_BYTES = 1 << 24
#: Bytes that a lowest node covers, ranges that one node joins, and node numbers set aside for each file.
LEAF_BYTES, FAN_OUT, NODES_PER_FILE = 1 << 16, 16, 1 << 20


def warc_record(page_id: Column, url: Column, html: Column) -> Column:
    """One page as a WARC/1.1 resource record; null parts count as empty."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nWARC-Block-Digest: sha256:"),
        F.sha2(body, 256),
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
        body,
        F.lit("\r\n\r\n"),
    )


def archive(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Lay pages (``page_id, url, html``) out in archive files: ``file, start, length, page_id, record``.

    ``start`` is the record's byte offset.  Pages are dealt to files evenly,
    equal ones too, and stand there in page order, null ids first.
    """
    rows = pages.select("page_id", warc_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    rows = rows.withColumn("length", F.octet_length("record").cast("long"))
    files = max(1, -(-(rows.agg(F.sum("length")).first()[0] or 0) // file_bytes))
    before = W.partitionBy("file").orderBy("page_id", "_row").rowsBetween(W.unboundedPreceding, 0)
    return (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .withColumn("file", F.pmod(F.xxhash64("_row"), F.lit(files)))
        .withColumn("start", F.sum("length").over(before) - F.col("length"))
        .select("file", "start", "length", "page_id", "record")
    )


def merkle_levels(replicas: DataFrame) -> list[DataFrame]:
    """The trees of all replicas, one table ``replica, node, hash`` per level, leaves first.

    ``replicas`` has a row per record: ``replica, node, start, length, page_id,
    hash``.  A leaf hashes the records that begin in its range, in order; a
    range holds no more records than fit its bytes, and a node no more than
    ``FAN_OUT`` children, so no group is large.  All trees end at one height.
    """
    entry, name = F.struct("start", "length", "page_id", "hash"), F.col("node")
    levels, below = [], replicas
    while True:
        children = F.to_json(F.sort_array(F.collect_list(entry)), {"ignoreNullFields": "false"})
        nodes = materialize(below.groupBy("replica", name.alias("node")).agg(F.sha2(children, 256).alias("hash")))
        levels.append(nodes)
        if not nodes.agg(F.max("node")).first()[0]:
            return levels
        below, entry, name = nodes, F.struct("node", "hash"), F.floor(F.col("node") / FAN_OUT)


def differing(rows: DataFrame, keys: list[str], *kept: str) -> DataFrame:
    """Keys whose ``hash`` differs between replicas 1 and 2, or that one lacks, with both sides' ``hash`` and ``kept``.

    Both replicas meet in one aggregate, so each table is read once.
    """
    sides = [F.min(F.when(F.col("replica") == r, F.col(c))).alias(f"{side}_{c}") for r, side in ((1, "first"), (2, "second")) for c in ("hash", *kept)]
    return rows.groupBy(*keys).agg(*sides).where(~F.col("first_hash").eqNullSafe(F.col("second_hash")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas of an archive (rows as ``archive`` returns them).

    Returns ``file, start, page_id, fault`` and, for each side, whether its
    record still fits the digest it carries: ``first_sound, second_sound``
    (null where the record is missing).  ``fault`` is ``changed``, ``missing``
    (in the second replica) or ``extra``.  Equal replicas, empty ones too,
    give no rows.  Several records of one page at one offset count as one.
    """
    node = F.col("file") * NODES_PER_FILE + F.floor(F.col("start") / LEAF_BYTES)
    records = materialize(
        first.withColumn("replica", F.lit(1))
        .unionByName(second.withColumn("replica", F.lit(2)))
        .select("replica", node.alias("node"), "file", "start", "length", "page_id", F.sha2("record", 256).alias("hash"), _sound().alias("sound"))
    )
    levels = merkle_levels(records)
    suspects = None
    for nodes in reversed(levels):
        if suspects is not None:
            parent = F.floor(F.col("node") / FAN_OUT)
            nodes = nodes.withColumn("_parent", parent).join(suspects.withColumnRenamed("node", "_parent"), "_parent", "left_semi").drop("_parent")
        suspects = differing(nodes, ["node"]).select("node")
    opened = records.join(suspects, "node", "left_semi").withColumn("page", F.to_json(F.struct("page_id")))
    fault = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("changed")
    return differing(opened, ["file", "start", "page"], "sound", "page_id").select(
        "file", "start", F.coalesce("first_page_id", "second_page_id").alias("page_id"), fault.alias("fault"), "first_sound", "second_sound"
    )


def _sound() -> Column:
    """Whether a record's body has the digest that its head states."""
    body_at = F.instr("record", "\r\n\r\n") + 4
    body = F.substring(F.col("record"), body_at, F.length("record") - body_at - 3)
    return F.sha2(body, 256) == F.regexp_extract("record", "WARC-Block-Digest: sha256:([0-9a-f]*)", 1)

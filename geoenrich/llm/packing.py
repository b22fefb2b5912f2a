"""Pack tokenized documents into training windows of nearly equal fill.

A document's token ids, closed by an end id, are cut into whole windows and a
rest.  The rests are spread over windows by multiway differencing
(Karmarkar-Karp): partial partitions are merged largest against smallest until
one is left, which leaves the windows nearly equal.  If one exceeds the
capacity, the group gets one more window and is partitioned again.

Only lengths and checksums meet in the packing step; ids are made in the pass
over the texts and never shuffled unless asked for.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.sources.scratch import materialize
from geoenrich.sources.tables import read_table

WINDOW = 1024
#: Windows that one packing group fills; more waste less at the group's end, fewer are quicker.
WINDOWS_PER_GROUP = 256
SEGMENT_CHARS = 1 << 16
#: White space between two visible characters: no token reaches across it from the left.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level BPE splits a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class TextTokenizer:
    """Token ids of whole texts from a byte-level BPE rank file (one base-64 token and its rank per line).

    The text of the end-of-text token, which follows the last rank, counts as that token.
    Long texts are encoded stretch by stretch, which bounds memory and gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        while start < len(text):
            cut = _SAFE_CUT.search(text, start + SEGMENT_CHARS) if len(text) - start > SEGMENT_CHARS else None
            end = cut.start() if cut else len(text)
            ids = self.encoding.encode(text[start:end], allowed_special="all")
            parts.append(np.array(ids, "<u4").tobytes())
            start = end
        return b"".join(parts)


def cuts(length: int, window: int) -> list[tuple[int, int]]:
    """Spans of a document of ``length`` tokens: whole windows, then the rest, in two if it is over half a window.

    The smaller pieces let differencing fill windows to about 99 %.
    """
    edges = [*range(0, length, window), length]
    if edges[-1] - edges[-2] > window // 2 and edges[-1] - edges[-2] < window:
        edges.insert(-1, edges[-2] + window // 2)
    return list(zip(edges, edges[1:]))


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut every document (``doc_id``, ``text``) into pieces of at most ``window`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked,
    ``ids``.  A null or empty text has one piece holding the end id alone;
    repeated rows are cut each on its own; other columns are ignored.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextTokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                for at, to in cuts(len(ids) // 4, window):
                    piece = ids[4 * at : 4 * to]
                    rows.append((doc_id, at, to - at, zlib.crc32(piece), len(ids) // 4, *[piece] * with_ids))
                if len(rows) >= 4096:
                    yield _batch(rows, with_ids)
                    rows = []
            if rows:
                yield _batch(rows, with_ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    types = [pa.int64()] * 5 + [pa.binary()] * with_ids
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def difference(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Assign each size to one of ``parts`` sums, nearly equal, by multiway differencing."""
    if not len(sizes) or parts == 1:
        return np.zeros(len(sizes), np.int64)
    sums, made, heap = {}, {}, []
    for i, size in enumerate(sizes):
        sums[i] = np.zeros(parts, np.int64)
        sums[i][0] = size
        heap.append((-int(size), i))
    heapq.heapify(heap)
    root = 0
    for root in range(len(sizes), 2 * len(sizes) - 1):
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-total, kind="stable").astype(np.int32)
        total = total[order]
        sums[root], made[root] = total, (a, b, order)
        heapq.heappush(heap, (int(total[-1] - total[0]), root))
    bins, found = {root: np.arange(parts)}, np.zeros(len(sizes), np.int64)
    for node in range(root, -1, -1):
        own = bins.pop(node)
        if node < len(sizes):
            found[node] = own[0]
            continue
        a, b, order = made.pop(node)
        bins[a] = np.empty_like(own)
        bins[a][order] = own
        bins[b] = bins[a][::-1]
    return found


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size: as few windows as differencing can keep within ``capacity``."""
    parts = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, parts)
        if np.bincount(window, sizes, parts).max(initial=0) <= capacity:
            return window
        parts += 1


def pack(pieces: DataFrame, capacity: int = WINDOW, windows_per_group: int = WINDOWS_PER_GROUP) -> DataFrame:
    """Give each piece (column ``length``, at most ``capacity``) a ``sequence_id`` and its ``offset`` there.

    Groups hold about ``windows_per_group`` windows whatever the input's size,
    and pieces are dealt to them evenly, so no document or source makes a large
    group.  An empty table gives an empty result.
    """
    pieces = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * windows_per_group)))
    schema = "_piece long, sequence_id long, offset long"

    def assign(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "_piece"], ascending=[False, True], ignore_index=True)
        size = rows["length"].to_numpy()
        whole = int((size == capacity).sum())
        window = np.concatenate([np.arange(whole), whole + fill_windows(size[whole:], capacity)])
        rows["sequence_id"] = key[0] * (1 << 32) + window
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[["_piece", "sequence_id", "offset"]]

    spread = F.pmod(F.xxhash64("_piece"), F.lit(groups))
    placed = pieces.select("_piece", "length", spread.alias("_group")).groupBy("_group").applyInPandas(assign, schema)
    return pieces.join(placed, "_piece").drop("_piece")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document of the ``documents`` table cut, packed and checksummed, one row per piece."""
    return pack_texts(read_table(spark, tables_dir, "documents"), tokenizer_path)


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``token_pieces`` and ``pack`` in one; the tokenizer defaults to the byte-level one in ``TOKENIZER_DIR``."""
    return pack(token_pieces(docs, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))

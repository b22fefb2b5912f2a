"""Turn documents into fill-in-the-middle examples.

A text is cut at two unit borders (a unit is a word and the white space before
it) and its middle moved to the end, behind marks.  To find the borders, a
rolling hash cuts the text into chunks where its contents say so, which makes
passages that documents share fall into the same chunks.  A chunk met before,
compared by its whole contents, has its word count and its edges on record;
adding those up leads to the one chunk that holds a border, and only that
chunk is searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of texts that are cut, and percent of those that put the suffix first.
RATE, SUFFIX_FIRST = 50, 80
#: A chunk ends where these bits of the rolling hash are zero: about every 1,024 bytes.
CHUNK_BITS = np.uint32(0x3FF << 22)
#: Bytes that the rolling hash sees, least distance of two ends, and greatest length of a chunk.
SEEN, LEAST, GREATEST = 32, 64, 1 << 16
#: Text is hashed in blocks of this size, and a task keeps chunks of so many bytes in all.
BLOCK_BYTES, KEPT_BYTES = 1 << 20, 1 << 26
_BYTE_VALUE = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACES = frozenset(b" \t\n\v\f\r")
#: Bytes of UTF-8 that do not begin a character.
_CONTINUATION = bytes(range(0x80, 0xC0))


def chunk_ends(raw: bytes) -> list[int]:
    """Where the chunks of ``raw`` end; equal passages have equal ends but for their edges."""
    found = []
    data = np.frombuffer(raw, np.uint8)
    for start in range(0, len(raw), BLOCK_BYTES):
        before = max(0, start - SEEN)
        sums = _BYTE_VALUE[data[before : start + BLOCK_BYTES]]
        width = 1
        while width < SEEN:  # sums of 2, 4, 8 ... neighbours, each shifted by its distance
            sums[width:] = sums[width:] + (sums[:-width] << np.uint32(width))
            width *= 2
        found.append(np.flatnonzero((sums & CHUNK_BITS) == 0) + before + 1)
        found[-1] = found[-1][found[-1] > start]
    ends = np.concatenate([[0], *found])
    ends = ends[1:][np.diff(ends) >= LEAST].tolist()
    whole, last = [], 0
    for end in [*ends, len(raw)]:
        whole.extend(range(last + GREATEST, end, GREATEST))
        last = end
        if end and (not whole or whole[-1] != end):
            whole.append(end)
    return whole


class UnitFinder:
    """Counts the units of texts and finds where one ends, from chunks that it keeps on record."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """Words (parts of words too), characters, and whether the first and last byte are in a word."""
        found = self.known.get(chunk)
        if found is None:
            if self.size > KEPT_BYTES:
                self.known, self.size = {}, 0
            chars = len(chunk.translate(None, _CONTINUATION))
            found = self.known[chunk] = len(chunk.split()), chars, chunk[0] not in _SPACES, chunk[-1] not in _SPACES
            self.size += len(chunk)
        return found

    def read(self, raw: bytes) -> "Units":
        chunks, start = [], 0
        for end in chunk_ends(raw):
            chunks.append(raw[start:end])
            start = end
        return Units(chunks, [self.summary(chunk) for chunk in chunks])


class Units:
    """The units of one text: a word with the white space before it, or white space at the end."""

    def __init__(self, chunks: list[bytes], summaries: list[tuple[int, int, bool, bool]]):
        self.chunks, self.summaries = chunks, summaries
        # a word that goes on in the next chunk ends there
        goes_on = [a[3] and b[2] for a, b in zip(summaries, summaries[1:])] + [False]
        self.ends = [s[0] - more for s, more in zip(summaries, goes_on)]
        self.words = sum(self.ends)
        self.count = self.words + bool(summaries and not summaries[-1][3])

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the ``unit``-th unit; none up to the 0th."""
        size, chars = 0, 0
        if not unit:
            return size, chars
        for chunk, summary, ends in zip(self.chunks, self.summaries, self.ends):
            if 0 < unit <= ends:
                inner = next(islice(_WORD.finditer(chunk), unit - 1, None)).end()
                return size + inner, chars + len(chunk[:inner].translate(None, _CONTINUATION))
            unit, size, chars = unit - ends, size + len(chunk), chars + summary[1]
        return size, chars


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    ``n`` counts the text's units.  ``form`` is ``spm`` (suffix, prefix,
    middle), ``psm`` (prefix, suffix, middle) or ``plain``: the text as it is,
    without lengths.  Cuts and form depend on the seed and ``doc_id`` alone, so
    repeated rows fare alike and reruns agree; a null id draws as one without
    digits.  A null text counts as empty; empty texts and those that hold a
    mark stay plain.  Further columns are ignored.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def rebuild(finder: UnitFinder, doc_id: int | None, raw: bytes) -> tuple:
        units = finder.read(raw)
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        if not raw or draws[2] % 100 >= rate or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, units.count, "plain", None, None, raw
        (first, first_chars), (second, second_chars) = (units.end_of(u) for u in sorted(d % (units.count + 1) for d in draws[:2]))
        before, after = PREFIX + raw[:first], SUFFIX + raw[second:]
        form, head = ("spm", after + before) if draws[3] % 100 < suffix_first else ("psm", before + after)
        return doc_id, units.count, form, first_chars, second_chars - first_chars, head + MIDDLE + raw[first:second]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = UnitFinder()
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(rebuild(finder, doc_id, text.as_py() or b""))
                size += len(rows[-1][-1])
                if size > BLOCK_BYTES * 16:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    made = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(cut, schema)
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    prefix_mark, suffix_mark, middle_mark = (mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE))
    head = F.substring_index(output, middle_mark, 1)
    prefix = F.substring_index(F.substring_index(head, prefix_mark, -1), suffix_mark, 1)
    suffix = F.substring_index(F.substring_index(head, suffix_mark, -1), prefix_mark, 1)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.substring_index(output, middle_mark, -1), suffix))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, its cuts, and digests of output and restored text."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digests = [F.sha2(F.col("output"), 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)

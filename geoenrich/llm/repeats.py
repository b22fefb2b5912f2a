"""Remove passages that an earlier document already has, byte for byte.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
id is cut.  Suffixes are indexed sparsely: in each such string, the positions
whose next ``GRAM`` bytes hash lowest are its anchors, so equal strings have
equal anchors.  Anchors that occur once are dropped; the others meet in slices
of hash space with the bytes around them.  There a logarithmic family of
suffix arrays finds the strings seen before: each new batch of suffixes is
sorted, scanned against the existing levels, and joins them, and levels of
like size are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.words import among, mix, pack, unpack
from geoenrich.sources.tables import read_table

LENGTH, GRAM = 50, 16
#: Anchor positions per string, and bytes around an anchor that its strings cover.
SPAN = LENGTH - GRAM + 1
CONTEXT = SPAN - 1 + LENGTH
#: One task looks up the anchors, and one compares the suffixes, of about this many bytes of text.
ANCHOR_BYTES, SUFFIX_BYTES = 1 << 24, 1 << 23
#: Contexts that a task gathers before it sends them on.
GATHERED = 100_000
#: Suffix strings that are indexed at a time.
BATCH = 1 << 14
#: Stands for what lies beyond a text; UTF-8 has no such byte.
OUTSIDE = 0xFF

_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(CONTEXT, _FACTOR, np.uint64))
_INVERSE = np.cumprod(np.full(CONTEXT, pow(_FACTOR, -1, 1 << 64), np.uint64))


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each run of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = best(x[:-done], x[done:]), 2 * done
    return best(x[: len(x) - (width - done)], x[width - done :]) if width > done else x


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; shorter texts than ``LENGTH`` have none."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram, done = data.astype(np.uint64), 1
    while done < 8:  # eight bytes make one number
        gram = gram[:-done] | gram[done:] << np.uint64(8 * done)
        done *= 2
    hashes = mix(gram[:-8] * np.uint64(_FACTOR) + mix(gram[8:]))
    lowest = _sliding(np.minimum, hashes, SPAN)
    edge = np.zeros(SPAN - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([edge, lowest, edge]), SPAN))
    return chosen, hashes[chosen]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _slices(keys: np.ndarray, count: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) * count >> 32


def repeated_anchors(docs: DataFrame, slices: int) -> DataFrame:
    """``row, position`` of each anchor whose hash occurs more than once in ``docs`` (``row, text``)."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [anchors(_bytes(text)) for text in rows["text"]]
            position = np.concatenate([p for p, _ in found]).astype(np.uint32)
            keys = np.concatenate([k for _, k in found])
            owner = np.repeat(np.arange(len(found), dtype=np.uint32), [len(p) for p, _ in found])
            order = np.argsort(keys, kind="stable")
            keys, position, owner = keys[order], position[order], owner[order]
            first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            single = first & np.append(first[1:], True)[: len(keys)]
            row = rows["row"].to_numpy()
            # known here to occur again: listed without keys, and only one of each is looked up for the sake of other tasks
            known = (int(row[0]) % slices, pack(keys[:0].astype(np.uint32)), pack(owner[~single]), pack(position[~single]), row.tobytes())
            position[~single] = np.uint32(0xFFFFFFFF)
            keys, position, owner = keys[first], position[first], owner[first]
            edges = np.searchsorted(_slices(keys, slices), np.arange(1, slices))
            parts = zip(*(np.split(x, edges) for x in (keys.astype(np.uint32), owner, position)))
            yield pd.DataFrame(
                [known] + [(i, pack(np.diff(k, prepend=k[:1] * 0)), pack(o), pack(p), row.tobytes()) for i, (k, o, p) in enumerate(parts)],
                columns=["slice", "keys", "owners", "positions", "rows"],
            )

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        row = [np.frombuffer(r, np.int64)[unpack(o, np.uint32)] for r, o in zip(rows["rows"], rows["owners"])]
        position = [unpack(x, np.uint32) for x in rows["positions"]]
        keys = [np.cumsum(unpack(x, np.uint32), dtype=np.uint32) for x in rows["keys"]]
        ordered = np.sort(np.concatenate(keys))
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        chosen = [(among(k, again) & (p != 0xFFFFFFFF)) if len(k) else np.ones(len(p), bool) for k, p in zip(keys, position)]
        row, position = (np.concatenate([x[c] for x, c in zip(side, chosen)]) for side in (row, position))
        return pd.DataFrame({"row": row, "position": position.astype(np.int64)})

    sent = docs.select("row", "text").mapInPandas(send, "slice int, keys binary, owners binary, positions binary, rows binary")
    return sent.groupBy("slice").applyInPandas(look_up, "row long, position long")


class SuffixLevels:
    """Sorted arrays of suffix strings (by hash) with the least document of each, in levels of growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Index a batch and tell which of its suffixes some smaller document has.

        Documents ascend within a batch and from batch to batch, so a stable sort puts the least first.
        """
        order = np.argsort(suffixes, kind="stable")
        ordered, owner = suffixes[order], documents[order]
        first = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        known, least = ordered[first], owner[first]
        before = least.copy()
        for keys, owners in self.levels:
            at = np.minimum(np.searchsorted(keys, known), len(keys) - 1)
            before = np.where(keys[at] == known, np.minimum(before, owners[at]), before)
        seen = np.empty(len(suffixes), bool)
        seen[order] = before[np.cumsum(first) - 1] < owner
        while self.levels and len(self.levels[-1][0]) <= 2 * len(known):
            keys, owners = self.levels.pop()
            keys, owners = np.concatenate([keys, known]), np.concatenate([owners, least])
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            first = np.append(True, keys[1:] != keys[:-1])
            known, least = keys[first], owners[first]
        if len(known):
            self.levels.append((known, least))
        return seen


def seen_before(contexts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For the bytes around each anchor, which of the ``SPAN`` strings there a smaller document has too.

    Equal surroundings are indexed once, for the least document; all later ones have been seen whole.
    """
    whole = np.concatenate(
        [(_BYTE_VALUE[contexts[i : i + BATCH]] * _POWERS).sum(axis=1) for i in range(0, len(contexts), BATCH)] or [np.empty(0, np.uint64)]
    )
    order = np.lexsort((documents, whole))
    first = np.append(True, whole[order][1:] != whole[order][:-1])[: len(order)]
    chosen, group = order[first], np.empty(len(order), np.int64)
    group[order] = np.cumsum(first) - 1
    seen, inside = _seen(contexts[chosen], documents[chosen])
    return np.where((documents > documents[chosen][group])[:, None], inside[group], seen[group])


def _seen(contexts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings a smaller document has, and which lie inside their text."""
    index, seen, within = SuffixLevels(), *np.zeros((2, len(contexts), SPAN), bool)
    order = np.argsort(documents, kind="stable")
    for start in range(0, len(order), BATCH):
        some = order[start : start + BATCH]
        sums = np.zeros((len(some), CONTEXT + 1), np.uint64)
        np.cumsum(_BYTE_VALUE[contexts[some]] * _POWERS, axis=1, out=sums[:, 1:])
        strings = mix((sums[:, LENGTH:] - sums[:, :-LENGTH]) * _INVERSE[:SPAN])
        outside = np.cumsum(np.pad(contexts[some] == OUTSIDE, ((0, 0), (1, 0))), axis=1)
        inside = outside[:, LENGTH:] == outside[:, :-LENGTH]
        found = np.zeros(inside.shape, bool)
        found[inside] = index.add(strings[inside], np.broadcast_to(documents[some][:, None], inside.shape)[inside])
        seen[some], within[some] = found, inside
    return seen, within


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) less what an earlier document has.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, the last one as
    bytes: a cut may fall within a character.  Null texts count as empty; null
    ids come before all others; rows of one id never cut each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchor_slices, suffix_slices = (max(1, -(-size // b)) for b in (ANCHOR_BYTES, SUFFIX_BYTES))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    placed = repeated_anchors(docs, anchor_slices).groupBy("row").agg(F.collect_set("position").alias("positions"))

    def surround(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        gathered = 0

        def send() -> pd.DataFrame:
            lengths = [len(f[0]) for f in found]
            contexts, position = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            document, row = (np.repeat(np.array([f[i] for f in found], np.int64), lengths) for i in (2, 3))
            grams = np.ascontiguousarray(contexts[:, SPAN - 1 : SPAN - 1 + GRAM]).view(np.uint64)
            part = _slices(mix(grams[:, 0] + mix(grams[:, 1])), suffix_slices)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(1, suffix_slices))
            parts = zip(*(np.split(x[order], edges) for x in (contexts, position, document, row)))
            return pd.DataFrame(
                [(i, pack(c.ravel()), pack(p), pack(d), pack(r)) for i, (c, p, d, r) in enumerate(parts) if len(p)],
                columns=["slice", "contexts", "positions", "documents", "rows"],
            )

        for rows in batches:
            for document, text, row, positions in rows[["order", "text", "row", "positions"]].itertuples(index=False):
                padded = np.pad(_bytes(text), (SPAN - 1, LENGTH), constant_values=OUTSIDE)
                windows = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)
                positions = np.sort(np.asarray(positions, np.int64))
                for start in range(0, len(positions), GATHERED):
                    some = positions[start : start + GATHERED]
                    found.append((windows[some], some, document, row))
                    gathered += len(some)
                    if gathered >= GATHERED:
                        yield send()
                        found.clear()
                        gathered = 0
        if found:
            yield send()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        contexts = np.concatenate([unpack(c, np.uint8) for c in rows["contexts"]]).reshape(-1, CONTEXT)
        position, document, row = (np.concatenate([unpack(x, np.int64) for x in rows[c]]) for c in ("positions", "documents", "rows"))
        seen = np.pad(seen_before(contexts, document), ((0, 0), (1, 1))).view(np.int8)
        change = np.diff(seen, axis=1)
        (own, start), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
        # a span is one number: where it starts, and its length in the last eight bits
        return pd.DataFrame({"row": row[own], "span": (position[own] - (SPAN - 1) + start) << 8 | (end - start - 1 + LENGTH)})

    order = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("order")
    spans = (
        docs.join(placed, "row")
        .select(order, "text", "row", "positions")
        .mapInPandas(surround, "slice int, contexts binary, positions binary, documents binary, rows binary")
        .groupBy("slice")
        .applyInPandas(compare, "row long, span long")
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, spans in zip(rows.pop("text"), rows.pop("spans")):
                data = _bytes(text)
                spans = np.asarray([] if spans is None else spans, np.int64)
                start, end = spans >> 8, (spans >> 8) + (spans & 255)
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int((np.diff(gone.view(np.int8), prepend=0) == 1).sum())
                out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield rows.assign(**dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), map(list, zip(*out)))))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.join(spans, "row", "left").select("doc_id", "text", "spans").mapInPandas(cut, schema)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are cut, as a checksum."""
    cleaned = without_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Exact token counts at every prefix of a text, so that budgets never need a second encoding.

The tokenizer (a ``tokenizers`` file) merges bytes of lower-cased words whose
last symbol carries a word-end mark.  Dynamic programming over a word's
prefixes finds the last token of each: the one that the merge rules leave apart
from the last token before it.  Its count is one more than that of the shorter
prefix.  Words repeat, so a task keeps the counts of those it has met and a
text costs one look-up per word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoenrich.llm.words import pack, unpack
from geoenrich.sources.tables import read_table

#: Tokens that a text may have before it counts as over the limit.
LIMIT = 2048
#: Characters of a text counted at a time, and words whose counts a task keeps (under 200 MB).
BLOCK_CHARS, KEPT_WORDS = 1 << 20, 1 << 20
#: A word with the white space before it, or what white space is left at the end.
_UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
#: What the tokenizer takes for a word, in lower-case ASCII text.
_ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x20\x09-\x0Da-z0-9]+")


class MergeRules:
    """Token counts of a single word's prefixes under byte-pair merges with a word-end mark."""

    def __init__(self, merges: list[list[str]], end: str, symbols: set[str]):
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.made_of = {a + b: (a, b) for a, b in merges}
        self.end, self.tokens = end, symbols
        self.longest = max(map(len, symbols))
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """The symbols that stand at one edge of a token while it is built, and the merge that takes each up."""
        taken = float("inf")
        while True:
            yield token, taken
            if token not in self.made_of:
                return
            parts = self.made_of[token]
            taken, token = self.rank[parts], parts[side]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two neighbouring tokens; of equal merges, the leftmost comes first."""
        for x, x_taken in self._edge(left, 1):
            for y, y_taken in self._edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_taken and rank <= y_taken:
                    return False
        return True

    def counts(self, word: str, whole_only: bool = False) -> list[int]:
        """Tokens of each prefix of ``word`` as a word of its own, or of the whole word alone."""
        tokens, stay_apart, longest, size = self.tokens, self.stay_apart, self.longest, len(word)
        last, count, closed = [""], [0], []
        for end in range(1, size + 1):
            first = end - longest if end > longest else 0
            if end == size or not whole_only:
                for start in range(first, end):
                    token = word[start:end] + self.end
                    if token in tokens and (not start or stay_apart(last[start], token)):
                        closed.append(count[start] + 1)
                        break
            if end < size:
                for start in range(first, end):
                    token = word[start:end]
                    if token in tokens and (not start or stay_apart(last[start], token)):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        return closed


class Kept(dict):
    """Values made when first asked for; when there are too many, those not asked for lately are dropped."""

    def __init__(self, make: Callable[[str], int], most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key: str) -> int:
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class PrefixCounter:
    """Exact token counts of texts and of their prefixes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        self.rules = MergeRules(model["merges"], model["end_of_word_suffix"], set(model["vocab"]))
        tokenizer = Tokenizer.from_file(path)
        self.normal, self.words = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"] for t in rules["added_tokens"]}
        self.parts = regex.compile(f"({'|'.join(map(regex.escape, self.special))}|\\s+)")
        self.word_tokens = Kept(lambda word: self.rules.counts(word, whole_only=True)[0], KEPT_WORDS)
        self.unit_tokens = Kept(self._whole, KEPT_WORDS)

    def _whole(self, unit: str) -> int:
        """Tokens of a word with what white space and punctuation it has."""
        if unit.isascii() and "<|" not in unit and unit.strip(" \t\n\v\f\r").isprintable():
            return sum(map(self.word_tokens.__getitem__, _ASCII_WORD.findall(unit.lower())))
        parts = self.parts.split(unit)
        words = (word for part in parts[::2] for word, _ in self.words(self.normal(part)))
        return sum(map(self.word_tokens.__getitem__, words)) + sum(part in self.special for part in parts[1::2])

    def prefixes(self, unit: str) -> list[int]:
        """Tokens up to each character of a unit."""
        counts, total, before = [], 0, ""
        for place, part in enumerate(self.parts.split(unit)):
            if place % 2 == 0:
                own = self._plain(part)
            elif part in self.special:  # until its last character it is ordinary text and may continue the word before
                own = [n - (self._plain(before) or [0])[-1] for n in self._plain(before + part[:-1])[len(before) :]] + [1]
            else:
                own = [0] * len(part)
            counts += [total + n for n in own]
            total = counts[-1] if counts else 0
            before = part if place % 2 == 0 else ""
        return counts

    def _plain(self, text: str) -> list[int]:
        """Tokens up to each character of a text without white space and special tokens."""
        counts, total = [0], 0
        for word, _ in self.words(self.normal(text)):
            ends = self.rules.counts(word)
            if len(word) == 3 and word[0] == "'" and word[1].isalpha():
                ends[1] = 2  # a contraction less its last letter is an apostrophe and a word
            counts += [total + n for n in ends]
            total = counts[-1]
        # ``counts`` goes by bytes of the normal form; a letter and its accents count as one character
        characters = text if text.isascii() else regex.findall(r"\X", text)
        sizes = [1] * len(text) if text.isascii() else [len(self.normal(c).encode()) for c in characters]
        if sum(sizes) != len(counts) - 1:
            return [total] * len(text)
        return [counts[end] for c, end in zip(characters, accumulate(sizes)) for _ in c]

    def blocks(self, text: str) -> Iterator[tuple[list[str], np.ndarray]]:
        """The units of ``text``, many at a time, with the tokens up to the end of each."""
        start, total = 0, 0
        while start < len(text):
            cut = _SPACE.search(text, start + BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            units = _UNIT.findall(text, start, end)
            totals = np.cumsum(np.fromiter(map(self.unit_tokens.__getitem__, units), np.int64, len(units))) + total
            yield units, totals
            start, total = end, int(totals[-1])

    def count(self, text: str, budgets: tuple[int, ...] = ()) -> tuple[int, list[int]]:
        """Tokens of ``text``, and how many characters its longest prefix within each budget has."""
        total, chars, kept = 0, 0, [len(text)] * len(budgets)
        for units, totals in self.blocks(text):
            for i, budget in enumerate(budgets):
                if total <= budget < totals[-1]:  # no later unit has a prefix within the budget
                    place = int(np.searchsorted(totals, budget, "right"))
                    base = int(totals[place - 1]) if place else total
                    inner = [at for at, n in enumerate(self.prefixes(units[place]), 1) if base + n <= budget]
                    kept[i] = chars + sum(map(len, units[:place])) + max(inner, default=0)
            total, chars = int(totals[-1]), chars + sum(map(len, units)) if budgets else 0
        return total, kept

    def every_prefix(self, text: str) -> np.ndarray:
        """Tokens up to each character of ``text``."""
        found, total = [np.empty(0, np.int64)], 0
        for units, totals in self.blocks(text):
            for unit, after in zip(units, totals.tolist()):
                found.append(np.array(self.prefixes(unit)) + total)
                total = after
        return np.concatenate(found)


@lru_cache(1)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, so that they share the words it has met."""
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer_path: str, budgets: tuple[int, ...] = (LIMIT,), with_prefixes: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, kept_chars`` for every row of ``docs`` (``doc_id, text``).

    ``kept_chars`` tells, for each budget, how many characters the longest
    prefix within it has.  ``with_prefixes`` adds ``prefix_tokens``, the count
    at every character, for :func:`counts_at`.  A null text counts as empty: no
    bytes, no tokens.  Repeated rows and null ids are counted like others;
    further columns are ignored.  Memory does not grow with a text's length
    unless its prefixes are asked for.
    """
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("kept_chars", pa.list_(pa.int64()))]
    fields += [("prefix_tokens", pa.binary())] * with_prefixes
    schema = "doc_id long, n_bytes long, n_tokens long, kept_chars array<long>" + ", prefix_tokens binary" * with_prefixes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                stored = [pack(np.diff(counter.every_prefix(text), prepend=0).astype(np.int32))] if with_prefixes else []
                rows.append((doc_id, len(text.encode()), *counter.count(text, budgets), *stored))
            if rows:
                columns = [pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)


def counts_at(prefix_tokens: bytes) -> np.ndarray:
    """Tokens up to each character, from a stored ``prefix_tokens``."""
    return np.cumsum(unpack(prefix_tokens, np.int32), dtype=np.int64)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document and whether it is over the limit.

    The tokenizer defaults to the word-end one in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts(read_table(spark, tables_dir, "documents"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))

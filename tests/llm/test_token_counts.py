"""Token counts at prefixes against the tokenizer library, which encodes each prefix anew."""

from __future__ import annotations

import os

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geoenrich.llm.token_counts import PrefixCounter, counts_at, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(PATH)
# pieces that meet in unusual ways; made up for the test
PIECES = ["the", "ing", "aaaa", "'re", "'", "s", "!", "..", "<|endoftext|>", "<|", " ", "\n", "\xa0", "\x1c", "\x85", "1", "23", "é", "é", "́", "İ", "ß", "Σ", "日本", "한", "👍🏽"]


def encoded(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PIECES), max_size=9).map("".join), st.text(st.characters(exclude_categories=["Cs"]), max_size=12)))
def test_every_prefix_equals_a_new_encoding(text):
    counts = COUNTER.every_prefix(text)
    assert len(counts) == len(text)
    for character in regex.finditer(r"\X", text):
        assert counts[character.end() - 1] == encoded(text[: character.end()])
    assert COUNTER.count(text)[0] == encoded(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.integers(0, 12))
def test_budget_gives_the_longest_prefix(text, budget):
    counts = COUNTER.every_prefix(text)
    longest = max((i for i, n in enumerate(counts, 1) if n <= budget), default=0)
    assert COUNTER.count(text, (budget,))[1] == [longest]


@pytest.mark.parametrize("text", ["a" * 30_000, " " * 3_000_000, "word " * 500_000])
def test_very_long_texts(text):
    assert COUNTER.count(text)[0] == encoded(text)


def test_odd_rows(spark):
    rows = [(1, "Hello, world", "x"), (1, "Hello, world", "x"), (None, "a\r\nb", "x"), (2, None, None), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts(docs, PATH, budgets=(1, 100), with_prefixes=True).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.kept_chars) for r in found) == [
        (0, 4, 2, [3, 4]), (1, 12, 3, [5, 12]), (1, 12, 3, [5, 12]), (2, 0, 0, [0, 0]), (3, 0, 0, [0, 0])
    ]
    stored = next(r.prefix_tokens for r in found if r.doc_id == 1)
    assert counts_at(stored).tolist() == [encoded("Hello, world"[:i]) for i in range(1, 13)]
    assert token_counts(docs.limit(0), PATH).count() == 0

"""Fill-in-the-middle examples against a plain split into units, and back to the text."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoenrich.llm.infilling import UnitFinder, chunk_ends, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
FINDER = UnitFinder()


def example(doc_id: int, text: str) -> tuple:
    """What the operator should return, by cutting a list of units."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), output


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["word", "é", "日本", " ", "\n", "\t ", "\xa0", "a" * 700, "ab " * 900]), max_size=30).map("".join))
def test_units_end_where_a_plain_split_has_them(text):
    units = FINDER.read(text.encode())
    spans = [0, *(m.end() for m in UNIT.finditer(text))]
    assert units.count == len(spans) - 1
    for unit, chars in enumerate(spans):
        assert units.end_of(unit) == (len(text[:chars].encode()), chars)


def test_shared_passages_share_chunks():
    passage = " ".join(str(i * i) for i in range(5000)).encode()
    chunks = []
    for raw in (b"one start " + passage, b"quite another start " + passage):
        ends = chunk_ends(raw)
        chunks.append({raw[a:b] for a, b in zip([0, *ends], ends)})
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0])


def test_documents_equal_plain_cuts_and_come_back(spark):
    texts = ["", " ", "one", "two words", " lead and trail \n", "has <M> inside", "é\r\nü\tß", "long " * 50_000, "x" * 200_000]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)
    made = fill_in_middle(docs)
    assert sorted(map(tuple, made.collect()), key=lambda r: r[0]) == [example(i, text) for i, text, _ in rows]
    back = made.select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: text for i, text, _ in rows}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, None)], "doc_id long, text string")
    found = fill_in_middle(docs).collect()
    assert len({tuple(r) for r in found if r.doc_id is None}) == 1
    assert [tuple(r) for r in found if r.doc_id == 7] == [(7, 0, "plain", None, None, "")]
    assert fill_in_middle(docs.limit(0)).count() == 0

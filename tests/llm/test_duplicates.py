"""Near-duplicate join and passage removal against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from geoenrich.llm.line_dedup import without_boilerplate
from geoenrich.llm.repeats import without_repeats

SCHEMA = "doc_id long, text string, source string, slice string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(25)]
    texts = list(base)
    for text in base[:12]:
        for edits in (0, 1, 3, 8):
            copy = text.split(" ")
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [base[0].upper(), base[13] + "\n" + base[14], None, "", "  \n", "one", "one", "two words", "é" * 60, "ab" * 90, "ab" * 70]
    rng.shuffle(texts)
    return [(i * 7 + 1, text, None, "x") for i, text in enumerate(texts)]


def expected_components(rows: list[tuple]) -> set[tuple]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {(d, len(sets[d]), label[d]) for d in sets}


def test_near_copies_are_dropped_and_repeated_rows_kept_once(spark):
    copy = " ".join(f"word{i}" for i in range(40))
    rows = [(1, copy), (2, copy + " more"), (3, "one of its own"), (3, "one of its own"), (4, None), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], *rows[4:]]))


def test_passages_match_brute_force(spark):
    rows = made_up_rows()
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) < doc_id:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(1 for i in gone if i - 1 not in gone)
        expected[doc_id] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    found = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == expected


@pytest.mark.parametrize("step", [without_boilerplate, without_repeats])
def test_empty_table(spark, step):
    assert step(spark.createDataFrame([], SCHEMA)).collect() == []


def test_boilerplate_leaves_all_but_its_first_document(spark):
    rows = [(i, f"Accept cookies\nown text {i}\n\nAccept cookies ", f"site{i}", None) for i in range(12)]
    rows += [(50, "rare line\nmore", "site1", None), (51, "rare line", "site2", None), (52, None, None, None), (53, "Accept cookies", None, None)]
    found = {r.document.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].clean_text == rows[0][1]
    assert all(found[i].clean_text == f"own text {i}\n" and found[i].n_removed == 2 for i in range(1, 12))
    assert [found[i].clean_text for i in (50, 51, 52, 53)] == ["rare line\nmore", "rare line", None, ""]


def test_line_on_too_few_sites_stays(spark):
    rows = [(i, "shared\nline", f"site{i % 9}", None) for i in range(40)]
    assert {r.n_removed for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=10).collect()} == {0}


def test_boilerplate_is_found_among_few_sites_and_beside_a_large_one(spark):
    # two thirds of the rows are from one site; the licence line is on five sites, the greeting on four
    sites = ["large", "large", "a", "large", "large", "b", "large", "large", "c", "large", "large", "d"]
    rows = [(i, "Licensed to all\n" + ("Good day\n" if site != "d" else "") + f"own text {i}", site, None) for i, site in enumerate(sites)]
    found = {r.document.doc_id: r.clean_text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: text if i == 0 else text.removeprefix("Licensed to all\n") for i, text, *_ in rows}

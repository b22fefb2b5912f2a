"""Boilerplate lines and archive audits against brute force, and the growth of near-duplicate links."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from geoenrich.llm.fixity import archive, audit
from geoenrich.llm.line_dedup import without_boilerplate

SPACES = " \t\n\v\f\r"


def expected_lines(rows: list[tuple], min_sites: int) -> dict[int, tuple]:
    sites, keeper = defaultdict(set), {}
    for doc_id, text, source in sorted(rows, key=lambda r: r[0]):
        for line in {part.strip(SPACES) for part in (text or "").split("\n")} - {""}:
            sites[line].add(source or "")
            keeper.setdefault(line, doc_id)
    found = {}
    for doc_id, text, _ in rows:
        parts = text.split("\n") if text is not None else []
        kept = [p for p in parts if len(sites[p.strip(SPACES)]) < min_sites or keeper[p.strip(SPACES)] == doc_id]
        found[doc_id] = (None if text is None else "\n".join(kept), len(parts), len(parts) - len(kept))
    return found


def test_boilerplate_matches_brute_force(spark):
    rng = random.Random(5)
    shared = [f"shared line {i}" for i in range(12)]
    rows = []
    for doc_id in range(400):  # made-up pages: some lines indented, some with Windows line ends, some blank
        lines = [rng.choice(["", "\t", "  "]) + rng.choice([*shared[: rng.randint(1, 12)], "", f"own {doc_id}"]) + rng.choice(["", "\r", " "]) for _ in range(rng.randint(0, 9))]
        rows.append((doc_id, "\n".join(lines), rng.choice([None, "hot", "hot", *"abcdefgh"])))
    rows += [(400, None, "a"), (401, "own 3\r\n\r\nshared line 1\r\nmore 3", "b")]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5), 5).collect()
    assert {r.document.doc_id: (r.clean_text, r.n_lines, r.n_removed) for r in found} == expected_lines(rows, 5)


def test_text_of_very_many_lines(spark):
    footer = "\n".join(f"footer {i}" for i in range(50_000))
    rows = [(i, footer + "\n" + "\n".join(f"own {i} {k}" for k in range(50_000)), str(i)) for i in range(5)]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.document.doc_id, r.n_lines, r.n_removed) for r in found) == [(i, 100_000, 50_000 * (i > 0)) for i in range(5)]


def test_audit_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    # made-up pages, a few of them large, laid out in several small archive files
    pages = [(i, f"http://site/{i}", "".join(rng.choices("abc <>é", k=rng.choice([0, 40, 900, 70_000])))) for i in range(300)]
    archive(spark.createDataFrame(pages, "page_id long, url string, html string"), file_bytes=1 << 20).write.parquet(str(tmp_path / "a"))
    first = spark.read.parquet(str(tmp_path / "a"))
    rows = {(r.file, r.start): r for r in first.collect()}
    lost, spoilt, added = (set(rng.sample(sorted(rows), 5)) for _ in range(3))
    spoilt -= lost
    copy = [(*r[:4], r.record[:-6] + "\x00" + r.record[-5:] if key in spoilt else r.record) for key, r in rows.items() if key not in lost]
    copy += [(key[0], key[1] + 1, 10, 1000 + i, "extra") for i, key in enumerate(sorted(added))]
    found = audit(first, spark.createDataFrame(copy, first.schema)).collect()
    expected = {(*k, rows[k].page_id, "missing") for k in lost} | {(*k, rows[k].page_id, "changed") for k in spoilt}
    assert {(r.file, r.start, r.page_id, r.fault) for r in found} == expected | {(k[0], k[1] + 1, 1000 + i, "extra") for i, k in enumerate(sorted(added))}
    assert audit(first, first).count() == 0 and audit(first.limit(0), first.limit(0)).count() == 0

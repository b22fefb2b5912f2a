"""Packing, mixing, search, fingerprints, quality, preference pairs and archive audits on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import fingerprints
from geoenrich.llm.fingerprints import edited_fingerprints
from geoenrich.llm.fixity import archive, audit
from geoenrich.llm.mixing import mix_sources, mixed_documents, source_targets
from geoenrich.llm.packing import fill_windows, pack_texts
from geoenrich.llm.preferences import preference_pairs
from geoenrich.llm.quality import resampled

TEXTS = ["a  b   c", " \n lead\n  x", "", None, "x <|endoftext|> y", "word " * 3000, "it's\tü é", "word " * 3000]


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_texts(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).toPandas()
    for doc_id, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 1024


def test_differencing_fills_windows_evenly():
    sizes = np.random.default_rng(1).integers(1, 512, 2000)
    filled = np.bincount(fill_windows(sizes, 1024), sizes)
    assert filled.max() <= 1024 and filled.mean() > 0.97 * 1024


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", "c", None][i % 4], 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).select("*", "document.source").toPandas()
    assert (found.taken <= 2 * found["size"]).all() and abs(found.groupby("source", dropna=False).target.first().sum() - 1.5 * found["size"].sum()) < 1e-6
    by_source = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert ((by_source.target - by_source.taken).between(0, 1)).all() and (by_source.target <= 2 * by_source["size"]).all()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), " +")))).first()[0] == found.taken.sum()
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes, targets", [((300, 100, 200), (450, 150, 300)), ((1000, 10, 10, 1000), (1495, 20, 20, 1495))])
def test_sources_of_equal_size_per_weight_meet_their_targets(spark, sizes, targets):
    sources = spark.createDataFrame([(False, f"s{i}", size) for i, size in enumerate(sizes)], "_null boolean, _source string, source_size long")
    found = source_targets(sources, weights=(3, 1, 2), share=1.5, most_epochs=2).orderBy("_source").collect()
    assert [r.target for r in found] == pytest.approx(targets)


def test_fingerprints(spark):
    rows = [(i, " ".join(f"w{(i // 2 * 31 + j) % 97}" for j in range(60))) for i in range(20)] + [(90, None), (91, ""), (92, "é")]
    found = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows) and found[0].fingerprint == found[1].fingerprint != found[2].fingerprint
    # the second half gives way to the next text's beginning, so only some hashes hold
    assert found[0].near_next == 1 and 0 < found[0].near_edited < 1 and found[90].fingerprint == found[91].fingerprint and found[92].n_chars == 1


def test_hashes_cover_all_terms_of_their_subset(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words)] + [" ".join(words[:i] + words[i + 1 :]) for i in range(200)]
    hashes = fingerprints.fingerprint(F.col("text"), bytes(fingerprints.PLACES // 7 + 1))
    whole, *shorter = [r.hashes for r in spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", hashes.alias("hashes")).orderBy("i").collect()]
    # half of the terms count for the first hash, a sixteenth for the seventh
    assert 70 < sum(s[0] != whole[0] for s in shorter) < 130 and 3 < sum(s[6] != whole[6] for s in shorter) < 30


def test_far_apart_ids_share_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE", 10)
    ids = [None, *sorted(np.random.default_rng(4).integers(-(1 << 62), 1 << 62, 99).tolist())]
    dealt = fingerprints.in_ranges(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string"))
    assert 5 <= dealt.where("_guest").count() <= 10
    found = {r.doc_id: r.next.doc_id for r in fingerprints.with_next(dealt, ["doc_id"]).collect()}
    assert found == dict(zip(ids, ids[1:] + ids[:1]))


def test_resampling_keeps_good_text(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["sun", "sea", "hill", "tree"] if i % 5 else ["$$$", "!!!"], 50))) for i in range(1000)] + [(5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(500)], "doc_id long, quality int, toxic int")
    kept = {r.document.doc_id for r in resampled(docs, labels).where("kept").collect()}
    unseen = range(500, 1000)
    assert sum(i in kept for i in unseen if i % 5) >= 390 and not any(i in kept for i in unseen if i % 5 == 0)
    assert resampled(docs, labels.limit(0)).where("kept").count() == len(rows)


def test_preference_pairs_render_the_shared_turns_once(spark):
    # conversations made up for the test
    schema = "pair_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, "user", None), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Go away"), (2, 0, "user", None)], schema)
    one, two = preference_pairs(chosen, rejected).orderBy("pair_id").collect()
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n" and one.prompt_turns == 1
    assert [side.text[s.start : s.end] for side in (one.chosen, one.rejected) for s in side.learned] == ["Hello<|im_end|>\n", "Go away<|im_end|>\n"]
    assert two.prompt_turns == 1 and two.chosen.text == two.rejected.text == ""


def test_audit_finds_just_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>" * 300) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    first = archive(pages, file_bytes=1 << 18)
    second = first.where("page_id IS NULL OR page_id <> 9").withColumn("record", F.when(F.col("page_id") == 4, F.translate("record", "p", "q")).otherwise(F.col("record")))
    found = {(r.page_id, r.fault, r.first_sound) for r in audit(first, second).collect()}
    assert found == {(9, "missing", True), (4, "changed", True)} and audit(first, first).count() == 0

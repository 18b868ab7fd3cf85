"""Benchmark passages in documents against a plain search."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from tests.conftest import data_dir
from tests.llm.conftest import PASSAGE, WORDS
from vinca.llm import decontamination, queries
from vinca.llm import words as W

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlaps(texts, items):
    """Words, hit words and items of every text, by a dictionary of windows."""
    windows = {}
    for item, text in items:
        mine = words(text)
        for i in range(max(1, len(mine) - 9) if mine else 0):
            windows.setdefault(tuple(mine[i:i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    for text in texts:
        mine, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(mine) - size + 1):
                if (here := windows.get(tuple(mine[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= here
        yield len(mine), len(hit), found - {None}


def assert_same(found, texts, items):
    rows = found.select("doc.doc_id", "overlap.*").collect()
    want = dict(zip(texts, plain_overlaps(texts.values(), items)))
    assert len(rows) >= len(texts)
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["n_words"], r["n_hit"], set(r["items"])) == want[r["doc_id"]], r["doc_id"]
            assert len(r["items"]) == len(set(r["items"]))


def test_whole_table(spark):
    folder = data_dir("sf0.01")
    docs, tests = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    items = [(r["item_id"], r["text"]) for r in tests.collect()]
    assert_same(decontamination.find_overlaps(docs, tests), texts, items)
    want = dict(zip(texts, plain_overlaps(texts.values(), items)))
    for r in queries.benchmark_overlap(spark, folder).collect():
        names = ",".join(sorted(map(str, want[r["doc_id"]][2])))
        assert r["items_sha256"] == hashlib.sha256(names.encode()).hexdigest()
        assert r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(want[r["doc_id"]][2])


def made_up_items(spark):
    """Items invented for the tests: cuts of the shared passage, one of them
    twice, a single word, one without words, and one without an id."""
    rows = [("a", " ".join(WORDS[:12])), ("b", " ".join(WORDS[5:20])), ("b", "lazy-dog"), ("c", "One?"),
            ("d", " \n"), ("e", None), (None, " ".join(WORDS[-10:])), ("f", " ".join(WORDS[:12]))]
    return rows, spark.createDataFrame(rows, "item_id string, text string")


def test_awkward_documents(spark, awkward, repeated, empty):
    items, tests = made_up_items(spark)
    texts = {r["doc_id"]: r["text"] for r in awkward.collect()}
    assert_same(decontamination.find_overlaps(repeated, tests), texts, items)
    assert decontamination.find_overlaps(empty, tests).count() == 0
    assert_same(decontamination.find_overlaps(awkward, tests.limit(0)), texts, [])
    left = decontamination.remove_affected(awkward, tests)
    assert left.columns == awkward.columns
    clean = {i for i, o in zip(texts, plain_overlaps(texts.values(), items)) if not o[1]}
    assert {r["doc_id"] for r in left.collect()} == clean


def test_test_texts_in_several_blocks(spark, awkward):
    items, tests = made_up_items(spark)
    texts = {r["doc_id"]: r["text"] for r in awkward.collect()}
    assert_same(decontamination.find_overlaps(awkward, tests, block_words=12), texts, items)


def test_matches_across_shard_borders(monkeypatch):
    rng = np.random.default_rng(3)
    text = rng.integers(1, 4, 3000).astype(np.uint64)
    starts = np.arange(0, 2000, 7)
    tests = decontamination.Windows(text, starts, np.where(starts % 2, 10, 4), *[np.zeros(0, np.int64)] * 2, None)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 64)
    found = set(zip(*(a.tolist() for a in decontamination.occurrences(text, tests))))
    assert found == {(p, w) for w, (s, n) in enumerate(zip(starts, tests.lengths))
                     for p in range(len(text) - n + 1) if (text[p:p + n] == text[s:s + n]).all()}


def test_long_texts_are_hashed_in_pieces():
    column = pa.array(["one", None, " ".join(WORDS * 50), "", PASSAGE, "x" * 5000 + " y"], pa.large_string())
    whole = W.words(column, lower=True)
    hashes, first = W.word_hashes(column, lower=True, max_bytes=100)
    assert (hashes == whole.hashes).all() and (first == whole.first).all()

"""Exact and near duplicates against brute force."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.conftest import WORDS, awkward_texts
from vinca.llm import exact_dedup, near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(texts):
    """Smallest reachable id of every text, comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_exact_duplicates(awkward):
    groups = defaultdict(list)
    for i, text in enumerate(awkward_texts()):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(awkward).collect()} == want


def test_exact_duplicates_of_repeated_rows(repeated):
    rows = exact_dedup.exact_duplicates(repeated).collect()
    assert len(rows) == repeated.count()
    assert {r["group_size"] for r in rows if r["doc_id"] == 3} == {2}
    assert all(r["kept"] and r["keep_id"] is None for r in rows if r["doc_id"] is None)


def test_near_duplicates(awkward):
    want = linked(dict(enumerate(awkward_texts())))
    rows = near_dedup.near_duplicates(awkward).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_in_families(spark):
    """Edited copies of a text, and texts that share only a passage."""
    rng = random.Random(4)
    invent = lambda n: [f"{rng.choice(WORDS)}{rng.randint(0, 999)}" for _ in range(n)]
    original, passage, texts = invent(200), invent(150), {}
    for i in range(150):
        copy = original.copy()
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(200)] = "edited"
        texts[i] = " ".join(copy)
        texts[1000 + i] = " ".join(passage + invent(rng.randint(5, 150)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    want = linked(texts)
    wrong = [r for r in rows if (r["n_shingles"], r["component_id"]) != want[r["doc_id"]]]
    assert len(rows) == len(texts) and not wrong
    assert Counter(c for _, c in want.values()).most_common(1)[0][1] > 100


def test_near_duplicates_of_a_text_that_is_not_there(spark, monkeypatch):
    """Edited copies without their original: most are linked with a few others
    only. Small cells, so that buckets are dealt over several."""
    monkeypatch.setattr(near_dedup, "CELL_TEXTS", 60)
    rng = random.Random(7)
    original, texts = [f"{rng.choice(WORDS)}{i}" for i in range(200)], {}
    for i in range(400):
        copy = original.copy()
        for at in rng.sample(range(200), 4):
            copy[at] = f"edit{rng.randint(0, 10 ** 9)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == linked(texts)


def test_rows_without_an_id_and_repeated_rows(repeated, empty):
    rows = near_dedup.near_duplicates(repeated).collect()
    assert len(rows) == repeated.count()
    assert all(r["component_id"] is None for r in rows if r["doc_id"] is None)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r["id"]: r["component"] for r in near_dedup.components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}

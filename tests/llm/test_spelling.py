"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from tests.conftest import data_dir
from vinca.llm import spelling


def near(a, b):
    """Whether two words differ by exactly one letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_letters=6, min_count=5, lead=5):
    counts = Counter(w for t in texts for w in re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= min_letters)
    words = {w: n for w, n in counts.items() if n >= min_count}
    by_size = {}
    for w in words:
        by_size.setdefault(len(w), []).append(w)
    beside = {w: [o for size in (len(w) - 1, len(w), len(w) + 1) for o in by_size.get(size, ()) if near(w, o)]
              for w in words}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= lead * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(beside[w]), words.get(form[w])) for w, n in words.items()}


def test_made_up_words(spark, monkeypatch):
    """Words invented for the test, many of them close, some in chains."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(150)]
    texts = [" ".join(w for w in stems for _ in range(int(2 ** rng.uniform(0, 7)))) for _ in range(3)]
    texts += ["aaaaaa aaaaaaa " * 5, "lettter letter-LETTER " * 9, None, "", "x" * 3000 + " " + "x" * 2999,
              " ".join(["kettle"] * 625 + ["ketle"] * 9 + ["kettla"] * 125 + ["kettlab"] * 25 + ["kettlabc"] * 5)]
    docs = spark.createDataFrame([(t, "n", 3) for t in texts * 2], "text string, word string, n int").repartition(3)
    want = plain_variants(texts * 2)
    assert any(f and r != f for _, f, r, *_ in want)
    for letters in (spelling.PART_LETTERS, 40):
        monkeypatch.setattr(spelling, "PART_LETTERS", letters)
        rows = spelling.variants(docs).collect()
        assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert spelling.variants(docs.limit(0)).count() == 0


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = spelling.variants(docs).collect()
    assert {tuple(r) for r in rows} == plain_variants(r["text"] for r in docs.select("text").collect())

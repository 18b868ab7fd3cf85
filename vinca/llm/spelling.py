"""Group the spelling variants of words by a dictionary of trie-node pairs.

Every frequent word is a path in a trie of all words, and its reversal a path in
a trie of all reversed words. Numbering the nodes turns each beginning and each
ending of a word into an integer, so a word with one letter skipped is a pair of
integers. Two words of equal length that differ in one letter share the pair that
skips it; a word that lacks one letter of another has, undivided, the pair that
skips the letter there. So a join on pairs gives exactly the words at distance
one, and as only one letter of the alphabet can fill a gap, no pair has more
words than the alphabet has letters, and one.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.llm import words as W
from vinca.llm.batches import small_batches
from vinca.session import write_snapshot

_KINDS = bytes(2 if b == 0xC3 else b < 0x80 and chr(b).isalpha() for b in range(256))
PART_LETTERS = 250_000  # of all words that are numbered in one step
EDGE_LETTERS = 24


def latin_letters(raw: bytes) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or U+00C0 to U+00FF. The latter are the
    characters that begin with the byte C3."""
    kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
    inside = kinds > 0
    inside[1:] |= kinds[:-1] == 2
    return inside


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of every word that is long and frequent enough. Counts
    are added up in each worker first, by the words' hashes."""
    def run(batches):
        for batch in batches:
            for _, texts in W.runs(batch.column("text")):
                w = W.words(texts, lower=True, inside_word=latin_letters)
                wide = np.concatenate([[0], np.cumsum(w.data == 0xC3)])
                long = np.flatnonzero(w.stops - w.starts - wide[w.stops] + wide[w.starts] >= min_letters)
                _, at, n = np.unique(w.hashes[long], return_index=True, return_counts=True)
                data, at = w.data.tobytes(), long[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([data[a:b] for a, b in zip(w.starts[at].tolist(), w.stops[at].tolist())],
                              pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    return (small_batches(docs).select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.array([len(t) for t in texts], np.int64))


def _walk(texts: list[str], keys: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the trie nodes of ``texts``, all of one level at a time.

    ``keys`` are the steps that all parts know, in the order of their nodes'
    numbers from 1 on; new nodes are numbered behind them, and ``base`` is added
    to these. Returns every text's nodes end to end, each text's first place (one
    more at the end), and the steps in order of their nodes.
    """
    points, sizes = _points(texts)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    out, node, live = np.zeros(first[-1], np.int64), np.zeros(len(texts), np.int64), np.arange(len(texts))
    starts, steps, used = np.cumsum(sizes) - sizes, [keys], len(keys)
    order = np.argsort(keys)
    for depth in range(int(sizes.max(initial=0))):
        live = live[sizes[live] > depth]
        step = node[live] << 21 | points[starts[live] + depth]
        place = np.searchsorted(keys, step, sorter=order)
        known = order[np.minimum(place, len(keys) - 1)] if len(keys) else place
        shared = keys[known] == step if len(keys) else np.zeros(len(step), bool)
        new, number = np.unique(step[~shared], return_inverse=True)
        node[live[shared]] = known[shared] + 1
        node[live[~shared]] = used + 1 + number
        used += len(new)
        steps.append(new)
        out[first[live] + depth + 1] = node[live]
    out[out > len(keys)] += base
    return out, first, np.concatenate(steps)


def _parts(words: DataFrame, column: str) -> tuple[DataFrame, np.ndarray]:
    """``words`` dealt into ranges of ``column``'s order, as ``part``, and the trie
    steps that ranges share.

    Each range numbers its own nodes. A beginning that two ranges share is also a
    beginning of the edge between them, so the nodes of all edges are numbered
    beforehand.
    """
    chosen = words.filter(F.pmod(F.xxhash64(column), F.lit(PART_LETTERS)) < F.length(column))
    edges = sorted({r[0] for r in chosen.select(F.substring(column, 1, EDGE_LETTERS)).collect()})

    def dealt(batches):
        for batch in batches:
            parts = [bisect_right(edges, word) for word in batch.column(column).to_pylist()]
            yield batch.append_column("part", pa.array(parts, pa.int64()))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return words.mapInArrow(dealt, f"{kinds}, part long"), _walk(edges, np.zeros(0, np.int64), 0)[2]


def number_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``id`` (a number in the order of code points) and
    ``beginnings``, the trie node of every beginning, the empty one first."""
    rows, keys = _parts(words, "word")

    def numbered(part: pa.Table) -> pa.Table:
        base = (part.column("part")[0].as_py() + 1) << 32
        texts = part.column("word").to_pylist()
        nodes, first, _ = _walk(texts, keys, base)
        ids = np.empty(len(texts), np.int64)
        ids[sorted(range(len(texts)), key=texts.__getitem__)] = base + np.arange(len(texts))
        return part.select(["word", "n"]).append_column("id", pa.array(ids)).append_column(
            "beginnings", pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(nodes)))

    return rows.groupBy("part").applyInArrow(numbered, "word string, n long, id long, beginnings array<long>")


def node_pairs(words: DataFrame) -> DataFrame:
    """All pairs of nodes of the words of ``number_words``: with each letter
    skipped (``gap``), and undivided at each place. Of a run of equal letters only
    the last skip stands for a missing letter (``once``), so that no two words meet
    twice."""
    rows, keys = _parts(words.select("id", "n", "beginnings", F.reverse("word").alias("reversed")), "reversed")

    def paired(part: pa.Table) -> pa.Table:
        texts = part.column("reversed").to_pylist()
        endings, first, _ = _walk(texts, keys, (part.column("part")[0].as_py() + 1) << 32)
        beginnings = part.column("beginnings").combine_chunks().flatten().to_numpy()
        points, sizes = _points(texts)
        word = np.repeat(np.arange(len(texts)), sizes + 1)
        at = np.arange(len(word)) - first[word]
        left = sizes[word] - at
        skips = np.flatnonzero(left > 0)
        letter = (np.cumsum(sizes) - sizes)[word[skips]] + left[skips] - 1  # the text is reversed
        last = (left[skips] == 1) | (points[letter] != points[letter - 1])
        owner = np.concatenate([word[skips], word])
        return pa.table({
            "before": np.concatenate([beginnings[skips], beginnings]),
            "behind": np.concatenate([endings[first[word[skips]] + left[skips] - 1], endings[first[word] + left]]),
            "id": part.column("id").to_numpy()[owner], "n": part.column("n").to_numpy()[owner],
            "gap": np.arange(len(owner)) < len(skips), "once": np.concatenate([last, np.ones(len(word), bool)])})

    return rows.groupBy("part").applyInArrow(
        paired, "before long, behind long, id long, n long, gap boolean, once boolean")


def _met(pairs: pa.Table) -> pa.Table:
    """For every word and pair of nodes: how many near words it meets there, and
    the most frequent of them. Words that skip a letter are all near each other;
    the undivided word, of which there is one at most, is near those whose skip
    stands for a missing letter."""
    before, behind, ids, n, gap, once = (pairs.column(c).to_numpy() for c in (
        "before", "behind", "id", "n", "gap", "once"))
    order = np.lexsort((ids, -n, behind, before))
    before, behind, ids, n, gap, once = (c[order] for c in (before, behind, ids, n, gap, once))
    starts = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (behind[1:] != behind[:-1])))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(ids)))
    place, none = np.arange(len(ids)), len(ids)

    def first(chosen: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(chosen, place, none), starts)[group]

    skipping = np.add.reduceat(gap.astype(np.int64), starts)[group]
    missing = np.add.reduceat((gap & once).astype(np.int64), starts)[group]
    top, whole = first(gap), first(~gap)
    second = first(gap & (place != top))
    beside = gap & once & (whole < none)
    near = np.where(gap, skipping - 1 + beside, missing)
    best = np.where(gap, np.where(place == top, second, top), first(gap & once))
    best = np.where(beside, np.minimum(best, whole), best)
    found = near > 0
    best = best[found]
    return pa.table({"id": ids[found], "n_near": near[found], "form_id": ids[best], "form_n": n[best]})


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` (how many words differ from it by exactly one letter put
    in, taken out or replaced) and the most frequent of them, ``form_id`` and
    ``form_n``, ties by code points. Words without near ones are left out."""
    total = words.agg(F.sum(2 * F.length("word") + 1)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("before", "behind"), F.lit(total // PART_LETTERS + 1))
    met = node_pairs(words).groupBy(bucket.alias("bucket")).applyInArrow(
        _met, "id long, n_near long, form_id long, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form_id"))
    return (met.groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("id", "n_near", "best.form_id", (-F.col("best.less")).alias("form_n")))


def variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, lead: int = 5) -> DataFrame:
    """Lead every frequent word back to the spelling it is probably a variant of.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of all whole
    texts, with A-Z in lower case; those with at least ``min_letters`` letters and
    ``min_count`` occurrences count. A word's ``form`` is its most frequent near word
    if that is at least ``lead`` times as frequent, and ``root`` is where following
    forms ends: the word itself if it has none. Returns one row per word: ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Null and empty texts have no
    words, repeated rows count as often as they stand, and other columns are
    ignored.
    """
    counted = write_snapshot(count_words(docs, min_letters, min_count), "word-counts")
    words = write_snapshot(number_words(counted), "frequent-words")
    near = write_snapshot(near_words(words), "near-words")
    rows = words.select("id", "word", "n").join(near, "id", "left")
    forms = write_snapshot(rows.filter(F.col("form_n") >= lead * F.col("n")).select("id", "form_id"), "word-forms")
    # Every round doubles the steps taken. Counts grow with each step by the
    # factor ``lead``, so there are few.
    roots = forms.withColumnRenamed("form_id", "root_id")
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        moved = roots.join(further, "root_id", "left")
        if moved.filter("next is not null").isEmpty():
            break
        roots = write_snapshot(moved.select("id", F.coalesce("next", "root_id").alias("root_id")), "word-roots")
    names = words.select("id", "word")
    led = (forms.join(roots, "id")
           .join(names.toDF("form_id", "form"), "form_id").join(names.toDF("root_id", "root"), "root_id")
           .select("id", "form", "root"))
    return rows.join(led, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n"))

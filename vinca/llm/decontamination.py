"""Find benchmark passages in training documents by suffix arrays.

Every task turns its documents into shards of a few hundred thousand words and
sorts each shard's suffixes (word positions) by the words that follow. Every
suffix of every test text is then looked up by binary search, which narrows to
the shard's suffixes that agree with it word by word, and so gives the longest
verbatim matches and where they lie. Documents stay where they are: nothing but
the test texts is sent around, and no document is compared with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinca.llm import words as W
from vinca.llm.batches import small_batches
from vinca.session import write_snapshot

WINDOW = 10             # words that count as a copy
SHARD_WORDS = 1 << 18   # in one suffix array
BLOCK_WORDS = 4_000_000  # of test texts looked up in one pass over the documents
# Words are made of digits, letters and all characters beyond ASCII.
_LETTERS = bytes(b >= 0x80 or chr(b).isalnum() for b in range(256))


class Windows(NamedTuple):
    """Distinct windows of test texts: all words end to end, each window's first
    word and length, and the numbers of the items that have it."""
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    names: pa.Array


def ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """For every position its place in the order of suffixes by their first
    ``depth`` words; equal beginnings, equal places. Known orders by few words
    are paired up to orders by more."""
    def paired(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
        behind = np.zeros(len(left), np.int64)
        behind[:max(0, len(left) - apart)] = right[apart:] + 1
        return np.unique(left * (len(words) + 1) + behind, return_inverse=True)[1]

    order = {1: np.unique(words, return_inverse=True)[1]}
    size = 1
    while 2 * size <= depth:
        order[2 * size] = paired(order[size], order[size], size)
        size *= 2
    found = order[size]
    while size < depth:
        more = max(k for k in order if k <= depth - size)
        found = paired(found, order[more], size)
        size += more
    return found


def _with_gaps(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with a zero behind each text, so that no match runs on into
    the next one, and the bounds of the texts' parts."""
    return np.insert(hashes, first[1:], 0), first + np.arange(len(first))


def _narrowed(words: np.ndarray, order: np.ndarray, tests: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur and, for each, the first and past-the-end place in
    ``order`` of the suffixes that begin with it."""
    live = np.arange(len(tests.starts))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    found = []
    for depth in range(int(tests.lengths.max(initial=0))):
        wanted = tests.words[tests.starts[live] + depth]

        def bound(past: bool) -> np.ndarray:
            a, b = low.copy(), high.copy()
            while (a < b).any():
                middle = (a + b) >> 1
                seen = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
                smaller = (seen <= wanted if past else seen < wanted) & (a < b)
                a, b = np.where(smaller, middle + 1, a), np.where(smaller | (a >= b), b, middle)
            return a

        low, high = bound(False), bound(True)
        kept = low < high
        ended = kept & (tests.lengths[live] == depth + 1)
        found.append(np.stack([live[ended], low[ended], high[ended]]))
        kept &= ~ended
        live, low, high = live[kept], low[kept], high[kept]
    return tuple(np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1))


def occurrences(words: np.ndarray, tests: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``words`` at which a window begins, and the window."""
    places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), SHARD_WORDS):
        shard = np.append(words[at:at + SHARD_WORDS + WINDOW - 1], np.zeros(WINDOW, np.uint64))
        order = np.argsort(ranks(shard, WINDOW), kind="stable")
        window, low, high = _narrowed(shard, order, tests)
        n = high - low
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place, window = order[np.repeat(low, n) + nth], np.repeat(window, n)
        own = place < min(SHARD_WORDS, len(words) - at)
        places.append(place[own] + at)
        windows.append(window[own])
    return np.concatenate(places), np.concatenate(windows)


def _overlaps(texts: pa.Array, tests: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text: its number of words, its copied spans (first word, past the
    last one) and the numbers of the items they come from."""
    words, bounds = _with_gaps(*W.word_hashes(texts, lower=True, inside_word=_LETTERS))
    places, windows = occurrences(words, tests)
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, places, 1)
    np.add.at(change, places + tests.lengths[windows], -1)
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside, append=0)).reshape(-1, 2)
    owner = np.searchsorted(bounds, places, "right") - 1
    seen = np.unique(np.stack([owner, windows]), axis=1)
    spans_at = np.searchsorted(edges[:, 0], bounds)
    seen_at = np.searchsorted(seen[0], np.arange(len(bounds)))
    none = np.zeros(0, np.int64)
    for i, size in enumerate((np.diff(bounds) - 1).tolist()):
        mine = seen[1, seen_at[i]:seen_at[i + 1]]
        items = np.unique(np.concatenate([tests.items[tests.bounds[w]:tests.bounds[w + 1]] for w in mine])) \
            if len(mine) else none
        yield size, edges[spans_at[i]:spans_at[i + 1]] - bounds[i], items


def window_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Windows]:
    """The test texts' windows in blocks of about ``block_words`` words, each
    text whole in one block. A text with fewer than ``WINDOW`` words, but some,
    is one window."""
    def run(batches):
        for batch in batches:
            for at, texts in W.runs(batch.column("text")):
                hashes, first = W.word_hashes(texts, lower=True, inside_word=_LETTERS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").slice(at, len(texts)),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))],
                    names=["item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    hashed = write_snapshot(small_batches(benchmark).select("item_id", "text").mapInArrow(
        run, f"item_id {kind}, words array<long>").filter("size(words) > 0"), "test-words")
    n_blocks = -(-(hashed.agg(F.sum(F.size("words"))).first()[0] or 0) // block_words)
    for block in range(n_blocks):
        rows = hashed.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        ids = rows.column("item_id").combine_chunks().dictionary_encode()
        texts = rows.column("words").combine_chunks()
        first = np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy())])
        words, bounds = _with_gaps(texts.flatten().to_numpy().view(np.uint64), first)
        sizes = np.diff(first)
        n = np.maximum(sizes - WINDOW + 1, 1)
        starts = np.arange(n.sum()) + np.repeat(bounds[:-1] - (np.cumsum(n) - n), n)
        lengths = np.repeat(np.minimum(sizes, WINDOW), n)
        item = np.repeat(ids.indices.fill_null(-1).to_numpy(), n)
        # Equal windows are looked up once. Rows without an id name no item.
        _, kept, number = np.unique(ranks(words, WINDOW)[starts], return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([number, item]), axis=1)
        pairs = pairs[:, pairs[1] >= 0]
        yield Windows(words, starts[kept], lengths[kept], pairs[1],
                    np.searchsorted(pairs[0], np.arange(len(kept) + 1)), ids.dictionary)


def _search(docs: DataFrame, tests: Windows, item_type: T.DataType) -> Column:
    kind = T.StructType([
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                         T.StructField("stop", T.LongType())]))),
        T.StructField("items", T.ArrayType(item_type))])

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [o for _, texts in W.runs(column) for o in _overlaps(texts, tests)]
            sizes, spans, items = zip(*found) if found else ((), (), ())

            def lists(parts, values):
                return pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(p) for p in parts])]), pa.int32()), values)

            edges = np.concatenate([np.zeros((0, 2), np.int64), *spans])
            numbers = np.concatenate([np.zeros(0, np.int64), *items])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()),
                 lists(spans, pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])],
                                                         ["start", "stop"])),
                 lists(items, tests.names.take(pa.array(numbers)))],
                kind.names)

    return F.arrow_udf(run, kind)("text")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of every whole text that also stand in a test text.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, letters
    and characters beyond ASCII, A-Z in lower case. A passage counts from ``WINDOW``
    words on, or when it is all of a shorter test text. Returns one row per input
    row: the input columns as the struct ``doc``, so no name can clash, and
    ``overlap``, a struct of ``n_words``, ``n_hit`` (words inside passages),
    ``spans`` (passages as first word and the word behind the last) and ``items``
    (the distinct ids of test texts found, in no order). A null or empty text has
    no words and no passages; so has every text when there are no test texts.
    Test rows without an id mark passages but name no item.

    Test texts are sent to the tasks in blocks of ``block_words`` words; each
    block is one pass over the documents, however many there are.
    """
    rows = small_batches(docs).select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    item_type = benchmark.schema["item_id"].dataType
    empty = Windows(*(np.zeros(n, np.int64) for n in (0, 0, 0, 0, 1)), pa.array([], pa.int64()))
    blocks, overlap = window_blocks(benchmark, block_words), None
    tests = next(blocks, None)
    if tests is None:
        tests, item_type = empty, T.LongType()
    while tests is not None:
        found = rows.withColumn("found", _search(rows, tests, item_type))
        if overlap is not None:
            found = found.select("doc", "text", F.struct(
                "found.n_words", F.concat("overlap.spans", "found.spans").alias("spans"),
                F.array_union("overlap.items", "found.items").alias("items")).alias("found"))
        overlap = "overlap"
        rows = found.select("doc", "text", F.col("found").alias("overlap"))
        tests = next(blocks, None)
        if tests is not None:
            rows = write_snapshot(rows, "overlaps")
    # Spans from several blocks may overlap; every word counts once.
    hit = F.aggregate(
        F.array_sort("overlap.spans"), F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["stop"], span["stop"]).alias("stop"),
            (seen["n"] + F.greatest(span["stop"] - F.greatest(seen["stop"], span["start"]), F.lit(0).cast("long")))
            .alias("n")),
        lambda seen: seen["n"])
    return rows.select("doc", F.struct("overlap.n_words", hit.alias("n_hit"), "overlap.spans", "overlap.items")
                       .alias("overlap"))


def remove_affected(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with a test text, columns unchanged."""
    return find_overlaps(docs, benchmark).filter("overlap.n_hit = 0").select("doc.*")

"""Score texts with a log-bilinear language model.

Words are counted over all training documents. The most frequent ones are
symbols of their own; every other word belongs to a class by its ending. The
numbers of both grow with the root of the number of distinct words, so more text
means a finer model, while its vectors still fit in a task.

How often one symbol follows another is counted over the same documents into a
table. Every symbol has one vector for what follows it and one for what it
follows; the product of two says how much likelier than by frequency alone the
second symbol is behind the first. Spark deals the table by blocks of symbols, and each task
fits the vectors of its block by noise-contrastive estimation against the other
side's, in turns. Batched matrix products over all symbols give each context's
normaliser, so scoring a token is one product of two short vectors. A word
inside a class has the share of its count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinca.llm import words as W
from vinca.llm.batches import small_batches
from vinca.session import write_snapshot

OWN_PER_ROOT = 4.0          # words with a symbol of their own, by the root of all distinct words
CLASSES_PER_ROOT = 0.25     # ending classes for the others, likewise
SHIPPED_COUNTS = 400_000    # most frequent words whose counts go to every task
DIMENSIONS = 16
ROUNDS = 2                  # turns of fitting both sides
NOISE = 10                  # noise symbols for each counted one
BLOCK = 128                 # symbols fitted together
HELD_PAIRS = 1 << 22        # transitions a task holds before it adds them up
SLICE = 1 << 14             # rows of one matrix product
END = np.uint64(0x454E44)


def held_out(key: str = "doc_id") -> Column:
    """A seventh of all documents, by a checksum of their id, never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def _with_endings(found: W.Words) -> np.ndarray:
    """Hashes of words and of their last three bytes; the latter are above 0."""
    last = found.stops - 1
    ending = found.data[last].astype(np.uint64)
    for back in (1, 2):
        near = np.where(last - back >= found.starts, found.data[np.maximum(last - back, 0)], 0)
        ending = ending << np.uint64(8) | near.astype(np.uint64)
    return np.stack([found.hashes, (W.mix(ending) >> np.uint64(2)) + np.uint64(1)])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by an end token; hashes of
    the words' endings (0 for the end); and the bounds of each text's part."""
    (hashes, endings), first = W.word_values(texts, _with_endings, lower=True)
    stops = first[1:]
    return np.insert(hashes, stops, END), np.insert(endings, stops, 0), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` (hash) and ``n`` over all whole texts."""
    def run(batches):
        for batch in batches:
            for _, texts in W.runs(batch.column("text")):
                tokens, endings, _ = _tokens(texts)
                found, first, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(endings[first].view(np.int64)), pa.array(n, pa.int64())],
                    names=["word", "ending", "n"])

    return (small_batches(docs).select("text").mapInArrow(run, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


class Lexicon:
    """Numbers the symbols: 0 is the end, then come the words with a symbol of
    their own, then the ending classes."""

    def __init__(self, words: np.ndarray, own: int, classes: int):
        self.index, self.own, self.classes = W.HashIndex(words), own, classes

    def symbols(self, numbers: np.ndarray, endings: np.ndarray) -> np.ndarray:
        mine = (numbers >= 0) & (numbers < self.own)
        in_class = self.own + 1 + (endings % np.uint64(self.classes)).astype(np.int64)
        return np.where(endings == 0, 0, np.where(mine, numbers + 1, in_class))


def _previous(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The symbol in front of each; a text begins behind an end."""
    before = np.concatenate([[0], symbols[:-1]])
    before[bounds[:-1]] = 0
    return before


def count_transitions(docs: DataFrame, words: np.ndarray, classes: int) -> DataFrame:
    """How often (``n``) the symbol ``next`` follows ``previous``, over all
    whole texts. ``words`` are those with a symbol of their own."""
    size = len(words) + 1 + classes

    def added(pairs: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(pairs), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found // size, pa.int32()), pa.array(found % size, pa.int32()), pa.array(n, pa.int64())],
            names=["previous", "next", "n"])

    def run(batches):
        lexicon, pairs = Lexicon(words, len(words), classes), []
        for batch in batches:
            for _, texts in W.runs(batch.column("text")):
                tokens, endings, bounds = _tokens(texts)
                symbols = lexicon.symbols(lexicon.index.find(tokens), endings)
                pairs.append(_previous(symbols, bounds) * size + symbols)
                if sum(map(len, pairs)) > HELD_PAIRS:
                    yield added(pairs)
                    pairs = []
        if pairs:
            yield added(pairs)

    return (small_batches(docs).select("text").mapInArrow(run, "previous int, next int, n long")
            .groupBy("previous", "next").agg(F.sum("n").alias("n")))


def fit_vectors(counts: np.ndarray, share: np.ndarray, others: np.ndarray, start: np.ndarray,
                steps: int = 5, prior: float = 1.0) -> np.ndarray:
    """Fit the vectors of some symbols against the ``others``' by
    noise-contrastive estimation.

    ``counts`` [symbol, other] are the transitions of each, ``share`` the others'
    own frequencies. The vectors learn to tell counted transitions from ``NOISE``
    times as many drawn by frequency. Both expectations are taken over all
    others, so nothing is left to chance; as one side stays fixed, the optimum is
    unique and Newton's steps find it. The fewer counts a symbol has, the more a
    ``prior`` pulls its vector to 0.
    """
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pull = prior / total
    size, found = others.shape[1], start.astype(np.float64)
    for _ in range(steps):
        slope = -pull * found
        bend = pull[:, :, None] * np.eye(size)
        for at in range(0, len(others), SLICE):
            part = others[at:at + SLICE]
            seen = counts[:, at:at + SLICE] / total
            real = 1 / (1 + NOISE * np.exp(-np.clip(found.astype(np.float32) @ part.T, -60, 60)))
            taken = ((seen + NOISE * share[at:at + SLICE]) * real).astype(np.float32)
            slope += (seen - taken) @ part
            squares = (part[:, :, None] * part[:, None, :]).reshape(len(part), -1)
            bend += ((taken * (1 - real)) @ squares).reshape(-1, size, size)
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        found += step * np.minimum(1, 2 / np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1e-9))
    return found.astype(np.float32)


def normalisers(contexts: np.ndarray, targets: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Natural logarithm of what each context's unnormalised probabilities add up to."""
    total = np.zeros(len(contexts))
    for at in range(0, len(targets), SLICE):
        total += np.exp(np.clip(contexts @ targets[at:at + SLICE].T, -60, 60)) @ share[at:at + SLICE]
    return np.log(total)


def train(transitions: DataFrame, share: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = ROUNDS,
          seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of all symbols as contexts and as targets, and the contexts'
    normalisers. Contexts start at random; then targets and contexts are fitted
    in turns, each time over the whole table of transitions."""
    size = len(share)
    share = share.astype(np.float32)
    blocks = -(-size // BLOCK)
    contexts = np.random.default_rng(seed).normal(0, dimensions ** -0.5, (size, dimensions)).astype(np.float32)
    targets, logs = np.zeros_like(contexts), np.full(size, np.log(share.sum()))

    def fitted(side: str, other: str, others: np.ndarray, start: np.ndarray) -> pa.Table:
        def run(table: pa.Table) -> pa.Table:
            symbols, row = np.unique(table.column(side).to_numpy(), return_inverse=True)
            counts = np.zeros((len(symbols), size), np.float32)
            counts[row, table.column(other).to_numpy()] = table.column("n").to_numpy()
            vectors = fit_vectors(counts, share, others, start[symbols])
            return pa.table({"symbol": pa.array(symbols, pa.int32()), "vector": pa.array(list(vectors)),
                             "log_sum": normalisers(vectors, others, share)})

        # Neighbours in frequency go to different blocks.
        return (transitions.groupBy(F.col(side) % blocks)
                .applyInArrow(run, "symbol int, vector array<float>, log_sum double").toArrow())

    def put(table: pa.Table, into: np.ndarray) -> np.ndarray:
        symbols = table.column("symbol").to_numpy()
        if len(symbols):
            into[symbols] = np.stack(table.column("vector").to_numpy())
        return symbols

    for _ in range(rounds):
        put(fitted("next", "previous", contexts, targets), targets)
        table = fitted("previous", "next", targets, contexts)
        contexts[:] = 0  # a symbol that training does not have says nothing of the next one
        logs[put(table, contexts)] = table.column("log_sum").to_numpy()
    return contexts, targets, logs


def most_frequent(counted: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, counts and endings of the most frequent words, in order; at most
    ``limit`` of them. Words are cut off at a step of the counts' logarithm, so
    that no sort over all words is needed."""
    level = F.floor(F.log2("n") * 8)
    sizes = counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    room, lowest = limit, None
    for r in sizes:
        room -= r["count"]
        if room < 0:
            break
        lowest = r["level"]
    kept = counted.filter(F.lit(False) if lowest is None else level >= lowest)
    table = kept.select("word", "n", "ending").toArrow()
    words, counts, endings = (table.column(c).to_numpy() for c in ("word", "n", "ending"))
    order = np.lexsort((words, -counts))
    return words[order].view(np.uint64), counts[order], endings[order].view(np.uint64)


def score(docs: DataFrame, training: DataFrame, own_per_root: float = OWN_PER_ROOT,
          classes_per_root: float = CLASSES_PER_ROOT, shipped: int = SHIPPED_COUNTS) -> DataFrame:
    """Score every whole text of ``docs`` by a model learned from ``training``.

    Tokens are the words in lower case (A-Z) and one end per text; a null text
    is its end alone. Returns one row per input row: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (log10 probability by add-one word counts) and ``score`` (by the model).
    Other columns are ignored. ``own_per_root`` and ``classes_per_root``, times
    the root of the number of distinct words, give the numbers of words with a
    symbol of their own and of classes. Counts of the ``shipped`` most frequent
    words go to every task; all other words are joined with the full count table.
    """
    counted = write_snapshot(count_words(training), "word-counts")
    distinct = counted.count()
    classes = math.ceil(classes_per_root * math.sqrt(distinct)) + 1
    in_class = F.when(F.col("ending") > 0, F.col("ending") % classes + 1).otherwise(0)
    sums = np.zeros((classes + 1, 2), np.int64)  # tokens and distinct words; the end comes first
    for r in counted.groupBy(in_class.alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sums[r["c"]] = r["n"], r["words"]
    total, ends = int(sums[:, 0].sum()), int(sums[0, 0])
    base = np.log10(total + distinct + 1)
    words, counts, endings = most_frequent(counted.filter("ending > 0"), shipped)
    own = min(math.ceil(own_per_root * math.sqrt(distinct)), len(words))
    # Classes hold what has no symbol of its own.
    np.subtract.at(sums, (endings[:own] % np.uint64(classes)).astype(np.int64) + 1,
                   np.stack([counts[:own], np.ones(own, np.int64)], axis=1))
    tokens_of = np.concatenate([[ends], counts[:own], sums[1:, 0]])
    share = (tokens_of + 1) / (total + len(tokens_of))
    room = np.log10(np.concatenate([np.ones(own + 1), sums[1:].sum(axis=1) + 1]))
    transitions = write_snapshot(count_transitions(training, words[:own], classes), "transitions")
    contexts, targets, logs = train(transitions, share)

    def by_model(previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        found = np.log(share)[symbols] - logs[previous]
        for at in range(0, len(symbols), SLICE):
            part = slice(at, at + SLICE)
            found[part] += np.einsum("ij,ij->i", contexts[previous[part]], targets[symbols[part]])
        return found / np.log(10)

    def run(batches):
        lexicon, known, serial = Lexicon(words, own, classes), np.append(counts, 0), 0
        for batch in batches:
            for at, texts in W.runs(batch.column("text")):
                tokens, endings, bounds = _tokens(texts)
                numbers = lexicon.index.find(tokens)
                symbols = lexicon.symbols(numbers, endings)
                n = np.where(endings == 0, ends, known[numbers])  # the last is for words not found
                share_of = np.log10(n + 1)
                model = by_model(_previous(symbols, bounds), symbols)
                model += np.where(symbols > own, share_of - room[symbols], 0)
                rare = (numbers < 0) & (endings > 0)
                held = np.concatenate([[0], np.cumsum(rare)])[bounds]
                starts = bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(serial + np.arange(len(texts))), batch.column("doc_id").slice(at, len(texts)),
                     pa.array(np.diff(bounds), pa.int64()),
                     pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(share_of - base, starts)), pa.array(np.add.reduceat(model, starts)),
                     pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
                serial += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Written once, so that the row numbers made here stay as they are.
    rows = write_snapshot(
        small_batches(docs).select("doc_id", "text").mapInArrow(
            run, f"row long, doc_id {id_type}, n_tokens long, n_known long, base_score double, "
                 "score double, rare array<long>")
        .withColumn("row", F.struct(F.spark_partition_id().alias("part"), "row")), "text-scores")
    rare = (rows.select("row", F.explode("rare").alias("word"))
            .join(counted.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return (rows.join(rare, "row", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score")))

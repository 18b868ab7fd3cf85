"""Mix sources to target weights by iterative proportional fitting.

Token totals are gathered for every cell of source, language and topic. The
cells' weights are then raked: scaled to each margin's target shares in turn
until all margins agree. Every document of a cell is expected as many times as
the cell's weight asks for: less than once in cells that are too large, more than
once in those that are too small, up to ``MAX_COPIES`` times. So the sample has the
wanted shares as long as the documents for them exist.

Topics are learned from all texts (``learn_topics``), unless the caller has a
column for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinca.llm import words as W
from vinca.llm.batches import small_batches
from vinca.session import write_snapshot

MAX_CELLS = 200_000
MAX_COPIES = 4     # of one document that are expected at most
TOPICS = 8
FEATURES = 1024    # places that words are counted in
BLOCK = 256        # texts whose counts are held at once
DIMENSIONS = 64    # of the space that texts are grouped in
MARGINS = ("source", "lang", "topic")


class Topics(NamedTuple):
    """Word weights, the topics' centres, and for each language what its own words
    add to each centre."""
    weights: np.ndarray
    centres: np.ndarray
    offsets: dict


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many fall on each of ``FEATURES`` places."""
    hashes, first = W.word_hashes(texts, lower=True)
    n = np.diff(first)
    place = np.repeat(np.arange(len(n)), n) * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64)
    return n, np.bincount(place, minlength=len(n) * FEATURES).reshape(len(n), FEATURES)


def _directions(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted counts of length one, projected at random onto ``DIMENSIONS`` axes, which
    nearly keeps the distances between texts."""
    rows = np.log1p(counts) * weights
    axes = np.random.default_rng(11).choice([-1.0, 1.0], (FEATURES, DIMENSIONS)) / DIMENSIONS ** 0.5
    return (rows @ axes) / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time with their texts' word counts."""
    for batch in batches:
        for at, texts in W.runs(batch.column("text"), W.SMALL_RUN):
            for start in range(0, len(texts), BLOCK):
                some = texts.slice(start, BLOCK)
                yield batch.slice(at + start, len(some)), _word_counts(some)[1]


def word_weights(docs: DataFrame) -> np.ndarray | None:
    """Weights of the ``FEATURES`` places: the fewer texts have words there, the more.
    None if there are no texts. Tasks add up their own texts first."""
    def run(batches):
        having = np.zeros(FEATURES + 1, np.int64)
        for some, counts in _blocks(batches):
            having += np.append((counts > 0).sum(axis=0), len(some))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(having))), pa.array(having)], names=["at", "n"])

    rows = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    *having, n = [r["n"] for r in rows.orderBy("at").collect()] or [0]
    return np.log((1 + n) / (1 + np.array(having))) + 0.1 if n else None


def learn_topics(docs: DataFrame, topics: int = TOPICS) -> Topics:
    """Group all documents by the words that set them apart from others in their
    language.

    Every text becomes a direction of ``DIMENSIONS`` numbers, less the mean of its
    language, and k-means finds the groups. Only sums and centres reach the driver.
    """
    # Imported here, so that tasks, which import this module, do without it.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    docs = small_batches(docs.filter("text is not null"))
    weights = word_weights(docs)
    if weights is None:
        return Topics(np.ones(FEATURES), np.zeros((1, DIMENSIONS)), {})

    def run(batches):
        for some, counts in _blocks(batches):
            rows = pa.array(_directions(counts, weights).ravel())
            yield pa.RecordBatch.from_arrays(
                [some["name"], pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * DIMENSIONS, pa.int32()), rows)],
                names=["name", "direction"])

    named = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("None")).alias("name"))
    found = write_snapshot(named.mapInArrow(run, "name string, direction array<double>"), "text-directions")
    own = found.groupBy("name").agg(Summarizer.mean(array_to_vector("direction")).alias("mean"))
    means = {r["name"]: r["mean"].toArray() for r in own.collect()}
    apart = (found.join(F.broadcast(own.select("name", vector_to_array("mean").alias("mean"))), "name")
             .select(array_to_vector(F.zip_with("direction", "mean", lambda x, y: x - y)).alias("features")))
    centres = np.stack(KMeans(k=topics, maxIter=30, seed=11).fit(apart).clusterCenters())
    return Topics(weights, centres, {name: centres @ mean for name, mean in means.items()})


def measured(topics: Topics | None) -> Column:
    """``n_tokens`` (words) and ``topic`` of ``text`` in ``lang``; null texts have no
    words. Without topics all are in topic 0."""
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, langs in columns:
            sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at, texts in W.runs(column, W.SMALL_RUN):
                for start in range(0, len(texts), BLOCK):
                    n, counts = _word_counts(texts.slice(start, BLOCK))
                    sizes.append(n)
                    if topics is None:
                        found.append(np.zeros(len(n), np.int64))
                        continue
                    fit = (_directions(counts, topics.weights) @ topics.centres.T
                           - (topics.centres ** 2).sum(axis=1) / 2)
                    own = [topics.offsets.get(str(name), 0) for name in langs.slice(at + start, len(n)).to_pylist()]
                    found.append((fit - np.stack([np.broadcast_to(o, fit.shape[1]) for o in own])).argmax(axis=1))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(found))],
                                             ["n_tokens", "topic"])

    return F.arrow_udf(run, "n_tokens long, topic long")("text", F.col("lang").cast("string"))


def tempered(totals: dict, power: float = 0.5, most: float = 2.0) -> dict:
    """Target shares between the given ones (power 1) and equal ones (0), none more
    than ``most`` times its own: a handful of documents cannot stand for a tenth of
    the sample."""
    own = np.array([float(v) for v in totals.values() if v > 0])
    own /= max(own.sum(), 1e-300)
    share = own ** power
    for _ in range(100):
        share = np.minimum(share / max(share.sum(), 1e-300), most * own)
    return dict(zip([k for k, v in totals.items() if v > 0], (share / max(share.sum(), 1e-300)).tolist()))


def rake(tokens: np.ndarray, members: list[np.ndarray], shares: list[np.ndarray],
         rounds: int = 500, tolerance: float = 1e-9, most: float = np.inf) -> np.ndarray:
    """Scale cell totals until every margin has its target shares, no cell growing
    to more than ``most`` times its own share.

    ``members[m]`` holds each cell's category in margin m and ``shares[m]`` the
    categories' targets. Where the margins contradict each other the last
    round's weights are returned.
    """
    goal = tokens / max(tokens.sum(), 1e-300)
    limit = goal * most if np.isfinite(most) else np.inf
    for _ in range(rounds):
        off = 0.0
        for member, share in zip(members, shares):
            now = np.bincount(member, goal, len(share))
            factor = np.divide(share, now, out=np.zeros(len(share)), where=now > 0)
            off = max(off, float(np.max(np.abs(now - share), initial=0)))
            goal = np.minimum(goal * factor[member], limit)
        if off < tolerance:
            break
    return goal / max(goal.sum(), 1e-300)


def expected_copies(tokens: np.ndarray, goal: np.ndarray, keep: float) -> np.ndarray:
    """How often each cell's documents are to be drawn, so that the draw has
    ``keep`` times all tokens and the cells have the shares of ``goal``."""
    return np.divide(goal * keep * tokens.sum(), tokens, out=np.zeros(len(tokens)), where=tokens > 0)


def mix(docs: DataFrame, targets: dict[str, dict] | None = None, keep: float = 0.8,
        topic: Column | None = None, seed: int = 7) -> DataFrame:
    """Draw documents so that source, language and topic have target shares of
    the tokens (words).

    ``targets`` maps a margin to its categories' shares; a margin left out gets
    its own shares tempered by a square root. ``keep`` is the share of all
    tokens to draw, repeated ones included. Returns one row per input row: ``doc``
    (all input columns as a struct, so that no name can clash), ``source``, ``lang``,
    ``topic``, ``n_tokens``, ``weight`` (target over present share of the row's cell),
    ``expected`` (copies, which may be above 1), ``copies`` (drawn), ``probability`` (of
    being drawn at all) and ``sampled``. Null is a category of its own. Texts
    without tokens have no weight in the fit and are drawn with probability
    ``keep``. The draw depends only on doc_id, text and ``seed``, so repeated
    rows are drawn together. At most ``MAX_CELLS`` cells reach the driver; more
    are an error.
    """
    spark = docs.sparkSession
    found = measured(learn_topics(docs) if topic is None else None)
    rows = small_batches(docs).select(
        F.struct("*").alias("doc"), "source", "lang", (F.lit(None) if topic is None else topic).alias("given"),
        found.alias("found"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"))
    rows = rows.select("doc", "source", "lang", F.col("found.topic" if topic is None else "given").alias("topic"),
                       "found.n_tokens", "draw")
    cells = (rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens"))
             .filter("tokens > 0").limit(MAX_CELLS + 1).collect())
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(MARGINS)}")
    tokens = np.array([c["tokens"] for c in cells], float)
    members, shares = [], []
    for margin in MARGINS:
        names = sorted({c[margin] for c in cells}, key=lambda v: (v is None, str(v)))
        number = {v: i for i, v in enumerate(names)}
        member = np.array([number[c[margin]] for c in cells], int)
        wanted = (targets or {}).get(margin) or tempered(
            dict(zip(names, np.bincount(member, tokens, len(names)).tolist())))
        share = np.array([max(0.0, wanted.get(v, 0.0)) for v in names])
        members.append(member)
        shares.append(share / max(share.sum(), 1e-300))
    goal = rake(tokens, members, shares, most=MAX_COPIES / keep)
    copies = expected_copies(tokens, goal, keep)
    present = tokens / max(tokens.sum(), 1)
    kinds = ", ".join(f"_{m} {rows.schema[m].dataType.simpleString()}" for m in MARGINS)
    # From an Arrow table: for a list of rows Spark would start more Python workers, which stay.
    table = spark.createDataFrame(
        pa.table({f"_{m}": [c[m] for c in cells] for m in MARGINS} | {"weight": goal / present, "expected": copies}),
        f"{kinds}, weight double, expected double")
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    unit = (F.shiftrightunsigned("draw", 11)).cast("double") / float(1 << 53)
    empty = F.col("n_tokens") == 0
    return (rows.join(F.broadcast(table), same[0] & same[1] & same[2], "left")
            .withColumn("weight", F.when(empty, 1.0).otherwise(F.col("weight")))
            .withColumn("expected", F.when(empty, keep).otherwise(F.col("expected")))
            .withColumn("copies", F.floor(F.col("expected") + unit).cast("int"))
            .select("doc", *MARGINS, "n_tokens", "weight", "expected", "copies",
                    F.least(F.lit(1.0), "expected").alias("probability"), (F.col("copies") > 0).alias("sampled")))

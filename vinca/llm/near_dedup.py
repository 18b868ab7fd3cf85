"""Near-duplicate documents by min-max hashing.

Each text becomes the set of its distinct five-word shingles. Under every
permutation of the shingles both the smallest and the largest value are kept,
so 64 hash evaluations give a signature of 128 values, cut into 32 bands of
four. Texts that share a band are candidates; links are confirmed on the full
sets.

Groups may be large, so pairs within a band's bucket are not listed. Texts with
equal sets are one class from the start. In a bucket every class is first
compared with two leaders: the class that shares most buckets with others, which
is the original of a family of edited copies, and the class with the smallest
set, which is the one closest to all others when texts share a long passage.
That joins most of what belongs together. Where a bucket still has several
components, the classes outside its largest one are then compared with all of
the bucket, so every link between two members of a bucket counts. This second
step works on cells of bounded size, each a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinca.llm import words as W
from vinca.llm.batches import small_batches
from vinca.llm.id_filter import only_ids
from vinca.session import write_snapshot

SHINGLE_WORDS = 5
BANDS = 32
ROWS_PER_BAND = 4
CELL_TEXTS = 1000         # about so many texts at most on each side of a cell,
CELL_SHINGLES = 1 << 20   # and so many shingles
RARE = 16                 # shingles of fewer texts in a cell are counted pair by pair
_FACTORS = np.random.default_rng(64).integers(0, 1 << 62, BANDS * ROWS_PER_BAND // 2).astype(np.uint64) \
    * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of every text, end to end, and the bounds
    of each text's part."""
    w = W.words(texts, lower=True)
    values, first = W.shingles(w.hashes, w.first, SHINGLE_WORDS)
    parts = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return np.concatenate([np.zeros(0, np.uint64), *parts]), bounds


def _band_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key for each band of each non-empty set."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(starts), 1))
    for i, factor in enumerate(_FACTORS):
        permuted = values * factor
        band = keys[:, i * 2 // ROWS_PER_BAND]
        band[:] = W.mix(band + np.minimum.reduceat(permuted, starts))
        band[:] = W.mix(band + np.maximum.reduceat(permuted, starts))
    return keys


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (equal for equal sets) and
    ``bands`` (null for a text without words)."""
    def run(batches):
        for batch in batches:
            for at, texts in W.runs(batch.column("text"), W.SMALL_RUN):
                values, bounds = _sets(texts)
                sizes = np.diff(bounds)
                full = sizes > 0
                hashes = np.zeros((len(texts), 2), np.uint64)
                keys = np.zeros((len(texts), BANDS), np.uint64)
                if full.any():
                    starts = bounds[:-1][full]
                    hashes[full, 0] = np.add.reduceat(W.mix(values), starts)
                    hashes[full, 1] = np.add.reduceat(W.mix(values ^ np.uint64(0x5bd1e995)), starts)
                    keys[full] = _band_keys(values, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array([h.tobytes() for h in hashes], pa.binary()),
                     pa.array([k if f else None for k, f in zip(keys.view(np.int64), full)],
                              pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_hash", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs).select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_hash binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the full ``shingles array<long>`` of every text."""
    def run(batches):
        for batch in batches:
            for at, texts in W.runs(batch.column("text"), W.SMALL_RUN):
                values, bounds = _sets(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                              pa.array(values.view(np.int64)))],
                    names=["doc_id", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, shingles array<long>")


def shared_bands(classes: DataFrame) -> DataFrame:
    """``key``, ``id``, ``n_shingles`` and the bucket's ``size`` for every class
    in a bucket with others."""
    rows = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    return rows.join(sizes, "key")


def candidate_pairs(shared: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes to compare first: every member of a bucket
    with the bucket's two leaders, unless their set sizes rule a link out."""
    central = shared.groupBy("id").agg(F.sum("size").alias("company"))
    member = F.struct("id", "n_shingles")
    leaders = (shared.join(central, "id").groupBy("key")
               .agg(F.max_by(member, F.struct("company", -F.col("id"))).alias("central"),
                    F.min_by(member, F.struct("n_shingles", "id")).alias("smallest")))
    pairs = (shared.join(leaders, "key")
             .select("id", "n_shingles", F.explode(F.array("central", "smallest")).alias("leader"))
             .filter(F.col("id") != F.col("leader.id"))
             .filter(100 * F.least("n_shingles", "leader.n_shingles")
                     >= min_percent * F.greatest("n_shingles", "leader.n_shingles")))
    return pairs.select(F.least("id", "leader.id").alias("a"),
                        F.greatest("id", "leader.id").alias("b")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = only_ids(docs.select("doc_id", "text"), wanted)
    sets = write_snapshot(shingle_sets(texts), "shingle-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (both.withColumn("common", common)
            .filter(100 * F.col("common") >= min_percent * union).select("a", "b").distinct())


def _common(values: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """How many shingles each two texts share. ``values`` has the distinct
    shingles of every text and ``owner`` the text of each."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begins = np.append(True, values[1:] != values[:-1])[:len(values)]
    number = np.cumsum(begins) - 1
    spread = np.bincount(number)[number]
    common = np.zeros((n_texts, n_texts), np.float32)
    rare = (spread > 1) & (spread < RARE)
    texts, numbers = owner[rare], number[rare]
    for apart in range(1, RARE - 1):
        same = numbers[apart:] == numbers[:-apart]
        np.add.at(common, (texts[apart:][same], texts[:-apart][same]), 1)
    common += common.T.copy()
    texts, columns = owner[spread >= RARE], np.cumsum(begins[spread >= RARE]) - 1
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 2048):
        low, high = np.searchsorted(columns, [at, at + 2048])
        has = np.zeros((n_texts, 2048), np.float32)
        has[texts[low:high], columns[low:high] - at] = 1
        common += has @ has.T
    return common


def _joined(cell: pa.Table, min_percent: int) -> pa.Table:
    """Compare all texts of a cell; pairs of components that links join."""
    component = cell.column("component").combine_chunks()
    sets = cell.column("shingles").combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    common = _common(pc.list_flatten(sets).to_numpy(zero_copy_only=False), owner, len(sizes))
    linked = 100 * common >= min_percent * (sizes[:, None] + sizes - common)
    known = component.dictionary_encode().indices.to_numpy()
    linked |= known[:, None] == known
    lowest, before = np.arange(len(sizes)), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.where(linked, lowest, len(sizes)).min(axis=1)
        lowest = lowest[lowest]
    new = known != known[lowest]
    return pa.table({"a": component.filter(pa.array(new)), "b": component.take(pa.array(lowest[new]))})


def remaining_links(shared: DataFrame, linked: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of components that a link within a bucket joins.

    Members of a bucket's largest component are connected already. All others
    are compared with the whole bucket. Both sides are dealt into blocks, and
    every block of the one meets every block of the other in a cell.
    """
    members = write_snapshot(shared.filter("size > 2").join(linked, "id", "left")
                             .select("key", "id", "n_shingles", F.coalesce("component", "id").alias("component")),
                             "bucket-members")
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"))
    largest = F.struct("n", "volume", "component")
    buckets = (parts.groupBy("key").agg(F.max(largest).alias("main"), F.sum("n").alias("n"),
                                        F.sum("volume").alias("volume")).filter("n > main.n"))

    def blocks(n: Column, volume: Column) -> Column:
        return F.greatest(F.ceil(n / CELL_TEXTS), F.ceil(volume / CELL_SHINGLES)).cast("int")

    buckets = buckets.select(
        "key", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("volume")).alias("wide"),
        blocks(F.col("n") - F.col("main.n"), F.col("volume") - F.col("main.volume")).alias("high"))
    place = F.xxhash64("id")
    own_row, own_column = F.pmod(place, "high").cast("int"), F.pmod(place, "wide").cast("int")
    across = F.transform(F.sequence(F.lit(0), F.col("wide") - 1),
                         lambda at: F.struct(own_row.alias("row"), at.alias("column")))
    down = F.transform(F.sequence(F.lit(0), F.col("high") - 1),
                       lambda at: F.struct(at.alias("row"), own_column.alias("column")))
    cells = write_snapshot(
        members.join(buckets, "key")
        .select("key", "id", "component",
                F.explode(F.when(F.col("component") != F.col("main"), F.array_union(across, down))
                          .otherwise(down)).alias("cell")), "bucket-cells")
    texts = only_ids(docs.select("doc_id", "text"), cells.select(F.col("id").alias("doc_id")).distinct())
    sets = write_snapshot(shingle_sets(texts).withColumnRenamed("doc_id", "id"), "remaining-sets")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (cells.join(sets, "id").select("key", "cell", "component", "shingles").groupBy("key", "cell")
            .applyInArrow(lambda cell: _joined(cell.select(["component", "shingles"]), min_percent),
                          f"a {id_type}, b {id_type}"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    Links are rewired to each neighbourhood's smallest id until nothing
    changes, first from the side of the larger ids, then of the smaller ones.
    Every state is written out, so a lost executor costs one step at most.
    """
    def rewired(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges (u, v) with u > v in; the same kind out."""
        both = edges.union(edges.select("v", "u")) if larger else edges
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        low = low.select("u", F.least("u", "low").alias("low"))
        moved = both.join(low, "u")
        if larger:
            moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(low)
        return moved.filter("u > v").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = write_snapshot(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                           .filter("u > v").distinct(), "links")
    before = state(edges)
    while True:
        edges = write_snapshot(rewired(rewired(edges, True), False), "links")
        now = state(edges)
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, min_percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least
    ``min_percent`` hundredths.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links, itself included) and ``kept``
    (whether that is the row's own). A text with one to four words is a single
    shingle of all its words. A null text and a text without words have an
    empty set and are linked with nothing; so are rows without a doc_id. Rows
    that repeat a doc_id share their component. Other columns are ignored.
    """
    signed = write_snapshot(signatures(docs), "signatures")
    classes = write_snapshot(
        signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "shingle-classes")
    shared = write_snapshot(shared_bands(classes), "shared-bands")
    pairs = write_snapshot(candidate_pairs(shared, min_percent), "candidate-pairs")
    linked = components(confirmed(pairs, docs, min_percent))
    more = remaining_links(shared, linked, docs, min_percent)
    linked = components(linked.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    labels = write_snapshot(classes.join(linked, "id", "left")
                            .select("set_hash", F.coalesce("component", "id").alias("component_id")),
                            "component-labels")
    own: Column = F.col("doc_id")
    found = F.when(own.isNotNull(), F.coalesce("component_id", own))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(labels, "set_hash", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

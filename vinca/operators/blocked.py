"""Blocked scoring against the catalog's item x term matrix.

The item matrix is cut into shards of some thousand items. They are written to
shared storage once, and each task loads the shard it scores against; neither
items nor weights pass through the driver. Rows carry their own sparse term
vectors: a user carries the profile ``p(u, t) = sum_i r(u, i) w(i, t) / d(u)``
(aggregated by Spark, at most one entry per vocabulary term), an item its
weights. A block of rows is scored against a whole shard at once::

    S = P W_shard^T          (rows x shard items, zeros included)

Few terms stand in many items: their columns are multiplied as dense matrices.
All other terms are added where a row and an item share them. Lists and counts
take ``S`` in single precision, which rounding changes by a known share at most,
and compute again, exactly, the few scores that this leaves open. So results are
those of double precision.

Each task merges its rows' lists from all shards, which is exact: the top N of a
union is the top N of the per-shard top Ns. Spark partitions
the rows; numpy does the arithmetic inside each task; nothing the size of
rows x items is ever shuffled. Catalogs of every size take this one path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.functions.ranking import global_position
from vinca.session import fresh_dir, ship_package

# Items, weight rows and matrix cells (items x terms) that one shard may hold.
MAX_SHARD_ITEMS = 8192
MAX_WEIGHT_ROWS = 5_000_000
MAX_DENSE_CELLS = 50_000_000
# A term's column is dense if at least one in so many items has the term.
COMMON_ONE_IN = 200
ROWS_PER_BLOCK = 512
# Rows that a task takes through all shards at once, and scores that it returns at once.
ROWS_AT_ONCE = 8192
CELLS_AT_ONCE = 1 << 17
# Rows and items whose products are computed exactly at once.
PRODUCTS_AT_ONCE = 1 << 13
# Columns that give a list its first members.
FIRST_COLUMNS = 512
SCORE_DECIMALS = 9
_ROUNDING = 2e-9


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths (0 for null) and values, end to end, of a list column."""
    sizes = pc.fill_null(pc.list_value_length(column), 0)
    return sizes.to_numpy(zero_copy_only=False).astype(np.int64), column.flatten().to_numpy(zero_copy_only=False)


def owners(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


@dataclass
class ItemMatrix:
    """Items and their weights in compressed sparse rows.

    ``pos`` holds each item's position in the whole catalog (by ``row_pos``), without
    gaps in a shard; term columns are vocabulary ranks minus one.
    """

    pos: np.ndarray
    urls: pa.Array
    row_pos: np.ndarray
    indptr: np.ndarray
    indices: np.ndarray
    data: np.ndarray
    n_terms: int
    _columns: dict = field(default_factory=dict)

    def _split(self, kind) -> tuple:
        """Common terms with their dense columns; the other terms' items and weights,
        term by term, with each term's first place among them."""
        if kind not in self._columns:
            n = len(self.pos)
            item = owners(np.diff(self.indptr))
            common = np.bincount(self.indices, minlength=self.n_terms) * COMMON_ONE_IN >= max(n, 1)
            column = np.cumsum(common) - 1
            often = common[self.indices]
            dense = np.zeros((int(common.sum()), n), kind)
            dense[column[self.indices[often]], item[often]] = self.data[often]
            rare = self.indices[~often]
            order = np.argsort(rare, kind="stable")
            first = np.concatenate([[0], np.cumsum(np.bincount(rare, minlength=self.n_terms))])
            self._columns[kind] = (np.flatnonzero(common), dense, item[~often][order],
                                   self.data[~often][order].astype(kind), first)
        return self._columns[kind]

    def scores(self, block: "RowBlock", kind=np.float64) -> np.ndarray:
        """Products of the block's rows with all items."""
        common, dense, items, weights, first = self._split(kind)
        out = block.dense[:, common].astype(kind) @ dense
        sizes = first[block.terms + 1] - first[block.terms]
        at = spans(first[block.terms], sizes)
        cells = np.repeat(block.owner * len(self.pos), sizes) + items[at]
        np.add.at(out.reshape(-1), cells, np.repeat(block.values, sizes).astype(kind) * weights[at])
        return out

    def products(self, dense: np.ndarray, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The product of row ``rows[k]`` of ``dense`` with item ``items[k]``, for every k."""
        out = np.empty(len(items))
        for k in range(0, len(items), PRODUCTS_AT_ONCE):
            row, item = rows[k:k + PRODUCTS_AT_ONCE], items[k:k + PRODUCTS_AT_ONCE]
            sizes = self.indptr[item + 1] - self.indptr[item]
            at = spans(self.indptr[item], sizes)
            out[k:k + len(item)] = np.bincount(
                owners(sizes), dense[np.repeat(row, sizes), self.indices[at]] * self.data[at], minlength=len(item))
        return out

    def columns(self, owner: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the catalog positions that lie in this shard, with their owners."""
        column = positions - self.pos[0]
        here = (column >= 0) & (column < len(self.pos))
        return owner[here], column[here]


@dataclass(frozen=True)
class ShardFile:
    """Where one shard's items and weights lie in shared storage."""

    root: str
    number: int
    n_terms: int

    def load(self) -> ItemMatrix:
        system, path = fs.FileSystem.from_uri(f"{self.root}/items/shard={self.number}")
        rows = pq.read_table(path, columns=["pos", "url", "row_pos", "t", "v"], filesystem=system,
                             partitioning=None).sort_by("pos").combine_chunks().to_batches()[0]
        sizes, terms = ragged(rows["t"])
        return ItemMatrix(rows["pos"].to_numpy(), rows["url"], rows["row_pos"].to_numpy(),
                          np.concatenate([[0], np.cumsum(sizes)]), terms.astype(np.int64),
                          ragged(rows["v"])[1].astype(np.float64), self.n_terms)


@lru_cache(maxsize=1)
def loaded(shard: ShardFile) -> ItemMatrix:
    """The shard's items; a worker keeps the last one, so its memory does not grow
    with the catalog. Loading one takes far less time than scoring against it."""
    return shard.load()


@dataclass
class ItemShards:
    """The shards of the item matrix and a table from positions to items."""

    shards: list[ShardFile]
    index: DataFrame


class RowBlock:
    """Some rows' term vectors: entry k of ``terms`` and ``values`` belongs to row ``owner[k]``."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.batch, self.n_terms = batch, n_terms

    def __enter__(self) -> "RowBlock":
        """Vectors are unpacked, and dense, only while they are worked on."""
        sizes, terms = ragged(self.batch["t"])
        self.owner, self.terms = owners(sizes), terms.astype(np.int64)
        self.values = ragged(self.batch["v"])[1].astype(np.float64)
        self.dense = np.zeros((len(self.batch), self.n_terms))
        self.dense[self.owner, self.terms] = self.values
        return self

    def __exit__(self, *_) -> None:
        del self.dense, self.owner, self.terms, self.values

    def positions(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The catalog positions in a list column, with their rows."""
        sizes, positions = ragged(self.batch[name])
        return owners(sizes), positions.astype(np.int64)


def term_columns(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(url, t, weight)`` with ``t`` the term's column (vocabulary rank - 1).
    The vocabulary is bounded by its size parameter, so it is broadcast."""
    cols = vocabulary.select("term", (F.col("rank") - 1).cast("int").alias("t"))
    return weights.join(F.broadcast(cols), "term").select("url", "t", "weight")


def item_shards(catalog: DataFrame, vocabulary: DataFrame, weights: DataFrame,
                max_rows: int = MAX_WEIGHT_ROWS, max_cells: int = MAX_DENSE_CELLS) -> ItemShards | None:
    """Cut the weights into shards that each pass the size checks, as many
    as the catalog needs; None for an empty catalog.

    Shards are contiguous ranges of catalog positions. Items are written once with
    their weights, partitioned by shard.
    """
    spark = catalog.sparkSession
    n_terms, n_items, n_rows = vocabulary.count(), catalog.count(), weights.count()
    if n_items == 0:
        return None
    rows_per_item = max(n_rows / n_items, 1.0)
    per_shard = max(1, min(MAX_SHARD_ITEMS, max_cells // max(n_terms, 1), int(max_rows / rows_per_item)))
    n_shards = math.ceil(n_items / per_shard)
    positioned = global_position(catalog.select("url", "row_pos"), [F.col("row_pos")], "pos", start=0)
    root = fresh_dir(spark, "item_shards")
    (positioned.withColumn("shard", (F.col("pos") / per_shard).cast("long"))
     .join(item_vectors(weights, vocabulary), "url", "left").repartition(n_shards, "shard")
     .write.partitionBy("shard").parquet(f"{root}/items"))
    ship_package(spark)
    index = spark.read.parquet(f"{root}/items").select(F.col("pos").alias("idx"), "url", "row_pos", "shard")
    return ItemShards([ShardFile(root, s, n_terms) for s in range(n_shards)], index)


def user_vectors(known: DataFrame, weights: DataFrame, vocabulary: DataFrame, divisor: DataFrame) -> DataFrame:
    """``(user_id, t, v)``: each user's profile as term columns and values,
    already divided by the user's divisor.

    Ratings are combined with the weights map-side before the shuffle; a
    profile has at most one entry per vocabulary term.
    """
    w = term_columns(weights, vocabulary).withColumnRenamed("url", "item_url")
    summed = (known.select("user_id", "item_url", "value").join(w, "item_url")
              .groupBy("user_id", "t").agg(F.sum(F.col("value") * F.col("weight")).alias("s")))
    profiles = summed.groupBy("user_id").agg(F.collect_list("t").alias("t"), F.collect_list("s").alias("s"))
    return (divisor.join(profiles, "user_id", "left")
            .select("user_id", "t", F.transform(F.col("s"), lambda x: x / F.col("d")).alias("v")))


def rated_items(known: DataFrame, shards: ItemShards) -> DataFrame:
    """``(user_id, rated_pos)``: the catalog positions of each user's rated items."""
    index = shards.index.select(F.col("url").alias("item_url"), "idx")
    return (known.select("user_id", "item_url").join(index, "item_url")
            .groupBy("user_id").agg(F.collect_list("idx").alias("rated_pos")))


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` over as many tasks as a shuffle has. Vectors are few bytes, which
    Spark would put into few tasks; scoring them is the work."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def gathered(batches: Iterator[pa.RecordBatch], n_rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_rows``, so that shards are loaded seldom."""
    kept = []
    for batch in batches:
        kept += [batch.slice(at, n_rows) for at in range(0, len(batch), n_rows)]
        if sum(map(len, kept)) >= n_rows:
            yield from pa.Table.from_batches(kept).combine_chunks().to_batches()
            kept = []
    if kept:
        yield from pa.Table.from_batches(kept).combine_chunks().to_batches()


def row_blocks(batch: pa.RecordBatch, n_terms: int) -> list[RowBlock]:
    return [RowBlock(batch.slice(at, ROWS_PER_BLOCK), n_terms) for at in range(0, len(batch), ROWS_PER_BLOCK)]


class BestItems:
    """The first ``n`` items of each row of a block, by score rounded to
    ``SCORE_DECIMALS``, then ``row_pos``, both descending.

    Shards must come from the end of the catalog to its start: an item then stands
    behind all earlier ones of equal score, so zeros matter to short lists only.
    """

    def __init__(self, block: RowBlock, n: int):
        self.block, self.n, self.cut = block, n, np.full(len(block.batch), -np.inf)
        self.excluded = block.positions("rated_pos")
        self.row, self.pos, self.row_pos = (np.zeros(0, np.int64) for _ in range(3))
        self.score = np.zeros(0)

    def meet(self, m: ItemMatrix) -> None:
        error = m.n_terms * 2.0 ** -23
        with self.block as block:
            scores = m.scores(block, np.float32)
            scores[m.columns(*self.excluded)] = -1
            first = max(0, len(m.pos) - FIRST_COLUMNS) if np.isinf(self.cut).any() else 0
            for start, stop in ((first, len(m.pos)), (0, first)):
                if start == stop:
                    continue
                part, short = scores[:, start:stop], np.isinf(self.cut)
                least = np.maximum((self.cut - _ROUNDING) * (1 - error), 1e-30)
                if short.any():
                    place = max(0, stop - start - self.n)
                    least[short] = np.maximum(np.partition(part[short], place, axis=1)[:, place] * (1 - error), 0)
                row, column = np.divmod(np.flatnonzero(part >= least.astype(np.float32)[:, None]), stop - start)
                self._add(row, column + start, m.products(block.dense, row, column + start), m)

    def _add(self, row: np.ndarray, column: np.ndarray, score: np.ndarray, m: ItemMatrix) -> None:
        row, score = np.concatenate([self.row, row]), np.concatenate([self.score, score])
        pos, row_pos = np.concatenate([self.pos, m.pos[column]]), np.concatenate([self.row_pos, m.row_pos[column]])
        order = np.lexsort((-row_pos, -np.round(score, SCORE_DECIMALS), row))
        sizes = np.bincount(row, minlength=len(self.cut))
        order = order[spans(np.zeros(len(sizes), np.int64), sizes) < self.n]
        self.row, self.score, self.pos, self.row_pos = row[order], score[order], pos[order], row_pos[order]
        sizes = np.minimum(sizes, self.n)
        full = sizes == self.n
        self.cut[full] = self.score[np.cumsum(sizes)[full] - 1]

    def rows(self) -> pa.RecordBatch:
        rank = spans(np.ones(len(self.cut), np.int64), np.bincount(self.row, minlength=len(self.cut)))
        return pa.RecordBatch.from_arrays(
            [self.block.batch["user_id"].take(pa.array(self.row)), pa.array(rank, pa.int32()), pa.array(self.pos),
             pa.array(self.score), pa.array(self.row_pos)], names=["user_id", "rank", "idx", "score", "row_pos"])


def best_items(rows: DataFrame, shards: ItemShards, n: int) -> DataFrame:
    """``(user_id, rank, idx, score, row_pos)``: the first ``n`` items of each row of
    ``(user_id, t, v, rated_pos)``, zero scores included, without those at ``rated_pos``.

    One stage goes over all shards, so rows are read once, however large the catalog is.
    """
    files = shards.shards

    def run(batches):
        for batch in gathered(batches):
            lists = [BestItems(block, n) for block in row_blocks(batch, files[0].n_terms)]
            for shard in reversed(files):
                for best in lists:
                    best.meet(loaded(shard))
            yield from (best.rows() for best in lists)

    return (spread(rows.select("user_id", "t", "v", "rated_pos"))
            .mapInArrow(run, "user_id long, rank int, idx long, score double, row_pos long"))


def top_n_blocked(users: DataFrame, shards: ItemShards, top_n: int, rated: DataFrame) -> DataFrame:
    """``(user_id, rank, url, score, row_pos)`` from ``user_vectors`` rows: each
    user's first ``top_n`` unrated items, zero scores included. ``rated`` is
    ``rated_items``' table."""
    ranked = best_items(users.join(rated, "user_id", "left"), shards, top_n)
    urls = shards.index.select("idx", "url")
    return ranked.join(urls, "idx").select("user_id", "rank", "url", "score", "row_pos")


def scored_cells(batches: Iterator[pa.RecordBatch], files: list[ShardFile], keep,
                 excluded: str | None = None) -> Iterator[tuple]:
    """``(batch, rows, matrix, columns, scores)`` of all scores that ``keep`` accepts, a
    bounded number at a time. Scores at the positions in ``excluded`` count as 0."""
    for batch in gathered(batches):
        blocks = row_blocks(batch, files[0].n_terms)
        for m in map(loaded, files):
            for block in blocks:
                with block:
                    scores = m.scores(block)
                if excluded:
                    scores[m.columns(*block.positions(excluded))] = 0
                step = max(1, CELLS_AT_ONCE // len(m.pos))
                for at in range(0, len(scores), step):
                    row, column = np.nonzero(keep(scores[at:at + step]))
                    yield block.batch, row + at, m, column, scores[row + at, column]


def scores_blocked(users: DataFrame, shards: ItemShards, exclude_rated: bool,
                   rated: DataFrame | None = None) -> DataFrame:
    """``(user_id, url, row_pos, score)`` for every positive score.

    There are nearly as many as users x items, so tasks return them complete: no
    join or shuffle follows.
    """
    files = shards.shards

    def run(batches):
        for batch, row, m, column, score in scored_cells(batches, files, lambda s: s > 0,
                                                         "rated_pos" if exclude_rated else None):
            yield pa.RecordBatch.from_arrays(
                [batch["user_id"].take(pa.array(row)), m.urls.take(pa.array(column)), pa.array(m.row_pos[column]),
                 pa.array(score)], names=["user_id", "url", "row_pos", "score"])

    rows = users.join(rated, "user_id", "left") if exclude_rated else users
    return spread(rows).mapInArrow(run, "user_id long, url string, row_pos long, score double")


def held_out_places(users: DataFrame, shards: ItemShards) -> DataFrame:
    """``(user_id, ahead)``: how many candidates stand before each user's held-out
    item in the order of lists.

    ``users`` has the profile as ``t`` and ``v``, the held-out item's own vector as
    ``held_t`` and ``held_v``, its ``held_row_pos``, and ``left_out``, the catalog
    positions of the items that are no candidates and of the held-out item itself.
    Scores are counted, never sorted or stored, and one stage goes over all shards.
    """
    files = shards.shards

    def ahead(block: RowBlock, m: ItemMatrix) -> np.ndarray:
        error = m.n_terms * 2.0 ** -23
        sizes, terms = ragged(block.batch["held_t"])
        row_pos = block.batch["held_row_pos"].to_numpy()
        with block:
            own = np.bincount(owners(sizes), block.dense[owners(sizes), terms] * ragged(block.batch["held_v"])[1],
                              minlength=len(sizes))
            scores = m.scores(block, np.float32)
            scores[m.columns(*block.positions("left_out"))] = -1
            above = scores > ((own + _ROUNDING) * (1 + error)).astype(np.float32)[:, None]
            least = np.maximum((own - _ROUNDING) * (1 - error), 1e-30).astype(np.float32)
            row, column = np.divmod(np.flatnonzero((scores >= least[:, None]) & ~above), len(m.pos))
            score = np.round(m.products(block.dense, row, column), SCORE_DECIMALS)
        own = np.round(own, SCORE_DECIMALS)
        before = (score > own[row]) | ((score == own[row]) & (m.row_pos[column] > row_pos[row]))
        count = above.sum(axis=1) + np.bincount(row[before], minlength=len(own))
        none = np.flatnonzero(own == 0)
        count[none] += ((scores[none] == 0) & (m.row_pos > row_pos[none, None])).sum(axis=1)
        return count

    def run(batches):
        for batch in gathered(batches):
            blocks = row_blocks(batch, files[0].n_terms)
            counts = [np.zeros(len(block.batch), np.int64) for block in blocks]
            for m in map(loaded, files):
                for count, block in zip(counts, blocks):
                    count += ahead(block, m)
            yield pa.RecordBatch.from_arrays([batch["user_id"], pa.array(np.concatenate(counts))],
                                             names=["user_id", "ahead"])

    return spread(users).mapInArrow(run, "user_id long, ahead long")


def item_rows(weights: DataFrame, vocabulary: DataFrame, shards: "ItemShards") -> DataFrame:
    """``(url, t, v, idx)``: each item's weight vector and catalog position;
    items without terms score nothing and are left out."""
    return item_vectors(weights, vocabulary).join(shards.index.select("idx", "url"), "url")


def item_vectors(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(url, t, v)``: each item's weights as term columns and values."""
    return (term_columns(weights, vocabulary).groupBy("url")
            .agg(F.collect_list("t").alias("t"), F.collect_list("weight").alias("v")))

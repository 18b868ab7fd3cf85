"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Within every source the rows are ordered by id, and every three consecutive
nodes become one digest of the next level until one is left. The sources'
digests are joined to the dataset's root in the same way.

A row's place, written to base three, says where it stands on every level. Rows
are dealt into blocks of bounded size, and inside a block the digit columns are
grouped away one after the other: each grouping nests up to three child structs
in their parent. The block is then unfolded from the top, and every step adds the
digests on both sides to the path, so proofs come out without a join. Blocks are
the rows of the next, far smaller tier; only whole blocks are joined with their
paths above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinca.functions.ranking import global_position
from vinca.session import write_snapshot

ARITY = 3
BLOCK_LEVELS = 7  # so a block has at most 3 ** 7 = 2187 rows
PATH = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column | str) -> Column:
    """Hex SHA-256 of the fields in order: each is its UTF-8 byte count, a colon
    and its value, or ``-`` when null, so no two rows read the same."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", F.transform(nodes, lambda node: node["digest"]))


def _level(nodes: Column, size: Column) -> Column:
    """The parent's digest. A level of one node only is the top already."""
    return F.when(size > 1, F.sha2(_joined(nodes).cast("binary"), 256)).otherwise(nodes[0]["digest"])


def _levels(largest: int) -> int:
    """Levels of a block: as many as the largest tree has, up to the limit."""
    return min(BLOCK_LEVELS, next(i for i in range(99) if ARITY ** i >= largest))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``place`` and ``n`` of every block in its own tier, and its
    nested ``node``, from rows of ``tree``, ``place``, ``n``, ``digest``, ``item``."""
    def width(level: int) -> Column:
        return F.ceil(F.col("n") / ARITY ** level)

    digits = [F.floor(F.col("place") / ARITY ** i) % ARITY for i in range(levels)]
    rows = (nodes.select("tree", "n", F.floor(F.col("place") / ARITY ** levels).alias("block"),
                         *[d.alias(f"digit{i}") for i, d in enumerate(digits)],
                         F.struct("digest", "item").alias("node"))
            .repartition("tree", "block"))
    for i in range(levels):
        above = [f"digit{j}" for j in range(i + 1, levels)]
        grouped = rows.groupBy("tree", "block", "n", *above).agg(
            F.collect_list(F.struct(f"digit{i}", "node")).alias("nodes"))
        ordered = F.transform(F.array_sort("nodes"), lambda child: child["node"])
        rows = (grouped.withColumn("nodes", ordered)
                .select("tree", "block", "n", *above,
                        F.struct(_level(F.col("nodes"), width(i)).alias("digest"), "nodes").alias("node")))
    return rows.select("tree", F.col("block").alias("place"), width(levels).alias("n"),
                       F.col("n").alias("leaves"), "node")


def _unfolded(blocks: DataFrame, levels: int) -> DataFrame:
    """Every row of the blocks with ``path``, its siblings level by level. The
    blocks come with the ``path`` above them."""
    kept = [c for c in blocks.columns if c not in ("node", "path")]
    for i in reversed(range(levels)):
        def step(child: Column, at: Column) -> Column:
            nodes = F.col("node.nodes")
            beside = F.struct(_joined(F.slice(nodes, F.lit(1), at)).alias("before"),
                              _joined(F.slice(nodes, at + 2, F.lit(ARITY))).alias("after"))
            return F.struct(child.alias("node"), beside.alias("beside"))

        blocks = blocks.select(*kept, "path", F.explode(F.transform("node.nodes", step)).alias("child"))
        real = F.ceil(F.col("leaves") / ARITY ** i) > 1
        path = F.when(real, F.concat(F.array("child.beside"), F.col("path"))).otherwise(F.col("path"))
        blocks = blocks.select(*kept, path.alias("path"), F.col("child.node").alias("node"))
    return blocks


def _climb(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``top`` (the tree's digest) and ``path`` of every node
    of small trees: blocks or sources, not rows of the dataset."""
    levels = _levels(nodes.agg(F.max("n")).first()[0] or 0)
    if not levels:
        return nodes.select("tree", "place", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    blocks = write_snapshot(_blocks(nodes.withColumn("item", F.col("place")), levels), "merkle-blocks")
    above = _climb(blocks.select("tree", "place", "n", "node.digest"))
    return _unfolded(blocks.join(above, ["tree", "place"]), levels).select(
        "tree", F.col("node.item").alias("place"), "top", "path")


def manifest(docs: DataFrame, carried: Column | None = None) -> DataFrame:
    """The digest and proof of every row of ``docs``.

    A row's leaf is the digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``leaf``, ``subroot`` (of its source), ``root`` (of all) and ``path``, the digests
    ``before`` and ``after`` the row's own node on each level from the leaf up. Rows
    without a source are a source of their own, which comes first; so do rows without
    a doc_id in their source. Rows that repeat an id are ordered by their leaves. An
    empty table gives no rows. ``carried`` is worked out on each input row and returned
    beside it. Only digests are shuffled, never texts.
    """
    rows = docs.select(
        F.col("source").cast("string").alias("source"), "doc_id", leaf_digest(*FIELDS).alias("digest"),
        (F.lit(None).cast("string") if carried is None else carried).alias("carried"))
    numbered = global_position(rows, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
                                      F.col("digest"), F.col("carried")], "at", start=0)
    sources = write_snapshot(numbered.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("n")),
                             "merkle-sources")
    leaves = (numbered.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("tree", (F.col("at") - F.col("tree")).alias("place"), "n", "digest",
                      F.struct("doc_id", "carried").alias("item")))
    levels = _levels(sources.agg(F.max("n")).first()[0] or 0)
    blocks = write_snapshot(_blocks(leaves, levels), "merkle-blocks")
    above = write_snapshot(_climb(blocks.select("tree", "place", "n", "node.digest")), "merkle-paths")
    tops = global_position(above.filter("place = 0").select(F.col("tree").alias("source"), F.col("top").alias("digest")),
                           [F.col("source")], "place", start=0)
    root = _climb(tops.select(F.lit(0).cast("long").alias("tree"), "place",
                              F.lit(sources.count()).cast("long").alias("n"), "digest"))
    root = tops.select("source", "place").join(root.select("place", F.col("top").alias("root"),
                                                           F.col("path").alias("last")), "place")
    above = above.join(root.select(F.col("source").alias("tree"), "root", "last"), "tree")
    return _unfolded(blocks.join(above.select("tree", "place", F.col("top").alias("subroot"), "root",
                                              F.concat("path", "last").alias("path")), ["tree", "place"]), levels).select(
        "node.item.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "path",
        F.col("node.item.carried").alias("carried")).drop(*(["carried"] if carried is None else []))


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along a path. It is the dataset's root only
    when the leaf's row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"])))
                  .cast("binary"), 256)

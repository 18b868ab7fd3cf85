"""Shards of nearly equal size that never part equal texts.

Documents fall into ordered atomic groups by a hash of their text. The groups
are cut into contiguous shards so that the largest shard is as small as it can
be: a binary search over the capacity, each step checked by filling shards
greedily.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.functions.ranking import global_position
from vinca.session import write_snapshot

GROUPS = 1 << 16


def greedy_cuts(ends: np.ndarray, capacity: int, n_shards: int) -> list[int] | None:
    """Fill shards in order up to ``capacity``; ``ends`` are running totals of
    the group sizes. Returns the group in front of which each further shard
    begins, or None if the shards do not suffice."""
    cuts, filled = [], 0
    for _ in range(n_shards):
        at = int(np.searchsorted(ends, filled + capacity, side="right"))
        if at == len(ends):
            return cuts + [at] * (n_shards - 1 - len(cuts))
        cuts.append(at)
        filled = int(ends[at - 1]) if at else 0
    return None


def minimax_cuts(sizes: np.ndarray, n_shards: int) -> list[int]:
    """The cuts with the smallest possible largest shard."""
    ends = np.cumsum(np.asarray(sizes, np.int64))
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(int(np.max(sizes, initial=0)), -(-total // n_shards)), total
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, n_shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(ends, low, n_shards)


def shard(docs: DataFrame, n_shards: int = 16, n_groups: int = GROUPS) -> DataFrame:
    """Put every document into a shard by the size of its text.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the row's gapless place in
    its shard from 0. Equal texts share a shard. A null text counts as empty.
    Rows may repeat or lack a doc_id; each has a slot of its own. Other columns
    are ignored. At most ``n_groups`` sums reach the driver.
    """
    text = F.coalesce("text", F.lit(""))
    rows = write_snapshot(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(n_groups)).cast("int").alias("part")), "text-sizes")
    sizes, counts = np.zeros(n_groups, np.int64), np.zeros(n_groups, np.int64)
    for group in rows.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[group["part"]], counts[group["part"]] = group["size"], group["n"]
    cuts = minimax_cuts(sizes, n_shards)
    first_slots = np.concatenate([[0], np.cumsum(counts)])[[0, *cuts]]
    begins = F.array(*[F.lit(c) for c in cuts]) if cuts else F.expr("array()").cast("array<int>")
    number = F.size(F.filter(begins, lambda c: c <= F.col("part")))
    placed = global_position(rows, [F.col("part"), F.col("doc_id")], "place", start=0)
    first = F.array(*[F.lit(int(n)) for n in first_slots]).cast("array<long>")
    return (placed.withColumn("shard", number)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("place") - F.get(first, F.col("shard"))).alias("slot")))

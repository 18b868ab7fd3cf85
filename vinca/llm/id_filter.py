"""Pick a few documents out of many without shuffling all texts.

The wanted ids are marked in a bit map of fixed size (4 MB) that every task
gets. Texts whose bit is not set are ruled out where they are read; only the
others are shuffled for the exact join. With very many ids the map fills up and
more texts are shuffled, but results stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25


def part_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into the rows whose doc_id may be in ``ids`` and those
    whose doc_id is certainly not. Rows without a doc_id are among the latter."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1
    maps = (ids.filter("doc_id is not null").groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    rows = docs.select(F.struct("*").alias("doc"), F.bitmap_bucket_number(place).alias("bucket"),
                       F.bitmap_bit_position(place).alias("bit"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.expr("doc.doc_id is not null") & (
        F.pmod(F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)), F.lit(2)) == 1), F.lit(False))
    flagged = rows.join(F.broadcast(maps), "bucket", "left").select("doc", marked.alias("marked"))
    return flagged.filter("marked").select("doc.*"), flagged.filter("not marked").select("doc.*")


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``."""
    return part_by_ids(docs, ids)[0].join(ids, "doc_id", "left_semi").select(docs.columns)

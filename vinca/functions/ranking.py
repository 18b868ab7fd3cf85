"""Ordering helpers that stay distributed.

``global_position`` numbers rows in a total order without an unpartitioned
window: rows are range-partitioned and sorted within partitions, each row takes
its index inside its partition, and each partition's offset is the row count of
the partitions before it. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinca.session import work_root

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    start: int = 1) -> DataFrame:
    """Add ``name``: the row's place in ``order`` (which must be a total order),
    counting from ``start``.

    The numbered rows are checkpointed before the offsets are counted, so the
    numbering is computed once and stays fixed if an executor is lost later.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mono", F.monotonically_increasing_id()))
    work_root(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = (tagged.groupBy(F.shiftright("_mono", 33).alias("_part"))
              .count().orderBy("_part").collect())
    offsets = list(accumulate([0] + [r["count"] for r in counts]))[:-1]
    offset_rows = [(r["_part"], off) for r, off in zip(counts, offsets)]
    offset_df = spark.createDataFrame(
        offset_rows, T.StructType([T.StructField("_part", T.LongType()),
                                   T.StructField("_offset", T.LongType())]))
    return (tagged
            .join(F.broadcast(offset_df), F.shiftright("_mono", 33) == offset_df["_part"])
            .withColumn(name, F.col("_offset") + F.col("_mono").bitwiseAND(_LOW_BITS)
                        + F.lit(start))
            .drop("_mono", "_part", "_offset"))


def position_within(df: DataFrame, key: str, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based place of each row within its ``key`` group in
    ``order`` (a total order within the group).

    Rows are numbered globally by ``(key, order)`` with range partitioning, so
    a group holding a large share of the rows is split across tasks; a row's
    place is its global number minus its group's first number.
    """
    numbered = global_position(df, [F.col(key)] + list(order), "_g")
    first = numbered.groupBy(key).agg(F.min("_g").alias("_first"))
    return (numbered.join(first, key)
            .withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int"))
            .drop("_g", "_first"))

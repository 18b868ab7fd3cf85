"""Exact duplicates by progressive refinement.

Documents are compared by length first, those that share a length by a hash of
their beginning, and only those that still share both by a hash of the whole
text. The first two steps work on a few bytes a row; full texts are read again
only for the groups that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinca.llm.id_filter import only_ids
from vinca.session import write_snapshot

PREFIX_CHARS = 200


def normalised(text: str | Column = "text") -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _sharing(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that share ``keys`` with another row."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter("n_rows > 1").drop("n_rows")
    return rows.join(groups, list(keys), "left_semi")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal up to white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's
    smallest doc_id), ``group_size`` (rows in the group) and ``kept``. Null and
    empty texts are equal to each other. Rows that repeat a doc_id count one by
    one and share one result. Rows without a doc_id cannot be told apart; they
    are in no group, have no ``keep_id`` and are kept. Other columns are ignored.
    """
    text = normalised()
    keys = write_snapshot(docs.select("doc_id", F.length(text).alias("length"),
                                      F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix")),
                          "text-keys")
    named = keys.filter("doc_id is not null")
    left = _sharing(_sharing(named, "length"), "length", "prefix").select("doc_id").distinct()
    left = write_snapshot(left, "shared-prefixes")
    digests = write_snapshot(
        only_ids(docs.select("doc_id", "text"), left)
        .select("doc_id", F.sha2(normalised().cast("binary"), 256).alias("digest")), "text-digests")
    groups = write_snapshot(digests.groupBy("digest")
                            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                            .filter("group_size > 1"), "text-groups")
    copies = (digests.join(groups, "digest").groupBy("doc_id")
              .agg(F.min(F.struct("keep_id", "group_size")).alias("group")))
    return (keys.select("doc_id").join(copies, "doc_id", "left")
            .select("doc_id", F.coalesce("group.keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group.group_size", F.lit(1)).alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))

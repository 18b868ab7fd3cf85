"""The table store: accounts, interactions and the raw catalog under one root.

Each table is written once (see ``vinca.sources.files``): a table counts as
present only when its commit marker exists, so a write that stopped part-way
is made again on the next run, a committed table is never touched again, and
nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vinca.sources import files

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_url", T.StringType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` as the table at ``path`` unless one is committed there.
    Returns True when it wrote."""
    return files.write_once(df, path)


def init_store(spark: SparkSession, root: str, games: DataFrame) -> dict[str, bool]:
    """Create the empty accounts and interactions tables and load the raw
    catalog under ``root``, each only where it is absent. Returns which
    tables this run wrote."""
    return {
        "accounts": write_if_absent(spark.createDataFrame([], ACCOUNTS_SCHEMA), f"{root}/accounts"),
        "interactions": write_if_absent(spark.createDataFrame([], INTERACTIONS_SCHEMA),
                                        f"{root}/interactions"),
        "catalog": write_if_absent(games, f"{root}/catalog"),
    }


def read_store_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a committed store table."""
    return files.read_committed(spark, f"{root}/{name}")


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append to the table at ``path`` (a folder of appended parts) the rows
    whose ``key`` it does not hold yet, so replaying the same rows appends
    nothing."""
    if files.exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)

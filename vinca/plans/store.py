"""Store set-up job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinca.session import fresh_dir
from vinca.sources import store
from vinca.sources.tables import read_table


def init_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Initialise a store (a fresh one unless ``root`` is given) from the
    games table and return its catalog table. Rerunning changes nothing."""
    root = root or fresh_dir(spark, "store")
    store.init_store(spark, root, read_table(spark, tables_dir, "games"))
    return store.read_store_table(spark, root, "catalog")


INIT_STORE_SQL = "SELECT * FROM games"

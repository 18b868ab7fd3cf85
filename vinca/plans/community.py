"""What the store's own users think of each title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinca.operators.catalog import dedupe_catalog
from vinca.operators.fair_ratings import item_offsets
from vinca.operators.ratings import current_ratings, known_ratings
from vinca.session import write_snapshot
from vinca.sources.tables import read_table


def community_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated title's plain mean and a fair rating, which allows for harsh and
    generous users and for titles with few ratings."""
    catalog = dedupe_catalog(read_table(spark, tables_dir, "games"))
    current = current_ratings(read_table(spark, tables_dir, "interaction_log"))
    known = write_snapshot(known_ratings(current, catalog).select("user_id", "item_url", "value"), "known_ratings")
    return (item_offsets(known).withColumnRenamed("item_url", "url").join(catalog.select("url", "name"), "url")
            .select("url", "name", "n_ratings", "mean_rating", (F.col("mean") + F.col("offset")).alias("fair_rating")))

"""Catalog jobs: capping, cleaning, feature text, lookups and the popular list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinca.operators import catalog as cat
from vinca.sources.tables import read_table


def cleaned_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The games table with one row per URL, the first in file order."""
    return cat.dedupe_catalog(read_table(spark, tables_dir, "games"))


def cap_catalog(spark: SparkSession, tables_dir: str, max_items: int = 5000) -> DataFrame:
    """The first ``max_items`` catalog rows in file order, before deduplication."""
    return cat.cap_catalog(read_table(spark, tables_dir, "games"), max_items)


def dedupe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per URL, the first in file order; NULL URLs dropped."""
    return cleaned_catalog(spark, tables_dir)


def fill_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog with missing text filled with empty strings."""
    return (cat.fill_text(cleaned_catalog(spark, tables_dir))
            .select("url", "name", "description", "primary_genre", "genres", "developer"))


def combined_features(spark: SparkSession, tables_dir: str, max_chars: int = 500) -> DataFrame:
    """The live model's feature text per cleaned-catalog item."""
    return cat.combined_features(cleaned_catalog(spark, tables_dir), max_chars)


def catalog_legacy_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier model's feature text per cleaned-catalog item."""
    return cat.legacy_features(cleaned_catalog(spark, tables_dir))


def items_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows for every item URL named in the interaction log."""
    keys = read_table(spark, tables_dir, "interaction_log").select(F.col("item_url").alias("url"))
    return cat.items_by_url(cleaned_catalog(spark, tables_dir), keys)


def items_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case-insensitive title index of the cleaned catalog."""
    return cat.items_by_name(cleaned_catalog(spark, tables_dir))


def popular_items(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The popular fallback list."""
    return cat.popular_items(cleaned_catalog(spark, tables_dir), top_n)


def popular_items_without_ratings(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The fallback list for a catalog that lacks its two rating columns."""
    games = read_table(spark, tables_dir, "games").drop("avg_rating", "rating_count")
    return cat.popular_items(cat.dedupe_catalog(games), top_n)


CLEANED_CATALOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY row_pos) AS rn
  FROM games WHERE url IS NOT NULL) WHERE rn = 1
"""

CAP_CATALOG_SQL = "SELECT * FROM games ORDER BY row_pos LIMIT 5000"

DEDUPE_CATALOG_SQL = CLEANED_CATALOG_SQL

FILL_TEXT_SQL = f"""
SELECT url, name, coalesce(description, '') AS description,
       coalesce(primary_genre, '') AS primary_genre, coalesce(genres, '') AS genres,
       coalesce(developer, '') AS developer
FROM ({CLEANED_CATALOG_SQL})
"""

COMBINED_FEATURES_SQL = f"""
SELECT url, coalesce(primary_genre, '') || ' ' || coalesce(genres, '') || ' '
            || substring(coalesce(description, ''), 1, 500) || ' ' || coalesce(developer, '') AS features
FROM ({CLEANED_CATALOG_SQL})
"""

LEGACY_FEATURES_SQL = f"""
SELECT url, coalesce(primary_genre, 'Unknown') || ' ' || coalesce(genres, 'Unknown') || ' '
            || coalesce(description, '') AS features
FROM ({CLEANED_CATALOG_SQL})
"""

ITEMS_BY_URL_SQL = f"""
SELECT c.* FROM ({CLEANED_CATALOG_SQL}) c
WHERE c.url IN (SELECT item_url FROM interaction_log WHERE item_url IS NOT NULL)
"""

ITEMS_BY_NAME_SQL = f"""
SELECT name_key, url, name, row_pos FROM (
  SELECT lower(name) AS name_key, url, name, row_pos,
         row_number() OVER (PARTITION BY lower(name) ORDER BY row_pos) AS rn
  FROM ({CLEANED_CATALOG_SQL}) WHERE name IS NOT NULL) WHERE rn = 1
"""

POPULAR_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC, row_pos) AS INTEGER) AS rank,
       url, name, rating_count, avg_rating, row_pos
FROM ({CLEANED_CATALOG_SQL})
WHERE rating_count > 10 AND avg_rating >= 3.5 AND NOT isnan(avg_rating)
ORDER BY rating_count DESC, avg_rating DESC, row_pos LIMIT 10
"""

POPULAR_ITEMS_WITHOUT_RATINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY row_pos) AS INTEGER) AS rank, url, name, row_pos
FROM ({CLEANED_CATALOG_SQL}) ORDER BY row_pos LIMIT 10
"""

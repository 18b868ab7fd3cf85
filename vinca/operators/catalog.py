"""Catalog cleaning, feature text, lookups and the popular list.

File order (``row_pos``) decides which copy of a repeated URL survives, which
item a title resolves to, and ties in every ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The catalog columns every job needs, under the catalog file's own headers
# and under our column names, in the same order.
REQUIRED_HEADERS = [
    "URL", "Name", "Icon URL", "Average User Rating", "User Rating Count",
    "Description", "Developer", "Primary Genre", "Genres",
]
REQUIRED_COLUMNS = [
    "url", "name", "icon_url", "avg_rating", "rating_count",
    "description", "developer", "primary_genre", "genres",
]
TEXT_COLUMNS = ["description", "primary_genre", "genres", "developer"]


class MissingColumnsError(ValueError):
    """The catalog lacks required columns; ``missing`` names them."""

    def __init__(self, missing: list[str]):
        super().__init__("catalog is missing required columns: " + ", ".join(missing))
        self.missing = missing


def missing_columns(columns: list[str], required: list[str] = REQUIRED_HEADERS) -> list[str]:
    """Required names absent from ``columns``, compared exactly, in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any job runs if ``df`` lacks a required column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def cap_catalog(games: DataFrame, max_items: int | None = 5000) -> DataFrame:
    """The ``max_items`` rows with the smallest ``row_pos``, before any
    deduplication; every row when ``max_items`` is None.

    Planned as a top-k: each partition keeps its first ``max_items`` rows and
    one task merges those, so the cost does not grow with the catalog.
    """
    if max_items is None:
        return games
    return games.orderBy("row_pos").limit(max_items)


def dedupe_catalog(games: DataFrame) -> DataFrame:
    """One row per non-NULL ``url``: the one with the smallest ``row_pos``.

    ``min_by`` is combined map-side, so a URL repeated across many rows is
    reduced inside each partition before the shuffle. The output is hash
    partitioned by ``url``, which later per-item steps reuse.
    """
    cols = games.columns
    return (games.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.min_by(F.struct(*[c for c in cols if c != "url"]), F.col("row_pos")).alias("_r"))
            .select(*[F.col("url") if c == "url" else F.col("_r." + c).alias(c) for c in cols]))


def fill_text(catalog: DataFrame, fill: str = "") -> DataFrame:
    """Missing description, genres and developer text becomes ``fill``; the
    name is left as it is."""
    return catalog.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(fill))
                                for c in TEXT_COLUMNS})


def combined_features(catalog: DataFrame, max_chars: int | None = 500,
                      with_developer: bool = True, missing_genre: str = "") -> DataFrame:
    """``(url, features)``: primary genre, genres, description and developer
    joined by single spaces.

    The live model cuts the description to ``max_chars`` code points and adds
    the developer; the earlier model used the whole description, no developer
    and ``'Unknown'`` for a missing genre.
    """
    description = F.coalesce(F.col("description"), F.lit(""))
    if max_chars is not None:
        description = F.substring(description, 1, max_chars)
    parts = [F.coalesce(F.col("primary_genre"), F.lit(missing_genre)),
             F.coalesce(F.col("genres"), F.lit(missing_genre)),
             description]
    if with_developer:
        parts.append(F.coalesce(F.col("developer"), F.lit("")))
    return catalog.select("url", F.concat_ws(" ", *parts).alias("features"))


def legacy_features(catalog: DataFrame) -> DataFrame:
    """The earlier model's feature text."""
    return combined_features(catalog, max_chars=None, with_developer=False,
                             missing_genre="Unknown")


def items_by_url(catalog: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Catalog rows whose ``url`` is among ``urls``; exact, case-sensitive.

    Urls are made distinct first, map-side, so a url that fills much of the list
    does not land in one task.
    """
    keys = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    return catalog.join(keys, "url", "left_semi").select(*catalog.columns)


def items_by_name(catalog: DataFrame) -> DataFrame:
    """``(name_key, url, name, row_pos)``: for every lower-cased title, the
    catalog item with the smallest ``row_pos``. NULL names are absent."""
    return (catalog.where(F.col("name").isNotNull())
            .groupBy(F.lower("name").alias("name_key"))
            .agg(F.min_by(F.struct("url", "name", "row_pos"), F.col("row_pos")).alias("_r"))
            .select("name_key", "_r.url", "_r.name", "_r.row_pos"))


def popular_items(catalog: DataFrame, top_n: int = 10, min_count: int = 10,
                  min_rating: float = 3.5) -> DataFrame:
    """The fallback list: ``rating_count > min_count`` and
    ``avg_rating >= min_rating`` (NULL and NaN fail), most-rated first.

    A catalog without the two rating columns gives its first ``top_n`` items
    in file order instead.
    """
    if "rating_count" not in catalog.columns or "avg_rating" not in catalog.columns:
        first = catalog.orderBy("row_pos").limit(top_n)
        # At most top_n rows reach this window.
        return (first.withColumn("rank", F.row_number().over(Window.orderBy("row_pos")).cast("int"))
                .select("rank", "url", "name", "row_pos"))
    order = [F.col("rating_count").desc(), F.col("avg_rating").desc(), F.col("row_pos").asc()]
    kept = (catalog
            .where((F.col("rating_count") > min_count) & (F.col("avg_rating") >= min_rating)
                   & ~F.isnan("avg_rating"))
            .orderBy(*order).limit(top_n))
    # At most top_n rows reach this window.
    return (kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "url", "name", "rating_count", "avg_rating", "row_pos"))

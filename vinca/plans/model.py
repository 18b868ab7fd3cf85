"""Content-model jobs: term counts, vocabulary, weights, and the model fit
that later jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinca.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, sql_string_list
from vinca.operators import catalog as cat
from vinca.operators import features as feat
from vinca.session import fresh_dir
from vinca.sources.tables import read_table


def _features(catalog: DataFrame, legacy: bool) -> DataFrame:
    return cat.legacy_features(catalog) if legacy else cat.combined_features(catalog)


def fit(spark: SparkSession, games: DataFrame, legacy: bool = False,
        stop_words=ENGLISH_STOP_WORDS, max_terms: int | None = None,
        save: bool = True, path: str | None = None) -> feat.ContentModel:
    """Clean ``games``, build feature text and fit the model.

    The live model uses the 500-character feature text and 2,000 terms; the
    earlier (``legacy``) model the whole description and 5,000 terms. With
    ``save`` the model is written to ``path`` (a new folder under the work
    folder by default) and read back.
    """
    if max_terms is None:
        max_terms = 5000 if legacy else 2000
    cat.require_columns(games)
    catalog = cat.dedupe_catalog(games)
    model = feat.fit_model(catalog, _features(catalog, legacy), stop_words, max_terms)
    if save:
        model = model.save(path or fresh_dir(spark, "model"))
    return model


def fitted(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
           legacy: bool = False) -> feat.ContentModel:
    """The stored model at ``model_dir`` (written by an earlier fit), or a new
    fit of the games table. Jobs that share one model skip refitting."""
    if model_dir is not None:
        return feat.ContentModel.load(spark, model_dir)
    return fit(spark, read_table(spark, tables_dir, "games"), legacy=legacy)


def fit_and_store(spark: SparkSession, tables_dir: str, model_dir: str, legacy: bool = False) -> str:
    """Fit the model and write it to ``model_dir`` (a new folder) for later
    jobs to load with ``model_dir=``; returns ``model_dir``."""
    fit(spark, read_table(spark, tables_dir, "games"), legacy=legacy, path=model_dir)
    return model_dir


def term_counts(spark: SparkSession, tables_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Term counts of every cleaned-catalog item's feature text."""
    catalog = cat.dedupe_catalog(read_table(spark, tables_dir, "games"))
    return feat.term_counts(cat.combined_features(catalog), stop_words)


def vocabulary(spark: SparkSession, tables_dir: str, stop_words=ENGLISH_STOP_WORDS,
               max_terms: int = 2000) -> DataFrame:
    """The model vocabulary with document frequency and IDF."""
    catalog = cat.dedupe_catalog(read_table(spark, tables_dir, "games"))
    counts = feat.term_counts(cat.combined_features(catalog), stop_words)
    vocab = feat.vocabulary(counts, catalog.count(), max_terms)
    if not vocab.take(1):
        raise feat.EmptyVocabularyError("the vocabulary is empty: no item has a usable term")
    return vocab


def fit_content_model(spark: SparkSession, tables_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Fit and store the live model; returns the stored item weights."""
    return fit(spark, read_table(spark, tables_dir, "games"), stop_words=stop_words).weights


def tfidf_weights_legacy(spark: SparkSession, tables_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """The earlier model's item weights."""
    return fit(spark, read_table(spark, tables_dir, "games"), legacy=True, save=False,
               stop_words=stop_words).weights


def model_ctes(features_sql: str, max_terms: int, games: str = "games") -> str:
    """DuckDB CTEs ``cat``, ``feats``, ``tc``, ``n``, ``vocab`` and ``w`` for a
    feature-text expression over the cleaned catalog of table ``games``."""
    stop = sql_string_list(ENGLISH_STOP_WORDS)
    return f"""
cat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY row_pos) AS rn
    FROM {games} WHERE url IS NOT NULL) WHERE rn = 1),
feats AS (SELECT url, {features_sql} AS features FROM cat),
toks AS (SELECT url, unnest(regexp_extract_all(lower(features), '{TOKEN_PATTERN}')) AS term FROM feats),
tc AS (SELECT url, term, count(*) AS tf FROM toks WHERE term NOT IN ({stop}) GROUP BY url, term),
n AS (SELECT count(*) AS n FROM cat),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank, total, df,
         ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf
  FROM (SELECT term, sum(tf) AS total, count(*) AS df FROM tc GROUP BY term
        ORDER BY total DESC, term LIMIT {max_terms})),
x AS (SELECT tc.url, tc.term, tc.tf * v.idf AS x FROM tc JOIN vocab v USING (term)),
w AS (SELECT url, term, x / sqrt(sum(x * x) OVER (PARTITION BY url)) AS weight FROM x)"""


LIVE_FEATURES_SQL = ("coalesce(primary_genre, '') || ' ' || coalesce(genres, '') || ' ' || "
                     "substring(coalesce(description, ''), 1, 500) || ' ' || coalesce(developer, '')")
LEGACY_FEATURES_SQL = ("coalesce(primary_genre, 'Unknown') || ' ' || coalesce(genres, 'Unknown') || ' ' || "
                       "coalesce(description, '')")

TERM_COUNTS_SQL = f"WITH {model_ctes(LIVE_FEATURES_SQL, 2000)} SELECT url, term, tf FROM tc"
VOCABULARY_SQL = f"WITH {model_ctes(LIVE_FEATURES_SQL, 2000)} SELECT term, rank, total, df, idf FROM vocab"
FIT_CONTENT_MODEL_SQL = f"WITH {model_ctes(LIVE_FEATURES_SQL, 2000)} SELECT url, term, weight FROM w"
TFIDF_WEIGHTS_LEGACY_SQL = f"WITH {model_ctes(LEGACY_FEATURES_SQL, 5000)} SELECT url, term, weight FROM w"

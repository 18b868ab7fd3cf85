"""The content model: term counts, vocabulary with smoothed IDF, and
L2-normalised TF-IDF weights stored in long form ``(url, term, weight)``.

The vocabulary is bounded by its size parameter, so it is the one table that is
always broadcast. Counts and weights stay partitioned by ``url`` from the
catalog deduplication onwards, so tokenising, counting and normalising need no
further shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinca.functions.text import ENGLISH_STOP_WORDS, tokens


class EmptyVocabularyError(ValueError):
    """No item has a single token left after stop-word removal."""


def term_counts(features: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(url, term, tf)`` for every term occurring in an item's feature text."""
    exploded = features.select("url", F.explode(tokens(F.col("features"))).alias("term"))
    if stop_words:
        exploded = exploded.where(~F.col("term").isin(list(stop_words)))
    return exploded.groupBy("url", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(counts: DataFrame, n_items: int, max_terms: int = 2000) -> DataFrame:
    """``(term, rank, total, df, idf)`` for the ``max_terms`` terms with the
    largest total count, ties by term; ``idf = ln((1 + N) / (1 + df)) + 1``.

    Raises ``EmptyVocabularyError`` when no term exists.
    """
    order = [F.col("total").desc(), F.col("term").asc()]
    kept = (counts.groupBy("term")
            .agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
            .orderBy(*order).limit(max_terms))
    # At most max_terms rows reach this window.
    vocab = (kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
             .withColumn("idf", F.log((F.lit(1.0) + F.lit(n_items)) / (F.lit(1.0) + F.col("df")))
                         + F.lit(1.0))
             .select("term", "rank", "total", "df", "idf"))
    return vocab


def tfidf_weights(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(url, term, weight)``: ``tf * idf`` over the vocabulary, divided by the
    item's L2 norm. Items without a vocabulary term have no rows."""
    raw = (counts.join(F.broadcast(vocab.select("term", "idf")), "term")
           .select("url", "term", (F.col("tf") * F.col("idf")).alias("x")))
    norm = F.sqrt(F.sum(F.col("x") * F.col("x")).over(Window.partitionBy("url")))
    return raw.select("url", "term", (F.col("x") / norm).alias("weight"))


@dataclass
class ContentModel:
    """A fitted model: cleaned catalog, vocabulary and item weights."""

    catalog: DataFrame
    vocabulary: DataFrame
    weights: DataFrame
    n_items: int
    counts: DataFrame | None = None

    def save(self, path: str) -> "ContentModel":
        """Write the three tables under ``path`` and return the model read back,
        which also cuts the lineage of everything computed from it."""
        spark = self.weights.sparkSession
        self.catalog.write.mode("errorifexists").parquet(f"{path}/catalog")
        self.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
        self.weights.write.mode("errorifexists").parquet(f"{path}/weights")
        # The written tables replace what was kept in memory to build them.
        if self.counts is not None:
            self.counts.unpersist()
        self.catalog.unpersist()
        return ContentModel.load(spark, path, self.n_items)

    @staticmethod
    def load(spark, path: str, n_items: int | None = None) -> "ContentModel":
        catalog = spark.read.parquet(f"{path}/catalog")
        if n_items is None:
            n_items = catalog.count()
        return ContentModel(catalog, spark.read.parquet(f"{path}/vocabulary"),
                            spark.read.parquet(f"{path}/weights"), n_items)


def fit_model(catalog: DataFrame, features: DataFrame, stop_words=ENGLISH_STOP_WORDS,
              max_terms: int = 2000) -> ContentModel:
    """Fit vocabulary and weights for a cleaned catalog and its feature text.

    ``N`` counts every catalog item, items without tokens included.
    """
    catalog = catalog.persist()
    n_items = catalog.count()
    # Counts feed the vocabulary, the weights and their norms; they are kept
    # (memory, then disk) while the model is built or written.
    counts = term_counts(features, stop_words).persist()
    vocab = vocabulary(counts, n_items, max_terms)
    if not vocab.take(1):
        raise EmptyVocabularyError("the vocabulary is empty: no item has a usable term")
    return ContentModel(catalog, vocab, tfidf_weights(counts, vocab), n_items, counts)

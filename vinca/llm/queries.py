"""The corpus operators over a folder of tables, with production settings.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over every row and
whole text of ``documents``. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinca.llm import (byte_bpe, decontamination, exact_dedup, language, language_model, mixing, near_dedup, quality,
                       sharding, token_counts, token_files)
from vinca.session import ship_package


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the shared tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's raked weight and how often it is drawn."""
    return mixing.mix(_documents(spark, tables_dir)).select("doc.doc_id", *mixing.MARGINS, "n_tokens",
                                                            "weight", "expected", "copies", "probability", "sampled")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.round_trip(_documents(spark, tables_dir), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain quality counts and the verdict against documents labelled good."""
    docs = _documents(spark, tables_dir)
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1")
    return quality.judge(docs, quality.log_ratios(docs, trusted))


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language."""
    docs = _documents(spark, tables_dir)
    return language.identify(docs, language.learn(docs)).select(
        "doc.doc_id", language.held_out("doc.doc_id").alias("held_out"),
        F.col("prediction.lang").alias("lang_pred"), "prediction.score", "prediction.phrase_rate")


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates up to white space, with each text's digest. One row
    per input row, also where ids repeat or are missing."""
    docs = _documents(spark, tables_dir)
    digests = docs.select("doc_id", F.sha2(exact_dedup.normalised().cast("binary"), 256).alias("text_sha256"))
    groups = exact_dedup.exact_duplicates(docs).dropDuplicates(["doc_id"])
    return digests.join(groups, "doc_id", "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"), "text_sha256")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    return sharding.shard(_documents(spark, tables_dir), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids as sequence files and report what they hold."""
    index = token_files.write_sequences(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return token_files.read_documents(index)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by the language model."""
    docs = _documents(spark, tables_dir)
    scored = language_model.score(docs, docs.filter(~language_model.held_out()))
    return scored.select("doc_id", language_model.held_out().alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups and the document of each that stays."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count."""
    return token_counts.count_tokens(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = decontamination.find_overlaps(_documents(spark, tables_dir),
                                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    items = F.array_sort(F.col("overlap.items").cast("array<string>"))
    return found.select(
        "doc.doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))

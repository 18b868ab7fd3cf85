"""From raw documents to token ids, in five stages.

Every stage works on all documents that the one before it kept. Each result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinca.llm import byte_bpe, exact_dedup, language, mixing, near_dedup
from vinca.llm.id_filter import part_by_ids
from vinca.llm.queries import tokenizer_file
from vinca.session import ship_package, write_snapshot

# More phrases than this for each letter: no learned language fits the text.
MAX_PHRASE_RATE = 0.5


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose doc_id was kept, once each. Rows without a doc_id
    cannot be told apart and stay. Only texts whose ids are dropped or repeated
    are shuffled."""
    verdicts = write_snapshot(verdicts.filter("doc_id is not null").groupBy("doc_id")
                              .agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows")), "verdicts")
    open_ids = verdicts.filter("not kept or n_rows > 1").select("doc_id")
    open_docs, sure = part_by_ids(docs, open_ids)
    settled = (open_docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi")
               .select(docs.columns).dropDuplicates(["doc_id"]))
    return sure.unionByName(settled)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language fits. With
    no labelled text to learn from, every text with letters stays."""
    samples = language.learn(docs)
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, samples)
    fits = (F.col("prediction.lang") != language.UNKNOWN) & (F.col("prediction.phrase_rate") <= MAX_PHRASE_RATE)
    return found.filter(fits).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _kept(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _kept(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics are balanced. Those of
    rare ones are drawn several times and then stand in as many rows."""
    drawn = mixing.mix(docs).filter("sampled")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, with their byte offsets."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

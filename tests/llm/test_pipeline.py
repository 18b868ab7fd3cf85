"""The pipeline's stages on awkward rows and on whole tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.conftest import awkward_texts


def test_stages_keep_the_columns(spark, repeated, empty):
    for docs in (repeated, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns
            stage(spark, docs, "").collect()


def test_copies_go_and_rows_without_an_id_stay(spark, repeated):
    left = corpus_pipeline.drop_exact_copies(spark, repeated, "").select("doc_id").collect()
    ids = [r["doc_id"] for r in left if r["doc_id"] is not None]
    assert len(ids) == len(set(ids)) and 6 not in ids and {0, 5} <= set(ids)
    assert sum(r["doc_id"] is None for r in left) == 3


def test_texts_stay_where_no_language_is_labelled(spark, awkward):
    docs = awkward.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.identify_language(spark, docs, "").select("doc_id").collect()
    assert {r["doc_id"] for r in left} == {i for i, t in enumerate(awkward_texts()) if any(map(str.isalpha, t or ""))}


def test_whole_run(spark):
    out = corpus_pipeline.run(spark, data_dir("sf0.001"))
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    # Documents of rare sources may stand in several rows, so documents are counted.
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.join(docs, "doc_id").filter("ends[size(ends) - 1] != octet_length(text)").count() == 0

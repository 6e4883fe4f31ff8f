"""The corpus pipeline keeps what each stage decides."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_hand_on_whole_documents(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-2]:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= kept
        kept = docs.count()
    mixed = corpus_pipeline.mix_sources(spark, docs, small_tables).checkpoint()
    assert mixed.columns == columns and mixed.distinct().count() == kept
    pieces = corpus_pipeline.pack_sequences(spark, mixed, small_tables)
    packed = pieces.groupBy("doc_id").agg((F.sum("length") / F.first("doc_tokens")).cast("long").alias("n"))
    assert sorted(packed.collect()) == sorted(mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect())

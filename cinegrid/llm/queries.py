"""The text operators over a folder of tables, with production settings.

Each function takes ``(spark, tables_dir)`` and judges the whole ``documents``
(or ``embeddings``) table. Long results are given as digests, which two runs
can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm import exact_search, filter_audit, importance, language, mixing, near_duplicates, packing, personal_data, quality, repetition, secret_scan
from cinegrid.llm import shared_passages as passages
from cinegrid.llm import vector_duplicates as vector_groups
from cinegrid.session import read_table

#: The crawl is plentiful but of mixed quality; curated sources weigh more.
CRAWL_SOURCES = ("src0",)


def production_mixture() -> mixing.Mixture:
    """Curated sources over the crawl, and English over other languages. Every
    document is taken; those of short branches up to four times, as further
    repeats teach a model little."""
    domain = F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")
    return mixing.Mixture(domain, {"domain": {"curated": 3}, "lang": {"en": 4}}, max_epochs=4)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _span_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of the spans
    that fixed patterns find, and all spans with those of learned formats."""
    found = secret_scan.find_secrets(spark, read_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, (*secret_scan.KINDS, secret_scan.LEARNED)))
    placed = F.transform(F.concat("found", "learned"), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"], s["stop"]))
    return found.select(
        "doc_id",
        *(_count("found", kind) for kind in secret_scan.KINDS),
        F.sha2(_span_text(F.col("found")), 256).alias("base_sha256"),
        _span_text(F.array_sort(placed)).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed
    sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat too much of themselves, and the counts behind it."""
    return repetition.repetition_rules(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_search.top_products(spark, vectors, "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the production mixture."""
    return mixing.mix_sources(spark, read_table(spark, tables_dir, "documents"), production_mixture())


def unshared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document remains once passages of earlier documents
    are removed, with a digest of the remaining text."""
    kept = passages.remove_shared_passages(spark, read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def learned_quality(spark: SparkSession, tables_dir: str) -> quality.AttentionModel | None:
    """The quality model, learned without the held-out documents."""
    labels = read_table(spark, tables_dir, "labels").where(~language.held_out(F.col("doc_id")))
    return quality.learn_quality(read_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scores = quality.score_quality(read_table(spark, tables_dir, "documents"), learned_quality(spark, tables_dir))
    return scores.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one stays."""
    return near_duplicates.near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = language.learn_dictionaries(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify_language(docs, dictionaries)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "margin", "accepted")


def personal_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans
    that fixed rules find, and all spans with those found by context."""
    found = personal_data.find_personal_data(spark, read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(_count("found", kind) for kind in personal_data.KINDS),
        F.sha2(_span_text(F.col("found")), 256).alias("base_sha256"),
        _span_text(F.concat("found", "learned")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return filter_audit.audit_filters(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return importance.resample(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every vector, and which one stays."""
    return vector_groups.vector_duplicates(spark, read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")

"""Every text operator gives one row per input row on odd and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from cinegrid.llm import language, mixing, near_duplicates, packing, personal_data, quality, repetition, secret_scan, shared_passages

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

OPERATORS = {
    "secrets": secret_scan.find_secrets,
    "redaction": secret_scan.redact_secrets,
    "repetition": lambda spark, docs: repetition.repetition_rules(docs),
    "mixing": lambda spark, docs: mixing.mix_sources(spark, docs, mixing.Mixture(F.lit("all"))),
    "passages": shared_passages.remove_shared_passages,
    "quality": lambda spark, docs: quality.score_quality(docs, quality.learn_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))),
    "near duplicates": near_duplicates.near_duplicates,
    "language": lambda spark, docs: language.identify_language(docs, language.learn_dictionaries(docs)),
    "personal data": personal_data.find_personal_data,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_input_row(spark, odd_docs, name):
    ids = sorted((r.doc_id for r in odd_docs.collect()), key=str)
    assert sorted((r.doc_id for r in OPERATORS[name](spark, odd_docs).collect()), key=str) == ids
    assert OPERATORS[name](spark, odd_docs.limit(0)).collect() == []


def test_packing_holds_every_token_once(spark, odd_docs):
    pieces = packing.pack_documents(odd_docs, TOKENIZER).collect()
    per_id = {}
    for p in pieces:
        per_id[p.doc_id] = per_id.get(p.doc_id, 0) + p.length
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert per_id == {k: n * (2 if k == 5 else 1) for k, n in tokens.items()}
    assert tokens[1] == tokens[2] == 1
    assert packing.pack_documents(odd_docs.limit(0), TOKENIZER).collect() == []


def test_filters_keep_all_columns(spark, odd_docs):
    assert quality.keep_good(odd_docs, None).columns == odd_docs.columns
    taken = mixing.take_mixture(spark, odd_docs, mixing.Mixture(F.lit("all"), share=1.0))
    assert taken.columns == odd_docs.columns and taken.count() == odd_docs.count()

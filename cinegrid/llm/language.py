"""Language identification by compression.

Text of a language compresses best after other text of that language. Each
learned language gives one zstandard raw-content dictionary; the language whose
dictionary makes a text smallest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 256
DICTIONARY_BYTES = 256 << 10
BLOCK_BYTES = 8 << 10
LEVEL = 3
MIN_MARGIN = 0.01

LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}']+")


def _letters(text: str) -> bytes:
    """The text's words in lower case: capitals, figures and markup say little
    about a language but cost much to compress."""
    return NOT_LETTERS.sub(" ", text.lower()).encode()

SCHEMA = "doc_id long, lang_pred string, score double, margin double, accepted boolean"


def learn_dictionaries(
    labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from ``doc_id, text, lang`` rows.

    At most ``sample_documents`` documents per language are read, picked by a
    hash of their id. Each gives an equal share of the dictionary, from a place in
    its text that the hash picks too, and only that share leaves the tasks. Rows
    with a null text or language teach nothing.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(sample_documents))
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    picked = known.groupBy("lang", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("doc_id", "lang")
    documents = F.count("*").over(Window.partitionBy("lang"))
    picked = picked.withColumn("share", F.floor(F.lit(dictionary_bytes) / documents).cast("int"))
    spare = F.greatest(F.length("text") - F.col("share"), F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), spare).cast("int") + 1
    part = F.substring("text", start, F.col("share")).alias("text")
    rows = known.join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "doc_id", part).distinct().collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        if LETTER.search(row.text):
            texts.setdefault(row.lang, []).append(_letters(row.text))
    return {
        lang: b"\n".join(t[: dictionary_bytes // len(own)] for t in own)
        for lang, own in texts.items()
    }


def _sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    """Compressed size of the whole text under each dictionary. Blocks keep a
    long text from serving as its own dictionary."""
    blocks = [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(c.compress(block)) for block in blocks) for c in compressors]


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predict the language of each whole text.

    Returns one row per input row: ``lang_pred`` (the language of the smallest
    result, the first by name if several tie; ``und`` for a null text, one
    without a letter, or if no language was learned), ``margin`` (share by
    which the runner-up is larger), ``score`` (0 to 1, rising with the margin)
    and ``accepted`` (false where the margin is under ``min_margin``). Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    languages = sorted(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for language in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        for batch in bounded(batches):
            found, margins = [], []
            for text in batch.column("text").to_pylist():
                if not languages or text is None or not LETTER.search(text):
                    found.append(UNDETERMINED)
                    margins.append(0.0)
                    continue
                sizes = _sizes(_letters(text), compressors)
                best = int(np.argmin(sizes))
                others = sizes[:best] + sizes[best + 1 :]
                found.append(languages[best])
                margins.append(min(others) / sizes[best] - 1 if others else 1.0)
            margin = np.array(margins)
            known = np.array([x != UNDETERMINED for x in found], bool)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "lang_pred": pa.array(found, pa.string()),
                    "score": np.where(known, 1 - 0.5 * np.exp(-margin / 0.05), 0.0),
                    "margin": margin,
                    "accepted": known & (margin >= min_margin),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(predict, SCHEMA)


def held_out(doc_id: Column) -> Column:
    """The fixed quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))

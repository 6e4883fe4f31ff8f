"""Quality classifier: attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is encoded, gated attention weighs the passages, and the weighted mean
of their encodings is scored. The weights are learned from document labels, so
the model finds by itself which passages speak against a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded, list_array, split_words

PASSAGE_WORDS = 64
SAMPLE_DOCUMENTS = 2500
HIDDEN = 12
STEPS = 250
THRESHOLD = 0.7

#: Bytes counted apart in a passage; all others fall into the classes named in _byte_classes.
SINGLE_BYTES = b".,!?#*$%&|<>\"'-_=/"
LOWER, UPPER, DIGIT, OTHER, WIDE = range(len(SINGLE_BYTES), len(SINGLE_BYTES) + 5)
CLASSES = WIDE + 1
FEATURES = CLASSES + 5


def _byte_classes() -> np.ndarray:
    table = np.full(256, OTHER)
    table[128:] = WIDE
    table[ord("a") : ord("z") + 1] = LOWER
    table[ord("A") : ord("Z") + 1] = UPPER
    table[ord("0") : ord("9") + 1] = DIGIT
    table[list(SINGLE_BYTES)] = np.arange(len(SINGLE_BYTES))
    return table


BYTE_CLASSES = _byte_classes()


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the passages per text.

    A passage is ``PASSAGE_WORDS`` words (the last may be shorter); a text
    without words is one passage of zeros. Features are the shares of character
    classes (square roots, so that rare marks count), word length, and how much
    the passage repeats words.
    """
    bounds, ids, distinct = split_words(texts)
    n_words = np.diff(bounds)
    counts = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    features = np.zeros((int(counts.sum()), FEATURES), np.float32)
    if not len(ids):
        return features, counts
    lengths = pc.binary_length(distinct).to_numpy(zero_copy_only=False)
    joined = np.frombuffer(b"".join(distinct.cast(pa.binary()).to_pylist()), np.uint8)
    owner = np.repeat(np.arange(len(distinct)), lengths)
    by_word = np.bincount(owner * CLASSES + BYTE_CLASSES[joined], minlength=len(distinct) * CLASSES)
    by_word = by_word.reshape(-1, CLASSES).astype(np.float32)

    text_of = np.repeat(np.arange(len(n_words)), n_words)
    within = np.arange(len(ids)) - bounds[text_of]
    first_passage = np.cumsum(counts) - counts
    passage = first_passage[text_of] + within // PASSAGE_WORDS
    starts = np.flatnonzero(within % PASSAGE_WORDS == 0)
    rows = passage[starts]
    size = np.diff(np.append(starts, len(ids))).astype(np.float32)
    shares = np.add.reduceat(by_word[ids], starts, axis=0)
    chars = shares.sum(axis=1)
    features[rows, :CLASSES] = np.sqrt(shares / chars[:, None])

    again = np.concatenate([[False], (ids[1:] == ids[:-1]) & (passage[1:] == passage[:-1])])
    seen = np.sort(passage * len(distinct) + ids)
    seen = seen[np.append(True, seen[1:] != seen[:-1])] // len(distinct)
    features[rows, CLASSES] = np.add.reduceat(again.astype(np.float32), starts) / size
    features[rows, CLASSES + 1] = 1 - np.bincount(seen, minlength=len(features))[rows] / size
    features[rows, CLASSES + 2] = np.log1p(chars / size) - 1.8
    features[rows, CLASSES + 3] = np.log(size / PASSAGE_WORDS) / 4
    features[rows, CLASSES + 4] = 1
    return features, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention branches and the scorer."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.encoder, self.content, self.gate, self.attention, self.scorer, self.bias]

    def forward(self, passages: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = np.cumsum(counts) - counts
        encoded = np.tanh(passages @ self.encoder)
        content, gate = np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)
        weight = (content * gate) @ self.attention
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), counts))
        weight /= np.repeat(np.add.reduceat(weight, starts), counts)
        document = np.add.reduceat(weight[:, None] * encoded, starts, axis=0)
        return _sigmoid(document @ self.scorer + self.bias[0]), document, weight, encoded, content, gate

    def score(self, passages: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self.forward(passages, counts)[0].astype(np.float64)


def fit(passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> AttentionModel:
    """Learn all weights together from document labels, by Adam on the
    cross-entropy with a small weight decay."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    model = AttentionModel(
        normal(FEATURES, HIDDEN) * 2, normal(HIDDEN, HIDDEN), normal(HIDDEN, HIDDEN), normal(HIDDEN), normal(HIDDEN), np.zeros(1, np.float32)
    )
    mean, spread = [np.zeros_like(w) for w in model.weights()], [np.zeros_like(w) for w in model.weights()]
    starts = np.cumsum(counts) - counts
    for step in range(1, steps + 1):
        score, document, weight, encoded, content, gate = model.forward(passages, counts)
        error = (score - labels) / len(labels)
        d_document = np.repeat(error[:, None] * model.scorer, counts, axis=0)
        d_weight = (d_document * encoded).sum(axis=1)
        d_logit = weight * (d_weight - np.repeat(np.add.reduceat(weight * d_weight, starts), counts))
        d_both = d_logit[:, None] * model.attention
        d_content, d_gate = d_both * gate * (1 - content**2), d_both * content * gate * (1 - gate)
        d_encoded = weight[:, None] * d_document + d_content @ model.content.T + d_gate @ model.gate.T
        gradients = [
            passages.T @ (d_encoded * (1 - encoded**2)),
            encoded.T @ d_content,
            encoded.T @ d_gate,
            (content * gate).T @ d_logit,
            document.T @ error,
            np.array([error.sum()]),
        ]
        for k, (w, g) in enumerate(zip(model.weights(), gradients, strict=True)):
            g = g + 1e-5 * w
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            w -= 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). At most
    ``sample_documents`` labelled documents are read, picked by a hash of their
    id, so that the sample's size does not grow with the corpus. Null ids and
    labels are skipped. Returns None if nothing is labelled.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            passages, counts = encode_passages(batch.column("text"))
            values = list_array(passages.ravel(), counts * FEATURES, pa.float32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), values],
                ["doc_id", "quality", "passages"],
            )

    table = sample.mapInArrow(encode, "doc_id long, quality int, passages array<float>").toArrow().sort_by("doc_id")
    if not table.num_rows:
        return None
    values = table.column("passages").combine_chunks()
    counts = pc.list_value_length(values).to_numpy(zero_copy_only=False) // FEATURES
    passages = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    return fit(passages, counts, table.column("quality").to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Score each whole text: ``score`` is the probability of a good text and
    ``predicted`` 1 from ``threshold`` on.

    One row per input row. Null and empty texts are scored as one blank
    passage. Without a model every score is 1, which rejects nothing. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            score = np.ones(batch.num_rows) if model is None else model.score(*encode_passages(batch.column("text")))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "score": score,
                    "predicted": (score >= threshold).astype(np.int32),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: AttentionModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, whose text scores ``threshold`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            good = np.ones(batch.num_rows, bool) if model is None else model.score(*encode_passages(batch.column("text"))) >= threshold
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)

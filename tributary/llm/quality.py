"""Text quality from hashed word n-grams: logistic regression trained online.

Every text becomes a sparse vector of hashed features: its words and word
pairs, and the shapes of words ("Word," is one capital, small letters and a
comma) alone, in pairs and in threes, with a mark where a word repeats the
one before. The model is trained by follow-the-regularised-leader updates, whose
step for each feature shrinks with the gradients it has seen and which keep weak
features at zero. Scoring is a sparse dot product inside the scan of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import byte_classes, hash_words, mix, read, saved, slices, text_bytes

# Bits of a feature number: the model has 2 to this power weights.
BITS = 20
# Labelled rows that training takes at most, chosen by a hash of their id.
TRAINING_ROWS = 8_000
EPOCHS = 3
# Step size, its damping, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.3, 1e-4

# Score from which a text counts as good.
THRESHOLD = 0.3

_WORDS = byte_classes("words")
_VISIBLE = byte_classes("visible", lower=False)


def _shapes() -> np.ndarray:
    table = _VISIBLE.copy()
    table[ord("A"):ord("Z") + 1] = ord("A")
    table[ord("a"):ord("z") + 1] = ord("a")
    table[ord("0"):ord("9") + 1] = ord("0")
    table[128:] = ord("a")
    return table


_SHAPES = _shapes()
_KINDS = np.arange(1, 8, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def _grams(hashes: np.ndarray, doc: np.ndarray, n: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of ``n`` words that lie within one text, with that text's number."""
    size = max(len(hashes) - n + 1, 0)
    code = np.full(size, _KINDS[kind])
    for i in range(n):
        code = mix(code ^ hashes[i:i + size]) if i else code ^ hashes[:size]
    inside = doc[:size] == doc[n - 1:n - 1 + size]
    return (mix(code) >> np.uint64(64 - BITS)).astype(np.uint32)[inside], doc[:size][inside]


def text_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of some texts and the text each belongs to."""
    number = lambda first: np.repeat(np.arange(len(first) - 1), np.diff(first))
    words, first = hash_words(offsets, data, _WORDS)
    doc = number(first)
    shapes, shape_first = hash_words(offsets, data, _SHAPES, collapse=True)
    raw, _ = hash_words(offsets, data, _VISIBLE)
    shape_doc = number(shape_first)
    shapes[1:] ^= (raw[1:] == raw[:-1]) & (shape_doc[1:] == shape_doc[:-1])
    found = [_grams(words, doc, 1, 0), _grams(words, doc, 2, 1), _grams(shapes, shape_doc, 1, 2),
             _grams(shapes, shape_doc, 2, 3), _grams(shapes, shape_doc, 3, 4)]
    return np.concatenate([f for f, _ in found]), np.concatenate([d for _, d in found])


def train(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> Model:
    """Fit weights to (feature numbers, label 0 or 1) pairs, one example at a time."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last is the bias
    prepared = []
    for features, label in examples:
        index, counts = np.unique(features, return_counts=True)
        prepared.append((np.append(index, size), np.append(counts / np.sqrt(max(len(features), 1)), 1.0), label))

    def weights(index):
        pull = np.maximum(np.abs(z[index]) - L1, 0)
        return -np.sign(z[index]) * pull / ((BETA + np.sqrt(n[index])) / ALPHA + L2)

    for _ in range(epochs):
        for index, value, label in prepared:
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            step = (np.sqrt(n[index] + gradient ** 2) - np.sqrt(n[index])) / ALPHA
            z[index] += gradient - step * w
            n[index] += gradient ** 2
    every = weights(np.arange(size + 1))
    return Model(every[:-1].astype(np.float32), float(every[-1]))


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model of ``label`` from ``text``, for ``doc_id, text, label`` rows.

    Takes all rows, or the ``rows`` with the smallest hash of their id if there
    are more; rows without a label are left out. One task trains on that bounded
    sample, and only the weights reach the driver. Without rows, every score
    is 0.5.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = labelled.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(1))
            found = [text_features(offsets[i:i + 2], data)[0].tobytes() for i in range(len(batch))]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                  names=["doc_id", "features", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((int(mix(np.array([r["doc_id"]], np.int64).astype(np.uint64))[0]), r["doc_id"], r["label"],
                       r["features"]) for b in batches for r in b.to_pylist())
        model = train([(np.frombuffer(f, np.uint32), label) for _, _, label, f in rows])
        yield pa.record_batch([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])],
                              names=["weights", "bias"])

    stored = saved(sample.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
                   .mapInArrow(features, "doc_id long, features binary, label int"), "quality-sample")
    learned = stored.coalesce(1).mapInArrow(learn, "weights binary, bias double").collect()
    if not learned:
        return Model(np.zeros(1 << BITS, np.float32), 0.0)
    return Model(np.frombuffer(learned[0]["weights"], np.float32), learned[0]["bias"])


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The score of every text of a column."""
    offsets, data = text_bytes(texts)
    parts = [np.zeros(0)]
    for a, b in slices(offsets):
        features, doc = text_features(offsets[a:b + 1], data)
        total = np.bincount(doc, model.weights[features], minlength=b - a)
        count = np.bincount(doc, minlength=b - a)
        parts.append(model.bias + total / np.sqrt(np.maximum(count, 1)))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every text, 0 to 1 and higher for better ones.

    Null and empty texts have no features and get the score of the bias alone.
    Repeated rows each get a row; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(score_texts(batch.column(1), held.value))],
                                  names=["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(rate, "doc_id long, score double"))


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at), held.value) >= threshold))

    return docs.mapInArrow(choose, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their quality label, without the held-out fifth."""
    known = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").alias("label")))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every text of ``documents``, learned from ``labels``."""
    docs = read(spark, folder, "documents")
    scored = score(docs, fit(labelled_texts(docs, read(spark, folder, "labels"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Quality: random-indexing word vectors pooled per document, then a two-layer model.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of the random vectors of its neighbours over the whole corpus.
A document is pooled from the vectors of its words; a small network turns that
into a probability, calibrated by a temperature on rows it was not fitted to.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import Memo, fold, labelled_sample, read_table, stack_texts

WORDS = 1 << 13        # hashed vocabulary
DIMENSIONS = 32
WINDOW = 2             # neighbours to either side
PIECE = re.compile(r"\w+|[^\w\s]+")


class Pieces(Memo):
    """Vocabulary ids of a token's words and runs of signs, as packed 16-bit numbers."""

    def __init__(self):
        single = Memo(lambda piece: (zlib.crc32(piece.encode("utf-8", "replace")) % WORDS).to_bytes(2, "little"))
        super().__init__(lambda token: b"".join(map(single.__getitem__, PIECE.findall(token))))

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u2")


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word two dimensions and a sign for each: its sparse random vector. The extra last word has none."""
    rng = np.random.default_rng(11)
    dimensions = rng.integers(0, DIMENSIONS, (WORDS + 1, 2))
    signs = rng.choice([-1.0, 1.0], (WORDS + 1, 2))
    signs[WORDS] = 0
    return dimensions, signs


def neighbour_sums(documents: DataFrame) -> np.ndarray:
    """Sum of the neighbours' random vectors for every word, over all texts. Shape (WORDS, DIMENSIONS).

    Tasks add up their own share in a table of fixed size; Spark adds those by
    word. All numbers are whole, so the order of adding doesn't matter.
    """
    def run(batches):
        pieces, (dimensions, signs) = Pieces(), random_vectors()
        total = np.zeros(WORDS * DIMENSIONS)
        gap = np.full(WINDOW, WORDS, np.int64)  # keeps texts apart

        def add(ids):
            for shift in range(1, WINDOW + 1):
                for word, other in ((ids[:-shift], ids[shift:]), (ids[shift:], ids[:-shift])):
                    own = word < WORDS
                    word, other = word[own], other[own]
                    for k in range(2):
                        total[:] += np.bincount(word * DIMENSIONS + dimensions[other, k], signs[other, k],
                                                WORDS * DIMENSIONS)

        for _, texts in stack_texts(batches, "text"):
            held, size = [gap], 0
            for text in texts:
                held += [pieces.ids(text).astype(np.int64), gap]
                size += len(held[-2])
                if size > 500_000:
                    add(np.concatenate(held))
                    held, size = [gap], 0
            add(np.concatenate(held))
        table = total.astype(np.int64).reshape(WORDS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(table[used, k]) for k in range(DIMENSIONS))],
            ["word", *(f"d{k}" for k in range(DIMENSIONS))])

    columns = [f"d{k}" for k in range(DIMENSIONS)]
    schema = ", ".join(f"{name} long" for name in ["word", *columns])
    sums = documents.mapInArrow(run, schema).groupBy("word").agg(*(F.sum(name).alias(name) for name in columns))
    rows = sums.toArrow()  # at most WORDS rows
    table = np.zeros((WORDS, DIMENSIONS))
    table[rows.column("word").to_numpy()] = np.stack([rows.column(name).to_numpy() for name in columns], axis=1) \
        if rows.num_rows else 0
    return table


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Unit context vectors, each followed by the word's own random vector."""
    dimensions, signs = random_vectors()
    own = np.zeros((WORDS, DIMENSIONS))
    for k in range(2):
        own[np.arange(WORDS), dimensions[:WORDS, k]] += signs[:WORDS, k]
    context = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return np.hstack([context, own]).astype(np.float32)


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: the mean vector, the mean step between neighbouring words, and the length."""
    size, width = len(ids), vectors.shape[1]
    total, steps = np.zeros(width), np.zeros(width)
    for start in range(0, size, 50_000):
        rows = vectors[ids[start:start + 50_001]]
        total += rows[:50_000].sum(axis=0)
        steps += np.abs(np.diff(rows, axis=0)).sum(axis=0)
    return np.concatenate([total / max(1, size), steps / max(1, size - 1), [np.log1p(size) / 10]])


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and bias of the hidden and of the output layer
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2


def features_of(texts: Iterator[str], vectors: np.ndarray, pieces: Pieces) -> np.ndarray:
    return np.array([pool(pieces.ids(text), vectors)
                     for text in texts]).reshape(-1, 2 * vectors.shape[1] + 1)


def train(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 24, epochs: int = 60,
          rate: float = 0.003, decay: float = 1e-4) -> QualityModel:
    """Fit the network on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    kept, own = order[:len(order) // 5], order[len(order) // 5:]
    width = features.shape[1]
    centre = features.mean(axis=0) if len(labels) else np.zeros(width)
    spread = features.std(axis=0) + 1e-3 if len(labels) else np.ones(width)
    layers = [rng.normal(size=(width, hidden)) / np.sqrt(width), np.zeros(hidden),
              rng.normal(size=hidden) / np.sqrt(hidden), np.zeros(1)]
    model = QualityModel(vectors, centre, spread, layers, 1.0)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: a constant
        for layer in layers:
            layer[:] = 0
        layers[3][:] = 3.0 if labels.any() else -3.0 if len(labels) else 0.0
        return model
    x, moments, step = (features - centre) / spread, [(np.zeros_like(p), np.zeros_like(p)) for p in layers], 0
    for _ in range(epochs):
        rng.shuffle(own)
        for start in range(0, len(own), 128):
            rows = own[start:start + 128]
            inner = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - labels[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - inner * inner)
            gradients = [x[rows].T @ back + decay * layers[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for layer, (mean, square), gradient in zip(layers, moments, gradients):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                layer -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if len(kept):
        logits, marks = model.logits(features[kept]), 2 * labels[kept] - 1
        tried = np.geomspace(0.25, 8, 60)
        model.temperature = float(tried[np.argmin([np.logaddexp(0, -marks * logits / t).mean() for t in tried])])
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", max_rows: int = 20_000) -> QualityModel:
    """Word vectors from all documents; the network from at most ``max_rows`` labelled ones.

    Half the rows are of either class if there are as many. Rows without key or label
    are passed over, a null text is an empty one. Labels of one class only give a constant score.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    vectors = word_vectors(neighbour_sums(texts.select("text")))
    sample = F.broadcast(labelled_sample(labels, key, label, max_rows // 2))  # at most max_rows small rows

    def run(batches):
        pieces = Pieces()
        for batch, rows in stack_texts(batches, "text"):
            found = features_of(rows, vectors, pieces)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), batch.column("label")],
                                             ["features", "label"])

    rows = texts.join(sample, "key").select("text", "label").mapInArrow(run, "features array<double>, label int").toArrow()
    width = 4 * DIMENSIONS + 1
    features = np.array([value.values.to_numpy() for value in rows.column("features")]).reshape(-1, width)
    return train(features, np.array(rows.column("label").to_pylist(), float), vectors)


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", output: str = "quality") -> DataFrame:
    """``documents`` with the probability of good quality in ``output``, from the whole text."""
    @F.pandas_udf("double")
    def probability(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces()
        for texts in columns:
            logits = model.logits(features_of((value or "" for value in texts), model.vectors, pieces))
            yield pd.Series(1 / (1 + np.exp(-logits / model.temperature)))

    return documents.withColumn(output, probability(F.col(text)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model trained on the labelled documents outside fold 2 of 4."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(documents, labels.where(fold("doc_id", 4) != 2))
    scored = score_quality(documents.select("doc_id", "text"), model, output="score")
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))

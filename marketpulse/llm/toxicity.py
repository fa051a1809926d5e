"""Toxicity: subword-bag embeddings averaged per document into a linear softmax.

A word is the average of the embeddings of itself and of its character
n-grams, a document the average of its words. Embeddings and softmax are
trained together, so a misspelt or inflected word that was never seen still
lands near the words it shares n-grams with.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import Memo, class_counts, fold, labelled_sample, read_table, stack_texts

BUCKETS = 1 << 16
DIMENSIONS = 4
# Averages over hundreds of words are small; scaled up, the optimiser's step suits them.
INPUT_SCALE = 10.0
AT_ONCE = 10_000  # n-grams of a word, or words of a text, that are handled together


def subwords(word: str) -> Iterator[list[str]]:
    """The word and its character n-grams of 3 to 5, with marks at both ends, in lists of limited length."""
    marked = f"<{word}>"
    if len(marked) <= AT_ONCE:
        yield [marked] + [marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
        return
    yield [marked]
    for n in (3, 4, 5):
        for start in range(0, len(marked) - n + 1, AT_ONCE):
            yield [marked[i:i + n] for i in range(start, min(start + AT_ONCE, len(marked) - n + 1))]


def bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "replace")) % BUCKETS


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # one row for each bucket
    weights: np.ndarray     # dimensions x 2 classes
    bias: np.ndarray        # 2 classes

    def bucket_logits(self) -> np.ndarray:
        """What each bucket adds to the log-odds of toxic; averaging and softmax are linear up to there."""
        return INPUT_SCALE * self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


def bags(texts: DataFrame) -> DataFrame:
    """For rows of text and label: the document's buckets and their shares in its average, as packed numbers."""
    def run(batches):
        import pyarrow as pa

        number = Memo(bucket)
        parts = Memo(lambda word: np.concatenate([np.fromiter(map(number.__getitem__, some), np.uint16) for some in subwords(word)]))
        for batch, rows in stack_texts(batches, "text"):
            buckets, shares = [], []
            for text in rows:
                share = np.zeros(BUCKETS)
                words = text.lower().split()
                for start in range(0, len(words), AT_ONCE):
                    of = [parts[word] for word in words[start:start + AT_ONCE]]
                    sizes = np.fromiter(map(len, of), np.int64, len(of))
                    share += np.bincount(np.concatenate(of), np.repeat(1 / sizes, sizes), BUCKETS)
                used = np.flatnonzero(share)
                buckets.append(used.astype(np.uint16).tobytes())
                shares.append((share[used] / max(1, len(words))).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.binary()), pa.array(shares, pa.binary()), batch.column("label")],
                ["buckets", "shares", "label"])

    return texts.select("text", "label").mapInArrow(run, "buckets binary, shares binary, label int")


def train(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, log_odds: float,
          rare: float, steps: int, batch_rows: int = 200, rate: float = 0.02,
          decay: float = 1e-5) -> ToxicityModel:
    """Fit embeddings and softmax together with Adam.

    ``log_odds`` is that of toxic among all labelled rows; the training rows
    hold more toxic ones, and the bias is moved back by the difference.
    Buckets seen in less than a share ``rare`` of the rows keep a zero vector. Rows are
    passed over until ``steps`` batches were seen, however many rows there are.
    """
    rng = np.random.default_rng(7)
    seen = sum((np.bincount(used, minlength=BUCKETS) for used in buckets), np.zeros(BUCKETS, int)) >= max(1, rare * len(labels))
    params = [(rng.normal(size=(BUCKETS, DIMENSIONS)) * 0.01 * seen[:, None]).astype(np.float32),
              (rng.normal(size=(DIMENSIONS, 2)) * 0.01).astype(np.float32), np.zeros(2, np.float32)]
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the model knows the prior only
        params[0][:] = 0
        return ToxicityModel(params[0], params[1], np.array([0, log_odds], np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    while step < steps:
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch_rows):
            picked = order[start:start + batch_rows]
            # Bucket 0 with share 0 ends each document, so none is without buckets.
            sizes = np.array([len(buckets[i]) + 1 for i in picked])
            index = np.concatenate([part for i in picked for part in (buckets[i], [np.uint16(0)])])
            share = np.concatenate([part for i in picked for part in (shares[i], [np.float32(0)])])[:, None]
            share *= np.float32(INPUT_SCALE)
            starts = np.cumsum(sizes) - sizes
            pooled = np.add.reduceat(params[0][index] * share, starts, axis=0)
            logits = pooled @ params[1] + params[2]
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(picked)), labels[picked]] -= 1
            error /= len(picked)
            back = np.repeat(error @ params[1].T, sizes, axis=0) * share
            gradients = [np.stack([np.bincount(index, back[:, k], BUCKETS) for k in range(DIMENSIONS)], axis=1)
                         * seen[:, None] + decay * params[0], pooled.T @ error, error.sum(axis=0)]
            step += 1
            for param, (mean, square), gradient in zip(params, moments, gradients):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                param -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    params[0][~seen] = 0
    toxic = labels.mean()
    return ToxicityModel(params[0], params[1],
                         params[2] + np.array([0, log_odds - math.log(toxic / (1 - toxic))], np.float32))


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_rows: int = 8_000, rare: float = 0.0025,
                 steps: int = 400) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, half of them toxic if there are as many.

    Rows without key or label are passed over, a null text is an empty one. Without
    labelled rows of both classes every document gets the share of toxic rows as its score.
    """
    zeros, ones = class_counts(labels, label)
    sample = F.broadcast(labelled_sample(labels, key, label, max_rows // 2))  # at most max_rows small rows
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key")
    rows = bags(texts).toArrow()  # at most max_rows
    buckets = [np.frombuffer(value.as_buffer(), np.uint16) for value in rows.column("buckets")]
    shares = [np.frombuffer(value.as_buffer(), np.float32) for value in rows.column("shares")]
    return train(buckets, shares, np.array(rows.column("label").to_pylist(), int),
                 math.log((ones + 0.5) / (zeros + 1)), rare, steps)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   output: str = "toxicity") -> DataFrame:
    """``documents`` with the probability of toxic in ``output``, from the whole text.

    A null or empty text scores as the model's bias alone says. A column that is called ``output`` already is replaced.
    """
    logits, bias = model.bucket_logits().astype(float), float(model.bias[1] - model.bias[0])

    @F.pandas_udf("double")
    def probability(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams = Memo(lambda gram: float(logits[bucket(gram)]))

        def mean(word: str) -> float:
            total, count = 0.0, 0
            for some in subwords(word):
                total, count = total + sum(map(grams.__getitem__, some)), count + len(some)
            return total / count

        parts = Memo(mean)
        for texts in columns:
            scores = []
            for value in texts:
                words = (value or "").lower().split()
                scores.append(bias + sum(map(parts.__getitem__, words)) / max(1, len(words)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -500, 500))))

    return documents.withColumn(output, probability(F.col(text)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model trained on the labelled documents outside fold 0 of 5."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(documents, labels.where(fold("doc_id", 5) != 0))
    scored = score_toxicity(documents.select("doc_id", "text"), model, output="score")
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

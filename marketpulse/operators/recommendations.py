"""SKUs that buyers are likely to want next, learnt from everyone's purchases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators.ordering import positions

SCORES_AT_ONCE = 4_000_000  # bounds a task's memory
RESULT = "user_id string, rank int, sku_id string, score double"


def _baskets(purchases: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Each buyer's SKUs as numbers from 0, and the SKUs with their number and number of buyers."""
    pairs = purchases.select("user_id", "sku_id").where("user_id IS NOT NULL AND sku_id IS NOT NULL").distinct()
    catalog = positions(pairs.groupBy("sku_id").agg(F.count("*").alias("buyers")), [F.col("sku_id")])
    numbered = pairs.join(catalog.select("sku_id", (F.col("position") - 1).alias("sku")), "sku_id")
    baskets = numbered.groupBy("user_id").agg(F.collect_list("sku").alias("skus")).checkpoint()
    return baskets, catalog.toPandas().sort_values("position", ignore_index=True)


def _walk(baskets: DataFrame, tastes: np.ndarray) -> np.ndarray:
    """One step from SKUs to their buyers and on to all SKUs of these, for each column of ``tastes``."""
    size, width = tastes.shape
    names = [f"taste{i}" for i in range(width)]

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, width))
        for batch in batches:
            if len(batch):
                lengths = batch["skus"].map(len).to_numpy()
                skus = np.concatenate(batch["skus"].to_numpy())
                means = np.add.reduceat(tastes[skus], np.cumsum(lengths) - lengths) / lengths[:, None]
                for column, values in enumerate(means.T):
                    total[:, column] += np.bincount(skus, np.repeat(values, lengths), size)
        seen = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[seen], columns=names).assign(sku=seen)

    parts = baskets.select("skus").mapInPandas(step, ", ".join(f"{name} double" for name in names) + ", sku bigint")
    sums = parts.groupBy("sku").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
    walked = np.zeros((size, width))
    walked[sums["sku"]] = sums[names]
    return walked


def learn_tastes(baskets: DataFrame, buyers: np.ndarray, number: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` strongest tastes as columns over the SKUs, and how strong each is, from 0 to 1.

    They are the leading eigenvectors of the walk between SKUs that share buyers, found by
    subspace iteration. The strongest is what everybody buys; groups of buyers with
    SKUs of their own come next.
    """
    scale = 1 / np.sqrt(buyers)[:, None]
    tastes = np.random.default_rng(7).standard_normal((len(buyers), min(number, len(buyers))))
    for _ in range(rounds):
        tastes = scale * _walk(baskets, scale * np.linalg.qr(tastes)[0])
    base = np.linalg.qr(tastes)[0]
    strength, turn = np.linalg.eigh(base.T @ (scale * _walk(baskets, scale * base)))
    return base @ turn, np.clip(strength, 0, 1)


def recommend(purchases: DataFrame, number: int = 10, tastes: int = 64, rounds: int = 10, steps: int = 3) -> DataFrame:
    """The ``number`` best SKUs for each buyer that they haven't bought: ``user_id, rank, sku_id, score``.

    ``purchases`` holds ``user_id, sku_id``; repeats don't count. A SKU's score is how likely a walk
    from the buyer's SKUs over shared buyers ends there after ``steps`` further steps, seen through
    the strongest ``tastes`` only; with more steps common tastes weigh more than special ones. A
    buyer gets fewer rows only when fewer SKUs are left. What is learnt goes to every
    task: 512 bytes for each SKU of the catalog.
    """
    baskets, catalog = _baskets(purchases)
    if catalog.empty:
        return purchases.sparkSession.createDataFrame([], RESULT)
    buyers, names = catalog["buyers"].to_numpy(dtype=float), catalog["sku_id"].to_numpy()
    vectors, strength = learn_tastes(baskets, buyers, tastes, rounds)
    start = vectors / np.sqrt(buyers)[:, None] * strength ** steps
    end = (vectors * np.sqrt(buyers)[:, None]).T

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = max(1, SCORES_AT_ONCE // len(names))
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.iloc[first:first + size]
                scores = np.stack([start[skus].mean(axis=0) for skus in part["skus"]]) @ end
                for row, skus in enumerate(part["skus"]):
                    scores[row, skus] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :number]
                top = np.take_along_axis(scores, order, axis=1)
                row, place = np.nonzero(np.isfinite(top))
                yield pd.DataFrame({"user_id": part["user_id"].to_numpy()[row], "rank": place + 1,
                                    "sku_id": names[order[row, place]], "score": top[row, place]})

    return baskets.mapInPandas(best, RESULT)

"""A small logistic regression over sparse rows, fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, label: str, order: str, most: int) -> pd.DataFrame:
    """At most ``most`` rows of label 0 and of label 1, in the order of a hash of ``order``.

    The labels are counted first, and only rows whose hash is low enough for
    about that many to remain are moved, however many there are.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(order), F.lit(1 << 40))

    def some(value: int) -> DataFrame:
        share = min(1.0, (most + 8 * most ** 0.5) / max(counts.get(value, 0), 1))
        return rows.where((F.col(label) == value) & (place <= int(share * (1 << 40)))).orderBy(place, order).limit(most)

    return some(0).union(some(1)).toPandas()


def fit_logistic(owner: np.ndarray, feature: np.ndarray, value: np.ndarray, target: np.ndarray, width: int,
                 sparsity: float, swaps: np.ndarray | None = None, swap_penalty: float = 0.0,
                 steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows given as (row, feature, value) triples.

    Both classes weigh alike. ``sparsity`` pulls weights to zero. ``swaps`` are
    pairs of features exchanged in counterfactual copies of the rows; the
    squared change of score they cause is penalised.
    """
    rows = len(target)
    balance = np.where(target > 0.5, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    weights, bias = np.zeros(width), 0.0
    moment, scale = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[feature] * value, rows) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * balance
        slope = np.append(np.bincount(feature, error[owner] * value, width), error.sum())
        if swaps is not None and len(swaps):
            change = 2 * swap_penalty * (weights[swaps[:, 0]] - weights[swaps[:, 1]]) / len(swaps)
            slope[:-1] += np.bincount(swaps[:, 0], change, width) - np.bincount(swaps[:, 1], change, width)
        moment = 0.9 * moment + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-6)
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        bias -= move[-1]
    return weights, float(bias)

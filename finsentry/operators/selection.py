"""Choosing the features that tell the classes apart, discounting those that repeat each other.

Features are taken one by one.  Each time the one is chosen that adds most to the
Mahalanobis distance between the two classes, given those already chosen: a
feature that only repeats them adds nothing, however well it does alone.

The distance needs the class means and the pooled covariances only.  Values are
rounded to whole steps of their range first, so their sums are whole numbers and
the result does not depend on how rows are ordered or partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.operators.features import complete_rows

STEPS = 1 << 14
MOST_SELECTED = 15
ENOUGH = 0.98  # selection ends when this share of the distance over all ranked features is reached


def _class_products(rows: DataFrame, features: Sequence[str]) -> dict[int, np.ndarray]:
    """Per class the matrix of summed products of the scaled features and a constant one, exact."""
    ranges = rows.agg(*[F.min(c) for c in features], *[F.max(c) for c in features]).first()
    k = len(features)
    low = np.array([float(v or 0) for v in ranges[:k]])
    width = np.array([float(v or 0) for v in ranges[k:]]) - low
    width[width == 0] = 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled = np.rint((batch[list(features)].to_numpy() - low) / width * STEPS).astype(np.int64)
            scaled = np.column_stack([scaled, np.ones(len(scaled), dtype=np.int64)])
            fraud = (batch["Class"] == 1).to_numpy()
            for label, part in ((0, scaled[~fraud]), (1, scaled[fraud])):
                total = part.T @ part
                i, j = np.indices(total.shape)
                yield pd.DataFrame({"label": label, "i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    sums = rows.select("Class", *features).mapInPandas(products, "label int, i int, j int, s long")
    out = {label: np.zeros((k + 1, k + 1)) for label in (0, 1)}
    for r in sums.groupBy("label", "i", "j").agg(F.sum(F.col("s").cast("decimal(28,0)")).alias("s")).collect():
        out[r["label"]][r["i"], r["j"]] = float(r["s"])
    return out


def _ranking(products: dict[int, np.ndarray]) -> tuple[list[int], int]:
    """Feature numbers from most to least useful, and how many of them are enough."""
    counts = {label: p[-1, -1] for label, p in products.items()}
    k = len(products[0]) - 1
    if min(counts.values()) == 0:
        return list(range(k)), 1
    means = {label: p[-1, :-1] / counts[label] for label, p in products.items()}
    within = sum(p[:-1, :-1] - counts[label] * np.outer(means[label], means[label]) for label, p in products.items())
    within /= sum(counts.values())
    spread = np.sqrt(np.maximum(np.diag(within), 1e-9))
    gap = (means[1] - means[0]) / spread
    correlation = within / np.outer(spread, spread) * 0.99 + 0.01 * np.eye(k)

    def distance(chosen: list[int]) -> float:
        return round(float(gap[chosen] @ np.linalg.solve(correlation[np.ix_(chosen, chosen)], gap[chosen])), 9)

    order: list[int] = []
    reached: list[float] = []
    while len(order) < k:
        best = max((j for j in range(k) if j not in order), key=lambda j: (distance([*order, j]), -j))
        order.append(best)
        reached.append(distance(order))
    enough = next(n for n, d in enumerate(reached, 1) if d >= ENOUGH * reached[-1])
    return order, min(enough, MOST_SELECTED)


def select_features(train: DataFrame, features: Sequence[str] = D.FRAUD_FEATURES) -> DataFrame:
    """Every feature with its rank and whether it is selected, from training rows with no NULL or NaN feature.

    Only a matrix of one cell per pair of features reaches the driver.
    """
    rows = complete_rows(train, features)
    for c in features:
        rows = rows.filter(~F.isnan(c))
    order, selected = _ranking(_class_products(rows, features))
    out = [(features[j], rank, rank <= selected) for rank, j in enumerate(order, 1)]
    return train.sparkSession.createDataFrame(out, "feature string, rank int, selected boolean")

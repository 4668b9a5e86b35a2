"""Standard errors of logistic regression weights when rows come in clusters.

Rows of one key, such as a student's years, vary together. The variance is
H^-1 G H^-1: H is the information matrix, the sum of p (1 - p) x x' over rows, and G adds up
g g' over keys, g being the key's sum of (label - p) x. Both are aggregates
with as many numbers as the features squared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.logistic import LinearModel


def clustered_errors(rows: DataFrame, model: LinearModel, features: Sequence[str], label: str,
                     key: str) -> list[float] | None:
    """Standard errors of the model's weights, in their order, and of its intercept.

    ``rows`` are those that the unpenalised model was fitted to. None when the information
    matrix has no inverse, as with a constant feature or two that always agree. Repeating
    all rows and reordering them changes nothing. ``rows`` is read twice.
    """
    d = len(features) + 1
    scales = rows.agg(*[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)],
                      *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]).first()
    spread = np.array([scales[f"s{i}"] or 0.0 for i in range(d - 1)])
    if not (spread > 0).all():
        return None
    # Standardised features make the matrices well-conditioned; the weights' own units come back at the end.
    x = [((F.col(c).cast("double") - scales[f"m{i}"]) / float(spread[i])).alias(f"x{i}") for i, c in enumerate(features)]
    p = model.probability([F.col(c).cast("double") for c in features])
    scored = rows.select(F.col(key).alias("key"), (F.col(label) - p).alias("off"), (p * (1 - p)).alias("w"), *x,
                         F.lit(1.0).alias(f"x{d - 1}"))
    upper = [(i, k) for i in range(d) for k in range(i, d)]
    by_key = scored.groupBy("key").agg(
        *[F.sum(F.col("off") * F.col(f"x{i}")).alias(f"g{i}") for i in range(d)],
        *[F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{k}")).alias(f"h{i}_{k}") for i, k in upper])
    sums = by_key.agg(*[F.sum(f"h{i}_{k}").alias(f"h{i}_{k}") for i, k in upper],
                      *[F.sum(F.col(f"g{i}") * F.col(f"g{k}")).alias(f"g{i}_{k}") for i, k in upper]).first()
    information, scores = np.zeros((d, d)), np.zeros((d, d))
    for i, k in upper:
        information[i, k] = information[k, i] = sums[f"h{i}_{k}"]
        scores[i, k] = scores[k, i] = sums[f"g{i}_{k}"]
    if np.linalg.matrix_rank(information, hermitian=True) < d:
        return None
    inverse = np.linalg.inv(information)
    # w = v / s and b = b0 - sum(v m / s), for weights v of the standardised features.
    back = np.diag([*(1 / spread), 1.0])
    back[-1, :-1] = [-scales[f"m{i}"] / spread[i] for i in range(d - 1)]
    return np.sqrt(np.diag(back @ inverse @ scores @ inverse @ back.T)).tolist()

"""Elastic-net logistic regression with any number of indicator features.

A row has a short array ``x`` of numbers and ``slots``, the numbers of the
indicators that are 1 for it, out of ``n_slots``. The objective is that of
:mod:`tabclass.operators.logistic`, whose Newton steps need a matrix of the squared number
of features. Here the penalised loss is minimised by an orthant-wise
quasi-Newton method, which keeps a few gradients and how the few numbers of ``x`` vary
together: memory is linear in the slots.

Each evaluation is one pass over the cached rows, in which every task sums the gradient over its
rows. Features are scaled and centred in the driver's arithmetic only, so rows stay sparse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.operators.row_blocks import block_sums, cached_blocks

MEMORY = 10


@dataclass
class WideModel:
    """Weights in original units: those of ``x``, those of the slots, and the intercept."""

    dense: np.ndarray
    slots: np.ndarray
    intercept: float
    passes: int = 0

    def with_margin(self, rows: DataFrame) -> DataFrame:
        """``rows`` (x, slots and other columns) with ``margin``."""
        weights = rows.sparkSession.sparkContext.broadcast((np.concatenate([self.dense, self.slots]), self.intercept))

        @F.arrow_udf("double")
        def margin(x: pa.Array, slots: pa.Array) -> pa.Array:
            w, b = weights.value
            return pa.array(Rows(x, slots).margins(w) + b)
        return rows.withColumn("margin", margin("x", "slots"))


class Rows:
    """A batch of rows, laid out for sums over features: ``x`` as a matrix, the
    slots end to end with the row of each. While stored, columns of ``x`` with
    small whole numbers only, such as indicators, take one byte a row."""

    def __init__(self, x: pa.Array, slots: pa.Array, labels: pa.Array | None = None):
        self.x = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) if len(x) else np.empty((0, 0))
        self.slots = slots.flatten().to_numpy(zero_copy_only=False)
        self.owners = np.repeat(np.arange(len(x), dtype=np.int32), slots.value_lengths().to_numpy(zero_copy_only=False))
        self.labels = None if labels is None else labels.to_numpy(zero_copy_only=False)

    def __getstate__(self) -> dict:
        with np.errstate(invalid="ignore"):
            bytes_ = self.x.astype(np.int8)
        small = (bytes_ == self.x).all(axis=0)
        return self.__dict__ | {"x": (small, bytes_[:, small], self.x[:, ~small])}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        small, whole, others = state["x"]
        self.x = np.empty((len(whole), len(small)))
        self.x[:, small], self.x[:, ~small] = whole, others

    def margins(self, weights: np.ndarray) -> np.ndarray:
        size = self.x.shape[1]
        return self.x @ weights[:size] + np.bincount(self.owners, weights[size:][self.slots], minlength=len(self.x))

    def sums(self, values: np.ndarray, n_slots: int) -> np.ndarray:
        """For every feature the sum of its values times the rows' ``values``."""
        return np.concatenate([values @ self.x, np.bincount(self.slots, values[self.owners], minlength=n_slots)])


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, l1: np.ndarray,
             first: np.ndarray, others: np.ndarray, tol: float, max_passes: int) -> tuple[np.ndarray, int]:
    """Minimise a smooth function plus ``sum(l1 * |theta|)``: orthant-wise limited-memory
    quasi-Newton steps. ``evaluate`` gives the smooth part's value and gradient.

    Steps start from a rough second derivative: the matrix ``first`` for the first
    parameters, and the numbers ``others`` for each of the others. Parameters that stay 0
    take no part in a step.

    Stops when a step gains less than ``tol`` relative to the objective, twice in a row.
    """
    def steepest(theta: np.ndarray, g: np.ndarray) -> np.ndarray:
        """The subgradient of least size."""
        at_zero = np.sign(g) * np.maximum(np.abs(g) - l1, 0.0)
        return np.where(theta != 0, g + l1 * np.sign(theta), at_zero)

    theta = start
    value, g = evaluate(theta)
    value += np.abs(theta) @ l1
    steps, changes, passes, idle = [], [], 1, 0
    while passes < max_passes and idle < 2:
        slope = steepest(theta, g)
        if not np.abs(slope).max(initial=0.0) > 1e-12:
            break
        direction, factors, free = -slope, [], (theta != 0) | (slope != 0)
        pairs = [(s * free, y * free) for s, y in zip(steps, changes)]
        pairs = [(s, y) for s, y in pairs if s @ y > 1e-12 * (y @ y)]
        for s, y in reversed(pairs):
            factors.append(s @ direction / (s @ y))
            direction = direction - factors[-1] * y
        own = np.flatnonzero(free[:len(first)])
        direction = np.concatenate([np.zeros(len(first)), direction[len(first):] / others]) + np.bincount(
            own, np.linalg.solve(first[np.ix_(own, own)], direction[own]), minlength=len(theta))
        for s, y in pairs:
            direction = direction + (factors.pop() - y @ direction / (s @ y)) * s
        direction = np.where(direction * slope < 0, direction, 0.0)
        orthant = np.where(theta != 0, np.sign(theta), -np.sign(slope))
        length = 1.0
        while True:
            new = theta + length * direction
            new = np.where((new * orthant >= 0) | (l1 == 0), new, 0.0)
            new_value, new_g = evaluate(new)
            new_value += np.abs(new) @ l1
            passes += 1
            if new_value <= value + 1e-4 * slope @ (new - theta) or passes >= max_passes:
                break
            length /= 2
            if length < 1e-10:
                return theta, passes
        idle = idle + 1 if value - new_value <= tol * max(1.0, abs(value)) else 0
        s, y = new - theta, new_g - g
        if s @ y > 1e-12 * (y @ y):
            steps, changes = [*steps, s][-MEMORY:], [*changes, y][-MEMORY:]
        theta, value, g = new, new_value, new_g
    return theta, passes


def fit_wide_logistic(rows: DataFrame, n_slots: int, reg: float, l1_ratio: float, tol: float = 1e-9,
                      max_passes: int = 500) -> WideModel:
    """Fit the model to ``rows`` (x, slots, label), without nulls or NaN.

    Every row's ``x`` has the same length. The intercept isn't penalised, and features that
    are the same in all rows get weight 0. An empty table is an error.
    """
    data = cached_blocks(rows.select("x", "slots", F.col("label").cast("double")), lambda batch: Rows(*batch.columns))
    try:
        widths = data.map(lambda r: r.x.shape[1]).take(1)
        if not widths:
            raise ValueError("cannot fit a model on an empty table")
        dense, width = widths[0], widths[0] + n_slots
        totals = block_sums(data, 2 + width, lambda r: np.concatenate(
            [[len(r.x), r.labels.sum()], r.sums(np.ones(len(r.x)), n_slots)]))
        n, mean = totals[0], totals[2:] / totals[0]

        def products(r: Rows) -> np.ndarray:
            centred = r.x - mean[:dense]
            return (centred.T @ centred).ravel()
        # Slots are 0 or 1, so their mean has their spread; that of x takes another pass, for exactness.
        together = block_sums(data, dense * dense, products).reshape(dense, dense)
        squares = n * mean * (1 - mean)
        squares[:dense] = np.diag(together)
        std = np.sqrt(squares / max(n - 1, 1))
        used = std > 1e-12 * np.maximum(1.0, np.abs(mean))
        scale = np.where(used, 1.0 / np.where(used, std, 1.0), 0.0)

        def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray]:
            weights = theta[1:] * scale
            shared = data.context.broadcast((weights, theta[0] - weights @ mean))

            def of_block(r: Rows) -> np.ndarray:
                (w, b), y = shared.value, r.labels
                eta = r.margins(w) + b
                off = 1.0 / (1.0 + np.exp(-eta)) - y
                return np.concatenate([[(np.logaddexp(0.0, eta) - y * eta).sum(), off.sum()], r.sums(off, n_slots)])
            sums = block_sums(data, 2 + width, of_block) / n
            shared.destroy()
            gradient = np.concatenate([[sums[1]], (sums[2:] - mean * sums[1]) * scale + l2 * theta[1:]])
            return sums[0] + l2 / 2 * theta[1:] @ theta[1:], gradient

        l2 = reg * (1 - l1_ratio)
        start, share = np.zeros(1 + width), totals[1] / n if 0 < totals[1] < n else 0.5
        start[0] = np.log(share / (1 - share))
        # The second derivative at the start; what is added keeps features that depend on each other apart.
        curve, ridge = share * (1 - share), l2 + 1e-6
        first = np.diag(np.concatenate([[curve], np.full(dense, ridge)]))
        first[1:, 1:] += curve / n * together * np.outer(scale[:dense], scale[:dense])
        theta, passes = minimise(evaluate, start, np.concatenate([[0.0], np.full(width, reg * l1_ratio)]), first,
                                 np.full(n_slots, curve + ridge), tol, max_passes)
        weights = theta[1:] * scale
        return WideModel(weights[:dense], weights[dense:], float(theta[0] - weights @ mean), passes)
    finally:
        data.unpersist()


def slot_table(levels: DataFrame) -> DataFrame:
    """Distinct rows of ``levels`` with a ``slot`` each, counted from 0 in their order."""
    from tabclass.operators.ranking import running_sums

    names = levels.columns
    numbered = running_sums(levels.distinct().withColumns({"__all": F.lit(0), "__one": F.lit(1)}), ["__all"],
                            F.struct(*names).asc(), ["__one"])
    return numbered.select(*names, (F.col("cum___one") - 1).cast("int").alias("slot"))


def known_slots(*slots: Column) -> Column:
    """The ``slots`` array of a row from single slot columns; null ones are left out."""
    return F.array_compact(F.array(*slots))

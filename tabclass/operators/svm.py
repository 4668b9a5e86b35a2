"""Linear support vector machines by full-batch subgradient descent.

Let z = 2y - 1 and start from w = 0 (no intercept, inputs unscaled). For
t = 1 .. iterations:

    eta = step / sqrt(t)
    g   = mean over all rows of ( -z x  if z (w.x) < 1, else 0 )
    L2: w' = w (1 - eta * reg) - eta * g
    L1: v = w - eta * g;  w'_j = sign(v_j) * max(0, |v_j| - eta * reg)
    stop with w' when t > 1 and ||w' - w|| < tol * max(||w'||, 1)

Each iteration is one pass over the training rows, which are cached as blocks of
NumPy arrays; several models (an L2 and an L1 machine, say) share the same
pass. Only the d sums per model and task return to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.logistic import LinearModel
from tabclass.operators.row_blocks import block_sums, cached_blocks
from tabclass.session import spread


@dataclass(frozen=True)
class SvmConfig:
    """One machine to train: penalty ('l1' or 'l2') and its settings."""

    penalty: str = "l2"
    reg: float = 0.01
    iterations: int = 100
    step: float = 1.0
    tol: float = 0.001


def _features_and_sides(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The rows' features as a matrix, and z."""
    *x, z = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.column_stack(x), z


def _subgradients(x: np.ndarray, z: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The number of rows, then each machine's subgradient sums over those inside its
    margin, z (w.x) < 1. A row with a missing feature lies inside none."""
    with np.errstate(invalid="ignore"):
        inside = z[:, None] * (x @ weights.T) < 1.0
    return np.concatenate([[len(z)], *[-z[own] @ x[own] for own in inside.T]])


def fit_svms(train: DataFrame, feature_cols: Sequence[str], label_col: str,
             configs: Sequence[SvmConfig], names: Sequence[str] | None = None) -> list[LinearModel]:
    """Train several linear SVMs on the same rows, sharing each data pass."""
    names = list(names) if names is not None else list(feature_cols)
    d = len(feature_cols)
    data = cached_blocks(spread(train.select(
        *[F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(feature_cols)],
        (F.lit(2.0) * F.col(label_col).cast("double") - F.lit(1.0)).alias("z"))), lambda batch: _features_and_sides(batch))
    try:
        weights = [np.zeros(d) for _ in configs]
        done = [False] * len(configs)
        steps = [0] * len(configs)
        max_iter = max((c.iterations for c in configs), default=0)
        for t in range(1, max_iter + 1):
            live = [m for m, c in enumerate(configs) if not done[m] and t <= c.iterations]
            if not live:
                break
            current = np.array([weights[m] for m in live])
            n, *sums = block_sums(data, 1 + current.size, lambda block: _subgradients(*block, current))
            if not n:
                raise ValueError("cannot train an SVM on an empty table")
            for m, total in zip(live, np.reshape(sums, current.shape)):
                cfg = configs[m]
                grad = total / n
                eta = cfg.step / np.sqrt(t)
                old = weights[m]
                if cfg.penalty == "l2":
                    new = old * (1.0 - eta * cfg.reg) - eta * grad
                elif cfg.penalty == "l1":
                    v = old - eta * grad
                    new = np.sign(v) * np.maximum(0.0, np.abs(v) - eta * cfg.reg)
                else:
                    raise ValueError(f"unknown penalty {cfg.penalty}")
                weights[m] = new
                steps[m] = t
                if t > 1 and np.linalg.norm(new - old) < cfg.tol * max(np.linalg.norm(new), 1.0):
                    done[m] = True
        return [LinearModel(names, [float(x) + 0.0 for x in weights[m]], 0.0, "svm",
                            {"penalty": c.penalty, "reg_param": c.reg}, steps[m])
                for m, c in enumerate(configs)]
    finally:
        data.unpersist()


def svm_l2(train: DataFrame, feature_cols: Sequence[str], label_col: str, reg: float = 0.01,
           iterations: int = 100, step: float = 1.0) -> LinearModel:
    """Linear SVM with an L2 penalty (defaults of the classic SGD trainer)."""
    return fit_svms(train, feature_cols, label_col, [SvmConfig("l2", reg, iterations, step)])[0]


def svm_l1(train: DataFrame, feature_cols: Sequence[str], label_col: str, reg: float = 0.05,
           iterations: int = 100, step: float = 1.0) -> LinearModel:
    """Linear SVM with an L1 penalty, which can zero out features."""
    return fit_svms(train, feature_cols, label_col, [SvmConfig("l1", reg, iterations, step)])[0]

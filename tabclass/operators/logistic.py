"""Elastic-net logistic regression fitted for many settings at once.

Objective, per setting (lambda = reg, alpha = l1_ratio, s_j the sample
standard deviation of feature j over the fitted rows):

    mean(logloss(y, w.x + b)) + lambda * (alpha * sum|s_j w_j| + (1 - alpha)/2 * sum (s_j w_j)^2)

The intercept is not penalised, features with s_j = 0 get weight 0, and
weights are reported in original units. This is the penalty of Spark ML's
``LogisticRegression`` with standardisation on (Zou and Hastie's elastic net).

How it runs
-----------
A tuning grid needs dozens of fits. Fitting them one by one costs one full
pass over the data per solver iteration per setting. Here every pass over the
data serves *all* settings still being solved:

* each task computes, for every setting, the log-loss, its gradient and its
  Hessian on its rows with NumPy (``mapInPandas``), emitting one vector per
  setting;
* Spark sums the vectors per setting with a partially aggregated
  ``Summarizer`` -- only K vectors of size O(d^2) leave each task;
* the driver takes a proximal Newton step per setting: the penalised
  quadratic model is minimised by coordinate descent refined by an exact
  solve on the active set, with a backtracking line search whose trial
  points are evaluated in the next pass.

Newton steps converge quadratically, so the whole grid typically needs 10 to
25 passes instead of thousands. The input is persisted for the passes and
released at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.expressions import dot, sigmoid
from tabclass.session import spread


#: Rows whose feature products are held at once, a few MB for dozens of features.
ROWS_AT_ONCE = 1024
#: Below this many, the products cost more than they save.
FEW_SETTINGS = 6


@dataclass
class LinearModel:
    """A fitted linear model: weights per named feature and an intercept."""

    names: list[str]
    coefficients: list[float]
    intercept: float
    kind: str = "logistic"
    params: dict = field(default_factory=dict)
    iterations: int = 0

    def margin(self, cols: Sequence[Column] | None = None) -> Column:
        cols = list(cols) if cols is not None else [F.col(n) for n in self.names]
        return dot(self.coefficients, cols, self.intercept)

    def probability(self, cols: Sequence[Column] | None = None) -> Column:
        return sigmoid(self.margin(cols))

    def terms(self, with_intercept: bool = True) -> list[tuple[int, str, float]]:
        rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(self.names, self.coefficients))]
        if with_intercept:
            rows.append((len(rows), "intercept", float(self.intercept)))
        return rows


@dataclass
class _Standardizer:
    n: int
    mean: np.ndarray
    std: np.ndarray
    active: np.ndarray  # indexes of features with positive spread
    label_mean: float = 0.0


def _standardizer(design: DataFrame, feature_cols: Sequence[str],
                  label_col: str | None = None) -> _Standardizer:
    # One aggregate over vectors: with two per column the generated code is too long to be compiled.
    # A column may be null in all rows, and is then constant.
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in [*feature_cols, *filter(None, [label_col])]])
    row = design.select(array_to_vector(values).alias("v")).agg(
        F.count("*").alias("n"), Summarizer.metrics("mean", "std").summary(F.col("v")).alias("s")).collect()[0]
    n, d = int(row["n"]), len(feature_cols)
    if n == 0:
        raise ValueError("cannot fit a model on an empty table")
    mean, std = row["s"]["mean"].toArray(), row["s"]["std"].toArray()[:d]
    active = np.where(np.isfinite(std) & (std > 0))[0]
    return _Standardizer(n, mean[:d], std, active, float(mean[d]) if label_col else 0.0)


@dataclass
class _Share:
    """What one pass computes for one model table: the positions of its features,
    their scaling, a row of weights per setting and, if rows are dealt into
    folds, the fold left out of fitting and used to measure accuracy."""

    positions: np.ndarray
    std: _Standardizer
    thetas: np.ndarray
    fold: int | None = None


def _add_stats(acc: np.ndarray, x: np.ndarray, y: np.ndarray, std: _Standardizer,
               thetas: np.ndarray, mode: str) -> None:
    """Add the statistics of some rows to ``acc``, one row per setting."""
    # Settings start from the same weights, which are then worked out once.
    thetas, setting = np.unique(thetas, axis=0, return_inverse=True)
    sums = np.zeros((len(thetas), acc.shape[1]))
    for start in range(0, len(x), ROWS_AT_ONCE):
        _add_rows(sums, x[start:start + ROWS_AT_ONCE], y[start:start + ROWS_AT_ONCE], std, thetas, mode)
    acc += sums[setting.ravel()]


def _add_rows(acc: np.ndarray, x: np.ndarray, y: np.ndarray, std: _Standardizer,
              thetas: np.ndarray, mode: str) -> None:
    active, dim = std.active, thetas.shape[1]
    a = np.empty((x.shape[0], dim))
    a[:, 0] = 1.0
    a[:, 1:] = (x[:, active] - std.mean[active]) / std.std[active]
    eta = a @ thetas.T
    if mode == "accuracy":
        acc[:, 0] += x.shape[0]
        acc[:, 1] += ((eta > 0).astype(np.float64) == y[:, None]).sum(axis=0)
        return
    small = np.exp(-np.abs(eta))
    p = np.where(eta >= 0, 1.0, small) / (1.0 + small)
    acc[:, 0] += (np.log1p(small) + np.maximum(eta, 0.0) - y[:, None] * eta).sum(axis=0)
    acc[:, 1:1 + dim] += (p - y[:, None]).T @ a
    wts = p * (1.0 - p)
    if len(thetas) < FEW_SETTINGS:
        upper = np.triu_indices(dim)
        for k in range(len(thetas)):
            acc[k, 1 + dim:] += ((a * wts[:, k:k + 1]).T @ a)[upper]
        return
    # The products of features are the same for every setting: one matrix product serves all.
    products, end = np.empty((dim * (dim + 1) // 2, len(a))), 0
    columns = np.ascontiguousarray(a.T)
    for i in range(dim):
        np.multiply(columns[i], columns[i:], out=products[end:end + dim - i])
        end += dim - i
    acc[:, 1 + dim:] += wts.T @ products.T


def _shared_stats(design: DataFrame, feature_cols: Sequence[str], label_col: str,
                  shares: Sequence[_Share], mode: str, fold_col: str | None = None) -> list[np.ndarray]:
    """One pass over the data: summed statistics per share and setting.

    ``mode='newton'``: [loss, gradient (D), upper Hessian (D(D+1)/2)];
    ``mode='accuracy'``: [rows, correct predictions (margin > 0 <=> label 1)].
    """
    feats = list(feature_cols)
    dims = [s.thetas.shape[1] for s in shares]
    shapes = [(len(s.thetas), 1 + d + d * (d + 1) // 2 if mode == "newton" else 2) for s, d in zip(shares, dims)]

    def task(batches):
        import pandas as pd

        sums = [np.zeros(shape) for shape in shapes]
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf[feats].to_numpy(dtype=np.float64)
            y = pdf[label_col].to_numpy(dtype=np.float64)
            for share, acc in zip(shares, sums):
                if share.fold is None:
                    _add_stats(acc, x[:, share.positions], y, share.std, share.thetas, mode)
                    continue
                own = (pdf[fold_col].to_numpy() == share.fold) == (mode == "accuracy")
                _add_stats(acc, x[own][:, share.positions], y[own], share.std, share.thetas, mode)
        if seen:
            rows = [row for acc in sums for row in acc]
            yield pd.DataFrame({"k": np.arange(len(rows), dtype=np.int32), "v": rows})

    partial = design.select(*feats, label_col, *([fold_col] if fold_col else [])).mapInPandas(task, "k int, v array<double>")
    summed = (partial.select("k", array_to_vector("v").alias("v"))
              .groupBy("k").agg(Summarizer.sum(F.col("v")).alias("s"))
              .collect())
    out = [np.zeros(shape) for shape in shapes]
    rows = [row for acc in out for row in acc]
    for r in summed:
        rows[r["k"]][:] = r["s"].toArray()
    return out


def _partial_stats(design: DataFrame, feature_cols: Sequence[str], label_col: str,
                   std: _Standardizer, thetas: np.ndarray, mode: str) -> np.ndarray:
    """:func:`_shared_stats` of one model table with all rows and features."""
    share = _Share(np.arange(len(feature_cols)), std, thetas)
    return _shared_stats(design, feature_cols, label_col, [share], mode)[0]


def _unpack(stats: np.ndarray, dim: int, n: int):
    iu = np.triu_indices(dim)
    k_count = stats.shape[0]
    loss = stats[:, 0] / n
    grad = stats[:, 1:1 + dim] / n
    hess = np.zeros((k_count, dim, dim))
    hess[:, iu[0], iu[1]] = stats[:, 1 + dim:] / n
    hess = hess + np.transpose(hess, (0, 2, 1))
    idx = np.arange(dim)
    hess[:, idx, idx] /= 2.0
    return loss, grad, hess


def _penalty(theta: np.ndarray, lam1: np.ndarray, lam2: np.ndarray) -> np.ndarray:
    w = theta[:, 1:]
    return lam1 * np.abs(w).sum(axis=1) + 0.5 * lam2 * (w * w).sum(axis=1)


def _solve_active_set(g, h, theta, v, lam1, lam2):
    """Exact minimiser of the penalised quadratic on the sign pattern of ``v``.

    Returns the refined point when its signs agree and the zero coordinates
    meet their optimality condition, else ``v`` unchanged.
    """
    dim = theta.shape[0]
    support = [0] + [j for j in range(1, dim) if v[j] != 0.0]
    s = np.array(support)
    signs = np.sign(v[s])
    signs[0] = 0.0
    ridge = np.full(len(s), lam2)
    ridge[0] = 0.0
    lhs = h[np.ix_(s, s)] + np.diag(ridge)
    rhs = h[s, :] @ theta - g[s] - lam1 * signs
    try:
        sol = np.linalg.solve(lhs, rhs)
    except np.linalg.LinAlgError:
        sol = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
    cand = np.zeros(dim)
    cand[s] = sol
    if np.any(np.sign(sol[1:]) != signs[1:]) and lam1 > 0:
        return v
    resid = g + h @ (cand - theta)
    off = np.setdiff1d(np.arange(1, dim), s)
    if len(off) and lam1 >= 0 and np.any(np.abs(resid[off]) > lam1 * (1 + 1e-9) + 1e-13):
        return v
    return cand


def _newton_directions(g, h, theta, lam1, lam2, sweeps: int = 300, tol: float = 1e-10):
    """Minimise g.(v-t) + (v-t)'H(v-t)/2 + pen(v) for every setting; return v - t.

    Settings whose support (non-zero weights) has settled are solved exactly
    on it first; the rest run vectorised coordinate descent, refined by the
    same exact solve.
    """
    k_count, dim = theta.shape
    settled = np.zeros(k_count, dtype=bool)
    exact = theta.copy()
    for k in range(k_count):
        if np.any(theta[k, 1:] != 0.0):
            start = theta[k].copy()
            cand = _solve_active_set(g[k], h[k], theta[k], start, lam1[k], lam2[k])
            if cand is not start:
                exact[k] = cand
                settled[k] = True
    if settled.all():
        return exact - theta
    todo = np.where(~settled)[0]
    v_rest = _coordinate_descent(g[todo], h[todo], theta[todo], lam1[todo], lam2[todo],
                                 sweeps, tol)
    exact[todo] = v_rest
    return exact - theta


def _coordinate_descent(g, h, theta, lam1, lam2, sweeps: int, tol: float):
    k_count, dim = theta.shape
    v = theta.copy()
    r = g.copy()
    diag = h[:, np.arange(dim), np.arange(dim)]
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(dim):
            hjj = diag[:, j]
            z = hjj * v[:, j] - r[:, j]
            if j == 0:
                new = np.where(hjj > 0, z / np.where(hjj > 0, hjj, 1.0), v[:, j])
            else:
                shrunk = np.sign(z) * np.maximum(np.abs(z) - lam1, 0.0)
                den = hjj + lam2
                new = np.where(den > 0, shrunk / np.where(den > 0, den, 1.0), 0.0)
            d = new - v[:, j]
            if np.any(d != 0.0):
                r += h[:, :, j] * d[:, None]
                v[:, j] = new
                biggest = max(biggest, float(np.max(np.abs(d))))
        if biggest < tol:
            break
    for k in range(k_count):
        v[k] = _solve_active_set(g[k], h[k], theta[k], v[k], lam1[k], lam2[k])
    return v


@dataclass
class GridFit:
    """Result of fitting many settings on one design."""

    settings: list[tuple[float, float]]
    models: list[LinearModel]
    n_rows: int
    passes: int


class _GridSolver:
    """Proximal Newton steps for every setting on one table, fed by sums over its rows.

    ``trial`` holds the weights of the ``pending`` settings for which
    :meth:`update` needs the next sums.
    """

    def __init__(self, std: _Standardizer, settings: Sequence[tuple[float, float]], tol: float) -> None:
        self.std, self.settings, self.tol = std, list(settings), tol
        count, self.dim = len(self.settings), 1 + len(std.active)
        self.lam1 = np.array([r * a for r, a in settings], dtype=float)
        self.lam2 = np.array([r * (1.0 - a) for r, a in settings], dtype=float)
        self.theta = np.zeros((count, self.dim))
        if 0.0 < std.label_mean < 1.0:
            self.theta[:, 0] = np.log(std.label_mean / (1.0 - std.label_mean))
        self.obj = np.full(count, np.inf)
        self.grad = np.zeros((count, self.dim))
        self.hess = np.zeros((count, self.dim, self.dim))
        self.step = np.ones(count)
        self.direction = np.zeros((count, self.dim))
        self.decrease = np.zeros(count)
        self.done = np.zeros(count, dtype=bool)
        self.pending = np.arange(count)
        self.trial = self.theta.copy()
        self.passes = 0

    def update(self, stats: np.ndarray) -> None:
        pending, lam1, lam2 = self.pending, self.lam1, self.lam2
        loss, g, h = _unpack(stats, self.dim, self.std.n)
        f_trial = loss + _penalty(self.trial, lam1[pending], lam2[pending])
        # A little slack absorbs rounding in the summed loss near the optimum.
        slack = 1e-13 * np.maximum(1.0, np.abs(self.obj[pending])) if self.passes else 0.0
        accept = f_trial <= self.obj[pending] + 1e-4 * self.step[pending] * self.decrease[pending] + slack if self.passes \
            else np.ones(len(pending), dtype=bool)
        self.passes += 1
        fresh = []
        for i, k in enumerate(pending):
            if accept[i] or self.step[k] < 1e-6:
                self.theta[k], self.obj[k], self.grad[k], self.hess[k] = self.trial[i], f_trial[i], g[i], h[i]
                self.step[k] = 1.0
                fresh.append(k)
            else:
                self.step[k] *= 0.5
        if fresh:
            self._turn(np.array(fresh))
        self.pending = np.where(~self.done)[0]
        self.trial = self.theta[self.pending] + self.step[self.pending, None] * self.direction[self.pending]

    def _turn(self, fresh: np.ndarray) -> None:
        """New Newton directions; settings with nothing left to gain are done."""
        theta, grad, lam1, lam2 = self.theta[fresh], self.grad[fresh], self.lam1[fresh], self.lam2[fresh]
        d = _newton_directions(grad, self.hess[fresh], theta, lam1, lam2)
        self.direction[fresh] = d
        self.decrease[fresh] = (np.einsum("kd,kd->k", grad, d)
                                + _penalty(theta + d, lam1, lam2) - _penalty(theta, lam1, lam2))
        scale = np.maximum(1.0, np.abs(theta).max(axis=1))
        tiny_gain = -self.decrease[fresh] <= 1e-15 * np.maximum(1.0, np.abs(self.obj[fresh]))
        ends = fresh[(np.abs(d).max(axis=1) <= self.tol * scale) | tiny_gain]
        self.theta[ends] += self.direction[ends]
        self.done[ends] = True

    def models(self, names: Sequence[str]) -> list[LinearModel]:
        """The fitted models in original units."""
        if len(self.pending):
            raise RuntimeError(f"no convergence in {self.passes} passes for (reg, l1_ratio) in "
                               f"{[self.settings[k] for k in self.pending]}; raise max_passes or tol")
        std, models = self.std, []
        for (reg, ratio), theta in zip(self.settings, self.theta):
            w = np.zeros(len(names))
            w[std.active] = theta[1:] / std.std[std.active]
            b = theta[0] - float(np.dot(w, std.mean))
            models.append(LinearModel(list(names), [float(x) for x in w], float(b), "logistic",
                                      {"reg_param": reg, "elastic_net_param": ratio, "converged": True}, self.passes))
        return models


def fit_logistic_grid(design: DataFrame, feature_cols: Sequence[str], label_col: str,
                      settings: Sequence[tuple[float, float]], names: Sequence[str] | None = None,
                      tol: float = 1e-10, max_passes: int = 200,
                      persist: bool = True) -> GridFit:
    """Fit elastic-net logistic regression at every (reg, l1_ratio) setting.

    ``design`` holds numeric feature columns (no nulls or NaN) and a 0/1 label.
    Returns one :class:`LinearModel` per setting, in order.
    """
    names = list(names) if names is not None else list(feature_cols)
    data = design.select(*feature_cols, label_col)
    if persist:
        data = spread(data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        solver = _GridSolver(_standardizer(data, feature_cols, label_col), settings, tol)
        while len(solver.pending) and solver.passes < max_passes:
            solver.update(_partial_stats(data, feature_cols, label_col, solver.std, solver.trial, "newton"))
        return GridFit(list(settings), solver.models(names), solver.std.n, solver.passes)
    finally:
        if persist:
            data.unpersist()


def _standardizers_without(data: DataFrame, feature_cols: Sequence[str], label_col: str, fold_col: str,
                           positions: Sequence[np.ndarray]) -> list[_Standardizer]:
    """Scaling of the features over all folds but one, for each fold, from one pass."""
    cols = [F.col(c) for c in (*feature_cols, label_col)]
    found = data.groupBy(fold_col).agg(F.count("*").alias("n"), *[
        F.array(*[f(c) for c in cols]).alias(name)
        for name, f in (("mean", F.avg), ("spread", F.var_pop), ("low", F.min), ("high", F.max))]).collect()
    out = []
    for fold, own in enumerate(positions):
        rest = [r for r in found if r[fold_col] != fold]
        if not rest:
            raise ValueError(f"no rows outside fold {fold}")
        n = np.array([r["n"] for r in rest], dtype=float)[:, None]
        mean, spread_, low, high = (np.array([r[name] for r in rest], dtype=float) for name in ("mean", "spread", "low", "high"))
        total = n.sum()
        centre = (n * mean).sum(axis=0) / total
        std = np.sqrt((n * (spread_ + (mean - centre) ** 2)).sum(axis=0) / max(total - 1, 1))
        varies = low.min(axis=0) < high.max(axis=0)
        out.append(_Standardizer(int(total), centre[own], std[own], np.where(varies[own])[0], float(centre[-1])))
    return out


def cross_validate_grid(design: DataFrame, feature_cols: Sequence[str], label_col: str, fold_col: str,
                        fold_features: Sequence[Sequence[str]], settings: Sequence[tuple[float, float]],
                        tol: float = 1e-10, max_passes: int = 200) -> tuple[list[int], list[list[int]], int]:
    """Fit every setting on all folds but one, for each fold, and predict that one.

    ``fold_features`` names the feature columns that the fits without fold 0, 1, ...
    use. All folds and settings share each pass over the rows. Returns the rows of each
    fold, its right predictions per setting, and the number of fitting passes.
    """
    data = spread(design.select(*feature_cols, label_col, fold_col)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        place = {c: i for i, c in enumerate(feature_cols)}
        positions = [np.array([place[c] for c in own], dtype=int) for own in fold_features]
        solvers = [_GridSolver(std, settings, tol)
                   for std in _standardizers_without(data, feature_cols, label_col, fold_col, positions)]
        passes = 0
        while (todo := [f for f, s in enumerate(solvers) if len(s.pending)]) and passes < max_passes:
            shares = [_Share(positions[f], solvers[f].std, solvers[f].trial, f) for f in todo]
            for f, stats in zip(todo, _shared_stats(data, feature_cols, label_col, shares, "newton", fold_col)):
                solvers[f].update(stats)
            passes += 1
        shares = []
        for f, solver in enumerate(solvers):
            models = solver.models(fold_features[f])
            shares.append(_Share(positions[f], _unscaled(len(positions[f])), _weights(models), f))
        counts = [np.rint(c).astype(int) for c in _shared_stats(data, feature_cols, label_col, shares, "accuracy", fold_col)]
        return [int(c[0, 0]) for c in counts], [c[:, 1].tolist() for c in counts], passes
    finally:
        data.unpersist()


def _unscaled(n_features: int) -> _Standardizer:
    return _Standardizer(0, np.zeros(n_features), np.ones(n_features), np.arange(n_features))


def _weights(models: Sequence[LinearModel]) -> np.ndarray:
    return np.array([[m.intercept] + list(m.coefficients) for m in models], dtype=float)


def grid_accuracies(design: DataFrame, feature_cols: Sequence[str], label_col: str,
                    models: Sequence[LinearModel]) -> tuple[int, list[float]]:
    """Rows and accuracy (prediction = margin > 0) of every model, in one pass."""
    stats = _partial_stats(design, feature_cols, label_col, _unscaled(len(feature_cols)), _weights(models), "accuracy")
    # The summed counts are whole numbers; the vector sum can carry rounding
    # (it is formed as mean times weight), and equal accuracies must compare
    # equal for ties to go to the first setting.
    counts = np.rint(stats)
    n = int(counts[0, 0]) if len(counts) else 0
    accs = [float(c[1] / c[0]) if c[0] > 0 else None for c in counts]
    return n, accs


def logistic_elastic_net(train: DataFrame, feature_cols: Sequence[str], label_col: str,
                         reg: float, l1_ratio: float, names: Sequence[str] | None = None,
                         tol: float = 1e-10) -> LinearModel:
    """Fit one penalised logistic regression (see module docstring)."""
    return fit_logistic_grid(train, feature_cols, label_col, [(reg, l1_ratio)], names,
                             tol=tol).models[0]


def logistic_unpenalized(train: DataFrame, feature_cols: Sequence[str], label_col: str,
                         names: Sequence[str] | None = None, tol: float = 1e-12) -> LinearModel:
    """Fit two-class logistic regression with an intercept and no penalty."""
    return fit_logistic_grid(train, feature_cols, label_col, [(0.0, 0.0)], names,
                             tol=tol).models[0]

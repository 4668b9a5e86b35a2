"""Filling missing values with what a row's other values suggest.

The columns are taken as jointly normal. Rows that lack the same columns are alike to the
fit: their number, sums and products are all it needs. One aggregate gives these per
pattern of missing columns, and expectation-maximisation finds the likeliest means and covariances
from them on the driver, without another pass over the rows. A missing value is
then its expected value given those present.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.expressions import dtype_of, present_value


@dataclass
class NormalModel:
    """Means and covariances of ``columns``."""

    columns: list[str]
    mean: np.ndarray
    covariance: np.ndarray
    rounds: int = 0

    def regression(self, missing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights that give the missing columns from the present ones' distances to
        their means, and what then remains of the missing ones' covariance."""
        present = ~missing
        shared = self.covariance[np.ix_(missing, present)]
        weights = shared @ np.linalg.pinv(self.covariance[np.ix_(present, present)], hermitian=True)
        return weights, self.covariance[np.ix_(missing, missing)] - weights @ shared.T

    def fill(self, values: np.ndarray) -> np.ndarray:
        """``values`` with the expected value in place of each NaN."""
        values = values.copy()
        patterns, owners = np.unique(np.isnan(values), axis=0, return_inverse=True)
        for i, missing in enumerate(patterns):
            if missing.any():
                rows = np.flatnonzero(owners.ravel() == i)
                known = values[np.ix_(rows, ~missing)] - self.mean[~missing]
                values[np.ix_(rows, missing)] = self.mean[missing] + known @ self.regression(missing)[0].T
        return values


def values_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """The columns as an array of doubles, null where one is null or NaN."""
    return F.array(*[present_value(F.col(c), dtype_of(df, c)).cast("double") for c in columns])


def pattern_sums(df: DataFrame, columns: Sequence[str], centre: np.ndarray, scale: np.ndarray) -> list[tuple]:
    """(missing, n, sums, products) per pattern, of values less ``centre`` over ``scale``."""
    d = len(columns)
    upper = [(i, k) for i in range(d) for k in range(i, d)]
    staged = df.select(values_array(df, columns).alias("v")).select(
        F.transform("v", lambda x: x.isNull()).alias("missing"),
        *[F.coalesce((F.col("v")[i] - float(centre[i])) / float(scale[i]), F.lit(0.0)).alias(f"v{i}") for i in range(d)])
    rows = staged.groupBy("missing").agg(
        F.count("*").alias("n"), *[F.sum(f"v{i}").alias(f"s{i}") for i in range(d)],
        *[F.sum(F.col(f"v{i}") * F.col(f"v{k}")).alias(f"p{i}_{k}") for i, k in upper]).collect()
    out = []
    for r in rows:
        products = np.zeros((d, d))
        for i, k in upper:
            products[i, k] = products[k, i] = r[f"p{i}_{k}"]
        out.append((np.array(r["missing"]), r["n"], np.array([r[f"s{i}"] for i in range(d)]), products))
    return out


def fit_normal(df: DataFrame, columns: Sequence[str], tol: float = 1e-9, max_rounds: int = 20_000) -> NormalModel:
    """The normal distribution under which the present values of ``df`` are likeliest.

    Null and NaN are missing. A column without any present value is an error. Stops when no
    mean or covariance, in units of the columns' spread, moves by ``tol``.
    """
    present = [present_value(F.col(c), dtype_of(df, c)) for c in columns]
    row = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(present)],
                 *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(present)]).first()
    empty = [c for i, c in enumerate(columns) if row[f"m{i}"] is None]
    if empty:
        raise ValueError(f"cannot impute columns with no present value: {empty}")
    centre = np.array([row[f"m{i}"] for i in range(len(columns))], dtype=float)
    scale = np.array([row[f"s{i}"] or 1.0 for i in range(len(columns))], dtype=float)
    patterns = pattern_sums(df, columns, centre, scale)
    total = sum(n for _, n, _, _ in patterns)
    d = len(columns)
    model = NormalModel(list(columns), np.zeros(d), np.diag([1.0 if row[f"s{i}"] else 0.0 for i in range(d)]))
    while True:
        sums, products = np.zeros(d), np.zeros((d, d))
        for missing, n, own, crossed in patterns:
            # Every row's values are a linear function of its present ones, so sums are too.
            weights, left = model.regression(missing)
            full = np.eye(d)
            full[missing] = 0.0
            full[np.ix_(missing, ~missing)] = weights
            constant = np.where(missing, model.mean, 0.0)
            constant[missing] -= weights @ model.mean[~missing]
            moved = full @ own
            sums += moved + n * constant
            products += full @ crossed @ full.T + np.outer(moved, constant) + np.outer(constant, moved) + n * np.outer(constant, constant)
            products[np.ix_(missing, missing)] += n * left
        mean = sums / total
        covariance = products / total - np.outer(mean, mean)
        moved = max(np.abs(mean - model.mean).max(), np.abs(covariance - model.covariance).max())
        model = NormalModel(list(columns), mean, covariance, model.rounds + 1)
        if moved < tol:
            return NormalModel(list(columns), centre + scale * mean, covariance * np.outer(scale, scale), model.rounds)
        if model.rounds == max_rounds:
            raise RuntimeError(f"no convergence in {max_rounds} rounds; raise max_rounds or tol")


def impute_normal(df: DataFrame, model: NormalModel) -> DataFrame:
    """``df`` with the model's columns as doubles and their missing values filled.

    Present values don't change; a row that has none gets the means.
    """
    @F.pandas_udf("array<double>")
    def filled(values: pd.Series) -> pd.Series:
        known = np.array([np.asarray(v, dtype=float) for v in values]).reshape(len(values), -1)
        return pd.Series(list(model.fill(known)))

    values = values_array(df, model.columns)
    complete = F.forall(values, lambda v: v.isNotNull())
    staged = df.withColumn("__filled", F.when(complete, values).otherwise(filled(values)))
    return staged.withColumns({c: F.col("__filled")[i] for i, c in enumerate(model.columns)}).drop("__filled")

"""Clustered standard errors and multivariate imputation against NumPy on whole tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabclass.operators.logistic import logistic_unpenalized
from tabclass.operators.normal_imputation import fit_normal, impute_normal
from tabclass.operators.uncertainty import clustered_errors
from tabclass.plans import retention
from tabclass.plans.specs import RETENTION_IMPUTED, RETENTION_LINEAR_FEATURES


def test_clustered_errors_match_a_direct_sum(spark):
    rng = np.random.default_rng(2)
    key, x = rng.integers(0, 90, 500), rng.normal(size=(500, 2)) * [1, 3000] + [0, 50_000]
    y = (rng.random(500) < 1 / (1 + np.exp(-x[:, 0] - rng.normal(size=90)[key]))).astype(float)
    rows = [(int(k), float(a), float(b), float(v)) for k, (a, b), v in zip(key, x, y)]
    frame = spark.createDataFrame(rows, "key long, a double, b double, y double")
    model = logistic_unpenalized(frame, ["a", "b"], "y")
    got = clustered_errors(frame.repartition(4), model, ["a", "b"], "y", "key")

    full = np.column_stack([x, np.ones(500)])
    p = 1 / (1 + np.exp(-full @ [*model.coefficients, model.intercept]))
    inverse = np.linalg.inv((full * (p * (1 - p))[:, None]).T @ full)
    g = np.array([((y - p)[:, None] * full)[key == k].sum(axis=0) for k in range(90)])
    np.testing.assert_allclose(got, np.sqrt(np.diag(inverse @ (g.T @ g) @ inverse)), rtol=1e-5)
    np.testing.assert_allclose(clustered_errors(frame.union(frame), model, ["a", "b"], "y", "key"), got, rtol=1e-9)
    twice = frame.selectExpr("key", "a", "2 * a + 1 as b", "y")
    assert clustered_errors(twice, model, ["a", "b"], "y", "key") is None


def test_uncertainty_job(spark, sf0001):
    got = retention.retention_coefficient_uncertainty(spark, sf0001).collect()
    assert [r.term for r in got] == [*RETENTION_LINEAR_FEATURES, "intercept"]
    weights = {r.term: r.value for r in retention.retention_logistic_unpenalized(spark, sf0001).collect()}
    for r in got:
        assert r.value == pytest.approx(weights[r.term], rel=1e-6) and r.std_error > 0
        assert r.high - r.low == pytest.approx(3.92 * r.std_error)


def log_likelihood(values, mean, covariance):
    total = 0.0
    for row in values:
        known = ~np.isnan(row)
        if known.any():
            part, apart = covariance[np.ix_(known, known)], row[known] - mean[known]
            total -= (np.linalg.slogdet(part)[1] + apart @ np.linalg.solve(part, apart)) / 2
    return total


def test_fit_is_likeliest_and_beats_means(spark):
    rng = np.random.default_rng(6)
    truth = rng.normal(size=(800, 3)) @ np.array([[1, 0.8, 0.2], [0, 0.5, 0.4], [0, 0, 1]]) * [1, 20, 5000] + [0, 70, 40_000]
    holes = rng.random((800, 3)) < 0.25
    values = np.where(holes, np.nan, truth)
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in r) for i, r in enumerate(values)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a double, b double, c double")
    model = fit_normal(frame, ["a", "b", "c"])
    best = log_likelihood(values, model.mean, model.covariance)
    scale = np.sqrt(np.diag(model.covariance))
    for _ in range(30):
        shift = rng.normal(size=(3, 3)) * 0.02
        near = np.outer(scale, scale) * (shift + shift.T)
        assert log_likelihood(values, model.mean + rng.normal(size=3) * 0.02 * scale, model.covariance + near) < best
    got = np.array([tuple(r)[1:] for r in impute_normal(frame, model).orderBy("id").collect()])
    assert np.array_equal(got[~holes], truth[~holes])
    by_means = np.where(holes, np.nanmean(values, axis=0), truth)
    assert (((got - truth) / scale) ** 2).sum() < 0.8 * (((by_means - truth) / scale) ** 2).sum()
    with pytest.raises(ValueError, match="no present value"):
        fit_normal(frame.selectExpr("a", "cast(null as double) as b"), ["a", "b"])


def test_imputation_job(spark, sf0001):
    got = retention.retention_multivariate_imputation(spark, sf0001)
    assert got.columns == ["studentid", "label_school_year", "extracted_at", "split", "flag", *RETENTION_IMPUTED]
    rows = got.collect()
    assert len(rows) == retention.retention_labels(spark, sf0001).count()
    assert all(v is not None and not math.isnan(v) for r in rows for v in tuple(r)[5:])

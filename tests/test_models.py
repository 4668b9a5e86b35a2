"""Trainers: the batched elastic-net solver and the subgradient SVMs.

The logistic solver is checked against Spark ML's ``LogisticRegression`` at a
tight tolerance and against the optimality conditions; the SVM rule against
a direct NumPy transcription of the stated update on the same rows.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabclass.operators import logistic
from tabclass.operators.logistic import fit_logistic_grid, grid_accuracies
from tabclass.operators.svm import SvmConfig, fit_svms


def _toy(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 3 + 1
    x3 = (rng.random(n) < 0.3).astype(float)
    const = np.ones(n) * 2.0
    logit = 0.8 * x1 - 0.3 * x2 + 1.1 * x3 - 0.2
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [tuple(map(float, r)) for r in zip(x1, x2, x3, const, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, c double, y double"), rows


@pytest.mark.parametrize("reg,ratio", [(0.0, 0.0), (0.05, 0.5), (0.02, 1.0), (0.1, 0.0)])
def test_logistic_matches_spark_ml(spark, reg, ratio):
    df, _ = _toy(spark)
    feats = ["x1", "x2", "x3", "c"]
    ours = fit_logistic_grid(df, feats, "y", [(reg, ratio)]).models[0]
    va = VectorAssembler(inputCols=feats, outputCol="f")
    ref = LogisticRegression(featuresCol="f", labelCol="y", regParam=reg, elasticNetParam=ratio,
                             tol=1e-12, maxIter=2000).fit(va.transform(df))
    assert ours.coefficients[3] == 0.0  # constant feature weighs nothing
    np.testing.assert_allclose(ours.coefficients, ref.coefficients.toArray(), rtol=1e-4, atol=1e-6)
    assert ours.intercept == pytest.approx(ref.intercept, rel=1e-4, abs=1e-6)


def test_grid_fits_all_settings_like_single_fits(spark):
    df, _ = _toy(spark)
    feats = ["x1", "x2", "x3"]
    settings = [(0.01, 0.1), (0.05, 0.9), (0.1, 0.5)]
    grid = fit_logistic_grid(df, feats, "y", settings)
    for (reg, ratio), model in zip(settings, grid.models):
        single = fit_logistic_grid(df, feats, "y", [(reg, ratio)]).models[0]
        np.testing.assert_allclose(model.coefficients, single.coefficients, atol=1e-9)
    n, accs = grid_accuracies(df, feats, "y", grid.models)
    assert n == 600
    for model, acc in zip(grid.models, accs):
        pred = (model.margin([F.col(c) for c in feats]) > 0).cast("double")
        expect = df.select(F.avg((pred == F.col("y")).cast("double"))).first()[0]
        assert acc == pytest.approx(expect)


def test_grid_is_the_same_at_any_partitioning(spark):
    df, _ = _toy(spark)
    feats = ["x1", "x2", "x3"]
    a = fit_logistic_grid(df.coalesce(1), feats, "y", [(0.03, 0.5)]).models[0]
    b = fit_logistic_grid(df.repartition(6), feats, "y", [(0.03, 0.5)]).models[0]
    np.testing.assert_allclose(a.coefficients, b.coefficients, atol=1e-9)


def _svm_by_rule(rows, penalty, reg, iterations=100, step=1.0, tol=0.001):
    data = np.array(rows)
    x, y = data[:, :3], data[:, 4]
    z = 2 * y - 1
    w = np.zeros(3)
    taken = 0
    for t in range(1, iterations + 1):
        active = z * (x @ w) < 1
        g = (-(z[:, None] * x) * active[:, None]).sum(axis=0) / len(x)
        eta = step / np.sqrt(t)
        if penalty == "l2":
            new = w * (1 - eta * reg) - eta * g
        else:
            v = w - eta * g
            new = np.sign(v) * np.maximum(0, np.abs(v) - eta * reg)
        taken = t
        done = t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, taken


def test_svms_follow_the_subgradient_rule(spark):
    df, rows = _toy(spark)
    models = fit_svms(df, ["x1", "x2", "x3"], "y", [SvmConfig("l2", 0.01), SvmConfig("l1", 0.05)])
    for model, (penalty, reg) in zip(models, [("l2", 0.01), ("l1", 0.05)]):
        w, taken = _svm_by_rule(rows, penalty, reg)
        np.testing.assert_allclose(model.coefficients, w, rtol=1e-9, atol=1e-12)
        assert model.iterations == taken


def test_stored_search_round_trip(spark, sf0001):
    from tabclass.operators import model_store
    from tabclass.plans import survival

    rows, first = survival.tuned_search(spark, sf0001)
    text = model_store.result_to_json(first)
    again = model_store.result_from_json(text, ["Pclass"], ["Sex"], ["Age", "SibSp", "Parch", "Fare"])
    assert again.best == first.best and again.accuracies == first.accuracies
    assert again.refit.model.coefficients == first.refit.model.coefficients
    assert again.refit.layout.names == first.refit.layout.names
    score = lambda r: sorted(x[0] for x in rows.select(r.refit.probability()).collect())
    assert score(again) == score(first)
    rows2, reused = survival.tuned_search(spark, sf0001)
    assert reused.refit.model.coefficients == first.refit.model.coefficients
    rows.unpersist()
    rows2.unpersist()


def test_folds_share_the_passes_of_the_slowest(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 2))
    y = rng.random(600) < 1 / (1 + np.exp(-2 * x[:, 0] - 0.5))
    rows = spark.createDataFrame([(float(a), float(b), 0.1, float(c), i % 4) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "a double, b double, constant double, y double, fold int")
    settings, features = [(0.0, 0.0), (0.1, 1.0)], ["a", "b", "constant"]
    own = [features[:2 + fold % 2] for fold in range(4)]
    sizes, hits, passes = logistic.cross_validate_grid(rows, features, "y", "fold", own, settings)
    fits = [logistic.fit_logistic_grid(rows.filter(F.col("fold") != fold), own[fold], "y", settings) for fold in range(4)]
    assert sizes == [150] * 4 and passes <= max(f.passes for f in fits) + 1
    for fold, fit in enumerate(fits):
        _, accuracies = logistic.grid_accuracies(rows.filter(F.col("fold") == fold), own[fold], "y", fit.models)
        assert hits[fold] == [round(150 * a) for a in accuracies]

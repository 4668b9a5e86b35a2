"""Sparse logistic regression against the dense solver, and leak-free target encoding."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.operators.logistic import fit_logistic_grid
from tabclass.operators.target_encoding import with_target_encoding
from tabclass.operators.wide_logistic import fit_wide_logistic, slot_table
from tabclass.plans.school_effect import retention_school_effect


@pytest.mark.parametrize("reg,ratio", [(0.01, 0.1), (0.02, 0.9), (0.05, 0.0)])
def test_weights_match_the_dense_solver(spark, reg, ratio):
    rng = np.random.default_rng(8)
    slots, x = rng.integers(0, 37, size=(900, 2)), rng.normal(size=(900, 2)) * [1, 500] + [3, 40_000]
    effect = rng.normal(size=37)
    y = (rng.random(900) < 1 / (1 + np.exp(-effect[slots[:, 0]] - x[:, 0] + 3))).astype(float)
    rows = [(a.tolist(), sorted(set(s.tolist())), float(v)) for a, s, v in zip(x, slots, y)]
    sparse = spark.createDataFrame(rows, "x array<double>, slots array<int>, label double").repartition(3)
    dense = sparse.select("label", *[F.col("x")[i].alias(f"f{i}") for i in range(2)],
                          *[F.array_contains("slots", i).cast("double").alias(f"f{i + 2}") for i in range(38)])
    want = fit_logistic_grid(dense, [f"f{i}" for i in range(40)], "label", [(reg, ratio)]).models[0]
    got = fit_wide_logistic(sparse, 38, reg, ratio, tol=1e-12)
    np.testing.assert_allclose(np.concatenate([got.dense, got.slots]), want.coefficients, atol=2e-5)
    assert got.slots[37] == 0 and got.intercept == pytest.approx(want.intercept, abs=2e-3)


def test_features_that_vary_together_take_few_passes(spark):
    rng = np.random.default_rng(5)
    ability, slots = rng.normal(size=2000), rng.integers(0, 20, size=2000)
    x = ability[:, None] + rng.normal(size=(2000, 6)) * 0.05
    y = (rng.random(2000) < 1 / (1 + np.exp(-x[:, 0] - (slots % 3) + 1))).astype(float)
    rows = spark.createDataFrame([(a.tolist(), [int(s)], float(v)) for a, s, v in zip(x, slots, y)],
                                 "x array<double>, slots array<int>, label double")
    model = fit_wide_logistic(rows, 20, 0.01, 0.1)
    dense = rows.select("label", *[F.col("x")[i].alias(f"f{i}") for i in range(6)],
                        *[F.array_contains("slots", i).cast("double").alias(f"f{i + 6}") for i in range(20)])
    want = fit_logistic_grid(dense, [f"f{i}" for i in range(26)], "label", [(0.01, 0.1)]).models[0]
    np.testing.assert_allclose(np.concatenate([model.dense, model.slots]), want.coefficients, atol=2e-3)
    assert model.passes <= 25


def test_a_hundred_thousand_slots(spark):
    n = 100_000
    rows = spark.range(2 * n).select(
        F.array(F.lit(1.0)).alias("x"), F.array((F.col("id") % n).cast("int")).alias("slots"),
        (F.col("id") % n < n // 2).cast("double").alias("label"))
    model = fit_wide_logistic(rows, n, 1e-7, 0.0, max_passes=15)
    assert len(model.slots) == n and model.slots[: n // 2].min() > 0 > model.slots[n // 2:].max()
    assert model.with_margin(rows.limit(10)).filter("margin > 0").count() == 10


def test_encoding_never_sees_its_own_fold(spark):
    rng = np.random.default_rng(1)
    rows = [(i, None if i % 40 == 0 else int(rng.integers(0, 9)), float(rng.integers(0, 2)), bool(i % 4), int(i % 3)) for i in range(200)]

    def encoded(rows):
        frame = spark.createDataFrame(rows, "id int, c int, y double, train boolean, fold int")
        return {r.id: r.e for r in with_target_encoding(frame, "c", "y", "train", "fold", 20.0, "e").collect()}

    got = encoded(rows)
    for i, c, _, train, fold in rows:
        known = [r for r in rows if r[3] and not (train and r[4] == fold)]
        own = [r[2] for r in known if c is not None and r[1] == c]
        assert got[i] == pytest.approx((sum(own) + 20 * np.mean([r[2] for r in known])) / (len(own) + 20))
    flipped = encoded([(i, c, 1 - y if train and fold == 1 else y, train, fold) for i, c, y, train, fold in rows])
    assert all(flipped[r[0]] == got[r[0]] for r in rows if r[3] and r[4] == 1)


def test_slots_are_numbered_in_order(spark):
    levels = spark.createDataFrame([(2, 1), (1, None), (1, 5), (2, 1), (2, None), (1, 3)], "a int, b int")
    got = sorted((r.slot, r.a, r.b) for r in slot_table(levels).collect())
    assert got == [(0, 1, None), (1, 1, 3), (2, 1, 5), (3, 2, None), (4, 2, 1)]


def test_school_effect(spark, sf0001, tmp_path):
    got = {r.model: r for r in retention_school_effect(spark, sf0001, f"{tmp_path}/r").collect()}
    assert list(got) == ["base", "indicators", "encoded"]
    terms = {r.model: r["count"] - 1 for r in spark.read.parquet(f"{tmp_path}/r/coefficients").groupBy("model").count().collect()}
    assert terms == {m: r.n_slots for m, r in got.items()}
    assert got["encoded"].n_slots == got["base"].n_slots + 1
    shares = spark.read.parquet(f"{tmp_path}/r/encodings")
    assert shares.filter("split = 'test'").count() == got["base"].n_test
    assert shares.filter("school_share is null or school_share not between 0 and 1").count() == 0
    assert all(0.4 < r.auc <= 1 for r in got.values())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0

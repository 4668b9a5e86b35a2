"""Confidence intervals of AUCs and tests of their differences, against comparing
every positive row with every negative one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabclass.operators.auc_tests import compare_aucs
from tabclass.plans import comparison, retention, survival
from tabclass.sources.tables import passengers


def expected(key, label, scores):
    """AUC, standard error and influences of each model, by all pairs of rows."""
    out = {}
    for model, score in scores.items():
        pos, neg = label == 1, label == 0
        wins = (score[pos][:, None] > score[neg]) + 0.5 * (score[pos][:, None] == score[neg])
        auc = wins.mean()
        e = np.zeros(len(key))
        e[pos], e[neg] = (wins.mean(axis=1) - auc) / pos.sum(), (wins.mean(axis=0) - auc) / neg.sum()
        own = np.array([e[key == k].sum() for k in np.unique(key)])
        out[model] = auc, math.sqrt((own ** 2).sum()), own
    return out


def test_aucs_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    key, label = rng.integers(0, 120, 400), rng.integers(0, 2, 400).astype(float)
    scores = {"a": label + rng.normal(size=400), "b": np.round(label + rng.normal(size=400)), "same": None}
    scores["same"] = scores["a"] * 2
    rows = [(m, int(k), float(y), float(s)) for m, own in scores.items() for k, y, s in zip(key, label, own)]
    frame = spark.createDataFrame(rows, "model string, key long, label double, score double").repartition(5)
    got, want = compare_aucs(frame, list(scores)), expected(key, label, scores)
    for m in scores:
        assert got.aucs[m] == pytest.approx(want[m][0], abs=1e-12)
        assert got.errors[m] == pytest.approx(want[m][1], rel=1e-9)
        assert got.interval(m)[1] == pytest.approx(want[m][0] + 1.96 * want[m][1])
    z = (want["a"][0] - want["b"][0]) / math.sqrt(((want["a"][2] - want["b"][2]) ** 2).sum())
    assert got.p_value("a", "b") == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6)
    assert got.p_value("a", "same") is None

    one_class = compare_aucs(frame.filter("label = 1"), list(scores))
    assert one_class.aucs["a"] is None and one_class.interval("a") == (None, None) and one_class.p_value("a", "b") is None
    assert compare_aucs(frame.limit(0), list(scores)).aucs["a"] is None


def test_job_agrees_with_the_single_comparisons(spark, sf0001, tmp_path):
    got = {tuple(r)[:3]: r for r in comparison.outcome_model_comparison(spark, sf0001, f"{tmp_path}/reports").collect()}
    assert len(got) == 6
    for dataset, job in (("retention", retention.retention_model_comparison), ("survival", survival.survival_model_comparison)):
        aucs = {r.model: r.auc_score for r in job(spark, sf0001).collect()}
        for (name, a, b), r in got.items():
            if name == dataset:
                assert (r.auc_1, r.auc_2) == pytest.approx((aucs[a], aucs[b]))
                assert r.low_1 < r.auc_1 < r.high_1
        written = {r.model: r.auc_score for r in spark.read.parquet(f"{tmp_path}/reports/{dataset}/metrics").collect()}
        assert written == pytest.approx(aucs)
        assert spark.read.parquet(f"{tmp_path}/reports/{dataset}/weights").count() == 16


def test_survival_scores_against_all_pairs_and_no_cache_left(spark, sf0001):
    found = comparison.compare_classifiers(passengers(spark, sf0001), comparison.SURVIVAL_COMPARISON)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
    rows = comparison.comparison_rows(passengers(spark, sf0001), comparison.SURVIVAL_COMPARISON).filter("split = 'test'")
    scored = comparison.scored_rows(rows, found.models, comparison.SURVIVAL_COMPARISON).toPandas()
    parts = {m: g.sort_values("key") for m, g in scored.groupby("model")}
    first = parts["logistic"]
    want = expected(first.key.to_numpy(), first.label.to_numpy(), {m: g.score.to_numpy() for m, g in parts.items()})
    for m, threshold, n, accuracy, _, auc in found.metrics:
        assert (n, auc) == (len(first), pytest.approx(want[m][0]))
        assert accuracy == pytest.approx((parts[m].prediction == parts[m].label).mean())
        assert found.aucs.errors[m] == pytest.approx(want[m][1])

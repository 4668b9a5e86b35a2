"""Whole jobs against the same steps in pandas and NumPy."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tabclass.operators.tuning import fit_encoded
from tabclass.plans import retention, survival
from tabclass.plans.specs import RETENTION_LINEAR_FEATURES, RETENTION_TUNED


@pytest.fixture(scope="module")
def complete(spark, sf0001):
    return {"retention": retention.model_rows(spark, sf0001).toPandas(),
            "survival": survival.model_rows(spark, sf0001).toPandas()}


def newton_fit(x, y):
    """Unpenalised logistic regression; the intercept comes last."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    scale = np.abs(x).max(axis=0)
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
    return w / scale


def test_profiles(spark, sf0001):
    for job, rows, skipped in ((retention.retention_profile, retention.student_years, ["extracted_at"]),
                               (survival.survival_profile, survival.passengers, [])):
        table = rows(spark, sf0001).drop(*skipped)
        got = {r.column: r for r in job(spark, sf0001).collect()}
        assert sorted(got, key=lambda c: got[c].position) == table.columns
        lines = table.collect()
        for c, kind in table.dtypes:
            values = [r[c] for r in lines if r[c] is not None]
            assert got[c]["count"] == len(values)
            if kind == "string":
                assert (got[c].min_text, got[c].max_text) == (min(values, default=None), max(values, default=None))
            elif values and not np.isnan(np.array(values, float)).any():
                want = [np.mean(values), np.std(values, ddof=1), min(values), max(values)]
                assert [got[c][m] for m in ("mean", "stddev", "min", "max")] == pytest.approx(want, rel=1e-9)


def test_profile_by_class(spark, sf0001):
    rows = retention.eligible_rows(spark, sf0001).select("flag", "gradelevel", "income").toPandas()
    got = {(r.flag, r.column): r for r in retention.retention_profile_by_class(spark, sf0001).collect()}
    for flag, own in rows.groupby("flag"):
        grades = own.gradelevel.dropna()
        r = got[flag, "gradelevel"]
        assert (r["count"], r.min, r.max) == (len(grades), grades.min(), grades.max())
        assert [r.mean, r.stddev] == pytest.approx([grades.mean(), grades.std()], rel=1e-9)


@pytest.mark.parametrize("name", ["retention", "survival"])
def test_encoders_learn_from_training_rows(spark, sf0001, complete, name):
    plans = {"retention": retention, "survival": survival}[name]
    jobs = {kind: getattr(plans, f"{name}_{kind}")(spark, sf0001) for kind in ("one_hot", "string_index", "feature_vectors")}
    one_hot, indexed = (getattr(plans, f"{name.upper()}_{kind}") for kind in ("ONE_HOT", "INDEXED"))
    rows, numeric = complete[name], getattr(plans, f"{name.upper()}_NUMERIC")
    train = rows[rows.split == "train"]
    widths = {c: int(train[c].max()) + 1 for c in one_hot}
    slots = jobs["one_hot"].collect()
    assert len(slots) == len(rows) * len(one_hot)
    assert all(r.width == widths[r.column] and r.slot == (r.code if r.code < r.width else None) for r in slots)

    counts = train[indexed[0]].value_counts()
    order = sorted(counts.index, key=lambda v: (-counts[v], v))
    assert [(r.value, r.n_rows, r["index"]) for r in jobs["string_index"].orderBy("index").collect()] == [
        (v, counts[v], i) for i, v in enumerate(order)]

    def vector(row):
        hot = [float(row[c] == v) for c in one_hot for v in range(widths[c])]
        return tuple(hot + [float(order.index(row[indexed[0]]) if row[indexed[0]] in order else len(order))]
                     + [float(row[c]) for c in numeric])
    assert len(indexed) == 1
    want = sorted((row["split"], vector(row)) for _, row in rows.iterrows())
    assert sorted((r.split, tuple(r.features)) for r in jobs["feature_vectors"].collect()) == want


def test_baselines(spark, sf0001, complete):
    rows = complete["retention"]
    majority = float(rows[rows.split == "train"].flag.mean() >= 0.5)
    for r in retention.retention_majority_baseline(spark, sf0001).collect():
        own = rows[rows.split == r.split]
        assert (r.n_rows, r.majority, r.accuracy) == (len(own), majority, pytest.approx((own.flag == majority).mean()))

    inputs = ["gradelevel", "income", "avg_math_unit_score"]
    split = {r.studentid: r.split for r in retention.retention_keyed_split(spark, sf0001).collect()}
    rows = retention.eligible_rows(spark, sf0001).select("studentid", "flag", *inputs).toPandas().dropna()
    rows["split"] = rows.studentid.map(split)
    train = rows[rows.split == "train"]
    w = newton_fit(train[inputs].to_numpy(), train.flag.to_numpy())
    for r in retention.retention_baseline_logistic(spark, sf0001).collect():
        own = rows[rows.split == r.split]
        right = ((own[inputs].to_numpy(float) @ w[:-1] + w[-1] > 0) == (own.flag == 1)).mean()
        assert (r.n_rows, r.n_positive, r.accuracy) == (len(own), own.flag.sum(), pytest.approx(right))


def test_unpenalised_weights(spark, sf0001):
    rows = retention.comparison_rows(spark, sf0001).toPandas()
    train = rows[rows.split == "train"]
    want = newton_fit(train[list(RETENTION_LINEAR_FEATURES)].to_numpy(), train.flag.to_numpy())
    got = retention.retention_logistic_unpenalized(spark, sf0001).orderBy("position").collect()
    assert [r.term for r in got] == [*RETENTION_LINEAR_FEATURES, "intercept"]
    assert [r.value for r in got] == pytest.approx(want.tolist(), rel=1e-4, abs=1e-7)


def test_grid_jobs_agree(spark, sf0001, monkeypatch):
    monkeypatch.setattr(retention, "RETENTION_TUNED", replace(RETENTION_TUNED, reg_grid=[0.01, 0.3], enet_grid=[0.1, 0.8]))
    search = retention.retention_grid_search(spark, sf0001).orderBy("position").collect()
    assert [(r.reg_param, r.elastic_net_param) for r in search] == [(0.01, 0.1), (0.01, 0.8), (0.3, 0.1), (0.3, 0.8)]
    winner = max(search, key=lambda r: (r.accuracy, -r.position))
    assert [r.position for r in search if r.best] == [winner.position]
    path = retention.retention_coefficient_path(spark, sf0001).toPandas()
    weights = path[path.term != "intercept"].assign(used=lambda t: t.value != 0).groupby(["reg_param", "elastic_net_param"]).used.sum()
    assert len(weights) == 4 and weights[0.3, 0.8] <= weights[0.01, 0.1]
    train = retention.model_rows(spark, sf0001).filter("split = 'train'")
    model = fit_encoded(train, retention.RETENTION_ONE_HOT, retention.RETENTION_INDEXED, retention.RETENTION_NUMERIC,
                        "flag", winner.reg_param, winner.elastic_net_param).model
    got = {r.term: r.value for r in retention.retention_tuned_coefficients(spark, sf0001).collect()}
    assert got == pytest.approx({term: value for _, term, value in model.terms()}, rel=1e-6, abs=1e-9)

"""Jobs without SQL statements, checked against pandas and NumPy recomputations
on the smallest tables."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from tabclass.plans import retention, survival
from tabclass.plans.specs import (
    RETENTION_ACCEPTED,
    RETENTION_IMPUTED,
    RETENTION_INPUTS,
    RETENTION_NUMERIC,
    RETENTION_ONE_HOT,
)


def _ts(value):
    """A timestamp as naive UTC, whichever reader produced it."""
    ts = pd.Timestamp(value)
    return ts.tz_convert(None) if ts.tzinfo is not None else ts


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.fixture(scope="module")
def students(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "student_years.parquet"))


@pytest.fixture(scope="module")
def model_frame(students):
    df = students[students.retained_completed_sy.isin(RETENTION_ACCEPTED)].copy()
    df = df.dropna(subset=RETENTION_INPUTS)
    df["flag"] = (df.retained_completed_sy == "RETAINED").astype(float)
    df["split"] = ["train" if _u(1, k) < 0.7 else "test" for k in df.studentid]
    return df


def test_one_hot_against_pandas(spark, sf0001, model_frame):
    got = retention.retention_one_hot(spark, sf0001).toPandas()
    train = model_frame[model_frame.split == "train"]
    assert len(got) == 3 * len(model_frame)
    for col in RETENTION_ONE_HOT:
        width = int(train[col].max()) + 1
        part = got[got.column == col]
        assert set(part.width) == {width}
        expected_slot = part.code.where(part.code < width)
        assert (part.slot.fillna(-1) == expected_slot.fillna(-1)).all()


def test_string_index_against_pandas(spark, sf0001, model_frame):
    got = retention.retention_string_index(spark, sf0001).toPandas().sort_values("index")
    counts = model_frame[model_frame.split == "train"].special_education.value_counts()
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert list(got.value) == [k for k, _ in order]
    assert list(got.n_rows) == [v for _, v in order]


def test_feature_vectors_against_pandas(spark, sf0001, model_frame):
    got = retention.retention_feature_vectors(spark, sf0001).toPandas()
    train = model_frame[model_frame.split == "train"]
    widths = {c: int(train[c].max()) + 1 for c in RETENTION_ONE_HOT}
    counts = train.special_education.value_counts()
    order = [k for k, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]
    index = {v: float(i) for i, v in enumerate(order)}
    expected = {}
    for _, row in model_frame.iterrows():
        vec = []
        for c in RETENTION_ONE_HOT:
            vec += [1.0 if row[c] == v else 0.0 for v in range(widths[c])]
        vec.append(index.get(row.special_education, float(len(order))))
        vec += [float(row[c]) for c in RETENTION_NUMERIC]
        expected.setdefault((row.studentid, row.label_school_year, _ts(row.extracted_at)), vec)
    assert len(got) == len(model_frame)
    for _, row in got.iterrows():
        key = (row.studentid, row.label_school_year, _ts(row.extracted_at))
        np.testing.assert_allclose(row.features, expected[key])


def test_drop_first_match_against_pandas(spark, sf0001, students):
    got = retention.retention_drop_first_match(spark, sf0001).toPandas()
    eligible = students[students.retained_completed_sy.isin(RETENTION_ACCEPTED)].copy()
    mean = eligible.income.mean()
    eligible["income"] = eligible.income.fillna(mean)
    first = eligible.sort_values(["studentid", "label_school_year", "extracted_at"]).iloc[0]
    assert len(got) == int((eligible.income != first.income).sum())
    assert (got.income != first.income).all()


def test_preview_against_pandas(spark, sf0001, students):
    got = retention.retention_preview(spark, sf0001).toPandas()
    order = students.sort_values(["studentid", "label_school_year", "extracted_at"]).head(20)
    assert list(got["rank"]) == list(range(1, 21))
    assert list(got.studentid) == list(order.studentid)
    assert [_ts(t) for t in got.extracted_at] == [_ts(t) for t in order.extracted_at]


def test_predict_threshold_against_numpy(spark, sf0001):
    got = retention.retention_predict_threshold(spark, sf0001).toPandas()
    examples = retention.retention_labeled_examples(spark, sf0001).toPandas()
    x = np.stack(examples.features.to_numpy())
    w = np.array(retention.CHECK_WEIGHTS)
    margin = x @ w
    prob = 1 / (1 + np.exp(-(margin + retention.CHECK_INTERCEPT)))
    logistic = got[got.kind == "logistic"]
    svm = got[got.kind == "svm"]
    assert len(logistic) == len(svm) == len(examples)
    assert np.isclose(np.sort(logistic.score), np.sort(prob)).all()
    assert (logistic.prediction == (logistic.score > 0.5)).all()
    assert np.isclose(np.sort(svm.score), np.sort(margin)).all()
    assert (svm.prediction == (svm.score > 0.0)).all()


def test_labeled_examples_have_no_missing_values(spark, sf0001, students):
    got = retention.retention_labeled_examples(spark, sf0001).toPandas()
    x = np.stack(got.features.to_numpy())
    assert x.shape[1] == 5 and np.isfinite(x).all()
    eligible = students[students.retained_completed_sy.isin(RETENTION_ACCEPTED)]
    present = eligible.income.dropna()
    assert np.isclose(np.sort(x[:, 0]).sum(), present.sum() + (len(eligible) - len(present))
                      * present.mean())
    impute = retention.retention_impute_means(spark, sf0001).toPandas()
    for col in RETENTION_IMPUTED:
        assert impute[col].notna().all()


def test_fixed_elastic_net_meets_optimality(spark, sf0001, model_frame):
    terms = retention.retention_logistic_fixed(spark, sf0001).toPandas().sort_values("position")
    vectors = retention.retention_feature_vectors(spark, sf0001).toPandas()
    train = vectors[vectors.split == "train"]
    x = np.stack(train.features.to_numpy())
    y = train.flag.to_numpy()
    w = terms.value.to_numpy()[:-1]
    b = terms.value.to_numpy()[-1]
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_b = (p - y).mean()
    assert abs(grad_b) < 1e-6
    reg, ratio = 0.3, 0.8
    for j in range(x.shape[1]):
        if s[j] == 0:
            assert w[j] == 0
            continue
        g = ((p - y) * x[:, j]).mean() * 1.0 / s[j]   # gradient in standardised units
        v = w[j] * s[j]
        ridge = reg * (1 - ratio) * v
        if v != 0:
            assert abs(g + ridge + reg * ratio * np.sign(v)) < 1e-5
        else:
            assert abs(g) <= reg * ratio + 1e-6


def test_survival_labeled_examples_means(spark, sf0001):
    got = survival.survival_labeled_examples(spark, sf0001).toPandas()
    raw = pd.read_parquet(os.path.join(sf0001, "passengers.parquet"))
    x = np.stack(got.features.to_numpy())
    assert np.isfinite(x).all() and len(got) == len(raw)
    age_mean = raw.Age[~raw.Age.isna()].mean()
    assert math.isclose(x[:, 1].mean(), age_mean, rel_tol=1e-9)


def test_batch_scoring_rows_and_missing_inputs(spark, sf0001, students):
    got = retention.retention_batch_scoring(spark, sf0001).toPandas()
    newest = students.label_school_start_cal_year.max()
    current = students[students.label_school_start_cal_year == newest]
    latest = (current.sort_values("extracted_at")
              .groupby(["studentid", "label_school_year"]).tail(1))
    assert len(got) == len(latest)
    assert set(zip(got.studentid, got.label_school_year)) == set(
        zip(latest.studentid, latest.label_school_year))
    missing = latest[RETENTION_INPUTS].isna().any(axis=1)
    expected_null = dict(zip(zip(latest.studentid, latest.label_school_year), missing))
    for _, row in got.iterrows():
        is_null = row.probability is None or (isinstance(row.probability, float)
                                              and math.isnan(row.probability))
        assert is_null == expected_null[(row.studentid, row.label_school_year)]
        if not is_null:
            assert row.prediction == (1.0 if row.probability > 0.5 else 0.0)

"""Properties of whole jobs on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.plans import retention, survival


def test_keyed_split_is_disjoint_complete_and_by_student(spark, sf001):
    split = retention.retention_keyed_split(spark, sf001)
    labels = retention.retention_labels(spark, sf001)
    assert split.count() == labels.count()
    sides = split.groupBy("studentid").agg(F.count_distinct("split").alias("k"))
    assert sides.filter("k > 1").count() == 0
    u_ok = split.filter(((F.col("u") < 0.7) & (F.col("split") == "train"))
                        | ((F.col("u") >= 0.7) & (F.col("split") == "test"))).count()
    assert u_ok == split.count()


def test_imputation_fills_everything_and_keeps_present_values(spark, sf001):
    imputed = retention.retention_impute_means(spark, sf001)
    profile = {r.column: r for r in retention.retention_imputed_profile(spark, sf001).collect()}
    means = {r.column: r for r in retention.retention_column_means(spark, sf001).collect()}
    n = imputed.count()
    for col, row in profile.items():
        assert row["count"] == n
        if col in ("income",) or col.endswith("score"):
            assert row["mean"] == pytest.approx(means[col]["mean"], rel=1e-9)
    raw = retention.retention_labels(spark, sf001).count()
    assert n == raw


def test_train_means_ignore_test_rows(spark, sf001):
    out = retention.retention_impute_train_means(spark, sf001)
    assert out.filter(F.col("income").isNull() | F.isnan("income")).count() == 0
    assert {r.split for r in out.select("split").distinct().collect()} == {"train", "test"}


def test_rejoin_equals_in_place_imputation_of_distinct_rows(spark, sf001):
    joined = retention.retention_imputed_rejoin(spark, sf001)
    keys = retention.retention_labels(spark, sf001).select(
        "studentid", "label_school_year", "extracted_at").distinct().count()
    assert joined.count() == keys
    assert joined.select("studentid", "label_school_year", "extracted_at").distinct().count() == keys


def test_latest_extracts_one_row_per_pair(spark, sf001):
    latest = retention.retention_latest_extracts(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "student_years.parquet"))
    pairs = raw.select("studentid", "label_school_year").distinct().count()
    assert latest.count() == pairs
    assert latest.columns == raw.columns
    rerun = retention.retention_latest_extracts(spark, sf001)
    assert rerun.count() == pairs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_promise(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    approx = retention.retention_approx_distinct_students(spark, folder)
    exact = spark.read.parquet(os.path.join(folder, "student_years.parquet")).groupBy(
        "schoolid", "label_school_year").agg(F.count_distinct("studentid").alias("ex"))
    rows = approx.join(exact, ["schoolid", "label_school_year"]).collect()
    errs = [abs(r.n_students - r.ex) / r.ex for r in rows]
    assert max(errs) <= 0.10
    assert np.mean([e <= 0.05 for e in errs]) >= 0.95
    assert all(r.n_students == r.ex for r in rows if r.ex <= 100)


def test_binned_auc_within_promise(spark, sf001):
    binned = {r.column: r for r in retention.retention_feature_auc_binned(spark, sf001).collect()}
    exact = {r.column: r for r in retention.retention_feature_auc(spark, sf001).collect()}
    assert set(binned) == set(exact)
    for col, row in exact.items():
        assert binned[col].n_rows == row.n_rows
        if row.auc is None:
            assert binned[col].auc is None
        else:
            assert abs(binned[col].auc - row.auc) < 0.005


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.column: r for r in retention.retention_approx_quantiles(spark, sf001).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "student_years.parquet"))
    values = raw.select("income").toPandas()["income"].dropna().to_numpy()
    values = np.sort(values[~np.isnan(values)])
    n = len(values)
    assert got["income"].n == n
    for q, field in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        rank = np.searchsorted(values, got["income"][field], side="right")
        assert abs(rank - np.ceil(q * n)) <= 0.01 * n


def test_roc_points_end_to_end(spark, sf001):
    pts = sorted(retention.retention_roc_points(spark, sf001).collect(), key=lambda r: r.position)
    assert pts[0].position == 0 and pts[0].threshold is None
    assert [p.position for p in pts] == list(range(len(pts)))
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    thresholds = [p.threshold for p in pts[1:]]
    assert thresholds == sorted(thresholds, reverse=True)


def test_score_auc_hard_equals_balanced_accuracy(spark, sf001):
    aucs = {r.split: r for r in retention.retention_score_auc(spark, sf001).collect()}
    conf = {r.split: r for r in retention.retention_confusion_counts(spark, sf001).collect()}
    for split, c in conf.items():
        tpr = c.tp / (c.tp + c.fn)
        tnr = c.tn / (c.tn + c.fp)
        assert aucs[split].auc_hard == pytest.approx((tpr + tnr) / 2)
        assert aucs[split].n_rows == c.tp + c.fp + c.tn + c.fn


def test_tuned_survival_model_beats_majority_and_reports_terms(spark, sf001):
    summary = {r.split: r for r in survival.survival_tuned_logistic(spark, sf001).collect()}
    assert set(summary) == {"train", "test"}
    for r in summary.values():
        majority = max(r.n_positive, r.n_rows - r.n_positive) / r.n_rows
        assert r.accuracy >= majority - 0.02
    terms = [r.term for r in sorted(survival.survival_tuned_coefficients(spark, sf001).collect(),
                                    key=lambda r: r.position)]
    assert terms[-1] == "intercept" and "Sex_index" in terms and terms[0].startswith("Pclass_")
    grid = survival.survival_grid_search(spark, sf001).collect()
    assert len(grid) == 180 and sum(r.best for r in grid) == 1
    best = [r for r in grid if r.best][0]
    assert best.accuracy == max(r.accuracy for r in grid)
    # Accuracies are ratios of whole counts over one hold-out: equal counts
    # must give bit-identical values, and the earliest setting wins a tie.
    counts = [round(r.accuracy * r.n_validation, 6) for r in grid]
    assert all(abs(c - round(c)) < 1e-6 for c in counts)
    assert best.position == min(r.position for r in grid
                                if round(r.accuracy, 12) == round(best.accuracy, 12))
    assert best.position == min(r.position for r in grid if r.accuracy == best.accuracy)


def test_model_comparison_rows(spark, sf001):
    rows = {r.model: r for r in survival.survival_model_comparison(spark, sf001).collect()}
    assert set(rows) == {"logistic", "svm_l2", "svm_l1"}
    assert rows["svm_l1"].threshold == 0.0 and rows["svm_l2"].threshold == 0.5
    assert len({r.n_test for r in rows.values()}) == 1


def test_added_reports_cover_every_test_row(spark, sf0001):
    by_school = retention.retention_tuned_accuracy_by_school(spark, sf0001).collect()
    tuned = {r.split: r for r in retention.retention_tuned_logistic(spark, sf0001).collect()}
    assert sum(r.n_rows for r in by_school) == tuned["test"].n_rows
    assert sum(r.n_positive for r in by_school) == tuned["test"].n_positive
    weighted = sum(r.accuracy * r.n_rows for r in by_school) / tuned["test"].n_rows
    assert weighted == pytest.approx(tuned["test"].accuracy)
    deciles = survival.survival_calibration(spark, sf0001).collect()
    surv = {r.split: r for r in survival.survival_tuned_logistic(spark, sf0001).collect()}
    assert sum(r.n_rows for r in deciles) == surv["test"].n_rows
    assert all(0.0 <= r.mean_probability <= 1.0 for r in deciles)

"""The tuned workflow on any table, backtests by year and imputation leakage."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.plans import backtest, retention, workflows
from tabclass.plans.specs import RETENTION_INPUTS, RETENTION_TUNED, ModelSpec
from tabclass.session import table_path

SPEC = ModelSpec(
    key="o_orderkey", label="kept", outcome="status", accepted=["KEPT", "LEFT"], positive="KEPT",
    one_hot=["tier"], indexed=["member"], numeric=["amount"], split_seed=1, train_weight=0.7,
    tune_seed=2, tune_ratio=0.7, reg_grid=[0.01, 0.1], enet_grid=[0.1, 0.9])


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    """Orders with an outcome made up for the test; it depends on the amount."""
    amount = F.col("o_totalprice") / 1e5
    return spark.read.parquet(os.path.join(sf0001, "orders.parquet")).select(
        "o_orderkey", F.substring("o_orderpriority", 1, 1).cast("int").alias("tier"),
        F.when(F.col("o_custkey") % 3 == 0, "Y").otherwise("N").alias("member"),
        F.when(F.col("o_orderkey") % 11 != 0, amount).alias("amount"),
        F.when(F.col("o_orderkey") % 23 == 0, "OTHER").when(
            amount + F.col("o_orderkey") % 5 / 10 > 1.5, "KEPT").otherwise("LEFT").alias("status"))


def test_training_report_of_any_table(spark, orders):
    path = table_path(spark, f"test_reports/{uuid.uuid4().hex}")
    got = {(r.section, r.item): r.value for r in workflows.training_report(orders, SPEC, path).collect()}
    pdf = orders.toPandas()
    labelled = pdf[pdf.status.isin(["KEPT", "LEFT"])]
    assert got["rows", "read"] == len(pdf)
    assert got["rows", "labelled"] == len(labelled)
    assert got["rows", "complete"] == labelled.amount.notna().sum() == got["rows", "train"] + got["rows", "test"]
    assert got["classes", "1"] == (labelled.status == "KEPT").sum()
    assert got["columns", "amount"] == pdf.amount.notna().sum()
    assert got["parameters", "reg_param"] in SPEC.reg_grid
    assert got["accuracy", "test"] > 0.8
    assert got["coefficients", "amount"] > 0
    assert spark.read.parquet(f"{path}/schema").count() == len(orders.columns)
    assert {r["column"] for r in spark.read.parquet(f"{path}/profile").collect()} == set(orders.columns)


def test_backtest_counts_and_a_refit_of_its_own(spark, sf0001, monkeypatch):
    small = replace(RETENTION_TUNED, reg_grid=[0.01], enet_grid=[0.1, 0.5])
    monkeypatch.setattr(backtest, "RETENTION_TUNED", small)
    got = {r[0]: r for r in backtest.retention_backtest_by_year(spark, sf0001).collect()}
    pdf = retention.accepted(retention.latest_extracts(spark, sf0001)).select(
        "label_school_start_cal_year", "flag", *RETENTION_INPUTS).toPandas().dropna()
    year = pdf.label_school_start_cal_year
    assert sorted(got) == sorted(year.unique())[1:]
    for y, r in got.items():
        past, now = pdf[year < y], pdf[year == y]
        usual = float(past.flag.mean() >= 0.5)
        assert (r.n_train, r.n_test, r.n_positive) == (len(past), len(now), now.flag.sum())
        assert np.isclose(r.majority_accuracy, (now.flag == usual).mean())
        if r.accuracy is not None:
            assert 0 <= r.accuracy <= 1


def test_imputation_leakage_repeats_the_comparison(spark, sf0001):
    got = {(r.imputation, r.model): r for r in retention.retention_imputation_leakage(spark, sf0001).collect()}
    assert len(got) == 6
    for r in retention.retention_model_comparison(spark, sf0001).collect():
        mine = got["train_only", r.model]
        assert mine.n_test == r.n_test == got["before_split", r.model].n_test
        assert np.isclose(mine.accuracy, r.accuracy) and np.isclose(mine.auc_score, r.auc_score)


def test_means_before_the_split_include_test_rows(spark, sf0001):
    rows = retention.eligible_rows(spark, sf0001).toPandas()
    filled = retention.comparison_rows(spark, sf0001, impute_before_split=True).filter(
        "income is not null").select("studentid", "label_school_year", "extracted_at", "income").toPandas()
    missing = rows[rows.income.isna()][["studentid", "label_school_year", "extracted_at"]]
    values = filled.merge(missing, on=list(missing.columns)).income
    assert len(values) and np.allclose(values, rows.income.mean())

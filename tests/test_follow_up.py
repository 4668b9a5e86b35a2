"""Risk lists, confident predictions, cohorts and cross-validation against plain Python."""

from __future__ import annotations

import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.operators.conformal import doubt_limits
from tabclass.operators.splitting import with_class_ranks
from tabclass.operators.tuning import cross_validated_search, fit_encoded
from tabclass.plans import follow_up, retention, survival
from tabclass.plans.specs import RETENTION_TUNED, SURVIVAL_TUNED


@pytest.fixture(autouse=True)
def small_grids(monkeypatch):
    small = replace(RETENTION_TUNED, reg_grid=[0.01], enet_grid=[0.1, 0.5])
    monkeypatch.setattr(follow_up, "RETENTION_TUNED", small)
    monkeypatch.setattr(retention, "RETENTION_TUNED", small)
    monkeypatch.setattr(survival, "SURVIVAL_TUNED", replace(SURVIVAL_TUNED, reg_grid=[0.01, 0.1], enet_grid=[0.1]))


def test_limits_are_the_kth_doubt(spark):
    rng = np.random.default_rng(3)
    rows = [(float(p), float(y)) for p, y in zip(np.round(rng.random(300), 2), rng.random(300) < 0.8)]
    got = doubt_limits(spark.createDataFrame(rows, "p double, y double").repartition(4), "p", "y", Fraction(9, 10))
    for y in (1.0, 0.0):
        doubts = sorted(1 - p if y else p for p, own in rows if own == y)
        assert got[y] == (len(doubts), doubts[math.ceil(0.9 * (len(doubts) + 1)) - 1])
    few = doubt_limits(spark.createDataFrame(rows[:5], "p double, y double").filter("y = 1"), "p", "y", Fraction(9, 10))
    assert few[1.0][1] == few[0.0][1] == math.inf


def test_every_class_is_split_to_the_row(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 7 == 0).cast("double").alias("y"))
    got = [with_class_ranks(rows.repartition(n), "y", "id", 1).toPandas().sort_values("id") for n in (1, 5)]
    assert (got[0].class_rank.to_numpy() == got[1].class_rank.to_numpy()).all()
    for y, own in got[0].groupby("y"):
        assert sorted(own.class_rank) == list(range(len(own))) and (own.class_rows == len(own)).all()


def test_cross_validation_equals_separate_fits(spark, sf001):
    rows = survival.model_rows(spark, sf001).withColumn("fold", (F.col("PassengerId") % 3).cast("int")).cache()
    columns = (survival.SURVIVAL_ONE_HOT, survival.SURVIVAL_INDEXED, survival.SURVIVAL_NUMERIC)
    got = cross_validated_search(rows, "fold", 3, "label", *columns, [(0.01, 0.1), (0.1, 0.9)])
    for fold in range(3):
        model = fit_encoded(rows.filter(F.col("fold") != fold), *columns, "label", 0.1, 0.9)
        held_out = rows.filter(F.col("fold") == fold)
        hits = held_out.filter((model.margin() > 0).cast("double") == F.col("label")).count()
        assert (got.fold_rows[fold], got.correct[fold][1]) == (held_out.count(), hits)
    rows.unpersist()
    report = {r.part: r for r in survival.survival_cross_validation(spark, sf001).collect()}
    assert list(report) == ["fold_0", "fold_1", "fold_2", "train", "test"]
    assert sum(report[f"fold_{i}"].n_rows for i in range(3)) == report["train"].n_rows
    assert max(report[f"fold_{i}"].n_positive for i in range(3)) - min(report[f"fold_{i}"].n_positive for i in range(3)) <= 1


def test_intervention_list(spark, sf0001, tmp_path):
    got = follow_up.retention_intervention_list(spark, sf0001, f"{tmp_path}/list").toPandas()
    scored = retention.retention_batch_scoring(spark, sf0001).toPandas()
    both = got.merge(scored, on=["studentid", "label_school_year"])
    assert len(both) == len(got) == len(scored) and got.risk.notna().any()
    assert np.allclose(both.risk, 1 - both.probability, equal_nan=True)
    for _, own in got.groupby("schoolid"):
        for r in own.itertuples():
            assert (np.isnan(r.risk_rank) and r.reasons is None) if np.isnan(r.risk) else r.risk_rank == 1 + (own.risk > r.risk).sum()


def test_confident_predictions(spark, sf001, tmp_path):
    got = follow_up.retention_confident_predictions(spark, sf001, f"{tmp_path}/r").collect()
    limits = {r.flag: r.doubt_limit for r in spark.read.parquet(f"{tmp_path}/r/limits").collect()}
    for r in got:
        if r.probability is None:
            assert r.may_stay is None and r.may_withdraw is None
        else:
            assert (r.may_stay, r.may_withdraw) == (1 - r.probability <= limits[1.0], r.probability <= limits[0.0])
    assert all(0.8 < r.kept_share <= 1 for r in spark.read.parquet(f"{tmp_path}/r/coverage").collect())


def test_error_slices_job(spark, sf0001):
    got = follow_up.retention_error_slices(spark, sf0001)
    assert got.columns == [*follow_up.SLICE_ATTRIBUTES, "n_rows", "n_errors", "error_rate", "excess"]
    by_grade = [r for r in got.collect() if r.gradelevel is not None and [x is not None for x in r[:6]].count(True) == 1]
    assert by_grade and all(0 <= r.n_errors <= r.n_rows for r in by_grade)


def test_years_enrolled(spark, sf0001):
    rows = retention.accepted(retention.latest_extracts(spark, sf0001)).select("studentid", "label_school_start_cal_year", "flag").collect()
    students: dict = {}
    for student, year, flag in rows:
        students.setdefault(student, {}).setdefault(year, []).append(flag)
    want: dict = {}
    for years in students.values():
        for year in sorted(years):
            left = min(years[year]) == 0
            n, gone = want.get((min(years), year - min(years)), (0, 0))
            want[min(years), year - min(years)] = n + 1, gone + left
            if left:
                break
    got = {(r.start_year, r.years_enrolled): r for r in follow_up.retention_by_years_enrolled(spark, sf0001).collect()}
    assert {k: (r.n_students, r.n_withdrawn) for k, r in got.items()} == want
    for (start, years), r in got.items():
        assert r.retained_share == pytest.approx(math.prod(1 - g / n for (s, y), (n, g) in want.items() if s == start and y <= years))

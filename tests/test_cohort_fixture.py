"""A learnable cohort derived from the orders table, with known model results.

The cohort has missing values and a noisy outcome that depends on tier,
amount and score. Its figures were computed independently: the split sizes,
the weights of each trainer, and the test accuracy and AUCs of the
unpenalised model.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabclass.operators import metrics
from tabclass.operators.logistic import fit_logistic_grid
from tabclass.operators.splitting import with_keyed_split
from tabclass.operators.svm import SvmConfig, fit_svms

COHORT_SQL = """
SELECT o_orderkey AS id,
  CAST(substr(o_orderpriority, 1, 1) AS INT) AS tier,
  CASE WHEN o_custkey % 3 = 0 THEN 'Y' ELSE 'N' END AS member,
  CASE WHEN o_orderkey % 7 <> 0 THEN CAST(o_custkey % 6 + 1 AS INT) END AS household,
  CASE WHEN o_orderkey % 11 <> 0 THEN o_totalprice / 1e5 END AS amount,
  (o_orderkey * 37 % 101) / 1e2 AS score,
  CASE WHEN o_orderkey % 29 = 0 THEN NULL
       WHEN o_orderkey % 23 = 0 THEN 'OTHER'
       WHEN o_totalprice / 1e5 - CAST(substr(o_orderpriority, 1, 1) AS INT) / 2e0
            + (o_orderkey * 37 % 101) / 5e1 + (o_orderkey * 7919 % 1009) / 25e1 > 35e-1
         THEN 'KEPT'
       WHEN o_orderkey % 2 = 0 THEN 'LEFT_EARLY'
       ELSE 'LEFT_LATE' END AS status
FROM orders
"""

FEATURES = ["tier", "amount", "score"]


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    spark.read.parquet(os.path.join(sf001, "orders.parquet")).createOrReplaceTempView("orders")
    rows = (spark.sql(COHORT_SQL)
            .filter(F.col("status").isin("KEPT", "LEFT_EARLY", "LEFT_LATE"))
            .withColumn("y", F.when(F.col("status") == "KEPT", 1.0).otherwise(0.0))
            .filter(F.col("household").isNotNull() & F.col("amount").isNotNull())
            .withColumn("tier", F.col("tier").cast("double")))
    return with_keyed_split(rows, "id", 1, 0.7).cache()


def test_split_sizes(cohort):
    counts = {r.split: (r.n, r.p) for r in cohort.groupBy("split").agg(
        F.count("*").alias("n"), F.sum("y").alias("p")).collect()}
    assert counts["train"] == (7573, 4495)
    assert counts["test"] == (3221, 1908)


def test_logistic_weights_and_metrics(cohort):
    train = cohort.filter("split = 'train'")
    fit = fit_logistic_grid(train, FEATURES, "y", [(0.0, 0.0), (0.05, 0.5)])
    plain, penalised = fit.models
    assert [round(w, 4) for w in plain.coefficients] == [-0.7457, 1.4305, 3.0158]
    assert round(plain.intercept, 4) == -2.1185
    assert [round(w, 4) for w in penalised.coefficients] == [-0.3748, 0.8493, 1.4208]
    assert round(penalised.intercept, 4) == -1.1933
    test = cohort.filter("split = 'test'").select(
        "y", plain.probability([F.col(c) for c in FEATURES]).alias("p"))
    test = test.withColumn("pred", metrics.predicted(F.col("p"), 0.5))
    assert round(metrics.accuracy(test, "y", "pred").collect()[0].accuracy, 4) == 0.7966
    assert round(metrics.roc_auc(test, "y", "pred").collect()[0].auc, 4) == 0.7887
    assert round(metrics.roc_auc(test, "y", "p").collect()[0].auc, 4) == 0.8938


def test_svm_weights(cohort):
    train = cohort.filter("split = 'train'")
    l2, l1 = fit_svms(train, FEATURES, "y", [SvmConfig("l2", 0.01), SvmConfig("l1", 0.05)])
    assert [round(w, 4) for w in l2.coefficients] == [-0.5900, 0.8396, 0.4826]
    assert l2.iterations == 100
    assert [round(w, 4) for w in l1.coefficients] == [-0.4603, 0.7495, 0.0]
    assert l1.iterations == 47

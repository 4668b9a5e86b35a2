"""Testing the retention model the way it is used: trained on the past only."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit
from tabclass.operators import cleaning, metrics
from tabclass.operators.dedup import latest_per_key
from tabclass.plans.specs import RETENTION_KEY, RETENTION_TUNED
from tabclass.plans.workflows import labelled_rows, tune
from tabclass.sources.tables import student_years

YEAR = "label_school_start_cal_year"


def retention_backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and AUC on each school year of a model tuned on all earlier years.

    Uses the latest extract of each student and year. ``majority_accuracy`` is
    that of always predicting the earlier years' more frequent outcome.
    Accuracy and AUC are null where the earlier years cannot train and validate
    a model. The driver handles one row per school year.
    """
    spec = RETENTION_TUNED
    # Only the columns in use are shuffled to find the latest extracts.
    used = dict.fromkeys([*RETENTION_KEY, "extracted_at", YEAR, spec.outcome, *spec.inputs])
    latest = latest_per_key(student_years(spark, folder).select(*used), RETENTION_KEY, "extracted_at")
    rows = cleaning.complete_cases(labelled_rows(latest, spec), spec.inputs, nan_is_missing=True)
    rows = rows.select(YEAR, spec.key, spec.label, *spec.inputs).persist(StorageLevel.MEMORY_AND_DISK)
    fits, positive = keyed_unit(spec.tune_seed, spec.key) < F.lit(spec.tune_ratio), F.col(spec.label) == 1.0
    years = rows.groupBy(YEAR).agg(
        F.count("*").alias("n"), F.count_if(positive).alias("p"), F.count_if(fits).alias("fit_n"),
        F.count_if(fits & positive).alias("fit_p")).orderBy(YEAR).collect()

    report, tested = [], []
    for i, now in enumerate(years[1:], 1):
        n, p, fit_n, fit_p = (sum(y[c] for y in years[:i]) for c in ("n", "p", "fit_n", "fit_p"))
        usual = now["p"] if 2 * p >= n else now["n"] - now["p"]
        report.append((now[YEAR], n, now["n"], now["p"], usual / now["n"]))
        if 0 < fit_p < fit_n < n:
            model = tune(rows.filter(F.col(YEAR) < now[YEAR]), spec).refit
            tested.append(rows.filter(F.col(YEAR) == now[YEAR]).select(
                YEAR, spec.label, model.probability().alias("probability"),
                metrics.predicted(model.margin(), 0.0).alias("prediction")))

    measures = {}
    if tested:
        scored = tested[0]
        for part in tested[1:]:
            scored = scored.unionAll(part)
        hits = metrics.accuracy(scored, spec.label, "prediction", [YEAR]).select(YEAR, "accuracy")
        aucs = metrics.roc_auc(scored, spec.label, "probability", [YEAR]).select(YEAR, "auc")
        measures = {r[YEAR]: (r["accuracy"], r["auc"]) for r in hits.join(aucs, YEAR).collect()}
    rows.unpersist()
    return spark.createDataFrame(
        [(year, n, n_test, n_positive, measures.get(year, (None, None))[0], usual, measures.get(year, (None, None))[1])
         for year, n, n_test, n_positive, usual in report],
        f"{YEAR} int, n_train bigint, n_test bigint, n_positive bigint, accuracy double, "
        "majority_accuracy double, auc double")

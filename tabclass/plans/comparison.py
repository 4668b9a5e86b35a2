"""Comparing three linear classifiers on any table.

A :class:`ComparisonSpec` says which column is the key, which outcomes count and
which columns are features. Unpenalised logistic regression and linear support
vector machines with an L2 and an L1 penalty are fitted on the training rows and
tested on the others: accuracy, AUCs with their confidence intervals, and a test of
every difference.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import cleaning, metrics
from tabclass.operators.auc_tests import AucComparison, compare_aucs
from tabclass.operators.logistic import LinearModel, fit_logistic_grid
from tabclass.operators.splitting import with_keyed_split
from tabclass.operators.svm import SvmConfig, fit_svms
from tabclass.plans.reports import new_reports_path, write_reports
from tabclass.plans.specs import (
    RETENTION_ACCEPTED,
    RETENTION_LINEAR_FEATURES,
    RETENTION_POSITIVE,
    SURVIVAL_IMPUTED,
    SURVIVAL_LABEL,
    SURVIVAL_LINEAR_FEATURES,
)
from tabclass.plans.workflows import labelled_rows
from tabclass.session import spread
from tabclass.sources.tables import passengers, student_years

MODELS = ("logistic", "svm_l2", "svm_l1")
METRICS = "model string, threshold double, n_test bigint, accuracy double, auc_hard double, auc_score double"
PAIRS = ("model_1 string, model_2 string, auc_1 double, low_1 double, high_1 double, auc_2 double, low_2 double, "
         "high_2 double, p_value double")


@dataclass(frozen=True)
class ComparisonSpec:
    """What the comparison needs to know about its table.

    Rows count when ``outcome`` is one of ``accepted``; the label is 1.0 for
    ``positive``. Missing values of the ``imputed`` features become training
    means. A model predicts 1.0 above its threshold: logistic regression on the
    probability, the others on the margin.
    """

    key: str
    outcome: str
    accepted: list
    positive: str | int
    features: list[str]
    imputed: list[str]
    label: str = "label"
    split_seed: int = 11
    train_weight: float = 0.7
    thresholds: dict[str, float] = field(default_factory=lambda: {"logistic": 0.5, "svm_l2": 0.5, "svm_l1": 0.0})
    penalties: dict[str, float] = field(default_factory=lambda: {"l2": 0.01, "l1": 0.05})


RETENTION_COMPARISON = ComparisonSpec(
    key="studentid", label="flag", outcome="retained_completed_sy", accepted=RETENTION_ACCEPTED,
    positive=RETENTION_POSITIVE, features=RETENTION_LINEAR_FEATURES, imputed=RETENTION_LINEAR_FEATURES)
SURVIVAL_COMPARISON = ComparisonSpec(
    key="PassengerId", outcome=SURVIVAL_LABEL, accepted=[0, 1], positive=1, features=SURVIVAL_LINEAR_FEATURES,
    imputed=SURVIVAL_IMPUTED)


@dataclass
class Comparison:
    """The fitted models, their test metrics as rows of ``METRICS``, and their AUCs compared."""

    models: dict[str, LinearModel]
    metrics: list[tuple]
    aucs: AucComparison

    def pairs(self) -> list[tuple]:
        """Rows of ``PAIRS``, models in the order of ``MODELS``."""
        return [(a, b, self.aucs.aucs[a], *self.aucs.interval(a), self.aucs.aucs[b], *self.aucs.interval(b),
                 self.aucs.p_value(a, b)) for a, b in combinations(MODELS, 2)]


def comparison_rows(df: DataFrame, spec: ComparisonSpec, impute_before_split: bool = False) -> DataFrame:
    """Labelled rows with their ``split`` and imputed features. Means come from
    training rows, or from all rows with ``impute_before_split``."""
    rows = with_keyed_split(labelled_rows(df, spec), spec.key, spec.split_seed, spec.train_weight)
    known = rows if impute_before_split else rows.filter(F.col("split") == "train")
    return cleaning.fill_with_means(rows, cleaning.fit_means(known, spec.imputed))


def scored_rows(test: DataFrame, models: dict[str, LinearModel], spec: ComparisonSpec) -> DataFrame:
    """Each test row once per model: (model, key, label, score, prediction)."""
    features = [F.col(c).cast("double") for c in spec.features]
    scores = []
    for name, model in models.items():
        score = model.probability(features) if model.kind == "logistic" else model.margin(features)
        scores.append(F.struct(F.lit(name).alias("model"), score.alias("score"),
                               metrics.predicted(score, spec.thresholds[name]).alias("prediction")))
    return test.select(F.col(spec.key).alias("key"), F.col(spec.label).alias("label"), F.inline(F.array(*scores)))


def compare_classifiers(df: DataFrame, spec: ComparisonSpec, reports_path: str | None = None,
                        impute_before_split: bool = False) -> Comparison:
    """Fit the three models on the training rows of ``df`` and test them on the others.

    The models' weights and metrics are also written as tables ``weights`` and
    ``metrics`` under ``reports_path`` when it is given; it must be new. No cache is
    left behind.
    """
    spark = df.sparkSession
    rows = comparison_rows(df, spec, impute_before_split).select("split", spec.key, spec.label, *spec.features)
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    scored = None
    try:
        train = rows.filter(F.col("split") == "train")
        logistic = fit_logistic_grid(train, spec.features, spec.label, [(0.0, 0.0)], tol=1e-12, persist=False).models[0]
        machines = fit_svms(train, spec.features, spec.label, [SvmConfig(p, reg) for p, reg in spec.penalties.items()])
        models = {"logistic": logistic} | {f"svm_{p}": m for p, m in zip(spec.penalties, machines)}
        scored = scored_rows(rows.filter(F.col("split") == "test"), models, spec).persist(StorageLevel.MEMORY_AND_DISK)
        aucs = compare_aucs(scored, MODELS)
        counts = {r["model"]: r for r in metrics.confusion_counts(scored, "label", "prediction", ["model"]).collect()}
        measured = [(m, spec.thresholds[m], *held_out_metrics(counts.get(m)), aucs.aucs[m]) for m in MODELS]
    finally:
        rows.unpersist()
        if scored is not None:
            scored.unpersist()
    if reports_path:
        weights = [(m, *term) for m in MODELS for term in models[m].terms(with_intercept=m == "logistic")]
        write_reports({
            "weights": spark.createDataFrame(weights, "model string, position int, term string, weight double"),
            "metrics": spark.createDataFrame(measured, METRICS)}, reports_path)
    return Comparison(models, measured, aucs)


def held_out_metrics(counts) -> tuple[int, float | None, float | None]:
    """Test rows, accuracy and the AUC of the 0/1 predictions, which is the mean of
    the shares of positives and of negatives predicted rightly."""
    if counts is None:
        return 0, None, None
    positives, negatives = counts["tp"] + counts["fn"], counts["tn"] + counts["fp"]
    hard = (counts["tp"] / positives + counts["tn"] / negatives) / 2 if positives and negatives else None
    return positives + negatives, counts["accuracy"], hard


def outcome_model_comparison(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """AUCs of the three models with 95% intervals and a test of every difference, for
    student retention and for passenger survival.

    A student's rows vary together, so they count as one cluster. Weights and
    metrics of all models are written as tables under ``reports_path``.
    """
    path = reports_path or new_reports_path(spark, "outcome_comparison")
    rows = [(name, *pair) for name, table, spec in (("retention", student_years, RETENTION_COMPARISON),
                                                    ("survival", passengers, SURVIVAL_COMPARISON))
            for pair in compare_classifiers(table(spark, folder), spec, f"{path}/{name}").pairs()]
    return spark.createDataFrame(rows, f"dataset string, {PAIRS}")

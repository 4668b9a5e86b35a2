"""The tuned classifier as a workflow for any table.

A :class:`~tabclass.plans.specs.ModelSpec` says which column is the key, which
outcomes count, which columns are inputs and how rows are split and settings
searched. The retention and survival jobs are this workflow with their own specs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import cleaning, profiling
from tabclass.operators.splitting import with_keyed_split
from tabclass.operators.tuning import GridResult, grid, holdout_search, stored_holdout_search
from tabclass.plans.csv_loads import passenger_csv_load, retention_csv_load
from tabclass.plans.reports import new_reports_path, tuned_summary, write_reports
from tabclass.plans.specs import RETENTION_TUNED, SURVIVAL_TUNED, ModelSpec
from tabclass.session import spread
from tabclass.sources.csv_files import schema_report


def labelled_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows with a key and an accepted outcome, with the 0/1 label."""
    rows = cleaning.filter_values(df.filter(F.col(spec.key).isNotNull()), spec.outcome, spec.accepted)
    return rows.withColumn(spec.label, (F.col(spec.outcome) == F.lit(spec.positive)).cast("double"))


def model_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Labelled rows with every input present and not NaN, and their ``split``."""
    rows = cleaning.complete_cases(labelled_rows(df, spec), spec.inputs, nan_is_missing=True)
    return with_keyed_split(rows, spec.key, spec.split_seed, spec.train_weight)


def tune(train: DataFrame, spec: ModelSpec, saved_model: str | None = None) -> GridResult:
    """Search the spec's grid on a hold-out of ``train`` and refit the winner.

    With ``saved_model`` the result is kept under that name, and reused by later
    calls that give the same name, rows and spec.
    """
    columns = (spec.key, spec.label, spec.one_hot, spec.indexed, spec.numeric)
    search = (grid(spec.reg_grid, spec.enet_grid), spec.tune_seed, spec.tune_ratio)
    if saved_model:
        return stored_holdout_search(train, saved_model, *columns, *search, reuse_saved=True)
    return holdout_search(train, *columns, *search)


def tuned_search(df: DataFrame, spec: ModelSpec, keep: Sequence[str] = (),
                 saved_model: str | None = None) -> tuple[DataFrame, GridResult]:
    """The model rows of ``df``, cached for the caller to release, and the
    search on their training split. Of the other columns only ``keep`` is cached."""
    rows = model_rows(df, spec).select(*dict.fromkeys([spec.key, "split", spec.label, *keep, *spec.inputs]))
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    return rows, tune(rows.filter(F.col("split") == "train"), spec, saved_model)


def training_report(df: DataFrame, spec: ModelSpec, reports_path: str) -> DataFrame:
    """Train the tuned classifier on ``df`` and report the run: (section, item, value).

    Sections: ``rows`` (read, labelled, complete, train, test), ``classes``,
    ``columns`` (non-null values), ``parameters``, ``coefficients`` and
    ``accuracy`` (null for an empty split). The input's column types and full
    profile are written as tables ``schema`` and ``profile`` under
    ``reports_path``, which must be new. The report has a row per column and
    term, so it is small for any table.
    """
    spark = df.sparkSession
    write_reports({"schema": schema_report(df), "profile": profiling.describe(df)}, reports_path)
    columns = spark.read.parquet(f"{reports_path}/profile").select("column", "count").collect()
    classes = {r[0]: r[1] for r in labelled_rows(df, spec).groupBy(spec.label).count().collect()}
    rows, result = tuned_search(df, spec)
    splits = {r["split"]: r for r in tuned_summary(spark, rows, result, spec.label).collect()}
    sizes = {s: splits[s]["n_rows"] if s in splits else 0 for s in ("train", "test")}
    reg, ratio = result.settings[result.best]
    report = {
        "rows": {"read": df.count(), "labelled": sum(classes.values()), "complete": sum(sizes.values()), **sizes},
        "classes": {"0": classes.get(0.0, 0), "1": classes.get(1.0, 0)},
        "columns": {r["column"]: r["count"] for r in columns},
        "parameters": {"reg_param": reg, "elastic_net_param": ratio},
        "coefficients": {term: value for _, term, value in result.refit.model.terms()},
        "accuracy": {s: splits[s]["accuracy"] if s in splits else None for s in sizes},
    }
    return spark.createDataFrame(
        [(section, item, None if value is None else float(value))
         for section, items in report.items() for item, value in items.items()],
        "section string, item string, value double")


def outcome_training_report(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """The full run report of the tuned classifier on both sets of raw CSV lines."""
    path = reports_path or new_reports_path(spark, "outcome_training")
    retention, survival = (
        training_report(load(spark, folder).drop("file_name", "line_no"), spec, f"{path}/{name}").select(F.lit(name).alias("dataset"), "*")
        for name, load, spec in (("retention", retention_csv_load, RETENTION_TUNED),
                                 ("survival", passenger_csv_load, SURVIVAL_TUNED)))
    return retention.unionAll(survival)

"""Reports shared by the retention and survival jobs: coefficients, grid
results and per-split accuracy of a tuned model."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import metrics
from tabclass.operators.logistic import LinearModel
from tabclass.session import table_path


def new_reports_path(spark: SparkSession, job: str) -> str:
    """A new folder for the reports of one run of ``job``, under the shared folder."""
    return table_path(spark, f"reports/{job}/{uuid.uuid4().hex}")


def write_reports(reports: dict[str, DataFrame], path: str) -> None:
    """Write each report as a table of its name under ``path``."""
    for name, report in reports.items():
        report.write.parquet(f"{path}/{name}")


def terms_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Coefficients by term, then the intercept, as (position, term, value)."""
    return spark.createDataFrame(model.terms(), "position int, term string, value double")


def grid_frame(spark: SparkSession, result) -> DataFrame:
    """One row per searched setting with its hold-out accuracy, marking the winner."""
    rows = []
    for i, ((reg, ratio), acc) in enumerate(zip(result.settings, result.accuracies)):
        rows.append((i, float(reg), float(ratio), result.n_fit, result.n_validation, acc,
                     i == result.best))
    return spark.createDataFrame(
        rows, "position int, reg_param double, elastic_net_param double, n_fit bigint, "
              "n_validation bigint, accuracy double, best boolean")


def tuned_summary(spark: SparkSession, rows: DataFrame, result, label: str) -> DataFrame:
    """Rows, positives and accuracy of the refitted model per split, with the
    winning parameters; releases the cached rows."""
    model = result.refit
    reg, ratio = result.settings[result.best]
    pred = metrics.predicted(model.margin(), 0.0)
    out = rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col(label) == 1.0).cast("bigint").alias("n_positive"),
        F.avg((pred == F.col(label)).cast("double")).alias("accuracy"))
    out = metrics.every_split(out).withColumns({"reg_param": F.lit(float(reg)), "elastic_net_param": F.lit(float(ratio))})
    out = spark.createDataFrame(out.collect(), out.schema)
    rows.unpersist()
    return out

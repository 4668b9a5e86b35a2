"""Training the retention model from CSV files, and scoring other students with it later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import is_missing
from tabclass.operators import cleaning, dedup, metrics
from tabclass.operators.model_store import load_model, save_model
from tabclass.plans import workflows
from tabclass.plans.specs import RETENTION_CSV_COLUMNS, RETENTION_KEY, RETENTION_TUNED
from tabclass.sources import csv_lines

#: A student without a recorded call made none.
NO_CALLS = {"n_software_call": 0, "n_hardware_call": 0, "n_material_call": 0}


def train_from_csv(spark: SparkSession, csv_path: str, model_path: str) -> None:
    """Tune the retention model on the CSV files under ``csv_path`` and save it, encoders
    included, under ``model_path``. Lines that don't fit the columns are left out."""
    spec = RETENTION_TUNED
    rows = csv_lines.parse_lines(csv_lines.read_csv_lines(spark, csv_path), RETENTION_CSV_COLUMNS)[0]
    unused = set(rows.columns) - {spec.key, spec.outcome, *spec.inputs}
    rows = cleaning.fill_constant(cleaning.drop_columns(rows, sorted(unused)), NO_CALLS)
    cached, result = workflows.tuned_search(rows, spec)
    cached.unpersist()
    save_model(spark, result.refit, model_path, spec.one_hot, spec.indexed, spec.numeric)


def score_with_saved(students: DataFrame, model_path: str) -> DataFrame:
    """Probability and prediction of being retained for the latest extract of each student
    and school year, by the model under ``model_path``; null where an input is missing."""
    model, inputs = load_model(students.sparkSession, model_path)
    latest = cleaning.fill_constant(dedup.latest_per_key(students, RETENTION_KEY, "extracted_at"), NO_CALLS)
    missing = reduce(lambda a, b: a | b, [is_missing(F.col(c), latest.schema[c].dataType) for c in inputs])
    return latest.select(*RETENTION_KEY, F.when(~missing, model.probability()).alias("probability")).withColumn(
        "prediction", F.when(F.col("probability").isNotNull(), metrics.predicted(F.col("probability"), 0.5)))

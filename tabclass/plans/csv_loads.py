"""Jobs that load delivered CSV text into typed tables with a quarantine.

The raw files arrive as rows of (file_name, line_no, line). Loading types the
good lines by a fixed schema and sets the others aside with a reason; both
are written as Parquet tables, and a rerun overwrites them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.incremental_profile import file_figures, merged_profile, stored_figures
from tabclass.plans.specs import PASSENGER_CSV_COLUMNS, RETENTION_CSV_COLUMNS
from tabclass.session import input_table_path, table_path
from tabclass.sources import csv_lines
from tabclass.sources.tables import passenger_csv, retention_csv


def load_csv_lines(lines: DataFrame, columns, typed_path: str, rejects_path: str) -> DataFrame:
    """Type and quarantine ``lines``, write both tables, and return the typed one.

    The classified lines are persisted so the raw text is parsed once for
    both outputs.
    """
    classified = csv_lines.classify_lines(lines, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_lines.accepted_rows(classified, columns).write.mode("overwrite").parquet(typed_path)
        csv_lines.rejected_lines(classified).write.mode("overwrite").parquet(rejects_path)
    finally:
        classified.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(typed_path)


def retention_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed student-year rows from the raw retention CSV lines (rejects written aside)."""
    return load_csv_lines(retention_csv(spark, folder), RETENTION_CSV_COLUMNS,
                          input_table_path(spark, "retention_csv_typed", folder),
                          input_table_path(spark, "retention_csv_quarantine", folder))


def passenger_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed passenger rows from the raw passenger CSV lines (rejects written aside)."""
    return load_csv_lines(passenger_csv(spark, folder), PASSENGER_CSV_COLUMNS,
                          input_table_path(spark, "passenger_csv_typed", folder),
                          input_table_path(spark, "passenger_csv_quarantine", folder))


def retention_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Retention CSV lines the load rejects, with the reason and first bad column."""
    return csv_lines.parse_lines(retention_csv(spark, folder), RETENTION_CSV_COLUMNS)[1]


def passenger_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger CSV lines the load rejects, with the reason and first bad column."""
    return csv_lines.parse_lines(passenger_csv(spark, folder), PASSENGER_CSV_COLUMNS)[1]


def retention_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types the retention CSV text supports, and empty-field counts."""
    return csv_lines.infer_types(retention_csv(spark, folder),
                                 [name for name, _ in RETENTION_CSV_COLUMNS])


def passenger_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types the passenger CSV text supports, and empty-field counts."""
    return csv_lines.infer_types(passenger_csv(spark, folder),
                                 [name for name, _ in PASSENGER_CSV_COLUMNS])


def update_profile(lines: DataFrame, columns, store: str) -> DataFrame:
    """Profile of all CSV files so far, of which only new ones are read.

    ``lines`` has the lines of any files, whole ones. Figures of files that ``store``
    doesn't know are added to it; then the stored figures are merged. Without
    new files nothing changes. One run at a time may use a store.
    """
    known = stored_figures(lines.sparkSession, store)
    if known is not None:
        lines = lines.join(known.select(F.col("file").alias("file_name")).distinct(), "file_name", "left_anti")
    names = [name for name, _ in columns]
    typed = csv_lines.parse_lines(lines, columns)[0]
    if known is None or not lines.isEmpty():
        # A file without accepted lines has a row too, so that it isn't read again.
        files = lines.select(F.col("file_name").alias("file")).distinct()
        files.join(file_figures(typed, names, "file_name"), "file", "left").write.mode("append").parquet(store)
    return merged_profile(stored_figures(lines.sparkSession, store), names)


def retention_profile_update(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Column profile of the retention CSV files, kept in ``store`` for later runs to
    add to; by default in a new folder."""
    return update_profile(retention_csv(spark, folder), RETENTION_CSV_COLUMNS,
                          store or table_path(spark, f"profiles/retention_csv/{uuid.uuid4().hex}"))

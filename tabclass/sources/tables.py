"""Reading the Parquet tables a job works on.

Every job takes the folder that holds its tables and reads ``<folder>/<name>.parquet``.
Reads are lazy: Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_file(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as a DataFrame."""
    return spark.read.parquet(table_file(folder, name))


def student_years(spark: SparkSession, folder: str) -> DataFrame:
    """Student-year extracts: one row per extract of a student for a school year."""
    return read_table(spark, folder, "student_years")


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger records: one row per passenger."""
    return read_table(spark, folder, "passengers")


def retention_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the retention CSV files, one row per physical line."""
    return read_table(spark, folder, "retention_csv")


def passenger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the passenger CSV files, one row per physical line."""
    return read_table(spark, folder, "passenger_csv")

"""Streaming jobs over the student-year and CSV tables.

Each job streams its table's files with Structured Streaming, runs until all
available input is processed (``availableNow``), and returns the table it
maintains. Every call starts from new output and checkpoint folders under the
shared folder, so its answer comes from the given table alone. To resume an
earlier run, call the functions of ``tabclass.streaming.jobs`` with its folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import numeric_columns
from tabclass.operators import cleaning
from tabclass.plans import retention
from tabclass.plans.specs import (
    PASSENGER_CSV_COLUMNS,
    RETENTION_CSV_COLUMNS,
    RETENTION_ACCEPTED,
    RETENTION_ID_NUMERIC,
    RETENTION_KEY,
    RETENTION_LINEAR_FEATURES,
    RETENTION_ROW_ID,
)
from tabclass.session import checkpoint_path, table_path
from tabclass.streaming import jobs
from tabclass.streaming.sinks import BatchPartitionedTable, VersionedTable
from tabclass.streaming.sources import table_stream


def _place(spark: SparkSession, job: str) -> tuple[str, str]:
    name = f"{job}-{uuid.uuid4().hex}"
    return table_path(spark, name), checkpoint_path(spark, name)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def retention_extract_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed extracts into a table keyed by (student, school year),
    keeping each key's latest extract."""
    target, checkpoint = _place(spark, "retention_extract_stream_upsert")
    stream = table_stream(spark, folder, "student_years")
    _run(jobs.upsert_latest(stream, RETENTION_KEY, "extracted_at", target, checkpoint,
                            partition_col="label_school_year"))
    return VersionedTable(target, "label_school_year").read(spark).select(*stream.columns)


def retention_stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running row counts per raw outcome value of streamed extracts."""
    target, checkpoint = _place(spark, "retention_stream_status_counts")
    stream = table_stream(spark, folder, "student_years")

    def shape(counts: DataFrame) -> DataFrame:
        return counts.select(F.col("key").alias("status"), F.col("n_rows").cast("bigint"),
                             F.coalesce(F.col("key").isin(RETENTION_ACCEPTED), F.lit(False))
                             .alias("accepted"))

    _run(jobs.running_counts(stream, F.col("retained_completed_sy"), target, checkpoint, shape))
    return spark.read.parquet(target)


def retention_stream_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows, nulls, NaNs and means of the numeric columns of streamed extracts."""
    target, checkpoint = _place(spark, "retention_stream_profile")
    stream = table_stream(spark, folder, "student_years")
    cols = numeric_columns(stream, RETENTION_ID_NUMERIC)
    _run(jobs.running_profile(stream, cols, target, checkpoint))
    return spark.read.parquet(target)


def stream_scorer(means: dict[str, float]):
    """Row-wise scoring of extracts with the check model, missing features
    replaced by the given means."""
    model = retention.check_model()

    def transform(batch: DataFrame) -> DataFrame:
        rows = retention.accepted(batch)
        filled = cleaning.fill_with_means(rows.select(*RETENTION_ROW_ID, "flag",
                                                      *RETENTION_LINEAR_FEATURES), means)
        examples = retention.cleaning_examples(filled)
        return retention.score_examples(examples, model)

    return transform


def retention_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed eligible extracts with the check model, each row exactly once.

    Missing features take the column means of the eligible rows, computed
    once before the stream starts.
    """
    target, checkpoint = _place(spark, "retention_stream_scoring")
    means = cleaning.fit_means(retention.eligible_rows(spark, folder), RETENTION_LINEAR_FEATURES)
    stream = table_stream(spark, folder, "student_years")
    _run(jobs.append_transformed(stream, stream_scorer(means), target, checkpoint))
    return BatchPartitionedTable(target).read(spark, [
        *RETENTION_ROW_ID, "label", "margin", "probability", "prediction"])


def _csv_stream(spark: SparkSession, folder: str, job: str, table: str, columns) -> DataFrame:
    target, checkpoint = _place(spark, job)
    stream = table_stream(spark, folder, table)
    typed, rejects = f"{target}/typed", f"{target}/quarantine"
    _run(jobs.load_csv_stream(stream, columns, typed, rejects, checkpoint))
    return BatchPartitionedTable(typed).read(
        spark, ["file_name", "line_no", *[name for name, _ in columns]])


def retention_csv_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load retention CSV lines as their files arrive, each file exactly once."""
    return _csv_stream(spark, folder, "retention_csv_stream_load", "retention_csv",
                       RETENTION_CSV_COLUMNS)


def passenger_csv_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load passenger CSV lines as their files arrive, each file exactly once."""
    return _csv_stream(spark, folder, "passenger_csv_stream_load", "passenger_csv",
                       PASSENGER_CSV_COLUMNS)


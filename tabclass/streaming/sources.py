"""Streaming sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.sources.tables import table_file


def parquet_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   max_files_per_trigger: int | None = None,
                   schema=None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally those matching ``pattern``).

    New files are picked up as they appear; the schema is taken from the
    existing files when not given.
    """
    if schema is None:
        probe = spark.read
        if pattern:
            probe = probe.option("pathGlobFilter", pattern)
        schema = probe.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream table ``name`` of ``folder``: one Parquet file, or a folder of them that may still grow."""
    table = table_file(folder, name)
    # A plain path must be a folder here; a pattern, even one with a single match, may name a file too.
    return parquet_stream(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}", schema=spark.read.parquet(table).schema)

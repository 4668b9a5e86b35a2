"""Reading CSV files with Spark's own reader, and reporting a frame's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Charset aliases that Spark's reader rejects, mapped to the names it accepts.
_CHARSET_ALIASES = {"UTF8": "UTF-8", "UTF16": "UTF-16", "LATIN1": "ISO-8859-1"}


def normalise_charset(name: str) -> str:
    """Standard spelling of a charset name (``UTF8`` becomes ``UTF-8``)."""
    return _CHARSET_ALIASES.get(name.upper().replace("_", ""), name)


def read_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
             schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the read is a single pass; without it Spark infers types
    with an extra pass over the data (int, bigint, double, boolean, date or
    string; an empty field is null).
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("encoding", normalise_charset(encoding)))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def schema_report(df: DataFrame) -> DataFrame:
    """The frame's schema as rows: position, column, type and nullability."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column string, type string, nullable boolean")

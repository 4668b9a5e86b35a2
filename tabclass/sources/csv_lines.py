"""Parsing raw CSV lines held one per row: typing, quarantine and type inference.

Input is a DataFrame of (file_name, line_no, line). Each line is handled on
its own with JVM regular expressions -- no Python, no grouping by file -- so
parsing is a projection that scales with the cluster and works the same on
a stream.

Rules:

* a leading byte order mark and a trailing carriage return are removed;
* line 1 of a file, any line equal to the header, and empty lines are dropped;
* fields are separated by commas; a field in double quotes may hold commas
  and doubled quotes, which stand for one quote;
* a line must give exactly one field per column, each fitting its type:
  int and bigint are an optional minus sign and digits within 32 or 64 bits,
  double is a decimal or exponent number or NaN, string is anything;
* an empty field or ``NA`` is null;
* any other line is rejected with reason ``field_count`` (wrong number of
  fields or broken quoting) or ``bad_value`` (the first column that fails).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|[^",]*+)'
_FIELD_PATTERN = f",({_FIELD})"
# \z is the very end of a text; $ would also match before a last carriage return or line separator.
_INT_PATTERN = r"^-?[0-9]+\z"
_DOUBLE_PATTERN = r"^(?:-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN)\z"

TYPES = ("int", "bigint", "double", "string")


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` for the functions below.

    Only line feeds end a line, so carriage returns are judged by the same rules as
    in stored lines. Line numbers are unknown (0): a file's first line is known by being the header.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"),
                        F.col("value").alias("line"))


def clean_text(line: Column) -> Column:
    """The line without a leading byte order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def split_fields(text: Column) -> tuple[Column, Column]:
    """(well_formed, fields): whether the quoting is valid, and unquoted fields.

    Every match starts at a comma, so the matches cover the whole line --
    the line is well formed -- exactly when joining them with commas gives
    the line back; one regular-expression pass serves both.
    """
    led = F.concat(F.lit(","), text)
    raw = F.regexp_extract_all(led, F.lit(_FIELD_PATTERN), 1)
    well_formed = F.array_join(raw, ",") == text
    fields = F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f))
    return well_formed, fields


def is_null_text(v: Column) -> Column:
    return (v == "") | (v == "NA")


def fits(v: Column, dtype: str) -> Column:
    """Whether non-null text ``v`` is a valid value of ``dtype``."""
    if dtype == "int":
        return v.rlike(_INT_PATTERN) & v.try_cast("int").isNotNull()
    if dtype == "bigint":
        return v.rlike(_INT_PATTERN) & v.try_cast("bigint").isNotNull()
    if dtype == "double":
        return v.rlike(_DOUBLE_PATTERN)
    if dtype == "string":
        return F.lit(True)
    raise ValueError(f"unsupported column type {dtype}")


def typed_value(v: Column, dtype: str) -> Column:
    """The field as a value of ``dtype`` (null for empty or NA)."""
    if dtype == "string":
        return F.when(~is_null_text(v), v)
    return F.when(~is_null_text(v), v.try_cast(dtype))


def _field_ok(v: Column, t: Column) -> Column:
    """Whether field text ``v`` is null text or a valid value of type name ``t``."""
    return (is_null_text(v) | (t == "string")
            | ((t == "int") & fits(v, "int"))
            | ((t == "bigint") & fits(v, "bigint"))
            | ((t == "double") & fits(v, "double")))


def classify_lines(lines: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Tag every line: ``status`` is 'dropped', 'accepted' or 'rejected'.

    Adds ``fields`` (array of unquoted texts), ``reason`` and ``bad_column``.
    The fields are split once per line and checked against their types with
    one ``zip_with`` over the array, so the work per line is a handful of
    expressions whatever the number of columns.
    """
    header = ",".join(name for name, _ in columns)
    names = F.array(*[F.lit(name) for name, _ in columns])
    types = F.array(*[F.lit(dtype) for _, dtype in columns])
    text = clean_text(F.col("line"))
    staged = lines.select("file_name", "line_no", "line", text.alias("__text"))
    well_formed, fields = split_fields(F.col("__text"))
    staged = staged.select("*", well_formed.alias("__ok"), fields.alias("fields"))
    staged = staged.select(
        "*",
        ((F.col("line_no") == 1) | (F.col("__text") == header) | (F.col("__text") == ""))
        .alias("__dropped"),
        (F.col("__ok") & (F.size("fields") == len(columns))).alias("__counted"))
    staged = staged.select(
        "*", F.when(F.col("__counted"), F.array_position(F.zip_with("fields", types, _field_ok),
                                                         False)).alias("__bad"))
    dropped, counted = F.col("__dropped"), F.col("__counted")
    has_bad = counted & (F.col("__bad") > 0)
    status = (F.when(dropped, F.lit("dropped"))
              .when(~counted | has_bad, F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    reason = (F.when(dropped, F.lit(None).cast("string"))
              .when(~counted, F.lit("field_count"))
              .when(has_bad, F.lit("bad_value")))
    bad_column = F.when(~dropped & has_bad, F.element_at(names, F.col("__bad").cast("int")))
    return staged.select("file_name", "line_no", "line", "fields", "__ok",
                         status.alias("status"), reason.alias("reason"),
                         bad_column.alias("bad_column"))


def accepted_rows(classified: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed rows of the accepted lines: file_name, line_no and one column per field."""
    typed = [typed_value(F.get(F.col("fields"), i), dtype).alias(name)
             for i, (name, dtype) in enumerate(columns)]
    return classified.filter(F.col("status") == "accepted").select("file_name", "line_no", *typed)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines as stored, with the reason and the first bad column."""
    return classified.filter(F.col("status") == "rejected").select(
        "file_name", "line_no", "line", "reason", "bad_column")


def parse_lines(lines: DataFrame, columns: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of raw CSV lines under a fixed schema."""
    classified = classify_lines(lines, columns)
    return accepted_rows(classified, columns), rejected_lines(classified)


def infer_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column types the data supports, as a type-inferring read would see them.

    Considers non-dropped lines with the right number of well-formed fields.
    A column's type is the first of int, bigint, double and string accepting
    every non-empty field (``NA`` is text); a column without any non-empty
    field is string. Also counts empty fields.

    Fields are exploded to (position, text) and counted per position, so the
    aggregate stays small whatever the number of columns, and partial
    aggregation keeps the shuffle to one row per column per task.
    """
    spec = [(c, "string") for c in columns]
    classified = classify_lines(lines, spec)
    usable = classified.filter((F.col("status") != "dropped") & F.col("__ok")
                               & (F.size("fields") == len(columns)))
    fields = usable.select(F.posexplode("fields").alias("position", "v"))
    v = F.col("v")
    present = v != ""
    counts = fields.groupBy("position").agg(
        F.count_if(~present).alias("n_empty"),
        F.count_if(present).alias("n_present"),
        *[F.count_if(present & ~fits(v, t)).alias(f"bad_{t}") for t in ("int", "bigint", "double")])
    kind = (F.when(F.col("n_present") == 0, F.lit("string"))
            .when(F.col("bad_int") == 0, F.lit("int"))
            .when(F.col("bad_bigint") == 0, F.lit("bigint"))
            .when(F.col("bad_double") == 0, F.lit("double"))
            .otherwise(F.lit("string")))
    names = F.array(*[F.lit(c) for c in columns])
    spark = lines.sparkSession
    positions = spark.range(len(columns)).select(F.col("id").cast("int").alias("position"))
    # Every column gets a row, even when no line had the right number of fields.
    return (positions.join(counts, "position", "left")
            .select(F.col("position").cast("int"), F.element_at(names, F.col("position") + 1)
                    .alias("column"),
                    F.coalesce(kind, F.lit("string")).alias("type"),
                    F.coalesce(F.col("n_empty"), F.lit(0)).cast("bigint").alias("n_empty")))

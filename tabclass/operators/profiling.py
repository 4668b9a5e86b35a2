"""Column profiles, counts and previews.

Every profile is a single aggregate over the table (partial aggregation on
each partition, one small final merge), unpivoted into one row per column
with an ``inline`` generator, so the result stays a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.functions.expressions import (
    is_nan_safe,
    is_numeric_type,
    present_value,
    safe_ratio,
    unpivot_rows,
)


def _numeric_long(df: DataFrame, cols: Sequence[str], positions: Sequence[int]) -> Column:
    """One (p, d) struct per numeric column: its position and value as double."""
    return F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.col(c).cast("double").alias("d"))
                              for p, c in zip(positions, cols)]))


def _numeric_stats() -> list[Column]:
    return [F.count("d").cast("bigint").alias("count"), F.avg("d").alias("mean"),
            F.stddev_samp("d").alias("stddev"), F.min("d").alias("min"), F.max("d").alias("max")]


def named_positions(spark, cols: Sequence[str]) -> DataFrame:
    names = F.array(*[F.lit(c) for c in cols])
    return spark.range(len(cols)).select(
        F.col("id").cast("int").alias("position"),
        F.element_at(names, F.col("id").cast("int") + 1).alias("column"))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Profile columns: count, mean, stddev, min, max, and text extremes.

    One row per column in the given (default: table) order with ``position``
    from 0. ``count`` counts non-null values, NaN included. Numeric columns
    get mean, sample standard deviation (null below two values), min and max
    as doubles; a NaN makes max, mean and stddev NaN. String columns get
    ``min_text`` and ``max_text`` by code point order. Other types get counts only.

    Numeric columns are unpivoted to (position, value) and hash-aggregated per
    position, which keeps generated code small however wide the table; string
    and other columns, whose extremes need variable-width buffers, get one
    ungrouped aggregate. The two scans read disjoint columns of a columnar
    file, so together they read each column once.
    """
    cols = list(cols) if cols is not None else df.columns
    spark = df.sparkSession
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    numeric = [(i, c) for i, c in enumerate(cols) if is_numeric_type(df.schema[c].dataType)]
    others = [(i, c) for i, c in enumerate(cols) if not is_numeric_type(df.schema[c].dataType)]
    parts = []
    if numeric:
        stats = (df.select(_numeric_long(df, [c for _, c in numeric], [i for i, _ in numeric]))
                 .groupBy(F.col("p").alias("position")).agg(*_numeric_stats()))
        parts.append(stats.select("position", "count", "mean", "stddev", "min", "max",
                                  null_s.alias("min_text"), null_s.alias("max_text")))
    if others:
        aggs = []
        structs = []
        for i, c in others:
            x = F.col(c)
            is_text = isinstance(df.schema[c].dataType, T.StringType)
            aggs.append(F.count(x).alias(f"c{i}"))
            if is_text:
                aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
            structs.append(F.struct(
                F.lit(i).alias("position"), F.col(f"c{i}").cast("bigint").alias("count"),
                null_d.alias("mean"), null_d.alias("stddev"), null_d.alias("min"),
                null_d.alias("max"),
                (F.col(f"lo{i}") if is_text else null_s).alias("min_text"),
                (F.col(f"hi{i}") if is_text else null_s).alias("max_text")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    stats = parts[0]
    for extra in parts[1:]:
        stats = stats.unionByName(extra)
    # Every column gets a row, with null statistics when the table is empty.
    out = named_positions(spark, cols).join(stats, "position", "left")
    return out.select(
        "position", "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", "max", "min_text", "max_text")


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numeric profile only: position, column, count, mean, stddev, min, max."""
    return describe(df, cols).select("position", "column", "count", "mean", "stddev", "min", "max")


def grouped_numeric_profile(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Numeric profile per value of ``group``, unpivoted then hash-aggregated in one pass."""
    names = F.array(*[F.lit(c) for c in cols])
    stats = (df.select(F.col(group), _numeric_long(df, cols, list(range(len(cols)))))
             .groupBy(F.col(group), F.col("p")).agg(*_numeric_stats()))
    return stats.select(F.col(group), F.element_at(names, F.col("p") + 1).alias("column"),
                        "count", "mean", "stddev", "min", "max")


def non_null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-null count per column (NaN counts as present), in order with position from 0."""
    cols = list(cols) if cols is not None else df.columns
    wide = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    values = [[F.col(f"c{i}")] for i in range(len(cols))]
    return wide.select(unpivot_rows(cols, values, ["count"])).select(
        F.col("position").cast("int"), "column", F.col("count").cast("bigint"))


def null_nan_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, NaNs (floating columns only) and present values."""
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs.append(F.count_if(x.isNull()).alias(f"z{i}"))
        aggs.append(F.count_if(is_nan_safe(x, df.schema[c].dataType)).alias(f"q{i}"))
    wide = df.agg(*aggs)
    values = [[F.col("n"), F.col(f"z{i}"), F.col(f"q{i}"),
               F.col("n") - F.col(f"z{i}") - F.col(f"q{i}")] for i in range(len(cols))]
    return wide.select(unpivot_rows(cols, values, ["n_rows", "n_null", "n_nan", "n_present"])).select(
        F.col("position").cast("int"), "column", F.col("n_rows").cast("bigint"),
        F.col("n_null").cast("bigint"), F.col("n_nan").cast("bigint"),
        F.col("n_present").cast("bigint"))


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean of present, non-NaN values per column and how many there were (one pass)."""
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(F.col(c), df.schema[c].dataType)
        aggs += [F.avg(v).alias(f"m{i}"), F.count(v).alias(f"n{i}")]
    wide = df.agg(*aggs)
    values = [[F.col(f"m{i}"), F.col(f"n{i}")] for i in range(len(cols))]
    return wide.select(unpivot_rows(list(cols), values, ["mean", "n_used"])).select(
        F.col("position").cast("int"), "column", F.col("mean").cast("double"),
        F.col("n_used").cast("bigint"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and each value's share of all rows.

    The share's denominator is a window over the tiny grouped result, not the table.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(F.col(label), F.col("n_rows").cast("bigint"),
                         safe_ratio(F.col("n_rows"), total).alias("share"))


def grouped_class_counts(df: DataFrame, group: str, label: str) -> DataFrame:
    """Rows per (group, label) and the share within each group."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(group))
    return counts.select(F.col(group), F.col(label), F.col("n_rows").cast("bigint"),
                         safe_ratio(F.col("n_rows"), total).alias("share"))


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """One row: rows meeting ``condition`` and all rows."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).cast("bigint").alias("matched"),
                  F.count(F.lit(1)).cast("bigint").alias("total"))


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, with ``rank`` from 1.

    Planned as a top-k (each partition keeps its best ``n``), never a full sort.
    """
    ordered = df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
    w = Window.orderBy(*[F.col(c).asc() for c in order_by])
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def missing_by_group(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per group value and column: rows, missing (null or NaN) rows and their share."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        miss = F.col(c).isNull() | is_nan_safe(F.col(c), dtype)
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    wide = df.groupBy(group).agg(*aggs)
    values = [[F.col("n"), F.col(f"m{i}")] for i in range(len(cols))]
    long = wide.select(F.col(group), unpivot_rows(list(cols), values, ["n_rows", "n_missing"]))
    return long.select(F.col(group), "column", F.col("n_rows").cast("bigint"),
                       F.col("n_missing").cast("bigint"),
                       safe_ratio(F.col("n_missing"), F.col("n_rows")).alias("missing_share"))

"""Projections, filters, labels, imputation and key joins.

Each operator takes and returns a DataFrame and only adds lazy plan nodes,
except the imputers, which run one aggregate to learn their means. Filters
written here are plain predicates, so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.functions.expressions import (
    binary_label as _binary_label_expr,
    col_of,
    dtype_of,
    is_integral_type,
    is_missing,
    present_value,
)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; names the frame lacks are ignored."""
    return df.drop(*cols)


def filter_values(df: DataFrame, col: str | Column, values: Sequence[str]) -> DataFrame:
    """Keep rows whose column equals one of ``values`` exactly; nulls never match."""
    return df.filter(col_of(col).isin(list(values)))


def complete_cases(df: DataFrame, cols: Sequence[str], nan_is_missing: bool = False) -> DataFrame:
    """Keep rows where every listed column is non-null.

    With ``nan_is_missing`` a NaN in a floating column also drops the row;
    without it a NaN passes, as a plain null test would let it.
    """
    conds = []
    for c in cols:
        if nan_is_missing:
            conds.append(~is_missing(F.col(c), dtype_of(df, c)))
        else:
            conds.append(F.col(c).isNotNull())
    if not conds:
        return df
    return df.filter(reduce(lambda a, b: a & b, conds))


def with_binary_label(df: DataFrame, col: str, positive: str, out: str) -> DataFrame:
    """Add ``out``: 1.0 where ``col`` equals ``positive``, else 0.0."""
    return df.withColumn(out, _binary_label_expr(col, positive))


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) by a constant per column."""
    return df.na.fill(values)


def mean_aggregates(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Per column: the mean of present, non-NaN values and how many there were."""
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(F.col(c), dtype_of(df, c))
        aggs.append(F.avg(v).alias(f"m{i}"))
        aggs.append(F.count(v).alias(f"n{i}"))
    return aggs


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of the present, non-NaN values of each column, in one pass."""
    if not cols:
        return {}
    row = df.agg(*mean_aggregates(df, cols)).collect()[0]
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def fill_with_means(df: DataFrame, means: dict[str, float | None],
                    keep_type: bool = True) -> DataFrame:
    """Replace null and NaN by the given means.

    Integer columns keep their type, so the mean is truncated toward zero
    (1.67 becomes 1); with ``keep_type=False`` they widen to double. A column
    whose mean is None had no present value, which is an error.
    """
    empty = [c for c, m in means.items() if m is None]
    if empty:
        raise ValueError(f"cannot impute columns with no present value: {empty}")
    replacements = {}
    for c, m in means.items():
        dtype = dtype_of(df, c)
        cur = F.col(c)
        if is_integral_type(dtype) and keep_type:
            fill = F.lit(float(m)).cast(dtype)
            replacements[c] = F.when(cur.isNull(), fill).otherwise(cur)
        else:
            base = cur.cast("double") if is_integral_type(dtype) else cur
            replacements[c] = F.when(is_missing(cur, dtype), F.lit(float(m))).otherwise(base)
    return df.withColumns(replacements)


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                keep_type: bool = True) -> DataFrame:
    """Fill null and NaN in ``cols`` with each column's mean.

    The means come from ``fit_on`` (default: ``df`` itself), one aggregate for
    all columns, NaN skipped. Fit on a training split and apply to every split
    to keep test rows out of the means.
    """
    means = fit_means(fit_on if fit_on is not None else df, cols)
    return fill_with_means(df, means, keep_type=keep_type)


def drop_matching_first(df: DataFrame, col: str, order_by: Sequence[str]) -> DataFrame:
    """Drop every row whose ``col`` equals that of the first row in ``order_by`` order.

    The first row is found with one ``min_by`` aggregate (partial aggregation,
    no sort of the table). Comparison is null-safe, so a null in the first row
    drops all null rows.
    """
    key = F.struct(*[F.col(c) for c in order_by])
    first = df.agg(F.min_by(F.col(col), key).alias("v"), F.count(F.lit(1)).alias("n")).collect()[0]
    if first["n"] == 0:
        return df
    return df.filter(~F.col(col).eqNullSafe(F.lit(first["v"])))


def join_on_key(frames: Sequence[DataFrame], key: Sequence[str] | str) -> DataFrame:
    """Inner equi-join of several frames on a shared key, which appears once.

    Null keys drop out, and a key repeated k times in each of m frames gives
    k^m rows, as with any inner join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return reduce(lambda left, right: left.join(right, on=keys, how="inner"), frames)


def count_nan_expr(df: DataFrame, cols: Sequence[str]) -> Column:
    """Number of NaN values among ``cols`` in each row, as an int."""
    terms = [F.when(F.isnan(F.col(c)), 1).otherwise(0) for c in cols
             if isinstance(dtype_of(df, c), (T.DoubleType, T.FloatType))]
    if not terms:
        return F.lit(0)
    return reduce(lambda a, b: a + b, terms).cast("int")

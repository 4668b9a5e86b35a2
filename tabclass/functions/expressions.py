"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_unit(seed: int, key: str | Column) -> Column:
    """Uniform value in [0, 1) from a seeded hash of a key.

    The first 8 hex digits of ``md5("<seed>:<key>")``, read as an unsigned
    32-bit integer, divided by 2^32. It depends only on the seed and the key,
    so a split made from it is the same at any partitioning and row order,
    and all rows of one key fall on the same side.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_32)).cast("double")


def split_label(u: Column, weights: list[float], names: list[str]) -> Column:
    """Name of the split whose cumulative weight interval, closed on the left, holds ``u``."""
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def is_nan_safe(c: Column, dtype: T.DataType) -> Column:
    """True where a floating column holds NaN; false for other types and nulls."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.isnan(c), F.lit(False))
    return F.lit(False)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True where the value is null, or NaN in a floating column."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(c: Column, dtype: T.DataType) -> Column:
    """The value where it is present, null where it is null or NaN."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                              T.DoubleType, T.FloatType))


def is_integral_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of int, bigint and double columns in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and f.name not in skip]


def binary_label(c: str | Column, positive: str) -> Column:
    """1.0 where the column equals ``positive`` exactly, else 0.0 (never null)."""
    return F.when(col_of(c) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def dot(weights: list[float], cols: list[Column], intercept: float = 0.0) -> Column:
    """``w . x + b`` as one arithmetic expression over columns."""
    expr = F.lit(float(intercept))
    for w, c in zip(weights, cols):
        expr = expr + F.lit(float(w)) * c
    return expr


def sigmoid(margin: Column) -> Column:
    """Logistic function of a margin column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def unpivot_rows(names: list[str], values: list[list[Column]], fields: list[str]) -> Column:
    """An ``inline`` generator turning per-name value lists into rows.

    ``names[i]`` becomes the ``column`` field and ``values[i]`` the remaining
    fields, with ``position`` counting from 0 in list order.
    """
    structs = []
    for pos, (name, vals) in enumerate(zip(names, values)):
        parts = [F.lit(pos).alias("position"), F.lit(name).alias("column")]
        parts += [v.alias(f) for v, f in zip(vals, fields)]
        structs.append(F.struct(*parts))
    return F.inline(F.array(*structs))

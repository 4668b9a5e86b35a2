"""Feature encoders: one-hot codes, frequency string indexes, feature assembly.

Encoders are fitted with one small aggregate (a maximum, or value counts of a
categorical column) and applied as plain column expressions, so encoding adds
no shuffle and stays in generated code. Fitted state is a handful of numbers
or category values on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class OneHotCodes:
    """Fitted one-hot encoder: per column, the greatest code seen in fitting.

    Code v sets slot v of a vector of width ``max + 1``, so every fitted code
    has a slot of its own. A code above the fitted maximum encodes as all
    zeros (the keep rule); negative, fractional or null codes are invalid.
    """

    maxima: dict[str, int]
    handle_invalid: str = "keep"

    def width(self, col: str) -> int:
        return self.maxima[col] + 1

    def _checked(self, col: str) -> Column:
        """The code, or an error for a code above the fitted range when not keeping."""
        c = F.col(col)
        if self.handle_invalid == "keep":
            return c
        return F.when(c > F.lit(self.maxima[col]), F.raise_error(
            F.concat(F.lit(f"unseen code in {col}: "), c.cast("string")))).otherwise(c)

    def slot(self, col: str) -> Column:
        """Index of the slot set to 1, or null when every slot is 0."""
        c = self._checked(col)
        return F.when((c >= 0) & (c <= F.lit(self.maxima[col])), c.cast("int"))

    def slot_columns(self, col: str) -> list[Column]:
        """The indicator slots of ``col`` as double columns."""
        c = self._checked(col)
        return [F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                for v in range(self.width(col))]

    def slot_names(self, col: str) -> list[str]:
        return [f"{col}_{v}" for v in range(self.width(col))]


def fit_one_hot(df: DataFrame, cols: Sequence[str], handle_invalid: str = "keep") -> OneHotCodes:
    """Fit a one-hot encoder: the greatest code of each column, in one aggregate.

    ``handle_invalid='keep'`` encodes a code above the fitted maximum as all
    zeros; ``'error'`` fails the query on it.
    """
    row = df.agg(*[F.max(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.min(F.col(c)).alias(f"l{i}") for i, c in enumerate(cols)]).first()
    maxima = {}
    for i, c in enumerate(cols):
        hi, lo = row[f"m{i}"], row[f"l{i}"]
        if hi is None:
            raise ValueError(f"one-hot column {c} has no values to fit")
        if lo < 0:
            raise ValueError(f"one-hot column {c} holds a negative code")
        maxima[c] = int(hi)
    return OneHotCodes(maxima, handle_invalid)


@dataclass
class StringIndex:
    """Fitted frequency index: value -> 0 for the most frequent, 1 for the next...

    Equal counts are ordered by value in code point order. A value not seen
    in fitting maps to the number of fitted values (the keep rule).
    """

    labels: dict[str, list[str]]
    counts: dict[str, list[int]] = field(default_factory=dict)
    handle_invalid: str = "keep"

    def index(self, col: str) -> Column:
        values = self.labels[col]
        c = F.col(col)
        if not values:
            return F.lit(0.0)
        mapping = F.create_map(*[x for i, v in enumerate(values)
                                 for x in (F.lit(v), F.lit(float(i)))])
        found = F.element_at(mapping, c.cast("string"))
        if self.handle_invalid == "keep":
            return F.coalesce(found, F.lit(float(len(values))))
        return F.coalesce(found, F.raise_error(
            F.concat(F.lit(f"unseen value in {col}: "), F.coalesce(c.cast("string"), F.lit("null")))
        ).cast("double"))


def frequency_table(df: DataFrame, col: str, max_values: int = 100_000) -> DataFrame:
    """Distinct values of a categorical column with counts and frequency index.

    The value counts are one grouped aggregate (partial aggregation handles a
    dominant value). A column with more than ``max_values`` distinct values is
    not categorical and raises an error.
    """
    counts = df.groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    found = counts.limit(max_values + 1).collect()
    if len(found) > max_values:
        raise ValueError(f"column {col} has more than {max_values} distinct values")
    found.sort(key=lambda r: (-r["n_rows"], r["value"] is not None, r["value"] or ""))
    return df.sparkSession.createDataFrame(
        [(r["value"], r["n_rows"], float(i)) for i, r in enumerate(found)],
        "value string, n_rows bigint, index double")


def fit_string_index(df: DataFrame, cols: Sequence[str], handle_invalid: str = "keep") -> StringIndex:
    """Fit a frequency index for each column; null values are not indexed.

    ``handle_invalid='keep'`` maps an unseen value to the number of fitted
    values; ``'error'`` fails the query on it. Booleans are indexed as text.
    """
    labels, counts = {}, {}
    for c in cols:
        rows = (frequency_table(df.filter(F.col(c).isNotNull()), c)
                .orderBy("index").collect())
        labels[c] = [r["value"] for r in rows]
        counts[c] = [r["n_rows"] for r in rows]
    return StringIndex(labels, counts, handle_invalid)


@dataclass
class FeatureLayout:
    """How a feature vector is laid out: slot expressions and their names."""

    columns: list[Column]
    names: list[str]

    def array(self) -> Column:
        return F.array(*[c.cast("double") for c in self.columns])


def feature_layout(codes: OneHotCodes | None, index: StringIndex | None,
                   one_hot: Sequence[str], indexed: Sequence[str],
                   numeric: Sequence[str]) -> FeatureLayout:
    """Concatenate one-hot slots, string indexes and numeric inputs, in that order."""
    cols: list[Column] = []
    names: list[str] = []
    for c in one_hot:
        cols += codes.slot_columns(c)
        names += codes.slot_names(c)
    for c in indexed:
        cols.append(index.index(c))
        names.append(f"{c}_index")
    for c in numeric:
        cols.append(F.col(c).cast("double"))
        names.append(c)
    return FeatureLayout(cols, names)


def assemble_features(df: DataFrame, layout: FeatureLayout, out: str = "features",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Add an ``array<double>`` feature column; raise-free, nulls stay null inside."""
    return df.select(*keep, layout.array().alias(out))


def labeled_examples(df: DataFrame, label: str, cols: Sequence[str],
                     key: Sequence[str] = (), out_label: str = "label") -> DataFrame:
    """Rows of (key..., label, features) with the listed numeric columns cast to double."""
    return df.select(*key, F.col(label).cast("double").alias(out_label),
                     F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))

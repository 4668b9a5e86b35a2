"""Repeated rows and superseded extracts.

Each operator is one grouped aggregate on the row key with one shuffle. A key
(one student's school year) holds only a few extracts, so no group is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` value for each key, all columns kept.

    Uses ``max_by`` over a struct of the row, so the latest extract wins even
    when its values are null. Rows tied on (key, order) must be copies. Rows are
    dealt out by key first: whole rows are aggregated by sorting, which would
    otherwise happen on both sides of the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    latest = df.repartition(*key).groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("__row"))
    return latest.select(*[F.col(k) for k in key], "__row.*").select(*df.columns)


def repeated_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their number of copies."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(*key, F.col("copies").cast("bigint")))


def conflicting_extracts(df: DataFrame, key: Sequence[str], extracted: str,
                         outcome: str) -> DataFrame:
    """Keys delivered in several distinct extracts, with how their outcomes differ.

    One grouped aggregate with one shuffle: per key, the sets of distinct
    extract times and of distinct non-null outcomes (partial sets are built
    on the map side, so a key whose rows are many copies of one extract
    shuffles one small set per task), the first and last extract times, and
    the outcome of the latest extract, null included.
    """
    return (df.groupBy(*key).agg(
        F.size(F.collect_set(F.col(extracted))).cast("bigint").alias("n_extracts"),
        F.size(F.collect_set(F.col(outcome))).cast("bigint").alias("n_outcomes"),
        F.min(extracted).alias("first_extracted_at"),
        F.max(extracted).alias("last_extracted_at"),
        F.max_by(F.col(outcome), F.col(extracted)).alias("last_outcome"))
        .filter(F.col("n_extracts") >= 2))

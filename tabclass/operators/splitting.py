"""Reproducible train/test splits and split caching.

The keyed split assigns each row by a seeded hash of its key, so the result
does not depend on partitioning, row order or the number of executors, and
all rows of one key land on the same side. It is a per-row projection: no
shuffle, no sampling job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit, split_label
from tabclass.operators.ranking import running_sums


def with_keyed_split(df: DataFrame, key: str, seed: int, train_weight: float,
                     u_col: str | None = None, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test'): train when u(seed, key) < ``train_weight``."""
    u = keyed_unit(seed, key)
    out = df
    if u_col:
        out = out.withColumn(u_col, u)
        u = F.col(u_col)
    return out.withColumn(split_col, F.when(u < F.lit(float(train_weight)), F.lit("train"))
                          .otherwise(F.lit("test")))


def train_test_split(df: DataFrame, weights: Sequence[float], seed: int,
                     key: str | None = None) -> list[DataFrame]:
    """Split into disjoint parts by ``weights``.

    With ``key`` the assignment is the keyed hash (reproducible anywhere);
    without it ``randomSplit`` is used, whose rows depend on partitioning.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [str(i) for i in range(len(weights))]
    labelled = df.withColumn("__part", split_label(keyed_unit(seed, key), list(weights), names))
    return [labelled.filter(F.col("__part") == n).drop("__part") for n in names]


def with_class_ranks(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Add ``class_rank`` and ``class_rows``: the row's place, from 0, among the rows of its
    label in the order of the keyed hash, and how many there are.

    A split at a share of the rank gives every class its share to the row, and the rank
    modulo k deals k folds whose sizes per class differ by one row at most, at any
    partitioning. Equal hashes go by key. No class is sorted in one task.
    """
    staged = df.withColumns({"__u": keyed_unit(seed, key), "__one": F.lit(1)})
    ranked = running_sums(staged, [label], F.struct("__u", key).asc(), ["__one"])
    sizes = df.groupBy(F.col(label).alias("__label")).agg(F.count("*").alias("class_rows"))
    return ranked.join(F.broadcast(sizes), F.col(label) == F.col("__label")).select(
        *df.columns, (F.col("cum___one") - 1).alias("class_rank"), "class_rows")


def with_random_split(df: DataFrame, seed: int, train_weight: float,
                      split_col: str = "split") -> DataFrame:
    """Add ``split`` from a seeded uniform draw per row, as ``randomSplit`` does.

    Rows are not tied to a key, and the draw depends on how rows are
    partitioned, so the split is only stable for a fixed input layout.
    """
    return df.withColumn(split_col, F.when(F.rand(seed) < F.lit(float(train_weight)), F.lit("train"))
                         .otherwise(F.lit("test")))


class CachedSplits:
    """Context manager that caches splits for reuse and releases them on exit."""

    def __init__(self, *frames: DataFrame,
                 level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> None:
        self.frames = [f.persist(level) for f in frames]

    def __enter__(self) -> list[DataFrame]:
        return self.frames

    def __exit__(self, *exc) -> None:
        for f in self.frames:
            f.unpersist()


def cache_splits(*frames: DataFrame) -> CachedSplits:
    """Cache the given splits (memory, spilling to disk) until the context ends."""
    return CachedSplits(*frames)

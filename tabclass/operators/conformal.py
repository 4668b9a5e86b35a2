"""Predictions that keep a promised error rate.

A calibration row's doubt about its true label is 1 less the probability that the model gave
it. Of n calibration rows with a label, a share ``confidence`` has doubts up to the
limit, their k-th smallest with k = confidence (n + 1) rounded up. A label is ruled out for a
new row only when the doubt about it is over that limit, so the true label is kept with the
same confidence, whatever the model's quality.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.operators.ranking import running_sums


def doubt(probability: Column, label: Column) -> Column:
    """Doubt about ``label`` (1.0 or 0.0), given the probability of 1.0."""
    return F.when(label == 1.0, 1 - probability).otherwise(probability)


def doubt_limits(calibration: DataFrame, probability: str, label: str, confidence: Fraction) -> dict[float, tuple[int, float]]:
    """(calibration rows, limit) for the labels 1.0 and 0.0.

    The limit is infinite where there are too few rows to rule anything out. Doubts are
    counted and summed in order over all tasks, so no label's rows meet in one.
    """
    counts = calibration.select(F.col(label).alias("label"), doubt(F.col(probability), F.col(label)).alias("doubt")).groupBy(
        "label", "doubt").agg(F.count("*").alias("n"))
    summed = running_sums(counts, ["label"], F.col("doubt").asc(), ["n"])
    sizes = {r["label"]: r["n"] for r in summed.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    ranks = {y: math.ceil(confidence * (n + 1)) for y, n in sizes.items()}
    at_rank = [F.min(F.when((F.col("label") == y) & (F.col("cum_n") >= k), F.col("doubt"))).alias(f"l{i}") for i, (y, k) in enumerate(ranks.items())]
    row = summed.agg(F.count("*"), *at_rank).first()
    found = {y: row[f"l{i}"] for i, y in enumerate(ranks)}
    return {y: (sizes.get(y, 0), math.inf if found.get(y) is None else found[y]) for y in (1.0, 0.0)}

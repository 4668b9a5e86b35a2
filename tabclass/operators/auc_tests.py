"""Standard errors of ROC AUCs, and tests of their differences.

An AUC is the mean of its rows' placement values: for a positive row the share of
negatives that score lower, for a negative one the share of positives that score
higher, ties counting half. How far a key's rows lie from that mean is the key's
influence on the AUC. The influences' squares add up to the AUC's variance, and those of
two models on the same keys also tell how their AUCs vary together (DeLong's method, with
rows of one key as a cluster).

Placement values come from running sums over distinct scores, so no row is held
against another, and only sums over all keys reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.metrics import score_counts
from tabclass.operators.ranking import running_sums

#: Differences and variances below these are rounding errors of sums that are exactly 0.
NO_DIFFERENCE, NO_VARIANCE = 1e-12, 1e-24
Z_95 = 1.96


@dataclass
class AucComparison:
    """AUCs by model with their standard errors, and the standard error of the
    difference of each pair. Values are None where a class is absent."""

    aucs: dict[str, float | None]
    errors: dict[str, float | None]
    pair_errors: dict[tuple[str, str], float | None]

    def interval(self, model: str) -> tuple[float | None, float | None]:
        """The AUC less and plus 1.96 standard errors, not clipped to 0 and 1."""
        auc, error = self.aucs[model], self.errors[model]
        return (None, None) if auc is None else (auc - Z_95 * error, auc + Z_95 * error)

    def p_value(self, first: str, second: str) -> float | None:
        """Two-sided normal test of equal AUCs; None where nothing varies, 0 below 1e-9."""
        if self.aucs[first] is None:
            return None
        apart, error = abs(self.aucs[first] - self.aucs[second]), self.pair_errors[first, second]
        if error ** 2 < NO_VARIANCE:
            return None if apart < NO_DIFFERENCE else 0.0
        p = math.erfc(apart / error / math.sqrt(2))
        return p if p >= 1e-9 else 0.0


def compare_aucs(scored: DataFrame, models: Sequence[str]) -> AucComparison:
    """Compare the AUCs of ``models`` on the same rows.

    ``scored`` (model, key, label, score) has each row once per model. It is read
    twice, so callers should cache it.
    """
    summed = running_sums(score_counts(scored, ["model"]), ["model"], F.col("score").asc(), ["p", "n"])
    lower = F.col("cum_n") - F.col("n") / 2
    totals = {r["model"]: r for r in summed.groupBy("model").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum(F.col("p") * lower).alias("pairs")).collect()}
    counts = next(iter(totals.values()), None)
    if not counts or not counts["p"] or not counts["n"]:
        return AucComparison(*({m: None for m in names} for names in (models, models, combinations(models, 2))))
    positives, negatives = float(counts["p"]), float(counts["n"])
    aucs = {m: totals[m]["pairs"] / positives / negatives for m in models}

    places = summed.select(
        "model", "score", (lower / negatives).alias("lower"),
        ((F.lit(positives) - F.col("cum_p") + F.col("p") / 2) / positives).alias("higher"))
    auc = F.element_at(F.create_map(*[F.lit(x) for m in models for x in (m, aucs[m])]), F.col("model"))
    influence = F.when(F.col("label") == 1.0, (F.col("lower") - auc) / positives).otherwise((F.col("higher") - auc) / negatives)
    by_key = scored.join(places, ["model", "score"]).groupBy("key").agg(
        *[F.sum(F.when(F.col("model") == m, influence).otherwise(0.0)).alias(f"e{i}") for i, m in enumerate(models)])
    pairs = list(combinations(range(len(models)), 2))
    row = by_key.agg(*[F.sum(F.pow(f"e{i}", F.lit(2))).alias(f"v{i}") for i in range(len(models))],
                     *[F.sum(F.pow(F.col(f"e{i}") - F.col(f"e{k}"), F.lit(2))).alias(f"v{i}_{k}") for i, k in pairs]).first()
    return AucComparison(aucs, {m: math.sqrt(row[f"v{i}"]) for i, m in enumerate(models)},
                         {(models[i], models[k]): math.sqrt(row[f"v{i}_{k}"]) for i, k in pairs})

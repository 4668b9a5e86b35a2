"""Groups of rows on which a model errs most, over combinations of attributes.

Fixing a further attribute never adds rows. So combinations are searched level by
level, and one is counted only where each combination with one attribute less was large
enough. At a least share s at most 1/s values of each combination are that large, which
keeps the tables that prune the next level small for any input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.session import reliable_checkpoint


def error_slices(rows: DataFrame, attributes: Sequence[str], is_error: Column, min_share: float,
                 most_fixed: int = 3) -> DataFrame:
    """All slices that hold at least ``min_share`` of the rows.

    A slice fixes up to ``most_fixed`` of the attributes, which must not be null; the others
    are null. Returns the attributes, n_rows, n_errors, error_rate and excess, the rate
    less that of all rows. An empty table has no slices.
    """
    cells = reliable_checkpoint(rows.groupBy(*attributes).agg(
        F.count("*").alias("n"), F.count_if(is_error).alias("e")))
    total = cells.agg(F.sum("n").alias("n"), F.sum("e").alias("e")).first()
    least = min_share * (total["n"] or 0)

    def key(fixed: Sequence[str]) -> Column:
        return F.struct(*[(F.col(a) if a in fixed else F.lit(None).cast(rows.schema[a].dataType)).alias(a) for a in attributes])

    levels: list[DataFrame] = []
    for size in range(1, min(most_fixed, len(attributes)) + 1):
        candidates = F.explode(F.array(*[
            F.struct(key(fixed).alias("slice"), *[key([a for a in fixed if a != left]).alias(f"within{i}") for i, left in enumerate(fixed)])
            for fixed in combinations(attributes, size)]))
        found = cells.select(candidates.alias("c"), "n", "e").select("c.*", "n", "e")
        if levels:
            large = F.broadcast(levels[-1].select(F.col("slice").alias("large")))
            for i in range(size):
                found = found.join(large, F.col(f"within{i}") == F.col("large"), "left_semi")
        levels.append(reliable_checkpoint(found.groupBy("slice").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
                                          .filter(F.col("n") >= least)))
    overall = total["e"] / total["n"] if total["n"] else 0.0
    rate = F.col("e") / F.col("n")
    return reduce(DataFrame.unionAll, levels).select(
        "slice.*", F.col("n").alias("n_rows"), F.col("e").alias("n_errors"), rate.alias("error_rate"), (rate - overall).alias("excess"))

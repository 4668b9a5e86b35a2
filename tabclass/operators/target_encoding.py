"""A category as one number: the share of positives among its other rows.

Rows are dealt into folds, and a training row's number comes from the other folds
only, so neither its own label nor that of another row of its key can leak into it.
Small categories are drawn towards the overall share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_target_encoding(rows: DataFrame, category: str, label: str, train: str, fold: str, weight: float,
                         out: str) -> DataFrame:
    """``rows`` with ``out`` = (r + weight m) / (n + weight).

    n counts the training rows of the row's category, r those with label 1, and m is
    the share of label 1 among all training rows. For a training row (boolean column
    ``train``) rows of its own ``fold`` are left out of all three. A category
    that is null or has no other row gets m, which is 0.5 where there are no other rows at all.
    The categories are joined, so there may be any number of them.
    """
    counted = rows.filter(train).groupBy(category, fold).agg(F.count("*").alias("n"), F.sum(label).alias("r"))
    folds = {r[0]: (r["n"], r["r"]) for r in counted.groupBy(fold).agg(F.sum("n").alias("n"), F.sum("r").alias("r")).collect()}
    n_all, r_all = (sum(f[k] for f in folds.values()) for k in (0, 1))

    def share(n: float, r: float) -> float:
        return r / n if n else 0.5

    # Null stands for the rows outside the training set, which may use every fold.
    means = F.create_map(*[F.lit(x) for f, (n, r) in folds.items() for x in (f, share(n_all - n, r_all - r))]) if folds else None
    own = F.when(F.col(train), F.col(fold))
    mean = F.lit(share(n_all, r_all)) if means is None else F.coalesce(F.element_at(means, own), F.lit(share(n_all, r_all)))
    by_fold = F.collect_list(F.when(F.col(fold).isNotNull(), F.struct(fold, F.struct("n", "r"))))
    whole = counted.groupBy(F.col(category).alias("__category")).agg(
        F.sum("n").alias("__n"), F.sum("r").alias("__r"), F.map_from_entries(by_fold).alias("__folds"))
    joined = rows.join(whole, F.col(category) == F.col("__category"), "left")
    same_fold = F.element_at("__folds", own)
    n, r = (F.coalesce(F.col(f"__{x}"), F.lit(0)) - F.coalesce(same_fold[x], F.lit(0)) for x in "nr")
    return joined.withColumn(out, (r + weight * mean) / (n + weight)).select(*rows.columns, out)

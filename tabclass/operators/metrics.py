"""Classification metrics as distributed aggregates.

* accuracy and confusion counts: one grouped aggregate;
* exact ROC AUC: scores grouped to (score, positives, negatives), then the
  two-level running sums of :mod:`tabclass.operators.ranking`;
* binned ROC AUC: at most ``max_bins`` quantile bins per column, one pass to
  find the bins and one to count them;
* ROC points: the same running sums in descending score order.

AUC is the share of (positive, negative) pairs ranked correctly, ties
counting half: with p positives and n negatives per distinct score and N the
running count of negatives up to and including that score in ascending
order, AUC = sum(p * (N - n/2)) / (P * Nn). It is null when a class is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.expressions import present_value, safe_ratio
from tabclass.operators.ranking import running_sums


def accuracy(scored: DataFrame, label: str, prediction: str,
             group: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label (null for no rows)."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return scored.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.avg(hit).alias("accuracy"))


def confusion_counts(scored: DataFrame, label: str, prediction: str,
                     group: Sequence[str] = ()) -> DataFrame:
    """True/false positives and negatives and accuracy, per group."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*group).agg(
        F.count_if((p == 1.0) & (y == 1.0)).cast("bigint").alias("tp"),
        F.count_if((p == 1.0) & (y == 0.0)).cast("bigint").alias("fp"),
        F.count_if((p == 0.0) & (y == 0.0)).cast("bigint").alias("tn"),
        F.count_if((p == 0.0) & (y == 1.0)).cast("bigint").alias("fn"),
        F.count(F.lit(1)).alias("__n"),
    ).select(*group, "tp", "fp", "tn", "fn",
             safe_ratio(F.col("tp") + F.col("tn"), F.col("__n")).alias("accuracy"))


def long_scores(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Unpivot score columns to (column, score, label), dropping null and NaN scores."""
    structs = [F.struct(F.lit(c).alias("column"),
                        present_value(F.col(c), df.schema[c].dataType).cast("double").alias("score"))
               for c in cols]
    return (df.select(F.col(label).cast("double").alias("label"), F.inline(F.array(*structs)))
            .filter(F.col("score").isNotNull())
            .select("column", "score", "label"))


def score_counts(long: DataFrame, group: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per (group, distinct score); partial aggregation first."""
    y = F.col(label)
    return long.groupBy(*group, score).agg(
        F.count_if(y == 1.0).cast("bigint").alias("p"),
        F.count_if(y != 1.0).cast("bigint").alias("n"))


def auc_from_counts(counts: DataFrame, group: Sequence[str], score: str = "score") -> DataFrame:
    """Exact AUC per group from (group, score, p, n) rows, one row per distinct score."""
    summed = running_sums(counts, group, F.col(score).asc(), ["n"])
    return summed.groupBy(*group).agg(
        F.sum(F.col("p") + F.col("n")).cast("bigint").alias("n_rows"),
        F.sum("p").cast("bigint").alias("n_positive"),
        F.sum("n").cast("bigint").alias("__neg"),
        F.sum(F.col("p") * (F.col("cum_n") - F.col("n") / F.lit(2.0))).alias("__s"),
    ).select(*group, "n_rows", "n_positive",
             F.when((F.col("n_positive") > 0) & (F.col("__neg") > 0),
                    F.col("__s") / (F.col("n_positive").cast("double") * F.col("__neg")))
             .alias("auc"))


def roc_auc(scored: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC of one score column per group: n_rows, n_positive, auc."""
    long = scored.select(*group, F.col(score).cast("double").alias("score"),
                         F.col(label).cast("double").alias("label")).filter(
        F.col("score").isNotNull() & ~F.isnan("score"))
    if not group:
        long = long.withColumn("__g", F.lit(0))
        return auc_from_counts(score_counts(long, ["__g"]), ["__g"]).drop("__g")
    return auc_from_counts(score_counts(long, group), group)


def column_aucs(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Exact AUC of each column used alone as a score: column, n_rows, n_positive, auc."""
    return every_column(
        auc_from_counts(score_counts(long_scores(df, cols, label), ["column"]), ["column"]), cols)


def every_column(aucs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column; a column without any value has 0 rows and a null AUC."""
    names = aucs.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(aucs, "column", "left").fillna(
        0, [c for c in aucs.columns if c.startswith("n_")])


def every_split(report: DataFrame) -> DataFrame:
    """One row for each of train and test; an empty split has counts of 0 and null measures."""
    names = report.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    counts = [c for c, kind in report.dtypes if kind == "bigint"]
    return names.join(report, "split", "left").fillna(0, counts)


def roc_points(scored: DataFrame, label: str, score: str) -> DataFrame:
    """ROC curve: (position, threshold, fpr, tpr) at every distinct score, descending.

    Position 0 is the origin with a null threshold; each later point counts
    the rows scoring at least its threshold.
    """
    long = scored.select(F.col(score).cast("double").alias("score"),
                         F.col(label).cast("double").alias("label"),
                         F.lit(0).alias("__g")).filter(
        F.col("score").isNotNull() & ~F.isnan("score"))
    counts = score_counts(long, ["__g"]).withColumn("one", F.lit(1).cast("bigint"))
    totals = counts.agg(F.sum("p").alias("P"), F.sum("n").alias("N")).collect()[0]
    pos, neg = totals["P"] or 0, totals["N"] or 0
    summed = running_sums(counts, ["__g"], F.col("score").desc(), ["p", "n", "one"])
    points = summed.select(
        F.col("cum_one").cast("bigint").alias("position"),
        F.col("score").alias("threshold"),
        safe_ratio(F.col("cum_n"), F.lit(neg)).alias("fpr"),
        safe_ratio(F.col("cum_p"), F.lit(pos)).alias("tpr"))
    spark = scored.sparkSession
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)],
                                   "position bigint, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def binned_column_aucs(df: DataFrame, cols: Sequence[str], label: str,
                       max_bins: int = 1000, quantile_bins: int = 500,
                       sketch_k: int = 4000) -> DataFrame:
    """AUC of each column from at most ``max_bins`` contiguous score bins.

    Pass 1 unpivots the scores and builds, per column, a KLL quantile sketch
    (rank error about 1.7/``sketch_k``) and a distinct-count estimate; the
    sketches merge across tasks, so the pass is one grouped aggregate with a
    handful of rows per task crossing the shuffle. Columns whose estimate is
    near ``max_bins`` (five standard errors or more to each side) have their distinct
    values counted exactly. Columns with at most ``max_bins`` distinct values
    use the values themselves as bins, which is exact; the others are bucketed at the ``quantile_bins``-quantile cut
    points by a JVM binary search, so each bin holds about 1/``quantile_bins``
    of the rows and ties inside a bin shift the AUC by at most half a bin's
    share. Pass 2 counts positives and negatives per (column, bin) and
    computes the AUC of those counts.
    """
    probs = [i / quantile_bins for i in range(1, quantile_bins + 1)]
    sketches = (long_scores(df, cols, label).groupBy("column").agg(
        F.kll_sketch_agg_double("score", sketch_k).alias("sketch"),
        F.approx_count_distinct("score", 0.05).alias("distinct")))
    stats = {r["column"]: r for r in sketches.select(
        "column", "distinct",
        F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p) for p in probs]))
        .alias("cuts")).collect()}
    distinct = {c: r["distinct"] or 0 for c, r in stats.items()}
    near = [c for c in cols if 0.75 * max_bins < distinct.get(c, 0) <= 1.35 * max_bins]
    if near:
        distinct |= {r["column"]: r["n"] for r in long_scores(df, near, label).select("column", "score").distinct()
                     .groupBy("column").agg(F.count("*").alias("n")).collect()}
    splits_by_col: dict[str, list[float] | None] = {}
    for c in cols:
        row = stats.get(c)
        if row is None or distinct[c] <= max_bins or not row["cuts"]:
            splits_by_col[c] = None
        else:
            inner = sorted(set(float(x) for x in row["cuts"]))[:-1]
            splits_by_col[c] = [float("-inf")] + inner + [float("inf")]
    present = df.select(F.col(label).cast("double").alias("label"), *[
        present_value(F.col(c), df.schema[c].dataType).cast("double").alias(f"v{i}")
        for i, c in enumerate(cols)])
    binned_cols = [i for i, c in enumerate(cols) if splits_by_col[c] is not None]
    if binned_cols:
        bucketizer = Bucketizer(
            splitsArray=[splits_by_col[cols[i]] for i in binned_cols],
            inputCols=[f"v{i}" for i in binned_cols],
            outputCols=[f"b{i}" for i in binned_cols],
            handleInvalid="keep")
        present = bucketizer.transform(present.na.fill(float("nan"),
                                                       [f"v{i}" for i in binned_cols]))
    structs = []
    for i, c in enumerate(cols):
        if splits_by_col[c] is None:
            key = F.col(f"v{i}")
        else:
            key = F.when(~F.isnan(F.col(f"v{i}")), F.col(f"b{i}"))
        structs.append(F.struct(F.lit(c).alias("column"), key.alias("score")))
    long = (present.select("label", F.inline(F.array(*structs)))
            .filter(F.col("score").isNotNull()))
    counts = score_counts(long, ["column"])
    # At most ~max_bins rows per column remain, so a per-column window is bounded.
    w = Window.partitionBy("column").orderBy("score").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = counts.withColumn("cum_n", F.sum("n").over(w))
    return every_column(summed.groupBy("column").agg(
        F.sum(F.col("p") + F.col("n")).cast("bigint").alias("n_rows"),
        F.sum("p").alias("__pos"), F.sum("n").alias("__neg"),
        F.sum(F.col("p") * (F.col("cum_n") - F.col("n") / F.lit(2.0))).alias("__s"),
    ).select("column", "n_rows",
             F.when((F.col("__pos") > 0) & (F.col("__neg") > 0),
                    F.col("__s") / (F.col("__pos").cast("double") * F.col("__neg")))
             .alias("auc")), cols)


def hard_and_score_auc(scored: DataFrame, label: str, prediction: str, score: str,
                       group: Sequence[str]) -> DataFrame:
    """Per group: rows, AUC of the 0/1 predictions and AUC of the raw scores."""
    structs = F.array(
        F.struct(F.lit("hard").alias("kind"), F.col(prediction).cast("double").alias("score")),
        F.struct(F.lit("score").alias("kind"), F.col(score).cast("double").alias("score")))
    long = scored.select(*group, F.col(label).cast("double").alias("label"), F.inline(structs))
    aucs = auc_from_counts(score_counts(long, [*group, "kind"]), [*group, "kind"])
    return aucs.groupBy(*group).agg(
        F.max("n_rows").alias("n_rows"),
        F.max(F.when(F.col("kind") == "hard", F.col("auc"))).alias("auc_hard"),
        F.max(F.when(F.col("kind") == "score", F.col("auc"))).alias("auc_score"))


def majority_accuracy(df: DataFrame, label: str, split: str,
                      fit_value: str = "train", tie: float = 1.0) -> DataFrame:
    """Accuracy of always predicting the training split's most frequent label."""
    row = df.filter(F.col(split) == fit_value).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"),
        F.count_if(F.col(label) != 1.0).alias("neg")).first()
    majority = 1.0 if (row["pos"] or 0) >= (row["neg"] or 0) else 0.0
    if tie != 1.0 and (row["pos"] or 0) == (row["neg"] or 0):
        majority = tie
    return df.groupBy(split).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(majority).alias("majority"),
        F.avg((F.col(label) == F.lit(majority)).cast("double")).alias("accuracy"))


def predicted(score: Column, threshold: float) -> Column:
    """1.0 where the score exceeds the threshold strictly, else 0.0."""
    return F.when(score > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))

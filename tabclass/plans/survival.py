"""Jobs over the passenger table: cleaning, profiles, encoders and models.

Every job takes a ``SparkSession`` and the folder holding the tables, reads
``passengers`` from it and returns a DataFrame. The label is ``Survived``
(1 survived), used as a 0/1 double by the models.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit
from tabclass.operators import cleaning, metrics, profiling
from tabclass.operators.encoding import fit_one_hot, frequency_table
from tabclass.operators.splitting import with_class_ranks
from tabclass.operators.tuning import cross_validated_search, fit_encoders, grid
from tabclass.plans import comparison, workflows
from tabclass.plans.reports import (
    grid_frame,
    new_reports_path,
    terms_frame,
    tuned_summary,
    write_reports,
)
from tabclass.plans.specs import (
    SURVIVAL_IMPUTED,
    SURVIVAL_INDEXED,
    SURVIVAL_INPUTS,
    SURVIVAL_LINEAR_FEATURES,
    SURVIVAL_MODEL_COLUMNS,
    SURVIVAL_NUMERIC,
    SURVIVAL_ONE_HOT,
    SURVIVAL_TUNED,
)
from tabclass.session import spread
from tabclass.sources.csv_files import schema_report
from tabclass.sources.tables import passengers

SPLIT_SEED, TRAIN_SHARE = 1, 0.8


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("Survived").cast("double"))


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers with all six inputs present and not NaN, split 80/20 by a keyed hash."""
    rows = cleaning.complete_cases(labelled(passengers(spark, folder)), SURVIVAL_INPUTS,
                                   nan_is_missing=True)
    return rows.withColumn("split", F.when(
        keyed_unit(SPLIT_SEED, "PassengerId") < F.lit(TRAIN_SHARE), F.lit("train"))
        .otherwise(F.lit("test")))


def survival_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers with a known age, with the columns the survival model uses."""
    return cleaning.complete_cases(passengers(spark, folder), ["Age"]).select(
        *SURVIVAL_MODEL_COLUMNS)


def survival_labeled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers as (label, class, age, relatives, fare), age and fare mean-imputed."""
    df = passengers(spark, folder)
    filled = cleaning.impute_mean(df, SURVIVAL_IMPUTED)
    return filled.select("PassengerId", F.col("Survived").cast("double").alias("label"),
                         F.array(*[F.col(c).cast("double") for c in SURVIVAL_LINEAR_FEATURES])
                         .alias("features"))


def survival_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of class, age, relatives and fare, each alone, for survival."""
    df = labelled(passengers(spark, folder))
    return metrics.column_aucs(df, SURVIVAL_LINEAR_FEATURES, "label")


def survival_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers with a known age, split 80/20 by u(1, PassengerId)."""
    rows = cleaning.complete_cases(passengers(spark, folder), ["Age"])
    u = keyed_unit(SPLIT_SEED, "PassengerId")
    return rows.select("PassengerId", "Survived", u.alias("u")).withColumn(
        "split", F.when(F.col("u") < F.lit(TRAIN_SHARE), F.lit("train")).otherwise(F.lit("test")))


def survival_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator slots of the ticket class, fitted on training passengers."""
    rows = model_rows(spark, folder)
    codes = fit_one_hot(rows.filter(F.col("split") == "train"), SURVIVAL_ONE_HOT)
    c = SURVIVAL_ONE_HOT[0]
    return rows.select("PassengerId", "split", F.lit(c).alias("column"),
                       F.col(c).cast("int").alias("code"), F.lit(codes.width(c)).alias("width"),
                       codes.slot(c).alias("slot"))


def survival_string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of Sex on training passengers."""
    train = model_rows(spark, folder).filter(F.col("split") == "train")
    return frequency_table(train, SURVIVAL_INDEXED[0])


def survival_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Class slots, sex index, age, relatives and fare as one vector per passenger."""
    rows = model_rows(spark, folder)
    _, _, layout = fit_encoders(rows.filter(F.col("split") == "train"), SURVIVAL_ONE_HOT,
                                SURVIVAL_INDEXED, SURVIVAL_NUMERIC)
    return rows.select("PassengerId", "split", "label", layout.array().alias("features"))


def survival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of every passenger column."""
    return profiling.describe(passengers(spark, folder))


def survival_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null counts of the model's columns among passengers with a known age."""
    rows = cleaning.complete_cases(passengers(spark, folder), ["Age"])
    return profiling.non_null_counts(rows, SURVIVAL_MODEL_COLUMNS[1:])


def survival_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per survival label and their share."""
    return profiling.class_counts(passengers(spark, folder), "Survived")


def tuned_search(spark: SparkSession, folder: str):
    """The 180-setting hold-out search on the training split, and the refit."""
    return workflows.tuned_search(passengers(spark, folder), SURVIVAL_TUNED, keep=["Survived"])


def survival_tuned_logistic(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """End-to-end tuned survival model: rows, positives and accuracy per split.

    The input's schema, the non-null counts of the model's columns among
    passengers with a known age, and the coefficients are written as tables
    ``schema``, ``non_null_counts`` and ``coefficients`` under
    ``reports_path``, by default a new folder.
    """
    rows, result = tuned_search(spark, folder)
    write_reports({"schema": schema_report(passengers(spark, folder)),
                   "non_null_counts": survival_non_null_counts(spark, folder),
                   "coefficients": terms_frame(spark, result.refit.model)},
                  reports_path or new_reports_path(spark, "survival_tuned"))
    return tuned_summary(spark, rows, result, "label")


def survival_tuned_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the refitted tuned survival model."""
    rows, result = tuned_search(spark, folder)
    rows.unpersist()
    return terms_frame(spark, result.refit.model)


def survival_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of each of the 180 settings, marking the winner."""
    rows, result = tuned_search(spark, folder)
    rows.unpersist()
    return grid_frame(spark, result)


def survival_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Test passengers the tuned model predicts wrongly, with their probability."""
    rows, result = tuned_search(spark, folder)
    model = result.refit
    test = rows.filter(F.col("split") == "test")
    scored = test.select("PassengerId", "Age", "Sex", "Pclass", "Survived",
                         model.probability().alias("probability"))
    scored = scored.withColumn("prediction", metrics.predicted(F.col("probability"), 0.5))
    wrong = scored.filter(F.col("prediction") != F.col("Survived").cast("double")).select(
        "PassengerId", "Age", "Sex", "Pclass", "Survived", "prediction", "probability")
    rows.unpersist()
    return wrong


def survival_cross_validation(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """The survival model tuned by three-fold cross-validation on exactly stratified folds.

    Four fifths of each class are training rows. One row per fold, predicted by the
    winning setting's fit on the other two, and one per split, predicted by its refit. The
    accuracy of every setting on every fold is written as table ``accuracies`` under
    ``reports_path``, by default a new folder.
    """
    spec, folds = SURVIVAL_TUNED, 3
    rows = cleaning.complete_cases(labelled(passengers(spark, folder)), SURVIVAL_INPUTS, nan_is_missing=True)
    rank, size = F.col("class_rank"), F.col("class_rows")
    rows = with_class_ranks(rows, "label", spec.key, SPLIT_SEED).select(
        "label", *SURVIVAL_INPUTS, F.when(rank < F.floor(4 * size / 5), "train").otherwise("test").alias("split"),
        (rank % folds).cast("int").alias("fold"))
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    settings = grid(spec.reg_grid, spec.enet_grid)
    found = cross_validated_search(train, "fold", folds, "label", SURVIVAL_ONE_HOT, SURVIVAL_INDEXED, SURVIVAL_NUMERIC, settings)

    positive = {r["fold"]: r["n"] for r in train.groupBy("fold").agg(F.count_if(F.col("label") == 1.0).alias("n")).collect()}
    report = [(f"fold_{i}", n, positive.get(i, 0), found.correct[i][found.best] / n if n else None)
              for i, n in enumerate(found.fold_rows)]
    hit = (metrics.predicted(found.refit.margin(), 0.0) == F.col("label")).cast("double")
    splits = {r["split"]: r for r in rows.groupBy("split").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1.0).alias("p"), F.avg(hit).alias("accuracy")).collect()}
    rows.unpersist()
    report += [(s, *((splits[s]["n"], splits[s]["p"], splits[s]["accuracy"]) if s in splits else (0, 0, None))) for s in ("train", "test")]
    accuracies = [(i, reg, ratio, n, found.correct[i][k] / n if n else None)
                  for i, n in enumerate(found.fold_rows) for k, (reg, ratio) in enumerate(settings)]
    write_reports({"accuracies": spark.createDataFrame(
        accuracies, "fold int, reg_param double, elastic_net_param double, n_rows bigint, accuracy double")},
        reports_path or new_reports_path(spark, "survival_cross_validation"))
    return spark.createDataFrame([(*r, *settings[found.best]) for r in report],
                                 "part string, n_rows bigint, n_positive bigint, accuracy double, reg_param double, elastic_net_param double")


def survival_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed survival per probability decile on test passengers.

    Deciles come from quantile cut points of the tuned model's probabilities
    (one sketch aggregate), so no window has to order all rows in one task. One
    row per decile: passengers, mean predicted probability and observed survival
    rate. Where cut points coincide, the deciles between them have no row.
    """
    rows, result = tuned_search(spark, folder)
    test = rows.filter(F.col("split") == "test").select(
        F.col("label"), result.refit.probability().alias("probability"))
    cuts = test.agg(F.percentile_approx("probability", [i / 10 for i in range(1, 10)], 10000)
                    .alias("q")).collect()[0]["q"] or []
    decile = sum(((F.col("probability") >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
    out = test.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("observed_rate"))
    out = spark.createDataFrame(out.collect(), out.schema)
    rows.unpersist()
    return out


def survival_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression against L2 and L1 linear SVMs on passenger survival."""
    return spark.createDataFrame(comparison.compare_classifiers(
        passengers(spark, folder), comparison.SURVIVAL_COMPARISON).metrics, comparison.METRICS)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what some jobs return, over a view per table.

SURVIVAL_COMPLETE_CASES_SQL = """
SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare
FROM passengers WHERE Age IS NOT NULL
"""

SURVIVAL_CLASS_COUNTS_SQL = """
SELECT Survived, count(*)::BIGINT AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM passengers GROUP BY Survived
"""

SURVIVAL_KEYED_SPLIT_SQL = """
SELECT PassengerId, Survived, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, ('0x' || substr(md5('1:' || PassengerId::VARCHAR), 1, 8))::BIGINT
                / 4294967296e0 AS u
      FROM passengers WHERE Age IS NOT NULL)
"""

SURVIVAL_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i}::INT AS position, '{c}' AS \"column\", count({c})::BIGINT AS count "
    f"FROM passengers WHERE Age IS NOT NULL"
    for i, c in enumerate(["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]))

SURVIVAL_FEATURE_AUC_SQL = """
WITH long AS (
  SELECT "column", score, Survived FROM (
    SELECT Survived, 'Pclass' AS "column", Pclass::DOUBLE AS score FROM passengers
    UNION ALL SELECT Survived, 'Age', Age FROM passengers
    UNION ALL SELECT Survived, 'SibSp', SibSp::DOUBLE FROM passengers
    UNION ALL SELECT Survived, 'Parch', Parch::DOUBLE FROM passengers
    UNION ALL SELECT Survived, 'Fare', Fare FROM passengers)
  WHERE score IS NOT NULL AND lower(score::VARCHAR) <> 'nan'),
counts AS (
  SELECT "column", score, count(*) FILTER (WHERE Survived = 1) AS p,
         count(*) FILTER (WHERE Survived <> 1) AS n
  FROM long GROUP BY "column", score),
cum AS (
  SELECT *, sum(n) OVER (PARTITION BY "column" ORDER BY score
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
  FROM counts)
SELECT "column", sum(p + n)::BIGINT AS n_rows, sum(p)::BIGINT AS n_positive,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (cn - n / 2e0)) / (sum(p)::DOUBLE * sum(n)) END AS auc
FROM cum GROUP BY "column"
"""

"""Jobs over the student-year table: labels, cleaning, profiles, splits and models.

Every job takes a ``SparkSession`` and the folder holding the tables, reads
``student_years`` from it and returns a DataFrame. Rows are modelled when
their outcome is exactly one of the accepted values; the label ``flag`` is
1.0 for a retained student and 0.0 for a withdrawal.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import (
    binary_label,
    is_missing,
    keyed_unit,
    numeric_columns,
    present_value,
    safe_ratio,
    sigmoid,
    unpivot_rows,
)
from tabclass.operators import cleaning, dedup, metrics, profiling
from tabclass.operators.encoding import fit_one_hot, frequency_table
from tabclass.operators.logistic import LinearModel, logistic_unpenalized
from tabclass.operators.normal_imputation import fit_normal, impute_normal
from tabclass.operators.splitting import with_keyed_split, with_random_split
from tabclass.operators.svm import SvmConfig, fit_svms
from tabclass.operators.tuning import fit_encoded, fit_encoders
from tabclass.operators.uncertainty import clustered_errors
from tabclass.plans import comparison, workflows
from tabclass.plans.specs import (
    RETENTION_ACCEPTED,
    RETENTION_CSV_COLUMNS,
    RETENTION_ID_NUMERIC,
    RETENTION_IMPUTED,
    RETENTION_INDEXED,
    RETENTION_INPUTS,
    RETENTION_KEY,
    RETENTION_LINEAR_FEATURES,
    RETENTION_NUMERIC,
    RETENTION_ONE_HOT,
    RETENTION_POSITIVE,
    RETENTION_ROW_ID,
    RETENTION_TUNED,
    RETENTION_YEAR_NUMERIC,
)
from tabclass.plans.reports import (
    grid_frame,
    new_reports_path,
    terms_frame,
    tuned_summary,
    write_reports,
)
from tabclass.session import input_table_path, spread
from tabclass.sources.tables import student_years

# A fixed five-feature logistic model used to check scoring jobs:
# intercept, then weights for income and the min, avg, max and std maths unit scores.
CHECK_INTERCEPT = -2.5
CHECK_WEIGHTS = [0.00001, 0.01, 0.03, -0.005, -0.02]

# Seeds and training shares of the keyed splits.
TUNED_SPLIT_SEED, TUNED_TRAIN_SHARE = 1, 0.7
COMPARISON_SPLIT_SEED, COMPARISON_TRAIN_SHARE = 11, 0.7
FIXED_REG, FIXED_RATIO = 0.3, 0.8


# ---------------------------------------------------------------- building blocks

def accepted(df: DataFrame) -> DataFrame:
    """Rows whose outcome is exactly an accepted value, with the 0/1 ``flag``."""
    return (cleaning.filter_values(df, "retained_completed_sy", RETENTION_ACCEPTED)
            .withColumn("flag", binary_label("retained_completed_sy", RETENTION_POSITIVE)))


def eligible_rows(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(student_years(spark, folder))


def profiled_columns(df: DataFrame) -> list[str]:
    """Int and double columns that describe a student (not ids or start years)."""
    return numeric_columns(df, RETENTION_ID_NUMERIC + RETENTION_YEAR_NUMERIC)


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows with all 22 inputs present and not NaN, split by student (seed 1, 70%)."""
    rows = cleaning.complete_cases(eligible_rows(spark, folder), RETENTION_INPUTS,
                                   nan_is_missing=True)
    return with_keyed_split(rows, "studentid", TUNED_SPLIT_SEED, TUNED_TRAIN_SHARE)


def imputed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows with the eleven imputed columns filled with their means."""
    rows = eligible_rows(spark, folder)
    return cleaning.impute_mean(rows, RETENTION_IMPUTED)


def comparison_rows(spark: SparkSession, folder: str, impute_before_split: bool = False) -> DataFrame:
    """Eligible rows split by student (seed 11, 70%), the five features imputed
    with means of the training split, or of all rows with ``impute_before_split``."""
    return comparison.comparison_rows(student_years(spark, folder), comparison.RETENTION_COMPARISON, impute_before_split)


def check_model() -> LinearModel:
    return LinearModel(list(RETENTION_LINEAR_FEATURES), list(CHECK_WEIGHTS), CHECK_INTERCEPT)


def score_examples(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Append margin, probability and prediction (probability > 0.5) to examples."""
    feats = [F.col("features")[i] for i in range(len(model.coefficients))]
    margin = model.margin(feats)
    return examples.select(*[c for c in examples.columns if c != "features"],
                           margin.alias("margin")).withColumns({
        "probability": sigmoid(F.col("margin")),
        "prediction": metrics.predicted(sigmoid(F.col("margin")), 0.5)})




# ---------------------------------------------------------------- labels and cleaning

def retention_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible student-year rows with the 0/1 retention label."""
    return eligible_rows(spark, folder).select(
        "studentid", "schoolid", "label_school_year", "extracted_at",
        "retained_completed_sy", "flag")


def retention_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows whose 22 inputs are non-null (NaN passes), with their NaN count."""
    rows = cleaning.complete_cases(eligible_rows(spark, folder), RETENTION_INPUTS)
    return rows.select("studentid", "label_school_year", "extracted_at", "flag",
                       cleaning.count_nan_expr(rows, RETENTION_INPUTS).alias("n_nan"))


def retention_impute_means(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows with eleven columns' nulls and NaN replaced by column means."""
    return imputed_rows(spark, folder).select(*RETENTION_ROW_ID, "flag", *RETENTION_IMPUTED)


def retention_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of present values of the eleven imputed columns."""
    return profiling.column_means(eligible_rows(spark, folder), RETENTION_IMPUTED)


def retention_impute_train_means(spark: SparkSession, folder: str) -> DataFrame:
    """Imputation with means fitted on the training split, applied to both splits."""
    rows = with_keyed_split(eligible_rows(spark, folder), "studentid",
                            COMPARISON_SPLIT_SEED, COMPARISON_TRAIN_SHARE)
    means = cleaning.fit_means(rows.filter(F.col("split") == "train"), RETENTION_IMPUTED)
    return cleaning.fill_with_means(rows, means).select(
        *RETENTION_ROW_ID, "split", "flag", *RETENTION_IMPUTED)


def retention_multivariate_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven columns' missing values filled from each row's other values, by the
    normal distribution that fits the training rows' present values best."""
    rows = with_keyed_split(eligible_rows(spark, folder), "studentid",
                            COMPARISON_SPLIT_SEED, COMPARISON_TRAIN_SHARE)
    model = fit_normal(rows.filter(F.col("split") == "train"), RETENTION_IMPUTED)
    return impute_normal(rows.select(*RETENTION_ROW_ID, "split", "flag", *RETENTION_IMPUTED), model)


def rejoined_columns(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """One-column imputed frames inner-joined on the row key, and the cached rows that
    they read, for the caller to release.

    Repeats are collapsed, and the imputed rows cached, dealt out and sorted by key.
    The cache keeps partitioning and order, so the twelve frames join without
    another scan, shuffle or sort.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = (eligible_rows(spark, folder)
                .select(*RETENTION_ROW_ID, "flag", *RETENTION_IMPUTED)
                .dropDuplicates(RETENTION_ROW_ID))
    imputed = (cleaning.impute_mean(distinct, RETENTION_IMPUTED)
               .repartition(parts, *RETENTION_ROW_ID)
               .sortWithinPartitions(*RETENTION_ROW_ID).persist(StorageLevel.MEMORY_AND_DISK))
    imputed.count()  # only a filled cache tells the joins how it is partitioned
    frames = [imputed.select(*RETENTION_ROW_ID, "flag")]
    frames += [imputed.select(*RETENTION_ROW_ID, c) for c in RETENTION_IMPUTED]
    return cleaning.join_on_key(frames, RETENTION_ROW_ID), imputed


def retention_imputed_rejoin(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Imputed columns rebuilt as one-column frames inner-joined on the row key.

    The result is written as a table, which a rerun replaces, and no cache is left.
    """
    path = out_path or input_table_path(spark, "retention_imputed_rejoin", folder)
    joined, cached = rejoined_columns(spark, folder)
    joined.write.mode("overwrite").parquet(path)
    cached.unpersist()
    return spark.read.parquet(path)


def retention_drop_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after dropping every row whose income equals the first row's."""
    rows = imputed_rows(spark, folder).select(*RETENTION_ROW_ID, "income")
    return cleaning.drop_matching_first(rows, "income", RETENTION_ROW_ID)


def retention_labeled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed rows as (label, dense vector of income and four maths scores)."""
    return cleaning_examples(imputed_rows(spark, folder))


def cleaning_examples(rows: DataFrame) -> DataFrame:
    return rows.select(*RETENTION_ROW_ID, F.col("flag").alias("label"),
                       F.array(*[F.col(c).cast("double") for c in RETENTION_LINEAR_FEATURES])
                       .alias("features"))


# ---------------------------------------------------------------- profiles and counts

def retention_imputed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of the eleven columns after imputation."""
    return profiling.numeric_profile(imputed_rows(spark, folder), RETENTION_IMPUTED)


def retention_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of every column but the extract time."""
    df = student_years(spark, folder)
    return profiling.describe(df, [c for c in df.columns if c != "extracted_at"])


def retention_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count of every column."""
    return profiling.non_null_counts(student_years(spark, folder))


def retention_null_nan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null and NaN counts of every column, told apart."""
    return profiling.null_nan_counts(student_years(spark, folder))


def retention_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows per label and their share."""
    return profiling.class_counts(eligible_rows(spark, folder), "flag")


def retention_count_where(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an accepted outcome, and all rows."""
    return profiling.count_where(student_years(spark, folder),
                                 F.col("retained_completed_sy").isin(RETENTION_ACCEPTED))


def retention_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows by student, school year and extract time."""
    return profiling.first_rows(student_years(spark, folder), 20, RETENTION_ROW_ID)


def retention_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric profile of the student-describing columns per label."""
    rows = eligible_rows(spark, folder)
    return profiling.grouped_numeric_profile(rows, "flag", profiled_columns(rows)).select(
        "flag", "column", F.col("count").cast("bigint"), "mean", "stddev", "min", "max")


def retention_class_counts_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows per school, split by label, with the retained share.

    A grouped aggregate: partial aggregation on every partition turns a school
    holding a tenth of the rows into one partial row per task before the shuffle.
    """
    rows = eligible_rows(spark, folder)
    return rows.groupBy("schoolid").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("flag") == 1.0).cast("bigint").alias("n_retained"),
        F.count_if(F.col("flag") == 0.0).cast("bigint").alias("n_withdrawn"),
    ).withColumn("retained_share", safe_ratio(F.col("n_retained"), F.col("n_rows")))


def retention_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct students per raw outcome value, null included."""
    df = student_years(spark, folder)
    status = F.col("retained_completed_sy")
    return df.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("studentid").cast("bigint").alias("n_students"),
    ).withColumn("accepted", F.coalesce(F.col("status").isin(RETENTION_ACCEPTED), F.lit(False)))


def retention_missing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (null or NaN) values of the 22 inputs per school year."""
    return profiling.missing_by_group(student_years(spark, folder), "label_school_year",
                                      RETENTION_INPUTS)


def retention_approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and median of each numeric column in one pass (rank error 1e-4 n)."""
    df = student_years(spark, folder)
    cols = numeric_columns(df, RETENTION_ID_NUMERIC)
    return approx_quantiles(df, cols)


def approx_quantiles(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(F.col(c), df.schema[c].dataType).cast("double")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], 10000).alias(f"q{i}")]
    wide = df.agg(*aggs)
    values = [[F.col(f"n{i}"), F.col(f"q{i}")[0], F.col(f"q{i}")[1], F.col(f"q{i}")[2]]
              for i in range(len(cols))]
    return wide.select(unpivot_rows(cols, values, ["n", "q25", "q50", "q75"])).select(
        "column", F.col("n").cast("bigint"), F.col("q25").cast("double"),
        F.col("q50").cast("double"), F.col("q75").cast("double"))


def retention_approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct students per school and school year, one pass.

    The estimate is an HLL sketch (log2 K = 14, about 0.8% standard error);
    small groups stay in the sketch's exact coupon mode.
    """
    df = student_years(spark, folder)
    return df.groupBy("schoolid", "label_school_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("studentid"), 14))
        .cast("bigint").alias("n_students"))


def retention_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return dedup.repeated_rows(student_years(spark, folder), RETENTION_ROW_ID)


def retention_conflicting_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Student school years delivered in several extracts, and how outcomes differ."""
    return dedup.conflicting_extracts(student_years(spark, folder), RETENTION_KEY,
                                      "extracted_at", "retained_completed_sy")


def latest_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest extract of each (student, school year), all columns."""
    return dedup.latest_per_key(student_years(spark, folder), RETENTION_KEY, "extracted_at")


def retention_latest_extracts(spark: SparkSession, folder: str,
                              out_path: str | None = None) -> DataFrame:
    """Write the latest extract per (student, school year) as a table and read it back.

    The table is partitioned on disk by the label year's start, so jobs on one
    year read only that year. Rows keep the aggregate's hash partitioning on
    the key (no extra shuffle, and no year funnelled into one task) and are
    sorted within each task by year and student, so files are written one
    year at a time and carry tight student ranges. A rerun overwrites it.
    """
    path = out_path or input_table_path(spark, "retention_latest_extracts", folder)
    latest = latest_extracts(spark, folder)
    (latest.sortWithinPartitions("label_school_start_cal_year", "studentid")
     .write.mode("overwrite").partitionBy("label_school_start_cal_year").parquet(path))
    return spark.read.parquet(path).select(*latest.columns)


def retention_latest_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Students per school year and latest accepted outcome, with shares."""
    latest = accepted(latest_extracts(spark, folder))
    return profiling.grouped_class_counts(latest, "label_school_year", "flag").select(
        "label_school_year", "flag", F.col("n_rows").alias("n_students"), "share")


# ---------------------------------------------------------------- splits

def retention_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows with u(1, studentid) and their 70/30 split."""
    rows = with_keyed_split(eligible_rows(spark, folder), "studentid",
                            TUNED_SPLIT_SEED, TUNED_TRAIN_SHARE, u_col="u")
    return rows.select(*RETENTION_ROW_ID, "flag", "u", "split")


def retention_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows split 70/30 by a seeded random draw per row (seed 1)."""
    rows = with_random_split(eligible_rows(spark, folder), 1, 0.7)
    return rows.select(*RETENTION_ROW_ID, "flag", "split")


def retention_split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split and label, with shares within the split."""
    rows = with_keyed_split(eligible_rows(spark, folder), "studentid",
                            TUNED_SPLIT_SEED, TUNED_TRAIN_SHARE)
    return profiling.grouped_class_counts(rows, "split", "flag")


# ---------------------------------------------------------------- encoders and features

def retention_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots of the three code columns, fitted on training rows."""
    rows = model_rows(spark, folder)
    codes = fit_one_hot(rows.filter(F.col("split") == "train"), RETENTION_ONE_HOT)
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("code"),
                        F.lit(codes.width(c)).alias("width"), codes.slot(c).alias("slot"))
               for c in RETENTION_ONE_HOT]
    return rows.select(*RETENTION_ROW_ID, "split", F.inline(F.array(*structs)))


def retention_string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of special_education values on training rows."""
    train = model_rows(spark, folder).filter(F.col("split") == "train")
    return frequency_table(train.filter(F.col("special_education").isNotNull()),
                           "special_education")


def retention_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 inputs assembled into one feature vector, encoders fitted on training rows."""
    rows = model_rows(spark, folder)
    _, _, layout = fit_encoders(rows.filter(F.col("split") == "train"), RETENTION_ONE_HOT,
                                RETENTION_INDEXED, RETENTION_NUMERIC)
    return rows.select(*RETENTION_ROW_ID, "split", "flag", layout.array().alias("features"))


def retention_majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per split of always predicting the training majority label."""
    return metrics.every_split(
        metrics.majority_accuracy(model_rows(spark, folder), "flag", "split"))


# ---------------------------------------------------------------- scoring a given model

def retention_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability and prediction of the check model on every labelled example."""
    return score_examples(retention_labeled_examples(spark, folder), check_model())


def retention_predict_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 predictions at a per-model threshold: logistic on probability, SVM on margin."""
    examples = retention_labeled_examples(spark, folder)
    feats = [F.col("features")[i] for i in range(len(CHECK_WEIGHTS))]
    logistic = LinearModel(list(RETENTION_LINEAR_FEATURES), CHECK_WEIGHTS, CHECK_INTERCEPT)
    svm = LinearModel(list(RETENTION_LINEAR_FEATURES), CHECK_WEIGHTS, 0.0, "svm")
    settings = [("logistic", 0.5, logistic.probability(feats)),
                ("svm", 0.0, svm.margin(feats))]
    frames = [examples.select(*RETENTION_ROW_ID, F.lit(kind).alias("kind"),
                              F.lit(t).alias("threshold"), score.alias("score"))
              .withColumn("prediction", metrics.predicted(F.col("score"), t))
              for kind, t, score in settings]
    return reduce(DataFrame.unionByName, frames)


def _scored_with_split(spark: SparkSession, folder: str) -> DataFrame:
    scored = retention_score_table(spark, folder)
    return scored.withColumn("split", F.when(
        keyed_unit(COMPARISON_SPLIT_SEED, "studentid") < F.lit(COMPARISON_TRAIN_SHARE),
        F.lit("train")).otherwise(F.lit("test")))


def retention_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and accuracy of the check model per split."""
    return metrics.every_split(metrics.confusion_counts(_scored_with_split(spark, folder), "label", "prediction",
                                    ["split"]))


def retention_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the check model per split, from 0/1 predictions and from probabilities."""
    return metrics.every_split(metrics.hard_and_score_auc(_scored_with_split(spark, folder), "label",
                                      "prediction", "probability", ["split"]))


def retention_roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of the check model on the test split."""
    test = _scored_with_split(spark, folder).filter(F.col("split") == "test")
    return metrics.roc_points(test, "label", "probability")


def retention_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of each student-describing numeric column used alone as a score."""
    rows = eligible_rows(spark, folder)
    return metrics.column_aucs(rows, profiled_columns(rows), "flag")


def retention_feature_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of each numeric column from at most about 1000 ordered bins."""
    rows = eligible_rows(spark, folder)
    return metrics.binned_column_aucs(rows, profiled_columns(rows), "flag", 1000)


# ---------------------------------------------------------------- model comparison

def retention_logistic_unpenalized(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of unpenalised logistic regression on the five imputed features."""
    rows = comparison_rows(spark, folder)
    model = logistic_unpenalized(rows.filter(F.col("split") == "train"),
                                 RETENTION_LINEAR_FEATURES, "flag")
    return terms_frame(spark, model)


def retention_coefficient_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """The unpenalised model's weights with standard errors that take a student's
    rows as one cluster, and 95% intervals; null where the features are dependent."""
    train = comparison_rows(spark, folder).filter(F.col("split") == "train").select(
        "studentid", "flag", *RETENTION_LINEAR_FEATURES)
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    model = logistic_unpenalized(train, RETENTION_LINEAR_FEATURES, "flag")
    errors = clustered_errors(train, model, RETENTION_LINEAR_FEATURES, "flag", "studentid")
    train.unpersist()
    rows = [(i, term, w, *((e, w / e if e else None, w - 1.96 * e, w + 1.96 * e) if e is not None else (None,) * 4))
            for (i, term, w), e in zip(model.terms(), errors or [None] * len(model.terms()))]
    return spark.createDataFrame(rows, "position int, term string, value double, std_error double, z double, "
                                       "low double, high double")


def _svm_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(i, n, w, model.iterations) for i, n, w in model.terms(with_intercept=False)]
    return spark.createDataFrame(rows, "position int, term string, weight double, iterations int")


def retention_svm_l2(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the L2 linear SVM on the five imputed features."""
    rows = comparison_rows(spark, folder)
    model = fit_svms(rows.filter(F.col("split") == "train"), RETENTION_LINEAR_FEATURES, "flag",
                     [SvmConfig("l2", 0.01)])[0]
    return _svm_frame(spark, model)


def retention_svm_l1(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the L1 linear SVM on the five imputed features."""
    rows = comparison_rows(spark, folder)
    model = fit_svms(rows.filter(F.col("split") == "train"), RETENTION_LINEAR_FEATURES, "flag",
                     [SvmConfig("l1", 0.05)])[0]
    return _svm_frame(spark, model)


def retention_model_comparison(spark: SparkSession, folder: str,
                               reports_path: str | None = None) -> DataFrame:
    """Logistic regression against L2 and L1 linear SVMs on five imputed features.

    The input's column profile and class counts are written as tables
    ``profile`` and ``class_counts`` under ``reports_path``, by default a new
    folder.
    """
    raw = student_years(spark, folder)
    write_reports({"profile": profiling.describe(raw, RETENTION_INPUTS),
                   "class_counts": profiling.class_counts(accepted(raw), "flag")},
                  reports_path or new_reports_path(spark, "retention_comparison"))
    return spark.createDataFrame(
        comparison.compare_classifiers(raw, comparison.RETENTION_COMPARISON).metrics, comparison.METRICS)


def retention_imputation_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Test results of the three models with means from training rows only, and
    with means that test rows leak into."""
    raw = student_years(spark, folder)
    rows = [(name, model, *measures) for name, before in (("train_only", False), ("before_split", True))
            for model, _, *measures in comparison.compare_classifiers(
                raw, comparison.RETENTION_COMPARISON, impute_before_split=before).metrics]
    return spark.createDataFrame(rows, "imputation string, model string, n_test bigint, accuracy double, "
                                       "auc_hard double, auc_score double")


def retention_baseline_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised logistic regression on grade, income and average maths score;
    rows, positives and accuracy per split."""
    feats = ["gradelevel", "income", "avg_math_unit_score"]
    rows = cleaning.complete_cases(eligible_rows(spark, folder), feats, nan_is_missing=True)
    rows = with_keyed_split(rows, "studentid", TUNED_SPLIT_SEED, TUNED_TRAIN_SHARE)
    model = logistic_unpenalized(rows.filter(F.col("split") == "train"), feats, "flag")
    pred = metrics.predicted(model.margin([F.col(c).cast("double") for c in feats]), 0.0)
    return metrics.every_split(rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("flag") == 1.0).cast("bigint").alias("n_positive"),
        F.avg((pred == F.col("flag")).cast("double")).alias("accuracy")))


# ---------------------------------------------------------------- tuned model

def tuned_search(spark: SparkSession, folder: str):
    """The 90-setting hold-out search on the training split, and the refit."""
    return workflows.tuned_search(student_years(spark, folder), RETENTION_TUNED, keep=["schoolid"])


def retention_tuned_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end tuned retention model: rows, positives and accuracy per split,
    with the winning parameters."""
    rows, result = tuned_search(spark, folder)
    return tuned_summary(spark, rows, result, "flag")


def retention_tuned_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the refitted tuned retention model."""
    rows, result = tuned_search(spark, folder)
    rows.unpersist()
    return terms_frame(spark, result.refit.model)


def retention_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of each of the 90 settings, marking the winner."""
    rows, result = tuned_search(spark, folder)
    rows.unpersist()
    return grid_frame(spark, result)


def retention_coefficient_path(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients at every setting of the grid, fitted on the inner training rows."""
    rows, result = tuned_search(spark, folder)
    rows.unpersist()
    out = []
    for (reg, ratio), model in zip(result.settings, result.path):
        for _, term, value in model.terms():
            out.append((float(reg), float(ratio), term, value))
    return spark.createDataFrame(out, "reg_param double, elastic_net_param double, "
                                      "term string, value double")


def retention_logistic_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the elastic-net model at regParam 0.3, elasticNetParam 0.8."""
    rows = model_rows(spark, folder)
    model = fit_encoded(rows.filter(F.col("split") == "train"), RETENTION_ONE_HOT,
                        RETENTION_INDEXED, RETENTION_NUMERIC, "flag", FIXED_REG, FIXED_RATIO)
    return terms_frame(spark, model.model)


def current_students(spark: SparkSession, folder: str) -> DataFrame:
    """The latest extract of each student in the newest school year."""
    raw = student_years(spark, folder)
    newest = raw.agg(F.max("label_school_start_cal_year")).collect()[0][0]
    is_newest = F.col("label_school_start_cal_year") == F.lit(newest)
    # The school year is part of the key, so the extracts of other years needn't be compared.
    years = raw.filter(is_newest).select("label_school_year").distinct()
    recent = raw.join(years, "label_school_year", "left_semi").select(*raw.columns)
    return dedup.latest_per_key(recent, RETENTION_KEY, "extracted_at").filter(is_newest)


def has_all_inputs(rows: DataFrame) -> Column:
    """Whether none of a row's 22 inputs is null or NaN."""
    return reduce(lambda a, b: a & b, [~is_missing(F.col(c), rows.schema[c].dataType) for c in RETENTION_INPUTS])


def retention_batch_scoring(spark: SparkSession, folder: str,
                            out_path: str | None = None) -> DataFrame:
    """Score the latest extracts of the newest school year with the tuned model
    and write probabilities and predictions to a table (a rerun overwrites it)."""
    rows, result = tuned_search(spark, folder)
    rows.unpersist()
    current = current_students(spark, folder)
    prob = F.when(has_all_inputs(current), result.refit.probability())
    scored = current.select("studentid", "label_school_year", "schoolid",
                            prob.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability").isNotNull(),
                             metrics.predicted(F.col("probability"), 0.5)))
    path = out_path or input_table_path(spark, "retention_batch_scoring", folder)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def retention_tuned_accuracy_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows, positives and accuracy of the tuned retention model per school.

    Shows whether the model serves schools alike; one school holds about a
    tenth of all rows. A grouped aggregate with partial aggregation, so the
    large school is combined on the map side before the shuffle.
    """
    rows, result = tuned_search(spark, folder)
    model = result.refit
    test = rows.filter(F.col("split") == "test")
    pred = metrics.predicted(model.margin(), 0.0)
    out = test.groupBy("schoolid").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("flag") == 1.0).cast("bigint").alias("n_positive"),
        F.avg((pred == F.col("flag")).cast("double")).alias("accuracy"))
    rows.unpersist()
    return out


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what some jobs return, over a view per table; the tests
# compare each job with its statement.

_ACCEPTED_SQL = "('RETAINED', 'IN YEAR WITHDRAW', 'BETWEEN SY WITHDRAW')"
_FLAG_SQL = "CASE WHEN retained_completed_sy = 'RETAINED' THEN 1e0 ELSE 0e0 END"


def _nan_sql(c: str) -> str:
    # A text test of NaN: DuckDB's isnan() can miss NaN under some pushed-down filters.
    return f"(lower({c}::VARCHAR) = 'nan')"


def _u_sql(seed: int, key: str) -> str:
    return (f"(('0x' || substr(md5('{seed}:' || {key}::VARCHAR), 1, 8))::BIGINT"
            f" / 4294967296e0)")


RETENTION_LABELS_SQL = f"""
SELECT studentid, schoolid, label_school_year, extracted_at, retained_completed_sy,
       {_FLAG_SQL} AS flag
FROM student_years WHERE retained_completed_sy IN {_ACCEPTED_SQL}
"""

RETENTION_COUNT_WHERE_SQL = f"""
SELECT count(*) FILTER (WHERE retained_completed_sy IN {_ACCEPTED_SQL})::BIGINT AS matched,
       count(*)::BIGINT AS total
FROM student_years
"""

RETENTION_STATUS_COUNTS_SQL = f"""
SELECT retained_completed_sy AS status, count(*)::BIGINT AS n_rows,
       count(DISTINCT studentid)::BIGINT AS n_students,
       coalesce(retained_completed_sy IN {_ACCEPTED_SQL}, false) AS accepted
FROM student_years GROUP BY retained_completed_sy
"""

RETENTION_CLASS_COUNTS_SQL = f"""
SELECT flag, count(*)::BIGINT AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {_FLAG_SQL} AS flag FROM student_years
      WHERE retained_completed_sy IN {_ACCEPTED_SQL})
GROUP BY flag
"""

RETENTION_CLASS_COUNTS_BY_SCHOOL_SQL = f"""
SELECT schoolid, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE flag = 1)::BIGINT AS n_retained,
       count(*) FILTER (WHERE flag = 0)::BIGINT AS n_withdrawn,
       count(*) FILTER (WHERE flag = 1) / count(*) AS retained_share
FROM (SELECT schoolid, {_FLAG_SQL} AS flag FROM student_years
      WHERE retained_completed_sy IN {_ACCEPTED_SQL})
GROUP BY schoolid
"""

RETENTION_REPEATED_ROWS_SQL = """
SELECT studentid, label_school_year, extracted_at, count(*)::BIGINT AS copies
FROM student_years GROUP BY studentid, label_school_year, extracted_at
HAVING count(*) > 1
"""

RETENTION_KEYED_SPLIT_SQL = f"""
SELECT studentid, label_school_year, extracted_at, {_FLAG_SQL} AS flag, u,
       CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, {_u_sql(1, 'studentid')} AS u FROM student_years
      WHERE retained_completed_sy IN {_ACCEPTED_SQL})
"""

RETENTION_SPLIT_CLASS_COUNTS_SQL = f"""
SELECT split, flag, count(*)::BIGINT AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM ({RETENTION_KEYED_SPLIT_SQL}) GROUP BY split, flag
"""

RETENTION_COMPLETE_CASES_SQL = f"""
SELECT studentid, label_school_year, extracted_at, {_FLAG_SQL} AS flag,
       ({' + '.join(f'CASE WHEN {_nan_sql(c)} THEN 1 ELSE 0 END' for c in RETENTION_INPUTS)})::INT
       AS n_nan
FROM student_years
WHERE retained_completed_sy IN {_ACCEPTED_SQL}
  AND {' AND '.join(f'{c} IS NOT NULL' for c in RETENTION_INPUTS)}
"""

RETENTION_COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT {i}::INT AS position, '{c}' AS \"column\", avg({c})::DOUBLE AS mean, "
    f"count({c})::BIGINT AS n_used FROM student_years "
    f"WHERE retained_completed_sy IN {_ACCEPTED_SQL} AND NOT {_nan_sql(c)}"
    for i, c in enumerate(RETENTION_IMPUTED))

RETENTION_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i}::INT AS position, '{c}' AS \"column\", count({c})::BIGINT AS count "
    f"FROM student_years"
    for i, c in enumerate([
        "studentid", "schoolid", "label_school_start_cal_year", "label_school_year",
        "feature_school_start_cal_year", "feature_school_year", "retained_started_sy",
        "retained_completed_sy", "retained_completed_sy_inc", "retained_started_sy_inc",
        "retained_funding_sy", "retained_funding_sy_inc", "gradelevel", "family_size",
        "income", "income_annual", "income_grouped", "income_frequency",
        "free_reduced_lunch_group", "free_reduced_lunch_group_name", "special_education",
        "min_math_unit_score", "avg_math_unit_score", "max_math_unit_score",
        "std_math_unit_score", "math_unit_n_1_ace", "math_unit_n_1_mastery",
        "math_unit_n_1_nomastery", "n_software_call", "n_hardware_call", "n_material_call",
        "avg_lesson_ontrack_status1", "std_lesson_ontrack_status1",
        "avg_lesson_ontrack_status2", "std_lesson_ontrack_status2", "num_active_con",
        "days_reg_recvd_school_start", "days_enroll_apv_school_start", "n_activities_todo",
        "n_activities_done", "avg_ela_course_grade", "avg_math_course_grade",
        "avg_science_course_grade", "extracted_at"]))

def _null_nan_sql(position: int, column: str, dtype: str) -> str:
    nan = f"count(*) FILTER (WHERE {_nan_sql(column)})" if dtype == "double" else "0"
    return (f"SELECT {position}::INT AS position, '{column}' AS \"column\", "
            f"count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS n_null, "
            f"({nan})::BIGINT AS n_nan, "
            f"(count(*) - count(*) FILTER (WHERE {column} IS NULL) - {nan})::BIGINT AS n_present "
            f"FROM student_years")


RETENTION_NULL_NAN_COUNTS_SQL = " UNION ALL ".join(
    _null_nan_sql(i, c, t) for i, (c, t) in enumerate(
        [*RETENTION_CSV_COLUMNS, ("extracted_at", "timestamp")]))

RETENTION_MISSING_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT label_school_year, '{c}' AS \"column\", count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {_nan_sql(c)})::BIGINT AS n_missing, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {_nan_sql(c)}) / count(*) "
    f"AS missing_share FROM student_years GROUP BY label_school_year"
    for c in RETENTION_INPUTS)

RETENTION_SCORE_TABLE_SQL = f"""
WITH e AS (SELECT * FROM student_years WHERE retained_completed_sy IN {_ACCEPTED_SQL}),
m AS (SELECT {', '.join(f'avg({c}) FILTER (WHERE NOT {_nan_sql(c)}) AS m_{c}'
                        for c in RETENTION_LINEAR_FEATURES)} FROM e),
x AS (SELECT studentid, label_school_year, extracted_at, {_FLAG_SQL} AS label,
             {CHECK_INTERCEPT}e0 {''.join(
                 f" + ({w:.10e}) * CASE WHEN {c} IS NULL OR {_nan_sql(c)} THEN m_{c} ELSE {c} END"
                 for w, c in zip(CHECK_WEIGHTS, RETENTION_LINEAR_FEATURES))} AS margin
      FROM e, m)
SELECT studentid, label_school_year, extracted_at, label, margin,
       1 / (1 + exp(-margin)) AS probability,
       CASE WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1e0 ELSE 0e0 END AS prediction
FROM x
"""

RETENTION_CONFUSION_COUNTS_SQL = f"""
SELECT split,
       count(*) FILTER (WHERE prediction = 1 AND label = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE prediction = 1 AND label = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE prediction = 0 AND label = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM (SELECT *, CASE WHEN {_u_sql(11, 'studentid')} < 0.7 THEN 'train' ELSE 'test' END AS split
      FROM ({RETENTION_SCORE_TABLE_SQL}))
GROUP BY split
"""

RETENTION_LATEST_CLASS_COUNTS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY studentid, label_school_year
                                             ORDER BY extracted_at DESC) AS rn
                 FROM student_years) WHERE rn = 1)
SELECT label_school_year, flag, count(*)::BIGINT AS n_students,
       count(*) / sum(count(*)) OVER (PARTITION BY label_school_year) AS share
FROM (SELECT label_school_year, {_FLAG_SQL} AS flag FROM latest
      WHERE retained_completed_sy IN {_ACCEPTED_SQL})
GROUP BY label_school_year, flag
"""

RETENTION_CONFLICTING_EXTRACTS_SQL = """
WITH per_extract AS (
  SELECT studentid, label_school_year, extracted_at, any_value(retained_completed_sy) AS outcome
  FROM student_years GROUP BY studentid, label_school_year, extracted_at),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY studentid, label_school_year
                               ORDER BY extracted_at DESC) AS rn FROM per_extract)
SELECT studentid, label_school_year, count(*)::BIGINT AS n_extracts,
       count(DISTINCT outcome)::BIGINT AS n_outcomes,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       max(CASE WHEN rn = 1 THEN outcome END) AS last_outcome
FROM ranked GROUP BY studentid, label_school_year HAVING count(*) >= 2
"""

"""What staff do with the retention model: whom to call and why, which predictions to trust,
where the model errs, and how many students stay over the years."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit
from tabclass.operators import metrics
from tabclass.operators.conformal import doubt, doubt_limits
from tabclass.operators.error_slices import error_slices
from tabclass.operators.ranking import running_sums
from tabclass.operators.tuning import EncodedModel
from tabclass.plans import workflows
from tabclass.plans.reports import new_reports_path, write_reports
from tabclass.plans.retention import accepted, current_students, has_all_inputs, latest_extracts
from tabclass.plans.specs import RETENTION_INPUTS, RETENTION_ONE_HOT, RETENTION_TUNED
from tabclass.session import input_table_path
from tabclass.sources.tables import student_years

SLICE_ATTRIBUTES = ["schoolid", "label_school_year", "gradelevel", "family_size", "free_reduced_lunch_group", "special_education"]
CONFIDENCE, CALIBRATION_SEED = Fraction(9, 10), 3


def retention_error_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of at least 1% of the test rows, by up to three attributes, with the tuned
    model's error rate in each and how far it is above that of all test rows."""
    rows, result = workflows.tuned_search(student_years(spark, folder), RETENTION_TUNED, keep=SLICE_ATTRIBUTES)
    wrong = metrics.predicted(result.refit.margin(), 0.0) != F.col("flag")
    found = error_slices(rows.filter(F.col("split") == "test"), SLICE_ATTRIBUTES, wrong, 0.01)
    rows.unpersist()
    return found


def retention_confident_predictions(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """For each current student the outcomes that can't be ruled out at 90% confidence.

    Half of the test students calibrate the limits, written as table ``limits``; on the other half,
    the share of rows that keep their true outcome is written as table ``coverage``, both under
    ``reports_path``, by default a new folder.
    """
    rows, result = workflows.tuned_search(student_years(spark, folder), RETENTION_TUNED)
    probability = result.refit.probability()
    test = rows.filter(F.col("split") == "test").select("studentid", "flag", probability.alias("probability"))
    calibrates = keyed_unit(CALIBRATION_SEED, "studentid") < 0.5
    limits = doubt_limits(test.filter(calibrates), "probability", "flag", CONFIDENCE)

    def kept(label: float) -> Column:
        return doubt(F.col("probability"), F.lit(label)) <= F.lit(limits[label][1])

    own = F.when(F.col("flag") == 1.0, kept(1.0)).otherwise(kept(0.0))
    coverage = test.filter(~calibrates).groupBy("flag").agg(F.count("*").alias("n_rows"), F.avg(own.cast("double")).alias("kept_share"))
    write_reports({"limits": spark.createDataFrame([(y, *x) for y, x in limits.items()], "flag double, n_rows bigint, doubt_limit double"),
                   "coverage": coverage}, reports_path or new_reports_path(spark, "confident_predictions"))
    rows.unpersist()
    current = current_students(spark, folder)
    return current.select("studentid", "label_school_year", F.when(has_all_inputs(current), probability).alias("probability")).select(
        "*", kept(1.0).alias("may_stay"), kept(0.0).alias("may_withdraw"))


def pushes(model: EncodedModel, means: list[float]) -> list[Column]:
    """Per input, how much it lowers a row's margin against that of a row with mean inputs."""
    by_input: dict[str, list[Column]] = {}
    sources = [c for c in RETENTION_ONE_HOT for _ in range(model.codes.width(c))] + RETENTION_INPUTS[len(RETENTION_ONE_HOT):]
    for source, column, weight, mean in zip(sources, model.layout.columns, model.model.coefficients, means):
        if weight:
            by_input.setdefault(source, []).append(F.lit(weight) * (F.lit(mean) - column))
    return [F.struct((-sum(parts[1:], parts[0])).alias("lowers"), F.lit(RETENTION_INPUTS.index(source)).alias("place"),
                     F.lit(source).alias("input")) for source, parts in by_input.items()]


def retention_intervention_list(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Current students by school and risk of withdrawal, with the inputs that raise it.

    An input is a reason when the student's value makes withdrawal likelier than the
    training rows' mean would; the strongest comes first. Students with missing inputs are
    listed without risk. The list is written as a table, which a rerun replaces.
    """
    rows, result = workflows.tuned_search(student_years(spark, folder), RETENTION_TUNED)
    model = result.refit
    averages = rows.filter(F.col("split") == "train").agg(
        *[F.avg(c.cast("double")).alias(f"m{i}") for i, c in enumerate(model.layout.columns)]).first()
    rows.unpersist()
    current = current_students(spark, folder)
    complete = has_all_inputs(current)
    reasons = pushes(model, list(averages))
    # Ascending order puts the greatest push first, and equal ones in the order of the inputs.
    ordered = F.array_sort(F.filter(F.array(*reasons), lambda r: r["lowers"] < 0)) if reasons else F.array()
    names = F.transform(ordered, lambda r: r["input"]) if reasons else F.array().cast("array<string>")
    listed = current.select("schoolid", "studentid", "label_school_year", F.when(complete, 1 - model.probability()).alias("risk"),
                            F.when(complete, names).alias("reasons"))
    # Students are counted by risk and summed in order, so a large school isn't sorted in one task.
    counts = listed.filter("risk is not null").groupBy("schoolid", "risk").agg(F.count("*").alias("n"))
    places = running_sums(counts, ["schoolid"], F.col("risk").desc(), ["n"]).select(
        "schoolid", "risk", (F.col("cum_n") - F.col("n") + 1).cast("bigint").alias("risk_rank"))
    path = out_path or input_table_path(spark, "retention_intervention_list", folder)
    listed.join(places, ["schoolid", "risk"], "left").select(
        "schoolid", "studentid", "label_school_year", "risk", "risk_rank", "reasons").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def retention_by_years_enrolled(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each start year's students still retained after one, two and more years.

    A student counts up to the first year with a withdrawal. The share is the product of the
    yearly shares that stayed, so students who are not seen for a year are no loss.
    """
    year = "label_school_start_cal_year"
    years = accepted(latest_extracts(spark, folder)).groupBy("studentid", year).agg(F.min("flag").alias("flag"))
    students = years.groupBy("studentid").agg(
        F.min(year).alias("start_year"), F.min(F.when(F.col("flag") == 0.0, F.col(year))).alias("left_year"))
    counted = years.join(students, "studentid").filter(F.col("left_year").isNull() | (F.col(year) <= F.col("left_year")))
    by_year = counted.groupBy("start_year", (F.col(year) - F.col("start_year")).alias("years_enrolled")).agg(
        F.count("*").alias("n_students"), F.count_if(F.col("flag") == 0.0).alias("n_withdrawn"))
    # A start year has a row per later school year, so its window is short.
    so_far = Window.partitionBy("start_year").orderBy("years_enrolled")
    stayed = F.collect_list(1 - F.col("n_withdrawn") / F.col("n_students")).over(so_far)
    return by_year.withColumn("retained_share", F.aggregate(stayed, F.lit(1.0), lambda share, x: share * x))

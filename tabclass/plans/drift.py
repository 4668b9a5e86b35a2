"""Whether this year's students still look like those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.functions.expressions import is_missing
from tabclass.operators import dedup
from tabclass.operators.ranking import running_sums
from tabclass.plans.retention import student_years
from tabclass.plans.specs import RETENTION_INPUTS, RETENTION_KEY


def input_drift(rows: DataFrame, columns: list[str], current: str) -> DataFrame:
    """Missing shares of each column and the distance between its distributions
    in the rows where the boolean ``current`` is true and in all others.

    The distance is the two-sample Kolmogorov-Smirnov statistic. Values are
    counted before they are ordered, so a frequent one is a single row.
    """
    def entry(c: str):
        kind = rows.schema[c].dataType
        numeric, present = isinstance(kind, T.NumericType), ~is_missing(F.col(c), kind)
        value = F.struct((F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("number"),
                         (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("text"))
        return F.struct(F.lit(c).alias("column"), F.when(present, value).alias("value"))

    counts = (rows.select(F.coalesce(current, F.lit(False)).alias("now"), F.inline(F.array(*map(entry, columns))))
              .groupBy("column", "value").agg(F.count_if(~F.col("now")).alias("past"), F.count_if("now").alias("current")))
    there = F.col("value").isNotNull()
    totals = counts.groupBy("column").agg(
        F.sum(F.when(there, F.col("past"))).alias("n_past"), F.sum(F.when(there, F.col("current"))).alias("n_current"),
        F.sum("past").alias("all_past"), F.sum("current").alias("all_current"))
    sums = running_sums(counts.filter(there), ["column"], F.col("value").asc(), ["past", "current"])
    apart = F.abs(F.try_divide("cum_past", "n_past") - F.try_divide("cum_current", "n_current"))
    distance = sums.join(totals, "column").groupBy("column").agg(F.max(apart).alias("distance"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    n_past, n_current = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_past", "n_current"))
    return names.join(totals, "column", "left").join(distance, "column", "left").select(
        "column", n_past.alias("n_past"), n_current.alias("n_current"),
        F.try_divide(F.col("all_past") - n_past, "all_past").alias("missing_past"),
        F.try_divide(F.col("all_current") - n_current, "all_current").alias("missing_current"), "distance")


def retention_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the 22 model inputs between the newest school year and all earlier ones."""
    raw = student_years(spark, folder)
    newest = raw.agg(F.max("label_school_start_cal_year")).first()[0]
    latest = dedup.latest_per_key(raw, RETENTION_KEY, "extracted_at").withColumn(
        "__current", F.col("label_school_start_cal_year") == F.lit(newest))
    return input_drift(latest, list(RETENTION_INPUTS), "__current")

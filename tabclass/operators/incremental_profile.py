"""A column profile that reads every file once.

Each file's figures are stored as rows that can be merged: counts, means, sums of
squared distances, extremes, a quantile sketch and a distinct-count sketch per column. A
later run adds the figures of new files only, and the profile of everything so far is an
aggregate over the stored rows, however the files were spread over runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import is_numeric_type
from tabclass.operators.profiling import named_positions

#: Rank error of a median about 0.3%, and error of a distinct count about 1.1%; up to hundreds of values are counted exactly.
QUANTILE_SIZE, DISTINCT_LOG_SIZE = 1000, 13


def stored_figures(spark: SparkSession, store: str) -> DataFrame | None:
    """The figures kept under ``store``, or None before the first run."""
    try:
        return spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def file_figures(rows: DataFrame, columns: Sequence[str], file_col: str) -> DataFrame:
    """Mergeable figures per file and column. Columns are numeric or text."""
    cells = []
    for i, c in enumerate(columns):
        numeric = is_numeric_type(rows.schema[c].dataType)
        floating = rows.schema[c].dataType.typeName() in ("double", "float")
        cells.append(F.struct(
            F.lit(i).alias("position"), (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("d"),
            F.when(F.lit(not numeric), F.col(c).cast("string")).alias("s"),
            # Adding 0 makes one value of 0 and -0.
            (F.col(c) + 0.0 if floating else F.col(c)).cast("string").alias("v")))
    ranked = F.when(~F.isnan("d"), F.col("d"))
    return rows.select(F.col(file_col).alias("file"), F.inline(F.array(*cells))).groupBy("file", "position").agg(
        F.count("v").alias("n"), F.avg("d").alias("mean"), (F.var_pop("d") * F.count("d")).alias("squares"),
        F.min("d").alias("min"), F.max("d").alias("max"), F.min("s").alias("min_text"), F.max("s").alias("max_text"),
        F.count(ranked).alias("n_ranked"), F.kll_sketch_agg_double(ranked, QUANTILE_SIZE).alias("quantiles"),
        F.hll_sketch_agg("v", DISTINCT_LOG_SIZE).alias("distinct"))


def merged_profile(figures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The profile of all files: a row per column with count, mean, stddev, min, max,
    min_text, max_text, median and n_distinct, as in a profile made at once."""
    means = figures.groupBy("position").agg(
        F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("mean")) / F.sum(F.when(F.col("mean").isNotNull(), F.col("n")))).alias("all_mean"))
    merged = figures.join(means.select("position", "all_mean"), "position").groupBy("position").agg(
        F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("all_mean"), F.lit(2))).alias("squares"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.min("min_text").alias("min_text"), F.max("max_text").alias("max_text"),
        F.sum("n_ranked").alias("n_ranked"), F.kll_merge_agg_double("quantiles").alias("quantiles"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("n_distinct"))
    whole = means.join(merged, "position")
    return named_positions(figures.sparkSession, columns).join(whole, "position", "left").select(
        "position", "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), F.col("all_mean").alias("mean"),
        F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("stddev"), "min", "max", "min_text", "max_text",
        F.when(F.col("n_ranked") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))

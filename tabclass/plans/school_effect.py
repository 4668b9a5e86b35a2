"""Does knowing a student's school improve the retention model?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit
from tabclass.operators import metrics
from tabclass.operators.encoding import FeatureLayout
from tabclass.operators.logistic import fit_logistic_grid
from tabclass.operators.target_encoding import with_target_encoding
from tabclass.operators.tuning import fit_encoders
from tabclass.operators.wide_logistic import fit_wide_logistic, known_slots, slot_table
from tabclass.plans.reports import new_reports_path, write_reports
from tabclass.plans.specs import RETENTION_ROW_ID, RETENTION_TUNED
from tabclass.plans.workflows import model_rows
from tabclass.session import spread
from tabclass.sources.tables import student_years

REG, L1_RATIO = 0.01, 0.1
FOLD_SEED, FOLDS, PRIOR_ROWS = 3, 5, 20.0
TERMS = "model string, position int, term string, value double"


def retention_school_effect(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """Test accuracy and AUC of the retention model without the school, with an
    indicator for every school and every grade of a school, and with the school's
    retained share among other students.

    The shares are written as table ``encodings`` and all weights as table
    ``coefficients`` under ``reports_path``, by default a new folder.
    """
    spec, path = RETENTION_TUNED, reports_path or new_reports_path(spark, "school_effect")
    rows = model_rows(student_years(spark, folder), spec).withColumns({
        "train": F.col("split") == "train", "fold": F.floor(keyed_unit(FOLD_SEED, spec.key) * FOLDS).cast("int")})
    columns = dict.fromkeys([*RETENTION_ROW_ID, "schoolid", "split", "train", "fold", spec.label, *spec.inputs])
    rows = with_target_encoding(spread(rows.select(*columns)), "schoolid", spec.label, "train", "fold", PRIOR_ROWS,
                                "school_share").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.filter("train")
        layout = fit_encoders(train, spec.one_hot, spec.indexed, spec.numeric)[2]
        encoded = FeatureLayout([*layout.columns, F.col("school_share")], [*layout.names, "school_share"])
        report, coefficients = [], []
        for name, features in (("base", layout), ("encoded", encoded)):
            cols = [f"f{i}" for i in range(len(features.columns))]
            design = train.select(*[c.cast("double").alias(n) for c, n in zip(features.columns, cols)], spec.label)
            model = fit_logistic_grid(design, cols, spec.label, [(REG, L1_RATIO)], features.names).models[0]
            report.append((name, len(cols), *tested(rows.filter("not train").select(
                spec.label, model.margin(features.columns).alias("margin")), spec.label)))
            coefficients += [(name, *term) for term in model.terms()]

        levels = slot_table(train.select("schoolid", F.explode(F.array(F.lit(None), F.col("gradelevel"))).alias("grade")))
        slots = levels.persist(StorageLevel.MEMORY_AND_DISK)
        n_slots = slots.count()
        of_grade = F.collect_list(F.when(F.col("grade").isNotNull(), F.struct("grade", "slot")))
        by_school = slots.groupBy("schoolid").agg(F.max(F.when(F.col("grade").isNull(), F.col("slot"))).alias("school_slot"),
                                                  F.map_from_entries(of_grade).alias("grade_slots"))
        wide = rows.join(by_school, "schoolid", "left").select(
            "train", F.col(spec.label).alias("label"), layout.array().alias("x"),
            known_slots("school_slot", F.element_at("grade_slots", F.col("gradelevel"))).alias("slots"))
        model = fit_wide_logistic(wide.filter("train"), n_slots, REG, L1_RATIO, tol=1e-12)
        report.insert(1, ("indicators", len(layout.names) + n_slots, *tested(model.with_margin(wide.filter("not train")), "label")))
        coefficients += [("indicators", i, n, float(w)) for i, (n, w) in enumerate(zip(layout.names, model.dense))]
        coefficients.append(("indicators", len(layout.names) + n_slots, "intercept", model.intercept))
        weights = spark.createDataFrame(pd.DataFrame({"slot": np.arange(n_slots, dtype=np.int32), "value": model.slots}),
                                        "slot int, value double")
        term = F.concat(F.lit("school_"), "schoolid", F.coalesce(F.concat(F.lit("_grade_"), "grade"), F.lit("")))
        of_slots = slots.join(weights, "slot").select(F.lit("indicators").alias("model"), (F.col("slot") + len(layout.names)).alias("position"),
                                                      term.alias("term"), "value")
        write_reports({"encodings": rows.select(*RETENTION_ROW_ID, "split", "schoolid", "school_share"),
                       "coefficients": spark.createDataFrame(coefficients, TERMS).unionByName(of_slots)}, path)
        slots.unpersist()
        return spark.createDataFrame(report, "model string, n_slots bigint, n_test bigint, accuracy double, auc double")
    finally:
        rows.unpersist()


def tested(scored: DataFrame, label: str) -> tuple[int, float | None, float | None]:
    """Rows, accuracy and AUC of margins; the last two are null without rows."""
    hits = metrics.accuracy(scored.withColumn("prediction", metrics.predicted(F.col("margin"), 0.0)), label, "prediction").first()
    auc = metrics.roc_auc(scored, label, "margin").first()
    return hits["n_rows"], hits["accuracy"], auc["auc"] if auc else None

"""Each job with a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from conftest import duck_query, rows_of
from tabclass.plans import retention, survival

CASES = {
    "retention_labels": (retention.retention_labels, retention.RETENTION_LABELS_SQL),
    "retention_count_where": (retention.retention_count_where, retention.RETENTION_COUNT_WHERE_SQL),
    "retention_status_counts": (retention.retention_status_counts,
                                retention.RETENTION_STATUS_COUNTS_SQL),
    "retention_class_counts": (retention.retention_class_counts,
                               retention.RETENTION_CLASS_COUNTS_SQL),
    "retention_class_counts_by_school": (retention.retention_class_counts_by_school,
                                         retention.RETENTION_CLASS_COUNTS_BY_SCHOOL_SQL),
    "retention_repeated_rows": (retention.retention_repeated_rows,
                                retention.RETENTION_REPEATED_ROWS_SQL),
    "retention_keyed_split": (retention.retention_keyed_split, retention.RETENTION_KEYED_SPLIT_SQL),
    "retention_split_class_counts": (retention.retention_split_class_counts,
                                     retention.RETENTION_SPLIT_CLASS_COUNTS_SQL),
    "retention_complete_cases": (retention.retention_complete_cases,
                                 retention.RETENTION_COMPLETE_CASES_SQL),
    "retention_column_means": (retention.retention_column_means,
                               retention.RETENTION_COLUMN_MEANS_SQL),
    "retention_non_null_counts": (retention.retention_non_null_counts,
                                  retention.RETENTION_NON_NULL_COUNTS_SQL),
    "retention_missing_by_year": (retention.retention_missing_by_year,
                                  retention.RETENTION_MISSING_BY_YEAR_SQL),
    "retention_null_nan_counts": (retention.retention_null_nan_counts,
                                  retention.RETENTION_NULL_NAN_COUNTS_SQL),
    "retention_score_table": (retention.retention_score_table,
                              retention.RETENTION_SCORE_TABLE_SQL),
    "retention_confusion_counts": (retention.retention_confusion_counts,
                                   retention.RETENTION_CONFUSION_COUNTS_SQL),
    "retention_latest_class_counts": (retention.retention_latest_class_counts,
                                      retention.RETENTION_LATEST_CLASS_COUNTS_SQL),
    "retention_conflicting_extracts": (retention.retention_conflicting_extracts,
                                       retention.RETENTION_CONFLICTING_EXTRACTS_SQL),
    "survival_complete_cases": (survival.survival_complete_cases,
                                survival.SURVIVAL_COMPLETE_CASES_SQL),
    "survival_class_counts": (survival.survival_class_counts, survival.SURVIVAL_CLASS_COUNTS_SQL),
    "survival_keyed_split": (survival.survival_keyed_split, survival.SURVIVAL_KEYED_SPLIT_SQL),
    "survival_non_null_counts": (survival.survival_non_null_counts,
                                 survival.SURVIVAL_NON_NULL_COUNTS_SQL),
    "survival_feature_auc": (survival.survival_feature_auc, survival.SURVIVAL_FEATURE_AUC_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    import os

    folder = os.path.join(data_root, scale) if scale != "odd" else os.path.join(
        os.path.dirname(data_root.rstrip("/")) if not os.path.isdir(os.path.join(data_root, "odd"))
        else data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = duck_query(folder, sql)
    assert len(got.columns) == len(expected[0]) if expected else True
    assert rows_of(got.collect(), 8) == rows_of(expected, 8)

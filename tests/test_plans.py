"""Plans and caches of the heavier jobs, and results that depend on them."""

import pytest

from tabclass.operators.dedup import latest_per_key
from tabclass.operators.encoding import frequency_table
from tabclass.plans import retention, survival
from tabclass.plans.specs import RETENTION_INPUTS, SURVIVAL_INPUTS


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_rejoin_reads_its_cache_without_shuffles_or_sorts(spark, sf0001, no_broadcast):
    joined, cached = retention.rejoined_columns(spark, sf0001)
    depth, above = None, []
    for line in plan_lines(joined):
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at > depth:
            continue
        depth = at if "InMemoryTableScan" in line else None
        above.append(line)
    assert sum("SortMergeJoin" in x for x in above) == 11
    assert not [x for x in above if "Exchange" in x or " Sort " in x]
    cached.unpersist()


def test_latest_rows_are_sorted_once(spark, sf0001):
    rows = latest_per_key(retention.student_years(spark, sf0001), ["studentid", "label_school_year"], "extracted_at")
    lines = plan_lines(rows)
    assert sum(" Sort " in x or "- Sort " in x for x in lines) <= 1
    assert sum("Exchange" in x for x in lines) == 1


def test_tuned_jobs_cache_only_what_they_read(spark, sf0001):
    for job, columns in ((retention, {"studentid", "schoolid", "split", "flag", *RETENTION_INPUTS}),
                         (survival, {"PassengerId", "Survived", "split", "label", *SURVIVAL_INPUTS})):
        rows, _ = job.tuned_search(spark, sf0001)
        assert set(rows.columns) == columns and rows.is_cached
        rows.unpersist()


def test_misclassified_passengers_match_the_accuracy(spark, sf0001):
    wrong = survival.survival_misclassified(spark, sf0001).collect()
    test = [r for r in survival.survival_tuned_logistic(spark, sf0001).collect() if r.split == "test"][0]
    assert len(wrong) == round(test.n_rows * (1 - test.accuracy))
    assert all(r.prediction != r.Survived and (r.probability > 0.5) == (r.prediction == 1) for r in wrong)


def test_values_are_ranked_by_count_then_text(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = [(r.value, r.n_rows, r["index"]) for r in frequency_table(rows, "v").orderBy("index").collect()]
    assert got == [("c", 2, 0.0), (None, 1, 1.0), ("a", 1, 2.0), ("b", 1, 3.0)]
    with pytest.raises(ValueError, match="more than 3"):
        frequency_table(rows, "v", max_values=3)

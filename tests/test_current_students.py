"""Finding the students of the newest school year."""

from tabclass.plans.retention import current_students


def test_only_extracts_of_the_newest_year_are_compared(spark, sf0001):
    plan = current_students(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_a_later_extract_with_another_start_year_still_counts(spark, tmp_path):
    # Made-up rows: student 1's latest extract names an earlier start year for the same school year.
    rows = [(1, "2020-2021", 2020, 1), (1, "2020-2021", 2019, 2), (2, "2020-2021", 2020, 1), (3, "2019-2020", 2019, 5)]
    spark.createDataFrame(rows, "studentid long, label_school_year string, label_school_start_cal_year int, extracted_at int").write.parquet(
        f"{tmp_path}/student_years.parquet")
    assert [r.studentid for r in current_students(spark, str(tmp_path)).collect()] == [2]

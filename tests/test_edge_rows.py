"""Rows and errors that reports must not lose, and answers that follow the given table."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tabclass.operators import metrics
from tabclass.operators.logistic import fit_logistic_grid
from tabclass.plans import streams
from tabclass.streaming.sinks import VersionedTable


def test_columns_without_values_keep_their_row(spark):
    rows = spark.createDataFrame([(1.0, 1.0, None), (2.0, 0.0, None)], "a double, label double, b double")
    for found in (metrics.column_aucs(rows, ["a", "b"], "label"), metrics.binned_column_aucs(rows, ["a", "b"], "label")):
        got = {r["column"]: (r["n_rows"], r["auc"]) for r in found.collect()}
        assert got == {"a": (2, 0.0), "b": (0, None)}


def test_many_values_stay_within_the_bins(spark):
    rows = spark.range(1105).selectExpr("cast(id as double) a", "cast(id % 2 as double) label")
    found = metrics.binned_column_aucs(rows, ["a"], "label").first()
    assert found.n_rows == 1105 and abs(found.auc - 0.5) < 0.01


@pytest.mark.parametrize("size", [760, 915, 1000])
def test_up_to_the_limit_the_values_are_the_bins(spark, size):
    rows = spark.range(3 * size).selectExpr(f"cast(id % {size} as double) a", "cast(id * id % 7 < 3 as double) label")
    exact = metrics.column_aucs(rows, ["a"], "label").first().auc
    assert metrics.binned_column_aucs(rows, ["a"], "label").first().auc == pytest.approx(exact, abs=1e-12)


def test_an_empty_split_keeps_its_row(spark):
    rows = spark.createDataFrame([("train", 1.0, 1.0)], "split string, label double, prediction double")
    got = {r.split: (r.tp, r.accuracy) for r in metrics.every_split(
        metrics.confusion_counts(rows, "label", "prediction", ["split"])).collect()}
    assert got == {"train": (1, 1.0), "test": (0, None)}


def test_a_fit_that_does_not_converge_is_an_error(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 7 > 3 or i % 5 == 0)) for i in range(50)], "x double, y double")
    with pytest.raises(RuntimeError, match="no convergence"):
        fit_logistic_grid(rows, ["x"], "y", [(0.0, 0.0)], max_passes=1)


def test_versions_with_any_partition_text_and_a_broken_log(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), "year")
    table.commit(spark, 0, spark.createDataFrame([(1, "2015/2016"), (2, "2017"), (3, None)], "id long, year string"))
    table.commit(spark, 1, spark.createDataFrame([(4, "2017")], "id long, year string"))
    assert sorted(r.id for r in table.read(spark).collect()) == [1, 3, 4]
    assert VersionedTable(str(tmp_path / "none")).committed(spark) == {}
    broken = tmp_path / "broken" / "_commits"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception) as error:
        VersionedTable(str(tmp_path / "broken")).committed(spark)
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_stream_answers_follow_a_replaced_table(spark, sf0001, tmp_path):
    source = pq.read_table(f"{sf0001}/student_years.parquet")
    for rows in (source, source.slice(0, 100)):
        pq.write_table(rows, tmp_path / "student_years.parquet")
        counts = streams.retention_stream_status_counts(spark, str(tmp_path))
        assert counts.agg({"n_rows": "sum"}).first()[0] == rows.num_rows

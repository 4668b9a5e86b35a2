"""Streaming jobs: results equal the batch answers after stops, restarts and replays.

Input files arrive in rounds; after each round the job runs to the end of the
available input and stops, then resumes from its checkpoint. One test also
removes the last commit marker, as a crash between the sink write and the
commit would leave it, so that the batch is replayed.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabclass.operators import cleaning, dedup
from tabclass.plans import csv_loads, retention, streams
from tabclass.plans.specs import PASSENGER_CSV_COLUMNS, RETENTION_KEY, RETENTION_LINEAR_FEATURES
from tabclass.sources import csv_lines
from tabclass.streaming import jobs
from tabclass.streaming.sinks import BatchPartitionedTable, VersionedTable
from tabclass.streaming.sources import parquet_stream


def _write_rounds(df, folder, rounds):
    """Write ``df`` as ``rounds`` groups of files; return the group folders."""
    parts = df.randomSplit([1.0] * rounds, seed=7)
    staged = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"staged-{i}")
        part.repartition(2).write.parquet(path)
        staged.append(path)
    return staged


def _arrive(staged_path, inbox):
    for name in sorted(os.listdir(staged_path)):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged_path, name), os.path.join(inbox, os.path.basename(
                staged_path) + "-" + name))


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def student_rows(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "student_years.parquet"))


def _run_rounds(spark, tmp_path, df, start_query, replay_last=False):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    staged = _write_rounds(df, str(tmp_path), 3)
    checkpoint = str(tmp_path / "checkpoint")
    for i, path in enumerate(staged):
        _arrive(path, str(inbox))
        stream = parquet_stream(spark, str(inbox), "*.parquet", max_files_per_trigger=1,
                                schema=df.schema)
        query = start_query(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        if replay_last and i == 1:
            _drop_last_commit(checkpoint)


def test_upsert_keeps_latest_per_key_across_restarts(spark, tmp_path, student_rows):
    target = str(tmp_path / "target")
    _run_rounds(spark, tmp_path, student_rows,
                lambda s, cp: jobs.upsert_latest(s, RETENTION_KEY, "extracted_at", target, cp,
                                                 partition_col="label_school_year"),
                replay_last=True)
    got = VersionedTable(target, "label_school_year").read(spark).select(*student_rows.columns)
    expected = dedup.latest_per_key(student_rows, RETENTION_KEY, "extracted_at")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_upsert_rewrites_only_touched_partitions(spark, tmp_path, student_rows):
    target = str(tmp_path / "target")
    table = VersionedTable(target, "label_school_year")
    years = [r[0] for r in student_rows.select("label_school_year").distinct().collect()]
    first = student_rows.filter(F.col("label_school_year") != years[0])
    table.commit(spark, 0, dedup.latest_per_key(first, RETENTION_KEY, "extracted_at"))
    late = student_rows.filter(F.col("label_school_year") == years[0])
    table.commit(spark, 1, dedup.latest_per_key(late, RETENTION_KEY, "extracted_at"))
    versions = table.committed(spark)
    assert versions[years[0]] == 1
    assert all(v == 0 for p, v in versions.items() if p != years[0])
    expected = dedup.latest_per_key(student_rows, RETENTION_KEY, "extracted_at")
    assert table.read(spark).count() == expected.count()


def test_running_status_counts_match_batch(spark, tmp_path, student_rows):
    target = str(tmp_path / "counts")
    _run_rounds(spark, tmp_path, student_rows,
                lambda s, cp: jobs.running_counts(s, F.col("retained_completed_sy"), target, cp),
                replay_last=True)
    got = {r.key: r.n_rows for r in spark.read.parquet(target).collect()}
    expected = {r.retained_completed_sy: r["count"]
                for r in student_rows.groupBy("retained_completed_sy").count().collect()}
    assert got == expected


def test_scoring_writes_each_row_once(spark, tmp_path, student_rows, sf0001):
    target = str(tmp_path / "scores")
    means = cleaning.fit_means(retention.eligible_rows(spark, sf0001), RETENTION_LINEAR_FEATURES)
    _run_rounds(spark, tmp_path, student_rows,
                lambda s, cp: jobs.append_transformed(s, streams.stream_scorer(means), target, cp),
                replay_last=True)
    got = BatchPartitionedTable(target).read(spark)
    expected = retention.retention_score_table(spark, sf0001)
    cols = expected.columns
    assert got.count() == expected.count()
    assert got.select(*cols).exceptAll(expected).count() == 0


def test_csv_stream_load_loads_each_file_once(spark, tmp_path, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "passenger_csv.parquet"))
    typed, rejects = str(tmp_path / "typed"), str(tmp_path / "rejects")
    _run_rounds(spark, tmp_path, lines,
                lambda s, cp: jobs.load_csv_stream(s, PASSENGER_CSV_COLUMNS, typed, rejects, cp),
                replay_last=True)
    got = BatchPartitionedTable(typed).read(spark)
    expected, expected_rejects = csv_lines.parse_lines(lines, PASSENGER_CSV_COLUMNS)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    assert BatchPartitionedTable(rejects).read(spark).count() == expected_rejects.count()


def test_registered_stream_jobs_match_batch(spark, sf0001):
    upsert = streams.retention_extract_stream_upsert(spark, sf0001)
    latest = retention.latest_extracts(spark, sf0001)
    assert upsert.count() == latest.count()
    again = streams.retention_extract_stream_upsert(spark, sf0001)
    assert again.count() == latest.count()
    profile = {r.column: r for r in streams.retention_stream_profile(spark, sf0001).collect()}
    rows = spark.read.parquet(os.path.join(sf0001, "student_years.parquet"))
    income = rows.agg(F.count("*").alias("n"), F.count_if(F.col("income").isNull()).alias("z"),
                      F.avg(F.when(~F.isnan("income"), F.col("income"))).alias("m")).collect()[0]
    assert profile["income"].n_rows == income.n and profile["income"].n_null == income.z
    assert profile["income"].mean == pytest.approx(income.m, rel=1e-12)


def test_a_year_that_looks_like_a_number_survives_a_restart(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "table"), "year")
    table.commit(spark, 0, spark.createDataFrame([(1, "0708"), (2, None)], "id int, year string"))
    again = VersionedTable(str(tmp_path / "table"), "year")
    assert sorted((r.id, r.year) for r in again.read(spark).collect()) == [(1, "0708"), (2, None)]


def test_a_batch_writes_its_own_rows_and_merges_at_intervals(spark, tmp_path):
    table, kept = VersionedTable(str(tmp_path / "table"), "year"), {}
    written = []
    for version in range(12):
        batch = [(i, year, version * 10 if i % 3 else -version) for year in ("0708", None)[:1 + version % 2]
                 for i in range(version, version + (40 if version == 0 else 6))]
        for i, year, at in batch:
            kept[i, year] = max(at, kept.get((i, year), at))
        rows = spark.createDataFrame(batch, "id int, year string, at int")
        for _ in range(1 + (version == 5)):  # one batch is replayed
            table.upsert(spark, version, rows, ["id", "year"], "at", most_versions=5)
        written.append((spark.read.parquet(f"{table.path}/v={version}").count(), len(batch)))
        got = table.read(spark).collect()
        assert len(got) == len(kept) and {(r.id, r.year): r.at for r in got} == kept
    assert [n == own for n, own in written[:3]] == [True] * 3
    assert any(n > own for n, own in written)


def _matches_batch_on_a_folder_of_files(spark, tmp_path, sf0001, table, job, batch):
    """``job`` on a table kept as a folder of files gives the rows of ``batch``."""
    rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
    rows.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got, expected = job(spark, str(tmp_path)), batch(spark, sf0001)
    assert got.columns == expected.columns and got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_passenger_csv_stream_reads_a_folder_of_files(spark, tmp_path, sf0001):
    _matches_batch_on_a_folder_of_files(spark, tmp_path, sf0001, "passenger_csv", streams.passenger_csv_stream_load,
                                        csv_loads.passenger_csv_load)


def test_retention_csv_stream_reads_a_folder_of_files(spark, tmp_path, sf0001):
    _matches_batch_on_a_folder_of_files(spark, tmp_path, sf0001, "retention_csv", streams.retention_csv_stream_load,
                                        csv_loads.retention_csv_load)


def test_stream_upsert_reads_a_folder_of_files(spark, tmp_path, sf0001):
    _matches_batch_on_a_folder_of_files(spark, tmp_path, sf0001, "student_years", streams.retention_extract_stream_upsert,
                                        retention.latest_extracts)


def test_stream_profile_reads_a_folder_of_files(spark, tmp_path, sf0001, student_rows):
    student_rows.repartition(3).write.parquet(f"{tmp_path}/student_years.parquet")
    got = {r.column: r for r in streams.retention_stream_profile(spark, str(tmp_path)).collect()}
    expected = {r.column: r for r in streams.retention_stream_profile(spark, sf0001).collect()}
    assert got.keys() == expected.keys() and got["income"].n_rows == student_rows.count()
    for c, own in expected.items():
        assert got[c][:4] == own[:4] and got[c].mean == pytest.approx(own.mean, rel=1e-12)


def test_stream_scoring_reads_a_folder_of_files(spark, tmp_path, sf0001, student_rows):
    student_rows.repartition(3).write.parquet(f"{tmp_path}/student_years.parquet")
    # The means that fill gaps are summed in another order, so scores may differ in their last digits.
    got, expected = (rows.withColumns({c: F.round(c, 9) for c in ("margin", "probability")}) for rows in (
        streams.retention_stream_scoring(spark, str(tmp_path)), retention.retention_score_table(spark, sf0001)))
    assert got.count() == expected.count() > 0
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_stream_status_counts_read_a_folder_of_files(spark, tmp_path, student_rows):
    student_rows.repartition(3).write.parquet(f"{tmp_path}/student_years.parquet")
    got = {r.status: r.n_rows for r in streams.retention_stream_status_counts(spark, str(tmp_path)).collect()}
    assert got == {r[0]: r[1] for r in student_rows.groupBy("retained_completed_sy").count().collect()}

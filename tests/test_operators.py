"""Operator behaviour on small tables built here, odd rows included."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit
from tabclass.operators import cleaning, dedup, encoding, metrics, profiling, splitting
from tabclass.sources.csv_files import normalise_charset


def test_null_test_keeps_nan_but_missing_test_drops_it(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double")
    assert cleaning.complete_cases(df, ["x"]).count() == 3
    assert cleaning.complete_cases(df, ["x"], nan_is_missing=True).count() == 2


def test_label_is_never_null(spark):
    df = spark.createDataFrame([("KEPT",), (None,), ("OTHER",)], "s string")
    out = cleaning.with_binary_label(df, "s", "KEPT", "y").collect()
    assert [r.y for r in out] == [1.0, 0.0, 0.0]


def test_integer_mean_is_truncated_and_double_mean_skips_nan(spark):
    ints = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    assert sorted(r.x for r in cleaning.impute_mean(ints, ["x"]).collect()) == [1, 1, 2, 2]
    dbl = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double")
    assert sorted(r.x for r in cleaning.impute_mean(dbl, ["x"]).collect()) == [1.0, 2.0, 2.0, 3.0]


def test_impute_with_no_present_value_raises(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    with pytest.raises(ValueError):
        cleaning.impute_mean(df, ["x"])


def test_impute_fitted_on_train_leaves_test_means_out(spark):
    df = spark.createDataFrame([("train", 1.0), ("train", 3.0), ("test", 100.0),
                                ("test", None)], "split string, x double")
    out = cleaning.impute_mean(df, ["x"], fit_on=df.filter("split = 'train'"))
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 3.0, 100.0]


def test_drop_matching_first(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 5), (4, 9)], "k int, v int")
    out = cleaning.drop_matching_first(df, "v", ["k"])
    assert sorted(r.v for r in out.collect()) == [7, 9]


def test_key_join_multiplies_repeats_and_drops_null_keys(spark):
    frames = [spark.createDataFrame([(1, i), (1, i), (None, i)], "k int, v%d int" % i)
              for i in range(3)]
    assert cleaning.join_on_key(frames, "k").count() == 8


def test_describe_matches_definitions(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (2, "C"), (None, None)], "x int, s string")
    rows = {r.column: r for r in profiling.describe(df).collect()}
    assert rows["x"]["count"] == 3
    assert rows["x"]["mean"] == pytest.approx(5 / 3)
    assert rows["x"]["stddev"] == pytest.approx(0.57735, abs=1e-5)
    assert rows["s"]["min_text"] == "C" and rows["s"]["max_text"] == "b"
    assert rows["s"]["mean"] is None


def test_describe_nan_makes_max_and_mean_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    row = profiling.describe(df).first()
    assert row["count"] == 2 and math.isnan(row["max"]) and math.isnan(row["mean"])
    assert row["min"] == 1.0


def test_null_nan_counts(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), None), (None, 2)], "x double, y int")
    rows = {r.column: r for r in profiling.null_nan_counts(df).collect()}
    assert (rows["x"].n_null, rows["x"].n_nan, rows["x"].n_present) == (1, 1, 1)
    assert (rows["y"].n_null, rows["y"].n_nan, rows["y"].n_present) == (1, 0, 2)


def test_first_rows_ranks_in_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "k int, v string")
    out = profiling.first_rows(df, 3, ["k", "v"]).collect()
    assert [(r["rank"], r.k) for r in out] == [(1, 1), (2, 1), (3, 2)]


def test_keyed_split_known_sum(spark):
    ids = spark.range(10000).withColumnRenamed("id", "k")
    train = splitting.with_keyed_split(ids, "k", 1, 0.7).filter("split = 'train'")
    row = train.agg(F.count("*").alias("n"), F.sum("k").alias("s")).first()
    assert (row.n, row.s) == (7058, 35406242)


def test_keyed_split_ignores_partitioning(spark):
    ids = spark.range(2000).withColumnRenamed("id", "k")
    one = splitting.with_keyed_split(ids.coalesce(1), "k", 3, 0.5)
    many = splitting.with_keyed_split(ids.repartition(7), "k", 3, 0.5)
    assert sorted(one.collect()) == sorted(many.collect())
    parts = splitting.train_test_split(ids, [0.7, 0.3], 3, key="k")
    assert parts[0].count() + parts[1].count() == 2000
    assert parts[0].join(parts[1], "k").count() == 0


def test_keyed_unit_known_value(spark):
    row = spark.createDataFrame([(10002945245,)], "k long").select(keyed_unit(1, "k").alias("u")).first()
    import hashlib
    expected = int(hashlib.md5(b"1:10002945245").hexdigest()[:8], 16) / 2 ** 32
    assert row.u == pytest.approx(expected, abs=0)


def test_one_hot_slots_and_keep_rule(spark):
    fit = spark.createDataFrame([(1,), (2,), (3,)], "c int")
    codes = encoding.fit_one_hot(fit, ["c"])
    assert codes.width("c") == 4
    test = spark.createDataFrame([(1,), (3,), (9,)], "c int")
    slots = [r.s for r in test.select(codes.slot("c").alias("s")).collect()]
    assert slots == [1, 3, None]
    vectors = test.select(F.array(*codes.slot_columns("c")).alias("v")).collect()
    assert [list(r.v) for r in vectors] == [[0, 1, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0]]


def test_string_index_by_frequency_then_value(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "s string")
    index = encoding.fit_string_index(df, ["s"])
    assert index.labels["s"] == ["z", "a", "b"]
    test = spark.createDataFrame([("z",), ("a",), ("b",), ("new",)], "s string")
    assert [r.i for r in test.select(index.index("s").alias("i")).collect()] == [0.0, 1.0, 2.0, 3.0]


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties(spark):
    # Scores and labels made up for the test, with ties across the classes.
    pairs = [(0.9, 1.0), (0.8, 1.0), (0.4, 1.0), (0.6, 0.0), (0.3, 0.0), (0.3, 0.0), (0.4, 0.0)]
    df = spark.createDataFrame(pairs, "s double, y double")
    row = metrics.roc_auc(df, "y", "s").first()
    assert row.auc == pytest.approx(_brute_auc(pairs))
    assert row.auc == pytest.approx(0.875)
    hard = df.withColumn("p", metrics.predicted(F.col("s"), 0.5))
    acc = metrics.accuracy(hard, "y", "p").first().accuracy
    assert acc == pytest.approx(5 / 7)
    assert metrics.roc_auc(hard, "y", "p").first().auc == pytest.approx(0.7083333333)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "s double, y double")
    assert metrics.roc_auc(df, "y", "s").first().auc is None


def test_column_aucs_across_many_partitions(spark):
    # Random-looking but fixed rows with many ties, spread over several partitions.
    pairs = [((i * 37) % 23 / 7.0, float((i * 11) % 3 % 2)) for i in range(400)]
    df = spark.createDataFrame(pairs, "s double, y double").repartition(5)
    got = metrics.column_aucs(df, ["s"], "y").first()
    assert got.auc == pytest.approx(_brute_auc(pairs), abs=1e-12)
    binned = metrics.binned_column_aucs(df, ["s"], "y").first()
    assert binned.auc == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_binned_auc_close_on_continuous_scores(spark):
    pairs = [(math.sin(i * 0.7) + (i % 5) * 0.01 + i * 1e-6, 1.0 if math.cos(i) > 0 else 0.0)
             for i in range(5000)]
    df = spark.createDataFrame(pairs, "s double, y double").repartition(4)
    exact = metrics.column_aucs(df, ["s"], "y").first().auc
    binned = metrics.binned_column_aucs(df, ["s"], "y").first().auc
    assert abs(exact - binned) < 0.005


def test_roc_points_end_at_one_and_never_decrease(spark):
    pairs = [(0.9, 1.0), (0.8, 1.0), (0.4, 1.0), (0.6, 0.0), (0.3, 0.0), (0.3, 0.0), (0.4, 0.0)]
    df = spark.createDataFrame(pairs, "s double, y double")
    pts = sorted(metrics.roc_points(df, "y", "s").collect(), key=lambda r: r.position)
    assert pts[0].threshold is None and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    assert [p.threshold for p in pts[1:]] == [0.9, 0.8, 0.6, 0.4, 0.3]
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))


def test_latest_per_key_keeps_null_outcome_of_newest(spark):
    rows = [(1, "2019", 1, "RETAINED"), (1, "2019", 2, None), (1, "2019", 2, None),
            (2, "2019", 5, "X")]
    df = spark.createDataFrame(rows, "k int, y string, t int, o string")
    out = {(r.k, r.y): r for r in dedup.latest_per_key(df, ["k", "y"], "t").collect()}
    assert out[(1, "2019")].t == 2 and out[(1, "2019")].o is None
    assert len(out) == 2
    conflicts = dedup.conflicting_extracts(df, ["k", "y"], "t", "o").collect()
    assert len(conflicts) == 1 and conflicts[0].n_extracts == 2 and conflicts[0].n_outcomes == 1
    assert conflicts[0].last_outcome is None
    reps = dedup.repeated_rows(df, ["k", "y", "t"]).collect()
    assert [(r.k, r.t, r.copies) for r in reps] == [(1, 2, 2)]


def test_majority_ties_go_to_positive(spark):
    df = spark.createDataFrame([("train", 1.0), ("train", 0.0), ("test", 0.0)],
                               "split string, y double")
    rows = {r.split: r for r in metrics.majority_accuracy(df, "y", "split").collect()}
    assert rows["train"].majority == 1.0 and rows["test"].accuracy == 0.0


def test_charset_alias_is_normalised():
    assert normalise_charset("UTF8") == "UTF-8"
    assert normalise_charset("UTF-8") == "UTF-8"


def test_encoders_can_refuse_unseen_values(spark):
    fit = spark.createDataFrame([(1, "a"), (2, "b")], "c int, s string")
    strict = encoding.fit_one_hot(fit, ["c"], handle_invalid="error")
    unseen = spark.createDataFrame([(5, "z")], "c int, s string")
    with pytest.raises(Exception):
        unseen.select(F.array(*strict.slot_columns("c"))).collect()
    index = encoding.fit_string_index(fit, ["s"], handle_invalid="error")
    with pytest.raises(Exception):
        unseen.select(index.index("s")).collect()


def test_scoring_helpers(spark):
    from tabclass.operators.logistic import LinearModel
    from tabclass.operators.scoring import misclassified, predict_threshold, score_table

    df = spark.createDataFrame([(0.3, 1.0), (-2.0, 0.0), (2.0, 0.0)], "x double, y double")
    svm = LinearModel(["x"], [1.0], 0.0, "svm")
    preds = [r.prediction for r in predict_threshold(svm, df, 0.5).collect()]
    assert preds == [0.0, 0.0, 1.0]
    assert [r.prediction for r in predict_threshold(svm, df, 0.0).collect()] == [1.0, 0.0, 1.0]
    logistic = LinearModel(["x"], [1.0], 0.0, "logistic")
    scored = score_table(logistic, df)
    assert scored.columns[-3:] == ["margin", "probability", "prediction"]
    wrong = misclassified(scored, "y", "prediction", ["x"]).collect()
    assert [r.x for r in wrong] == [2.0]


def test_cache_splits_releases_on_exit(spark):
    ids = spark.range(100).withColumnRenamed("id", "k")
    train, test = splitting.train_test_split(ids, [0.7, 0.3], 5, key="k")
    with splitting.cache_splits(train, test) as (a, b):
        assert a.is_cached and b.is_cached
        assert a.count() + b.count() == 100
    assert not a.is_cached and not b.is_cached


def test_random_split_covers_every_row(spark):
    ids = spark.range(1000).withColumnRenamed("id", "k")
    out = splitting.with_random_split(ids, 1, 0.7)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sum(counts.values()) == 1000 and set(counts) == {"train", "test"}

"""Sums over cached blocks of rows."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabclass.operators.row_blocks import block_sums, cached_blocks
from tabclass.operators.svm import SvmConfig, fit_svms
from tabclass.operators.wide_logistic import Rows


def test_rows_are_read_once_for_all_passes(spark):
    read = spark.sparkContext.accumulator(0)

    def to_block(batch):
        read.add(len(batch))
        return batch.column(0).to_numpy()

    blocks = cached_blocks(spark.range(1000).repartition(5).filter("id < 900"), to_block)
    for power in (1, 2, 3):
        got = block_sums(blocks, 2, lambda ids: np.array([len(ids), (ids ** power).sum()]))
        assert got.tolist() == [900, sum(i ** power for i in range(900))]
    assert read.value == 900
    blocks.unpersist()
    none = cached_blocks(spark.range(5).filter("id < 0"), to_block)
    assert block_sums(none, 3, lambda ids: np.ones(3)).tolist() == [0, 0, 0]
    none.unpersist()


def test_stored_rows_keep_every_number():
    x = np.array([[1.0, 0.1, 127.0, 128.0, np.nan], [0.0, 2.0, -128.0, 3.0, 1.0]])
    rows = Rows(pa.array(x.tolist()), pa.array([[3, 1], []], pa.list_(pa.int32())), pa.array([1.0, 0.0]))
    back = pickle.loads(pickle.dumps(rows))
    np.testing.assert_array_equal(back.x, x)
    assert (back.slots.tolist(), back.owners.tolist(), back.labels.tolist()) == ([3, 1], [0, 0], [1, 0])


def test_a_row_with_a_missing_feature_moves_no_machine(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 1.0), (-1.0, 0.5, 0.0), (0.3, -1.0, 0.0)], "a double, b double, y double")
    nothing = spark.createDataFrame([(0.0, 0.0, 1.0)], "a double, b double, y double")
    gaps = nothing.withColumn("a", F.lit(None).cast("double"))
    configs = [SvmConfig("l2", 0.01), SvmConfig("l1", 0.05)]
    want, got = (fit_svms(rows.union(other), ["a", "b"], "y", configs) for other in (nothing, gaps))
    for w, g in zip(want, got):
        np.testing.assert_allclose(g.coefficients, w.coefficients, atol=1e-12)

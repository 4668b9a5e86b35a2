"""Incremental profiles against one over all rows, and error slices against trying all."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.operators.error_slices import error_slices
from tabclass.operators.profiling import describe
from tabclass.plans import csv_loads
from tabclass.plans.specs import RETENTION_CSV_COLUMNS
from tabclass.sources.tables import retention_csv


def test_files_in_three_deliveries(spark, sf001, tmp_path):
    lines = retention_csv(spark, sf001)
    delivery = F.abs(F.hash("file_name")) % 3
    store = f"{tmp_path}/store"
    for last in range(3):
        got = csv_loads.update_profile(lines.filter(delivery <= last), RETENTION_CSV_COLUMNS, store)
    files = spark.read.parquet(store)
    assert files.groupBy("file", "position").count().filter("count > 1").count() == 0
    before = sorted(files.inputFiles())
    got = {r["column"]: r for r in csv_loads.update_profile(lines, RETENTION_CSV_COLUMNS, store).collect()}
    assert sorted(spark.read.parquet(store).inputFiles()) == before

    typed = csv_loads.retention_csv_load(spark, sf001).drop("file_name", "line_no")
    pdf = typed.toPandas()
    assert set(got) == set(typed.columns)
    for want in describe(typed).collect():
        r = got[want["column"]]
        for name in ("position", "count", "min_text", "max_text"):
            assert r[name] == want[name], want["column"]
        for name in ("mean", "stddev", "min", "max"):
            expected = None if want[name] is None else pytest.approx(want[name], rel=1e-9, nan_ok=True)
            assert r[name] == expected, (want["column"], name)
        values = pdf[want["column"]]
        exact = typed.agg(F.count_distinct(want["column"])).first()[0]
        assert abs(r.n_distinct - exact) <= (0 if exact <= 100 else 0.1 * exact)
        if want.min_text is None and want["count"]:
            present = values.dropna().to_numpy(dtype=float)
            assert np.searchsorted(np.sort(present), r["median"], "left") <= 0.51 * len(present) + 1
            assert np.searchsorted(np.sort(present), r["median"], "right") >= 0.49 * len(present) - 1
        else:
            assert r["median"] is None


def test_every_large_slice(spark):
    rng = np.random.default_rng(9)
    rows = [(int(a), f"s{b}", int(c), int(d), bool(e)) for a, b, c, d, e in zip(
        rng.geometric(0.2, 600), rng.integers(0, 4, 600), rng.integers(0, 2, 600), rng.integers(0, 30, 600), rng.random(600) < 0.3)]
    frame = spark.createDataFrame(rows, "a long, b string, c int, d int, wrong boolean")
    got = {tuple(r)[:4]: (r.n_rows, r.n_errors, r.excess) for r in error_slices(frame, ["a", "b", "c", "d"], F.col("wrong"), 0.03).collect()}
    want = {}
    for size in (1, 2, 3):
        for fixed in combinations(range(4), size):
            for r in rows:
                key = tuple(r[i] if i in fixed else None for i in range(4))
                n, e = want.get(key, (0, 0))
                want[key] = n + 1, e + r[4]
    overall = sum(r[4] for r in rows) / 600
    want = {k: (n, e, pytest.approx(e / n - overall)) for k, (n, e) in want.items() if n >= 18}
    assert got == want
    assert error_slices(frame.limit(0), ["a", "b"], F.col("wrong"), 0.03).count() == 0

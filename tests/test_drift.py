"""Drift of model inputs against a direct comparison of distributions."""

import pytest

from tabclass.plans.drift import input_drift, retention_input_drift


def test_distances_match_brute_force(spark):
    rows = [(1.0, "a", None, True), (2.0, "b", None, True), (float("nan"), "b", None, False), (2.0, None, None, False),
            (3.0, " a", None, None), (3.0, "B", 5, False)]
    got = {r.column: r for r in input_drift(
        spark.createDataFrame(rows, "x double, t string, n int, c boolean"), ["x", "t", "n"], "c").collect()}
    for i, name in enumerate("xt"):
        sides = [[r[i] for r in rows if bool(r[3]) == now and r[i] is not None and r[i] == r[i]] for now in (False, True)]
        want = max(abs(sum(a <= v for a in sides[0]) / len(sides[0]) - sum(b <= v for b in sides[1]) / len(sides[1]))
                   for v in sides[0] + sides[1])
        assert got[name].distance == pytest.approx(want)
        assert (got[name].n_past, got[name].n_current) == tuple(map(len, sides))
    assert (got["n"].distance, got["n"].missing_current, got["n"].missing_past) == (None, 1.0, 0.75)


def test_every_input_has_a_row(spark, sf0001):
    got = retention_input_drift(spark, sf0001).collect()
    assert len(got) == 22 and all(0 <= r.distance <= 1 for r in got)

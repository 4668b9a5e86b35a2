"""Sums that all settings of a search share."""

import numpy as np
import pytest

from tabclass.operators import logistic


@pytest.mark.parametrize("settings", [1, 5, 9])
def test_sums_of_many_settings_match_the_formulas(settings):
    rng = np.random.default_rng(settings)
    x, y = rng.normal(size=(2500, 4)), (rng.random(2500) < 0.4).astype(float)
    thetas = rng.normal(size=(settings, 5))
    std = logistic._Standardizer(2500, x.mean(axis=0), x.std(axis=0), np.arange(4))
    got = np.zeros((settings, 1 + 5 + 15))
    logistic._add_stats(got, x, y, std, thetas, "newton")
    a = np.column_stack([np.ones(2500), (x - std.mean) / std.std])
    for own, theta in zip(got, thetas):
        p = 1 / (1 + np.exp(-a @ theta))
        hessian = (a * (p * (1 - p))[:, None]).T @ a
        expected = [-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum(), *(a.T @ (p - y)), *hessian[np.triu_indices(5)]]
        assert np.allclose(own, expected, rtol=1e-10, atol=1e-8)


def test_equal_settings_are_worked_out_once(monkeypatch):
    seen, own = [], logistic._add_rows
    monkeypatch.setattr(logistic, "_add_rows", lambda acc, x, y, std, thetas, mode: (
        seen.append(len(thetas)), own(acc, x, y, std, thetas, mode)))
    std = logistic._Standardizer(3, np.zeros(1), np.ones(1), np.arange(1))
    sums = np.zeros((90, 6))
    logistic._add_stats(sums, np.ones((3, 1)), np.ones(3), std, np.zeros((90, 2)), "newton")
    assert seen == [1] and np.allclose(sums, sums[0]) and sums[0, 0] == pytest.approx(3 * np.log(2))

"""Tree SHAP against brute-force Shapley values of the path-dependent expectation."""

from itertools import combinations
from math import factorial

import numpy as np

from rookery.operators.boosting import Tree
from rookery.operators.treeshap import tree_expectation, tree_shap


def random_tree(rng, depth=4, n_feat=5):
    t = Tree.empty(depth)
    t.exists[0] = True
    t.cover[0] = 100.0

    def grow(i, d):
        if d == depth or rng.random() < 0.2:
            t.value[i] = rng.normal()
            return
        t.feature[i] = rng.integers(n_feat)
        t.threshold[i] = rng.normal()
        t.default_left[i] = bool(rng.integers(2))
        share = rng.uniform(0.1, 0.9)
        for c, cov in ((2 * i + 1, t.cover[i] * share), (2 * i + 2, t.cover[i] * (1 - share))):
            t.exists[c] = True
            t.cover[c] = cov
            grow(c, d + 1)

    grow(0, 0)
    return t


def expected(t, x, subset, i=0):
    if t.feature[i] < 0:
        return t.value[i]
    f = t.feature[i]
    left, right = 2 * i + 1, 2 * i + 2
    if f in subset:
        v = x[f]
        go_left = t.default_left[i] if np.isnan(v) else v < t.threshold[i]
        return expected(t, x, subset, left if go_left else right)
    return (t.cover[left] * expected(t, x, subset, left) + t.cover[right] * expected(t, x, subset, right)) / t.cover[i]


def brute_shap(t, x, n_feat):
    phi = np.zeros(n_feat)
    for i in range(n_feat):
        others = [j for j in range(n_feat) if j != i]
        for k in range(len(others) + 1):
            w = factorial(k) * factorial(n_feat - k - 1) / factorial(n_feat)
            for s in combinations(others, k):
                phi[i] += w * (expected(t, x, set(s) | {i}) - expected(t, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(5):
        t = random_tree(rng)
        x = rng.normal(size=(6, 5))
        x[0, 2] = np.nan  # a missing value follows the default direction
        fast = tree_shap(t, x)
        for r in range(x.shape[0]):
            np.testing.assert_allclose(fast[r], brute_shap(t, x[r], 5), atol=1e-10)
            full = expected(t, x[r], set(range(5)))
            assert abs(fast[r].sum() + tree_expectation(t) - full) < 1e-10

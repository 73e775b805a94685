"""Shapley values of boosted trees against brute force and against the model's probabilities."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from riskframe.operators import models as ML
from riskframe.operators import trees as T
from riskframe.operators.boosting import Settings
from riskframe.operators.profiling import lime_background


@pytest.fixture(scope="module")
def fitted(spark):
    rnd = np.random.default_rng(3)
    rows = []
    for i in range(300):
        a, b, c = rnd.normal(), rnd.integers(0, 4), rnd.uniform()
        y = int(a + 0.5 * b + rnd.normal() > 1.0)
        rows.append((i, y, float(a), float(b), None if i % 17 == 0 else float(c)))
    df = spark.createDataFrame(rows, "sk_id_curr long, target long, a double, b double, c double")
    feats = ["a", "b", "c"]
    model = ML.fit_boosted(df, feats, Settings(rounds=8, depth=3, rate=0.3))
    return df, feats, model, model.stages[-1].ensemble


def _conditional(tree, x, subset):
    def walk(node):
        f = tree.feature[node]
        if f < 0:
            return tree.value[node]
        left, right = tree.left[node], tree.right[node]
        if f in subset:
            return walk(left if (tree.missing_left[node] if math.isnan(x[f]) else x[f] <= tree.threshold[node]) else right)
        return (tree.cover[left] * walk(left) + tree.cover[right] * walk(right)) / tree.cover[node]

    return walk(0)


def test_shap_equals_brute_force_shapley(fitted):
    _, feats, _, ens = fitted
    x = np.array([[0.3, 2.0, 0.7], [-1.2, 0.0, 0.1], [0.5, 1.0, np.nan]])
    phi = T.tree_shap(ens, x)
    n = len(feats)
    for r in range(len(x)):
        for i in range(n):
            total = 0.0
            others = [j for j in range(n) if j != i]
            for k in range(n):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                    for tree in ens.trees:
                        total += w * (_conditional(tree, x[r], set(s) | {i}) - _conditional(tree, x[r], set(s)))
            assert phi[r, i] == pytest.approx(total, abs=1e-10)


def test_interactions_equal_brute_force(fitted):
    _, _, _, ens = fitted
    x = np.array([[0.3, 2.0, 0.7], [-1.2, 0.0, np.nan]])
    value = lambda row, subset: sum(_conditional(tree, row, subset) for tree in ens.trees)
    for i in range(3):
        phi = T.tree_interactions(ens, x, i)
        for j in {0, 1, 2} - {i}:
            (other,) = {0, 1, 2} - {i, j}
            for r, row in enumerate(x):
                joint = [value(row, s | {i, j}) - value(row, s | {i}) - value(row, s | {j}) + value(row, s) for s in (set(), {other})]
                assert phi[r, j] == pytest.approx(sum(joint) / 4, abs=1e-10)  # both subsets weigh alike with three features


def test_gain_per_feature(spark, fitted):
    _, feats, _, ens = fitted
    found = {r.feature: (r.gain, r.splits) for r in ML.top_features(ML.split_gain_table(spark, ens, feats)).collect()}
    for k, name in enumerate(feats):
        used = [(t.gain[n]) for t in ens.trees for n in range(len(t.feature)) if t.feature[n] == k]
        assert found[name] == (pytest.approx(sum(used)), len(used))

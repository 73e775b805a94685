"""The booster against brute force, and both ways of running it against each other."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.operators import boosting as B
from riskframe.operators import models as ML

FEATURES = ["a", "b", "c"]
SIMPLE = B.Settings(rounds=1, depth=5, rate=0.5, min_weight=0.0, l2=0.0)


def table(spark, n=400, seed=3):
    """Few distinct values, so that every value has a bin of its own; ``c`` says most by being missing."""
    rnd = np.random.default_rng(seed)
    rows = []
    for key in range(n):
        a, b, gone = int(rnd.integers(0, 9)), int(rnd.integers(0, 5)), rnd.random() < 0.3
        y = int(a + 2 * b + 6 * gone + rnd.normal() * 3 > 12)
        rows.append((key, y, float(a), float(b) if key % 13 else None, None if gone else float(rnd.integers(0, 3))))
    return spark.createDataFrame(rows, "sk_id_curr long, target long, a double, b double, c double")


@pytest.fixture(scope="module")
def rows(spark):
    df = table(spark).repartition(3).cache()
    df.count()
    return df


def brute_leaves(rows: list, s: B.Settings, start: float) -> set[frozenset]:
    """The leaves of a tree grown one split at a time, always of the leaf whose split gains most."""
    p = 1 / (1 + math.exp(-start))
    worth = lambda part: max(abs(sum(p - r.target for r in part)) - s.l1, 0) ** 2 / max(len(part) * p * (1 - p) + s.l2, 1e-12)

    def best(part):
        found = (0.0, None, None)
        for f in FEATURES:
            for edge in sorted({r[f] for r in part if r[f] is not None}):
                for missing_left in (False, True):
                    left = [r for r in part if (missing_left if r[f] is None else r[f] <= edge)]
                    right = [r for r in part if r not in left]
                    if min(len(left), len(right)) >= max(s.min_rows, 1) and min(len(left), len(right)) * p * (1 - p) >= s.min_weight:
                        gain = worth(left) + worth(right) - worth(part)
                        if gain > max(found[0] + 1e-6, s.min_gain, 1e-6):
                            found = (gain, left, right)
        return found

    leaves = [(0, rows, best(rows))]
    while len(leaves) < (s.leaves or 10**9):
        able = [leaf for leaf in leaves if leaf[0] < s.depth and leaf[2][1]]
        if not able:
            break
        chosen = max(able, key=lambda leaf: leaf[2][0])
        leaves.remove(chosen)
        leaves += [(chosen[0] + 1, part, best(part)) for part in chosen[2][1:]]
    return {frozenset(r.sk_id_curr for r in part) for _, part, _ in leaves}


@pytest.mark.parametrize("change", [{}, {"leaves": 5}, {"leaves": 9, "min_rows": 20}, {"min_gain": 6.0}, {"l1": 4.0}, {"l2": 30.0}, {"min_weight": 8.0}, {"depth": 2}])
def test_trees_match_brute_force(rows, change):
    s = replace(SIMPLE, **change)
    (fit,), edges = B.fit_trials(rows, None, FEATURES, [s])
    local = rows.collect()
    X = np.array([[np.nan if r[f] is None else r[f] for f in FEATURES] for r in local])
    tree, start = fit.trees[0], math.log(sum(r.target for r in local) / sum(1 - r.target for r in local))
    assert fit.start == pytest.approx(start)
    bins = np.array([np.where(np.isnan(x), B.MISSING, np.searchsorted(e, x)) for x, e in zip(X.T, edges)], np.uint8)
    at = B.leaf_of(tree, bins)
    assert {frozenset(np.flatnonzero(at == k).tolist()) for k in set(at.tolist())} == {
        frozenset(k for k, r in enumerate(local) if r.sk_id_curr in part) for part in brute_leaves(local, s, start)}
    p = 1 / (1 + math.exp(-start))
    for k in set(at.tolist()):  # the closed formula
        g = sum(p - local[i].target for i in np.flatnonzero(at == k))
        h = (at == k).sum() * p * (1 - p)
        assert tree["value"][k] == pytest.approx(-s.rate * np.sign(g) * max(abs(g) - s.l1, 0) / (h + s.l2), abs=1e-6)
    assert len(set(at.tolist())) <= (s.leaves or 32)


def test_tables_of_any_size_give_the_same_model(rows, spark):
    s = B.Settings(rounds=4, depth=3, row_share=0.8, column_share=0.7, weights=(0.5, 2.0), seed=7)
    valid = table(spark, 90, 5)
    (near,), _ = B.fit_trials(rows, valid, FEATURES, [s], patience=3)
    (far,), _ = B.fit_trials(rows.repartition(5, "a"), valid, FEATURES, [s], patience=3, task_rows=0)
    assert near.trees == far.trees and near.start == far.start
    assert near.aucs == pytest.approx(far.aucs, abs=1e-12)
    changed = replace(s, row_share=1.0), replace(s, column_share=1.0), replace(s, seed=8), replace(s, rate=0.2)
    others, _ = B.fit_trials(rows, None, FEATURES, list(changed))
    assert all(fit.trees != near.trees for fit in others)


def test_more_trees_need_no_more_jobs(rows, spark):
    jobs = []
    for rounds in (1, 3):
        spark.sparkContext.setJobGroup(f"boosting-{rounds}", "")
        B.fit_trials(rows, None, FEATURES, [B.Settings(rounds=rounds, depth=2)], task_rows=0)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_joint_counts_equal_counts_of_each_column(spark):
    rnd = np.random.default_rng(4)
    n, widths = 5000, [2, 3, 64, 2, 40]
    bins = np.array([rnd.integers(0, w, n) for w in widths], np.uint8)
    bins[1, ::7] = bins[4, ::3] = B.MISSING
    rows = B.Rows([B.Block(np.arange(n), rnd.integers(0, 2, n).astype(np.int8), np.arange(n) % 5 == 0, bins, rnd.normal(size=n))], widths)
    assert max(len(group) for group, _, _ in rows.joined) > 1
    drawn = rows.draw(B.Settings(), 0, 2.0**20)
    parts = [drawn[::2], drawn[1::4]]
    (sums,) = rows.histograms(parts, [([0, 1, 2, 4], 64)])
    for k, column in enumerate([0, 1, 2, 4]):
        for node, part in enumerate(parts):
            for kind, values in enumerate((*(slope[part] for slope in rows.slopes), None)):
                assert sums[kind, k, node].tolist() == np.bincount(bins[column, part], values, B.BINS + 1).tolist()


def test_early_stopping_keeps_the_best_round(rows, spark):
    valid = table(spark, 150, 6)
    rounds, model = ML.boost_with_early_stopping(rows, valid, FEATURES, B.Settings(rounds=200, depth=4, rate=0.3), patience=10)
    found = sorted(rounds.collect())
    best = max(found, key=lambda r: (r.val_auc, -r.round))
    assert [r.round for r in found] == list(range(1, best.round + 11)) and [r.round for r in found if r.kept] == [best.round]
    scored = model.transform(valid).select("target", vector_to_array("probability")[1].alias("p")).collect()
    pairs = [(a.p > b.p) + (a.p == b.p) / 2 for a in scored if a.target for b in scored if not b.target]
    assert best.val_auc == pytest.approx(sum(pairs) / len(pairs), abs=1e-12)


def test_one_class_and_columns_without_values(spark):
    df = spark.createDataFrame([(k, 0, None, 1.0) for k in range(30)], "sk_id_curr long, target long, a double, b double")
    model = ML.fit_boosted(df, ["a", "b"], B.Settings(rounds=2))
    assert model.transform(df).where(vector_to_array("probability")[1] > 0.001).count() == 0
    (fit,), _ = B.fit_trials(df, df, ["a", "b"], [B.Settings(rounds=5)], patience=2)
    assert fit.aucs[0] is None and fit.best() == 1
    assert model.transform(df.limit(0)).select(F.col("probability")).count() == 0


def test_models_fitted_together_equal_those_fitted_alone(rows):
    plain = B.Settings(rounds=3, depth=3)
    together = [plain, replace(plain, columns=(0, 2), column_share=0.5), replace(plain, weights=(0.5, 3.0), leaves=4)]
    found = ML.fit_boosted_together(rows, FEATURES, together)
    alone = [ML.fit_boosted(rows, FEATURES, plain), ML.fit_boosted(rows, ["a", "c"], replace(plain, column_share=0.5)), ML.fit_boosted(rows, FEATURES, together[2])]
    for one, other in zip(found, alone):
        assert one.stages[0].cfg == other.stages[0].cfg and one.stages[0].fitted == other.stages[0].fitted

"""Fitted tree ensembles as arrays: log-odds and exact Shapley values.

A boosted model is held as flat arrays per tree (split feature, threshold,
side of missing values, children, leaf value, training cover, gain). The
arrays are small (bounded by trees x nodes) and are shipped to the executors,
where :func:`tree_outputs` and :func:`tree_shap` work on Arrow batches of
rows with numpy. Nothing here gathers rows on the driver.

The trees' outputs add up, from a common start, to the log-odds of default;
Shapley values are reported in log-odds.

Shapley values follow the path-dependent tree algorithm of Lundberg et al.
(2018): for one leaf reached through the distinct features D of its path,
with ``z_j`` the share of training cover that follows the path at feature j
and ``o_j(x)`` whether x follows it, the leaf's value v contributes to
feature i

    v (o_i - z_i) sum_k k! (|D|-1-k)! / |D|!  [t^k] prod_{j in D, j != i} (z_j + o_j t)

which sums, over leaves and trees, to the exact values of the recursive
algorithm; computing it per leaf lets numpy work on whole batches of rows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from math import factorial

import numpy as np
from pyspark import cloudpickle

# The array functions below run inside Python tasks. Shipping this module's code with the tasks (rather than
# by name) means executors need only numpy, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Tree:
    feature: np.ndarray  # split feature per node, -1 at leaves
    threshold: np.ndarray  # go left when x <= threshold
    missing_left: np.ndarray  # whether a missing value goes left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # leaf prediction (internal nodes: what they would predict)
    cover: np.ndarray  # training rows reaching the node
    gain: np.ndarray  # of the split, 0 at leaves
    paths: list = field(default_factory=list, repr=False)


_FIELDS = {"feature": np.int64, "threshold": np.float64, "missing_left": bool, "left": np.int64, "right": np.int64,
           "value": np.float64, "cover": np.float64, "gain": np.float64}


@dataclass
class Ensemble:
    trees: list[Tree]
    n_features: int
    start: float  # log-odds before the first tree

    def to_dict(self) -> dict:
        trees = [{name: getattr(t, name).tolist() for name in _FIELDS} for t in self.trees]
        return {"start": self.start, "n_features": self.n_features, "trees": trees}

    @classmethod
    def from_dict(cls, d: dict) -> Ensemble:
        trees = [Tree(**{name: np.asarray(t[name], dtype=kind) for name, kind in _FIELDS.items()}) for t in d["trees"]]
        return cls(trees, int(d["n_features"]), float(d["start"]))


def _goes_left(x: np.ndarray, threshold, missing_left) -> np.ndarray:
    return np.where(np.isnan(x), missing_left, x <= threshold)


def tree_outputs(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    """The output of every tree for every row, shape (rows, trees); missing values are NaN."""
    out = np.empty((X.shape[0], len(ens.trees)))
    for t, tree in enumerate(ens.trees):
        node = np.zeros(X.shape[0], dtype=np.int64)
        while True:
            on = np.flatnonzero(tree.feature[node] >= 0)
            if not len(on):
                break
            at = node[on]
            left = _goes_left(X[on, tree.feature[at]], tree.threshold[at], tree.missing_left[at])
            node[on] = np.where(left, tree.left[at], tree.right[at])
        out[:, t] = tree.value[node]
    return out


def log_odds(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    """Log-odds of default, added up tree by tree as in training."""
    total = np.full(X.shape[0], ens.start)
    for column in tree_outputs(ens, X).T:
        total = total + column
    return total


def _leaf_paths(tree: Tree) -> list:
    """Per leaf: value, and per distinct path feature its splits and its cover share z."""
    if tree.paths:
        return tree.paths
    paths = []
    stack = [(0, [])]
    while stack:
        node, steps = stack.pop()
        f = tree.feature[node]
        if f < 0:
            feats: dict[int, list] = {}
            for feat, thr, missing_left, went_left, share in steps:
                entry = feats.setdefault(feat, [[], 1.0])
                entry[0].append((thr, missing_left, went_left))
                entry[1] *= share
            paths.append((tree.value[node], [(k, v[0], v[1]) for k, v in feats.items()]))
            continue
        total = tree.cover[node]
        for child, went_left in ((tree.left[node], True), (tree.right[node], False)):
            share = tree.cover[child] / total if total > 0 else 0.0
            stack.append((child, steps + [(f, tree.threshold[node], tree.missing_left[node], went_left, share)]))
    tree.paths = paths
    return paths


def expected_margin(ens: Ensemble) -> float:
    """Cover-weighted mean log-odds over the training rows: the Shapley base value."""
    base = ens.start
    for tree in ens.trees:
        leaves = tree.feature < 0
        base += float(np.sum(tree.value[leaves] * tree.cover[leaves]) / max(tree.cover[0], 1.0))
    return base


def _satisfied(X: np.ndarray, feats: list) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of satisfied path features that occur (0/1 per feature), and each row's combination."""
    code = np.zeros(X.shape[0], dtype=np.int64)
    for j, (feat, splits, _) in enumerate(feats):
        ok = np.ones(X.shape[0], dtype=bool)
        for thr, missing_left, went_left in splits:
            ok &= _goes_left(X[:, feat], thr, missing_left) == went_left
        code |= ok.astype(np.int64) << j
    seen, row_code = np.unique(code, return_inverse=True)
    return ((seen[:, None] >> np.arange(len(feats))) & 1).astype(np.float64), row_code


def _others(o: np.ndarray, z: np.ndarray, left_out: tuple[int, ...]) -> np.ndarray:
    """Weighted sum over the sizes k of subsets of the other features: [t^k] prod (z_j + o_j t) times k! (m-k)! / (m+1)!."""
    rest = [j for j in range(len(z)) if j not in left_out]
    m = len(rest)
    poly = np.zeros((len(o), m + 1))
    poly[:, 0] = 1.0
    for deg, j in enumerate(rest):
        shifted = np.zeros_like(poly)
        shifted[:, 1 : deg + 2] = poly[:, : deg + 1] * o[:, j : j + 1]
        poly = poly * z[j] + shifted
    return poly @ np.array([factorial(k) * factorial(m - k) / factorial(m + 1) for k in range(m + 1)])


def tree_shap(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    """Exact path-dependent Shapley values of the log-odds, shape (rows, features).

    A leaf's share depends only on which of its path's features a row
    satisfies, so it is computed once per combination that occurs.
    """
    phi = np.zeros((X.shape[0], ens.n_features))
    for tree in ens.trees:
        for value, feats in _leaf_paths(tree):
            z = np.array([share for _, _, share in feats])
            o, row_code = _satisfied(X, feats)
            for i, (feat, _, _) in enumerate(feats):
                phi[:, feat] += (value * (o[:, i] - z[i]) * _others(o, z, (i,)))[row_code]
    return phi


def tree_interactions(ens: Ensemble, X: np.ndarray, feature: int) -> np.ndarray:
    """Exact Shapley interaction values of ``feature`` with every other one, shape (rows, features).

    Each is half of what the pair adds together beyond what both add alone, averaged over all subsets of the others.
    """
    phi = np.zeros((X.shape[0], ens.n_features))
    for tree in ens.trees:
        for value, feats in _leaf_paths(tree):
            names = [f for f, _, _ in feats]
            if feature not in names or len(names) < 2:
                continue
            i, z = names.index(feature), np.array([share for _, _, share in feats])
            o, row_code = _satisfied(X, feats)
            for j, other in enumerate(names):
                if j != i:
                    phi[:, other] += (value / 2 * (o[:, i] - z[i]) * (o[:, j] - z[j]) * _others(o, z, (i, j)))[row_code]
    return phi

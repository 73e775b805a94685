"""Metrics on small hand-built scores, checked against brute force."""

from __future__ import annotations

import random

import pytest

from riskframe.operators import metrics as M


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, sk_id_curr long, target long, probability double")


def test_pr_auc_is_anchored_trapezoid(spark):
    pairs = [(0.9, 1), (0.9, 0), (0.6, 1), (0.4, 0), (0.15, 1), (0.1, 0), (0.1, 0), (0.05, 0)]
    df = _scored(spark, [("m", i, y, p) for i, (p, y) in enumerate(pairs)])
    got = M.pr_auc(M.threshold_table(df)).first()["auc_pr"]
    assert got == pytest.approx(0.627778, abs=1e-6)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_threshold_table_and_auc_match_brute_force(spark, buckets):
    rnd = random.Random(7)
    rows = []
    for model in ("a", "b"):
        for i in range(400):
            y = 1 if rnd.random() < 0.3 else 0
            p = round(min(1.0, max(0.0, rnd.gauss(0.4 + 0.2 * y, 0.2))), 2)
            rows.append((model, i, y, p))
    rows.append(("only_neg", 1, 0, 0.5))
    table = M.threshold_table(_scored(spark, rows), buckets=buckets)
    got = {(r["model"], r["threshold"]): (r["tp"], r["fp"], r["step"]) for r in table.collect()}
    for model in ("a", "b"):
        mine = [(p, y) for m, _, y, p in rows if m == model]
        ts = sorted({p for p, _ in mine}, reverse=True)
        for step, t in enumerate(ts, start=1):
            tp = sum(1 for p, y in mine if p >= t and y == 1)
            fp = sum(1 for p, y in mine if p >= t and y == 0)
            assert got[(model, t)] == (tp, fp, step)
        pos = [p for p, y in mine if y == 1]
        neg = [p for p, y in mine if y == 0]
        brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
        auc = {r["model"]: r["auc_roc"] for r in M.roc_auc(table).collect()}
        assert auc[model] == pytest.approx(brute, rel=1e-12)
        assert auc["only_neg"] is None


def test_confusion_cells_and_report(spark):
    df = _scored(spark, [("m", 1, 1, 0.2), ("m", 2, 0, 0.15), ("m", 3, 0, 0.1), ("m", 4, 1, 0.05), ("m", 5, 0, None)])
    df = M.clean_scores(df)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion_matrix(df, 0.15).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    report = {r["label"]: r for r in M.classification_report(df, 0.15).collect()}
    assert report["1"]["precision"] == 0.5 and report["accuracy"]["support"] == 4
    assert report["accuracy"]["precision"] is None


def test_best_f1_prefers_lowest_threshold_on_ties(spark):
    df = _scored(spark, [("m", 1, 1, 0.9), ("m", 2, 1, 0.8), ("m", 3, 0, 0.7), ("m", 4, 0, 0.1)])
    best = M.best_f1_threshold(M.threshold_table(df)).first()
    assert best["threshold"] == 0.8 and best["recall"] == 1.0

"""The lender's jobs against plain Python and SQL."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.operators.bands import stability_index, weight_of_evidence
from riskframe.operators.boosting import Settings
from riskframe.operators.decisions import grade_losses, outcomes_by_group


def test_weight_of_evidence_bands(spark):
    rows = [(k, int(k % 7 == 0), float(k) if k % 5 else None, "A" if k % 3 else "b ") for k in range(1, 41)]
    out = {(r.feature, r.band): r for r in weight_of_evidence(spark.createDataFrame(rows, "k long, target int, x double, t string"), ["x", "t"]).collect()}
    values = sorted(r[2] for r in rows if r[2] is not None)
    ends = sorted({values[math.ceil(i * len(values) / 10) - 1] for i in range(1, 10)})
    groups: dict[tuple[str, str], list] = {}
    for _, target, x, t in rows:
        groups.setdefault(("x", "missing" if x is None else f"band {1 + sum(e < x for e in ends)}"), []).append((target, x))
        groups.setdefault(("t", f"level: {t}"), []).append((target, None))
    assert out.keys() == groups.keys()
    defaults = sum(r[1] for r in rows)
    for key, members in groups.items():
        n, bad = len(members), sum(m[0] for m in members)
        woe = math.log((bad + 0.5) / (defaults + 0.5) / ((n - bad + 0.5) / (len(rows) - defaults + 0.5)))
        numbers = [m[1] for m in members if m[1] is not None]
        assert (out[key].n_applicants, out[key].n_defaults, out[key].low, out[key].high) == (n, bad, min(numbers, default=None), max(numbers, default=None))
        assert out[key].woe == pytest.approx(woe)


def test_stability_index(spark):
    known = spark.createDataFrame([(float(k), "a") for k in range(20)], "x double, t string")
    assert all(r.psi == 0 and r.missing_new == 0 for r in stability_index(known, known, ["x", "t"]).collect())
    new = spark.createDataFrame([(None, "a"), (3.0, "c")], "x double, t string")
    out = {r.feature: r for r in stability_index(known, new, ["x", "t"]).collect()}
    assert out["t"].psi == pytest.approx((0.5 - 1) * math.log(0.5) + (0.5 - 1e-4) * math.log(0.5 / 1e-4))
    assert out["x"].missing_new == 0.5 and out["x"].psi > 0
    assert all(r.psi is None and r.missing_new is None and r.missing_train == 0 for r in stability_index(known, known.limit(0), ["x", "t"]).collect())


def test_losses_by_risk_grade(spark):
    rows = [(int(k % 6 == 0), (k * 37 % 53) // 2 / 30, 100.25 * (k % 9)) for k in range(47)]
    out = grade_losses(spark.createDataFrame(rows, "target int, probability double, amt_credit double")).orderBy("grade").collect()
    ranked = sorted(p for _, p, _ in rows)
    ends = {ranked[math.ceil(k * len(rows) / 10) - 1] for k in range(1, 10)}
    members: dict[int, list] = {}
    for row in rows:
        members.setdefault(1 + sum(end < row[1] for end in ends), []).append(row)
    assert [r.grade for r in out] == sorted(members)
    for r in out:
        own, safer = members[r.grade], [row for g, group in members.items() if g <= r.grade for row in group]
        lost = lambda group: sum(c for t, _, c in group if t)
        assert (r.n_applicants, r.n_defaults) == (len(own), sum(t for t, _, _ in own))
        assert r.mean_probability == pytest.approx(sum(p for _, p, _ in own) / len(own))
        assert (r.credit, r.credit_defaulted) == (pytest.approx(sum(c for _, _, c in own)), pytest.approx(lost(own)))
        assert r.approved_share == pytest.approx(len(safer) / len(rows)) and r.default_rate == r.n_defaults / r.n_applicants
        assert r.approved_default_rate == pytest.approx(sum(t for t, _, _ in safer) / len(safer))
        assert r.approved_loss_rate == pytest.approx(lost(safer) / sum(c for _, _, c in safer))
    free = grade_losses(spark.createDataFrame([(0, 0.5, 0.0)] * 3, "target int, probability double, amt_credit double")).collect()
    assert [(r.grade, r.n_applicants, r.approved_share, r.approved_loss_rate) for r in free] == [(1, 3, 1.0, None)]


def test_outcomes_by_group(spark):
    rows = [("F", 1, 1), ("F", 1, 0), ("F", 0, 0), ("F", 0, 1), ("F", 0, 0), ("M", 0, 0), ("M", 0, 0), ("X", 1, 1)]
    decided = spark.createDataFrame(rows, "g string, target int, decision int")
    out = {(r.attribute, r.level): tuple(r)[2:] for r in outcomes_by_group(decided, {"gender": F.col("g"), "all": F.lit(20)}).collect()}
    assert out.keys() == {("gender", "F"), ("gender", "M"), ("gender", "X"), ("all", "20")}
    assert out["gender", "F"] == pytest.approx((5, 2, 0.4, 0.4, 1 / 3, 0.5, 0.6))
    assert out["gender", "M"] == (2, 0, 0.0, 0.0, 0.0, None, 1.0)
    assert out["gender", "X"] == (1, 1, 1.0, 1.0, None, 1.0, 0.0)
    refused = outcomes_by_group(decided.where("decision = 1"), {"gender": F.col("g")}).collect()
    assert {r.approval_ratio for r in refused} == {None}

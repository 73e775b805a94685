"""Profiling jobs against their reference SQL."""

from __future__ import annotations

import pytest
from frames import assert_same, duck

from riskframe.plans import profile as jobs
from riskframe.plans import profile_sql as ref

NAMES = [
    "table_profile", "describe_numeric", "missing_counts", "target_distribution", "numeric_histograms",
    "boxplot_stats", "correlation_matrix", "target_correlations", "missingness_map", "category_counts",
    "default_rate_by_category",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, root), duck(root), getattr(ref, name.upper() + "_SQL"), rel=1e-7)


def test_histogram_counts_add_up(spark, sf01):
    hist = jobs.numeric_histograms(spark, sf01).groupBy("column_name").sum("count").collect()
    described = {r["column_name"]: r["count"] for r in jobs.describe_numeric(spark, sf01).collect()}
    for r in hist:
        assert r[1] == described[r["column_name"]]


def test_constant_and_sparse_columns_give_null_correlations(spark):
    from riskframe.operators.profiling import correlation_matrix, target_correlations

    df = spark.createDataFrame(
        [(1, 0, 1.0, 5.0, None), (2, 1, 2.0, 5.0, 3.0), (3, 0, 4.0, 5.0, None)],
        "sk_id_curr long, target long, a double, c double, s double",
    )
    corr = {(r["column_a"], r["column_b"]): r["corr"] for r in correlation_matrix(df, ["a", "c", "s"]).collect()}
    assert corr[("a", "a")] == pytest.approx(1.0)
    assert corr[("a", "c")] is None and corr[("c", "c")] is None and corr[("a", "s")] is None
    tc = {r["column_name"]: r["corr"] for r in target_correlations(df, ["target", "a", "c"]).collect()}
    assert tc["c"] is None and tc["target"] == pytest.approx(1.0)


def test_approximate_quartiles_are_within_rank_tolerance(spark, sf01):
    import numpy as np

    approx = {r["column_name"]: r for r in jobs.describe_numeric_approx(spark, sf01).collect()}
    raw = jobs.raw(spark, sf01, "installments_payments").toPandas()
    for col, row in approx.items():
        values = np.sort(raw[col].dropna().to_numpy(dtype=float))
        n = len(values)
        assert row["count"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = np.searchsorted(values, row[name], "left")
            hi = np.searchsorted(values, row[name], "right")
            # Some rank the value holds lies within 0.001 * n of the exact rank p * n.
            assert lo <= p * n + 0.001 * n + 1 and hi >= p * n - 0.001 * n - 1, (col, name)


def test_approximate_clipping_keeps_rows_and_nulls(spark, sf01):
    out = jobs.winsorize_iqr_approx(spark, sf01)
    raw = jobs.raw(spark, sf01, "installments_payments")
    assert out.count() == raw.count()
    for c in jobs.INSTALLMENT_AMOUNTS:
        assert out.where(f"{c} IS NULL").count() == raw.where(f"{c} IS NULL").count()

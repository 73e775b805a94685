"""Feature jobs against their reference SQL, and the data-dependent encoders against pandas."""

from __future__ import annotations

import pytest
from frames import assert_same, duck

from riskframe.plans import data as data_jobs
from riskframe.plans import data_sql
from riskframe.plans import features as jobs
from riskframe.plans import features_sql as ref

CASES = [
    (data_jobs.select_by_role, data_sql.SELECT_BY_ROLE_SQL),
    (jobs.nullify_non_finite, ref.NULLIFY_NON_FINITE_SQL),
    (jobs.ratio_features, ref.RATIO_FEATURES_SQL),
    (jobs.risk_flags, ref.RISK_FLAGS_SQL),
    (jobs.align_features, ref.ALIGN_FEATURES_SQL),
    (jobs.impute_median, ref.IMPUTE_MEDIAN_SQL),
    (jobs.impute_mode, ref.IMPUTE_MODE_SQL),
    (jobs.encode_contract_type, ref.ENCODE_CONTRACT_TYPE_SQL),
    (jobs.encode_gender, ref.ENCODE_GENDER_SQL),
    (jobs.winsorize_iqr, ref.WINSORIZE_IQR_SQL),
    (jobs.stratified_split, ref.STRATIFIED_SPLIT_SQL),
    (jobs.sample_n, ref.SAMPLE_N_SQL),
    (jobs.preview_rows, ref.PREVIEW_ROWS_SQL),
    (jobs.class_weights, ref.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_one_hot_occupation_against_pandas(spark, odd):
    out = jobs.one_hot_occupation(spark, odd).toPandas().set_index("sk_id_curr").sort_index()
    apps = data_jobs.raw(spark, odd, "application_train").select("sk_id_curr", "occupation_type").toPandas()
    apps["occupation_type"] = apps["occupation_type"].fillna("Unknown")
    levels = sorted(apps["occupation_type"].unique())
    assert list(out.columns) == [f"occupation_{i:02d}" for i in range(1, len(levels))]
    apps = apps.set_index("sk_id_curr").sort_index()
    for i, level in enumerate(levels[1:], start=1):
        want = (apps["occupation_type"] == level).astype(int)
        assert (out[f"occupation_{i:02d}"].astype(int) == want).all(), level


def test_split_is_stratified_and_complete(spark, sf01):
    split = jobs.stratified_split(spark, sf01).toPandas()
    n = len(split)
    assert split["sk_id_curr"].is_unique
    v = split[split["split"] == "validation"]
    assert len(v) == -(-n * 2 // 10)
    for c, part in split.groupby("target"):
        assert abs(len(v[v["target"] == c]) - 0.2 * len(part)) <= 1


def test_prepare_model_features_columns(spark, sf001):
    feats = jobs.prepare_model_features(spark, sf001)
    cols = feats.columns
    assert cols[:3] == ["sk_id_curr", "split", "target"]
    assert "occupation_type" not in cols and "debt_to_income" in cols and cols[-1] == "high_credit_utilization"
    assert feats.count() == data_jobs.raw(spark, sf001, "application_train").count()

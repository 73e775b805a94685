"""Cleaned, engineered and standardized features against pandas, and the logistic fit against its objective."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import features as FT
from riskframe.operators import models as ML
from riskframe.operators.cleaning import CLIPPED, FLAGS, RATIOS, LevelIndicators
from riskframe.plans import data
from riskframe.plans import features as jobs

KEYS = ["sk_id_curr", "target"]


def by_key(df) -> pd.DataFrame:
    return df.toPandas().set_index("sk_id_curr").sort_index()


@pytest.fixture(scope="module")
def cleaned(spark, odd):
    return by_key(jobs.clean_applicants(spark, odd))


def same(got: pd.Series, want: pd.Series) -> None:
    assert np.allclose(got.astype(float), want.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), got.name


def test_cleaned_values(spark, odd, cleaned):
    wide = by_key(data.wide_table(spark, odd))
    for name in wide.select_dtypes("number").columns.drop("target"):
        same(cleaned[name], wide[name].astype(float).fillna(wide[name].astype(float).median()))
    texts = wide[["name_contract_type", "code_gender", "occupation_type"]].apply(lambda c: c.fillna(c.mode().min()))
    same(cleaned["name_contract_type"], texts["name_contract_type"].map({"Cash loans": 0, "Revolving loans": 1}))
    same(cleaned["code_gender"], texts["code_gender"].map({"M": 0, "F": 1, "XNA": 2}))
    for k, level in enumerate(sorted(texts["occupation_type"].unique())[1:], 1):
        same(cleaned[f"occupation_{k:02d}"], texts["occupation_type"] == level)


def test_engineered_values(spark, odd, cleaned):
    got = by_key(jobs.engineer_features(spark, odd))
    want = cleaned.astype(float)
    for name, (top, bottom) in RATIOS.items():
        want[name] = want[top] / want[bottom].replace(0, np.nan)
    for name in CLIPPED:
        low, high = want[name].quantile([0.25, 0.75])
        want[name] = want[name].clip(low - 1.5 * (high - low), high + 1.5 * (high - low))
    for name, (column, limit) in FLAGS.items():
        want[name] = (want[column] > limit).astype(float)
    assert set(got.columns) == set(want.columns)
    for name in got.columns:
        same(got[name], want[name])


def test_roles_and_standardized_values(spark, odd):
    engineered = by_key(jobs.engineer_features(spark, odd)).drop(columns="target").astype(float)
    roles = {r.column_name: (r.n_distinct, r.role) for r in jobs.cardinality_roles(spark, odd).collect()}
    assert roles == {c: (n, "discrete" if n <= 3 else "continuous") for c, n in engineered.nunique().items()}
    got = by_key(jobs.standardize_continuous(spark, odd))
    for name, (_, role) in roles.items():
        want = engineered[name]
        if role == "continuous":
            want = want.fillna(want.median())
            want = (want - want.mean()) / (want.std(ddof=0) or 1.0)
        same(got[name], want)


def test_few_values_are_counted_across_tasks(spark):
    df = spark.range(1000).select(
        (F.col("id") % 3).alias("three"), (F.col("id") / 300).cast("int").alias("four"), F.when(F.col("id") > 998, 1.0).alias("one"),
        F.lit(None).cast("double").alias("none"), "id").repartitionByRange(8, "id")
    assert FT.discrete_columns(df, df.columns) == {"three", "one", "none"}


def test_hundred_levels_have_names_of_two_digits_first(spark):
    rows = spark.range(101).select(F.format_string("level %03d", "id").alias("job"))
    names = [name for name, _ in LevelIndicators("job", "job").fit(rows).indicator_columns]
    assert names[0] == "job_01" and names[98:] == ["job_99", "job_100"]


def test_logistic_fit_is_stationary_and_takes_empty_features(spark):
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(500, 2)) * [3.0, 0.1] + [10.0, 0.0]
    y = (x[:, 0] - 10 + 20 * x[:, 1] + rnd.normal(size=500) * 2 > 2).astype(int)
    df = spark.createDataFrame([(k, int(y[k]), float(x[k, 0]), float(x[k, 1]), None) for k in range(500)], "sk_id_curr long, target long, a double, b double, c double")
    weighted = ML.with_balanced_weights(df)
    model = ML.logistic_pipeline(["a", "b", "c"], n_weight=weighted.agg(F.sum("weight")).first()[0]).fit(weighted)
    w, intercept = model.stages[-1].coefficients.toArray(), model.stages[-1].intercept
    z = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.zeros(500)])
    weight = np.where(y == 1, 250 / y.sum(), 250 / (1 - y).sum())
    error = weight * (1 / (1 + np.exp(-(z @ w + intercept))) - y)
    assert np.abs(z.T @ error + w).max() < 1e-2 and abs(error.sum()) < 1e-2  # gradient of 0.5 |w|^2 + weighted log-loss

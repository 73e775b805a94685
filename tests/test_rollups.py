"""Rollups and the wide table against their reference SQL, at two scales and on odd rows."""

from __future__ import annotations

import pytest
from frames import assert_same, duck

from riskframe.plans import data as jobs
from riskframe.plans import data_sql as ref

CASES = [
    (jobs.bureau_status_rollup, ref.BUREAU_STATUS_ROLLUP_SQL),
    (jobs.bureau_history_join, ref.BUREAU_HISTORY_JOIN_SQL),
    (jobs.bureau_rollup, ref.BUREAU_ROLLUP_SQL),
    (jobs.card_rollup, ref.CARD_ROLLUP_SQL),
    (jobs.previous_application_rollup, ref.PREVIOUS_APPLICATION_ROLLUP_SQL),
    (jobs.installment_rollup, ref.INSTALLMENT_ROLLUP_SQL),
    (jobs.pos_cash_rollup, ref.POS_CASH_ROLLUP_SQL),
    (jobs.application_features, ref.APPLICATION_FEATURES_SQL),
    (jobs.wide_table, ref.APPLICANT_WIDE_TABLE_SQL),
    (jobs.default_rate_by_bureau_history, ref.DEFAULT_RATE_BY_BUREAU_HISTORY_SQL),
    (jobs.check_raw_tables, ref.CHECK_RAW_TABLES_SQL),
    (jobs.scan_raw_table, ref.SCAN_RAW_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_wide_table_shape(spark, sf01):
    wide = jobs.wide_table(spark, sf01)
    assert len(wide.columns) == 34
    n = wide.count()
    assert n == jobs.raw(spark, sf01, "application_train").count()
    assert wide.select("sk_id_curr").distinct().count() == n


def test_no_history_gives_null_not_zero(spark):
    from riskframe.operators import rollups as R

    apps = spark.createDataFrame(
        [(1, 0, 0.0, 10.0, None, None, -3650, -365, "Cash loans", "F", None)],
        "sk_id_curr long, target long, amt_income_total double, amt_credit double, amt_annuity double, "
        "amt_goods_price double, days_birth long, days_employed long, name_contract_type string, "
        "code_gender string, occupation_type string",
    )
    feats = R.application_features(apps)
    empty_b = spark.createDataFrame([], "sk_id_curr long, " + ", ".join(f"{c} double" for c in R.BUREAU_COLUMNS))
    empty_p = spark.createDataFrame([], "sk_id_curr long, " + ", ".join(f"{c} double" for c in R.PREVIOUS_COLUMNS))
    empty_pc = spark.createDataFrame([], "sk_id_curr long, " + ", ".join(f"{c} double" for c in R.POS_COLUMNS))
    empty_i = spark.createDataFrame([], "sk_id_curr long, " + ", ".join(f"{c} double" for c in R.INSTALLMENT_COLUMNS))
    empty_c = spark.createDataFrame([], "sk_id_curr long, " + ", ".join(f"{c} double" for c in R.CARD_COLUMNS))
    row = R.applicant_wide_table(feats, empty_b, empty_p, empty_pc, empty_i, empty_c).collect()
    assert len(row) == 1
    assert row[0]["n_loans"] is None and row[0]["credit_income_ratio"] is None
    assert row[0]["age_years"] == pytest.approx(10.0)


def test_mean_of_ratios_and_conditional_counts(spark):
    from pyspark.sql import functions as F

    from riskframe.functions.expressions import count_matches, mean_of_ratios

    df = spark.createDataFrame(
        [(1, 1.0, 2.0, "1"), (1, 3.0, 0.0, "1"), (2, 1.0, 2.0, None), (2, None, 0.0, None), (3, None, None, None)],
        "g long, a double, b double, s string",
    )
    got = {
        r["g"]: (r["m"], r["n"])
        for r in df.groupBy("g").agg(mean_of_ratios("a", "b").alias("m"), count_matches(F.col("s") == "1").alias("n")).collect()
    }
    assert got[1] == (None, 2)
    assert got[2] == (0.5, None)
    assert got[3] == (None, None)

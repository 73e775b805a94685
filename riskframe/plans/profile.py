"""Profiling jobs over the applicant wide table and the largest raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profiling as P
from riskframe.operators.rollups import LABEL, TEXT_COLUMNS, WIDE_COLUMNS
from riskframe.plans.data import raw, wide_table
from riskframe.plans.features import WIDE_NUMERIC, checkpointed, feature_columns, split_features, stored_wide

INSTALLMENT_AMOUNTS = ["amt_instalment", "amt_payment", "days_instalment", "days_entry_payment"]


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.table_profile(wide_table(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    w = stored_wide(spark, root)
    return P.describe_numeric(w, [c for c in WIDE_COLUMNS if c not in TEXT_COLUMNS])


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_counts(wide_table(spark, root), 20)


def target_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.target_distribution(raw(spark, root, "application_train"), LABEL)


def numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    return P.numeric_histograms(stored_wide(spark, root), WIDE_NUMERIC, 30)


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.boxplot_stats(stored_wide(spark, root), WIDE_NUMERIC)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return P.correlation_matrix(stored_wide(spark, root), WIDE_NUMERIC)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return P.target_correlations(wide_table(spark, root), [LABEL, *WIDE_NUMERIC], LABEL)


def missingness_map(spark: SparkSession, root: str) -> DataFrame:
    return P.missingness_map(wide_table(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.category_counts(wide_table(spark, root), list(TEXT_COLUMNS))


def default_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return P.default_rate_by_category(wide_table(spark, root), list(TEXT_COLUMNS), LABEL)


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    t = raw(spark, root, "installments_payments")
    numeric = [f.name for f in t.schema.fields if f.dataType.typeName() in ("long", "double", "integer")]
    return P.describe_numeric_approx(t, numeric, 1e-4)


def winsorize_iqr_approx(spark: SparkSession, root: str) -> DataFrame:
    t = raw(spark, root, "installments_payments").select(
        "sk_id_prev", "sk_id_curr", "num_instalment_number", *INSTALLMENT_AMOUNTS
    )
    return P.winsorize_approx(t, INSTALLMENT_AMOUNTS, 1.5, 1e-4)


def lime_background(spark: SparkSession, root: str) -> DataFrame:
    features, _ = split_features(stored_wide(spark, root))
    train = checkpointed(features.where("split = 'train'"))
    return P.lime_background(train, feature_columns(train))


def profile_applicants(spark: SparkSession, root: str) -> DataFrame:
    """The whole exploratory profile, one row per view with its row count, after saving the table.

    Stores the wide table, computes every profiling view from the stored rows
    and returns (view, n_rows) so a caller sees each view was produced; the
    views themselves are the functions of :mod:`riskframe.operators.profiling`.
    """
    from riskframe.plans.data import store_for

    store = store_for(spark, root)
    w = store.write("applicant_wide_table", wide_table(spark, root))
    numeric_all = [c for c in WIDE_COLUMNS if c not in TEXT_COLUMNS]
    views = {
        "table_profile": P.table_profile(w),
        "describe_numeric": P.describe_numeric(w, numeric_all),
        "missing_counts": P.missing_counts(w, 20),
        "target_distribution": P.target_distribution(w, LABEL),
        "numeric_histograms": P.numeric_histograms(w, WIDE_NUMERIC, 30),
        "boxplot_stats": P.boxplot_stats(w, WIDE_NUMERIC),
        "correlation_matrix": P.correlation_matrix(w, WIDE_NUMERIC),
        "target_correlations": P.target_correlations(w, [LABEL, *WIDE_NUMERIC], LABEL),
        "missingness_map": P.missingness_map(w),
        "category_counts": P.category_counts(w, list(TEXT_COLUMNS)),
        "default_rate_by_category": P.default_rate_by_category(w, list(TEXT_COLUMNS), LABEL),
    }
    stored = {name: store.write(f"profile_{name}", df) for name, df in views.items()}
    rows = [(name, df.count()) for name, df in stored.items()]
    rows.append(("applicant_wide_table", w.count()))
    return spark.createDataFrame(rows, "view string, n_rows long")


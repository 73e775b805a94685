"""Per-loan and per-applicant rollups of the credit histories, and the wide table.

Every rollup is one ``groupBy().agg()``: Spark aggregates partially inside each
input partition before the shuffle, so a single applicant holding a large
share of a table costs one partial row per partition, not a hot task.
Monthly status is rolled up per bureau loan first and only then joined to the
loans, so the join never fans out.

Conventions (see :mod:`riskframe.functions.expressions`):

* a conditional count is NULL only when its condition is NULL on every row;
* a mean of ratios is NULL for the group when any row divides a present
  numerator by zero;
* an applicant absent from a history gets NULL in that block, never 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import count_matches, mean_of_ratios, safe_ratio

APPLICATION_COLUMNS = [
    "sk_id_curr",
    "target",
    "credit_income_ratio",
    "total_income",
    "total_credit_requested",
    "monthly_loan_payment",
    "value_of_goods_financed",
    "age_years",
    "employment_years",
    "name_contract_type",
    "code_gender",
    "occupation_type",
]
BUREAU_STATUS_COLUMNS = [
    "no_of_months",
    "bureau_n_late_months",
    "bureau_n_very_late_months",
    "bureau_n_on_time",
    "bureau_n_closed",
    "bureau_n_no_info",
]
BUREAU_COLUMNS = [
    "n_loans",
    "n_active_loans",
    "total_debt",
    "avg_debt_ratio",
    "total_late_months",
    "pct_months_late",
    "max_late_single_loan",
]
PREVIOUS_COLUMNS = [
    "n_prev_apps",
    "n_approved",
    "n_refused",
    "n_cancelled",
    "avg_amt_applied",
    "avg_amt_credit",
    "approval_rate",
]
POS_COLUMNS = ["n_active_contracts", "avg_months_active", "n_completed_contracts"]
INSTALLMENT_COLUMNS = ["avg_payment_ratio", "installments_n_late_payments"]
CARD_COLUMNS = ["avg_balance", "max_balance", "avg_utilization"]
WIDE_COLUMNS = (
    APPLICATION_COLUMNS + BUREAU_COLUMNS + PREVIOUS_COLUMNS + POS_COLUMNS + INSTALLMENT_COLUMNS + CARD_COLUMNS
)
TEXT_COLUMNS = ["name_contract_type", "code_gender", "occupation_type"]
KEY, LABEL = "sk_id_curr", "target"


def application_features(applications: DataFrame) -> DataFrame:
    """Key, label, credit-to-income ratio, renamed amounts, age and employment in years.

    ``applications`` may lack the label (applicants still to be scored); the
    target column is then NULL.
    """
    target = F.col("target").cast("long") if "target" in applications.columns else F.lit(None).cast("long")
    return applications.select(
        F.col("sk_id_curr").cast("long").alias("sk_id_curr"),
        target.alias("target"),
        safe_ratio("amt_credit", "amt_income_total").alias("credit_income_ratio"),
        F.col("amt_income_total").cast("double").alias("total_income"),
        F.col("amt_credit").cast("double").alias("total_credit_requested"),
        F.col("amt_annuity").cast("double").alias("monthly_loan_payment"),
        F.col("amt_goods_price").cast("double").alias("value_of_goods_financed"),
        (F.col("days_birth").cast("double") / F.lit(-365.0)).alias("age_years"),
        (F.col("days_employed").cast("double") / F.lit(-365.0)).alias("employment_years"),
        "name_contract_type",
        "code_gender",
        "occupation_type",
    )


def bureau_status_rollup(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau loan: monthly rows and months in each status class (exact text)."""
    status = F.col("status")
    return bureau_balance.groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("no_of_months"),
        count_matches(status == "1").alias("bureau_n_late_months"),
        count_matches(status.isin("2", "3", "4", "5")).alias("bureau_n_very_late_months"),
        count_matches(status == "0").alias("bureau_n_on_time"),
        count_matches(status == "C").alias("bureau_n_closed"),
        count_matches(status == "X").alias("bureau_n_no_info"),
    )


def bureau_history_join(bureau: DataFrame, status_rollup: DataFrame) -> DataFrame:
    """Each bureau loan with its monthly status rollup; NULLs when it has no history."""
    loans = bureau.select("sk_id_curr", "sk_id_bureau", "credit_active", "amt_credit_sum", "amt_credit_sum_debt")
    return loans.join(status_rollup, "sk_id_bureau", "left").select(
        "sk_id_curr",
        "sk_id_bureau",
        "credit_active",
        "amt_credit_sum",
        "amt_credit_sum_debt",
        *BUREAU_STATUS_COLUMNS,
    )


def bureau_rollup(loans_with_history: DataFrame) -> DataFrame:
    """Per applicant: loan counts, active loans, debt, mean debt ratio and late months."""
    late = F.col("bureau_n_late_months")
    return loans_with_history.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("n_loans"),
        count_matches(F.col("credit_active") == "Active").alias("n_active_loans"),
        F.sum("amt_credit_sum_debt").alias("total_debt"),
        mean_of_ratios("amt_credit_sum_debt", "amt_credit_sum").alias("avg_debt_ratio"),
        F.sum(late).alias("total_late_months"),
        F.try_divide(F.sum(late).cast("double"), F.sum("no_of_months").cast("double")).alias("pct_months_late"),
        F.max(late).alias("max_late_single_loan"),
    )


def card_rollup(card_balance: DataFrame) -> DataFrame:
    """Per applicant: mean and maximum card balance, mean credit utilisation."""
    return card_balance.groupBy("sk_id_curr").agg(
        F.avg("amt_balance").alias("avg_balance"),
        F.max(F.col("amt_balance").cast("double")).alias("max_balance"),
        mean_of_ratios("amt_balance", F.col("amt_credit_limit_actual").cast("double")).alias("avg_utilization"),
    )


def previous_application_rollup(previous: DataFrame) -> DataFrame:
    """Per applicant: earlier applications by outcome, mean amounts, approval rate."""
    status = F.col("name_contract_status")
    approved = count_matches(status == "Approved")
    return previous.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("n_prev_apps"),
        approved.alias("n_approved"),
        count_matches(status == "Refused").alias("n_refused"),
        count_matches(status == "Canceled").alias("n_cancelled"),
        F.avg("amt_application").alias("avg_amt_applied"),
        F.avg("amt_credit").alias("avg_amt_credit"),
        F.try_divide(approved.cast("double"), F.count(F.lit(1)).cast("double")).alias("approval_rate"),
    )


def installment_rollup(installments: DataFrame) -> DataFrame:
    """Per applicant: mean paid-to-due ratio and instalments paid after their due day."""
    late = F.col("days_entry_payment") > F.col("days_instalment")
    return installments.groupBy("sk_id_curr").agg(
        mean_of_ratios("amt_payment", "amt_instalment").alias("avg_payment_ratio"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("installments_n_late_payments"),
    )


def pos_cash_rollup(pos_cash: DataFrame) -> DataFrame:
    """Per applicant: active and completed monthly rows, mean month offset of active rows."""
    status = F.col("name_contract_status")
    active = status == "Active"
    return pos_cash.groupBy("sk_id_curr").agg(
        count_matches(active).alias("n_active_contracts"),
        F.avg(F.when(active, F.col("months_balance").cast("double"))).alias("avg_months_active"),
        count_matches(status == "Completed").alias("n_completed_contracts"),
    )


def history_rollups(
    tables: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame] = lambda name, rollup: rollup
) -> dict[str, DataFrame]:
    """All history rollups, keyed by their stored-table names.

    ``keep`` can store each rollup and return the stored table; the bureau
    rollup then reads the stored monthly statuses instead of the raw ones.
    """
    status = keep("agg_bureau_balance", bureau_status_rollup(tables["bureau_balance"]))
    rollups = {
        "agg_bureau": bureau_rollup(bureau_history_join(tables["bureau"], status)),
        "agg_previous_application": previous_application_rollup(tables["previous_application"]),
        "agg_pos_cash_balance": pos_cash_rollup(tables["pos_cash_balance"]),
        "agg_installments_payments": installment_rollup(tables["installments_payments"]),
        "agg_credit_card_balance": card_rollup(tables["credit_card_balance"]),
    }
    return {"agg_bureau_balance": status} | {name: keep(name, rollup) for name, rollup in rollups.items()}


def applicant_wide_table(
    applicants: DataFrame,
    bureau: DataFrame,
    previous: DataFrame,
    pos_cash: DataFrame,
    installments: DataFrame,
    card: DataFrame,
) -> DataFrame:
    """The 34-column wide table: application features left-joined with every rollup.

    The inputs are the application features and the five per-applicant
    rollups, each unique on ``sk_id_curr``; the result has one row per
    applicant and keeps the applicant's row when a history is absent.
    """
    wide = applicants.select(*APPLICATION_COLUMNS)
    for block, cols in (
        (bureau, BUREAU_COLUMNS),
        (previous, PREVIOUS_COLUMNS),
        (pos_cash, POS_COLUMNS),
        (installments, INSTALLMENT_COLUMNS),
        (card, CARD_COLUMNS),
    ):
        wide = wide.join(block.select("sk_id_curr", *cols), "sk_id_curr", "left")
    return wide.select(*WIDE_COLUMNS)


def wide_table_from_tables(tables: dict[str, DataFrame], applications: str = "application_train") -> DataFrame:
    """Wide table straight from the raw tables (lazy; nothing is stored)."""
    r = history_rollups(tables)
    return applicant_wide_table(
        application_features(tables[applications]),
        r["agg_bureau"],
        r["agg_previous_application"],
        r["agg_pos_cash_balance"],
        r["agg_installments_payments"],
        r["agg_credit_card_balance"],
    )


def default_rate_by_bureau_history(applicants: DataFrame, bureau_block: DataFrame) -> DataFrame:
    """Default rate of applicants with late bureau months, without, and with no bureau loan."""
    joined = applicants.select("sk_id_curr", "target").join(
        bureau_block.select("sk_id_curr", "n_loans", "total_late_months"), "sk_id_curr", "left"
    )
    history = (
        F.when(F.col("n_loans").isNull(), F.lit("no_bureau_history"))
        .when(F.col("total_late_months") > 0, F.lit("late"))
        .otherwise(F.lit("not_late"))
    )
    return (
        joined.groupBy(history.alias("history"))
        .agg(F.count(F.lit(1)).alias("n_applicants"), F.sum("target").cast("long").alias("n_defaults"))
        .withColumn("default_rate", F.col("n_defaults") / F.col("n_applicants"))
    )

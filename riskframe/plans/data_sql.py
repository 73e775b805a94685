"""Reference SQL (DuckDB dialect) for the data-layer jobs.

Each constant states, over views named after the raw tables, what the job of
the same name returns. The tests run them in DuckDB and compare with Spark.
Integer sums are cast back from DuckDB's 128-bit integers to BIGINT.
"""

from __future__ import annotations


def _n(cond: str) -> str:
    return f"CAST(SUM(CAST({cond} AS BIGINT)) AS BIGINT)"


def _mean_ratio(num: str, den: str) -> str:
    return (
        f"CASE WHEN BOOL_OR({den} = 0 AND {num} IS NOT NULL) THEN NULL "
        f"ELSE AVG(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END) END"
    )


BUREAU_STATUS_ROLLUP_SQL = f"""
SELECT sk_id_bureau,
       COUNT(*) AS no_of_months,
       {_n("status = '1'")} AS bureau_n_late_months,
       {_n("status IN ('2', '3', '4', '5')")} AS bureau_n_very_late_months,
       {_n("status = '0'")} AS bureau_n_on_time,
       {_n("status = 'C'")} AS bureau_n_closed,
       {_n("status = 'X'")} AS bureau_n_no_info
FROM bureau_balance
GROUP BY sk_id_bureau
"""

BUREAU_HISTORY_JOIN_SQL = f"""
WITH bb AS ({BUREAU_STATUS_ROLLUP_SQL})
SELECT b.sk_id_curr, b.sk_id_bureau, b.credit_active, b.amt_credit_sum, b.amt_credit_sum_debt,
       bb.no_of_months, bb.bureau_n_late_months, bb.bureau_n_very_late_months, bb.bureau_n_on_time,
       bb.bureau_n_closed, bb.bureau_n_no_info
FROM bureau b LEFT JOIN bb ON b.sk_id_bureau = bb.sk_id_bureau
"""

BUREAU_ROLLUP_SQL = f"""
WITH bj AS ({BUREAU_HISTORY_JOIN_SQL})
SELECT sk_id_curr,
       COUNT(*) AS n_loans,
       {_n("credit_active = 'Active'")} AS n_active_loans,
       SUM(amt_credit_sum_debt) AS total_debt,
       {_mean_ratio("amt_credit_sum_debt", "amt_credit_sum")} AS avg_debt_ratio,
       CAST(SUM(bureau_n_late_months) AS BIGINT) AS total_late_months,
       CASE WHEN SUM(no_of_months) = 0 THEN NULL
            ELSE CAST(SUM(bureau_n_late_months) AS DOUBLE) / CAST(SUM(no_of_months) AS DOUBLE) END AS pct_months_late,
       MAX(bureau_n_late_months) AS max_late_single_loan
FROM bj
GROUP BY sk_id_curr
"""

CARD_ROLLUP_SQL = f"""
SELECT sk_id_curr,
       AVG(amt_balance) AS avg_balance,
       MAX(amt_balance) AS max_balance,
       {_mean_ratio("amt_balance", "amt_credit_limit_actual")} AS avg_utilization
FROM credit_card_balance
GROUP BY sk_id_curr
"""

PREVIOUS_APPLICATION_ROLLUP_SQL = f"""
SELECT sk_id_curr,
       COUNT(*) AS n_prev_apps,
       {_n("name_contract_status = 'Approved'")} AS n_approved,
       {_n("name_contract_status = 'Refused'")} AS n_refused,
       {_n("name_contract_status = 'Canceled'")} AS n_cancelled,
       AVG(amt_application) AS avg_amt_applied,
       AVG(amt_credit) AS avg_amt_credit,
       CAST(SUM(CAST(name_contract_status = 'Approved' AS BIGINT)) AS DOUBLE) / COUNT(*) AS approval_rate
FROM previous_application
GROUP BY sk_id_curr
"""

INSTALLMENT_ROLLUP_SQL = f"""
SELECT sk_id_curr,
       {_mean_ratio("amt_payment", "amt_instalment")} AS avg_payment_ratio,
       CAST(COUNT(*) FILTER (WHERE days_entry_payment > days_instalment) AS BIGINT) AS installments_n_late_payments
FROM installments_payments
GROUP BY sk_id_curr
"""

POS_CASH_ROLLUP_SQL = f"""
SELECT sk_id_curr,
       {_n("name_contract_status = 'Active'")} AS n_active_contracts,
       AVG(CAST(months_balance AS DOUBLE)) FILTER (WHERE name_contract_status = 'Active') AS avg_months_active,
       {_n("name_contract_status = 'Completed'")} AS n_completed_contracts
FROM pos_cash_balance
GROUP BY sk_id_curr
"""

APPLICATION_FEATURES_SQL = """
SELECT sk_id_curr,
       target,
       CASE WHEN amt_income_total = 0 THEN NULL ELSE amt_credit / amt_income_total END AS credit_income_ratio,
       amt_income_total AS total_income,
       amt_credit AS total_credit_requested,
       amt_annuity AS monthly_loan_payment,
       amt_goods_price AS value_of_goods_financed,
       CAST(days_birth AS DOUBLE) / -365.0 AS age_years,
       CAST(days_employed AS DOUBLE) / -365.0 AS employment_years,
       name_contract_type,
       code_gender,
       occupation_type
FROM application_train
"""

APPLICANT_WIDE_TABLE_SQL = f"""
WITH app AS ({APPLICATION_FEATURES_SQL}),
     b AS ({BUREAU_ROLLUP_SQL}),
     p AS ({PREVIOUS_APPLICATION_ROLLUP_SQL}),
     pc AS ({POS_CASH_ROLLUP_SQL}),
     i AS ({INSTALLMENT_ROLLUP_SQL}),
     c AS ({CARD_ROLLUP_SQL})
SELECT app.*,
       b.n_loans, b.n_active_loans, b.total_debt, b.avg_debt_ratio, b.total_late_months, b.pct_months_late,
       b.max_late_single_loan,
       p.n_prev_apps, p.n_approved, p.n_refused, p.n_cancelled, p.avg_amt_applied, p.avg_amt_credit,
       p.approval_rate,
       pc.n_active_contracts, pc.avg_months_active, pc.n_completed_contracts,
       i.avg_payment_ratio, i.installments_n_late_payments,
       c.avg_balance, c.max_balance, c.avg_utilization
FROM app
LEFT JOIN b ON app.sk_id_curr = b.sk_id_curr
LEFT JOIN p ON app.sk_id_curr = p.sk_id_curr
LEFT JOIN pc ON app.sk_id_curr = pc.sk_id_curr
LEFT JOIN i ON app.sk_id_curr = i.sk_id_curr
LEFT JOIN c ON app.sk_id_curr = c.sk_id_curr
"""


def with_wide(select: str) -> str:
    """``select`` over a CTE ``w`` holding the applicant wide table."""
    return f"WITH w AS ({APPLICANT_WIDE_TABLE_SQL})\n{select}"


DEFAULT_RATE_BY_BUREAU_HISTORY_SQL = f"""
WITH b AS ({BUREAU_ROLLUP_SQL}),
     g AS (
       SELECT a.target,
              CASE WHEN b.n_loans IS NULL THEN 'no_bureau_history'
                   WHEN b.total_late_months > 0 THEN 'late'
                   ELSE 'not_late' END AS history
       FROM application_train a LEFT JOIN b ON a.sk_id_curr = b.sk_id_curr)
SELECT history, COUNT(*) AS n_applicants, CAST(SUM(target) AS BIGINT) AS n_defaults,
       CAST(SUM(target) AS DOUBLE) / COUNT(*) AS default_rate
FROM g GROUP BY history
"""

SCAN_RAW_TABLE_SQL = "SELECT sk_id_bureau, months_balance, status FROM bureau_balance"

SOURCE_FALLBACK_SQL = "SELECT * FROM application_train"


def _rule_counts_sql(table: str, ids: list[str], key: str | None, columns: list[str]) -> str:
    null_key = " OR ".join(f"{c} IS NULL" for c in ids)
    parts = [
        f"SELECT '{table}' AS table_name, 'rows' AS rule, COUNT(*) AS violations FROM {table}",
        f"SELECT '{table}', 'null_key', COUNT(*) FILTER (WHERE {null_key}) FROM {table}",
        f"SELECT '{table}', 'repeated_row', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) "
        f"FROM {table}",
    ]
    if key:
        parts.append(f"SELECT '{table}', 'repeated_key', COUNT(*) - COUNT(DISTINCT {key}) FROM {table}")
    return "\nUNION ALL\n".join(parts)


_ORPHANS = """
SELECT 'bureau_balance', 'orphan', COUNT(*) FROM bureau_balance
 WHERE sk_id_bureau IS NOT NULL AND sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau WHERE sk_id_bureau IS NOT NULL)
UNION ALL
SELECT 'pos_cash_balance', 'orphan', COUNT(*) FROM pos_cash_balance
 WHERE sk_id_prev IS NOT NULL
   AND sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application WHERE sk_id_prev IS NOT NULL)
UNION ALL
SELECT 'installments_payments', 'orphan', COUNT(*) FROM installments_payments
 WHERE sk_id_prev IS NOT NULL
   AND sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application WHERE sk_id_prev IS NOT NULL)
UNION ALL
SELECT 'credit_card_balance', 'orphan', COUNT(*) FROM credit_card_balance
 WHERE sk_id_prev IS NOT NULL
   AND sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application WHERE sk_id_prev IS NOT NULL)
UNION ALL
SELECT 'bureau', 'orphan', COUNT(*) FROM bureau
 WHERE sk_id_curr IS NOT NULL
   AND sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train WHERE sk_id_curr IS NOT NULL
                          UNION SELECT sk_id_curr FROM application_test WHERE sk_id_curr IS NOT NULL)
UNION ALL
SELECT 'previous_application', 'orphan', COUNT(*) FROM previous_application
 WHERE sk_id_curr IS NOT NULL
   AND sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train WHERE sk_id_curr IS NOT NULL
                          UNION SELECT sk_id_curr FROM application_test WHERE sk_id_curr IS NOT NULL)
"""

CHECK_RAW_TABLES_SQL = (
    "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (\n"
    + "\nUNION ALL\n".join(
        [
            _rule_counts_sql("application_train", ["sk_id_curr"], "sk_id_curr", []),
            _rule_counts_sql("application_test", ["sk_id_curr"], "sk_id_curr", []),
            _rule_counts_sql("bureau", ["sk_id_curr", "sk_id_bureau"], "sk_id_bureau", []),
            _rule_counts_sql("bureau_balance", ["sk_id_bureau"], None, []),
            _rule_counts_sql("previous_application", ["sk_id_prev", "sk_id_curr"], "sk_id_prev", []),
            _rule_counts_sql("pos_cash_balance", ["sk_id_prev", "sk_id_curr"], None, []),
            _rule_counts_sql("installments_payments", ["sk_id_prev", "sk_id_curr"], None, []),
            _rule_counts_sql("credit_card_balance", ["sk_id_prev", "sk_id_curr"], None, []),
            _ORPHANS,
        ]
    )
    + "\n)"
)

MATERIALIZE_TABLE_SQL = BUREAU_STATUS_ROLLUP_SQL
BUILD_APPLICANT_WIDE_TABLE_SQL = APPLICANT_WIDE_TABLE_SQL
EXPORT_WIDE_TABLE_CSV_SQL = APPLICANT_WIDE_TABLE_SQL

SELECT_BY_ROLE_SQL = f"""
WITH d AS (SELECT column_name, column_type, ROW_NUMBER() OVER () AS position FROM (DESCRIBE {APPLICANT_WIDE_TABLE_SQL}))
SELECT column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role,
       CAST(position AS INTEGER) AS position
FROM d WHERE column_name NOT IN ('sk_id_curr', 'target')
"""

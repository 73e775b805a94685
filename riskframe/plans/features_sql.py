"""Reference SQL (DuckDB dialect) for the feature jobs of :mod:`riskframe.plans.features`.

Each constant states, over views named after the raw tables, what the job of
the same name returns; the tests run it in DuckDB and compare with Spark.
Jobs whose output columns depend on the data (the occupation indicators) have
no constant here and are tested against a pandas computation instead.
"""

from __future__ import annotations

from riskframe.operators.cleaning import CONTRACT_TYPE_CODES, GENDER_CODES
from riskframe.operators.rollups import KEY, LABEL, TEXT_COLUMNS, WIDE_COLUMNS
from riskframe.plans.data_sql import with_wide

WIDE_NUMERIC = [c for c in WIDE_COLUMNS if c not in (KEY, LABEL, *TEXT_COLUMNS)]

_RATIO_PARTS = [
    ("debt_to_income", "total_debt", "total_income"),
    ("debt_to_credit", "total_debt", "total_credit_requested"),
    ("late_payment_ratio", "installments_n_late_payments", "n_prev_apps"),
    ("income_per_loan", "total_income", "n_loans"),
    ("income_to_annuity", "total_income", "monthly_loan_payment"),
    ("bureau_activity_ratio", "n_active_loans", "n_loans"),
]
_FLAG_PARTS = [
    ("has_many_active_loans", "n_active_loans > 2"),
    ("had_any_late", "total_late_months > 0"),
    ("has_very_late_bureau_loan", "max_late_single_loan > 5"),
    ("high_credit_utilization", "avg_utilization > 0.8"),
]


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def _flag(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INTEGER)"


def _codes(col: str, codes: dict[str, int]) -> str:
    cases = " ".join(f"WHEN {col} = '{text}' THEN {code}" for text, code in codes.items())
    return f"CAST(CASE {cases} END AS INTEGER)"


NULLIFY_NON_FINITE_SQL = """
WITH r AS (
  SELECT sk_id_curr,
         CASE WHEN amt_income_total = 0 THEN NULL ELSE amt_credit / amt_income_total END AS x
  FROM application_train)
SELECT sk_id_curr, CASE WHEN isfinite(x) THEN x END AS credit_income_ratio FROM r
"""

RATIO_FEATURES_SQL = with_wide(
    "SELECT sk_id_curr, "
    + ", ".join(f"{_ratio(num, den)} AS {name}" for name, num, den in _RATIO_PARTS)
    + " FROM w"
)

RISK_FLAGS_SQL = with_wide(
    "SELECT sk_id_curr, " + ", ".join(f"{_flag(cond)} AS {name}" for name, cond in _FLAG_PARTS) + " FROM w"
)

ALIGN_FEATURES_SQL = with_wide(
    "SELECT w.* EXCLUDE (target), "
    + ", ".join(f"CAST(0 AS DOUBLE) AS {name}" for name, _, _ in _RATIO_PARTS)
    + ", "
    + ", ".join(f"CAST(0 AS INTEGER) AS {name}" for name, _ in _FLAG_PARTS)
    + " FROM w"
)

IMPUTE_MEDIAN_SQL = with_wide(
    "SELECT sk_id_curr, target, "
    + ", ".join(
        f"COALESCE(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM w)) AS {c}"
        for c in WIDE_NUMERIC
    )
    + ", name_contract_type, code_gender, occupation_type FROM w"
)

IMPUTE_MODE_SQL = with_wide(
    "SELECT sk_id_curr, "
    + ", ".join(
        f"COALESCE({c}, (SELECT {c} FROM w WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY COUNT(*) DESC, {c} LIMIT 1), 'Unknown') AS {c}"
        for c in TEXT_COLUMNS
    )
    + " FROM w"
)

ENCODE_CONTRACT_TYPE_SQL = (
    f"SELECT sk_id_curr, {_codes('name_contract_type', CONTRACT_TYPE_CODES)} AS name_contract_type "
    "FROM application_train"
)

ENCODE_GENDER_SQL = f"SELECT sk_id_curr, {_codes('code_gender', GENDER_CODES)} AS code_gender FROM application_train"


def _clip(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN {c} < q.{c}_lo THEN q.{c}_lo WHEN {c} > q.{c}_hi THEN q.{c}_hi "
        f"ELSE CAST({c} AS DOUBLE) END AS {c}"
    )


_FENCES = ", ".join(
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) - 1.5 * (quantile_cont(CAST({c} AS DOUBLE), 0.75) "
    f"- quantile_cont(CAST({c} AS DOUBLE), 0.25)) AS {c}_lo, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST({c} AS DOUBLE), 0.75) "
    f"- quantile_cont(CAST({c} AS DOUBLE), 0.25)) AS {c}_hi"
    for c in WIDE_NUMERIC
)

WINSORIZE_IQR_SQL = with_wide(
    f", q AS (SELECT {_FENCES} FROM w) "
    "SELECT sk_id_curr, target, "
    + ", ".join(_clip(c) for c in WIDE_NUMERIC)
    + ", name_contract_type, code_gender, occupation_type FROM w, q"
)

STRATIFIED_SPLIT_SQL = """
WITH a AS (
  SELECT sk_id_curr, target, md5('42:' || CAST(sk_id_curr AS VARCHAR)) AS h FROM application_train),
c AS (SELECT target, COUNT(*) AS n_c FROM a GROUP BY target),
v AS (SELECT CAST(CEIL(0.2 * SUM(n_c)) AS BIGINT) AS v FROM c),
f AS (SELECT target, CAST(FLOOR(0.2 * n_c) AS BIGINT) AS base, 0.2 * n_c - FLOOR(0.2 * n_c) AS frac FROM c),
r AS (SELECT f.*, ROW_NUMBER() OVER (ORDER BY frac DESC, target) AS fr FROM f),
q AS (
  SELECT target,
         base + CASE WHEN fr <= (SELECT v FROM v) - (SELECT SUM(base) FROM f) THEN 1 ELSE 0 END AS quota
  FROM r),
k AS (SELECT a.*, ROW_NUMBER() OVER (PARTITION BY target ORDER BY h, sk_id_curr) AS rn FROM a)
SELECT k.sk_id_curr, k.target, CASE WHEN rn <= quota THEN 'validation' ELSE 'train' END AS split
FROM k JOIN q ON k.target = q.target
"""

SAMPLE_N_SQL = """
SELECT * FROM application_train
ORDER BY md5('42:' || CAST(sk_id_curr AS VARCHAR))
LIMIT 2000
"""

PREVIEW_ROWS_SQL = "SELECT * FROM application_train ORDER BY sk_id_curr LIMIT 5"

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT target, COUNT(*) AS n_rows FROM application_train GROUP BY target),
t AS (SELECT SUM(n_rows) AS n, SUM(CASE WHEN target = 0 THEN n_rows END) AS n0 FROM c)
SELECT target, n_rows,
       CAST(t.n AS DOUBLE) / (2.0 * n_rows) AS balanced_weight,
       CASE WHEN target = 1 THEN CAST(t.n0 AS DOUBLE) / n_rows ELSE 1.0 END AS positive_weight
FROM c, t
"""

"""Declared schemas of the eight raw applicant and history tables.

Column names are lower case. Keys and counts are longs, money and ratios
doubles, categories strings. ``status`` of ``bureau_balance`` is a string even
when a file holds only digits.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

L, D, S = LongType(), DoubleType(), StringType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


_APPLICATION = [
    ("sk_id_curr", L),
    ("target", L),
    ("name_contract_type", S),
    ("code_gender", S),
    ("flag_own_car", S),
    ("cnt_children", L),
    ("amt_income_total", D),
    ("amt_credit", D),
    ("amt_annuity", D),
    ("amt_goods_price", D),
    ("name_income_type", S),
    ("name_education_type", S),
    ("days_birth", L),
    ("days_employed", L),
    ("occupation_type", S),
    ("organization_type", S),
    ("ext_source_2", D),
]

RAW_SCHEMAS: dict[str, StructType] = {
    "application_train": _schema(*_APPLICATION),
    "application_test": _schema(*[c for c in _APPLICATION if c[0] != "target"]),
    "bureau": _schema(
        ("sk_id_curr", L),
        ("sk_id_bureau", L),
        ("credit_active", S),
        ("credit_currency", S),
        ("days_credit", L),
        ("credit_day_overdue", L),
        ("days_credit_enddate", D),
        ("amt_credit_sum", D),
        ("amt_credit_sum_debt", D),
        ("credit_type", S),
    ),
    "bureau_balance": _schema(("sk_id_bureau", L), ("months_balance", L), ("status", S)),
    "previous_application": _schema(
        ("sk_id_prev", L),
        ("sk_id_curr", L),
        ("name_contract_type", S),
        ("amt_annuity", D),
        ("amt_application", D),
        ("amt_credit", D),
        ("amt_goods_price", D),
        ("name_contract_status", S),
        ("days_decision", L),
        ("name_client_type", S),
        ("name_goods_category", S),
        ("cnt_payment", D),
    ),
    "pos_cash_balance": _schema(
        ("sk_id_prev", L),
        ("sk_id_curr", L),
        ("months_balance", L),
        ("cnt_instalment", D),
        ("cnt_instalment_future", D),
        ("name_contract_status", S),
        ("sk_dpd", L),
    ),
    "installments_payments": _schema(
        ("sk_id_prev", L),
        ("sk_id_curr", L),
        ("num_instalment_version", D),
        ("num_instalment_number", L),
        ("days_instalment", D),
        ("days_entry_payment", D),
        ("amt_instalment", D),
        ("amt_payment", D),
    ),
    "credit_card_balance": _schema(
        ("sk_id_prev", L),
        ("sk_id_curr", L),
        ("months_balance", L),
        ("amt_balance", D),
        ("amt_credit_limit_actual", L),
        ("amt_drawings_current", D),
        ("amt_payment_current", D),
        ("cnt_drawings_current", L),
        ("name_contract_status", S),
    ),
}

RAW_TABLES: tuple[str, ...] = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

# Unique key of each table that has one, and the id columns a table carries.
UNIQUE_KEYS: dict[str, str] = {
    "application_train": "sk_id_curr",
    "application_test": "sk_id_curr",
    "bureau": "sk_id_bureau",
    "previous_application": "sk_id_prev",
}
ID_COLUMNS = ("sk_id_curr", "sk_id_bureau", "sk_id_prev")

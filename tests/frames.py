"""DuckDB views of the test tables and the comparison of their rows with Spark's."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df, digits: int = 9):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in df.collect()),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def sql_rows(con, sql: str, digits: int = 9):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str, rel: float = 1e-9):
    """Spark rows equal DuckDB rows, order ignored, doubles to a relative tolerance."""
    got = rows_of(df, 6)
    want = sql_rows(con, sql, 6)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [
        (g, w)
        for g, w in zip(got, want)
        if len(g) != len(w) or not all(close(x, y, rel) for x, y in zip(g, w))
    ]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"

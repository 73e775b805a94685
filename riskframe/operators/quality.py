"""Data-quality checks of the raw tables.

All checks are aggregations or anti-joins over whole tables; the result is a
small table of counts, one row per (table, rule), and no row is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.schemas import ID_COLUMNS, UNIQUE_KEYS

# Child table -> (key column, parent tables that may hold the key).
PARENTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "bureau_balance": ("sk_id_bureau", ("bureau",)),
    "pos_cash_balance": ("sk_id_prev", ("previous_application",)),
    "installments_payments": ("sk_id_prev", ("previous_application",)),
    "credit_card_balance": ("sk_id_prev", ("previous_application",)),
    "bureau": ("sk_id_curr", ("application_train", "application_test")),
    "previous_application": ("sk_id_curr", ("application_train", "application_test")),
}


def _rule_rows(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of rule counts to (table_name, rule, violations)."""
    return counts.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.map_from_arrays(F.array(*[F.lit(c) for c in counts.columns]), F.array(*counts.columns))
        ).alias("rule", "violations"),
    )


def _row_digest(columns: list[str]) -> list[Column]:
    """96 bits that tell a row from all others; NULLs count by their place, which hashes leave out."""
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [digest(gaps, *columns) for digest in (F.xxhash64, F.hash)]


def check_raw_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of rows, NULL keys, repeated keys, repeated rows and orphans.

    Repeated rows are told by their digests, so that no whole row is shuffled, and orphans by the number of rows per key.
    """
    parts = []
    for name, df in tables.items():
        ids = [c for c in ID_COLUMNS if c in df.columns]
        null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ids]) if ids else F.lit(False)
        rows = F.count(F.lit(1))
        aggs = [rows.alias("rows"), F.count_if(null_key).alias("null_key")]
        key = UNIQUE_KEYS.get(name)
        if key:
            aggs.append((rows - F.count_distinct(key)).alias("repeated_key"))
        aggs.append((rows - F.count_distinct(*_row_digest(df.columns))).alias("repeated_row"))
        parts.append(_rule_rows(name, df.agg(*aggs)))
        if name in PARENTS:
            col, parent_names = PARENTS[name]
            parent_keys = reduce(
                lambda a, b: a.unionByName(b),
                [tables[p].select(col) for p in parent_names if p in tables],
            ).distinct()
            orphans = (
                df.where(F.col(col).isNotNull())
                .groupBy(col)  # one row per parent key, so a key with many rows joins as one
                .agg(F.count(F.lit(1)).alias("_n"))
                .join(parent_keys, col, "left_anti")
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan"))
            )
            parts.append(_rule_rows(name, orphans))
    return reduce(lambda a, b: a.unionByName(b), parts)

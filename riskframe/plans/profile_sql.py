"""Reference SQL (DuckDB dialect) for the profiling jobs of :mod:`riskframe.plans.profile`.

Each constant states, over views named after the raw tables, what the job of
the same name returns; the tests run it in DuckDB and compare with Spark.
"""

from __future__ import annotations

from riskframe.operators.rollups import KEY, LABEL, TEXT_COLUMNS, WIDE_COLUMNS
from riskframe.plans.data_sql import with_wide

WIDE_NUMERIC = [c for c in WIDE_COLUMNS if c not in (KEY, LABEL, *TEXT_COLUMNS)]
ALL_NUMERIC = [c for c in WIDE_COLUMNS if c not in TEXT_COLUMNS]
_TYPES = {c: ("string" if c in TEXT_COLUMNS else "double") for c in WIDE_COLUMNS}
_TYPES.update(
    {c: "bigint" for c in (KEY, LABEL, "n_loans", "n_active_loans", "total_late_months", "max_late_single_loan",
                           "n_prev_apps", "n_approved", "n_refused", "n_cancelled", "n_active_contracts",
                           "n_completed_contracts", "installments_n_late_payments")}
)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _x(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


def _corr(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


TABLE_PROFILE_SQL = with_wide(
    _union(
        [
            f"SELECT '{c}' AS column_name, {i} AS position, '{_TYPES[c]}' AS data_type, COUNT({c}) AS non_null, "
            f"COUNT(*) AS n_rows, {len(WIDE_COLUMNS)} AS n_columns FROM w"
            for i, c in enumerate(WIDE_COLUMNS, start=1)
        ]
    )
)

DESCRIBE_NUMERIC_SQL = with_wide(
    _union(
        [
            f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({_x(c)}) AS mean, stddev_samp({_x(c)}) AS std, "
            f"MIN({_x(c)}) AS min, quantile_cont({_x(c)}, 0.25) AS p25, quantile_cont({_x(c)}, 0.5) AS p50, "
            f"quantile_cont({_x(c)}, 0.75) AS p75, MAX({_x(c)}) AS max FROM w"
            for c in ALL_NUMERIC
        ]
    )
)

MISSING_COUNTS_SQL = with_wide(
    ", m AS ("
    + _union([f"SELECT '{c}' AS column_name, {i} AS pos, COUNT(*) - COUNT({c}) AS missing FROM w"
              for i, c in enumerate(WIDE_COLUMNS, start=1)])
    + "), r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY missing DESC, pos) AS INTEGER) AS rank, column_name, "
    "missing FROM m) SELECT * FROM r WHERE rank <= 20"
)

TARGET_DISTRIBUTION_SQL = """
SELECT target, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM application_train GROUP BY target
"""

_LONG_NUMERIC = _union([f"SELECT '{c}' AS column_name, {_x(c)} AS value FROM w WHERE {c} IS NOT NULL"
                        for c in WIDE_NUMERIC])

NUMERIC_HISTOGRAMS_SQL = with_wide(
    f""", v AS ({_LONG_NUMERIC}),
s AS (
  SELECT column_name,
         CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
         CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
  FROM v GROUP BY column_name),
sw AS (SELECT column_name, lo, (hi - lo) / 30.0 AS w FROM s),
b AS (
  SELECT v.column_name,
         (SELECT COUNT(*) FROM range(1, 30) e(k) WHERE sw.lo + e.k * sw.w <= v.value) AS bin
  FROM v JOIN sw ON v.column_name = sw.column_name),
c AS (SELECT column_name, bin, COUNT(*) AS n FROM b GROUP BY column_name, bin),
g AS (SELECT sw.column_name, sw.lo, sw.w, r.bin FROM sw, (SELECT range AS bin FROM range(0, 30)) r)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS bin_low,
       g.lo + (g.bin + 1) * g.w AS bin_high, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin"""
)

BOXPLOT_STATS_SQL = with_wide(
    ", q AS ("
    + _union(
        [
            f"SELECT '{c}' AS column_name, quantile_cont({_x(c)}, 0.25) AS q1, quantile_cont({_x(c)}, 0.5) AS median, "
            f"quantile_cont({_x(c)}, 0.75) AS q3 FROM w"
            for c in WIDE_NUMERIC
        ]
    )
    + f"), v AS ({_LONG_NUMERIC}), "
    "f AS (SELECT column_name, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
    "SELECT f.column_name, f.q1, f.median, f.q3, "
    "MIN(CASE WHEN v.value >= f.lo THEN v.value END) AS whisker_low, "
    "MAX(CASE WHEN v.value <= f.hi THEN v.value END) AS whisker_high, "
    "CAST(COUNT(CASE WHEN v.value < f.lo OR v.value > f.hi THEN 1 END) AS BIGINT) AS n_outliers "
    "FROM f LEFT JOIN v ON f.column_name = v.column_name GROUP BY f.column_name, f.q1, f.median, f.q3"
)

CORRELATION_MATRIX_SQL = with_wide(
    ", l AS ("
    + _union([f"SELECT sk_id_curr, '{c}' AS col, {_x(c)} AS x FROM w" for c in WIDE_NUMERIC])
    + ") SELECT a.col AS column_a, b.col AS column_b, "
    + _corr("a.x", "b.x")
    + " AS corr FROM l a JOIN l b ON a.sk_id_curr = b.sk_id_curr GROUP BY a.col, b.col"
)

TARGET_CORRELATIONS_SQL = with_wide(
    ", c AS ("
    + _union([f"SELECT '{c}' AS column_name, {_corr(_x(c), _x(LABEL))} AS corr FROM w"
              for c in [LABEL, *WIDE_NUMERIC]])
    + ") SELECT CAST(ROW_NUMBER() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank, "
    "column_name, corr FROM c"
)

MISSINGNESS_MAP_SQL = with_wide(
    ", p AS (SELECT "
    + " || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in WIDE_COLUMNS)
    + " AS pattern FROM w) SELECT pattern, COUNT(*) AS n_rows, "
    "CAST(length(pattern) - length(replace(pattern, '1', '')) AS INTEGER) AS n_missing FROM p GROUP BY pattern"
)

_LEVELS = _union([f"SELECT '{c}' AS column_name, {c} AS level, target FROM w WHERE {c} IS NOT NULL"
                  for c in TEXT_COLUMNS])

CATEGORY_COUNTS_SQL = with_wide(
    f", l AS ({_LEVELS}), n AS (SELECT column_name, level, COUNT(*) AS n FROM l GROUP BY column_name, level) "
    "SELECT column_name, level, n, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, level) "
    "AS INTEGER) AS rank FROM n"
)

DEFAULT_RATE_BY_CATEGORY_SQL = with_wide(
    f""", l AS ({_LEVELS}),
g AS (SELECT column_name, level, COUNT(*) AS n, CAST(SUM(target) AS BIGINT) AS n_default FROM l
      GROUP BY column_name, level),
r AS (SELECT *, CAST(n_default AS DOUBLE) / n AS rate FROM g)
SELECT column_name, level, n, n_default, rate,
       (rate + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt(rate * (1 - rate) / n + 1.96 * 1.96 / (4.0 * n * n)))
         / (1 + 1.96 * 1.96 / n) AS ci_low,
       (rate + 1.96 * 1.96 / (2 * n) + 1.96 * sqrt(rate * (1 - rate) / n + 1.96 * 1.96 / (4.0 * n * n)))
         / (1 + 1.96 * 1.96 / n) AS ci_high
FROM r"""
)

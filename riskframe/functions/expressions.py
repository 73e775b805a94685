"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and aggregate partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_matches(cond: Column) -> Column:
    """Aggregate: 1 per row where ``cond`` holds, 0 where it fails.

    NULL only when ``cond`` is NULL on every row of the group, as summing a
    SQL boolean does.
    """
    return F.sum(cond.cast("long"))


def mean_of_ratios(num: str | Column, den: str | Column) -> Column:
    """Aggregate: mean of ``num / den`` over rows where both are present.

    One row with a zero denominator and a present numerator makes the mean of
    the whole group NULL, the way a floating-point mean would turn infinite or
    NaN and then be scrubbed to missing.
    """
    n, d = col_(num), col_(den)
    poisoned = F.bool_or((d == 0) & n.isNotNull())
    return F.when(poisoned, F.lit(None).cast("double")).otherwise(F.avg(F.try_divide(n, d)))


def mean_of_ratios_skipping(num: str | Column, den: str | Column) -> Column:
    """Aggregate: mean of ``num / den`` that skips zero denominators instead."""
    return F.avg(F.try_divide(col_(num), col_(den)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite; NULL for +inf, -inf, NaN and NULL."""
    x = col_(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def float_ratio(num: str | Column, den: str | Column) -> Column:
    """IEEE division: x/0 is +inf, -inf or NaN rather than an error or NULL."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return (
        F.when(d != 0, F.try_divide(n, d))
        .when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def seeded_hash(key: str | Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``.

    Ordering rows by it gives a seeded random order that does not depend on
    partitioning, row order or the engine.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))


def flag(cond: Column) -> Column:
    """0/1 integer flag; NULL conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")

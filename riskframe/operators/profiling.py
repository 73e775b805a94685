"""Exploratory profile of a table, each view returned as a DataFrame.

Column-wise statistics are computed in one aggregation over all columns and
then unpivoted, so a profile scans the table once per view. Pairwise
correlations add up one matrix of sums per task. Exact quartiles come from
:mod:`riskframe.operators.ranks`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskframe.operators.ranks import exact_quantiles
from riskframe.operators.rollups import KEY, LABEL

QUARTILES = [0.25, 0.5, 0.75]


def _numeric(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _text(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _stack(row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """One-row frame with columns ``<field>_<i>`` to one row per name."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("_pos"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    return row_df.select(F.inline(F.array(*structs)))


def _values(numbers: list[float] | None):
    return F.lit(None).cast("array<double>") if numbers is None else F.array(*map(F.lit, numbers))


def select_by_role(spark: SparkSession, df: DataFrame, exclude=(KEY, LABEL)) -> DataFrame:
    """Feature columns by role, numeric or categorical, from the schema alone."""
    rows = []
    for pos, f in enumerate(df.schema.fields, start=1):
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NumericType):
            rows.append((f.name, "numeric", pos))
        elif isinstance(f.dataType, StringType):
            rows.append((f.name, "categorical", pos))
    return spark.createDataFrame(rows, "column_name string, role string, position int")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, non-NULL count, and the table's shape."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(names)])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"nn_{i}").cast("long").alias("non_null"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*structs)), F.col("_rows").cast("long").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(names))
    )


def describe_numeric(df: DataFrame, cols: list[str] | None = None, relative_error: float | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns."""
    cols = cols if cols is not None else _numeric(df)
    exact = {} if relative_error else exact_quantiles(df, cols, QUARTILES)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"std_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
        if relative_error:
            aggs.append(F.percentile_approx(x, QUARTILES, max(1, int(round(1 / relative_error)))).alias(f"q_{i}"))
    row = df.agg(*aggs).select("*", *[_values(exact[c]).alias(f"q_{i}") for i, c in enumerate(cols) if c in exact])
    out = _stack(row, cols, ["count", "mean", "std", "min", "q", "max"])
    return out.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def describe_numeric_approx(df: DataFrame, cols: list[str] | None = None, relative_error: float = 1e-4) -> DataFrame:
    """Like :func:`describe_numeric` without the deviation, quartiles from ``percentile_approx``."""
    return describe_numeric(df, cols, relative_error).drop("std")


def missing_counts(df: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` columns with the most NULLs, ties by column position."""
    names = df.columns
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"missing_{i}") for i, c in enumerate(names)])
    long = _stack(row, names, ["missing"])
    w = Window.orderBy(F.desc("missing"), "_pos")
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("rank", "column_name", F.col("missing").cast("long").alias("missing"))
    )


def target_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and share of rows per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def numeric_histograms(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column over non-NULL values; the last bin holds the maximum.

    A constant column widens to [v - 0.5, v + 0.5]. Every bin appears, empty
    ones with count 0; columns without values give no rows.
    """
    stats_row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(cols)],
    )
    stats = _stack(stats_row, cols, ["lo", "hi"]).where(F.col("lo").isNotNull())
    stats = (
        stats.withColumn("_lo", F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")))
        .withColumn("_hi", F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")))
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
        .select("column_name", "_lo", "_hi", "_w")
    )
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], cols, "column_name", "value")
        .where(F.col("value").isNotNull())
    )
    # One stats row per column: a table bounded by the column count.
    # Bin b covers [lo + b*w, lo + (b+1)*w): the bin is the number of inner edges at or below the value,
    # counted on the edges themselves so that rounding in (x - lo) / w never moves a value across an edge.
    inner_edges = F.sequence(F.lit(1), F.lit(bins - 1))
    binned = long.join(F.broadcast(stats), "column_name").withColumn(
        "bin",
        F.size(F.filter(inner_edges, lambda b: F.col("_lo") + b * F.col("_w") <= F.col("value"))).cast("int"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def boxplot_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier counts."""
    fences = {}
    for c, q in exact_quantiles(df, cols, QUARTILES).items():
        fences[c] = None if q is None else (q[0], q[1], q[2], q[0] - k * (q[2] - q[0]), q[2] + k * (q[2] - q[0]))
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        f = fences[c]
        if f is None:
            aggs += [F.lit(None).cast("double").alias(f"wl_{i}"), F.lit(None).cast("double").alias(f"wh_{i}"),
                     F.lit(0).cast("long").alias(f"out_{i}")]
        else:
            lo, hi = F.lit(f[3]), F.lit(f[4])
            aggs += [
                F.min(F.when(x >= lo, x)).alias(f"wl_{i}"),
                F.max(F.when(x <= hi, x)).alias(f"wh_{i}"),
                F.count_if((x < lo) | (x > hi)).cast("long").alias(f"out_{i}"),
            ]
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        f = fences[c]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(None if f is None else f[0]).cast("double").alias("q1"),
                F.lit(None if f is None else f[1]).cast("double").alias("median"),
                F.lit(None if f is None else f[2]).cast("double").alias("q3"),
                F.col(f"wl_{i}").alias("whisker_low"),
                F.col(f"wh_{i}").alias("whisker_high"),
                F.col(f"out_{i}").alias("n_outliers"),
            )
        )
    return row.select(F.inline(F.array(*structs)))


def _pearson(x, y):
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _pair_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sums over the rows where both columns of a pair (a, b) have values: one matrix per task, added up by pair.

    Values are taken relative to their column's mean, so large ones lose no digits. ``varies`` compares the
    smallest with the largest value of ``a``, which tells a constant column exactly.
    """
    values = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    means = df.select(*values).agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(len(cols))]).first()
    centre = np.array([m or 0.0 for m in means])
    shape = (len(cols), len(cols))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = (np.zeros(shape) for _ in range(4))
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            given = np.column_stack([column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns])
            raw = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.float64) for column in batch.columns])
            there, part = given.astype(np.float64), np.where(given, raw - centre, 0.0)
            n += there.T @ there
            x += part.T @ there
            xx += (part * part).T @ there
            xy += part.T @ part
            for b in range(len(cols)):
                both = given & given[:, b : b + 1]
                low[:, b] = np.minimum(low[:, b], np.where(both, raw, np.inf).min(axis=0, initial=np.inf))
                high[:, b] = np.maximum(high[:, b], np.where(both, raw, -np.inf).max(axis=0, initial=-np.inf))
        a, b = np.indices(shape).reshape(2, -1).astype(np.int32)
        parts = [a, b, *(m.ravel() for m in (n, x, x.T, xx, xx.T, xy, low, high, low.T, high.T))]
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in parts], names=names)

    names = ["a", "b", "n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"]
    sums = df.select(*values).mapInArrow(add, "a int, b int, " + ", ".join(f"{name} double" for name in names[2:]))
    return sums.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in names[2:8]], (
        (F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))).alias("vary"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    NULL for fewer than two complete rows or a constant column.
    """
    spread = lambda square, total: F.col(square) - F.col(total) * F.col(total) / F.col("n")
    corr = F.try_divide(F.col("xy") - F.col("x") * F.col("y") / F.col("n"), F.sqrt(spread("xx", "x") * spread("yy", "y")))
    mirrored = _pair_sums(df, cols).select("a", "b", F.when(F.col("vary"), corr).alias("corr"))
    names = F.array(*[F.lit(c) for c in cols])
    return mirrored.select(
        F.element_at(names, F.col("a") + 1).alias("column_a"),
        F.element_at(names, F.col("b") + 1).alias("column_b"),
        # Clamp rounding just outside [-1, 1]; when() keeps NULL (least/greatest would skip it).
        F.when(F.col("corr") > 1.0, F.lit(1.0)).when(F.col("corr") < -1.0, F.lit(-1.0))
        .otherwise(F.col("corr")).alias("corr"),
    )


def target_correlations(df: DataFrame, cols: list[str], label: str = LABEL) -> DataFrame:
    """Correlation of each column with the label, ranked descending, NULLs last, ties by name."""
    y = F.col(label).cast("double")
    row = df.agg(*[_pearson(F.col(c).cast("double"), y).alias(f"corr_{i}") for i, c in enumerate(cols)])
    long = _stack(row, cols, ["corr"]).withColumn(
        "corr",
        F.when(F.col("corr") > 1.0, F.lit(1.0)).when(F.col("corr") < -1.0, F.lit(-1.0)).otherwise(F.col("corr")),
    )
    w = Window.orderBy(F.desc_nulls_last("corr"), "column_name")
    return long.select(F.row_number().over(w).alias("rank"), "column_name", "corr")


def missingness_map(df: DataFrame) -> DataFrame:
    """Counts of each distinct row pattern of missing values ('1' = NULL)."""
    pattern = F.concat(*[F.when(F.col(f"`{c}`").isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
    return (
        df.select(pattern.alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_missing", F.length(F.regexp_replace("pattern", "0", "")).cast("int"))
    )


def _levels(df: DataFrame, cols: list[str], label: str | None = None) -> DataFrame:
    keep = [F.col(c).alias(c) for c in cols]
    base = df.select(*keep, *([F.col(label)] if label else []))
    return base.unpivot([label] if label else [], cols, "column_name", "level").where(F.col("level").isNotNull())


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count of each text level per column, ranked by count then text."""
    counts = _levels(df, cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), "level")
    return counts.withColumn("rank", F.row_number().over(w))


def default_rate_by_category(df: DataFrame, cols: list[str], label: str = LABEL, z: float = 1.96) -> DataFrame:
    """Default rate per text level with a Wilson score interval."""
    g = _levels(df, cols, label).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("n_default")
    )
    n, p = F.col("n").cast("double"), F.col("n_default") / F.col("n")
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    den = 1 + F.lit(z2) / n
    return g.select(
        "column_name",
        "level",
        "n",
        "n_default",
        p.alias("rate"),
        ((centre - half) / den).alias("ci_low"),
        ((centre + half) / den).alias("ci_high"),
    )


def lime_background(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartile bins per feature with each bin's share, mean, deviation and range.

    Boundaries are the distinct values among a feature's 25th, 50th and 75th
    percentiles; a value's bin is the number of boundaries strictly below it.
    """
    bounds = df.sparkSession.createDataFrame(
        [(c, sorted(set(q or []))) for c, q in exact_quantiles(df, cols, QUARTILES).items()], "column_name string, _bounds array<double>")
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], cols, "column_name", "value")
        .where(F.col("value").isNotNull())
    )
    # One boundary row per feature: bounded by the feature count.
    binned = long.join(F.broadcast(bounds), "column_name").withColumn(
        "bin", F.size(F.filter("_bounds", lambda b: b < F.col("value"))).cast("int")
    )
    g = binned.groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return g.select(
        F.col("column_name").alias("feature"),
        "bin",
        (F.col("_n") / F.sum("_n").over(Window.partitionBy("column_name"))).alias("freq"),
        "mean",
        "std",
        "min",
        "max",
    )


def winsorize_approx(df: DataFrame, cols: list[str], k: float = 1.5, relative_error: float = 1e-4) -> DataFrame:
    """Clips columns to IQR fences from approximate quartiles; NULL stays NULL."""
    accuracy = max(1, int(round(1 / relative_error)))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        x = F.col(c).cast("double")
        q = row[c]
        if q is None:
            out[c] = x
            continue
        lo, hi = F.lit(q[0] - k * (q[1] - q[0])), F.lit(q[1] + k * (q[1] - q[0]))
        out[c] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return df.withColumns(out)

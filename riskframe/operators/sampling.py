"""Seeded, partition-independent sampling, top-k and previews.

Row order comes from :func:`riskframe.functions.expressions.seeded_hash`, the
MD5 of ``'<seed>:<key>'``, so a split or sample depends only on the keys and
the seed, never on partitioning or file order.

The stratified split needs, per class, the rows with the smallest hashes up
to a quota. Ranking a whole class in one window would put the class (most of
the table) into one task. Instead rows are bucketed by a hash prefix: a small
table of counts per (class, bucket) fixes which buckets fall wholly inside or
outside the quota, and only the one boundary bucket per class is ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import seeded_hash


def class_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Validation rows per class: floor shares, the remainder by largest fractional part.

    The total is ceil(fraction * n); equal fractional parts favour the smaller
    label. One row per class, whatever their number.
    """
    exact = F.round(F.lit(fraction) * F.col("_rows"), 9)
    shares = df.groupBy(label).agg(F.count(F.lit(1)).alias("_rows")).withColumn("quota", F.floor(exact).cast("long"))
    sums = shares.agg(F.sum("_rows").alias("n"), F.sum("quota").alias("given")).first()
    missing = math.ceil(round(fraction * (sums.n or 0), 9)) - (sums.given or 0)
    order = F.row_number().over(Window.orderBy(F.desc(F.round(exact - F.col("quota"), 9)), label))
    return shares.select(label, (F.col("quota") + (order <= missing).cast("long")).alias("quota"))


def stratified_split(
    df: DataFrame,
    key: str = "sk_id_curr",
    label: str = "target",
    fraction: float = 0.2,
    seed: int = 42,
    prefix_len: int = 4,
) -> DataFrame:
    """Adds ``split`` = 'validation' for each class's quota of smallest hashes, else 'train'."""
    quotas = class_quotas(df, label, fraction)

    h = seeded_hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.substring("_h", 1, prefix_len))
    buckets = (
        hashed.groupBy(label, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .join(quotas, label)
        .withColumn(
            "_state",
            F.when(F.col("_before") + F.col("_n") <= F.col("quota"), F.lit("validation"))
            .when(F.col("_before") >= F.col("quota"), F.lit("train"))
            .otherwise(F.lit("boundary")),
        )
        .select(label, "_bucket", "_before", "quota", "_state")
    )
    tagged = hashed.join(buckets, [label, "_bucket"])
    settled = tagged.where(F.col("_state") != "boundary").withColumn("split", F.col("_state"))
    boundary = (
        tagged.where(F.col("_state") == "boundary")
        .withColumn("_rank", F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_h", key)))
        .withColumn(
            "split",
            F.when(F.col("_before") + F.col("_rank") <= F.col("quota"), F.lit("validation")).otherwise(F.lit("train")),
        )
        .drop("_rank")
    )
    return settled.unionByName(boundary).select(*df.columns, "split")


def sample_n(df: DataFrame, n: int = 2000, key: str = "sk_id_curr", seed: int = 42) -> DataFrame:
    """The ``n`` rows with the smallest seeded hash of ``key``; all rows when fewer."""
    return df.withColumn("_h", seeded_hash(key, seed)).orderBy("_h", key).limit(n).drop("_h")


def top_k_per_group(df: DataFrame, group: str, order_cols: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1.

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` per group
    inside each partition before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview_rows(df: DataFrame, n: int = 5, key: str = "sk_id_curr") -> DataFrame:
    """The ``n`` rows with the smallest key, in key order."""
    return df.orderBy(key).limit(n)

"""Bands of feature values: how default risk moves along a feature, and how a population shifts between bands.

Numbers fall into up to ten bands with about equally many training rows, texts into one band per level, missing values
into their own. Boundaries are exact order statistics found by rank selection; after that one aggregation counts all
features' bands, and tasks combine rows before the shuffle, which then carries band totals only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranks import tile_boundaries

TILES = 10
LEAST_SHARE = 0.0001  # stands for the share of an empty band, whose logarithm would be infinite


def band_boundaries(rows: DataFrame, features: Sequence[str], tiles: int = TILES) -> dict[str, list[float] | None]:
    """For each feature the ascending upper ends of its bands; None for texts. Reads ``rows`` up to three times."""
    texts = {name for name, kind in rows.dtypes if kind == "string"}
    numbers = [f for f in features if f not in texts]
    found = tile_boundaries(rows, numbers, tiles)
    return {f: None if f in texts else sorted(set(found.get(f) or ())) for f in features}


def _band(feature: str, boundaries: list[float] | None) -> Column:
    """feature, band and value (NULL for texts) of one column."""
    value = F.col(f"`{feature}`")
    if boundaries is None:
        band, number = F.concat(F.lit("level: "), value), F.lit(None).cast("double")
    else:
        number = value.cast("double")
        below = sum(((number > b).cast("int") for b in boundaries), F.lit(1))
        band = F.concat(F.lit("band "), below.cast("string"))
    return F.struct(F.lit(feature).alias("feature"), F.when(value.isNull(), "missing").otherwise(band).alias("band"), number.alias("value"))


def banded(rows: DataFrame, boundaries: dict[str, list[float] | None], *others: Column) -> DataFrame:
    """One row per row and feature: feature, band, value and the ``others``."""
    cells = F.explode(F.array(*[_band(f, b) for f, b in boundaries.items()])).alias("cell")
    return rows.select(*others, cells).select("*", "cell.*").drop("cell")


def weight_of_evidence(rows: DataFrame, features: Sequence[str], label: str = "target") -> DataFrame:
    """Default rate, weight of evidence and information value of every band of every feature.

    The weight is the log ratio of the band's share of defaults to its share of other rows, with half a row added to
    each count, so that a band without defaults has a finite one.
    """
    default = (F.col(label) == 1).cast("long").alias("is_default")
    counts = banded(rows, band_boundaries(rows, features), default).groupBy("feature", "band").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n_applicants"), F.coalesce(F.sum("is_default"), F.lit(0)).alias("n_defaults"))
    feature = Window.partitionBy("feature")  # one row per band
    repaid = F.col("n_applicants") - F.col("n_defaults")
    d = (F.col("n_defaults") + 0.5) / (F.sum("n_defaults").over(feature) + 0.5)
    r = (repaid + 0.5) / (F.sum(repaid).over(feature) + 0.5)
    rated = counts.withColumn("default_rate", F.col("n_defaults") / F.col("n_applicants")).withColumn("d", d).withColumn("r", r).withColumn("woe", F.log(F.col("d") / F.col("r")))
    return rated.withColumn("information_value", F.sum((F.col("d") - F.col("r")) * F.col("woe")).over(feature)).drop("d", "r")


def stability_index(known: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """Population stability index of every feature between known and new rows, and their shares of missing values.

    Bands come from the known rows alone. Without new rows, the index and their share of missing values are NULL.
    """
    boundaries = band_boundaries(known, features)
    both = banded(known, boundaries, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(banded(new, boundaries, F.lit(0).alias("old"), F.lit(1).alias("new")))
    counts = both.groupBy("feature", "band").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    feature = Window.partitionBy("feature")
    shares = counts.select("feature", "band", *[F.try_divide(F.col(c), F.sum(c).over(feature)).alias(c) for c in ("old", "new")])
    p, q = (F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(LEAST_SHARE))) for c in ("old", "new"))

    def missing(share: str) -> Column:
        return F.sum(F.when(F.col(share).isNotNull(), F.when(F.col("band") == "missing", F.col(share)).otherwise(0.0)))

    return shares.groupBy("feature").agg(F.sum((q - p) * F.log(q / p)).alias("psi"), missing("old").alias("missing_train"), missing("new").alias("missing_new"))

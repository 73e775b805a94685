"""Feature preparation of the applicant wide table.

``clean_pipeline`` and ``engineer_pipeline`` are ML pipelines built from the
stages in :mod:`riskframe.operators.cleaning`; ``feature_pipeline`` chains
them after scrubbing non-finite values. Fitting runs one aggregation per
stage that learns statistics; transforming is a chain of projections that
Catalyst collapses into one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.expressions import flag, safe_ratio
from riskframe.operators.cleaning import (
    CLIPPED,
    CONTRACT_TYPE_CODES,
    FLAGS,
    GENDER_CODES,
    RATIOS,
    ColumnSelector,
    IqrClipper,
    LevelIndicators,
    MedianImputer,
    ModeImputer,
    NonFiniteScrubber,
    RatioFeatures,
    RiskFlags,
    ValueEncoder,
    _Stage,
    quantiles,
)
from riskframe.operators.rollups import KEY, LABEL, TEXT_COLUMNS


def numeric_features(df: DataFrame, exclude=(KEY, LABEL, "split")) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def text_features(df: DataFrame, exclude=(KEY, LABEL, "split")) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]


def clean_pipeline(
    numeric: list[str],
    leading: list[str] = (KEY, LABEL),
    levels: list[str] | None = None,
    relative_error: float | None = None,
) -> Pipeline:
    """Median-fill numbers, mode-fill texts, encode contract type and gender, one-hot occupation."""
    order = [*leading, *numeric, "name_contract_type", "code_gender", "occupation_type"]
    return Pipeline(
        stages=[
            MedianImputer(numeric, relative_error),
            ModeImputer(list(TEXT_COLUMNS)),
            ValueEncoder("name_contract_type", CONTRACT_TYPE_CODES),
            ValueEncoder("code_gender", GENDER_CODES),
            ColumnSelector(cols=order),
            LevelIndicators("occupation_type", "occupation", levels=levels),
        ]
    )


def engineer_pipeline(relative_error: float | None = None) -> Pipeline:
    """Six ratios, IQR clipping of the twelve skewed columns, then four flags."""
    return Pipeline(stages=[RatioFeatures(), IqrClipper(CLIPPED, 1.5, relative_error), RiskFlags()])


def feature_pipeline(
    numeric: list[str],
    leading: list[str] = (KEY, LABEL),
    levels: list[str] | None = None,
    relative_error: float | None = None,
) -> Pipeline:
    """Scrub non-finite values, clean, then engineer: wide table in, model features out."""
    return Pipeline(
        stages=[
            NonFiniteScrubber(numeric),
            clean_pipeline(numeric, leading, levels, relative_error),
            engineer_pipeline(relative_error),
        ]
    )


def fitted_levels(model) -> list[str]:
    """Occupation levels learned by a fitted feature or clean pipeline."""
    stages = list(getattr(model, "stages", [model]))
    while stages:
        stage = stages.pop(0)
        if hasattr(stage, "stages"):
            stages[:0] = list(stage.stages)
        elif hasattr(stage, "levels") and hasattr(stage, "indicator_columns"):
            return stage.levels
    raise ValueError("the model has no fitted level indicators")


def ratio_features(wide: DataFrame) -> DataFrame:
    return wide.select(KEY, *[safe_ratio(n, d).alias(name) for name, (n, d) in RATIOS.items()])


def risk_flags(wide: DataFrame) -> DataFrame:
    return wide.select(KEY, *[flag(F.col(c) > F.lit(t)).alias(name) for name, (c, t) in FLAGS.items()])


def align_features(
    df: DataFrame, features: list[str], key: str = KEY, zero_types: dict[str, str] | None = None
) -> DataFrame:
    """Columns in the model's order: present ones copied, absent ones 0, others dropped.

    ``zero_types`` gives the type of the 0 filled in for an absent feature
    (double when not listed).
    """
    have = set(df.columns)
    zero_types = zero_types or {}
    return df.select(
        key,
        *[F.col(f) if f in have else F.lit(0).cast(zero_types.get(f, "double")).alias(f) for f in features],
    )


# -- roles and standardisation ----------------------------------------------------


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact number of distinct non-NULL values per column.

    The columns are unpivoted to (column_name, value) and deduplicated with a
    partial aggregation before the shuffle, so no column's values meet in one
    buffer.
    """
    spark = df.sparkSession
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    counts = (
        long.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    return (
        names.join(counts, "column_name", "left")
        .select("column_name", "position", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    )


def cardinality_roles(df: DataFrame, cols: list[str], max_discrete: int = 3) -> DataFrame:
    """``discrete`` for columns with at most ``max_discrete`` distinct values, else ``continuous``."""
    return (
        distinct_counts(df, cols)
        .withColumn(
            "role", F.when(F.col("n_distinct") <= max_discrete, F.lit("discrete")).otherwise(F.lit("continuous"))
        )
        .orderBy("position")
        .select("column_name", "n_distinct", "role")
    )


def discrete_columns(df: DataFrame, cols: list[str], max_discrete: int = 3) -> set[str]:
    """Columns with at most ``max_discrete`` distinct non-NULL values, as :func:`cardinality_roles` finds them.

    A task reports no more than ``max_discrete + 1`` values of a column, which is enough to tell, so next to nothing
    is shuffled.
    """
    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[set] = [set() for _ in cols]
        for batch in batches:
            for values, column in zip(seen, batch.columns):
                if len(values) <= max_discrete:
                    values.update(column.drop_null().unique()[: 2 * max_discrete + 2].to_pylist())
        rows = [(k, value) for k, values in enumerate(seen) for value in sorted(values)[: max_discrete + 1]]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([v for _, v in rows], pa.float64())], names=["item", "value"])

    found = df.select(*[(F.col(c).cast("double") + 0.0).alias(f"c{k}") for k, c in enumerate(cols)]).mapInArrow(few, "item int, value double")
    many = found.distinct().groupBy("item").count().where(F.col("count") > max_discrete)
    return set(cols) - {cols[row["item"]] for row in many.collect()}


class ContinuousStandardizer(Estimator, _Stage):
    """Median-fills and z-scores continuous columns; discrete columns pass through.

    Roles come from the distinct values on the fitting rows. Mean and
    population deviation are taken after filling; a zero deviation divides by
    1. With ``fill_discrete`` the discrete columns' NULLs become their median,
    or 0 in a column without values.
    """

    def __init__(self, cols: list[str] | None = None, max_discrete: int = 3, fill_discrete: bool = False,
                 relative_error: float | None = None):
        super().__init__()
        self._init_stage(
            {"cols": cols or [], "max_discrete": max_discrete, "fill_discrete": fill_discrete,
             "relative_error": relative_error}
        )

    def _fit(self, df: DataFrame) -> "ContinuousStandardizerModel":
        cfg = self.cfg
        cols = cfg["cols"]
        few = discrete_columns(df, cols, cfg["max_discrete"]) if cols else set()
        roles = {c: "discrete" if c in few else "continuous" for c in cols}
        continuous = [c for c in cols if roles[c] == "continuous"]
        discrete = [c for c in cols if roles[c] == "discrete"]
        to_fill = continuous + (discrete if cfg["fill_discrete"] else [])
        empty = 0.0 if cfg["fill_discrete"] else None
        medians = {c: (v[0] if v else empty) for c, v in quantiles(df, to_fill, [0.5], cfg["relative_error"]).items()}
        scale = {}
        if continuous:
            filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) for c in continuous]
            base = df.select(*filled)
            row = base.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(continuous)],
                           *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(continuous)]).first()
            for i, c in enumerate(continuous):
                mean, sd = row[f"m_{i}"], row[f"s_{i}"]
                scale[c] = [mean, sd if sd else 1.0]
        return self._model(
            ContinuousStandardizerModel,
            {"roles": roles, "medians": medians, "scale": scale, "order": cols},
        )


class ContinuousStandardizerModel(Model, _Stage):
    def __init__(self):
        super().__init__()
        self._init_stage()

    @property
    def roles(self) -> dict[str, str]:
        return self.fitted["roles"]

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.fitted
        out = {}
        for c, m in st["medians"].items():
            x = F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
            if c in st["scale"]:
                mean, sd = st["scale"][c]
                if mean is None:
                    x = F.lit(None).cast("double")
                else:
                    x = (x - F.lit(mean)) / F.lit(sd)
            out[c] = x
        return df.withColumns(out)

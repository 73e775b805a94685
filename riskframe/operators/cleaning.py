"""Cleaning and feature stages as Spark ML estimators and transformers.

Each stage that learns statistics is an ``Estimator`` whose ``fit`` runs one
aggregation over all its columns at once and returns a ``Model`` holding the
statistics; applying a model is a single projection of built-in expressions.
Configuration and fitted statistics are JSON text params, so every stage
saves and loads with the standard ML persistence, alone or in a pipeline.

Exact quantiles, interpolated linearly, are the default and read the input up
to three times (see :mod:`riskframe.operators.ranks`); ``relative_error``
switches to ``percentile_approx``, which reads it once.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import finite_or_null, flag, safe_ratio
from riskframe.operators.ranks import exact_quantiles


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Params mixin: ``config`` (set by the caller) and ``state`` (set by fit), both JSON."""

    config = Param(Params._dummy(), "config", "JSON configuration", typeConverter=TypeConverters.toString)
    state = Param(Params._dummy(), "state", "JSON fitted state", typeConverter=TypeConverters.toString)

    def _init_stage(self, config: dict | None = None, state: dict | None = None) -> None:
        self._setDefault(config="{}", state="{}")
        if config is not None:
            self._set(config=json.dumps(config))
        if state is not None:
            self._set(state=json.dumps(state))

    @property
    def cfg(self) -> dict:
        return json.loads(self.getOrDefault(self.config))

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def _model(self, cls, state: dict):
        model = cls()
        model._set(config=self.getOrDefault(self.config), state=json.dumps(state))
        return model


def quantiles(df: DataFrame, cols, probs, relative_error: float | None = None) -> dict[str, list | None]:
    """Quantiles of several columns at once: ``{column: [q(p) for p in probs]}``, None for a column without values."""
    if not cols:
        return {}
    if not relative_error:
        return exact_quantiles(df, cols, probs)
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols]).first()
    return {c: (list(row[c]) if row[c] is not None else None) for c in cols}


# -- non-finite values -----------------------------------------------------------


class NonFiniteScrubber(Transformer, _Stage):
    """Turns +inf, -inf and NaN of the given double columns into NULL."""

    def __init__(self, cols: list[str] | None = None):
        super().__init__()
        self._init_stage({"cols": cols} if cols is not None else None)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.cfg.get("cols")
        if cols is None:
            cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
        return df.withColumns({c: finite_or_null(c) for c in cols if c in df.columns})


# -- imputation --------------------------------------------------------------------


class MedianImputer(Estimator, _Stage):
    """Fills NULLs of numeric columns with each column's median; columns become double.

    A column without any value has no median and is filled with ``otherwise``.
    """

    def __init__(self, cols: list[str] | None = None, relative_error: float | None = None, otherwise: float | None = None):
        super().__init__()
        self._init_stage({"cols": cols or [], "relative_error": relative_error, "otherwise": otherwise})

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cfg = self.cfg
        q = quantiles(df, cfg["cols"], [0.5], cfg["relative_error"])
        return self._model(MedianImputerModel, {"medians": {c: (v[0] if v and v[0] is not None else cfg.get("otherwise")) for c, v in q.items()}})


class MedianImputerModel(Model, _Stage):
    def __init__(self):
        super().__init__()
        self._init_stage()

    @property
    def medians(self) -> dict[str, float | None]:
        return self.fitted["medians"]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in self.medians.items()}
        )


class ModeImputer(Estimator, _Stage):
    """Fills NULLs of text columns with the most frequent text (smallest on ties), else a default."""

    def __init__(self, cols: list[str] | None = None, default: str = "Unknown"):
        super().__init__()
        self._init_stage({"cols": cols or [], "default": default})

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cfg = self.cfg
        if not cfg["cols"]:
            return self._model(ModeImputerModel, {"modes": {}})
        row = df.agg(*[F.mode(c, True).alias(c) for c in cfg["cols"]]).first()
        modes = {c: (row[c] if row[c] is not None else cfg["default"]) for c in cfg["cols"]}
        return self._model(ModeImputerModel, {"modes": modes})


class ModeImputerModel(Model, _Stage):
    def __init__(self):
        super().__init__()
        self._init_stage()

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in self.fitted["modes"].items()})


# -- encoding ----------------------------------------------------------------------

# Codes of the two encoded categories; any other text, including NULL and
# variants in case or white space, maps to NULL.
CONTRACT_TYPE_CODES = {"Cash loans": 0, "Revolving loans": 1}
GENDER_CODES = {"M": 0, "F": 1, "XNA": 2}


def encode_values(c: str, codes: dict[str, int]):
    expr = F.lit(None).cast("int")
    for text, code in reversed(list(codes.items())):
        expr = F.when(F.col(c) == F.lit(text), F.lit(code)).otherwise(expr)
    return expr.cast("int")


class ValueEncoder(Transformer, _Stage):
    """Maps exact texts of a column to integer codes; anything else becomes NULL."""

    def __init__(self, col: str | None = None, codes: dict[str, int] | None = None):
        super().__init__()
        self._init_stage({"col": col, "codes": codes or {}})

    def _transform(self, df: DataFrame) -> DataFrame:
        cfg = self.cfg
        return df.withColumn(cfg["col"], encode_values(cfg["col"], cfg["codes"]))


class LevelIndicators(Estimator, _Stage):
    """One-hot encoding: a 0/1 column per level, except the first in sorted order.

    NULL becomes ``fill``; levels are the distinct texts (exact) in code-point
    order. Indicator columns are named ``<prefix>_NN`` by position among the
    kept levels, and the fitted model records the level of each column. With
    ``levels`` given, fitting learns nothing and uses them as they are.
    """

    def __init__(
        self,
        col: str | None = None,
        prefix: str | None = None,
        fill: str = "Unknown",
        levels: list[str] | None = None,
    ):
        super().__init__()
        self._init_stage({"col": col, "prefix": prefix or col, "fill": fill, "levels": levels})

    def _fit(self, df: DataFrame) -> "LevelIndicatorsModel":
        cfg = self.cfg
        levels = cfg["levels"]
        if levels is None:
            # Every level becomes a column, so the driver, which holds the schema, needs them all.
            texts = df.select(F.coalesce(F.col(cfg["col"]), F.lit(cfg["fill"])).alias("level")).distinct()
            levels = sorted((r["level"] for r in texts.collect()), key=lambda s: [ord(ch) for ch in s])
        kept = levels[1:]
        columns = [(f"{cfg['prefix']}_{i:02d}", level) for i, level in enumerate(kept, 1)]
        return self._model(LevelIndicatorsModel, {"levels": levels, "columns": columns})


class LevelIndicatorsModel(Model, _Stage):
    def __init__(self):
        super().__init__()
        self._init_stage()

    @property
    def levels(self) -> list[str]:
        return self.fitted["levels"]

    @property
    def indicator_columns(self) -> list[tuple[str, str]]:
        return [tuple(x) for x in self.fitted["columns"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        cfg = self.cfg
        value = F.coalesce(F.col(cfg["col"]), F.lit(cfg["fill"]))
        indicators = [(value == F.lit(level)).cast("int").alias(name) for name, level in self.indicator_columns]
        return df.select(*[c for c in df.columns if c != cfg["col"]], *indicators)


# -- clipping ----------------------------------------------------------------------


class IqrClipper(Estimator, _Stage):
    """Clips columns to [Q1 - k*IQR, Q3 + k*IQR]; NULL stays NULL; columns become double."""

    def __init__(self, cols: list[str] | None = None, k: float = 1.5, relative_error: float | None = None):
        super().__init__()
        self._init_stage({"cols": cols or [], "k": k, "relative_error": relative_error})

    def _fit(self, df: DataFrame) -> "IqrClipperModel":
        cfg = self.cfg
        cols = [c for c in cfg["cols"] if c in df.columns]
        q = quantiles(df, cols, [0.25, 0.75], cfg["relative_error"])
        fences = {}
        for c, v in q.items():
            if v is None:
                fences[c] = None
            else:
                iqr = v[1] - v[0]
                fences[c] = [v[0] - cfg["k"] * iqr, v[1] + cfg["k"] * iqr]
        return self._model(IqrClipperModel, {"fences": fences})


class IqrClipperModel(Model, _Stage):
    def __init__(self):
        super().__init__()
        self._init_stage()

    @property
    def fences(self) -> dict[str, list[float] | None]:
        return self.fitted["fences"]

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, f in self.fences.items():
            x = F.col(c).cast("double")
            if f is None:
                out[c] = x
            else:
                lo, hi = F.lit(f[0]).cast("double"), F.lit(f[1]).cast("double")
                out[c] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
        return df.withColumns(out)


# -- engineered features -------------------------------------------------------------

# name -> (numerator, denominator)
RATIOS = {
    "debt_to_income": ("total_debt", "total_income"),
    "debt_to_credit": ("total_debt", "total_credit_requested"),
    "late_payment_ratio": ("installments_n_late_payments", "n_prev_apps"),
    "income_per_loan": ("total_income", "n_loans"),
    "income_to_annuity": ("total_income", "monthly_loan_payment"),
    "bureau_activity_ratio": ("n_active_loans", "n_loans"),
}
# name -> (column, threshold); the flag is 1 when column > threshold.
FLAGS = {
    "has_many_active_loans": ("n_active_loans", 2),
    "had_any_late": ("total_late_months", 0),
    "has_very_late_bureau_loan": ("max_late_single_loan", 5),
    "high_credit_utilization": ("avg_utilization", 0.8),
}
# Skewed columns clipped to their IQR fences by feature engineering.
CLIPPED = [
    "total_income",
    "total_debt",
    "total_credit_requested",
    "monthly_loan_payment",
    "debt_to_income",
    "debt_to_credit",
    "late_payment_ratio",
    "income_per_loan",
    "income_to_annuity",
    "avg_utilization",
    "n_loans",
    "n_active_loans",
]


class RatioFeatures(Transformer, _Stage):
    """Adds the six ratios; a zero or missing denominator gives NULL."""

    def __init__(self):
        super().__init__()
        self._init_stage()

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: safe_ratio(n, d) for name, (n, d) in RATIOS.items()})


class RiskFlags(Transformer, _Stage):
    """Adds the four 0/1 risk flags; a NULL input gives 0."""

    def __init__(self):
        super().__init__()
        self._init_stage()

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: flag(F.col(c) > F.lit(t)) for name, (c, t) in FLAGS.items()})


class ColumnSelector(Transformer, _Stage):
    """Keeps the given columns in the given order."""

    @keyword_only
    def __init__(self, cols: list[str] | None = None):
        super().__init__()
        self._init_stage({"cols": cols or []})

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.cfg["cols"])

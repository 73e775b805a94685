"""Training and scoring with Spark ML.

Models are ``pyspark.ml`` pipelines: the fitted preprocessing, the vector
assembly and the classifier are saved and loaded together, and the ordered
feature list travels with them as a JSON file next to the saved pipeline.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.boosting import Settings, ensemble, fit_trials
from riskframe.operators.cleaning import _Stage
from riskframe.operators.features import ContinuousStandardizer
from riskframe.operators.trees import Ensemble, log_odds
from riskframe.sources.raw import _fs, list_names


def class_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """Balanced weights n / (2 n_c) per class and the positive-class weight n_0 / n_1."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    # The class-count table has one row per class, so an unpartitioned window over it is cheap.
    everything = Window.partitionBy()
    total = F.sum("n_rows").over(everything)
    n0 = F.sum(F.when(F.col(label) == 0, F.col("n_rows"))).over(everything)
    return counts.select(
        label,
        "n_rows",
        (total / (2.0 * F.col("n_rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, n0 / F.col("n_rows")).otherwise(F.lit(1.0)).alias("positive_weight"),
    )


def with_balanced_weights(df: DataFrame, label: str = "target", weight_col: str = "weight") -> DataFrame:
    """Adds n / (2 n_c) per row from a two-row class-count table (broadcast)."""
    w = class_weights(df, label).select(label, F.col("balanced_weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


def probability_of_default(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def logistic_pipeline(features: list[str], label: str = "target", max_iter: int = 1000, n_weight: float = 1.0,
                      tol: float = 1e-8) -> Pipeline:
    """Standardize continuous features, median-fill discrete ones, balanced L2 logistic regression.

    The objective 0.5 |w|^2 + sum_i s_i log-loss_i equals Spark's
    ``regParam = 1 / sum_i s_i`` with standardization off; ``n_weight`` is
    that sum.
    """
    return Pipeline(
        stages=[
            ContinuousStandardizer(features, 3, True),
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error"),
            LogisticRegression(
                featuresCol="features",
                labelCol=label,
                weightCol="weight",
                maxIter=max_iter,
                regParam=1.0 / n_weight,
                elasticNetParam=0.0,
                standardization=False,
                tol=tol,
                fitIntercept=True,
            ),
        ]
    )


class BoostedTrees(Model, _Stage):
    """Fitted boosted trees: adds ``probability``, a vector of both classes, from columns that may be NULL."""

    def __init__(self, trees: Ensemble | None = None, features: list[str] | None = None):
        super().__init__()
        self._init_stage(trees and {"features": features}, trees and trees.to_dict())

    @property
    def ensemble(self) -> Ensemble:
        return Ensemble.from_dict(self.fitted)

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = self.fitted

        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            trees = Ensemble.from_dict(spec)
            for rows in batches:
                values = np.stack(rows.to_list()) if len(rows) else np.zeros((0, trees.n_features))
                yield pd.Series(1 / (1 + np.exp(-log_odds(trees, values))))

        values = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in self.cfg["features"]])
        p = F.pandas_udf(predict, "double")(values)
        return df.withColumn("_default", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_default"), F.col("_default")))).drop("_default")


def fit_boosted(train: DataFrame, features: list[str], settings: Settings, label: str = "target") -> PipelineModel:
    """Boosts ``settings.rounds`` trees on ``train``."""
    return fit_boosted_together(train, features, [settings], label)[0]


def fit_boosted_together(train: DataFrame, features: list[str], settings: list[Settings], label: str = "target",
                         edges: list[np.ndarray] | None = None) -> list[PipelineModel]:
    """One model for each of ``settings``, each as if fitted alone; they share one reading of ``train`` and run side by side.

    ``edges`` are the bin edges of an earlier fit on the same rows and features.
    """
    fits, edges = fit_trials(train, None, features, settings, label=label, edges=edges)
    known = [features if s.columns is None else [features[k] for k in s.columns] for s in settings]
    return [PipelineModel([BoostedTrees(ensemble(fit, edges, columns=s.columns), names)]) for fit, s, names in zip(fits, settings, known)]


def boost_with_early_stopping(train: DataFrame, valid: DataFrame, features: list[str], settings: Settings, patience: int = 50,
                              label: str = "target") -> tuple[DataFrame, PipelineModel]:
    """Boosts until ``patience`` rounds pass without a better validation ROC area.

    Returns the table of rounds (round, val_auc, kept) and the model cut at the best one.
    """
    (fit,), edges = fit_trials(train, valid, features, [settings], patience, label=label)
    rows = [(r, auc, r == fit.best()) for r, auc in enumerate(fit.aucs, 1)]
    table = train.sparkSession.createDataFrame(rows, "round int, val_auc double, kept boolean")
    return table, PipelineModel([BoostedTrees(ensemble(fit, edges, fit.best()), features)])


def score(model: PipelineModel, df: DataFrame, keep: list[str], threshold: float | None = None) -> DataFrame:
    """Default probability (and a decision at ``threshold``) for every row of ``df``."""
    out = model.transform(df).select(*keep, probability_of_default().alias("probability"))
    if threshold is not None:
        out = out.withColumn("decision", (F.col("probability") >= F.lit(threshold)).cast("int"))
    return out


class ModelStore:
    """Named, versioned saved models below ``root``.

    A save writes the fitted classifier pipeline, the fitted feature pipeline
    (the cleaning statistics and indicator set the model was trained with)
    and the ordered feature list into a new version folder, then a commit
    marker; :meth:`load` returns the latest committed version, so a failed
    save never hides the previous model.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, name: str, model: PipelineModel, features: list[str], feature_pipeline=None,
             extra: dict | None = None) -> str:
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        model.write().save(f"{path}/classifier")
        if feature_pipeline is not None:
            feature_pipeline.write().save(f"{path}/feature_pipeline")
        meta = {"features": list(features), "has_feature_pipeline": feature_pipeline is not None, **(extra or {})}
        # A single metadata record: one small text file.
        self.spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/meta")
        fs, marker = _fs(self.spark, f"{self.root}/{name}/_committed/{version}")
        fs.create(marker, False).close()
        return path

    def exists(self, name: str) -> bool:
        return bool(list_names(self.spark, f"{self.root}/{name}/_committed"))

    def load(self, name: str, spark: SparkSession | None = None):
        """``(classifier, features, feature_pipeline or None, meta)`` of the latest save."""
        session = spark or self.spark
        versions = sorted(list_names(session, f"{self.root}/{name}/_committed"))
        if not versions:
            raise FileNotFoundError(f"no saved model '{name}' below {self.root}")
        path = f"{self.root}/{name}/{versions[-1]}"
        meta = json.loads(session.read.text(f"{path}/meta").first()[0])
        read = lambda part: PipelineModel.read().session(session).load(f"{path}/{part}")
        pipe = read("feature_pipeline") if meta.get("has_feature_pipeline") else None
        return read("classifier"), meta["features"], pipe, meta


# -- fitted boosted trees -------------------------------------------------------------


def split_gain_table(spark: SparkSession, ensemble: Ensemble, features: list[str]) -> DataFrame:
    """Total split gain and split count per feature over all trees (0 for unused features).

    Built from the fitted trees' arrays, whose size is bounded by trees x
    nodes, so the table has one row per feature.
    """
    gain = np.zeros(len(features))
    splits = np.zeros(len(features), dtype=np.int64)
    for tree in ensemble.trees:
        inner = tree.feature >= 0
        np.add.at(gain, tree.feature[inner], tree.gain[inner])
        np.add.at(splits, tree.feature[inner], 1)
    rows = [(f, float(g), int(s)) for f, g, s in zip(features, gain, splits)]
    return spark.createDataFrame(rows, "feature string, gain double, splits long")


def top_features(gains: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` features with the largest gain (ties by name), ranked from 1."""
    order = Window.orderBy(F.col("gain").desc(), F.col("feature"))
    ranked = gains.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "gain", "splits")

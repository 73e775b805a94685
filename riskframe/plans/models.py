"""Jobs that train, compare, save and apply the default classifiers.

All models train on the training part of :func:`riskframe.plans.features.split_features`
and are judged on its validation part. The feature rows are checkpointed
once, so each fit scans stored rows rather than re-running the rollups.
Saved models live below the session's shared folder, one subfolder per
input root, so a later scoring job finds the model trained on that input.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.operators import models as ML
from riskframe.operators.boosting import Settings
from riskframe.operators.rollups import KEY, LABEL
from riskframe.plans.data import store_for, wide_table
from riskframe.plans.features import checkpointed, feature_columns, split_features, stored_wide
from riskframe.session import source_key, work_dir

CHOSEN = "chosen_model"
ROWS_PER_TRAINING_PARTITION = 200_000


def model_store(spark: SparkSession, root: str) -> ML.ModelStore:
    return ML.ModelStore(spark, work_dir(spark, "models", source_key(root)))


def model_inputs(spark: SparkSession, root: str):
    """``(train, validation, features, feature_pipeline)`` for one input root.

    The training rows are spread over partitions in proportion to their
    count, so small inputs do not pay for idle tasks and large ones keep every
    executor busy.
    """
    rows, feature_pipeline = split_features(stored_wide(spark, root))
    rows = checkpointed(rows)
    feats = feature_columns(rows)
    train = rows.where(F.col("split") == "train")
    n = train.count()
    train = checkpointed(train.repartition(max(1, math.ceil(n / ROWS_PER_TRAINING_PARTITION))))
    valid = rows.where(F.col("split") == "validation")
    return train, valid, feats, feature_pipeline


def fit_logistic(train: DataFrame, feats: list[str]):
    """Class-balanced L2 logistic regression on standardized continuous features."""
    weighted = ML.with_balanced_weights(train, LABEL)
    n_weight = weighted.agg(F.sum("weight")).first()[0]
    return ML.logistic_pipeline(feats, LABEL, n_weight=n_weight).fit(weighted)


DEPTHWISE = Settings(rounds=100, depth=6, rate=0.1, seed=42)
LEAFWISE = Settings(rounds=100, depth=6, leaves=31, min_rows=20, min_weight=1e-3, l2=0.0, rate=0.1, seed=42)


def validation_scores(model, valid: DataFrame, threshold: float) -> DataFrame:
    return ML.score(model, valid, [KEY, LABEL], threshold)


# -- single models ------------------------------------------------------------------


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    train, valid, feats, _ = model_inputs(spark, root)
    return validation_scores(fit_logistic(train, feats), valid, 0.5)


def train_boosted_depthwise(spark: SparkSession, root: str) -> DataFrame:
    """Depth-wise booster scored on validation; its gain per feature is stored beside."""
    train, valid, feats, _ = model_inputs(spark, root)
    model = ML.fit_boosted(train, feats, DEPTHWISE)
    store_for(spark, root).write("feature_gain_depthwise", ML.split_gain_table(spark, model.stages[-1].ensemble, feats))
    return validation_scores(model, valid, 0.15)


def train_boosted_leafwise(spark: SparkSession, root: str) -> DataFrame:
    train, valid, feats, _ = model_inputs(spark, root)
    return validation_scores(ML.fit_boosted(train, feats, LEAFWISE), valid, 0.15)


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Leaf-wise model probabilities for every wide-table row, training and validation."""
    train, valid, feats, _ = model_inputs(spark, root)
    model = ML.fit_boosted(train, feats, LEAFWISE)
    return ML.score(model, train.unionByName(valid), [KEY])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    train, _, feats, _ = model_inputs(spark, root)
    model = ML.fit_boosted(train, feats, LEAFWISE)
    return ML.top_features(ML.split_gain_table(spark, model.stages[-1].ensemble, feats), 30)


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Scores before saving and after reloading (in a new session) for every validation row."""
    train, valid, feats, pipe = model_inputs(spark, root)
    model = ML.fit_boosted(train, feats, LEAFWISE)
    before = ML.score(model, valid, [KEY]).withColumnRenamed("probability", "probability_before")
    store = model_store(spark, root)
    store.save("leafwise_baseline", model, feats, pipe)
    other = spark.newSession()
    loaded, loaded_feats, _, _ = store.load("leafwise_baseline", other)
    if loaded_feats != feats:
        raise ValueError("reloaded feature list differs from the saved one")
    after = ML.score(loaded, valid, [KEY]).withColumnRenamed("probability", "probability_after")
    return before.join(after, KEY).select(KEY, "probability_before", "probability_after")


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    train, valid, feats, _ = model_inputs(spark, root)
    rounds, _ = ML.boost_with_early_stopping(train, valid, feats, replace(DEPTHWISE, rounds=900), patience=50)
    return rounds


# -- comparison and scoring ------------------------------------------------------------


def _compare(scored: DataFrame) -> DataFrame:
    table = M.threshold_table(scored)
    return M.compare_models(scored, table, 0.15).orderBy("rank").drop("rank")


def train_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression and both boosters on validation at 0.15, each model saved."""
    train, valid, feats, pipe = model_inputs(spark, root)
    store = model_store(spark, root)
    depthwise, leafwise = ML.fit_boosted_together(train, feats, [DEPTHWISE, LEAFWISE])
    fitted = {"logistic": fit_logistic(train, feats), "boosted_depthwise": depthwise, "boosted_leafwise": leafwise}
    scored = None
    for name, model in fitted.items():
        store.save(name, model, feats, pipe)
        part = ML.score(model, valid, [KEY, LABEL]).withColumn("model", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    return _compare(checkpointed(scored))


def chosen_model(spark: SparkSession, root: str):
    """The saved chosen model; the leaf-wise baseline is fitted and saved when none exists yet."""
    store = model_store(spark, root)
    if not store.exists(CHOSEN):
        train, _, feats, pipe = model_inputs(spark, root)
        store.save(CHOSEN, ML.fit_boosted(train, feats, LEAFWISE), feats, pipe, {"name": "leafwise_baseline"})
    return store.load(CHOSEN)


def applicant_features(spark: SparkSession, root: str, feature_pipeline, feats: list[str],
                       applications: str = "application_test") -> DataFrame:
    """Feature rows of new applicants with the training statistics, aligned to ``feats``."""
    from riskframe.operators.features import align_features

    wide = wide_table(spark, root, applications)
    built = feature_pipeline.transform(wide.withColumn("split", F.lit("score")))
    return align_features(built, feats)


def score_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Probability and decision at 0.15 for every application_test row, with the saved model."""
    model, feats, pipe, _ = chosen_model(spark, root)
    rows = applicant_features(spark, root, pipe, feats)
    return ML.score(model, rows, [KEY], 0.15)

"""Jobs that clean, engineer, split and sample the applicant features.

Jobs that fit statistics and then apply them read the wide table more than
once, so they write it once below the session's shared folder first: every
pass then starts from the stored rows instead of repeating the history
rollups and joins.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import finite_or_null, float_ratio
from riskframe.operators import features as FT
from riskframe.operators import sampling as SM
from riskframe.operators.cleaning import (
    CONTRACT_TYPE_CODES,
    FLAGS,
    GENDER_CODES,
    RATIOS,
    IqrClipper,
    LevelIndicators,
    MedianImputer,
    ModeImputer,
    encode_values,
)
from riskframe.operators.rollups import KEY, LABEL, TEXT_COLUMNS, WIDE_COLUMNS
from riskframe.plans.data import raw, store_for, wide_table
from riskframe.session import source_key, work_dir
from riskframe.sources.tables import write_csv

WIDE_NUMERIC = [c for c in WIDE_COLUMNS if c not in (KEY, LABEL, *TEXT_COLUMNS)]
# Filled and clipped tables list key and label, then the numeric columns, then the texts.
FILLED_ORDER = [KEY, LABEL, *WIDE_NUMERIC, *TEXT_COLUMNS]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet below the shared folder and read back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the plan
    only once (an eager checkpoint of an uncached frame runs it twice), and
    later passes read only the columns they use.
    """
    spark = df.sparkSession
    path = work_dir(spark, "checkpoints", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_wide(spark: SparkSession, root: str) -> DataFrame:
    return checkpointed(wide_table(spark, root))


# -- single steps on the wide table ----------------------------------------------


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    w = stored_wide(spark, root)
    return MedianImputer(WIDE_NUMERIC).fit(w).transform(w).select(*FILLED_ORDER)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    w = stored_wide(spark, root)
    return ModeImputer(list(TEXT_COLUMNS)).fit(w).transform(w).select(KEY, *TEXT_COLUMNS)


def encode_contract_type(spark: SparkSession, root: str) -> DataFrame:
    a = raw(spark, root, "application_train")
    return a.select(KEY, encode_values("name_contract_type", CONTRACT_TYPE_CODES).alias("name_contract_type"))


def encode_gender(spark: SparkSession, root: str) -> DataFrame:
    a = raw(spark, root, "application_train")
    return a.select(KEY, encode_values("code_gender", GENDER_CODES).alias("code_gender"))


def one_hot_occupation(spark: SparkSession, root: str) -> DataFrame:
    a = raw(spark, root, "application_train").select(KEY, "occupation_type")
    model = LevelIndicators("occupation_type", "occupation").fit(a)
    levels = spark.createDataFrame(model.indicator_columns, "column_name string, level string")
    store_for(spark, root).write("occupation_levels", levels)
    return model.transform(a)


def occupation_levels(spark: SparkSession, root: str) -> DataFrame:
    """Which occupation text each indicator column of the last one-hot encoding stands for."""
    return store_for(spark, root).read("occupation_levels")


def clean_applicants(spark: SparkSession, root: str) -> DataFrame:
    w = stored_wide(spark, root)
    return FT.clean_pipeline(WIDE_NUMERIC).fit(w).transform(w)


def winsorize_iqr(spark: SparkSession, root: str) -> DataFrame:
    w = stored_wide(spark, root)
    return IqrClipper(WIDE_NUMERIC).fit(w).transform(w).select(*FILLED_ORDER)


def _engineered(spark: SparkSession, root: str) -> DataFrame:
    w = stored_wide(spark, root)
    cleaned = checkpointed(FT.clean_pipeline(WIDE_NUMERIC).fit(w).transform(w))
    return FT.engineer_pipeline().fit(cleaned).transform(cleaned)


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    return _engineered(spark, root)


def cardinality_roles(spark: SparkSession, root: str) -> DataFrame:
    e = checkpointed(_engineered(spark, root))
    return FT.cardinality_roles(e, [c for c in e.columns if c not in (KEY, LABEL)])


def standardize_continuous(spark: SparkSession, root: str) -> DataFrame:
    e = checkpointed(_engineered(spark, root))
    feats = [c for c in e.columns if c not in (KEY, LABEL)]
    return FT.ContinuousStandardizer(feats).fit(e).transform(e)


def nullify_non_finite(spark: SparkSession, root: str) -> DataFrame:
    a = raw(spark, root, "application_train")
    return a.select(KEY, finite_or_null(float_ratio("amt_credit", "amt_income_total")).alias("credit_income_ratio"))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    return FT.ratio_features(wide_table(spark, root))


def risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return FT.risk_flags(wide_table(spark, root))


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide table aligned to the full model feature list (ratios and flags absent, so 0)."""
    w = wide_table(spark, root)
    features = [c for c in WIDE_COLUMNS if c not in (KEY, LABEL)] + list(RATIOS) + list(FLAGS)
    zeros = {**{r: "double" for r in RATIOS}, **{f: "int" for f in FLAGS}}
    return FT.align_features(w, features, zero_types=zeros)


# -- splits and samples -----------------------------------------------------------


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    a = raw(spark, root, "application_train").select(KEY, LABEL)
    return SM.stratified_split(a, KEY, LABEL, 0.2, 42)


def sample_n(spark: SparkSession, root: str) -> DataFrame:
    return SM.sample_n(raw(spark, root, "application_train"), 2000, KEY, 42)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return SM.preview_rows(raw(spark, root, "application_train"), 5, KEY)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.operators.models import class_weights as _weights

    return _weights(raw(spark, root, "application_train"), LABEL)


# -- model features -------------------------------------------------------------------


def split_features(wide: DataFrame, seed: int = 42, fraction: float = 0.2, relative_error: float | None = None):
    """Split the wide table and build each part's features.

    Each part is cleaned and engineered with statistics from its own rows;
    the occupation indicators are those of the training part. Returns
    ``(features, train_model)``: one frame with ``split`` after the key, and
    the feature pipeline fitted on the training part (for scoring new rows).
    """
    split = SM.stratified_split(wide.select(KEY, LABEL), KEY, LABEL, fraction, seed).select(KEY, "split")
    tagged = checkpointed(wide.join(split, KEY))
    leading = [KEY, "split", LABEL]
    cols = [*leading, *WIDE_NUMERIC, *TEXT_COLUMNS]
    train = tagged.where(F.col("split") == "train").select(*cols)
    valid = tagged.where(F.col("split") == "validation").select(*cols)
    train_model = FT.feature_pipeline(WIDE_NUMERIC, leading, None, relative_error).fit(train)
    levels = FT.fitted_levels(train_model)
    valid_model = FT.feature_pipeline(WIDE_NUMERIC, leading, levels, relative_error).fit(valid)
    features = train_model.transform(train).unionByName(valid_model.transform(valid))
    return features, train_model


def prepare_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Model feature rows with split and label (train and validation featured apart).

    The training and validation features and their label sets are also
    stored as tables and exported as headed CSV folders, keyed by sk_id_curr.
    """
    features, _ = split_features(stored_wide(spark, root))
    features = checkpointed(features)
    write_model_splits(spark, root, features)
    return features


def write_model_splits(spark: SparkSession, root: str, features: DataFrame) -> dict[str, DataFrame]:
    """Stores ``{train,validation}_{features,labels}`` and exports each as CSV; returns the stored tables."""
    store = store_for(spark, root)
    feats = feature_columns(features)
    stored = {}
    for part in ("train", "validation"):
        rows = features.where(F.col("split") == part)
        for kind, cols in (("features", [KEY, *feats]), ("labels", [KEY, LABEL])):
            name = f"{part}_{kind}"
            stored[name] = store.write(name, rows.select(*cols))
            folder = work_dir(spark, "exports", source_key(root), f"{name}-{store.current_version(name)}")
            write_csv(stored[name], folder)
    return stored


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in (KEY, LABEL, "split")]

"""Streaming jobs: rollups kept current while history rows arrive, and scoring of arriving applicants.

Each job runs its stream over everything available now and returns the
resulting table. Checkpoints and outputs live below the session's shared
folder in a subfolder named after the input root, so running a job again
resumes the same stream: files already processed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import models as ML
from riskframe.operators import rollups as R
from riskframe.operators.features import align_features
from riskframe.operators.rollups import KEY
from riskframe.plans.data import raw_tables, store_for
from riskframe.plans.models import chosen_model
from riskframe.session import source_key, work_dir
from riskframe.sources.raw import default_locations, find_source
from riskframe.streaming import rollups as S


def _stream_dir(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "streams", source_key(root), name)


def installment_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    source = find_source(spark, "installments_payments", default_locations(root))
    store = store_for(spark, root)
    S.installment_rollup_stream(spark, source, store, _stream_dir(spark, root, "installment_rollup")).awaitTermination()
    return store.read("agg_installments_payments")


def bureau_balance_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    source = find_source(spark, "bureau_balance", default_locations(root))
    store = store_for(spark, root)
    S.bureau_balance_rollup_stream(spark, source, store, _stream_dir(spark, root, "bureau_status_rollup")).awaitTermination()
    return store.read("agg_bureau_balance")


SCORE_SCHEMA = "sk_id_curr long, probability double, decision int"


def applicant_scorer(spark: SparkSession, root: str):
    """A function scoring a frame of new applicants with the saved model, loaded once here.

    The history rollups are computed once from the history tables as they
    stand and stored, so each micro-batch only joins its applicants to them.
    """
    model, feats, pipe, _ = chosen_model(spark, root)
    store = store_for(spark, root)
    stored = R.history_rollups(raw_tables(spark, root), store.write)

    def score_batch(batch: DataFrame) -> DataFrame:
        wide = R.applicant_wide_table(
            R.application_features(batch),
            stored["agg_bureau"],
            stored["agg_previous_application"],
            stored["agg_pos_cash_balance"],
            stored["agg_installments_payments"],
            stored["agg_credit_card_balance"],
        )
        rows = align_features(pipe.transform(wide.withColumn("split", F.lit("score"))), feats)
        return ML.score(model, rows, [KEY], 0.15)

    return score_batch


def score_applicants_stream(spark: SparkSession, root: str) -> DataFrame:
    source = find_source(spark, "application_test", default_locations(root))
    output = S.BatchParts(spark, _stream_dir(spark, root, "applicant_scores"))
    scorer = applicant_scorer(spark, root)
    S.score_applicants_stream(spark, source, scorer, output, _stream_dir(spark, root, "applicant_scores_checkpoint")
                              ).awaitTermination()
    return output.read(SCORE_SCHEMA)

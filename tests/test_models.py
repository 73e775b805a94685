"""Saved-model laws: reload scores equal, batch and stream scoring agree, no applicant dropped."""

from __future__ import annotations

from frames import rows_of

from riskframe.plans import data, models, streams


def test_batch_and_stream_scoring_agree(spark, sf001):
    batch = models.score_applicants(spark, sf001)
    stream = streams.score_applicants_stream(spark, sf001)
    n = data.raw(spark, sf001, "application_test").count()
    assert batch.count() == n and batch.select("sk_id_curr").distinct().count() == n
    assert rows_of(batch, 12) == rows_of(stream, 12)
    again = models.score_applicants(spark, sf001).repartition(3)
    assert rows_of(again, 12) == rows_of(batch, 12)
    assert batch.where("probability < 0 OR probability > 1").count() == 0


def test_reloaded_model_scores_equal(spark, sf001):
    out = models.model_save_reload(spark, sf001)
    assert out.count() > 0
    assert out.where("probability_before <> probability_after").count() == 0

"""Many classes and levels, very large counts, columns without values, and interrupted stream parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators.cleaning import LevelIndicators, MedianImputer
from riskframe.operators.metrics import ranking_metrics, roc_auc
from riskframe.operators.sampling import stratified_split
from riskframe.session import source_key
from riskframe.streaming import rollups


def test_every_level_gets_a_column(spark):
    rows = spark.range(1001).select("id", F.format_string("level %04d", "id").alias("job"))
    model = LevelIndicators("job", "job").fit(rows)
    assert len(model.levels) == 1001 and len(model.indicator_columns) == 1000


def test_split_of_many_classes(spark):
    rows = spark.range(10_010).select(F.col("id").alias("sk_id_curr"), (F.col("id") % 1001).alias("target"))
    counts = stratified_split(rows).where("split = 'validation'").groupBy("target").count()
    assert counts.where("count = 2").count() == 1001 and counts.count() == 1001


def test_area_of_billions_of_rows(spark):
    big = 4_000_000_000
    table = spark.createDataFrame([("m", big, 0, big, 0, big, big), ("m", 0, big, big, big, big, big)],
                                  "model string, n_pos long, n_neg long, tp long, fp long, P long, N long")
    assert roc_auc(table).first()["auc_roc"] == ranking_metrics(table).first()["auc_roc"] == 1.0


def test_column_without_values_can_be_filled(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, None)], "a double, b double")
    filled = MedianImputer(["a", "b"], otherwise=0.0).fit(rows).transform(rows)
    assert [tuple(r) for r in filled.collect()] == [(0.0, 1.0), (0.0, 1.0)]


def test_part_interrupted_before_its_marker_is_written_again(spark, tmp_path, monkeypatch):
    parts, real = rollups.BatchParts(spark, str(tmp_path / "parts")), rollups._fs

    def stop_at_marker(session, path):
        if "/_committed/" in path:
            raise InterruptedError
        return real(session, path)

    monkeypatch.setattr(rollups, "_fs", stop_at_marker)
    with pytest.raises(InterruptedError):
        parts.append(spark.range(3), 0)
    monkeypatch.setattr(rollups, "_fs", real)
    assert parts.read("id long").count() == 0
    parts.append(spark.range(3), 0)
    assert parts.read("id long").count() == 3


def test_remote_folders_have_one_name_everywhere(monkeypatch, tmp_path):
    name = source_key("hdfs://store/loans/")
    monkeypatch.chdir(tmp_path)
    assert source_key("hdfs://store/loans") == name

"""Streamed rollups equal the batch rollups after a stop and restart."""

from __future__ import annotations

import tempfile

from frames import rows_of
from pyspark.sql import functions as F

from riskframe.operators import rollups as R
from riskframe.plans.data import raw
from riskframe.sources.tables import TableStore
from riskframe.streaming import rollups as S


def _write_parts(df, folder, n_parts, start=0):
    for i in range(n_parts):
        df.where(F.abs(F.hash("*")) % n_parts == i).write.parquet(f"{folder}/part-{start + i:03d}.parquet")


def test_installment_stream_survives_restart(spark, odd):
    rows = raw(spark, odd, "installments_payments")
    work = tempfile.mkdtemp(prefix="riskframe-stream-test-")
    incoming = f"{work}/incoming"
    store = TableStore(spark, f"{work}/tables")
    checkpoint = f"{work}/checkpoint"
    _write_parts(rows, incoming, 2)
    S.installment_rollup_stream(spark, incoming, store, checkpoint, files_per_batch=1).awaitTermination()
    # The same rows arrive once more in later files: repeated rows count each time.
    _write_parts(rows, incoming, 3, start=10)
    S.installment_rollup_stream(spark, incoming, store, checkpoint, files_per_batch=1).awaitTermination()
    want = R.installment_rollup(rows.unionAll(rows))
    assert rows_of(store.read("agg_installments_payments")) == rows_of(want)


def test_bureau_balance_stream_matches_batch(spark, odd):
    rows = raw(spark, odd, "bureau_balance")
    work = tempfile.mkdtemp(prefix="riskframe-stream-test-")
    store = TableStore(spark, f"{work}/tables")
    _write_parts(rows, f"{work}/incoming", 4)
    S.bureau_balance_rollup_stream(spark, f"{work}/incoming", store, f"{work}/cp", files_per_batch=2).awaitTermination()
    assert rows_of(store.read("agg_bureau_balance")) == rows_of(R.bureau_status_rollup(rows))


def test_batch_parts_skip_replayed_batches(spark):
    work = tempfile.mkdtemp(prefix="riskframe-stream-test-")
    parts = S.BatchParts(spark, f"{work}/out")
    batch = spark.createDataFrame([(1, 0.5, 1)], "sk_id_curr long, probability double, decision int")
    parts.append(batch, 0)
    parts.append(batch, 0)
    parts.append(batch, 1)
    assert parts.read("sk_id_curr long, probability double, decision int").count() == 2

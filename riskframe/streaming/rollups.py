"""Structured Streaming versions of the history rollups and of applicant scoring.

Each stream reads a folder (or file pattern) of Parquet files as they are
appended, with the table's declared schema. Progress lives in a checkpoint
folder, so a stopped stream restarts where it left off: Spark replays at
most the one batch that was not committed, and every sink below is
idempotent per batch id, so nothing is lost or counted twice.

The rollups keep their running aggregates in Spark's state store, keyed by
the rollup key (so state is spread over the shuffle partitions); every
micro-batch replaces the stored rollup table with the complete current
result. Scoring keeps one state entry per applicant key to score each
applicant once, and appends each batch's scores to an output folder as one
committed part per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators import rollups as R
from riskframe.sources.raw import _fs, list_names
from riskframe.sources.schemas import RAW_SCHEMAS
from riskframe.sources.tables import TableStore


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends to ``path`` (Parquet files of table ``name``) as a stream with the declared schema.

    ``path`` is a folder that receives files, directly or in subfolders (as
    Spark writers leave them); a single file is streamed as its folder
    filtered to that file's name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.option("recursiveFileLookup", True).parquet(path)


def _rollup_query(rollup: DataFrame, store: TableStore, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(table, batch)

    writer = (
        rollup.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def installment_rollup_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keeps ``agg_installments_payments`` equal to the batch rollup of all rows seen so far."""
    rows = read_stream(spark, source, "installments_payments", files_per_batch)
    return _rollup_query(R.installment_rollup(rows), store, "agg_installments_payments", checkpoint, available_now)


def bureau_balance_rollup_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keeps ``agg_bureau_balance`` equal to the batch status rollup of all rows seen so far."""
    rows = read_stream(spark, source, "bureau_balance", files_per_batch)
    return _rollup_query(R.bureau_status_rollup(rows), store, "agg_bureau_balance", checkpoint, available_now)


class BatchParts:
    """An output folder written one committed part per micro-batch id.

    A part is visible once its commit marker exists; a replayed batch whose
    part is committed is skipped, so replays never duplicate rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[str]:
        return sorted(list_names(self.spark, f"{self.root}/_committed"))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:012d}"
        if part in self.committed():
            return
        # A part left by a failed attempt has no marker; write a fresh attempt folder beside it.
        attempt = f"{part}/attempt={len(list_names(self.spark, f'{self.root}/{part}')):04d}"
        batch.write.mode("errorifexists").parquet(f"{self.root}/{attempt}")
        # The marker comes last: once a part counts as committed, its attempt is known.
        fs, pointer = _fs(self.spark, f"{self.root}/_attempts/{part}/{attempt.split('/')[-1]}")
        fs.create(pointer, False).close()
        fs, marker = _fs(self.spark, f"{self.root}/_committed/{part}")
        fs.create(marker, False).close()

    def read(self, schema: str) -> DataFrame:
        paths = []
        for part in self.committed():
            attempts = sorted(list_names(self.spark, f"{self.root}/_attempts/{part}"))
            paths.append(f"{self.root}/{part}/{attempts[-1]}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def score_applicants_stream(spark: SparkSession, source: str, score_batch, output: BatchParts, checkpoint: str,
                            key: str = "sk_id_curr", files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Scores each arriving applicant once with ``score_batch`` (a function of a batch frame).

    ``score_batch`` holds the model, loaded once before the stream starts;
    each micro-batch's scores are appended to ``output``.
    """
    rows = read_stream(spark, source, "application_test", files_per_batch).dropDuplicates([key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        output.append(score_batch(batch), batch_id)

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


__all__ = [
    "read_stream",
    "installment_rollup_stream",
    "bureau_balance_rollup_stream",
    "score_applicants_stream",
    "BatchParts",
]

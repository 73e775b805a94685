"""Token files: a corpus's ids in byte-aligned variable-length coding, readable with numpy table lookups.

Ids are replaced by their frequency ranks, so common tokens take one byte. A rank is stored in one to four little-endian
bytes; the lengths (two bits each, four to a control byte) stand apart from the data, so a reader gets every value's
place from a 256-row table and a running sum, without a loop over ids.

The files are Parquet, so any store that Spark writes to can hold them. Folder ``blocks`` has one row per run of
consecutive documents (``document_ids`` and ``sizes`` as little-endian 64-bit numbers, ``control``, ``data``), each with
its ``part`` and ``number`` in ascending order of doc_id. Folder ``vocabulary`` has one row, the id of every rank.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, source, stored, tokenizer_file
from riskframe.llm.tokens import encoder
from riskframe.session import work_dir

BLOCK_TOKENS = 1 << 19
_BLOCK = "part int, number int, first_id long, last_id long, n_tokens long, document_ids binary, sizes binary"
# The four value lengths that each control byte holds, lowest bits first.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_values`` stored."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    stored_bytes = np.frombuffer(data + b"\0\0\0", np.uint8)
    first = np.cumsum(lengths) - lengths
    values = stored_bytes[first].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        if len(longer):
            values[longer] |= stored_bytes[first[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _ascending(docs: DataFrame) -> DataFrame:
    """``docs`` with every partition sorted by doc_id and no two partitions overlapping; moved only if they do."""
    per_part = docs.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count_if(F.col("doc_id").isNull()).alias("nulls"))
    before = Window.orderBy("low", "high")  # one row per partition
    overlaps = per_part.withColumn("last", F.lag("high").over(before)).where("last >= low OR nulls > 0").limit(1)
    if overlaps.count():
        docs = docs.repartitionByRange("doc_id")
    return docs.sortWithinPartitions("doc_id", "text")


def _blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Runs of documents with their raw ids; each partition's last row holds its token counts instead."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        counts = np.zeros(max(text_encoder.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        names = ["part", "number", "first_id", "last_id", "n_tokens", "document_ids", "sizes", "ids", "counts"]

        def row(*values: object) -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 3, *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        def block() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            counts[:] += np.bincount(ids, minlength=len(counts))
            known = [d for d in doc_ids if d is not None]
            keys = np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes()
            return row(part, number, min(known, default=None), max(known, default=None), len(ids), keys,
                       np.array([len(r) for r in runs], "<i8").tobytes(), ids.astype("<u4" if ids.itemsize > 2 else "<u2").tobytes(), None)

        runs: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = text_encoder.encode(text.as_py())
                runs.append(np.append(found, found.dtype.type(end_id)))
                doc_ids.append(doc_id)
                held += len(runs[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    runs, doc_ids, held, number = [], [], 0, number + 1
        if runs:
            yield block()
        if counts.any():
            yield row(part, -1, None, None, 0, None, None, None, counts.astype("<i8").tobytes())

    slim = docs.select("doc_id", F.col("text").cast("binary"))
    return map_arrow(slim, encode, f"{_BLOCK}, ids binary, counts binary")


NO_ID = -(1 << 63)  # stands for a NULL doc_id in the files


def _by_frequency(rows: DataFrame) -> np.ndarray:
    """Token ids, the most frequent first; ties by id. At most one row per vocabulary entry reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                counts = np.frombuffer(value.as_py(), "<i8")
                total = counts.copy() if total is None else total + counts
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["id", "tokens"])

    found = map_arrow(rows.where("counts IS NOT NULL").select("counts"), add, "id long, tokens long")
    total = found.groupBy("id").agg(F.sum("tokens").alias("tokens")).toPandas()
    return total.sort_values(["tokens", "id"], ascending=[False, True])["id"].to_numpy()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of doc_id.

    A NULL text is empty. Rows with equal doc_id follow each other in order of their texts, a NULL doc_id comes first.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = stored(_blocks(_ascending(slim), tokenizer, end_id), "token-ids")
    ids = _by_frequency(rows)
    ranks = np.zeros(len(ids), "<u4")
    ranks[ids] = np.arange(len(ids))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one, raw, tokens = batch.slice(k, 1), batch.column("ids")[k].as_py(), batch.column("n_tokens")[k].as_py()
                control, data = pack_values(ranks[np.frombuffer(raw, f"<u{len(raw) // tokens}")])
                columns = [*one.columns[:7], pa.array([control], pa.binary()), pa.array([data], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*one.schema.names[:7], "control", "data"])

    map_arrow(rows.where("number >= 0").drop("counts"), shrink, f"{_BLOCK}, control binary, data binary").write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(ids.astype("<u4").tobytes()),)], "ids binary").write.parquet(f"{path}/vocabulary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: doc_id, start (ids before it), n_tokens (with its end id) and ids_crc32."""
    ids = np.frombuffer(spark.read.parquet(f"{path}/vocabulary").first()[0], "<u4")  # one entry per token id
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.min("first_id").alias("low"), F.count_if(F.col("first_id").isNull()).alias("nulls"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy(F.col("low").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "number", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("start")).join(parts, "part")
    places = stored(places.select("part", "number", (F.col("start") + F.col("part_start")).alias("start")), "token-places")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (row for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
                values = ids[unpack_values(r["control"], r["data"], r["n_tokens"])]
                keys, sizes = np.frombuffer(r["document_ids"], "<i8"), np.frombuffer(r["sizes"], "<i8")
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(values[b - n : b].tobytes()) for b, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_ID), pa.array(ends - sizes + r["start"]), pa.array(sizes), pa.array(checks, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = blocks.select("part", "number", "n_tokens", "document_ids", "sizes", "control", "data").join(places, ["part", "number"])
    return map_arrow(rows, expand, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files in the shared folder and returns what a reader finds in them."""
    path = work_dir(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(source(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)

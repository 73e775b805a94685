"""Mixture-controlled packing of tokenized documents into fixed-size training sequences.

Every source is a queue of tokens. Deficit round-robin grants each queue its target share of every sequence and carries
the fraction of a token it could not serve on to the next one. Because documents may be cut anywhere, the carried
deficit after ``j`` sequences has a closed form (a difference of rounded cumulative shares), so any task can tell where
the tokens of its documents go from their places in the queues alone: nothing is scheduled in sequence, and deficits
carry over between partitions for free.

A queue that is used up leaves the mixture and the others go on in their proportions; what remains of all queues at the
end (less than a sequence each) is packed back to back. Only the very last sequence can be short.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, source, stored, tokenizer_file
from riskframe.llm.tokens import encoder

SEQUENCE_TOKENS = 4096


@dataclass
class _Phase:
    """A run of sequences with one mixture; ``low`` and ``high`` are each queue's cumulative weights."""

    first: int
    begins: list[int]
    low: list[int]
    high: list[int]
    total: int


class Schedule:
    """Where the tokens of each queue go. ``totals``: tokens per queue; ``weights``: positive target proportions."""

    def __init__(self, totals: list[int], weights: list[int], size: int = SEQUENCE_TOKENS) -> None:
        self.size, self.phases = size, []
        taken, sequences = [0] * len(totals), 0
        active = [k for k, n in enumerate(totals) if n]
        while active:
            total = sum(weights[k] for k in active)
            left = {k: totals[k] - taken[k] for k in active}
            length = min(left[k] * total // weights[k] for k in active) // size
            if length:
                high, low, run = [0] * len(totals), [0] * len(totals), 0
                for k in active:
                    low[k], high[k] = run, (run := run + weights[k])
                phase = _Phase(sequences, list(taken), [x * size for x in low], [x * size for x in high], total)
                self.phases.append(phase)
                for k in active:
                    taken[k] += self._served(phase, k, length)
                sequences += length
            active = [k for k in active if (totals[k] - taken[k]) * total // weights[k] >= size]
        self.rest, self.rest_at, at = taken, [], sequences * size
        for k, n in enumerate(totals):
            self.rest_at.append(at)
            at += n - taken[k]
        self.begins = [[p.begins[k] for p in self.phases] for k in range(len(totals))]

    @staticmethod
    def _served(phase: _Phase, queue: int, sequences: int) -> int:
        """Tokens that the queue has given to the phase's first sequences."""
        return sequences * phase.high[queue] // phase.total - sequences * phase.low[queue] // phase.total

    def pieces(self, queue: int, at: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        """(start in the run, length, sequence, offset there) for ``count`` tokens at place ``at`` of a queue."""
        place, end = at, at + count
        while place < end:
            if place >= self.rest[queue]:
                sequence, offset = divmod(self.rest_at[queue] + place - self.rest[queue], self.size)
                length = min(end - place, self.size - offset)
            else:
                phase = self.phases[bisect_right(self.begins[queue], place) - 1]
                past = place - phase.begins[queue]
                j = past * phase.total // (phase.high[queue] - phase.low[queue])
                while self._served(phase, queue, j) > past:
                    j -= 1
                while (served := self._served(phase, queue, j + 1)) <= past:
                    j += 1
                before = (j + 1) * phase.low[queue] // phase.total - j * phase.low[queue] // phase.total
                offset = before + past - self._served(phase, queue, j)
                length, sequence = min(end - place, served - past), phase.first + j
            yield place - at, length, sequence, offset
            place += length


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, source, ids (little-endian), width (bytes per id), n_tokens, block and the source's tokens before it there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, block, before = encoder(tokenizer).encode, TaskContext.get().partitionId(), {}
        for batch in batches:
            doc_ids, sources, texts = (batch.column(k) for k in range(3))
            for a in range(0, len(batch), 500):
                ids, sizes, places = [], [], []
                for text, name in zip(texts[a : a + 500], sources[a : a + 500].to_pylist()):
                    found = encode_text(text.as_py())
                    ids.append(np.append(found, found.dtype.type(end_id)).tobytes())
                    sizes.append(len(found) + 1)
                    places.append(before.get(name, 0))
                    before[name] = places[-1] + sizes[-1]
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[a : a + 500], sources[a : a + 500], pa.array(ids, pa.binary()), pa.array([found.itemsize] * n, pa.int32()),
                     pa.array(sizes, pa.int64()), pa.array([block] * n, pa.int32()), pa.array(places, pa.int64())],
                    names=["doc_id", "source", "ids", "width", "n_tokens", "block", "before"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("binary"))
    return map_arrow(slim, encode, "doc_id long, source string, ids binary, width int, n_tokens long, block int, before long")


def _shares(totals: dict[str | None, int], weights: dict[str, float]) -> list[int]:
    """The weight of every source as a whole number."""
    named = {s: max(1, round(weights[s] * 1_000_000)) for s in totals if s in weights}
    tokens, weight = sum(totals[s] for s in named), sum(named.values())
    return [named.get(s) or (max(1, n * weight // tokens) if named else n) for s, n in totals.items()]


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    size: int = SEQUENCE_TOKENS,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Pack every document (doc_id, source, text) into sequences of ``size`` tokens, one row per piece of a document.

    ``weights`` maps sources to target token proportions; by default each source's share of all tokens, so that every
    sequence mirrors the corpus. A source that ``weights`` leaves out gets as much for each of its tokens as the named
    ones do together. Documents without a source are a source of their own. One whose share is below a token gets a
    token in some of the sequences. The driver and every task hold a few numbers per source.

    A NULL text is empty: its piece is the end id alone. Repeated rows are packed each on its own. An empty table gives
    no rows.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source.
    """
    rows = stored(tokenized(docs, tokenizer, end_id), "packing-ids")
    blocks = stored(rows.groupBy("block", "source").agg(F.sum("n_tokens").alias("tokens")), "packing-blocks")
    totals = {r.source: r.tokens for r in blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()}
    schedule = Schedule(list(totals.values()), _shares(totals, weights or {}), size)
    queues = docs.sparkSession.createDataFrame([(name, k) for k, name in enumerate(totals)], "s string, queue int")

    # Places in a source's queue: blocks follow each other.
    order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("queue_place", F.coalesce(F.sum("tokens").over(order), F.lit(0))).join(queues, F.col("source").eqNullSafe(F.col("s")))
    placed = stored(placed.select(F.col("block").alias("b"), "s", "queue", "queue_place"), "packing-places")
    joined = rows.join(placed, (F.col("block") == F.col("b")) & F.col("source").eqNullSafe(F.col("s")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                out: list[tuple] = []
                for r in batch.slice(a, 1000).to_pylist():
                    ids = np.frombuffer(r["ids"], f"<u{r['width']}").astype("<u4")
                    for start, length, sequence, offset in schedule.pieces(r["queue"], r["place"], len(ids)):
                        check = zlib.crc32(ids[start : start + length].tobytes())
                        out.append((r["doc_id"], start, length, check, len(ids), sequence, offset, r["source"]))
                kinds = [pa.int64()] * 7 + [pa.string()]
                columns = [pa.array(x, k) for x, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    places = joined.select("doc_id", "source", "ids", "width", "queue", (F.col("queue_place") + F.col("before")).alias("place"))
    return map_arrow(places, cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens that mirror the corpus's mixture of sources."""
    return pack(source(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))

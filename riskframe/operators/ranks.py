"""Exact quantiles of many columns at once, without bringing a column's values together.

A double's bits, read as an ordered integer, are cut into three parts. The first pass counts the values per leading part;
the totals tell which bucket holds each wanted rank, and only values in those buckets are counted by the next part. A
bucket that holds one distinct value needs no further pass. Tasks count many rows at a time, so the shuffle carries far fewer
bucket totals than there are values, and the driver sees those of the wanted buckets only.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHIFTS = (42, 21, 0)  # bits still unread after each pass
CELLS = 1 << 22  # values that a task counts at a time, 32 MB


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Integers in the same order as the doubles; both zeros are one value and NaN is the largest."""
    bits = (np.where(np.isnan(values), np.nan, values) + 0.0).view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits)


def values_of(bits: np.ndarray) -> np.ndarray:
    """The doubles that :func:`ordered_bits` made these integers of."""
    return np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits).view(np.float64)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``CELLS`` values."""
    held, cells = [], 0
    for batch in filter(len, batches):
        held.append(batch)
        cells += batch.num_columns * len(batch)
        if cells >= CELLS:
            yield pa.concat_batches(held)
            held, cells = [], 0
    if held:
        yield pa.concat_batches(held)


def _by_column(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The values of each column."""
    for k in range(batch.num_columns):
        yield k, batch.column(k).drop_null().to_numpy(zero_copy_only=False)


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The values (second column) of each group number (first column)."""
    batch = batch.filter(pa.compute.is_valid(batch.column(1)))
    groups, values = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
    order = np.argsort(groups, kind="stable")
    present, first = np.unique(groups[order], return_index=True)
    yield from zip(present.tolist(), np.split(values[order], first[1:]))


def _bucket_totals(rows: DataFrame, items, shift: int, wanted: dict[int, list[int]] | None) -> DataFrame:
    """(item, bucket, n, low, high) for every item and bucket; with ``wanted`` only inside these earlier buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            parts = []
            for k, values in items(batch):
                if wanted is not None and k not in wanted:
                    continue
                bits = np.sort(ordered_bits(values))
                if wanted is not None:
                    earlier = np.array(wanted[k], np.int64)
                    ends = np.searchsorted(bits, np.stack([earlier, earlier + 1]) << (shift + 21))
                    bits = np.concatenate([bits[first:end] for first, end in ends.T])
                if not len(bits):
                    continue
                buckets = bits >> shift
                last = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]), len(bits) - 1)
                first = np.append(0, last[:-1] + 1)
                parts.append((np.full(len(last), k, np.int32), buckets[last], last - first + 1, values_of(bits[first]), values_of(bits[last])))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["item", "bucket", "n", "low", "high"])

    counted = rows.mapInArrow(count, "item int, bucket long, n long, low double, high double")
    return counted.groupBy("item", "bucket").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _ranks(n: int, probs: Sequence[float]) -> list[tuple[float, int, int]]:
    positions = [(n - 1) * p for p in probs]
    return [(x, math.floor(x), math.ceil(x)) for x in positions]


def _tile_ends(n: int, tiles: Sequence[int]) -> list[tuple[float, int, int]]:
    """Ranks of the last value of each tile but the last; ``tiles`` holds their number."""
    ends = [-(-k * n // tiles[0]) - 1 for k in range(1, tiles[0])]
    return [(end, end, end) for end in ends]


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float] | None]:
    """``{column: [q(p) for p in probs]}`` with linear interpolation between ranks; None for a column without values.

    NULLs are ignored. ``df`` is read up to three times, so pass a stored table.
    """
    if not cols:
        return {}
    found = _select(df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)]), _by_column, probs)
    return {c: found.get(k) for k, c in enumerate(cols)}


def tile_boundaries(df: DataFrame, cols: Sequence[str], tiles: int) -> dict[str, list[float]]:
    """For each column with values, the last value of each of ``tiles`` equal parts in ascending order, but the last part.

    Like :func:`exact_quantiles`, but always values of the column, never between two.
    """
    if not cols:
        return {}
    found = _select(df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)]), _by_column, [tiles], _tile_ends)
    return {c: found[k] for k, c in enumerate(cols) if k in found}


def grouped_quantiles(df: DataFrame, group: str, value: str, groups: Sequence[str], probs: Sequence[float]) -> dict[str, list[float] | None]:
    """Like :func:`exact_quantiles` for one column in long form: quantiles of ``value`` for each of ``groups``."""
    number = F.array_position(F.lit(list(groups)), F.col(group)).cast("int") - 1
    found = _select(df.select(number.alias("item"), F.col(value).cast("double").alias("value")).where("item >= 0"), _by_group, probs)
    return {g: found.get(k) for k, g in enumerate(groups)}


def _select(rows: DataFrame, items, probs: Sequence[float], ranks_of=_ranks) -> dict[int, list[float]]:
    sizes: dict[int, int] = {}
    found: dict[tuple[int, int], float] = {}  # (column, rank) -> value
    open_ranks: dict[int, dict[int, tuple[int, int]]] = {}  # column -> rank -> (bucket, rank within it)
    wanted = None
    for shift in SHIFTS:
        totals = _bucket_totals(rows, items, shift, wanted)
        # A column's buckets of one pass are at most 2 ** 22, in practice thousands; the window adds them up in order.
        group = ["item"] if wanted is None else ["item", F.shiftright("bucket", 21)]
        before = F.sum("n").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("n")
        totals = totals.withColumn("before", before)
        if wanted is None:
            totals = totals.persist()
            sizes = {r["item"]: r["n"] for r in totals.groupBy("item").agg(F.sum("n").alias("n")).collect()}
            open_ranks = {k: {rank: (0, rank) for _, low, high in ranks_of(n, probs) for rank in (low, high)} for k, n in sizes.items()}
        targets = [(k, bucket, rank) for k, ranks in open_ranks.items() for bucket, rank in set(ranks.values())]
        aim = rows.sparkSession.createDataFrame(targets, "k int, earlier long, rank long")
        # One row per column and wanted rank: broadcast.
        same = F.col("item") == F.col("k")
        if wanted is not None:
            same &= F.shiftright("bucket", 21) == F.col("earlier")
        hits = totals.join(F.broadcast(aim), same & (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n")))
        hit = {(r["k"], r["earlier"], r["rank"]): r for r in hits.collect()}
        totals.unpersist()
        left: dict[int, dict[int, tuple[int, int]]] = {}
        for k, ranks in open_ranks.items():
            for rank, (bucket, inner) in ranks.items():
                r = hit[k, bucket, inner]
                if r["low"] == r["high"] or shift == 0:
                    found[k, rank] = r["low"]
                else:
                    left.setdefault(k, {})[rank] = (r["bucket"], inner - r["before"])
        open_ranks = left
        if not left:
            break
        wanted = {k: sorted({bucket for bucket, _ in ranks.values()}) for k, ranks in left.items()}
    out = {}
    for k, n in sizes.items():
        values = []
        for x, low, high in ranks_of(n, probs):
            a, b = found[k, low], found[k, high]
            values.append(a if a == b else (high - x) * a + (x - low) * b)
        out[k] = values
    return out

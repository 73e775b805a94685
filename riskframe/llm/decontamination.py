"""Benchmark decontamination: find test items that documents quote, exactly or nearly.

Every item is searched with windows of its own length; a text shorter than the item is one window. A window's weighted word shingles give a 64-bit SimHash; similar
shingle sets give fingerprints that differ in few bits. Fingerprints are indexed by eight blocks of eight bits: two that
differ in at most ``RADIUS`` bits differ in at most two bits in some block, so looking up each block with up to two bits
flipped finds every item within the radius. Candidates are verified by their exact weighted-shingle similarity.

Only windows with enough weight in shingles of the benchmark are fingerprinted: others can't reach the similarity.

An item with fewer words than a shingle has nothing to compare in part; it is found wherever a text has its exact words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import folded, map_arrow, slices, source, stored
from riskframe.llm.words import column_words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23  # bits; 8 blocks of which one differs in at most 23 // 8 = 2
ITEMS_AT_ONCE = 20_000
_SHIFTS = np.arange(64, dtype=np.uint64)
_FLIPS = np.array([0, *(1 << k for k in range(8)), *(1 << a | 1 << b for a, b in combinations(range(8), 2))], np.uint8)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of 64 bits of every hash."""
    return ((mix(hashes, 5)[:, None] >> _SHIFTS) & np.uint64(1)).astype(np.float64) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 1e-9).astype(np.uint64) << _SHIFTS).sum(1, dtype=np.uint64)


@dataclass
class Weights:
    """Shingle weights: the fewer of ``total`` items have a shingle, the more it tells.

    Only shingles of two or more items are listed, in ascending order; all others weigh as much as one of a single item.
    """

    total: int
    shared: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        counts = np.ones(len(hashes))
        if len(self.shared):
            at = np.minimum(np.searchsorted(self.shared, hashes), len(self.shared) - 1)
            counts = np.where(self.shared[at] == hashes, self.counts[at], 1)
        return np.log1p(self.total / counts)


def _item_words(items: list[tuple[int, bytes]]) -> Iterator[np.ndarray]:
    return (words for words, _, _ in column_words(pa.array([text for _, text in items], pa.binary())))


def _item_shingles(texts: pa.Array) -> list[np.ndarray]:
    """The shingles of every item; one of fewer than five words has none."""
    return [shingles(w, SHINGLE_WORDS) if len(w) >= SHINGLE_WORDS else w[:0] for w, _, _ in column_words(texts)]


def shingle_weights(items: DataFrame) -> Weights:
    """Weights over all ``items`` (text in UTF-8 bytes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [np.unique(g) for g in _item_shingles(part.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["shingle"])

    counts = map_arrow(items.select("text"), read, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    hashes = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Weights(items.count(), hashes[order], counts.column("n").to_numpy()[order])


@dataclass
class _Items:
    """Items of one length in words, and their block index: index[b, byte] tells which items may match."""

    ids: list[int]
    shingles: list[np.ndarray]
    least_weight: float
    fingerprints: np.ndarray
    index: np.ndarray


class Benchmark:
    """A block of benchmark items, ready to be searched for in texts; ``weights`` are those of the whole benchmark."""

    def __init__(self, items: list[tuple[int, bytes]], weights: Weights, similarity: float = SIMILARITY) -> None:
        self.similarity = similarity
        grams = _item_shingles(pa.array([text for _, text in items], pa.binary()))
        self.known = np.unique(np.concatenate(grams))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.known >> np.uint64(42)] = True
        by_size: dict[int, list[int]] = {}
        for k, g in enumerate(grams):
            if len(g):
                by_size.setdefault(len(g), []).append(k)
        self.short: dict[int, dict[int, list[int]]] = {}  # words of an item, their hash, ids
        for item_id, words in zip((i for i, _ in items), _item_words(items)):
            if 0 < len(words) < SHINGLE_WORDS:
                same = self.short.setdefault(len(words), {})
                same.setdefault(int(shingles(words, len(words))[0]), []).append(item_id)
        self.sizes = {size: self._index([(items[k][0], grams[k]) for k in ks], weights) for size, ks in sorted(by_size.items())}

    @staticmethod
    def _index(items: list[tuple[int, np.ndarray]], weights: Weights) -> _Items:
        prints = _fingerprints(np.stack([weights.of(g) @ _signs(g) for _, g in items]))
        index = np.zeros((8, 256, len(items)), bool)
        for block in range(8):
            values = (prints >> np.uint64(8 * block)).astype(np.uint8)
            index[block, (values[:, None] ^ _FLIPS).ravel(), np.repeat(np.arange(len(items)), len(_FLIPS))] = True
        least = min(weights.of(np.unique(g)).sum() for _, g in items)
        return _Items([i for i, _ in items], [np.unique(g) for _, g in items], least, prints, index)

    @staticmethod
    def _similarity(a: np.ndarray, b: np.ndarray, weights: Weights) -> float:
        both = weights.of(np.intersect1d(a, b, assume_unique=True)).sum()
        return float(both / (weights.of(a).sum() + weights.of(b).sum() - both))

    def search(self, words: np.ndarray, weights: Weights) -> Iterator[tuple[int, int, int, float]]:
        """(item id, first word, words, similarity) of the best window for every item that the text quotes."""
        for size, short in self.short.items():
            runs, places = np.unique(shingles(words, size), return_index=True) if len(words) >= size else (words[:0], [])
            for k in np.flatnonzero(np.isin(runs, np.array(list(short), np.uint64))):
                yield from ((item, int(places[k]), size, 1.0) for item in short[int(runs[k])])
        grams = shingles(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else words[:0]
        near = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        near = near[self.known[np.minimum(np.searchsorted(self.known, grams[near]), len(self.known) - 1)] == grams[near]]
        if not len(near):
            return
        gained = np.zeros(len(grams) + 1)
        gained[near + 1] = weights.of(grams[near])
        gained = np.cumsum(gained)
        for length, items in self.sizes.items():
            least = self.similarity * items.least_weight - 1e-9
            if gained[-1] < least:
                continue
            size = min(length, len(grams))
            starts = np.flatnonzero(gained[size:] - gained[:-size] >= least)
            best: dict[int, tuple[float, int]] = {}
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1) if len(starts) else ():
                for a in range(0, len(run), 4096):
                    part = run[a : a + 4096]
                    low, high = int(part[0]), int(part[-1]) + size
                    sums = np.zeros((high - low + 1, 64))
                    np.cumsum(weights.of(grams[low:high])[:, None] * _signs(grams[low:high]), axis=0, out=sums[1:])
                    prints = _fingerprints(sums[part - low + size] - sums[part - low])
                    maybe = np.zeros((len(part), len(items.ids)), bool)
                    for block in range(8):
                        maybe |= items.index[block, (prints >> np.uint64(8 * block)).astype(np.uint8)]
                    window, item = np.nonzero(maybe)
                    close = np.bitwise_count(prints[window] ^ items.fingerprints[item]) <= RADIUS
                    for w, k in zip(part[window[close]].tolist(), item[close].tolist()):
                        found = self._similarity(np.unique(grams[w : w + size]), items.shingles[k], weights)
                        if found >= self.similarity and found > best.get(k, (0.0, 0))[0]:
                            best[k] = (found, w)
            for k, (found, w) in sorted(best.items()):
                yield items.ids[k], w, size + SHINGLE_WORDS - 1, found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each pair of a document and a benchmark item that it quotes, with the most similar passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; extra columns are ignored. NULL and empty texts quote
    nothing and are not quoted; an item of fewer than five words is quoted by every text that has just these words in a
    row. Repeated rows count once. The benchmark is a query set: it is read in blocks of ``ITEMS_AT_ONCE`` items, each searched in all documents.
    Every task also holds the shingles that two or more items share, 16 bytes each, so the blocks don't change results.

    Columns: doc_id, item_id, start_byte and end_byte of the passage in the UTF-8 text, similarity.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, start_byte long, end_byte long, similarity double"
    slim = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text"))

    items = benchmark.select(F.col("item_id").cast("long"), folded(F.col("text")).alias("text")).where("text IS NOT NULL").distinct()
    items = stored(items, "benchmark-items")
    weights = spark.sparkContext.broadcast(shingle_weights(items))

    def search(items: list[tuple[int, bytes]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(Benchmark(items, weights.value, similarity))  # at most ITEMS_AT_ONCE items

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                found = []
                for doc_id, (words, first, last) in zip(part.column("doc_id").to_pylist(), column_words(part.column("text"))):
                    found += [(doc_id, item, int(first[w]), int(last[w + n - 1]), s) for item, w, n, s in sent.value.search(words, weights.value)]
                if found:
                    kinds = [*[pa.int64()] * 4, pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["doc_id", "item_id", "start_byte", "end_byte", "similarity"])

        return map_arrow(slim, run, schema)

    found, block = spark.createDataFrame([], schema), []
    for row in items.toLocalIterator():
        block.append((row.item_id, bytes(row.text)))
        if len(block) == ITEMS_AT_ONCE:
            found, block = found.unionAll(search(block)), []
    if block:
        found = found.unionAll(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("start_byte", "end_byte", "similarity"), F.struct("similarity", -F.col("start_byte"))).alias("m")).select("doc_id", "item_id", "m.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote items of the benchmark."""
    return benchmark_matches(source(spark, root, "documents"), source(spark, root, "benchmark"))

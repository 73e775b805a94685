"""How text filters interact: what each removes, repeats and alone finds, in every order in which they can be applied.

One pass over the texts notes which filters each document fails. From then on only posting lists are used: for every source
and filter the sorted numbers of the failing documents, kept per range of numbers. What a sequence of filters removes is
the union of their lists, and what its last filter adds is the difference of two unions. Ranges share no document, so the
sizes found in each are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, source, stored

FILTERS = "ABCDE"
RANGE = 1 << 18  # documents whose lists are merged at once
WORD_GAP = r"[\x20\x09-\x0D]+"


def _failures(docs: DataFrame) -> DataFrame:
    """part, doc_id, text_id and ``fails``: one bit for each of the first four filters."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", WORD_GAP), ""))
    rows = rows.withColumn("n", F.size("words"))
    conditions = [
        F.col("n") < 50,
        100 * F.size(F.array_distinct("words")) < 65 * F.col("n"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((condition.cast("int") * (1 << k) for k, condition in enumerate(conditions)), F.lit(0))
    return rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_id"), bits.alias("fails"))


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """number, part, fails (with repeated texts), good and toxic of every document."""
    rows = stored(_failures(docs), "filter-failures")
    # The first document of each text is found by its own id, so thousands of copies meet in no task.
    first = rows.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    again = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "text_id"], "left").join(marks, "doc_id", "left").select(
        F.monotonically_increasing_id().alias("number"), "part", (F.col("fails") + again.cast("int") * 16).alias("fails"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def _postings(judged: DataFrame) -> DataFrame:
    """One row per range: its parts, where each begins, and the sorted lists of all filters and of good and toxic documents.

    Within a range the documents are numbered part by part, so each list holds one part's numbers after the other's.
    """
    lists = [*FILTERS, "good", "toxic"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).sort_by([("part", "ascending"), ("number", "ascending")])
            names = np.array(table.column("part").to_pylist(), object)
            starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            fails = table.column("fails").to_numpy()
            found = [np.flatnonzero(fails >> k & 1) for k in range(len(FILTERS))]
            found += [np.flatnonzero(table.column(name).to_numpy()) for name in ("good", "toxic")]
            columns = [names[starts].tolist(), [*starts.tolist(), len(names)], *found]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, [pa.list_(pa.string()), *[pa.list_(pa.int64())] * 8])], names=["parts", "starts", *lists])

        waiting, size = [], 0
        for batch in filter(len, batches):
            waiting.append(batch)
            size += len(batch)
            if size >= RANGE:
                yield listed()
                waiting, size = [], 0
        if waiting:
            yield listed()

    return map_arrow(judged, collect, ", ".join(["parts array<string>", "starts array<long>", *(f"{name} array<long>" for name in lists)]))


def merged(*lists: np.ndarray) -> np.ndarray:
    """The union of sorted lists without repeats. NumPy's stable sort finds the lists as runs and gallops through them."""
    union = np.sort(np.concatenate(lists), kind="stable")
    return union[np.concatenate([[True], union[1:] != union[:-1]])] if len(union) else union


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What two sorted lists share: the shorter one's numbers are looked up in the longer one."""
    short, long = sorted((a, b), key=len)
    return short[long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short] if len(short) else short


def _sizes(postings: DataFrame) -> DataFrame:
    """part, filters (a set, as bits) and how many documents fail one of these: all, good and toxic ones."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                take = lambda name: batch.column(name)[row].values.to_numpy()
                starts, good, toxic = take("starts"), take("good"), take("toxic")
                unions = [np.zeros(0, np.int64)]
                for members in range(1, 1 << len(FILTERS)):
                    last = members.bit_length() - 1
                    unions.append(merged(unions[members - (1 << last)], take(FILTERS[last])))
                count = lambda numbers: np.diff(np.searchsorted(numbers, starts))
                for members, union in enumerate(unions):
                    columns = [np.diff(starts), count(union), count(common(union, good)), count(common(union, toxic))]
                    yield pa.RecordBatch.from_arrays([batch.column("parts")[row].values, pa.array(np.full(len(starts) - 1, members, np.int32)), *map(pa.array, columns)],
                                                     names=["part", "filters", "documents", "failed", "good", "toxic"])

    rows = map_arrow(postings, measure, "part string, filters int, documents long, failed long, good long, toxic long")
    return rows.groupBy("part", "filters").agg(*(F.sum(name).alias(name) for name in ("documents", "failed", "good", "toxic")))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each source.

    A document fails A with under 50 words, B if under 65 % of its words are distinct, C if over 5 % of its characters are
    A-Z, D if it has any of ``#$%&*|``, and E if a document with a smaller doc_id has the same text. Words are runs of
    characters outside space and 0x09-0x0D. A missing text or source is an empty one. Repeated rows are documents of their
    own, of which none is an earlier one; a document without doc_id never fails E and has no label. Splitting a text into
    words takes several times its size in memory.

    Columns: part (source), filter_order, step, kept (after the step), removed (in it), redundant (failing, but removed
    before), unique_fails (failing nothing else), good_lost and toxic_lost (removed documents with these labels), shapley
    (removed by this filter, summed over all orders).
    """
    sizes = _sizes(stored(_postings(_judged(docs, labels)), "filter-postings"))
    facts = F.sort_array(F.collect_list(F.struct("filters", "documents", "failed", "good", "toxic")))  # one per set of filters
    parts = sizes.groupBy("part").agg(facts.alias("facts"))
    steps = [("".join(order), k + 1, sum(1 << FILTERS.index(f) for f in order[:k]), 1 << FILTERS.index(order[k])) for order in permutations(FILTERS) for k in range(len(order))]
    rows = parts.select("part", "facts", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))).alias("at"))
    names = ("filter_order", "step", "earlier", "own")
    rows = rows.select("part", "facts", *(F.get(F.lit(list(values)), F.col("at")).alias(name) for name, values in zip(names, zip(*steps))))

    def of(filters: Column, name: str) -> Column:
        return F.col("facts")[filters][name]

    every, after = F.lit((1 << len(FILTERS)) - 1), F.col("earlier") + F.col("own")
    added = lambda name: of(after, name) - of(F.col("earlier"), name)
    rows = rows.select(
        "part", "filter_order", "step", "own", (of(after, "documents") - of(after, "failed")).alias("kept"), added("failed").alias("removed"),
        (of(F.col("own"), "failed") - added("failed")).alias("redundant"), (of(every, "failed") - of(every - F.col("own"), "failed")).alias("unique_fails"),
        added("good").alias("good_lost"), added("toxic").alias("toxic_lost"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return filter_audit(source(spark, root, "documents"), source(spark, root, "labels"))

"""Near-duplicate documents by SimHash fingerprints that differ in few bits, found by multi-index hashing.

A fingerprint has two segments of 32 bits, each with a table. If two fingerprints differ in at most three bits, they differ in
at most one bit of a segment. So every fingerprint enumerates, for each segment, the 33 values within one bit, fetches the
fingerprints that the table has there, and the complete distance is checked.

Thousands of near copies have millions of such pairs, which is why pairs come last. Fingerprints that reach one point by a single
flipped bit are at most two bits apart, and the first to reach it stands for all: this joins dense groups by a few links
for each fingerprint. Only fingerprints of different groups are compared then, in each table entry not with its largest
group but with the rest, if they belong to that group themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.tables import Members, joined_evenly, map_arrow, slices, source, stored
from riskframe.llm.words import mix

DISTANCE = 3
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FLIPS = np.concatenate([[0], 1 << np.arange(32)]).astype(np.uint64)
_SHINGLES = 1 << 16  # hashed at once


def fingerprint(text: bytes, size: int = 3) -> int:
    """The SimHash of a text's runs of ``size`` words, repeats included: a bit is set if over half of their hashes have it."""
    words = text.translate(_LOWER).split()  # bytes are split at space and 0x09-0x0D
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), _SHINGLES):
        spans = zip(starts[k : k + _SHINGLES].tolist(), ends[k : k + _SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and print (a signed 64-bit number) of every row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = np.array([fingerprint(text.as_py() or b"", size) for text in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), read, "doc_id long, print long")


def _places(prints: np.ndarray, segment: int) -> np.ndarray:
    """Scrambled table places of a segment's values; different values never share one."""
    return mix((prints >> np.uint64(32 * segment)) & np.uint64(0xFFFFFFFF), segment + 1)


def _tables(prints: DataFrame) -> DataFrame:
    """print, and its place in the table of each segment (two rows)."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            for segment in range(2):
                yield pa.RecordBatch.from_arrays([batch.column("print"), pa.array(_places(values, segment).view(np.int64)), pa.array(np.full(len(batch), segment, np.int32))],
                                                 names=["print", "place", "segment"])

    return map_arrow(prints.select("print"), place, "print long, place long, segment int")


def _balls(prints: DataFrame, tables: DataFrame) -> DataFrame:
    """print, point (itself with at most one bit flipped) and the point's place in the table of the flipped segment.

    Points at which no other fingerprint can arrive are left out as far as two bitmaps of table places can tell.
    """
    used = Members(tables.select("place"), 26, hashed=True)
    shared = Members(tables.groupBy("place").count().where("count > 1").select("place"), 26, hashed=True)

    def enumerate_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1 << 13):
                part = batch.slice(k, 1 << 13)
                values = part.column("print").to_numpy().view(np.uint64)
                for segment in range(2):
                    points = values[:, None] ^ (_FLIPS << np.uint64(32 * segment))
                    places = _places(points, segment)
                    meets = used.has(places.view(np.int64))
                    meets[:, 0] = shared.has(places[:, 0].view(np.int64))  # its own place: others must be there
                    meets |= shared.has(_places(values, 1 - segment).view(np.int64))[:, None]
                    row, flip = np.nonzero(meets)
                    columns = [part.column("print").to_numpy()[row], points[row, flip].view(np.int64), places[row, flip].view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["print", "point", "place"])

    return stored(map_arrow(prints.select("print"), enumerate_points, "print long, point long, place long"), "simhash-balls")


def _grouped(prints: DataFrame, links: DataFrame) -> DataFrame:
    """print and group: the smallest fingerprint that ``links`` (a, b) lead to."""
    roots = connected_components(links).select(F.col("node").alias("print"), "root")
    return stored(prints.select("print").join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("group")), "simhash-groups")


def _far_links(tables: DataFrame, balls: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of groups with fingerprints within the distance of each other."""
    residents = tables.join(groups, "print")
    sizes = residents.groupBy("place", "group").agg(F.count("*").alias("n"))
    largest = stored(sizes.groupBy("place").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")), "simhash-places")
    # A place with one group has nothing for that group's members.
    visitors = joined_evenly(balls.select("print", "place").distinct(), largest, "place", "print").where("largest IS NOT NULL")
    visitors = visitors.join(groups, "print").where("groups > 1 OR group <> largest")
    visitors = visitors.withColumn("rest", F.col("group") == F.col("largest")).select("place", "rest", F.col("print").alias("visitor"), F.col("group").alias("a"))
    mixed = joined_evenly(residents, largest, "place", "print")
    rest = F.explode(F.when(F.col("group") == F.col("largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    mixed = mixed.select("place", rest.alias("rest"), "print", F.col("group").alias("b"))
    near = F.bit_count(F.col("visitor").bitwiseXOR(F.col("print"))) <= DISTANCE
    pairs = visitors.alias("v").join(mixed.alias("m"), [F.col("v.place") == F.col("m.place"), F.col("v.rest") == F.col("m.rest"), F.col("a") != F.col("b"), near])
    return pairs.select("a", "b").distinct()


def near_copies(docs: DataFrame, size: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in three bits or fewer.

    Words are runs of bytes outside space and 0x09-0x0D with A-Z as a-z; a text with fewer than ``size`` words is one run.
    An empty or missing text has the fingerprint zero and is linked like any other. No link is lost. Repeated rows each give
    a row; one without doc_id gets its group's component_id. A text's words take about a hundred bytes each while it is read.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id (smallest doc_id reachable by links).
    """
    rows = stored(fingerprints(docs, size), "simhash-prints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    tables = stored(_tables(prints), "simhash-tables")
    balls = _balls(prints, tables)
    meetings = balls.groupBy("point").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)  # at most 65 each
    dense = _grouped(prints, meetings.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")))
    groups = dense.withColumnRenamed("print", "member").join(
        _grouped(dense.select(F.col("group").alias("print")).distinct(), _far_links(tables, balls, dense)).withColumnRenamed("group", "root"), F.col("group") == F.col("print"))
    named = prints.join(groups.select(F.col("member").alias("print"), "root"), "print")
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = joined_evenly(named.select("print", "root"), least, "root", "print").select("print", "component_id")
    return joined_evenly(rows, stored(components, "simhash-components"), "print", "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents, by runs of three words."""
    return near_copies(source(spark, root, "documents"))

"""Web archives: WARC files with revisit records, their capture index, and the merge of index runs.

Records are text (headers and a UTF-8 payload), so Spark's text writer makes the archives, with the blank lines that end
a record as line separator: one file per task, committed like any other Spark output. Every file is read back record by
record and gives one run of index entries sorted by URL key and capture time. The runs of a key range are then merged
with a tree of losers, which gives every URL's captures in order without sorting anything again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, source, stored
from riskframe.session import work_dir

LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
RECORD_END = "\r\n\r\n"
_ENTRY = "page_id long, url_key string, captured string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, record_offset long"


def url_key(url: F.Column) -> F.Column:
    """Sort key that keeps a site's pages together: reversed host, then port and path, without scheme and fragment."""
    bare = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?|#.*$", ""))
    host = F.regexp_extract(bare, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(bare, F.length(host) + 1))


def write_archives(pages: DataFrame, path: str, least: int = LEAST_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html; a NULL html is empty).

    Of records with equal payloads of at least ``least`` bytes, the one with the largest page_id is the response and the
    others are revisit records that refer to it. Rows that repeat that page_id all stay responses. A capture's time is
    page_id (modulo 2 ** 32) seconds after 1970, unless ``pages`` has a timestamp column ``captured``.
    """
    when = F.col("captured") if dict(pages.dtypes).get("captured") == "timestamp" else F.timestamp_seconds(F.pmod(F.coalesce(F.col("page_id"), F.lit(0)), F.lit(1 << 32)))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.regexp_replace(F.col("url"), r"[\r\n]", ""), F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
    ).withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")})
    repeated = rows.where(F.col("size") >= least).groupBy("digest", "size").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").select("digest", "size", "kept"), "warc-payloads")
    rows = rows.join(repeated, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("kept") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.col("captured")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("X-Payload-Length", F.col("size")),
        F.when(revisit, F.concat(
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">"))),
        )).otherwise(""),
        header("X-URL-Key", url_key(F.col("url"))),
        header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    records = rows.select(record.alias("value"))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    records.repartition(1 + total // ARCHIVE_BYTES).write.option("lineSep", RECORD_END).text(path)


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of every record of a WARC file."""
    at, size = 0, len(archive)
    while at < size:
        head = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = head + 4 + int(headers["Content-Length"])
        yield at, headers, archive[head + 4 : end]
        at = end + 4


def index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives below ``path``, those of one archive sorted by URL key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text.removeprefix("<urn:page:").removesuffix(">")) if text and text != "<urn:page:>" else None
        for batch in batches:
            for name, archive in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = []
                for at, h, payload in read_records(archive.as_py()):
                    digest, size = h["WARC-Payload-Digest"].removeprefix("sha1:"), int(h["X-Payload-Length"])
                    if h["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{name}: damaged payload at byte {at}")
                    entries.append((number(h["WARC-Record-ID"]), h["X-URL-Key"], h["WARC-Date"], size, digest, h["WARC-Type"], number(h.get("WARC-Refers-To")), name, at))
                entries.sort(key=entry_order)
                yield _entry_batch(entries)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return map_arrow(files, read, _ENTRY)


def _entry_batch(entries: list[tuple]) -> pa.RecordBatch:
    names = [part.split(" ")[0] for part in _ENTRY.split(", ")]
    kinds = [pa.int64() if part.endswith("long") else pa.string() for part in _ENTRY.split(", ")]
    columns = list(zip(*entries)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def entry_order(entry: tuple) -> tuple:
    """URL key, capture time, page id (none first), archive and offset."""
    return entry[1], entry[2], entry[0] is not None, entry[0] or 0, entry[7], entry[8]


def merge_runs(runs: list[Iterator[Any]], key: Callable[[Any], Any]) -> Iterator[Any]:
    """Merge sorted runs with a tree of losers: one comparison per level for each entry taken."""
    count = len(runs)
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return key(heads[a]) <= key(heads[b])

    losers = [-1] * count  # node k plays the winners of 2k and 2k + 1; node count + j is run j
    def play(node: int) -> int:
        if node >= count:
            return node - count
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if count > 1 else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_histories(runs: DataFrame) -> DataFrame:
    """All index entries in global order of URL key and time.

    Key ranges are dealt out so that a range's task gets the entries of every run for it, each run in its own order.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_archive: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                by_archive.setdefault(entry[7], []).append(entry)
        merged: list[tuple] = []
        for entry in merge_runs([iter(run) for run in by_archive.values()], entry_order):
            merged.append(entry)
            if len(merged) == 10_000:
                yield _entry_batch(merged)
                merged = []
        if merged:
            yield _entry_batch(merged)

    dealt = runs.repartitionByRange("url_key", "captured", "page_id").sortWithinPartitions("archive", "url_key", "captured", "page_id", "record_offset")
    return map_arrow(dealt, merge, _ENTRY)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages in the shared folder and returns the merged index of what the archives hold."""
    path = work_dir(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_archives(source(spark, root, "pages"), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "record_offset"]
    return capture_histories(index_runs(spark, path)).select(columns)

"""Exact Jaccard self-join of documents on word n-grams, and the groups that its links form.

All n-grams have one global order, common ones last. The order is cut into fragments; a pair's overlap is counted in every
fragment apart, and the partial counts are summed per pair. Only candidate pairs are counted, and these come from two
exact filters.

Documents with equal n-gram sets are one node. Nodes that look alike (by a few minimum hashes) form a cluster, which is
described by its *consensus*: the n-grams that most of a few members have. Two members can differ in at most as many n-grams
as both differ from the consensus, so one closest member links, without any comparison, to every member near enough. Only
members left over look for partners with whom they share a deviation. Thousands of near copies therefore cost one link
each, not one per pair. Nodes of different clusters meet through the rarest n-grams of each, of which two similar sets
always share one: first those closest to a consensus, then all that no links join yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.tables import Members, map_arrow, slices, source, stored
from riskframe.llm.words import column_words, mix, shingles

FRAGMENTS = 8
CELLS = 1 << 20  # of the table of common n-grams
COMMON_CELLS = 1 << 16
BINS, BAND = 32, 4  # minimum hashes of a set, and how many of them make a band
CONSENSUS_MEMBERS = 15
SHARED = 8  # of the rarest n-grams, which a pair must have in common to be a candidate


def _sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each row of ``text``."""
    for words, _, _ in column_words(part.column("text")):
        yield np.unique(shingles(words, size))


def _node(grams: np.ndarray) -> bytes:
    """A 128-bit name for an n-gram set."""
    return np.array([mix(grams, 11).sum(dtype=np.uint64), mix(grams, 12).sum(dtype=np.uint64)]).tobytes()


def _ordered(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """N-grams in global order: by how common their cell is, then by hash."""
    level = common[grams >> np.uint64(44)]
    return grams[np.lexsort((grams, level))] if level.any() else grams


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, node, n and bands of every document; and, with ``cell`` set, how many documents' n-grams fall in a cell."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        edges = np.arange(BINS, dtype=np.uint64) << np.uint64(59)
        names = ["doc_id", "node", "n", "bands", "cell", "documents"]
        kinds = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.int64()]
        row = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        for part in slices(batches, "text"):
            nodes, sizes, bands, cells = [], [], [], []
            for grams in _sets(part, size):
                nodes.append(_node(grams))
                sizes.append(len(grams))
                cells.append(grams >> np.uint64(44))
                if len(grams):
                    least = grams[np.searchsorted(grams, edges) % len(grams)]  # the smallest of each bin, or of a later one
                    band = np.arange(BINS // BAND, dtype=np.uint64)
                    for k in range(BAND):
                        band = mix(band + least[k::BAND])
                    bands.append(band.view(np.int64).tolist())
                else:
                    bands.append([])
            counts += np.bincount(np.concatenate(cells).astype(np.int64), minlength=CELLS)
            none = [None] * len(part)
            yield row(part.column("doc_id"), nodes, sizes, bands, none, none)
        top = np.argsort(-counts, kind="stable")[: COMMON_CELLS // 8]
        top = top[counts[top] > 1]
        none = [None] * len(top)
        yield row(none, none, none, none, top, counts[top])

    return map_arrow(docs, sketch, "doc_id long, node binary, n int, bands array<long>, cell int, documents long")


class _Search:
    """The documents of one join, with what its steps share."""

    def __init__(self, docs: DataFrame, size: int, percent: int) -> None:
        self.size, self.percent = size, percent
        self.docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        rows = stored(_sketches(self.docs, size), "ngram-sketches")
        self.members = rows.where("cell IS NULL").select("doc_id", "node", "n", "bands")
        top = rows.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("documents").alias("documents")).orderBy(F.desc("documents"), "cell").limit(COMMON_CELLS)
        self.common = np.zeros(CELLS, np.uint8)  # decides only the order, so any table gives the same links
        for row in top.toLocalIterator():
            self.common[row.cell] = row.documents.bit_length()
        self.nodes = stored(self.members.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bands").alias("bands")), "ngram-nodes")

    def clusters(self) -> DataFrame:
        """node and cluster, for nodes that share a band with others."""
        bands = self.nodes.select("node", F.explode("bands").alias("band"))
        shared = bands.groupBy("band").agg(F.count("*").alias("nodes"), F.min("node").alias("hub")).where("nodes > 1")
        own = bands.join(shared, "band").groupBy("node").agg(F.max_by("hub", F.struct("nodes", "band")).alias("hub"))
        own = stored(own, "ngram-hubs")
        return stored(own.join(own.select(F.col("node").alias("hub"), F.col("hub").alias("cluster")), "hub").select("node", "cluster"), "ngram-clusters")

    def grams(self, nodes: DataFrame) -> DataFrame:
        """node and its n-grams (binary, sorted by hash) for wanted ``nodes`` (node, doc_id)."""
        wanted, size = Members(nodes.select("doc_id")), self.size

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = batch.filter(pa.array(wanted.has(batch.column("hash").to_numpy())))
                for few in slices([part], "text"):
                    sets = list(_sets(few, size))
                    yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "grams"])

        hashed = self.docs.where("text IS NOT NULL").withColumn("hash", F.xxhash64("doc_id"))
        found = map_arrow(hashed, read, "node binary, grams binary")
        return found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])

    def deviations(self, clusters: DataFrame) -> DataFrame:
        """cluster, node, n, slack and deviations of every clustered node.

        ``slack`` of two nodes adds up to 0 or less exactly when they are similar even if they share no deviation.
        """
        sizes = clusters.groupBy("cluster").count().where("count > 1").select("cluster")
        members = clusters.join(sizes, "cluster").join(self.nodes.select("node", "doc_id"), "node")
        sets = stored(self.grams(members).join(members.select("node", "cluster"), "node"), "ngram-sets")
        few = sets.withColumn("k", F.row_number().over(Window.partitionBy("cluster").orderBy("node"))).where(F.col("k") <= CONSENSUS_MEMBERS)

        def agree(key: tuple, rows: pa.Table) -> pa.Table:
            grams, counts = np.unique(np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in rows.column("grams")]), return_counts=True)
            return pa.table({"cluster": pa.array([key[0].as_py()], pa.binary()), "consensus": pa.array([grams[counts * 2 > len(rows)].tobytes()], pa.binary())})

        consensus = stored(few.select("cluster", "grams").groupBy("cluster").applyInArrow(agree, "cluster binary, consensus binary"), "ngram-consensus")
        percent = self.percent

        def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "grams"):
                sizes, slack, lists = [], [], []
                for grams, middle in zip(part.column("grams"), part.column("consensus")):
                    a, b = np.frombuffer(grams.as_py(), np.uint64), np.frombuffer(middle.as_py(), np.uint64)
                    own, lost = np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True)
                    lists.append(np.concatenate([own, lost]).view(np.int64).tolist())
                    sizes.append(len(a))
                    slack.append((100 + percent) * len(lists[-1]) - (100 - percent) * len(a))
                yield pa.RecordBatch.from_arrays([part.column("cluster"), part.column("node"), pa.array(sizes, pa.int32()), pa.array(slack, pa.int64()), pa.array(lists, pa.list_(pa.int64()))], names=["cluster", "node", "n", "slack", "deviations"])

        return stored(map_arrow(sets.join(consensus, "cluster"), differ, "cluster binary, node binary, n int, slack long, deviations array<long>"), "ngram-deviations")

    def within(self, clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links that need no comparison, and candidate pairs, of nodes in one cluster."""
        rows = self.deviations(clusters)
        centre = rows.groupBy("cluster").agg(F.min(F.struct("slack", "node")).alias("c"))
        rows = rows.join(centre, "cluster").withColumn("loose", F.col("slack") + F.col("c.slack") > 0)
        rows = stored(rows, "ngram-members")
        sure = rows.where("NOT loose AND node <> c.node").select(F.col("node").alias("a"), F.col("c.node").alias("b"))
        # Similar nodes share at least (slack + slack') / (2 (100 + percent)) deviations.
        double = 2 * (100 + self.percent)
        open_clusters = rows.where("loose").select("cluster").distinct()
        left = F.greatest(F.lit(1), F.ceil((F.col("slack") + F.col("c.slack")) / double))
        listed = rows.join(open_clusters, "cluster", "left_semi").where(F.size("deviations") >= left).select(
            "cluster", "node", "slack", "loose", F.size("deviations").alias("of"),
            F.posexplode(F.slice("deviations", F.lit(1), (F.size("deviations") - left + 1).cast("int"))).alias("at", "gram"))
        a, b = listed.where("loose").alias("a"), listed.alias("b")
        pairs = a.join(b, [F.col("a.cluster") == F.col("b.cluster"), F.col("a.gram") == F.col("b.gram"),
                           (F.col("a.node") < F.col("b.node")) | (~F.col("b.loose") & (F.col("a.node") != F.col("b.node"))),
                           F.least(F.col("a.of") - F.col("a.at"), F.col("b.of") - F.col("b.at")) * double >= F.col("a.slack") + F.col("b.slack")])
        return sure, pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))

    def rarest(self) -> DataFrame:
        """node, n and the rarest n-grams of every node, of which similar ones share some."""
        common, size, percent = self.common, self.size, self.percent

        def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                nodes, sizes, lists = [], [], []
                for grams in _sets(part, size):
                    nodes.append(_node(grams))
                    sizes.append(len(grams))
                    lists.append(_ordered(grams, common)[: len(grams) - -(-percent * len(grams) // 100) + SHARED].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sizes, pa.int32()), pa.array(lists, pa.binary())], names=["node", "n", "first"])

        return stored(map_arrow(self.docs.where("text IS NOT NULL"), rarest, "node binary, n int, first binary").where("n > 0").dropDuplicates(["node"]), "ngram-rarest")

    def across(self, first: DataFrame) -> DataFrame:
        """Candidate pairs of nodes of different clusters that no links join yet, by their rarest n-grams.

        Takes node, n, first (the n-grams), cluster, and root (that of the node's component so far).
        """
        percent = self.percent

        def spread(table: DataFrame, kept: Members | None = None) -> DataFrame:
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for part in slices(batches, "first", 1 << 20):
                    lists = [np.frombuffer(x.as_py(), np.int64) for x in part.column("first")]
                    grams, rows = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(g) for g in lists])
                    places = np.concatenate([np.arange(len(g)) for g in lists]).astype(np.int32)
                    chosen = np.flatnonzero(kept.has(grams)) if kept else np.arange(len(grams))
                    columns = [pa.array(grams[chosen]), pa.array(places[chosen]), *(part.column(c).take(pa.array(rows[chosen])) for c in names)]
                    yield pa.RecordBatch.from_arrays(columns, names=["gram", "at", *names])

            names = [c for c in table.columns if c != "first"]
            return map_arrow(table, run, ", ".join(["gram long", "at int", *(f"{c} {kind}" for c, kind in table.dtypes if c != "first")]))

        # Only n-grams that more than one component has can join nodes of two.
        met = spread(first.select("first", F.xxhash64("root").alias("c"))).groupBy("gram").agg(F.min("c").alias("low"), F.max("c").alias("high"))
        met = stored(met.where("low <> high").select("gram"), "ngram-shared")
        rows = spread(first, Members(met, 26, hashed=True)).join(met, "gram", "left_semi")
        rows = stored(rows, "ngram-meetings")
        a, b = rows.alias("a"), rows.alias("b")
        total, whole = F.col("a.n") + F.col("b.n"), 100 + percent
        pairs = a.join(b, [F.col("a.gram") == F.col("b.gram"), F.col("a.node") < F.col("b.node"), F.col("a.cluster") != F.col("b.cluster"), F.col("a.root") != F.col("b.root"),
                           F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent,
                           (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) + SHARED - 1) * whole >= total * percent])
        # Similar sets share ceil(total * percent / whole) n-grams, and the first SHARED of them are among these.
        needed = F.least(F.lit(SHARED), F.ceil(total * percent / whole))
        counted = pairs.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(F.count("*").alias("met"), F.first(needed).alias("needed"))
        return counted.where("met >= needed").select("a", "b")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are similar: overlaps are counted per fragment of the global order and summed."""
        pairs = stored(pairs.distinct(), "ngram-pairs")
        ends = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
        sets, common = self.grams(self.nodes.select("node", "doc_id").join(ends, "node")), self.common

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "grams", 1 << 20):
                nodes, fragments, sizes, segments = [], [], [], []
                for node, value in zip(part.column("node").to_pylist(), part.column("grams")):
                    grams = np.frombuffer(value.as_py(), np.uint64)
                    # Common n-grams are the last fragment; the others are cut by hash, which orders them.
                    place = np.where(common[grams >> np.uint64(44)] > 0, FRAGMENTS - 1, (grams >> np.uint64(32)) * np.uint64(FRAGMENTS - 1) >> np.uint64(32)).astype(np.int64)
                    for k in range(FRAGMENTS):
                        nodes.append(node)
                        fragments.append(k)
                        sizes.append(len(grams))
                        segments.append(grams[place == k].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(fragments, pa.int32()), pa.array(sizes, pa.int32()), pa.array(segments, pa.list_(pa.int64()))], names=["node", "fragment", "n", "segment"])

        segments = stored(map_arrow(sets.select("node", "grams"), cut, "node binary, fragment int, n int, segment array<long>"), "ngram-segments")
        side = lambda name: segments.select(F.col("node").alias(name), "fragment", F.col("n").alias(f"n_{name}"), F.col("segment").alias(f"segment_{name}"))
        partial = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
        overlap = partial.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("segment_a", "segment_b"))).alias("both"), F.first(F.col("n_a") + F.col("n_b")).alias("total"))
        return overlap.where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * self.percent).select("a", "b")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more over runs of ``size`` words.

    Words are runs of bytes outside space and 0x09-0x0D with A-Z as a-z. A shorter text is one run; a text without words, or
    NULL, has none and is linked with nothing. Rows with one doc_id and different texts are told apart; repeated rows
    each give a row. No pair is lost: the result is what comparing all pairs would give.

    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable by links).
    """
    search = _Search(docs, size, percent)
    clusters = search.clusters()
    sure, near = search.within(clusters)
    links = stored(sure.unionAll(search.verified(near)), "ngram-links")
    first = search.rarest()
    # Near copies can lie in several clusters: their centres, one of each, meet first, so that the members need not.
    centres = stored(sure.select(F.col("b").alias("node")).distinct(), "ngram-centres")
    alone = first.join(centres, "node", "left_semi").withColumns({"cluster": F.col("node"), "root": F.col("node")})
    links = links.unionAll(search.verified(search.across(alone)))
    joined = stored(connected_components(links), "ngram-joined")
    labels = stored(clusters.join(joined, "node", "full"), "ngram-labels")
    rest = first.join(labels, "node", "left").withColumns({name: F.coalesce(name, "node") for name in ("cluster", "root")})
    roots = connected_components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(search.verified(search.across(rest))))
    named = search.nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(named.join(least, "root").select("node", "component_id"), "ngram-groups")
    return search.members.join(groups, "node", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of similar ones, that with the smallest doc_id.

    Repeated rows of it become one. A row without doc_id stays.
    """
    groups = stored(similar_groups(docs, size, percent), "similar-groups").where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first"))
    kept = docs.join(groups.where("NOT first"), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("first AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionAll(again.select(*docs.columns))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_groups(source(spark, root, "documents"), size=3, percent=90)

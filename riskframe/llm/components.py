"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, stored

LINKS = 1 << 20  # that a task holds at once


def _stars(u: pa.Array, v: pa.Array) -> list[pa.Array]:
    """The components of some links as links of every node to the smallest one."""
    nodes = pa.concat_arrays([u, v]).unique()
    nodes = nodes.take(pa.compute.sort_indices(nodes))
    a, b = (pa.compute.index_in(side, nodes).to_numpy() for side in (u, v))
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
    member = np.flatnonzero(root != np.arange(len(root)))
    return [nodes.take(pa.array(member)), nodes.take(pa.array(root[member]))]


def _contracted(edges: DataFrame) -> DataFrame:
    """Links with the same components, of which those that lie in one task have become stars."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= LINKS:
                yield stars(waiting)
                waiting, size = [], 0
        if size:
            yield stars(waiting)

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(_stars(*(pa.concat_arrays([batch.column(k) for batch in batches]) for k in range(2))), names=["u", "v"])

    return stored(map_arrow(edges, contract, ", ".join(f"{name} {kind}" for name, kind in edges.dtypes)), "component-links")


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every node that occurs in ``links`` (columns a and b).

    Tasks turn the links they hold into stars. While nodes still lie in several stars, two star operations alternate with
    that: every node hands its larger neighbours, then its smaller ones, to the smallest node it knows. Links only ever move
    towards the root, so their number never grows. Each round is written to the shared folder.
    """
    edges = _contracted(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while True:
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(edges.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(edges.select("v", "v").distinct())
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "component-links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = _contracted(small.select("e.*").where("u <> v").distinct())

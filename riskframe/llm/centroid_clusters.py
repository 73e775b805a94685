"""Clusters of embedding vectors around moving centroids, in exact integers.

The squared distance of a vector x to a centroid c is |x|^2 - 2 x.c + |c|^2. The products x.c of every vector with every
centroid lie in a table beside the vectors. When a round moves a centroid, only its components that changed are multiplied
and added to the products, so the work shrinks as the centroids come to rest; then each vector takes the nearest centroid.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import Replaced, map_arrow, source

SCALE = 256
STATE = "vec_id long, vector binary, products binary, cluster int, distance long"


def _rows(column: pa.Array, count: int) -> np.ndarray:
    """A binary column of equally long rows of 64-bit integers as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(count, -1)


def _packed(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Usable vectors as integers."""
    largest = math.isqrt((1 << 62) // dimensions) // 2  # keeps every squared distance within 64 bits

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pa.compute.equal(pa.compute.list_value_length(batch.column("embedding")), dimensions)
            batch = batch.filter(pa.compute.fill_null(whole, False))
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            usable = np.isfinite(values).all(axis=1)  # a missing component has become NaN
            integers = np.clip(np.floor(values[usable] * SCALE), -largest, largest).astype(np.int64)
            none = pa.nulls(len(integers), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(usable)), _packed(integers), none,
                                              none.cast(pa.int32()), none.cast(pa.int64())], names=["vec_id", "vector", "products", "cluster", "distance"])

    return map_arrow(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")), convert, STATE)


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[np.ndarray]:
    """The vectors with the smallest hashes of seed and id."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select(name.alias("name"), "vector").orderBy(F.asc_nulls_last("name"), "vector").limit(clusters)
    return [np.frombuffer(row.vector, np.int64) for row in chosen.collect()]


def _assigned(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Products brought from the ``old`` to the ``new`` centroids, and the nearest of these."""
    moves = [(k, np.flatnonzero(move), move[move != 0]) for k, move in enumerate(new - old) if move.any()]
    squares = (new * new).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _rows(batch.column("vector"), len(batch))
            first = batch.column("products").null_count > 0
            products = np.zeros((len(batch), len(new)), np.int64) if first else _rows(batch.column("products"), len(batch)).copy()
            for k, components, move in moves:
                products[:, k] += vectors[:, components] @ move
            partial = squares - 2 * products
            nearest = partial.argmin(axis=1)  # of equal ones the first
            distance = (vectors * vectors).sum(axis=1) + partial[np.arange(len(batch)), nearest]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), _packed(products), pa.array(nearest, pa.int32()),
                                              pa.array(distance)], names=["vec_id", "vector", "products", "cluster", "distance"])

    return map_arrow(state, assign, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of every cluster; an empty one keeps its centroid. Tasks send one sum per component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in filter(len, batches):
            clusters = batch.column("cluster").to_numpy()
            order = np.argsort(clusters, kind="stable")
            present, starts = np.unique(clusters[order], return_index=True)
            totals[present] += np.add.reduceat(_rows(batch.column("vector"), len(batch))[order], starts)
            counts += np.bincount(clusters, minlength=len(counts))
        cluster, component = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(totals.ravel()), pa.array(counts[cluster])],
                                         names=["cluster", "component", "total", "members"])

    sums = map_arrow(state.select("cluster", "vector"), add, "cluster long, component long, total long, members long").where("members > 0")
    sums = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    means = centroids.copy()
    for row in sums.collect():  # clusters x components
        means[row.cluster, row.component] = int(row.total) // row.members
    return means


def centroid_clusters(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of moving the centroids, and one last assignment.

    A component x counts as floor(256 x), and at most 2 ** 27 either way with 64 dimensions, so that distances fit a long.
    Vectors of another length, without value or with a missing or non-finite component are left out. Equal distances go to
    the smaller cluster number. Repeated rows each count. With fewer vectors than ``clusters`` every vector starts a
    cluster; an empty table gives no rows. A sum of distances beyond a long is given as the largest long.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia (distances summed over the cluster and over
    all), centroid_sha256 (of the final components in decimal, joined by commas).
    """
    spark = embeddings.sparkSession
    table = Replaced(spark, "centroid-products")
    state = table.replace(_vectors(embeddings, dimensions))
    new = np.array(_first_centroids(state, clusters, seed), np.int64).reshape(-1, dimensions)
    old = np.zeros_like(new)
    for step in range(rounds + 1):
        state = table.replace(_assigned(state, old, new))
        old, new = new, _means(state, new) if step < rounds else new
        if np.array_equal(old, new):  # at rest: further rounds change nothing
            break
    sums = {row.cluster: int(row.total) for row in state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: min(total, (1 << 63) - 1)
    names = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in old]
    facts = [(k, fits(total), fits(sum(sums.values())), names[k]) for k, total in sums.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster: broadcast.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in forty clusters."""
    return centroid_clusters(source(spark, root, "embeddings"))

"""Centroid clustering of integer vectors with distances read from scalar lookup tables.

A component takes few different integer values in a batch of vectors, far fewer than the
batch has rows. Each round therefore tabulates the squared difference of every occurring value
to every centroid's component once, and a vector's distances are sums of table rows.

All arithmetic is on integers, so results don't depend on how the rows lie in partitions.
Only centroids and sums for each of them pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import map_arrow, store
from folio.session import read_table

# Integers below this keep the squared distance of 64 components within a long.
LARGEST = 1 << 27


def _integers(components: int, scale: int):
    """``floor(scale * x)`` of the vectors that have ``components`` finite components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            fits = np.asarray(vectors.value_lengths().fill_null(0)) == components
            rows = np.flatnonzero(fits)
            values = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
            values = values.to_numpy(zero_copy_only=False).reshape(-1, components)
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(values * scale)
                whole = (np.abs(values) < LARGEST).all(axis=1)
            rows, values = rows[whole], values[whole].astype(np.int32)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * components
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.ListArray.from_arrays(offsets, values.ravel())],
                names=["id", "vector"])
    return run


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every vector to every centroid, from one table for each component."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, target in zip(vectors.T, centroids.T):
        values, place = np.unique(column, return_inverse=True)
        table = (values.astype(np.int64)[:, None] - target) ** 2
        total += table[place]
    return total


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.asarray(batch.column("vector").flatten()).reshape(-1, width)


def _sums(centroids: np.ndarray):
    """Every centroid's number of vectors and their sum for each component, over a whole task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch, centroids.shape[1])
            nearest = distances(vectors, centroids).argmin(axis=1)
            count += np.bincount(nearest, minlength=len(centroids))
            order = np.argsort(nearest, kind="stable")
            found, first = np.unique(nearest[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(vectors[order].astype(np.int64), first, axis=0)
        used = np.flatnonzero(count)
        cluster, component = np.repeat(used, total.shape[1]), np.tile(np.arange(total.shape[1]), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(component, pa.int32()),
             pa.array(count[cluster]), pa.array(total[used].ravel())],
            names=["cluster", "component", "count", "total"])
    return run


def _nearest(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_matrix(batch, centroids.shape[1]), centroids)
            nearest = found.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nearest, pa.int32()), pa.array(found[np.arange(len(found)), nearest])],
                names=["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    components: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2,
                    scale: int = 256) -> DataFrame:
    """Nearest of ``clusters`` centroids for every vector, after ``rounds`` rounds of moving them.

    A component ``x`` counts as the integer ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``. A round gives every vector to its nearest centroid
    (squared distance; the smaller number on ties) and moves each centroid to the floor of its
    vectors' mean; a centroid without vectors stays.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (the sums of
    ``distance`` over the cluster and over all vectors) and ``centroid_sha256``, a hash of the final
    centroid's components written as ``1,2,...``.

    Vectors that are null, of another length, or hold a null or non-finite component are left out, as
    are those with a component so large that ``scale * x`` reaches 2**27 (their distances don't fit
    a long). Repeated rows count and are returned each. A vector without an id can be a first centroid
    only after all with one. Fewer vectors than ``clusters`` give as many centroids as there are
    vectors; an empty table gives an empty result. Other columns aren't read.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = store(map_arrow(rows, _integers(components, scale), f"id {id_type}, vector array<int>"), "centroid-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, components)
    if len(centroids):
        for _ in range(rounds):
            moved = (map_arrow(rows, _sums(centroids), "cluster int, component int, count long, total long")
                     .groupBy("cluster", "component").agg(F.sum("count").alias("count"), F.sum("total").alias("total")))
            for row in moved.collect():
                centroids[row["cluster"], row["component"]] = row["total"] // row["count"]
        found = map_arrow(rows, _nearest(centroids), f"id {id_type}, cluster int, distance long")
    else:
        found = rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    found = store(found, "centroid-clusters")
    inertia = {row["cluster"]: row["sum"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    facts = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, total in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the stored embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))

"""Approximate nearest neighbours by largest inner product, with stable projections and a kd-tree.

Vectors get one more coordinate that makes all norms equal, so that the largest inner product
is the smallest distance. A Gaussian (2-stable) projection to ``PROJECTED`` dimensions is
indexed by a kd-tree. Its cells are visited by growing projected distance, and their vectors
verified on the original coordinates. The squared ratio of projected to true distance follows
a chi-square law, so the search of a query stops once a vector nearer than its current k-th
is unlikely to project beyond the next cell (SRS; Sun et al., 2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.common import map_arrow, store, thinned
from folio.session import read_table, ship_package

PROJECTED = 8
# Vectors of a block (one task's unit) and of a cell within it; vectors the block splits are fitted on.
BLOCK, CELL, SAMPLE = 8192, 256, 65_536
# About how many queries one task compares with a block.
QUERIES = 8192
# Standard normal quantile of the stopping test: 2.05 leaves a neighbour out with a probability of 2 %.
STOP = 2.05


def chi_square(z: float, freedom: int) -> float:
    """The chi-square quantile at a standard normal quantile (Wilson and Hilferty)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + z * spread ** 0.5) ** 3


class Projection:
    """Adds the norm coordinate and projects."""

    def __init__(self, size: int, norm: float, seed: int = 7):
        self.matrix = np.random.default_rng(seed).normal(size=(size + 1, PROJECTED))
        self.norm = norm

    def stored(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.norm ** 2 - (x * x).sum(1)))
        return x @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def asked(self, x: np.ndarray) -> np.ndarray:
        return x @ self.matrix[:-1]


def kd_cells(points: np.ndarray, depth: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Median splits (axis, value), level by level, and the low and high corners of the ``2 ** depth`` cells."""
    splits, parts = [], [points]
    low = [np.full(PROJECTED, -np.inf)]
    high = [np.full(PROJECTED, np.inf)]
    for _ in range(depth):
        level, next_parts, next_low, next_high = [], [], [], []
        for part, a, b in zip(parts, low, high):
            axis = int(np.ptp(part, 0).argmax()) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            value = min(max(value, a[axis]), b[axis])
            level.append((axis, value))
            right = part[:, axis] > value
            next_parts += [part[~right], part[right]]
            middle_high, middle_low = b.copy(), a.copy()
            middle_high[axis] = middle_low[axis] = value
            next_low += [a, middle_low]
            next_high += [middle_high, b]
        splits.append((np.array([s[0] for s in level]), np.array([s[1] for s in level])))
        parts, low, high = next_parts, next_low, next_high
    return splits, np.array(low), np.array(high)


def cell_of(points: np.ndarray, splits: list) -> np.ndarray:
    cell = np.zeros(len(points), np.int64)
    for axis, value in splits:
        cell = 2 * cell + (points[np.arange(len(points)), axis[cell]] > value[cell])
    return cell


def to_cells(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from every point to every cell."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        total += np.maximum(0, np.maximum(low[:, axis] - p, p - high[:, axis])) ** 2
    return total


def _matrix(rows) -> np.ndarray:
    return np.array([np.frombuffer(r, np.float64) for r in rows])


def _place(projection: Projection, splits: list, shards: int):
    """The block of every stored vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("vector").to_pylist(), np.float64)
            if len(x):
                block = cell_of(projection.stored(x), splits) * shards + np.abs(batch.column("first").to_numpy()) % shards
                yield pa.RecordBatch.from_arrays([pa.array(block), batch.column("first"),
                                                  pa.array([r.tobytes() for r in x], pa.binary())],
                                                 names=["block", "first", "vector"])
    return run


def _route(projection: Projection, splits: list, low: np.ndarray, high: np.ndarray, shards: int):
    """The blocks that a query visits: its own at first, then all that the stopping test leaves."""
    stop = chi_square(STOP, PROJECTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("vector").to_pylist(), np.float64)
            if not len(x):
                continue
            points = projection.asked(x)
            kth = batch.column("kth").to_numpy(zero_copy_only=False).astype(np.float64)
            home = np.arange(len(low)) == cell_of(points, splits)[:, None]
            if batch.column("again")[0].as_py():
                reach = (x * x).sum(1) + projection.norm ** 2 - 2 * np.where(np.isnan(kth), -np.inf, kth)
                home = ~home & (to_cells(points, low, high) <= stop * reach[:, None])
            query, cell = np.nonzero(home)
            query, cell = np.repeat(query, shards), np.repeat(cell * shards, shards) + np.tile(np.arange(shards), len(cell))
            rows = [r.tobytes() for r in x]
            yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("query_id").take(pa.array(query)),
                                              pa.array(kth[query]), pa.array([rows[i] for i in query], pa.binary())],
                                             names=["block", "query_id", "kth", "vector"])
    return run


def _search(projection: Projection, k: int):
    """The ``k`` best vectors of a block for each query that visits it."""
    stop = chi_square(STOP, PROJECTED)

    def run(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(stored):
            return pd.DataFrame({"query_id": [], "first": [], "score": []})
        stored = stored.sort_values("first")  # so that row numbers settle ties as ids do
        y, ids = _matrix(stored["vector"]), stored["first"].to_numpy()
        points = projection.stored(y)
        splits, _, _ = kd_cells(points, max(0, int(np.ceil(np.log2(len(y) / CELL)))))
        cell = cell_of(points, splits)
        members = [np.flatnonzero(cell == c) for c in range(cell.max() + 1)]
        members = [m for m in members if len(m)]
        low, high = (np.array([f(points[m], 0) for m in members]) for f in (np.min, np.max))
        found = []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at:at + 512]
            x = _matrix(part["vector"])
            away = to_cells(projection.asked(x), low, high)
            order = away.argsort(1)
            floor = part["kth"].fillna(-np.inf).to_numpy()
            size = (x * x).sum(1) + projection.norm ** 2
            best = np.full((len(x), k), -np.inf)
            which = np.full((len(x), k), -1)
            for step in range(len(members)):
                kth = np.maximum(best[:, -1], floor)
                open_ = away[np.arange(len(x)), order[:, step]] <= stop * (size - 2 * kth)
                if not open_.any():
                    break
                for c in np.unique(order[open_, step]):
                    rows = np.flatnonzero(open_ & (order[:, step] == c))
                    scores = np.concatenate((best[rows], x[rows] @ y[members[c]].T), 1)
                    names = np.concatenate((which[rows], np.broadcast_to(members[c], (len(rows), len(members[c])))), 1)
                    top = np.lexsort((names, -scores))[:, :k]
                    best[rows], which[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
            row, column = np.nonzero(which >= 0)
            hit = which[row, column]
            found.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[row], "first": ids[hit],
                                       "score": np.einsum("ij,ij->i", x[row], y[hit])}))
        return pd.concat(found)
    return run


def in_chunks(queries: DataFrame, stored: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``chunk``: about ``size`` queries of a block each, and the block's vectors once for each."""
    chunks = F.broadcast(queries.groupBy("block").agg(F.ceil(F.count("*") / size).cast("int").alias("chunks")))
    return (queries.join(chunks, "block").withColumn("chunk", F.pmod(F.xxhash64("query_id"), "chunks").cast("int"))
            .drop("chunks"),
            stored.join(chunks, "block").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .drop("chunks"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``,
    best first and ties by smaller ``vec_id``; a query is never its own neighbour. Vectors that
    are null, zero or of another length than most, or hold a null or non-finite component,
    take no part, nor do rows without an id. Repeated rows count once. Equal vectors are
    searched as one. Fewer than ``k`` candidates are all returned.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)))

    spark = vectors.sparkSession
    ship_package(spark)
    valid = usable(vectors)
    length = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], empty)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = store(valid.where(F.size("vector") == length["n"]).distinct().withColumn("place", place)
                     .where(F.col("place") <= k + 1).groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
                     .select(F.array_min("ids").alias("first"), "ids", "vector"), "distinct-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    count, norm = distinct.agg(F.count("*"), F.sqrt(F.max(square))).first()
    projection = Projection(length["n"], norm)
    sample = np.array([r["vector"] for r in thinned(distinct, "first", SAMPLE).select("vector").toLocalIterator()])
    depth = int(np.clip(np.ceil(np.log2(count / BLOCK)), 0, np.log2(SAMPLE / 16)))
    splits, low, high = kd_cells(projection.stored(sample), depth)
    shards = max(1, round(count / BLOCK / 2 ** depth))
    stored = store(map_arrow(distinct.select("first", "vector"), _place(projection, splits, shards),
                             "block long, first long, vector binary"), "vector-blocks")
    asked = (usable(queries).where(F.size("vector") == length["n"]).distinct()
             .select(F.col("vec_id").alias("query_id"), "vector"))

    def visit(rows: DataFrame) -> DataFrame:
        routed = map_arrow(rows, _route(projection, splits, low, high, shards),
                           "block long, query_id long, kth double, vector binary")
        routed, blocks = in_chunks(routed, stored, QUERIES)
        return routed.groupBy("block", "chunk").cogroup(blocks.groupBy("block", "chunk")).applyInPandas(
            _search(projection, k + 1), "query_id long, first long, score double")

    found = store(visit(asked.withColumns({"kth": F.lit(None).cast("double"), "again": F.lit(False)})), "neighbours")
    if depth:
        ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
        kth = found.withColumn("place", ranked).where(F.col("place") == k + 1).select("query_id", F.col("score").alias("kth"))
        found = found.unionByName(visit(asked.join(kth, "query_id", "left").select(
            "query_id", "vector", "kth", F.lit(True).alias("again"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(distinct.select("first", "ids"), "first")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one (``vec_id`` divisible by 20)."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))

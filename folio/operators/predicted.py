"""The best unseen items of each user by the dot product of their factors, without scoring all pairs.

A dot product is never more than the product of the two norms. So items are taken in descending order of
their norms, and a user is done as soon as no later item can be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.ranking import rank_spread, top_k
from folio.session import cut_lineage, ship_package, store

# Items of the first round, and the most that a task gets of them in a later one.
FIRST_ITEMS, MOST_ITEMS = 1 << 14, 1 << 18
# Most users, about, in a task. Tasks to aim at, each for at least this many pairs.
PART_USERS, TASKS, TASK_PAIRS = 50_000, 32, 10_000_000
# Users and items whose scores are in memory at once.
USERS_AT_ONCE, ITEMS_AT_ONCE = 512, 4096
# Scores are added up in single precision, so bounds are widened by more than its errors.
SLACK = 1e-5


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Row by row the dot products in single precision, added up in order as ``ALSModel`` does."""
    total = np.zeros(len(users), np.float32)
    for user, item in zip(users.T.astype(np.float32), items.T.astype(np.float32)):
        total += user * item
    return total


def _best_of(users: pa.Table, iids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best unseen items of each user, as users' places, items and scores; none below the user's ``least``."""
    norms, wanted = np.linalg.norm(vectors, axis=1), _matrix(users["features"])
    lengths, least = np.linalg.norm(wanted, axis=1), users["least"].to_numpy().copy()
    lists = users["seen"].combine_chunks()
    owners = np.repeat(np.arange(len(users)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    seen = np.sort((owners << 32) + lists.flatten().to_numpy())
    who, item, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    first, width = 0, 256
    while first < len(iids):
        going = np.flatnonzero(lengths * norms[first] * (1 + SLACK) >= least)
        if not len(going):
            break
        near = wanted[going] @ vectors[first:first + width].T
        row, column = np.nonzero(near >= (least - lengths * norms[first] * SLACK)[going, None])
        found = (going[row] << 32) + iids[first + column]
        new = seen[np.minimum(np.searchsorted(seen, found), len(seen) - 1)] != found
        who, item = np.concatenate((who, found[new] >> 32)), np.concatenate((item, found[new] & 0xFFFFFFFF))
        score = np.concatenate((score, _scores(wanted[going[row[new]]], vectors[first + column[new]])))
        order = np.lexsort((item, -score, who))
        who, item, score = who[order], item[order], score[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        last = rank == k - 1
        least[who[last]] = np.maximum(least[who[last]], score[last])
        who, item, score = (values[rank < k] for values in (who, item, score))
        first, width = first + width, min(2 * width, ITEMS_AT_ONCE)
    return who, item, score


def _best_in_part(k: int):
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        vectors = _matrix(items["features"]) if len(items) else np.empty((0, 1))
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        iids, vectors = items["iid"].to_numpy().astype(np.int64)[order], vectors[order]
        found = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(users), USERS_AT_ONCE):
            some = users.slice(start, USERS_AT_ONCE)
            who, item, score = _best_of(some, iids, vectors, k)
            found.append((some["uid"].to_numpy()[who], item, score))
        uid, iid, score = (np.concatenate(values) for values in zip(*found))
        return pa.table({"uid": pa.array(uid, pa.int32()), "iid": pa.array(iid.astype(np.int32)), "score": pa.array(score)})
    return run


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int, start: int = FIRST_ITEMS) -> DataFrame:
    """The ``k`` unseen items with the largest dot product for each user: uid, iid, score, rank (ties: smaller iid).

    ``users`` and ``items`` hold id and features, ``seen`` the rows uid, iid; users without such a row are left
    out. The first round takes ``start`` items, and further rounds more, for users whose best can still change.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    items = rank_spread(items.select(F.col("id").alias("iid"), "features", norm.alias("norm")), [],
                        [F.col("norm").desc(), F.col("iid").asc()], "place")
    items = cut_lineage(items)
    lists = seen.groupBy("uid").agg(F.collect_set("iid").alias("seen"))
    users = store(users.select(F.col("id").alias("uid"), "features", norm.alias("norm")).join(lists, "uid"), "user-factors")
    n_items, taken, size = items.count(), 0, start
    pending, best = users.withColumn("least", F.lit(float("-inf"))), None
    ship_package(users.sparkSession)
    while taken < n_items and (n_users := pending.count()):
        parts = max(1 + n_users // PART_USERS, min(TASKS, 1 + n_users * min(size, n_items) // TASK_PAIRS))
        block = items.filter(F.col("place").between(taken + 1, taken + size)).select(
            "iid", "features", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        asked = pending.select("uid", "features", "least", "seen", F.pmod(F.xxhash64("uid"), F.lit(parts)).cast("int").alias("part"))
        found = asked.repartition(parts, "part").groupBy("part").cogroup(block.repartition(parts, "part").groupBy("part")) \
            .applyInArrow(_best_in_part(k), "uid int, iid int, score double")
        best = cut_lineage(top_k(found if best is None else best.drop("rank").unionByName(found), ["uid"],
                                 [F.col("score").desc(), F.col("iid").asc()], k))
        taken, size = taken + size, min(4 * size, MOST_ITEMS)
        following = items.filter(F.col("place") == taken + 1).select(F.col("norm").alias("largest"))
        least = best.filter(F.col("rank") == k).select("uid", F.col("score").alias("least"))
        pending = users.join(least, "uid", "left").fillna(float("-inf"), ["least"]).join(
            F.broadcast(following), F.col("norm") * F.col("largest") * (1 + SLACK) >= F.col("least")).drop("largest")
    return best

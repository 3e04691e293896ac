"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labels; all other text is unlabelled and may be toxic
too. The risk of calling unlabelled text clean is corrected by the share of toxic text
(the class prior), and is not let below zero, where it would reward overfitting
(Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import words
from folio.llm.common import documents, held_out, map_arrow, thinned
from folio.session import read_table

# Toxic and unlabelled documents that a model is fitted on at most.
POSITIVE_LIMIT, UNLABELLED_LIMIT = 4_000, 8_000
BITS = 22
STEM = 4  # bytes
# Standard deviations by which a cell must be more frequent in toxic text to get a weight.
TELLING = 4


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash cells of every word and of every word's first ``STEM`` bytes, with their text's number."""
    starts, ends = words.letter_runs(data, offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    shift = np.uint64(64 - BITS)
    yield (words.span_hashes(data, starts, ends) >> shift).astype(np.int64), owner
    long = ends - starts > STEM
    stems = words.span_hashes(data, starts[long], starts[long] + STEM)
    yield (words.mix(stems + np.uint64(1)) >> shift).astype(np.int64), owner[long]


def present(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of every text (those in ``keep``, if given) and their text's number, by text."""
    pairs = []
    for cells, owner in features(data, offsets):
        if keep is not None:
            at = np.flatnonzero(keep[cells])
            cells, owner = cells[at], owner[at]
        pairs.append((owner << BITS) | cells)
    pairs = np.unique(np.concatenate(pairs))
    return pairs & ((1 << BITS) - 1), pairs >> BITS


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            cells, owner = present(data, offsets)
            bounds = np.searchsorted(owner, np.arange(len(offsets)))
            rows = [cells[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(rows)),
                                              batch.column("toxic").slice(row, len(rows)),
                                              pa.array(rows, pa.binary())], names=["doc_id", "toxic", "cells"])


class LinearModel:
    """A weight for each cell; only cells that lean towards toxic text have one."""

    def __init__(self, base: float = 0.0):
        self.cells, self.weights, self.base = np.zeros(0, np.int64), np.zeros(0), base

    def fit(self, toxic: list[np.ndarray], other: list[np.ndarray], prior: float, steps: int = 400,
            rate: float = 0.05, decay: float = 2e-4) -> LinearModel:
        """Minimise ``prior * R(toxic, 1) + max(0, R(other, 0) - prior * R(toxic, 0))`` with Adam."""
        lift = []
        for group in (toxic, other):
            lift.append(np.bincount(np.concatenate([np.zeros(0, np.int64), *group]), minlength=1 << BITS))
        expected = lift[1] * (len(toxic) / len(other))
        self.cells = np.flatnonzero((lift[0] > 2 * expected) & (lift[0] - expected > TELLING * np.sqrt(expected + 0.5)))
        where = np.full(1 << BITS, -1)
        where[self.cells] = np.arange(len(self.cells))
        owner = np.repeat(np.arange(len(toxic) + len(other)), [len(c) for c in (*toxic, *other)])
        column = where[np.concatenate([np.zeros(0, np.int64), *toxic, *other])]
        owner, column = owner[column >= 0], column[column >= 0]
        size, positive = len(toxic) + len(other), np.arange(len(toxic) + len(other)) < len(toxic)
        w = np.zeros(len(self.cells) + 1)
        w[-1] = -2
        m, v = np.zeros_like(w), np.zeros_like(w)
        for t in range(1, steps + 1):
            g = np.bincount(owner, w[column], size) + w[-1]
            p = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
            # logistic loss: slopes of R(., 1) are p - 1 and those of R(., 0) are p
            clean = np.logaddexp(0, g)
            corrected = clean[~positive].mean() - prior * clean[positive].mean()
            as_toxic = np.where(positive, prior * (p - 1) / len(toxic), 0)
            as_clean = np.where(positive, -prior * p / len(toxic), p / len(other))
            slope = as_toxic + as_clean if corrected >= 0 else -as_clean
            d = np.append(np.bincount(column, slope[owner], len(self.cells)), slope.sum())
            d[:-1] += decay * w[:-1]
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        self.weights, self.base = w[:-1], float(w[-1])
        return self

    def scorer(self):
        """A function from text slices to scores."""
        keep, weight = np.zeros(1 << BITS, bool), np.zeros(1 << BITS, np.float32)
        keep[self.cells], weight[self.cells] = True, self.weights

        def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            cells, owner = present(data, offsets, keep)
            g = np.bincount(owner, weight[cells], len(offsets) - 1) + self.base
            return 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", prior: float | None = None) -> LinearModel:
    """A model from confirmed toxic documents and unlabelled ones, both outside the held-out fold.

    ``prior`` is the share of toxic text; by default that among the labels outside the fold.
    At most about ``POSITIVE_LIMIT`` and ``UNLABELLED_LIMIT`` documents are used. Without a
    toxic label the model calls nothing toxic.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out("doc_id", 5, 0)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label"))
    if prior is None:
        prior = known.where(F.col("label").isin(0, 1)).agg(F.avg("label")).first()[0] or 0.0
    toxic = thinned(known.where("label = 1").select("doc_id").distinct(), "doc_id", POSITIVE_LIMIT)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(~held_out("doc_id", 5, 0))
    rows = texts.join(F.broadcast(toxic), "doc_id").withColumn("toxic", F.lit(1)).unionByName(
        thinned(texts, ["doc_id", "text"], UNLABELLED_LIMIT).withColumn("toxic", F.lit(0)))
    groups: tuple[list, list] = ([], [])
    for r in sorted(map(tuple, map_arrow(rows, _encode, "doc_id long, toxic int, cells binary").collect())):
        groups[r[1]].append(np.frombuffer(r[2], np.int32).astype(np.int64))
    if not groups[1] or not groups[0]:
        return LinearModel(-10.0)
    return LinearModel().fit(groups[1], groups[0], prior)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id, score`` of every row: how likely its whole text is toxic.

    Null and empty texts get the score of a text without any telling word. Repeated rows are each
    scored, and an empty table gives an empty result. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(offsets) - 1),
                                                  pa.array(score(data, offsets))], names=["doc_id", "score"])
    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from labels outside the held-out fifth."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

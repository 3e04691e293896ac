"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed 1- to 3-grams of letters. The weights are trained with
follow-the-regularised-leader and elastic-net penalties (McMahan et al., 2013), which leaves
most of them at exactly zero; a temperature fitted on texts kept aside calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import words
from folio.llm.common import documents, held_out, map_arrow

FOLDS, FOLD = 3, 1
# About how many documents a model is fitted on, and how many of each language at least, if there are so many.
FIT_LIMIT, LANGUAGE_LEAST = 6_000, 50
BITS, ORDERS = 16, 3
UNKNOWN = "und"


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, everything but letters as 32 and ASCII in lower case; where each text begins."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
    first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    capital = (points >= 65) & (points <= 90)
    points[capital] += 32
    odd = np.unique(points[points > 127])
    blank = np.array([c for c in odd.tolist() if not chr(c).isalpha()], np.uint32)
    other = (points < 97) | ((points > 122) & (points < 128))
    if len(blank):
        other |= np.isin(points, blank)
    points[other] = 32
    return points, first


def grams(points: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hash cell of the n-gram at every position, and which positions hold one.

    An n-gram may begin or end with the blank beside a word but has no blank inside, and stays
    within its text.
    """
    wide = points.astype(np.uint64)
    value = np.zeros(len(points), np.uint64)
    valid = points != 32
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(points))
    for n in range(1, ORDERS + 1):
        size = len(points) - n + 1
        if size <= 0:
            return
        value = value[:size] * np.uint64(0x100000001B3) + wide[n - 1:]
        if n == 2:
            valid = (points[:-1] != 32) | (points[1:] != 32)
        elif n == 3:
            valid = points[1:-1] != 32
        cells = (value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
        yield cells.astype(np.int64), valid & (left[:size] >= n)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            points, first = letters(data, offsets)
            found = [np.full(1, 0) for _ in offsets[1:]]
            for cells, valid in grams(points, first):
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    found[i] = np.concatenate((found[i], cells[a:b][valid[a:b]]))
            rows = []
            for cells in found:
                cell, count = np.unique(cells[1:], return_counts=True)
                rows.append(np.stack((cell, count)).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(rows)),
                                              batch.column("lang").slice(row, len(rows)),
                                              pa.array(rows, pa.binary())], names=["doc_id", "lang", "cells"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each n-gram cell occurs."""
    seen = np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for _, data, offsets in words.slices(batch.column("text")):
            points, first = letters(data, offsets)
            found = list(grams(points, first))
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                here = np.zeros(1 << BITS, bool)
                for cells, valid in found:
                    here[cells[a:b][valid[a:b]]] = True
                seen += here
    cell = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], names=["cell", "n"])


class LanguageModel:
    """Weights by n-gram cell and language, with IDF folded in, and a temperature."""

    def __init__(self, names: list[str]):
        self.names = names
        self.weights = np.zeros((1 << BITS, len(names)), np.float32)
        self.temperature = 1.0

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, idf: np.ndarray, passes: int = 2,
            alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> LanguageModel:
        """FTRL-proximal over shuffled texts, each given as its cells and counts; a tenth only calibrates."""
        order = np.random.default_rng(seed).permutation(len(texts))
        aside = order[:len(texts) // 10] if len(texts) >= 50 else order
        z, n = (np.zeros((1 << BITS, len(self.names))) for _ in range(2))

        def weigh(cells: np.ndarray | slice) -> np.ndarray:
            zs = z[cells]
            rate = (beta + np.sqrt(n[cells])) / alpha + l2
            return np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / rate, 0)

        for _ in range(passes):
            for i in order[len(aside) % len(order):]:
                cells, count = texts[i]
                if not len(cells):
                    continue
                x = (count / count.sum() * idf[cells])[:, None] * 10
                w = weigh(cells)
                g = (x * w).sum(0)
                p = np.exp(g - g.max())
                p /= p.sum()
                p[target[i]] -= 1
                step = x * p
                z[cells] += step - (np.sqrt(n[cells] + step ** 2) - np.sqrt(n[cells])) / alpha * w
                n[cells] += step ** 2
        self.weights = (weigh(slice(None)) * idf[:, None] * 10).astype(np.float32)
        scores = np.array([(texts[i][1] / max(1, texts[i][1].sum())) @ self.weights[texts[i][0]] for i in aside])

        def loss(t: float) -> float:
            g = scores / t
            g = g - g.max(1, keepdims=True)
            return float(np.mean(np.log(np.exp(g).sum(1)) - g[np.arange(len(aside)), target[aside]]))
        self.temperature = min(np.geomspace(0.001, 100, 101).tolist(), key=loss)
        return self

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probabilities, and whether it has a letter."""
        points, first = letters(data, offsets)
        total, size = np.zeros((len(offsets) - 1, len(self.names))), np.zeros(len(offsets) - 1)
        for cells, valid in grams(points, first):
            at = np.flatnonzero(valid)
            bounds = np.searchsorted(at, first)
            size += np.diff(bounds)
            found = self.weights[cells[at]]
            sums = np.concatenate((np.zeros((1, found.shape[1])), np.cumsum(found, 0, np.float64)))
            total += sums[bounds[1:]] - sums[bounds[:-1]]
        g = total / np.maximum(1, size)[:, None] / self.temperature
        p = np.exp(g - g.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True), size > 0


def fit_language(docs: DataFrame, limit: int = FIT_LIMIT) -> LanguageModel | None:
    """A model of ``lang`` from documents outside the held-out fold; None if none has a language.

    Above ``limit`` documents an equal share of every language is taken by the hash of ids and texts,
    but about ``LANGUAGE_LEAST`` of each, so that rare languages are learned too. How many
    documents hold an n-gram is counted over all of them.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id", FOLDS, FOLD))
    sizes = {r["lang"]: r["count"] for r in known.groupBy(F.col("lang").cast("string").alias("lang")).count().collect()}
    total = sum(sizes.values())
    if not total:
        return None
    shares = [(name, int((1 << 30) * min(1, max(limit / total, LANGUAGE_LEAST / n)))) for name, n in sizes.items()]
    part = F.try_element_at(F.create_map(*[F.lit(x) for pair in shares for x in pair]), F.col("lang").cast("string"))
    rows = map_arrow(known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < part)
                     .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                             "text"), _encode, "doc_id long, lang string, cells binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["lang"], r["cells"]))
    names = sorted({r["lang"] for r in rows})
    texts = [tuple(np.frombuffer(r["cells"], np.int32).reshape(2, -1)) for r in rows]
    seen = np.zeros(1 << BITS)
    for r in map_arrow(known.select("text"), _document_counts, "cell long, n long").groupBy("cell").agg(
            F.sum("n").alias("n")).collect():
        seen[r["cell"]] = r["n"]
    idf = np.log((total + 1) / (seen + 1)) + 1
    return LanguageModel(names).fit(texts, np.array([names.index(r["lang"]) for r in rows]), idf)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row from its whole text.

    ``lang_pred`` is a language the model has learned and ``score`` its calibrated probability.
    A text that is null or has no letter is ``und`` with score 0, and so is every text if there
    is no model. Repeated rows are each judged, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                names, best = np.full(len(offsets) - 1, UNKNOWN, object), np.zeros(len(offsets) - 1)
                if model is not None:
                    p, some = model.score(data, offsets)
                    names[some] = np.array(model.names, object)[p[some].argmax(1)]
                    best[some] = p[some].max(1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(best)),
                                                  pa.array(names, pa.string()), pa.array(best)],
                                                 names=["doc_id", "lang_pred", "score"])
    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, learned outside the held-out third."""
    docs = documents(spark, data_dir)
    return predict_language(docs, fit_language(docs)).select(
        "doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "lang_pred", "score")

"""How the sources of a language differ in their words: pairwise divergence and over-used terms.

Words are counted in each task and summed by Spark. A source's leading terms come from a
dominance skyband: a term's divergence grows with its count in the source and falls with its
count in the language, so a term that ``k`` others beat in both, with an earlier spelling,
can't be among the first ``k``. Each partition keeps its skyband, the partial skybands are
merged, and only the terms left are ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.common import documents, map_arrow, store
from folio.llm.words import pieces

# Shares are whole numbers of billionths.
UNIT = 1_000_000_000
TOP_TERMS = 10
MIN_DOCUMENTS = 10

# ASCII letters in lower case and all bytes beyond ASCII are parts of a term; the rest are blanks.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Distinct terms a task holds before it hands its counts on.
_HELD = 1 << 20


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, docs) in groups.items():
            terms = pa.array(list(words), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()), terms,
                 pa.array(words.values(), pa.int64()), pa.array([docs[w] for w in words], pa.int64())],
                names=["lang", "source", "term", "count", "docs"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            words, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            seen: set[bytes] = set()
            for piece in pieces(text.as_buffer().to_pybytes() if text.is_valid else b"", _LETTERS):
                words.update(piece)
                seen.update(piece)
            docs.update(seen)
        if sum(len(words) for words, _ in groups.values()) > _HELD:
            yield from counted()
    yield from counted()


def skyband(count: np.ndarray, common: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate with a count at least as high, a ``common`` at most as high and an earlier place."""
    order = np.lexsort((place, common, -count))
    band = order[:0]
    for start in range(0, len(order), 512):
        rows = order[start:start + 512]
        above = ((common[band] <= common[rows][:, None]) & (place[band] < place[rows][:, None])).sum(axis=1)
        rows, above = rows[above < k], above[above < k]
        inside = (common[rows] <= common[rows][:, None]) & (place[rows] < place[rows][:, None])
        above += np.tril(inside, -1).sum(axis=1)
        band = np.concatenate((band, rows[above < k]))
    return band


def _skybands(k: int):
    """The skyband of each source's terms among all rows of a task."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands = None
        for frame in frames:
            rows = frame if bands is None else pd.concat((bands, frame), ignore_index=True)
            kept = [part.iloc[skyband(part["count"].to_numpy(), part["common"].to_numpy(),
                                      part["term"].rank(method="first").to_numpy(), k)]
                    for _, part in rows.groupby(["lang", "source"], sort=False)]
            bands = pd.concat(kept, ignore_index=True) if kept else None
        if bands is not None:
            yield bands
    return run


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * count / size)``, by long division so that no product leaves 64 bits."""
    result, rest = np.zeros(np.broadcast(count, size).shape, np.int64), count
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // size, rest % size
    return result + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of each two sources of a language, summed over the terms of a batch."""
    for batch in batches:
        langs = np.asarray(batch.column("lang").dictionary_encode().indices)
        for lang in np.unique(langs).tolist():
            rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
            sizes = np.array(rows.column("sizes")[0].as_py(), np.int64)
            step = max(1, (1 << 21) // len(sizes))
            for start in range(0, len(rows), step):
                counts = rows.column("counts").slice(start, step)
                found = counts.flatten()
                dense = np.zeros((len(counts), len(sizes)), np.int64)
                owner = np.repeat(np.arange(len(counts)), np.asarray(counts.value_lengths()))
                dense[owner, np.asarray(found.field("source_no"))] = np.asarray(found.field("count"))
                p = shares(dense + 2, sizes)
                for no in range(len(sizes)):
                    q = p[:, no:no + 1]
                    value = ((p - q) ** 2 // (p + q)).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(rows.column("lang")[0], len(sizes)), pa.array([no] * len(sizes), pa.int32()),
                         pa.array(range(len(sizes)), pa.int32()), pa.array(value)],
                        names=["lang", "source_no", "other_no", "value"])


def _share(count: str, size: str) -> Column:
    """``shares`` as a column expression."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({count} + 2 AS DECIMAL(20, 0))) "
                  f"div CAST({size} AS DECIMAL(20, 0))")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language write differently, and by which terms.

    A term is a run of letters (ASCII letters in lower case, all other characters beyond ASCII as they
    are); a language keeps those in at least ``min_documents`` of its documents. A term's share in a source
    is ``p = 1 + floor(1e9 * (count + 2) / (N + 2 * V))`` with ``N`` occurrences of the ``V`` kept terms, and
    ``q`` likewise; two shares differ by ``floor((p - q)**2 / (p + q))``. All arithmetic is exact.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source of the language
    with the sum over all kept terms, part ``term`` the ``top`` terms that the source uses more than its
    language does. Larger values come first, ties in UTF-8 order of ``item``.

    A null language, source or text is an empty one. Repeated rows count each. A source without a kept term
    has pairs but no terms; a language without kept terms has pairs of value 0. An empty table gives an
    empty result. Other columns aren't read.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    counts = (map_arrow(docs.select(*names, "text"), _count, "lang string, source string, term string, count long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    counts = store(counts, "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("count").alias("common"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_documents).drop("docs"))
    counts = store(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    languages = (counts.groupBy("lang", "term").agg(F.first("common").alias("common"))
                 .groupBy("lang").agg(F.sum("common").alias("lang_size"), F.count("*").alias("n_terms")))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (docs.select(*names).distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("size")), ["lang", "source"], "left")
              .join(languages, "lang", "left")
              .select("lang", "source", number.alias("source_no"),
                      (F.coalesce("size", F.lit(0)) + 2 * F.col("n_terms")).alias("size"),
                      (F.col("lang_size") + 2 * F.col("n_terms")).alias("lang_size")))
    groups = store(groups, "term-sources")

    sizes = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source_no", "size"))).alias("sizes"))
    by_term = (counts.join(groups.select("lang", "source", "source_no"), ["lang", "source"])
               .groupBy("lang", "term").agg(F.collect_list(F.struct("source_no", "count")).alias("counts"))
               .join(sizes.select("lang", F.col("sizes.size").alias("sizes")), "lang").select("lang", "counts", "sizes"))
    sums = (map_arrow(by_term, _pair_sums, "lang string, source_no int, other_no int, value long")
            .groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("source_no").alias("other_no"))
    pairs = (groups.join(others, "lang").where("source_no != other_no")
             .join(sums, ["lang", "source_no", "other_no"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    schema = counts.schema
    bands = counts.mapInPandas(_skybands(top), schema).repartition("lang", "source").mapInPandas(_skybands(top), schema)
    terms = (bands.join(groups, ["lang", "source"])
             .withColumn("p", _share("count", "size")).withColumn("q", _share("common", "lang_size")).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.unionByName(terms).withColumn("rank", rank)
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the stored documents' sources, and the terms that set each apart."""
    return source_divergence(documents(spark, data_dir))

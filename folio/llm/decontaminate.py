"""Benchmark passages in training documents, found with spaced seeds.

A seed hashes the words at fixed positions of a short window and ignores the others, so a
replaced word spoils only the seeds that look at it. Seeds that test items and documents
share give alignments; these are verified word by word. A document holds an item if most of the
item's words are in place, or if a passage of it of some length is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import words
from folio.llm.common import documents, in_filter, key_filter, map_arrow, row_key, store
from folio.session import read_table

# Word positions that each mask looks at.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 6), (0, 1, 4, 5, 8))
# Share of an item's words that have to be in place, or else the words of one passage with few replaced ones between.
SHARE = 0.5
PASSAGE, REPLACED = 13, 2
# Items of fewer words fit no mask; all their words together are their seed.
SHORT = min(mask[-1] for mask in MASKS) + 1
# Letters of scripts without spaces between words, each taken as a word; their punctuation is left out.
UNSPACED = (r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
            r"|[\x{3000}-\x{303F}\x{FF00}-\x{FF0F}\x{FF1A}-\x{FF20}]")


def _seeds(short, wanted=None):
    """Seed hashes with the number of the first word they cover.

    ``short`` lists the lengths of short items. Without ``wanted`` the texts are the items.
    """
    masks = [*enumerate(MASKS, 1), *((len(MASKS) + n, range(n)) for n in short)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                starts, ends = words.letter_runs(data, offsets)
                hashes = words.span_hashes(data, starts, ends)
                first = np.searchsorted(starts, offsets)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                for number, mask in masks:
                    size = max(0, len(hashes) - mask[-1])
                    seed = np.full(size, number, np.uint64)
                    for at in mask:
                        seed = words.mix(seed + hashes[at:at + size])
                    keep = owner[:size] == owner[mask[-1]:mask[-1] + size]
                    if wanted is not None:
                        keep &= in_filter(wanted.value, seed)
                    elif number > len(MASKS):
                        keep &= np.diff(first)[owner[:size]] == len(mask)
                    at = np.flatnonzero(keep)
                    yield pa.RecordBatch.from_arrays(
                        [words.signed(seed[at]), batch.column("id").take(pa.array(row + owner[at])),
                         pa.array(at - first[owner[at]])], names=["seed", "id", "place"])
    return run


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), F.lit(0))


def _spaced(text: str) -> Column:
    return F.lower(F.regexp_replace(text, UNSPACED, " $1 ")).alias("text")


def _longest_passage(same: Column, matched: Column) -> Column:
    """The most words in place in a stretch with at most ``REPLACED`` replaced words."""
    replaced = F.array_compact(F.transform(same, lambda s, i: F.when(~s, i)))
    before = F.concat(F.array(F.lit(0)), F.transform(replaced, lambda at, i: at - i),
                      F.array_repeat(matched, REPLACED + 1))
    return F.array_max(F.zip_with(before, F.slice(before, REPLACED + 2, F.size(before)), lambda a, b: b - a))


def overlaps(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold a test item or a passage of one: ``doc_id, item_id, word, matched, n_words``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Words are
    runs of letters in either case. A pair is returned once, at its best alignment, if at least
    ``share`` of the item's words stand in place, or ``PASSAGE`` of them with no more than
    ``REPLACED`` other words between; ``word`` is where the item begins in the document, which
    is negative if the document holds only a later part. Items of fewer than ``SHORT`` words are
    found where all their words stand in a row. A character of a script without spaces counts as
    a word. Null and empty texts match nothing, and an empty table gives an empty result. Different texts
    with the same id, or without one, are documents of their own.
    """
    spark = docs.sparkSession
    docs = docs.select(row_key().alias("id"), F.col("doc_id").cast("long").alias("doc_id"), _spaced("text"))
    items = items.select(F.col("item_id").cast("long").alias("id"), _spaced("text"))
    lengths = items.select(F.size(_words("text")).alias("n")).where(F.col("n").between(1, SHORT - 1)).distinct()
    short = sorted(r["n"] for r in lengths.collect())
    schema = "seed long, id long, place long"
    known = store(map_arrow(items, _seeds(short), schema).distinct(), "benchmark-seeds")
    wanted = spark.sparkContext.broadcast(key_filter(known, "seed"))
    hits = store(map_arrow(docs.select("id", "text"), _seeds(short, wanted), schema)
                 .join(known.select("seed", F.col("id").alias("item_id"), F.col("place").alias("at")), "seed")
                 .select("id", "item_id", (F.col("place") - F.col("at")).alias("word")).distinct(), "seed-hits")
    held = (docs.join(hits.select("id").distinct(), "id", "left_semi").select("id", "doc_id", _words("text").alias("held")))
    asked = items.select(F.col("id").alias("item_id"), _words("text").alias("asked"))
    skipped, begin = F.greatest(-F.col("word"), F.lit(0)), F.greatest("word", F.lit(0))
    rest = F.greatest(F.size("asked") - skipped, F.lit(0))
    same = F.zip_with(F.slice("held", (begin + 1).cast("int"), rest.cast("int")),
                      F.slice("asked", (skipped + 1).cast("int"), rest.cast("int")),
                      lambda a, b: F.coalesce(a == b, F.lit(False)))
    matched = F.size(F.filter(same, lambda s: s))
    found = (hits.join(held, "id").join(asked, "item_id")
             .select("id", "doc_id", "item_id", "word", F.size("asked").alias("n_words"),
                     matched.alias("matched"), _longest_passage(same, matched).alias("passage"))
             .where((F.col("matched") >= share * F.col("n_words")) | (F.col("passage") >= PASSAGE)))
    best = F.max(F.struct("matched", (-F.col("word")).alias("early"), "n_words")).alias("best")
    return found.groupBy("id", "doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.early")).alias("word"), "best.matched", "best.n_words")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that hold passages of the stored benchmark."""
    return overlaps(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))

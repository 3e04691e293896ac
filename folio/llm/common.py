"""Helpers of the text operators: stored intermediate tables and fixed-size key filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.session import read_table, ship_package, store

# Cells of a key filter: 2 MB however many keys it holds.
FILTER_BITS = 24


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def row_key() -> Column:
    """A key of a document's id and text, for rows whose ids may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for every hash cell that holds a value of ``column`` (64-bit hashes).

    The filter has a fixed size, so it may be sent to every task whatever the number of
    keys. It lets through all keys and some others; an exact join has to follow.
    """
    cell = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS) + 1
    rows = (keys.where(F.col(column).isNotNull())
            .groupBy(F.bitmap_bucket_number(cell).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect())
    cells = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        start = (row["bucket"] - 1) * 4096
        cells[start:start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return cells


def in_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the uint64 ``hashes`` fall in a cell of ``key_filter``."""
    cell = hashes >> np.uint64(64 - FILTER_BITS)
    return (cells[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0


def held_out(column: str, folds: int, fold: int) -> Column:
    """True where the CRC-32 of an id written as text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int, folds: int = 5, fold: int = 0) -> DataFrame:
    """Texts with a 0/1 ``label`` to learn from: ``doc_id, text, label``, about ``limit`` rows at most.

    Rows of the held-out fold are left out. Above ``limit`` a share of the ids is taken by
    their hash, so the choice is the same in every run.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", folds, fold))
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(thinned(known, "doc_id", limit)), "doc_id")


def thinned(rows: DataFrame, key: str | list[str], limit: int) -> DataFrame:
    """About ``limit`` of the rows, chosen by the hash of ``key``; all of them if there are no more.

    Rows without an id need their text in the key, as they would all be chosen or left out together.
    """
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(1 << 30)) < int((1 << 30) * limit / count))

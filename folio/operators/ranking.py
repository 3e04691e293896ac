"""Rankings with a total order: every tie is broken, so results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def with_rank(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
              rank_col: str = "rank") -> DataFrame:
    """Number the rows of each ``by`` group from 1 in ``order``; ties get different numbers."""
    w = Window.partitionBy(*by).orderBy(*_order(order)) if by else Window.orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, with their rank.

    Filtering directly on ``row_number`` lets Spark insert a partial per-group limit
    before the shuffle, so only ``k`` rows per group and task cross the network.
    """
    return with_rank(df, by, order, rank_col).filter(F.col(rank_col) <= k)


def by_count(count_col: str = "n", key_col: str = "token") -> list[Column]:
    """The report order: count descending, then key ascending by code point."""
    return [F.col(count_col).desc(), F.col(key_col).asc()]


def rank_spread(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Like ``with_rank``, without gathering any group in one task.

    Rows are range-partitioned on (by, order): Spark samples the keys, so one huge group
    spreads over many partitions, each holding a contiguous run of it. Every (partition,
    group) piece is numbered locally, and its offset is the size of the same group's
    pieces in earlier partitions. ``order`` must be a total order within a group.
    """
    from folio.session import cut_lineage

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by] + _order(order)
    pieces = cut_lineage(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local = pieces.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid", *by).orderBy(*_order(order))))
    sizes = pieces.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *by, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_pid", *by])
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def index_names(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Integer ids 0..n-1 for the distinct values of ``col`` in their order, however ``df`` is partitioned."""
    from folio.session import cut_lineage

    names = df.select(col).where(F.col(col).isNotNull()).distinct()
    ids = rank_spread(names, [], [col], id_col)
    return cut_lineage(ids.select(col, (F.col(id_col) - 1).cast("int").alias(id_col)))

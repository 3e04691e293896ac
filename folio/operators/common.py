"""Small plan helpers shared by the operators: checked broadcasts and latest-version picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side; beyond the limit a shuffle join is planned."""
    n = df.count()
    return F.broadcast(df) if n <= limit_rows else df


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    Expressed as a ``max`` over a struct, so the pick is a partial-then-final
    aggregate: hot keys are reduced map-side instead of gathered in one task.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(c).alias(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in columns])


"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import store


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, label`` for every node of a link; ``label`` is the smallest node of its component.

    Each step replaces every node by its smallest neighbour (or itself) and drops the links
    that this closes, so the link table shrinks until it is empty. Links stay in tables
    throughout. Nulls link with nothing.
    """
    links = store(links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                  .distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        # The smallest neighbour of the larger end of a link; a node without smaller ones stays.
        least = store(links.groupBy("b").agg(F.min("a").alias("to")).withColumnRenamed("b", "node"), "smallest")
        labels = store(labels.join(least.withColumnRenamed("node", "label"), "label", "left")
                       .select("node", F.coalesce("to", "label").alias("label")), "labels")
        moved = (links.join(least.select(F.col("node").alias("a"), F.col("to").alias("left")), "a", "left")
                 .join(least.select(F.col("node").alias("b"), F.col("to").alias("right")), "b")
                 .select(F.coalesce("left", "a").alias("a"), F.col("right").alias("b")))
        links = store(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "links")
    return labels

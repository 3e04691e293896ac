"""Mixing sources to target weights by hierarchical token budgets.

Weights apply at each level of a domain, language and source tree. A node that has less text
than its share gives the rest to its siblings; only what a whole family can't use goes to the
family's own siblings. Each source then supplies whole epochs and a token prefix of one more,
in an order that depends only on a seed and the document ids. The prefix ends before or after
the document that crosses the budget, whichever is nearer to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.common import documents, store

# Relative weights of the stored corpus; what is not named weighs 1.
DOMAIN_WEIGHTS = {"web": 4.0, "reference": 3.0, "books": 2.0, "forum": 1.0}
LANGUAGE_WEIGHTS = {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}
BUDGET_SHARE, EPOCHS, SEED = 0.6, 2, 7
BUCKETS = 4096


def source_domain(source: str = "source") -> Column:
    """The domain of a source by its number: five in turn to each; the rest to ``web``."""
    number = F.regexp_extract(source, r"^src(\d{1,6})$", 1).try_cast("int")
    names = F.array(*[F.lit(n) for n in ("web", "reference", "books", "forum")])
    return F.coalesce(F.get(names, (number / 5).cast("int") % 4), F.lit("web"))


def divide(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``children`` (``supply``, ``weight``, ``budget`` of the parent) with each one's ``share``.

    The budget is split by weight; no child gets more than its supply, and what it leaves goes
    to its siblings by weight. Sorted by supply per weight, the common level of the children
    that are not used up is the greatest of the levels below.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "name")
    used = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (children.where("weight > 0").withColumn("level", (F.col("budget") - used) / weights)
            .withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
            .withColumn("share", F.least("supply", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))))
            .drop("level"))


def _weight(name: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.col(name)), F.lit(1.0)).cast("double")


def mix(docs: DataFrame, levels: Sequence[tuple[Column, Mapping[str, float]]], budget_share: float,
        epochs: int = 1, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, as ``row, epoch, n_tokens``.

    ``levels`` lists, from the root down, each level's node name and weights. The budget is
    ``budget_share`` of all tokens (words between white space); a document may appear in up to
    ``epochs`` epochs. ``row`` holds all columns of ``docs`` unchanged. Null names form a node of
    their own. A null or empty text has no tokens and comes along with its epoch's prefix. Rows
    with the same ``doc_id`` stand or fall together, those without one by their text. Names of weight 0 are
    left out, and their share goes to their siblings. An empty table gives an empty result.
    """
    names = [f"level{i}" for i in range(len(levels))]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id").cast("long"))
    rows = docs.select(F.struct("*").alias("row"), words.alias("n_tokens"), key.alias("key"),
                       *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, (c, _) in zip(names, levels)])
    sizes = store(rows.select("key", "n_tokens", *names), "mixing-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    for name, (_, weights) in zip(names, levels):  # what weighs nothing supplies nothing to its family
        leaves = leaves.where(_weight(name, weights) > 0)
    nodes = None
    for depth, (name, (_, weights)) in enumerate(zip(names, levels)):
        parent = names[:depth]
        family = leaves.groupBy(*names[:depth + 1]).agg((F.sum("tokens") * epochs).cast("double").alias("supply"))
        family = family.join(nodes, parent) if parent else family.withColumn("budget", F.lit(total * budget_share))
        shares = divide(family.withColumn("weight", _weight(name, weights)).withColumn("name", F.col(name)), parent)
        nodes = shares.select(*names[:depth + 1], F.col("share").alias("budget"))
    # Whole epochs, and how many tokens of the next one are wanted.
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    plan = store(leaves.join(nodes, names).withColumn("whole", whole)
                 .withColumn("wanted", F.col("budget") - F.col("whole") * F.col("tokens"))
                 .select(*names, "whole", "wanted"), "mixing-plan")

    place = F.xxhash64(F.lit(seed), "whole", "key")
    ordered = sizes.join(plan, names).select(*names, "wanted", "n_tokens", place.alias("place")) \
        .withColumn("bucket", F.shiftright("place", 64 - BUCKETS.bit_length() + 1))
    by_bucket = Window.partitionBy(*names).orderBy("bucket")
    sums = (ordered.groupBy(*names, "wanted", "bucket").agg(F.sum("n_tokens").alias("size"))
            .withColumn("before", F.sum("size").over(by_bucket) - F.col("size"))
            .where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("size") > F.col("wanted"))))
    # Only the bucket in which the prefix ends has to be sorted.
    within = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (ordered.join(sums.select(*names, "bucket", "before"), [*names, "bucket"])
            .withColumn("until", F.col("before") + F.sum("n_tokens").over(within))
            .where(F.col("until") > F.col("wanted"))
            .groupBy(*names, "wanted", "place", "until").agg(F.sum("n_tokens").alias("size"))
            .withColumn("crosses", 2 * (F.col("until") - F.col("wanted")) < F.col("size"))
            .groupBy(*names).agg(F.min(F.struct("place", "crosses")).alias("end")))
    plan = store(plan.join(ends, names, "left"), "mixing-plan")
    chosen = rows.join(plan, names)
    last = F.when(F.col("end").isNull() | (place < F.col("end.place")) | ((place == F.col("end.place")) & F.col("end.crosses")),
                  F.col("whole")).otherwise(F.col("whole") - 1)
    last = F.least(last, F.lit(epochs - 1))
    return (chosen.withColumn("last", last).where("last >= 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("epoch"), "n_tokens"))


def corpus_levels() -> list[tuple[Column, Mapping[str, float]]]:
    """Domain, language and source of the stored documents."""
    return [(source_domain(), DOMAIN_WEIGHTS), (F.col("lang"), LANGUAGE_WEIGHTS), (F.col("source"), {})]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents mixed to the target weights: 60 % of all tokens, at most two epochs."""
    return mix(documents(spark, data_dir), corpus_levels(), BUDGET_SHARE, EPOCHS).select(
        "row.doc_id", "epoch", "n_tokens", "row.lang", "row.source")

"""Close pairs within large regions, found by how the members differ from a pivot.

For a pivot ``P`` let ``D(x)`` be the elements in which ``x`` and ``P`` differ. Two sets differ from each
other exactly where their differences do, so a region divides again by single elements of ``D``:

* a member close enough to ``P`` is linked to it; two such members need no comparison;
* by the triangle inequality the sizes of ``D(x)`` and ``D(y)`` are at most as far apart as a link allows;
* within this window a link needs a shared part of ``D(x)`` and ``D(y)``, so each member is copied to the
  regions of its first few differing elements, and two linked ones meet in at least one of them.

What all members share drops out of ``D``. Variants of one text, which have nearly everything in
common, thus meet only where they changed alike. A region that stays large gets a pivot of its own.
It never holds its parent's pivot, so the division ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.common import store

# Regions with at most this many members on the nearer side are compared pair by pair.
SMALL = 256
# About as many members of a region tell which elements are frequent in it.
SAMPLED = 64


def _prefixes(rows: DataFrame, allowed: Callable[[Column, Column], Column], percent: int) -> DataFrame:
    """Size of each difference, whether the pivot is linked, and how many first elements must be looked at.

    ``nearer`` elements suffice if the partner differs from the pivot at least as much, ``farther`` if at most.
    """
    n, m, size = F.col("n"), F.col("m"), F.size("difference")
    reach = F.floor(allowed(n, F.floor(n * 100 / percent))).cast("int")
    # A partner of a linked member matters only if it isn't linked itself.
    free = F.when(F.col("linked"), F.floor(allowed(F.ceil(n * percent / 100), m)).cast("int") + 1).otherwise(1)

    def first(least: Column) -> Column:
        shared = F.greatest(F.ceil((F.col("size") + least - F.col("reach")) / 2).cast("int"), F.lit(1))
        return F.greatest(F.col("size") - shared + 1, F.lit(0))

    rows = rows.withColumn("size", size).withColumn("linked", size <= allowed(n, m)) \
        .withColumn("reach", reach).withColumn("free", free)
    nearer, farther = F.greatest("size", "free"), F.greatest(F.col("size") - F.col("reach"), "free")
    rows = (rows.withColumn("nearer", F.when(nearer <= F.col("size") + F.col("reach"), first(nearer)).otherwise(0))
            .withColumn("farther", F.when(farther <= F.col("size"), first(farther)).otherwise(0)))
    return rows.select("region", "pivot", "item", "n", "size", "linked", "nearer", "farther",
                       F.slice("difference", F.lit(1), F.greatest("nearer", "farther")).alias("difference"))


def _rare_first(rows: DataFrame, differences: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``differences`` with the elements in one order for each region: those frequent among its members last."""
    size = rows.groupBy("region").agg(F.count("*").alias("size"))
    some = rows.join(size, "region").where(F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / SAMPLED)) == 0).drop("size")
    frequent = (differences(some).select("region", F.explode("difference").alias("element"))
                .groupBy("region", "element").count().where("count > 1").groupBy("region")
                .agg(F.array_sort(F.collect_list(F.struct("count", "element"))).alias("frequent")))
    frequent = frequent.select("region", F.col("frequent.element").alias("frequent"))
    known = F.coalesce("frequent", F.array().cast("array<long>"))
    return differences(rows).join(frequent, "region", "left").withColumn(
        "difference", F.concat(F.sort_array(F.array_except("difference", known)), F.array_intersect(known, "difference")))


def close_pairs(members: DataFrame, differences: Callable[[DataFrame], DataFrame],
                allowed: Callable[[Column, Column], Column], percent: int) -> tuple[DataFrame, DataFrame]:
    """Links to pivots, and the other pairs that may be linked, among members of the same region.

    ``members`` has ``region, item``. ``differences`` adds to rows of ``region, pivot, item`` the set sizes ``n``
    of the item and ``m`` of the pivot and the array ``difference`` without repeats.
    Sets of sizes ``n`` and ``m`` are linked if they differ in at most ``allowed(n, m)`` elements, which implies that the smaller has ``percent`` of the larger one's size.

    Both results have ``pivot, class``. Every linked pair is in one of them or has both ends linked to one pivot.
    """
    spark = members.sparkSession
    empty = spark.createDataFrame([], "pivot long, class long")
    links, pairs = empty, empty
    cells = members.select(F.lit(0).cast("long").alias("parent"), F.col("region").alias("cell"), "item")
    while True:
        # The most central member is in the most regions. Regions of one parent with the same pivot are one.
        weight = cells.groupBy("parent", "item").agg(F.count("*").alias("weight"))
        pivots = (cells.join(weight, ["parent", "item"]).groupBy("parent", "cell")
                  .agg(F.max_by("item", F.struct("weight", "item")).alias("pivot")))
        rows = store(cells.join(pivots, ["parent", "cell"]).where("item != pivot")
                     .select(F.xxhash64("parent", "pivot").alias("region"), "pivot", "item").distinct(), "region-members")
        rows = store(_prefixes(_rare_first(rows, differences), allowed, percent), "region-differences")
        links = links.unionByName(rows.where("linked").select("pivot", F.col("item").alias("class")))

        entries = rows.select("region", "item", "n", "size", "linked", "nearer", "farther",
                              F.posexplode("difference").alias("place", "element"))
        near = F.col("place") < F.col("nearer")
        counts = store(entries.groupBy("region", "element").agg(F.count_if(near).alias("near"), F.count("*").alias("all"),
                                                                F.count_if(~F.col("linked")).alias("free"))
                       .where("near > 0 AND all > 1 AND free > 0").select("region", "element", "near"), "region-sizes")
        left = entries.join(counts.where(F.col("near") <= SMALL), ["region", "element"]).where(near)
        left = left.select("region", "element", *(F.col(c).alias(f"{c}_a") for c in ("item", "n", "size", "linked", "place")))
        right = entries.where(F.col("place") < F.col("farther"))
        room = allowed(F.col("n_a"), F.col("n"))
        later = (F.col("size") > F.col("size_a")) | ((F.col("size") == F.col("size_a")) & (F.col("item") > F.col("item_a")))
        # Elements up to the first common one are not shared, which bounds what the two can share.
        shared = F.least(F.col("size") - F.col("place"), F.col("size_a") - F.col("place_a"))
        met = (left.join(right, ["region", "element"])
               .where(later & ~(F.col("linked") & F.col("linked_a")) & (F.col("size") - F.col("size_a") <= room)
                      & (F.col("size") + F.col("size_a") - 2 * shared <= room)))
        pairs = pairs.unionByName(met.select(F.col("item_a").alias("pivot"), F.col("item").alias("class")))
        counts = counts.where(F.col("near") > SMALL)
        if counts.isEmpty():
            return links, pairs
        cells = (entries.join(counts, ["region", "element"])
                 .select(F.col("region").alias("parent"), F.col("element").alias("cell"), "item"))

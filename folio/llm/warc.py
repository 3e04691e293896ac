"""Fixity audit of WARC replicas with Merkle trees.

Every record has a SHA-256 hash. A file's byte range is cut into equal ranges; a range's
hash covers the records that begin in it, in order, and each level above covers ``FANOUT``
ranges of the one below. Two replicas are compared from the roots down, following only the
branches that differ, so an intact archive costs one comparison a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.common import store

RANGE_BITS, FANOUT_BITS, LEVELS = 16, 4, 6  # 64 KB ranges; the root spans 64 GB
RECORDS_PER_FILE = 1000


def warc_records(pages: DataFrame, per_file: int = RECORDS_PER_FILE, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Web pages as WARC resource records: ``file, offset, length, record``.

    ``pages`` has ``page_id``, ``url`` and ``html``; records lie in their file by ``page_id``.
    Null addresses and bodies are empty, and repeated rows are each a record. ``date`` is when the pages were
    archived (UTC). Files hold about ``per_file`` records each.
    """
    files = max(1, -(-pages.count() // per_file))
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
                    F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    records = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).cast("int").alias("file"), "page_id",
                           F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    records = records.withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record")


def _tree(records: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Record hashes and the node hashes of every level, leaves first."""
    leaves = store(records.select("file", F.col("offset").cast("long").alias("offset"),
                                  F.col("length").cast("long").alias("length"),
                                  F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash")), "record-hashes")
    place = F.shiftright("offset", RANGE_BITS)
    part = F.concat_ws(":", "offset", "length", "hash")
    levels = []
    for _ in range(LEVELS):
        below = leaves if not levels else levels[-1]
        nodes = below.groupBy("file", place.alias("node")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
        levels.append(store(nodes.select("file", "node", F.sha2(F.array_join("parts", ","), 256).alias("hash")),
                            "merkle-nodes"))
        place = F.shiftright("node", FANOUT_BITS)
        part = F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, "0"), "hash")
    return leaves, levels


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file, offset, problem, first_hash, second_hash``.

    Both have ``file, offset, length, record``. ``problem`` is ``damaged``, ``missing`` (only in
    the first) or ``added`` (only in the second); a record with another stored length is damaged too. A null record counts as an empty one; rows
    without a file or offset take no part. Intact replicas, and two empty ones, give no rows.
    """
    usable = F.col("file").isNotNull() & F.col("offset").isNotNull()
    (left, left_levels), (right, right_levels) = (_tree(r.where(usable)) for r in (first, second))
    suspects = None
    for a, b in zip(reversed(left_levels), reversed(right_levels)):
        if suspects is not None:
            parents = suspects.withColumnRenamed("node", "parent")
            a, b = (x.withColumn("parent", F.shiftright("node", FANOUT_BITS)).join(parents, ["file", "parent"], "left_semi")
                    for x in (a, b))
        suspects = store(a.select("file", "node", F.col("hash").alias("first_hash"))
                         .join(b.select("file", "node", F.col("hash").alias("second_hash")), ["file", "node"], "full")
                         .where(~F.col("first_hash").eqNullSafe(F.col("second_hash"))).select("file", "node"),
                         "merkle-suspects")
    left, right = (x.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(suspects, ["file", "node"], "left_semi")
                   .groupBy("file", "offset").agg(
                       F.array_join(F.array_sort(F.collect_list("hash")), ",").alias(f"{name}_hash"),
                       F.array_sort(F.collect_list(F.concat_ws(":", "hash", "length"))).alias(f"{name}_records"))
                   for x, name in ((left, "first"), (right, "second")))
    problem = (F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "added")
               .otherwise("damaged"))
    return (left.join(right, ["file", "offset"], "full").where(~F.col("first_records").eqNullSafe(F.col("second_records")))
            .select("file", "offset", problem.alias("problem"), "first_hash", "second_hash"))

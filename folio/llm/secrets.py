"""Secret scans over every version of every file, each distinct content read once.

A ledger keeps, for each content address (SHA-256 of the text) and rule version, the spans
that the rules found. A scan addresses all versions, reads only contents the ledger has not
seen under this rule version, adds them, and joins the findings back to every path. All
steps are DataFrame functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from folio.llm.common import documents
from folio.session import job_path

# Kind: pattern, group whose length counts, and that group's least length. Order breaks ties.
RULES: Mapping[str, tuple[str, int, int]] = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"
LEDGER_SCHEMA = f"blob binary, spans {SPANS}, rule_version string"


def version_of(rules: Mapping[str, tuple[str, int, int]]) -> str:
    """A version that changes with the rules, so that findings of other rules aren't taken for theirs."""
    return hashlib.sha256(repr(list(rules.items())).encode()).hexdigest()[:16]


def _matches(text: Column, place: int, kind: str, rule: tuple[str, int, int]) -> Column:
    """A rule's leftmost non-overlapping matches in order, each with the length of the text since the one before."""
    pattern, group, least = rule
    if group == 0:
        # Runs are maximal, so a run that is too short can be left out of the pattern itself.
        least_run = least - len(pattern.partition("[")[0])
        pattern = pattern[:-1] + "{%d,}" % least_run
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    return F.zip_with(found, between, lambda match, gap: F.struct(
        F.lit(place).alias("place"), F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("length"),
        (F.length(F.regexp_extract(match, pattern, group)) >= least if group else F.lit(True)).alias("kept")))


def scan_blobs(blobs: DataFrame, rules: Mapping[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """``blob, spans`` of every row of ``blob, content``, spans by start and then by the rules' order.

    Positions, in code points, are running sums over a text's matches, so that the work grows with their number.
    """
    matches = F.concat(*[_matches(F.col("content"), i, kind, rule) for i, (kind, rule) in enumerate(rules.items())])
    order = Window.partitionBy("blob", "match.place").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(order).cast("int")
    rows = blobs.select("blob", F.posexplode_outer(matches).alias("number", "match")).withColumn("end", end)
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "match.place", "match.kind", "end")
    return rows.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("match.kept"), span))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: Mapping[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """Every row of ``versions`` (``path``, ``content``) with the ``spans`` found in its content.

    ``ledger`` is a folder that this function creates and appends to; contents that an earlier
    scan with the same rules has read are not read again. A null content is an empty one. Repeated rows are each returned.
    """
    spark, version = versions.sparkSession, version_of(rules)
    addressed = versions.select("path", F.coalesce("content", F.lit("")).alias("content")) \
        .withColumn("blob", F.unhex(F.sha2("content", 256)))
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule_version") == version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    unseen = addressed.select("blob", "content")
    if known is not None:
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    (scan_blobs(unseen.dropDuplicates(["blob"]), rules)
     .select("blob", F.col("spans").cast(SPANS).alias("spans"), F.lit(version).alias("rule_version"))
     .write.mode("append").parquet(ledger))
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where((F.col("rule_version") == version) & (F.size("spans") > 0)).dropDuplicates(["blob"])
             .select("blob", "spans"))
    none = F.array().cast(SPANS)
    return (addressed.select("path", "blob").join(found, "blob", "left")
            .select("path", "blob", F.coalesce("spans", none).alias("spans")))


def secret_findings(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in the stored documents: counts by kind, the spans and a digest of them.

    With the ``ledger`` of an earlier run only texts that are new since then are read.
    """
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = scan_versions(docs, ledger or job_path(spark, "secret-ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in RULES]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed, 256).alias("base_sha256"),
                        listed.alias("spans"))

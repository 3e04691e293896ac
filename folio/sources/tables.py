"""Keyed Parquet tables with whole-version commits, for upserts and resumable jobs.

Without a transactional table format on the classpath, a MERGE is emulated the usual
Spark way: combine the current version with the new rows (anti-join + union, or a
re-aggregation), cut the lineage, and write the result as the next ``version=N``
folder. Writing version N again (a replayed
batch, a job resumed after a stop) replaces it instead of adding rows, so every
step is idempotent. Readers take the greatest committed version, also when it is empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from folio.session import cut_lineage

VERSION = "version"
_VERSION_DIR = re.compile(r"/version=(\d+)/")


class KeyedTable:
    """A table at ``path`` whose rows are unique on ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def current_version(self) -> int:
        """The greatest committed version, 0 when the table is missing.

        Found from the file listing alone; no data is read.
        """
        try:
            files = self.spark.read.parquet(self.path).inputFiles()
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return 0
        return max((int(m.group(1)) for f in files if (m := _VERSION_DIR.search(f))), default=0)

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of ``version`` (default: the latest), None when nothing was committed."""
        v = self.current_version() if version is None else version
        return self.spark.read.parquet(self._folder(v)) if v else None

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"

    def read_or_empty(self, schema) -> DataFrame:
        """The latest rows, or an empty frame of ``schema`` when nothing was committed."""
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], schema)

    def commit(self, rows: DataFrame, version: int, reads_self: bool = True) -> DataFrame:
        """Write ``rows`` as ``version`` (replacing it if it exists) and return them as stored.

        Rows computed from this table are materialised first, since a job may not
        overwrite a path it is reading; ``reads_self=False`` skips that copy.
        """
        staged = cut_lineage(rows) if reads_self else rows
        staged.write.mode("overwrite").parquet(self._folder(version))
        return self.read(version)

    def upsert(self, rows: DataFrame, version: int | None = None,
               combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
        """Merge ``rows`` into the version before ``version`` and commit the result.

        By default rows replace the stored rows with the same keys (MERGE ... UPDATE/INSERT).
        ``combine(old, new)`` may instead fold the two, e.g. by re-aggregating on the keys.
        """
        target = self.current_version() + 1 if version is None else version
        previous = self.read(target - 1) if target > 1 else None
        if previous is None:
            return self.commit(rows, target, reads_self=False)
        if combine is not None:
            merged = combine(previous, rows)
        else:
            kept = previous.join(rows.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(rows)
        return self.commit(merged, target)

"""Session helpers: table access, shared work folders and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh temporary folder, since every node of a local
    session shares the same disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="folio-checkpoints-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def job_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/folio/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors replay nothing upstream."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Later stages then start from files that outlive any executor. These are compressed by column,
    so tables with names take a fraction of what ``cut_lineage`` writes.
    """
    spark = df.sparkSession
    path = job_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``folio`` importable by Python workers, once per Spark application.

    Operators that run Python on executors (HTML, archive and heavy-hitter helpers)
    call this; it zips the installed package and adds it with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="folio-pyfiles-")
    archive = os.path.join(out_dir, "folio.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)

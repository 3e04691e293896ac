"""Stored files as documents: plain text, zip archives and paged scans.

Input is a binary file listing ``(path, modificationTime, length, content)``, as made by
``spark.read.format("binaryFile")`` (see ``read_binary_files``) or stored as a table.
Decoding is strict UTF-8 in the JVM: undecodable bytes fail the job instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.session import ship_package

FORM_FEED = "\x0c"


def read_binary_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` matching ``glob``, recursively, as raw bytes with its path."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root))


def read_text_files(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Each matching file directly in ``folder`` as one whole-text row: path, text.

    ``wholetext`` keeps a file in one row (with CR and BOM as stored), so parallelism is
    per file.
    """
    df = spark.read.text(folder, wholetext=True, pathGlobFilter=glob)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def scan_text_corpus(files: DataFrame, suffix: str = ".txt") -> DataFrame:
    """One document per ``.txt`` file: corpus (its directory), path, text, n_chars.

    The text is the content decoded as UTF-8 and otherwise unchanged (BOM and CR kept).
    """
    docs = files.filter(F.col("path").endswith(suffix)).select(
        T.directory_of("path").alias("corpus"), "path", F.decode("content", "UTF-8").alias("text"))
    return docs.select("corpus", "path", "text", F.length("text").cast("int").alias("n_chars"))


def _zip_batches(suffix: str):
    def run(batches):
        import io
        import zipfile

        import pyarrow as pa

        for rb in batches:
            paths, contents = rb.column(0).to_pylist(), rb.column(1).to_pylist()
            out_path, out_member, out_bytes = [], [], []
            for path, content in zip(paths, contents):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or not info.filename.endswith(suffix):
                            continue
                        out_path.append(path)
                        out_member.append(info.filename)
                        out_bytes.append(archive.read(info))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_path, pa.string()), pa.array(out_member, pa.string()),
                 pa.array(out_bytes, pa.binary())], names=["path", "member", "content"])
    return run


def scan_zip_members(files: DataFrame, suffix: str = ".txt", archive_suffix: str = ".zip") -> DataFrame:
    """One document per ``.txt`` member of every archive: corpus, path, member, text.

    Archives are expanded on the workers; member bytes go back to the JVM for decoding.
    """
    ship_package(files.sparkSession)
    members = (files.filter(F.col("path").endswith(archive_suffix)).select("path", "content")
               .mapInArrow(_zip_batches(suffix), "path string, member string, content binary"))
    return members.select(T.directory_of("path").alias("corpus"), "path", "member",
                          F.decode("content", "UTF-8").alias("text"))


def _decoded_pages(decoder):
    def run(batches):
        import pyarrow as pa

        for rb in batches:
            paths, contents = rb.column(0).to_pylist(), rb.column(1).to_pylist()
            out_path, out_pages = [], []
            for path, content in zip(paths, contents):
                out_path.append(path)
                out_pages.append(list(decoder(content)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_path, pa.string()), pa.array(out_pages, pa.list_(pa.string()))],
                names=["path", "pages"])
    return run


def scan_paged_documents(files: DataFrame, suffix: str = ".pages", decoder=None) -> DataFrame:
    """One row per page of every paged scan: corpus, path, page_no (1-based), text.

    By default the content is UTF-8 text whose pages are separated by form feeds (a
    file with k form feeds has k + 1 pages), split in the JVM. A ``decoder(bytes) ->
    list[str]`` (for instance a PDF text extractor) runs on the workers instead.
    """
    if decoder is not None:
        ship_package(files.sparkSession)
        pages = (files.filter(F.col("path").endswith(suffix)).select("path", "content")
                 .mapInArrow(_decoded_pages(decoder), "path string, pages array<string>"))
        return pages.select(T.directory_of("path").alias("corpus"), "path",
                            F.posexplode("pages").alias("_p", "text")) \
            .select("corpus", "path", (F.col("_p") + 1).cast("int").alias("page_no"), "text")
    pages = files.filter(F.col("path").endswith(suffix)).select(
        "path", F.split(F.decode("content", "UTF-8"), FORM_FEED, -1).alias("pages"))
    return pages.select(T.directory_of("path").alias("corpus"), "path",
                        F.posexplode("pages").alias("_p", "text")) \
        .select("corpus", "path", (F.col("_p") + 1).cast("int").alias("page_no"), "text")


def text_documents(files: DataFrame) -> DataFrame:
    """Plain ``.txt`` files and ``.txt`` archive members together: corpus, path, member, text.

    ``member`` is null for plain files; (path, member) names a document.
    """
    plain = scan_text_corpus(files).select("corpus", "path", F.lit(None).cast("string").alias("member"),
                                           "text")
    return plain.unionByName(scan_zip_members(files))

"""Stored web pages: fetch selection, quarantine, link and fragment extraction.

Pages arrive as a crawl log ``(page_id, url, fetched_at, status, html, ...)``, one row per
HTTP fetch. Parsing runs on the workers in Arrow batches (``mapInArrow``); everything
else is built-in Spark. Arrow batches are capped in bytes as well as rows
(``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MB by default), so a partition of
large pages reaches Python in bounded pieces. Of these, only about ``PARSED_BYTES`` of pages at a
time become Python objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.common import latest_by
from folio.session import ship_package

INDEX_MARK = "/authors/"
BOOK_MARK = "/books/"
SITE_BASE = "https://library.example/"
# About as many bytes of pages are parsed at once.
PARSED_BYTES = 1 << 20


def usable(pages: DataFrame) -> Column:
    """A fetch that carries a page: status 200 and a body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """Per URL, the latest usable fetch (greatest fetched_at, then page_id): url, page_id, fetched_at.

    Only narrow columns take part in the shuffle; the page bodies stay put.
    """
    ok = pages.filter(usable(pages)).select("url", "page_id", "fetched_at")
    return latest_by(ok, ["url"], ["fetched_at", "page_id"], ["page_id", "fetched_at"])


def latest_pages(pages: DataFrame) -> DataFrame:
    """The crawl rows that are the latest usable fetch of their URL."""
    winners = latest_fetch_ids(pages).select("page_id")
    return pages.join(winners, "page_id", "left_semi")


def crawl_latest_pages(pages: DataFrame) -> DataFrame:
    """One row per URL with a usable fetch: url, page_id, fetched_at, html, n_fetches (all fetches)."""
    picked = (pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.when(usable(pages), F.struct("fetched_at", "page_id"))).alias("_w"))
        .filter(F.col("_w").isNotNull())
        .select("url", F.col("_w.page_id").alias("page_id"), "n_fetches"))
    bodies = pages.select("page_id", "fetched_at", "html")
    return (picked.join(bodies, "page_id")
            .select("url", "page_id", "fetched_at", "html", "n_fetches"))


def crawl_fetch_quarantine(pages: DataFrame) -> DataFrame:
    """Fetches without a usable page: page_id, url, status, reason (http_error or empty_body)."""
    return (pages.filter(~usable(pages))
            .select("page_id", "url", "status",
                    F.when(F.col("status") != 200, F.lit("http_error"))
                    .otherwise(F.lit("empty_body")).alias("reason")))


def index_pages(pages: DataFrame, mark: str = INDEX_MARK) -> DataFrame:
    return pages.filter(usable(pages) & F.col("url").contains(mark))


def book_pages(pages: DataFrame, mark: str = BOOK_MARK) -> DataFrame:
    return pages.filter(usable(pages) & F.col("url").contains(mark))


def _few_pages(batches):
    """The same rows in record batches with about ``PARSED_BYTES`` of ``html``, or one larger page, each."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("html")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < len(ends):
            end = max(row + 1, int(np.searchsorted(ends, ends[row] - sizes[row] + PARSED_BYTES, "right")))
            yield batch.slice(row, end - row)
            row = end


def _links_batches(marker: str, base: str):
    def run(batches):
        import pyarrow as pa

        from folio.functions.markup import scan_links

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                            ("link_pos", pa.int32()), ("link", pa.string())])
        for rb in _few_pages(batches):
            ids, urls, htmls = (rb.column(i).to_pylist() for i in range(3))
            out_id, out_url, out_pos, out_link = [], [], [], []
            for pid, url, html in zip(ids, urls, htmls):
                for pos, href in enumerate(scan_links(html, marker), 1):
                    out_id.append(pid)
                    out_url.append(url)
                    out_pos.append(pos)
                    out_link.append(base + href)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_id, pa.int64()), pa.array(out_url, pa.string()),
                 pa.array(out_pos, pa.int32()), pa.array(out_link, pa.string())], schema=schema)
    return run


def extract_links(pages: DataFrame, marker: str = "online", base: str = SITE_BASE) -> DataFrame:
    """Anchors whose markup contains ``marker`` and that have an href: page_id, url, link_pos, link.

    ``link`` is ``base`` followed by the href as written; link_pos numbers a page's
    emitted links from 1 in document order. Give the index fetches to scan.
    """
    ship_package(pages.sparkSession)
    return (pages.select("page_id", "url", "html")
            .mapInArrow(_links_batches(marker, base),
                        "page_id long, url string, link_pos int, link string"))


def first_links(links: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` links of each page fetch, repeats included."""
    return links.filter(F.col("link_pos") <= n)


def resolve_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair links with the latest usable fetch of the URL they name (exact match, inner).

    Returns index_page_id, link_pos, link, book_page_id; a link listed twice gives two rows.
    """
    latest = latest_fetch_ids(pages).select(F.col("url").alias("link"),
                                            F.col("page_id").alias("book_page_id"))
    return (links.select(F.col("page_id").alias("index_page_id"), "link_pos", "link")
            .join(latest, "link")
            .select("index_page_id", "link_pos", "link", "book_page_id"))


def missing_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Linked URLs without a usable fetch: url, reason, n_fetches, n_authors.

    ``links`` holds corpus (the page that links) and link. The reason is that of the latest fetch:
    http_error or empty_body, or not_fetched if there is none. URLs are compared exactly.
    """
    linked = links.groupBy(F.col("link").alias("url")).agg(F.countDistinct("corpus").alias("n_authors"))
    last = F.max(F.struct("fetched_at", "page_id", "status"))["status"]
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"), last.alias("status"),
                                       F.bool_or(usable(pages)).alias("stored"))
    reason = (F.when(F.col("n_fetches").isNull(), "not_fetched").when(F.col("status") != 200, "http_error")
              .otherwise("empty_body"))
    return (linked.join(fetches, "url", "left").filter(~F.coalesce("stored", F.lit(False)))
            .select("url", reason.alias("reason"), F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
                    "n_authors"))


def _fragment_batches(container: str, tag: str, flat: bool):
    def run(batches):
        import pyarrow as pa

        from folio.functions.markup import scan_fragments

        for rb in _few_pages(batches):
            ids, htmls = rb.column(0).to_pylist(), rb.column(1).to_pylist()
            if flat:
                out_id, out_pos, out_text = [], [], []
                for pid, html in zip(ids, htmls):
                    for pos, text in enumerate(scan_fragments(html, container, tag), 1):
                        out_id.append(pid)
                        out_pos.append(pos)
                        out_text.append(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out_id, pa.int64()), pa.array(out_pos, pa.int32()),
                     pa.array(out_text, pa.string())], names=["page_id", "pos", "text"])
            else:
                texts = [scan_fragments(html, container, tag) for html in htmls]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(texts, pa.list_(pa.string()))],
                    names=["page_id", "fragments"])
    return run


def extract_fragments(pages: DataFrame, container: str = "div", tag: str = "span") -> DataFrame:
    """Text of every ``tag`` element inside each page's first ``container``: page_id, pos, text."""
    ship_package(pages.sparkSession)
    return (pages.select("page_id", "html")
            .mapInArrow(_fragment_batches(container, tag, True), "page_id long, pos int, text string"))


def fragment_arrays(pages: DataFrame, container: str = "div", tag: str = "span") -> DataFrame:
    """Like ``extract_fragments`` but one row per page with its fragments in order.

    Keeping a page's fragments in one row lets cleaning and joining run without a shuffle.
    """
    ship_package(pages.sparkSession)
    return (pages.select("page_id", "html")
            .mapInArrow(_fragment_batches(container, tag, False),
                        "page_id long, fragments array<string>"))

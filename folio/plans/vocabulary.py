"""Vocabulary sizes of books, authors, languages and the library, kept current as pages arrive.

A table keeps a distinct-count sketch and the letter counts of every book. Sketches are merged
upwards, so only books whose stored fetch changed are parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators import text as ops
from folio.operators.common import latest_by
from folio.plans.library import book_tokens, corpus_links, corpus_names
from folio.session import cut_lineage
from folio.sources import pages as P
from folio.sources.buckets import BucketTable

# 2 ** 14 registers: a standard error below 1 %, in at most 16 KB a book.
SKETCH_BITS = 14


def summaries(pages: DataFrame, books: DataFrame) -> DataFrame:
    """Sketch and letter counts of the given fetches (url, page_id, fetched_at); both null without words."""
    tokens = book_tokens(pages, books.select(F.col("page_id").alias("book_page_id")))
    words = ops.word_frequency(tokens.select(F.col("book_page_id").alias("page_id"),
                                             F.explode("tokens").alias("token")), ["page_id"])
    words = cut_lineage(words)
    sketches = words.groupBy("page_id").agg(F.hll_sketch_agg("token", SKETCH_BITS).alias("words"))
    letters = ops.letter_frequency(words, ["page_id"]).groupBy("page_id").agg(
        F.collect_list(F.struct("ch", "n")).alias("letters"))
    return books.join(sketches, "page_id", "left").join(letters, "page_id", "left")


def vocabulary_sizes(pages: DataFrame, table_path: str, run: int) -> DataFrame:
    """Estimated distinct words per book, author, language and library: level, name, n_books, distinct_words.

    ``pages`` is the whole crawl so far, ``table_path`` holds the books' summaries between runs and ``run``
    counts the runs; repeating the last one changes nothing. Books are those that author indexes link and
    the crawl holds. A book counts once in each row, whoever links it; outdated fetches don't count.
    """
    table = BucketTable(pages.sparkSession, table_path, "url string, page_id long, fetched_at timestamp, "
                        "words binary, letters array<struct<ch: string, n: bigint>>", ["url"])
    links = cut_lineage(corpus_links(pages).groupBy("corpus", F.col("link").alias("url"))
                        .agg(F.count(F.lit(1)).alias("times")))
    linked = P.latest_fetch_ids(pages).join(links, "url", "left_semi")
    changed = cut_lineage(linked.join(table.read().select("url", "page_id"), ["url", "page_id"], "left_anti"))
    table.merge(summaries(pages, changed), run, lambda rows: latest_by(
        rows, ["url"], ["fetched_at", "page_id"], ["page_id", "fetched_at", "words", "letters"]))

    books = table.read()
    found = links.join(books.select("url", "letters"), "url")
    letters = (found.select("corpus", "times", F.inline("letters"))
               .groupBy("corpus", "ch").agg(F.sum(F.col("n") * F.col("times")).alias("n")))
    signatures = corpus_names(pages).join(ops.signature(letters, ["corpus"]), "corpus", "left") \
        .select("corpus", F.coalesce("signature", F.lit("")).alias("signature"))
    authors = cut_lineage(ops.detect_language(signatures).select("corpus", "language"))

    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (
        ("author", F.col("corpus")), ("language", F.col("language")), ("library", F.lit("all")))])
    own = F.array(F.struct(F.lit("book").alias("level"), F.col("url").alias("name")))
    members = found.join(authors, "corpus").select("url", F.inline(F.concat(levels, own))).distinct()
    sizes = members.join(books.select("url", "words"), "url").groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("n_books"), F.hll_sketch_estimate(F.hll_union_agg("words")).alias("size"))
    library = pages.sparkSession.createDataFrame([("library", "all")], "level string, name string")
    names = authors.select(F.inline(levels)).unionByName(library).unionByName(members.select("level", "name")).distinct()
    return names.join(sizes, ["level", "name"], "left").select(
        "level", "name", F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"),
        F.coalesce("size", F.lit(0)).cast("double").alias("distinct_words"))

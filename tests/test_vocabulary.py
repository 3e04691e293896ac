"""Vocabulary sizes from stored sketches against exact counts, after a second batch of pages."""

import os
import tempfile
from unittest import mock

from pyspark.sql import functions as F

from folio.plans import library, vocabulary
from folio.sources import pages as P


def test_sizes_after_two_runs_are_close_to_exact_counts(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crawled_pages.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="folio-vocabulary-"), "t")
    vocabulary.vocabulary_sizes(pages.filter("fetched_at < '2020-07-01'"), path, 0).collect()
    rows = vocabulary.vocabulary_sizes(pages, path, 1).collect()

    urls = {r.page_id: r.url for r in P.latest_fetch_ids(pages).collect()}
    language = {r.corpus: r.language for r in library.detect_language(spark, sf001).collect()}
    books = library.corpus_books(pages)
    words = {urls[r.book_page_id]: set(r.tokens) for r in library.book_tokens(pages, books).collect()}
    want = {("library", "all"): set()}
    for corpus, lang in language.items():
        want |= {("author", corpus): set(), ("language", lang): want.get(("language", lang), set())}
    for r in books.collect():
        url = urls[r.book_page_id]
        for key in (("author", r.corpus), ("language", language[r.corpus]), ("library", "all"), ("book", url)):
            want.setdefault(key, set()).add(url)
    got = {(r.level, r.name): r for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(got)
    for key, linked in want.items():
        exact = len(set().union(*(words[u] for u in linked)))
        assert got[key].n_books == len(linked) and abs(got[key].distinct_words - exact) <= 0.05 * exact

    with mock.patch.object(vocabulary, "summaries", wraps=vocabulary.summaries) as parsed:
        again = vocabulary.vocabulary_sizes(pages, path, 2).collect()
    assert parsed.call_args.args[1].count() == 0 and sorted(again) == sorted(rows)


def test_empty_crawl_has_only_the_library(spark, sf001):
    none = spark.read.parquet(f"{sf001}/crawled_pages.parquet").filter(F.lit(False))
    path = os.path.join(tempfile.mkdtemp(prefix="folio-vocabulary-"), "t")
    assert [tuple(r) for r in vocabulary.vocabulary_sizes(none, path, 0).collect()] == [("library", "all", 0, 0.0)]

"""Nouns of several words, and linked pages that the store lacks."""

import datetime as dt

from pyspark.sql import functions as F

from folio.operators import text as ops
from folio.plans import library
from folio.sources import pages as P


def _occurrences(tokens, phrase):
    words = phrase.split("_")
    return sum(tokens[i:i + len(words)] == words for i in range(len(tokens) - len(words) + 1))


def test_every_run_of_words_counts(spark):
    texts = {1: "a b a b a b c", 2: "a", 3: "", 4: "b c b c a b c d"}
    docs = spark.createDataFrame([(i, t.split()) for i, t in texts.items()], "id long, tokens array<string>")
    names = ["a_b_a", "a_b", "b_c", "a_b_c_d", "d_a", "a__b", "A_b"]
    phrases = spark.createDataFrame([(p,) for p in names], "phrase string")
    want = {(i, p, n) for i, t in texts.items() for p in names if (n := _occurrences(t.split(), p))}
    assert {tuple(r) for r in ops.count_phrases(docs, "id", phrases).collect()} == want
    assert ops.count_phrases(docs, "id", phrases.limit(0)).count() == 0


def test_phrases_of_books_equal_a_plain_search(spark, sf001):
    books = {}
    for r in library.html_corpus_words(spark, sf001).orderBy("corpus", "link_pos", "token_pos").collect():
        books.setdefault((r.corpus, r.link_pos), []).append(r.token)
    names = {"_".join(t[i:i + k]) for t in books.values() for i, k in ((0, 2), (5, 3), (9, 2), (20, 2)) if len(t) > 25}
    synsets = spark.createDataFrame([("n", [p, None, "single"]) for p in names] + [("v", ["the_verb"]), ("n", None)],
                                    "pos string, lemma_names array<string>")
    starts = {}
    for p in names:
        starts.setdefault(p.split("_")[0], []).append(p)
    counts = {}
    for (corpus, _pos), tokens in books.items():
        for i, token in enumerate(tokens):
            for p in starts.get(token, ()):
                words = p.split("_")
                if tokens[i:i + len(words)] == words:
                    counts[corpus, p] = counts.get((corpus, p), 0) + 1
    pages = spark.read.parquet(f"{sf001}/crawled_pages.parquet")
    got = library.phrases_in(pages, ops.phrase_lexicon(synsets)).collect()
    assert {(r.corpus, r.phrase): r.n for r in got} == counts and len(got) == len(counts) > 0
    for corpus in {r.corpus for r in got}:
        rows = sorted((r for r in got if r.corpus == corpus), key=lambda r: r["rank"])
        assert [(-r.n, r.phrase) for r in rows] == sorted((-r.n, r.phrase) for r in rows)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_missing_links_name_the_latest_reason(spark):
    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    pages = spark.createDataFrame([
        (1, "gone", day[0], 500, None), (2, "gone", day[1], 404, "x"), (3, "blank", day[0], 404, None),
        (4, "blank", day[1], 200, None), (5, "kept", day[0], 200, "x"), (6, "kept", day[1], 500, None)],
        "page_id long, url string, fetched_at timestamp, status int, html string")
    links = spark.createDataFrame([("i", "gone"), ("i", "gone"), ("j", "gone"), ("i", "blank"), ("i", "kept"), ("j", "new")],
                                  "corpus string, link string")
    assert {tuple(r) for r in P.missing_links(links, pages).collect()} == {
        ("gone", "http_error", 2, 2), ("blank", "empty_body", 2, 1), ("new", "not_fetched", 0, 1)}


def test_backlog_and_resolved_links_share_no_url(spark, sf001):
    backlog = library.crawl_backlog(spark, sf001)
    pairs = library.resolve_links(spark, sf001).select(F.col("link").alias("url"))
    assert backlog.count() > 0 and backlog.join(pairs, "url").count() == 0

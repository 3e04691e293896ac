"""The crawled-author pipeline against a plain-Python walk over the same pages."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from folio.functions.markup import scan_fragments, scan_links
from folio.plans import library

BASE = "https://library.example/"


def python_corpora(data_dir, first_n=None):
    rows = pq.read_table(f"{data_dir}/crawled_pages.parquet").to_pylist()
    ok = [r for r in rows if r["status"] == 200 and r["html"] is not None]
    latest = {}
    for r in ok:
        key = (r["fetched_at"], r["page_id"])
        if r["url"] not in latest or key > latest[r["url"]][0]:
            latest[r["url"]] = (key, r)
    words = {}
    for url, (_k, r) in latest.items():
        if "/authors/" not in url:
            continue
        toks = []
        for pos, href in enumerate(scan_links(r["html"], "online"), 1):
            if first_n is not None and pos > first_n:
                break
            book = latest.get(BASE + href)
            if book is None:
                continue
            frags = [f for f in scan_fragments(book[1]["html"]) if not re.search(r"[<>&/]", f)]
            text = "".join(re.sub(r"[^a-z0-9 ]+", "", f.lower()) for f in frags)
            toks.extend((pos, i, t) for i, t in enumerate(text.split(), 1))
        words[url] = toks
    return words


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_words_frequency_and_totals(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = python_corpora(d)
    got = sorted(tuple(r) for r in library.html_corpus_words(spark, d).collect())
    assert got == sorted((c, p, i, t) for c, toks in want.items() for p, i, t in toks)
    freq = {(r.corpus, r.token): r.n for r in library.word_frequency(spark, d).collect()}
    assert freq == {(c, t): n for c, toks in want.items() for t, n in Counter(t for _p, _i, t in toks).items()}
    totals = {r.corpus: r.n_words for r in library.total_word_count(spark, d).collect()}
    assert totals == {c: len(toks) for c, toks in want.items()}


def test_report_sections_agree(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = python_corpora(d, first_n=5)
    rows = library.author_corpus_report(spark, d).collect()
    for corpus, toks in want.items():
        counts = Counter(t for _p, _i, t in toks)
        mine = [r for r in rows if r.corpus == corpus]
        words = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(r.key, r.n) for r in sorted(mine, key=lambda r: r.rank) if r.section == "word"] == words
        assert [r.n for r in mine if r.section == "total"] == [len(toks)]
        letters = Counter(ch for t, n in counts.items() for ch in t * n)
        got_letters = {r.key: r.n for r in mine if r.section == "letter"}
        assert got_letters == dict(letters)
        assert sum(r.n for r in mine if r.section == "bucket") == len(toks)


def test_book_language_matches_python(spark, data_root):
    from collections import Counter
    d = f"{data_root}/sf0.01"
    rows = pq.read_table(f"{d}/crawled_pages.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["status"] == 200 and r["html"] is not None and "/books/" in r["url"]:
            key = (r["fetched_at"], r["page_id"])
            if r["url"] not in latest or key > latest[r["url"]][0]:
                latest[r["url"]] = (key, r)
    want = {}
    for url, (_k, r) in latest.items():
        frags = [f for f in scan_fragments(r["html"]) if not re.search(r"[<>&/]", f)]
        text = "".join(re.sub(r"[^a-z0-9 ]+", "", f.lower()) for f in frags)
        letters = Counter(text.replace(" ", ""))
        sig = "".join(ch for ch, _n in sorted(letters.items(), key=lambda kv: (-kv[1], kv[0]))[:6])
        en = sum(a != b for a, b in zip(sig, "etaoin"))
        pl = sum(a != b for a, b in zip(sig, "iaeozn"))
        want[url] = (sig, "English" if en < pl else "Polish")
    got = {r.url: (r.signature, r.language) for r in library.book_language(spark, d).collect()}
    assert got == want


def test_refresh_recomputes_only_changed_authors(spark, data_root):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from folio.operators.text import noun_lexicon
    d = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{d}/crawled_pages.parquet")
    lex = noun_lexicon(spark.read.parquet(f"{d}/noun_synsets.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="folio-report-"), "r")
    first = sorted(tuple(r) for r in library.refresh_author_report(pages, lex, path).collect())
    assert library.authors_to_refresh(pages, path).count() == 0
    # a newer fetch of one book page, made up for the test
    book = pages.filter(F.col("url").contains("/books/")).orderBy("page_id").limit(1)
    newer = book.select(F.lit(9_000_000_000_000).cast("long").alias("page_id"), "url",
                        (F.col("fetched_at") + F.expr("INTERVAL 400 DAYS")).alias("fetched_at"), "status",
                        "content_type", F.regexp_replace("html", "<span>", "<span>zzznew ").alias("html"))
    more = pages.unionByName(newer)
    changed = {r.corpus for r in library.authors_to_refresh(more, path).collect()}
    url = book.first().url
    linking = {r.corpus for r in library.corpus_books(more).join(
        library.P.latest_fetch_ids(more).filter(F.col("url") == url).select(F.col("page_id").alias("book_page_id")),
        "book_page_id").collect()}
    assert changed == linking and len(changed) >= 1
    second = sorted(tuple(r) for r in library.refresh_author_report(more, lex, path).collect())
    assert second == sorted(tuple(r) for r in library.summary_from(more, lex).collect())
    untouched = [r for r in first if r[0] not in changed]
    assert set(untouched) <= set(second)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_resolution_and_fragments_match_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = pq.read_table(f"{d}/crawled_pages.parquet").to_pylist()
    ok = [r for r in rows if r["status"] == 200 and r["html"] is not None]
    want_links = sorted((r["page_id"], r["url"], i, BASE + h) for r in ok if "/authors/" in r["url"]
                        for i, h in enumerate(scan_links(r["html"], "online"), 1))
    assert sorted(tuple(x) for x in library.extract_links(spark, d).collect()) == want_links
    latest = {}
    for r in ok:
        key = (r["fetched_at"], r["page_id"])
        if r["url"] not in latest or key > latest[r["url"]][0]:
            latest[r["url"]] = (key, r)
    want_resolved = sorted((p, i, link, latest[link][1]["page_id"]) for p, _u, i, link in want_links if link in latest)
    assert sorted(tuple(x) for x in library.resolve_links(spark, d).collect()) == want_resolved
    want_frags = sorted((r["page_id"], i, t) for r in ok if "/books/" in r["url"]
                        for i, t in enumerate(scan_fragments(r["html"]), 1))
    assert sorted(tuple(x) for x in library.extract_fragments(spark, d).collect()) == want_frags


def test_vocabulary_growth_matches_least_squares(spark, data_root):
    import math
    d = f"{data_root}/sf0.01"
    rows = pq.read_table(f"{d}/crawled_pages.parquet").to_pylist()
    ok = [r for r in rows if r["status"] == 200 and r["html"] is not None]
    latest = {}
    for r in ok:
        key = (r["fetched_at"], r["page_id"])
        if r["url"] not in latest or key > latest[r["url"]][0]:
            latest[r["url"]] = (key, r)
    want = {}
    for url, (_k, r) in latest.items():
        if "/authors/" not in url:
            continue
        books = {latest[BASE + h][1]["page_id"]: latest[BASE + h][1]
                 for h in scan_links(r["html"], "online") if BASE + h in latest}
        pts = []
        for b in books.values():
            frags = [f for f in scan_fragments(b["html"]) if not re.search(r"[<>&/]", f)]
            toks = "".join(re.sub(r"[^a-z0-9 ]+", "", f.lower()) for f in frags).split()
            if toks:
                pts.append((math.log(len(toks)), math.log(len(set(toks)))))
        mx = sum(x for x, _ in pts) / len(pts) if pts else None
        my = sum(y for _, y in pts) / len(pts) if pts else None
        var = sum((x - mx) ** 2 for x, _ in pts) if pts else 0
        beta = sum((x - mx) * (y - my) for x, y in pts) / var if var > 0 else None
        want[url] = (len(pts), beta)
    got = {r.corpus: (r.n_books, r.beta) for r in library.author_vocabulary_growth(spark, d).collect()}
    assert got.keys() == want.keys()
    for c, (n, beta) in want.items():
        assert got[c][0] == n
        assert (beta is None and got[c][1] is None) or abs(got[c][1] - beta) < 1e-9

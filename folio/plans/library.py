"""Word statistics of author corpora crawled from a library site.

A corpus is one author index page. Its latest usable fetch lists book links ("read
online"); each link is resolved to the latest usable fetch of the book page, whose
span fragments are cleaned, joined and split into tokens. All authors run in one job.

Each public function takes ``(spark, data_dir)`` and reads ``crawled_pages`` (and
``noun_synsets``) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.operators import sketches
from folio.operators import text as ops
from folio.operators.ranking import by_count, rank_spread, top_k, with_rank
from folio.session import cut_lineage, job_path, read_table
from folio.sources import pages as P
from folio.sources.tables import KeyedTable

# ---------------------------------------------------------------------------
# Building blocks over DataFrames


def author_corpora(pages: DataFrame) -> DataFrame:
    """Latest usable fetch of every author index URL: corpus (the URL), page_id, html."""
    latest = P.latest_pages(P.index_pages(pages))
    return latest.select(F.col("url").alias("corpus"), "page_id", "html")


def corpus_links(pages: DataFrame, first_n: int | None = None) -> DataFrame:
    """Book links of each corpus: corpus, link_pos, link (optionally only the first ``first_n``)."""
    corpora = author_corpora(pages).select("page_id", F.col("corpus").alias("url"), "html")
    links = P.extract_links(corpora)
    if first_n is not None:
        links = P.first_links(links, first_n)
    return links.select(F.col("url").alias("corpus"), "link_pos", "link")


def corpus_books(pages: DataFrame, first_n: int | None = None) -> DataFrame:
    """Each corpus link resolved to its book fetch: corpus, link_pos, book_page_id.

    The link table (one small row per link) is materialised, so index pages are parsed
    once even though the table both selects the books and weights their counts.
    """
    latest = P.latest_fetch_ids(pages).select(F.col("url").alias("link"),
                                              F.col("page_id").alias("book_page_id"))
    books = corpus_links(pages, first_n).join(latest, "link").select("corpus", "link_pos", "book_page_id")
    return cut_lineage(books)


def clean_fragments(fragments) -> Column:
    """Drop markup fragments, normalise the rest and join them without a separator."""
    kept = F.filter(fragments, lambda f: ~T.contains_any(f))
    return F.array_join(F.transform(kept, lambda f: T.normalize(f)), "")


def book_tokens(pages: DataFrame, book_ids: DataFrame) -> DataFrame:
    """Tokens of the given book fetches, as arrays: book_page_id, tokens.

    Fragments of a page stay in one row, so cleaning and joining need no shuffle.
    """
    wanted = book_ids.select(F.col("book_page_id").alias("page_id")).distinct()
    books = pages.join(wanted, "page_id", "left_semi")
    arrays = P.fragment_arrays(books)
    return arrays.select(F.col("page_id").alias("book_page_id"),
                         T.split_spaces(clean_fragments(F.col("fragments"))).alias("tokens"))


def corpus_words(pages: DataFrame, first_n: int | None = None) -> DataFrame:
    """One row per token of every linked book: corpus, link_pos, token_pos, token."""
    books = corpus_books(pages, first_n)
    toks = book_tokens(pages, books)
    return (books.join(toks, "book_page_id")
            .select("corpus", "link_pos", F.posexplode("tokens").alias("_p", "token"))
            .select("corpus", "link_pos", (F.col("_p") + 1).cast("long").alias("token_pos"), "token"))


def weighted_tokens(pages: DataFrame, first_n: int | None = None) -> DataFrame:
    """Per corpus and linked book, each token with its weight: corpus, token, w.

    Each book is counted once, then weighted by how many times the corpus links it,
    so a popular book is never tokenised or shuffled once per link.
    """
    books = corpus_books(pages, first_n)
    per_link = books.groupBy("corpus", "book_page_id").agg(F.count(F.lit(1)).alias("m"))
    toks = book_tokens(pages, books)
    per_book = (toks.select("book_page_id", F.explode("tokens").alias("token"))
                .groupBy("book_page_id", "token").agg(F.count(F.lit(1)).alias("c")))
    return per_book.join(per_link, "book_page_id").select("corpus", "token", (F.col("c") * F.col("m")).alias("w"))


def corpus_frequency(pages: DataFrame, first_n: int | None = None) -> DataFrame:
    """Word frequency per corpus: corpus, token, n."""
    return ops.word_frequency(weighted_tokens(pages, first_n), ["corpus"], weight="w")


def corpus_names(pages: DataFrame) -> DataFrame:
    return author_corpora(pages).select("corpus")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.noun_lexicon(read_table(spark, data_dir, "noun_synsets"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawled_pages")


# ---------------------------------------------------------------------------
# Jobs


def crawl_latest_pages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Latest successful fetch of every URL with its body and the URL's fetch count.

    The rows are upserted into a page store keyed by url (re-running with the same
    crawl leaves it unchanged) and returned from there.
    """
    store = KeyedTable(spark, target or job_path(spark, "crawl_latest_pages"), ["url"])
    return store.upsert(P.crawl_latest_pages(_pages(spark, data_dir)))


def crawl_fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches with an HTTP error or no body, set aside in their own table with the reason."""
    out = job_path(spark, "crawl_fetch_quarantine")
    P.crawl_fetch_quarantine(_pages(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book links ("online" in the anchor) of every usable index fetch, made absolute."""
    return P.extract_links(P.index_pages(_pages(spark, data_dir)))


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five extracted links of each index fetch."""
    return P.first_links(extract_links(spark, data_dir), 5)


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted link paired with the latest usable fetch of the page it names."""
    pages = _pages(spark, data_dir)
    return P.resolve_links(P.extract_links(P.index_pages(pages)), pages)


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that author indexes link but the store lacks, with the reason, to be fetched again."""
    pages = _pages(spark, data_dir)
    return P.missing_links(corpus_links(pages), pages)


def extract_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span texts inside the first div of every usable book fetch, in document order."""
    return P.extract_fragments(P.book_pages(_pages(spark, data_dir)))


def drop_markup_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book fragments whose decoded text holds none of < > & /."""
    frags = extract_fragments(spark, data_dir)
    return frags.filter(~T.contains_any("text"))


def normalize_text(spark: SparkSession, data_dir: str, keep_breaks: bool = False) -> DataFrame:
    """Kept fragments lower-cased with everything but a-z, 0-9 and space deleted."""
    frags = drop_markup_fragments(spark, data_dir)
    return frags.select("page_id", "pos", T.normalize("text", keep_breaks).alias("norm"))


def assemble_rows(norms: DataFrame, sep: str = "") -> DataFrame:
    """Join each page's fragments in position order with ``sep``: page_id, text."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "norm")))
    return norms.groupBy("page_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["norm"]), sep).alias("text"))


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per book page: its cleaned fragments joined in order without a separator."""
    return assemble_rows(normalize_text(spark, data_dir), "")


def html_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens of every online book linked from each author's latest index page."""
    return corpus_words(_pages(spark, data_dir))


def total_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per author corpus; corpora without tokens count 0."""
    pages = _pages(spark, data_dir)
    totals = ops.total_words(corpus_frequency(pages), ["corpus"])
    return (corpus_names(pages).join(totals, "corpus", "left")
            .select("corpus", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words")))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word per author corpus."""
    return corpus_frequency(_pages(spark, data_dir))


def letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each character of the words of every author corpus."""
    return ops.letter_frequency(corpus_frequency(_pages(spark, data_dir)), ["corpus"])


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per length bucket of every author corpus."""
    return ops.word_length_histogram(corpus_frequency(_pages(spark, data_dir)), ["corpus"])


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus's whole frequency table ranked from most to least frequent.

    A vocabulary grows with its corpus, so the ranking is spread over range partitions
    instead of sorting one corpus in one task.
    """
    ranked = rank_spread(corpus_frequency(_pages(spark, data_dir)), ["corpus"], by_count())
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "token", "n")


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each author corpus."""
    ranked = top_k(corpus_frequency(_pages(spark, data_dir)), ["corpus"], by_count(), k)
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "token", "n")


def noun_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct head words of the lexicon's noun senses."""
    return lexicon(spark, data_dir)


def lexicon_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus words that are noun head words of the lexicon."""
    return ops.lexicon_filter(corpus_frequency(_pages(spark, data_dir)), lexicon(spark, data_dir))


def top_nouns(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three most frequent lexicon nouns of each author corpus."""
    ranked = top_k(lexicon_filter(spark, data_dir), ["corpus"], by_count(), k)
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "token", "n")


def noun_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lexicon noun of each corpus, ranked by frequency."""
    ranked = with_rank(lexicon_filter(spark, data_dir), ["corpus"], by_count())
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "token", "n")


def phrases_in(pages: DataFrame, phrases: DataFrame) -> DataFrame:
    """Occurrences of each phrase in each author's books, ranked by frequency: corpus, rank, phrase, n.

    A phrase never runs across two books. A book is searched once and counts as often as it is linked.
    """
    books = corpus_books(pages)
    found = ops.count_phrases(book_tokens(pages, books), "book_page_id", phrases)
    counts = books.join(found, "book_page_id").groupBy("corpus", "phrase").agg(F.sum("n").alias("n"))
    return with_rank(counts, ["corpus"], by_count("n", "phrase")).select("corpus", "rank", "phrase", "n")


def noun_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nouns of several words, such as 'ice_cream', in each author's books, ranked by frequency."""
    return phrases_in(_pages(spark, data_dir), ops.phrase_lexicon(read_table(spark, data_dir, "noun_synsets")))


def _signatures(pages: DataFrame) -> DataFrame:
    letters = ops.letter_frequency(corpus_frequency(pages), ["corpus"])
    return (corpus_names(pages).join(ops.signature(letters, ["corpus"], 6), "corpus", "left")
            .select("corpus", F.coalesce("signature", F.lit("")).alias("signature")))


def letter_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most frequent characters of each corpus, in rank order ('' without tokens)."""
    return _signatures(_pages(spark, data_dir))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """English or Polish per corpus, by position-wise distance of its letter signature."""
    return ops.detect_language(_signatures(_pages(spark, data_dir)))


def author_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten words that set each author apart from the others writing in the same language."""
    freq = cut_lineage(corpus_frequency(_pages(spark, data_dir)))
    languages = ops.detect_language(ops.signature(ops.letter_frequency(freq, ["corpus"]), ["corpus"]))
    return ops.distinctive_words(freq, languages, k)


def summary_from(pages: DataFrame, lex: DataFrame) -> DataFrame:
    """Total, top ten words and top three nouns per corpus: corpus, section, rank, token, n."""
    freq = corpus_frequency(pages)
    return ops.report_sections(freq, corpus_names(pages), lex, key_name="token")


def author_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: total words, top ten words and top three nouns over books read online."""
    return summary_from(_pages(spark, data_dir), lexicon(spark, data_dir))


def author_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full report per author over the first five online books.

    Sections total, word, noun, bucket, letter and language, all from one frequency table.
    """
    pages = _pages(spark, data_dir)
    freq = corpus_frequency(pages, first_n=5)
    return ops.report_sections(freq, corpus_names(pages), lexicon(spark, data_dir), extended=True)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per author corpus (HyperLogLog++, about 1% standard error)."""
    pages = _pages(spark, data_dir)
    est = sketches.approx_distinct(weighted_tokens(pages), ["corpus"])
    return (corpus_names(pages).join(est, "corpus", "left")
            .select("corpus", F.coalesce("distinct_words", F.lit(0.0)).alias("distinct_words")))


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.01, k: int = 1999) -> DataFrame:
    """Heavy-hitter words per corpus from bounded Misra-Gries summaries.

    With ``k`` counters the estimates undercount by at most N / (k + 1); a word is
    returned when its estimate reaches ``share`` minus that bound, so every word with
    at least ``share`` of the corpus is returned and none below half of it.
    """
    pages = _pages(spark, data_dir)
    weighted = weighted_tokens(pages)
    totals = weighted.groupBy("corpus").agg(F.sum("w").alias("total"))
    hits = sketches.heavy_hitters(weighted, "corpus", "token", "w", k)
    slack = 1.0 / (k + 1)
    return (hits.join(totals, "corpus")
            .filter(F.col("c") >= (share - slack) * F.col("total"))
            .select("corpus", "token", F.col("c").cast("long").alias("n_est")))


def book_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """English or Polish for every book page, by the letter signature of its own text.

    Books are the latest usable fetch of each '/books/' URL; tokens are built as for
    the author corpora. Columns: url, page_id, signature, language.
    """
    pages = _pages(spark, data_dir)
    books = P.latest_pages(P.book_pages(pages)).select("page_id", "url")
    toks = book_tokens(pages, books.select(F.col("page_id").alias("book_page_id")))
    freq = ops.word_frequency(toks.select(F.col("book_page_id").alias("page_id"), F.explode("tokens").alias("token")),
                              ["page_id"])
    sigs = ops.signature(ops.letter_frequency(freq, ["page_id"]), ["page_id"], 6)
    every = books.join(sigs, "page_id", "left").select("url", "page_id",
                                                       F.coalesce("signature", F.lit("")).alias("signature"))
    return ops.detect_language(every).select("url", "page_id", "signature", "language")


def author_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How an author's vocabulary grows with text length (Heaps' law), fitted over their books.

    Per distinct linked book: tokens t and distinct words v, counted inside the book's
    row. Per corpus, least squares on log v = log k + beta log t over books with tokens.
    Columns: corpus, n_books, beta, k (both null with fewer than two book lengths).
    """
    pages = _pages(spark, data_dir)
    books = corpus_books(pages).select("corpus", "book_page_id").distinct()
    sizes = book_tokens(pages, books).select(
        "book_page_id", F.size("tokens").alias("t"), F.size(F.array_distinct("tokens")).alias("v"))
    logs = books.join(sizes.filter(F.col("t") > 0), "book_page_id").select(
        "corpus", F.log(F.col("t").cast("double")).alias("x"), F.log(F.col("v").cast("double")).alias("y"))
    fit = logs.groupBy("corpus").agg(
        F.count(F.lit(1)).cast("long").alias("n_books"),
        (F.covar_pop("x", "y") / F.when(F.var_pop("x") > 0, F.var_pop("x"))).alias("beta"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"))
    out = corpus_names(pages).join(fit, "corpus", "left").select(
        "corpus", F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"), "beta",
        F.exp(F.col("my") - F.col("beta") * F.col("mx")).alias("k"))
    return out


def author_fingerprints(pages: DataFrame) -> DataFrame:
    """A hash per corpus of its index fetch and the book fetches its links resolve to.

    A corpus whose hash is unchanged has the same index page and the same books, so
    its report rows are unchanged too.
    """
    corpora = author_corpora(pages).select("corpus", F.col("page_id").alias("index_page_id"))
    books = corpus_books(pages).groupBy("corpus").agg(
        F.array_sort(F.collect_list(F.struct("link_pos", "book_page_id"))).alias("books"))
    return corpora.join(books, "corpus", "left").select(
        "corpus", F.xxhash64("index_page_id", F.coalesce("books", F.array())).alias("fingerprint"))


def _report_tables(spark: SparkSession, report_path: str) -> tuple[KeyedTable, KeyedTable]:
    return (KeyedTable(spark, f"{report_path}/report", ["corpus", "section", "rank"]),
            KeyedTable(spark, f"{report_path}/fingerprints", ["corpus"]))


def authors_to_refresh(pages: DataFrame, report_path: str) -> DataFrame:
    """Corpora whose index fetch or linked book fetches differ from the stored report's."""
    _report, prints = _report_tables(pages.sparkSession, report_path)
    now = author_fingerprints(pages)
    base = prints.current_version()
    if base == 0:
        return now.select("corpus")
    return now.join(prints.read(base), ["corpus", "fingerprint"], "left_anti").select("corpus")


def refresh_author_report(pages: DataFrame, lex: DataFrame, report_path: str) -> DataFrame:
    """Bring the stored author report up to date with ``pages``, recomputing changed authors only.

    The report (keyed by corpus, section, rank) and the fingerprints live in two keyed
    tables under ``report_path``. A run reads version N of both and writes version
    N + 1; a run stopped half-way is simply repeated and overwrites its own output.
    Only the books of changed authors are parsed.
    """
    spark = pages.sparkSession
    report, prints = _report_tables(spark, report_path)
    base = prints.current_version()
    now = cut_lineage(author_fingerprints(pages))
    changed = cut_lineage(authors_to_refresh(pages, report_path))
    kept = None
    if base > 0:
        kept = report.read(base).join(now.select("corpus"), "corpus", "left_semi") \
            .join(changed, "corpus", "left_anti")
    books = corpus_books(pages).join(changed, "corpus", "left_semi")
    per_link = books.groupBy("corpus", "book_page_id").agg(F.count(F.lit(1)).alias("m"))
    toks = book_tokens(pages, books)
    per_book = (toks.select("book_page_id", F.explode("tokens").alias("token"))
                .groupBy("book_page_id", "token").agg(F.count(F.lit(1)).alias("c")))
    weighted = per_book.join(per_link, "book_page_id").select("corpus", "token", (F.col("c") * F.col("m")).alias("w"))
    fresh = ops.report_sections(ops.word_frequency(weighted, ["corpus"], weight="w"), changed, lex, key_name="token")
    rows = fresh if kept is None else kept.select(*fresh.columns).unionByName(fresh)
    out = report.commit(rows, base + 1)
    prints.commit(now, base + 1)
    return out


# DuckDB statements over the tables by name, stating what the jobs above return.

CRAWL_LATEST_PAGES_SQL = """
SELECT w.url, w.page_id, w.fetched_at, w.html, c.n_fetches FROM (
  SELECT url, page_id, fetched_at, html, row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawled_pages WHERE status = 200 AND html IS NOT NULL) w
JOIN (SELECT url, count(*) AS n_fetches FROM crawled_pages GROUP BY url) c USING (url)
WHERE rn = 1
"""

CRAWL_FETCH_QUARANTINE_SQL = """
SELECT page_id, url, status, CASE WHEN status <> 200 THEN 'http_error' ELSE 'empty_body' END AS reason
FROM crawled_pages WHERE status <> 200 OR html IS NULL
"""

NOUN_LEXICON_SQL = """
SELECT DISTINCT split_part(name, '.', 1) AS word FROM noun_synsets WHERE pos = 'n'
"""

"""Word statistics of stored files: plain texts, zip archives and paged scans.

The corpus of a file is its directory. Plain-text documents carry 8 header lines that
are skipped; ``=`` noise tokens are dropped when counting raw words. Each public
function takes ``(spark, data_dir)`` and reads ``corpus_files`` (and ``noun_synsets``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.operators import text as ops
from folio.operators.ranking import by_count, top_k
from folio.session import read_table
from folio.sources import files as S

HEADER_LINES = 8
NOISE = "="
WATERMARK = "www.scanshelf.example"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.noun_lexicon(read_table(spark, data_dir, "noun_synsets"))


def raw_word_count(text_col: str = "text") -> Column:
    """Words after the header: white-space tokens without the noise character."""
    body = T.skip_lines(text_col, HEADER_LINES)
    return F.size(F.filter(T.split_white_space(body), lambda t: ~t.contains(NOISE))).cast("long")


def clean_tokens(text_col: str = "text") -> Column:
    """Tokens after the header, normalised with line breaks kept as spaces."""
    return T.split_spaces(T.normalize(T.skip_lines(text_col, HEADER_LINES), keep_breaks=True))


def scan_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored plain-text file as one document of its directory's corpus."""
    return S.scan_text_corpus(_files(spark, data_dir))


def scan_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``.txt`` member of every stored zip archive as one document."""
    return S.scan_zip_members(_files(spark, data_dir))


def scan_paged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paged scan split into its ordered page texts."""
    return S.scan_paged_documents(_files(spark, data_dir))


def skip_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text documents without their first eight lines."""
    docs = S.scan_text_corpus(_files(spark, data_dir))
    return docs.select("path", T.skip_lines("text", HEADER_LINES).alias("body"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space separated tokens of each plain-text document, with positions."""
    return ops.tokenize(S.scan_text_corpus(_files(spark, data_dir)), ["path"])


def drop_tokens_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of plain-text documents without those containing the noise character."""
    return ops.drop_tokens_containing(tokenize(spark, data_dir), NOISE)


def doc_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each plain-text file after its header and noise tokens are removed."""
    docs = S.scan_text_corpus(_files(spark, data_dir))
    return docs.select("corpus", "path", raw_word_count().alias("n_words"))


def archive_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per plain file and archive member, plus one total row per corpus."""
    docs = S.text_documents(_files(spark, data_dir))
    per_doc = docs.select("corpus", "path", "member", raw_word_count().alias("n_words"))
    per_corpus = per_doc.groupBy("corpus").agg(F.sum("n_words").cast("long").alias("n_words")) \
        .select("corpus", F.lit(None).cast("string").alias("path"),
                F.lit(None).cast("string").alias("member"), "n_words")
    return per_doc.unionByName(per_corpus)


def document_tokens(files: DataFrame) -> DataFrame:
    """Clean tokens of every text document: corpus, path, member, token."""
    docs = S.text_documents(files)
    return docs.select("corpus", "path", "member", F.explode(clean_tokens()).alias("token"))


def corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directory: total, top words, top nouns, length buckets, letters and language."""
    files = _files(spark, data_dir)
    freq = ops.word_frequency(document_tokens(files), ["corpus"])
    corpora = S.text_documents(files).select("corpus")
    return ops.report_sections(freq, corpora, _lexicon(spark, data_dir), extended=True)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word of each directory with its occurrences and document count."""
    per_doc = (document_tokens(_files(spark, data_dir))
               .groupBy("corpus", "path", "member", "token").agg(F.count(F.lit(1)).alias("c")))
    return per_doc.groupBy("corpus", "token").agg(
        F.sum("c").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("n_docs"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """English or Polish for every text document, by its own letter signature."""
    docs = S.text_documents(_files(spark, data_dir))
    keyed = docs.select("path", "member", F.explode(clean_tokens()).alias("token"))
    freq = ops.word_frequency(keyed, ["path", "member"])
    letters = ops.letter_frequency(freq, ["path", "member"])
    sigs = ops.signature(letters, ["path", "member"], 6)
    every = docs.select("path", "member")
    joined = every.join(sigs, (every["path"] == sigs["path"]) & every["member"].eqNullSafe(sigs["member"]),
                        "left").select(every["path"], every["member"],
                                       F.coalesce(sigs["signature"], F.lit("")).alias("signature"))
    return ops.detect_language(joined).select("path", "member", "signature", "language")


def paged_corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top eleven raw words and top three nouns per directory of paged scans.

    Pages are joined back with a space, which is itself white space, so tokens are
    taken page by page; watermark tokens are dropped, case and punctuation kept.
    """
    pages = S.scan_paged_documents(_files(spark, data_dir))
    tokens = pages.select("corpus", F.explode(T.split_white_space("text")).alias("token"))
    freq = ops.word_frequency(ops.drop_tokens_containing(tokens, WATERMARK), ["corpus"])
    words = top_k(freq, ["corpus"], by_count(), 11).select("corpus", F.lit("word").alias("section"),
                                                          "rank", "token", "n")
    nouns = top_k(ops.lexicon_filter(freq, _lexicon(spark, data_dir)), ["corpus"], by_count(), 3) \
        .select("corpus", F.lit("noun").alias("section"), "rank", "token", "n")
    return words.unionByName(nouns).select("corpus", "section", F.col("rank").cast("int").alias("rank"),
                                           "token", "n")


# DuckDB statements over the tables by name, stating what the jobs above return.

_TEXTS = """(SELECT split_part(path, '/', -2) AS corpus, path, decode(content) AS text
FROM corpus_files WHERE suffix(path, '.txt'))"""

_WS = r"[\t-\r\x1c-\x20\x{85}\p{Z}]+"

_BODY = r"""CASE WHEN len(regexp_extract_all(text, '\r\n|\r|\n')) < 8 THEN ''
  ELSE regexp_extract(text, '(?s)^(?:[^\r\n]*(?:\r\n|\r|\n)){8}(.*)$', 1) END"""

SCAN_TEXT_CORPUS_SQL = f"SELECT corpus, path, text, CAST(length(text) AS INTEGER) AS n_chars FROM {_TEXTS}"

SKIP_HEADER_LINES_SQL = f"SELECT path, {_BODY} AS body FROM {_TEXTS}"

TOKENIZE_SQL = f"""
WITH t AS (SELECT path, list_filter(regexp_split_to_array(text, '{_WS}'), lambda x: x <> '') AS toks FROM {_TEXTS})
SELECT path, CAST(generate_subscripts(toks, 1) AS BIGINT) AS token_pos, unnest(toks) AS token FROM t
"""

DROP_TOKENS_CONTAINING_SQL = f"SELECT * FROM ({TOKENIZE_SQL}) WHERE NOT contains(token, '=')"

DOC_WORD_COUNT_SQL = f"""
SELECT corpus, path, CAST(len(list_filter(regexp_split_to_array({_BODY}, '{_WS}'),
                                         lambda x: x <> '' AND NOT contains(x, '='))) AS BIGINT) AS n_words
FROM {_TEXTS}
"""

SCAN_PAGED_DOCUMENTS_SQL = """
WITH p AS (SELECT split_part(path, '/', -2) AS corpus, path, string_split(decode(content), chr(12)) AS pages
           FROM corpus_files WHERE suffix(path, '.pages'))
SELECT corpus, path, CAST(generate_subscripts(pages, 1) AS INTEGER) AS page_no, unnest(pages) AS text FROM p
"""

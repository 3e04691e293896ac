"""Corpus operators: tokens, frequency tables, letters, length buckets, lexicon and language.

Frequency tables are ``(by..., token, n)``. Everything past the first count works on the
vocabulary, not on the corpus, so letters and buckets never re-read the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.operators.common import broadcast_if_small
from folio.operators.ranking import by_count, top_k, with_rank
from folio.session import cut_lineage

# Letter profiles of the two languages told apart: their six most frequent letters in order.
LANGUAGE_PROFILES = (("Polish", "iaeozn"), ("English", "etaoin"))


def tokenize(docs: DataFrame, key_cols: Sequence[str], text_col: str = "text",
             split=T.split_white_space) -> DataFrame:
    """One row per token occurrence: key_cols..., token_pos (1-based), token."""
    return docs.select(*key_cols, F.posexplode(split(text_col)).alias("_p", "token")) \
        .select(*key_cols, (F.col("_p") + 1).cast("long").alias("token_pos"), "token")


def drop_tokens_containing(tokens: DataFrame, s: str = "=") -> DataFrame:
    """Drop whole tokens that contain ``s`` literally (case-sensitive); positions keep gaps."""
    return tokens.filter(~F.col("token").contains(s))


def word_frequency(tokens: DataFrame, by: Sequence[str], weight: str | None = None) -> DataFrame:
    """Occurrences of each token per group: by..., token, n.

    With ``weight`` each row counts that many times (tokens of a document that is
    included more than once). Partial aggregation folds hot tokens map-side.
    """
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return tokens.groupBy(*by, "token").agg(n.cast("long").alias("n"))


def total_words(freq: DataFrame, by: Sequence[str]) -> DataFrame:
    return freq.groupBy(*by).agg(F.sum("n").cast("long").alias("n_words"))


def letter_frequency(freq: DataFrame, by: Sequence[str]) -> DataFrame:
    """Occurrences of each character in the token occurrences: by..., ch, n."""
    chars = freq.select(*by, F.explode(F.split("token", "")).alias("ch"), "n")
    return chars.filter(F.col("ch") != "").groupBy(*by, "ch").agg(F.sum("n").cast("long").alias("n"))


def word_length_histogram(freq: DataFrame, by: Sequence[str]) -> DataFrame:
    """Token occurrences per length bucket (Tiny, Small, Medium, Big); empty buckets absent."""
    return (freq.groupBy(*by, T.length_bucket("token").alias("bucket"))
            .agg(F.sum("n").cast("long").alias("n")))


def noun_lexicon(synsets: DataFrame) -> DataFrame:
    """Distinct head words of noun senses: the part of ``name`` before its first '.'."""
    return (synsets.filter(F.col("pos") == "n")
            .select(F.substring_index("name", ".", 1).alias("word")).distinct())


def phrase_lexicon(synsets: DataFrame) -> DataFrame:
    """Distinct noun entries of several words, written with underscores: phrase."""
    entries = synsets.filter(F.col("pos") == "n").select(F.explode("lemma_names").alias("phrase"))
    return entries.filter(F.col("phrase").contains("_")).distinct()


def count_phrases(docs: DataFrame, key: str, phrases: DataFrame) -> DataFrame:
    """Occurrences of each phrase in each document's ``tokens``: key, phrase, n.

    Every run of tokens as long as some phrase is looked up, so overlapping and nested phrases all
    count. Runs are made and matched where the document lies; only matches are shuffled.
    """
    lengths = [r[0] for r in phrases.select(F.size(F.split("phrase", "_"))).distinct().collect()]
    if not lengths:
        return docs.select(key, F.lit("").alias("phrase"), F.lit(0).cast("long").alias("n")).limit(0)

    def runs(k: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("tokens") - (k - 1))
        joined = F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, k), "_"))
        return F.when(F.size("tokens") >= k, joined).otherwise(F.array().cast("array<string>"))

    found = docs.select(key, F.explode(F.flatten(F.array(*map(runs, sorted(lengths))))).alias("phrase"))
    return (found.join(broadcast_if_small(phrases), "phrase")
            .groupBy(key, "phrase").agg(F.count(F.lit(1)).alias("n")))


def lexicon_filter(freq: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Keep frequency rows whose token is a lexicon word (exact, case-sensitive)."""
    words = broadcast_if_small(lexicon.select(F.col("word").alias("token")).distinct())
    return freq.join(words, "token", "left_semi").select(*freq.columns)


def signature(letters: DataFrame, by: Sequence[str], k: int = 6) -> DataFrame:
    """The ``k`` most frequent characters of each group, concatenated in rank order."""
    ranked = top_k(letters, by, by_count("n", "ch"), k)
    return ranked.groupBy(*by).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "ch"))),
                                 lambda s: s["ch"]), "").alias("signature"))


def profile_distance(sig: str | Column, profile: str) -> Column:
    """Positions, over the shorter of the two strings, where ``sig`` differs from ``profile``."""
    sig = T.col_of(sig)
    terms = [F.when((F.length(sig) > i) & (F.substring(sig, i + 1, 1) != profile[i]), 1).otherwise(0)
             for i in range(len(profile))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def detect_language(signatures: DataFrame, profiles=LANGUAGE_PROFILES) -> DataFrame:
    """English only when strictly closer to its profile than to Polish; ties and '' are Polish."""
    (pl_name, pl), (en_name, en) = profiles
    return signatures.select(
        *[c for c in signatures.columns],
        F.when(profile_distance("signature", en) < profile_distance("signature", pl), F.lit(en_name))
        .otherwise(F.lit(pl_name)).alias("language"),
        profile_distance("signature", en).alias("distance_en"),
        profile_distance("signature", pl).alias("distance_pl"))


def distinctive_words(freq: DataFrame, languages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each corpus apart from the others in its language.

    ``freq`` has corpus, token, n and ``languages`` corpus, language. A word that d of the language's N
    corpora use scores ``n * ln(N / d)``, rounded to 6 places; words that all of them use never count.
    Ties go to the smaller token. Columns: corpus, rank, token, n, score.
    """
    rows = freq.join(languages.select("corpus", "language"), "corpus")
    peers = rows.select("language", "corpus").distinct().groupBy("language").agg(F.count("*").alias("peers"))
    users = rows.groupBy("language", "token").agg(F.count("*").alias("users"))
    scored = (rows.join(users, ["language", "token"]).join(peers, "language").filter("users < peers")
              .withColumn("score", F.round(F.col("n") * F.log(F.col("peers") / F.col("users")), 6)))
    ranked = top_k(scored, ["corpus"], by_count("score", "token"), k)
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "token", F.col("n").cast("long").alias("n"), "score")


def report_sections(freq: DataFrame, corpora: DataFrame, lexicon: DataFrame | None, by: str = "corpus",
                    top_words_k: int = 10, top_nouns_k: int = 3, extended: bool = False,
                    key_name: str = "key") -> DataFrame:
    """The corpus report as rows (corpus, section, rank, key, n), all derived from one count.

    Sections: total (rank 0, present for every corpus), word (top words), noun (top
    lexicon words) and, when ``extended``, bucket (ranks 1-4 in bucket order), letter
    (all characters ranked) and language (rank 0, n null). The frequency table is
    materialised once in the checkpoint folder; every section reads that copy.
    """
    freq = cut_lineage(freq)
    totals = (corpora.select(by).distinct()
              .join(total_words(freq, [by]), by, "left")
              .select(by, F.lit("total").alias("section"), F.lit(0).alias("rank"),
                      F.lit(None).cast("string").alias(key_name),
                      F.coalesce("n_words", F.lit(0)).cast("long").alias("n")))
    parts = [totals]
    words = top_k(freq, [by], by_count(), top_words_k)
    parts.append(words.select(by, F.lit("word").alias("section"), "rank",
                              F.col("token").alias(key_name), "n"))
    if lexicon is not None:
        nouns = top_k(lexicon_filter(freq, lexicon), [by], by_count(), top_nouns_k)
        parts.append(nouns.select(by, F.lit("noun").alias("section"), "rank",
                                  F.col("token").alias(key_name), "n"))
    if extended:
        buckets = word_length_histogram(freq, [by])
        parts.append(buckets.select(by, F.lit("bucket").alias("section"),
                                    T.bucket_order("bucket").alias("rank"),
                                    F.col("bucket").alias(key_name), "n"))
        letters = letter_frequency(freq, [by])
        ranked = with_rank(letters, [by], by_count("n", "ch"))
        parts.append(ranked.select(by, F.lit("letter").alias("section"), "rank",
                                   F.col("ch").alias(key_name), "n"))
        sigs = corpora.select(by).distinct().join(signature(letters, [by]), by, "left") \
            .select(by, F.coalesce("signature", F.lit("")).alias("signature"))
        lang = detect_language(sigs)
        parts.append(lang.select(by, F.lit("language").alias("section"), F.lit(0).alias("rank"),
                                 F.col("language").alias(key_name), F.lit(None).cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(by, "section", F.col("rank").cast("int").alias("rank"), key_name, "n")

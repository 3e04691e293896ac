"""Text column functions against plain-Python definitions.

Texts, lexicons and signatures below are made up for the tests.
"""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.operators import text as ops

PY_WHITE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def _one(spark, rows, col):
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    return [r[0] for r in df.select(col).collect()]


def test_white_space_class_is_pythons(spark):
    probe = "".join(PY_WHITE)
    got = _one(spark, ["a" + probe + "b"], T.split_white_space("s"))
    assert got == [["a", "b"]]
    others = [chr(c) for c in (0x200B, 0xFEFF, 0x2060, 0x180E)]
    assert _one(spark, ["x" + "".join(others) + "y"], T.split_white_space("s")) == [["x" + "".join(others) + "y"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + "=  　 \t\r\n\x0b\x0c\x1c\x85ż.", max_size=30),
                min_size=1, max_size=8))
def test_tokenize_equals_str_split(spark, texts):
    got = _one(spark, texts, T.split_white_space("s"))
    assert got == [t.split() for t in texts]


def test_skip_lines(spark):
    eight = "\n".join(f"l{i}" for i in range(8))
    rows = [eight, eight + "\n", eight + "\na b", "\ufeffh\r\n" * 8 + "body\rx", "a\r\rb"]
    got = _one(spark, rows, T.skip_lines("s", 8))
    assert got == ["", "", "a b", "body\rx", ""]
    assert _one(spark, ["a\r\rb"], T.skip_lines("s", 2)) == ["b"]


def test_drop_noise_and_count(spark):
    from folio.plans.stored import raw_word_count
    eight = "h\n" * 8
    got = _one(spark, [eight + " a b  x=y ===", eight[:-1], eight + "a b"], raw_word_count("s"))
    assert got == [2, 0, 2]


def test_normalize(spark):
    got = _one(spark, ["Don't\nstop Żółty"], T.normalize("s"))
    assert got == ["dontstop ty"]
    assert _one(spark, ["Don't\nstop Żółty"], T.normalize("s", keep_breaks=True)) == ["dont stop ty"]


def test_length_buckets(spark):
    words = ["a", "ab", "abcd", "abcde", "abcdefghi", "abcdefghij"]
    assert _one(spark, words, T.length_bucket("s")) == ["Tiny", "Small", "Small", "Medium", "Medium", "Big"]


def test_markup_chars(spark):
    assert _one(spark, ["a<b", "and/or", "x & y", "plain", "a>"], T.contains_any("s")) == [True, True, True, False, True]


def test_top_words_ties_and_lexicon(spark):
    toks = spark.createDataFrame([("c", t) for t in "b a b a c".split()], "corpus string, token string")
    freq = ops.word_frequency(toks, ["corpus"])
    from folio.operators.ranking import by_count, top_k
    top = top_k(freq, ["corpus"], by_count(), 2).orderBy("rank").collect()
    assert [(r.token, r.n, r.rank) for r in top] == [("a", 2, 1), ("b", 2, 2)]
    toks = spark.createDataFrame([("c", t) for t in ["the"] * 3 + ["dogs"] * 2 + ["dog"]], "corpus string, token string")
    lex = spark.createDataFrame([("dog.n.01", "n"), ("Dogs.n.01", "n"), ("the.v.01", "v")], "name string, pos string")
    kept = ops.lexicon_filter(ops.word_frequency(toks, ["corpus"]), ops.noun_lexicon(lex)).collect()
    assert [(r.token, r.n) for r in kept] == [("dog", 1)]


def test_noun_lexicon_head_words(spark):
    lex = spark.createDataFrame([("st._elmo.n.01", "n"), ("a.d..n.01", "n"), ("Harbor.n.01", "n"),
                                 ("harbor.n.02", "n"), ("run.v.01", "v")], "name string, pos string")
    assert sorted(r.word for r in ops.noun_lexicon(lex).collect()) == ["Harbor", "a", "harbor", "st"]


@pytest.mark.parametrize("sig,lang,en,pl", [("etaoin", "English", 0, 4), ("iaeozn", "Polish", 4, 0),
                                            ("eaoics", "Polish", 5, 5), ("", "Polish", 0, 0), ("et", "English", 0, 2)])
def test_language_rule(spark, sig, lang, en, pl):
    df = spark.createDataFrame([("c", sig)], "corpus string, signature string")
    r = ops.detect_language(df).first()
    assert (r.language, r.distance_en, r.distance_pl) == (lang, en, pl)


def test_letters_and_signature(spark):
    freq = spark.createDataFrame([("c", "aab", 2), ("c", "b1", 1)], "corpus string, token string, n long")
    letters = {r.ch: r.n for r in ops.letter_frequency(freq, ["corpus"]).collect()}
    assert letters == {"a": 4, "b": 3, "1": 1}
    assert ops.signature(ops.letter_frequency(freq, ["corpus"]), ["corpus"]).first().signature == "ab1"


def test_assemble_in_order(spark):
    from folio.plans.library import assemble_rows
    rows = spark.createDataFrame([(1, 2, "cd"), (1, 1, "ab"), (1, 3, ""), (2, 1, "ef")],
                                 "page_id long, pos int, norm string")
    got = {r.page_id: r.text for r in assemble_rows(rows).collect()}
    assert got == {1: "abcd", 2: "ef"}


def test_directory_of(spark):
    assert _one(spark, ["file:/data/corpora/sk_1/a.txt"], T.directory_of(F.col("s"))) == ["sk_1"]


def test_rank_spread_equals_window_rank(spark):
    import random
    from folio.operators.ranking import rank_spread, with_rank
    rnd = random.Random(4)
    rows = [("hot", f"w{i}", rnd.randint(1, 40)) for i in range(3000)]
    rows += [(f"c{j}", f"w{i}", rnd.randint(1, 5)) for j in range(5) for i in range(rnd.randint(0, 30))]
    df = spark.createDataFrame(rows, "corpus string, token string, n long")
    order = [F.col("n").desc(), F.col("token").asc()]
    a = sorted(tuple(r) for r in rank_spread(df, ["corpus"], order, partitions=7).collect())
    b = sorted(tuple(r) for r in with_rank(df, ["corpus"], order).collect())
    assert a == b


def test_skip_lines_counts_every_kind_of_line_end_once(spark):
    import itertools
    import re

    from folio.functions.text import skip_lines

    texts = ["".join(f"{i}{end}" for i, end in enumerate(ends)) + tail
             for n in range(10) for ends in [("\r\n",) * n, ("\n",) * n, ("\r",) * n, tuple(itertools.islice(
                 itertools.cycle(["\r\n", "\r", "\n", "\r\n"]), n))] for tail in ("", "e\r\nf")]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", skip_lines("t", 8)).collect()
    for text, body in got:
        ends = [m.end() for m in re.finditer("\r\n|\r|\n", text)]
        assert body == (text[ends[7]:] if len(ends) >= 8 else "")

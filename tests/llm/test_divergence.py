"""Source divergence against plain Python integers, and the skyband against counting."""

import random
import re
from collections import Counter

import numpy as np

from folio.llm.divergence import shares, skyband, source_divergence

SCHEMA = "text string, lang string, source string, term string, count int"


def brute(rows, least, top):
    counts, docs, groups = {}, {}, {(lang or "", source or "") for _, lang, source in rows}
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def p(found, t):
            return 1 + 10 ** 9 * (found[t] + 2) // (sum(found[k] for k in kept) + 2 * len(kept))

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        mine = counts[lang, source]
        pairs = [(s, sum(f(p(mine, t), p(counts[lang, s], t)) for t in kept)) for s in sources if s != source]
        terms = [(t, f(p(mine, t), p(whole, t))) for t in kept if mine[t] and p(mine, t) > p(whole, t)]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda r: (-r[1], r[0].encode()))[:limit]
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def test_divergence_equals_plain_arithmetic(spark):
    rnd = random.Random(6)
    words = ["Alpha", "béta", "GAMMA", "delta", "Ünder", "x", "日本語", "zeta", "eta", "theta", "once", "ß"]
    rows = []
    for i in range(400):
        source = rnd.choice(["a", "b", "é", None, "hot", "hot", "hot"])
        weights = [1 + (hash_ * 7 + len(source or "")) % 5 for hash_ in range(len(words))]
        text = rnd.choice([" ", "-", "1", "\t"]).join(rnd.choices(words, weights, k=rnd.randint(0, 30)))
        rows.append((text, rnd.choice(["en", "en", "fr", None]), source))
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("rare words", "xx", "b"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(6)
    got = source_divergence(table, min_documents=5, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute(rows, 5, 4)
    assert source_divergence(table.limit(0)).collect() == []


def test_skyband_keeps_exactly_the_rows_with_few_dominators():
    rnd = np.random.default_rng(3)
    count, common, place = rnd.integers(0, 40, 3000), rnd.integers(0, 40, 3000), rnd.permutation(3000)
    above = ((count >= count[:, None]) & (common <= common[:, None]) & (place < place[:, None])).sum(axis=1)
    assert sorted(skyband(count, common, place, 5)) == np.flatnonzero(above < 5).tolist()


def test_shares_stay_exact_for_large_counts():
    count, size = 7 * 10 ** 14 + 3, 9 * 10 ** 14 + 1
    assert shares(np.array([count]), np.array([size])).tolist() == [1 + 10 ** 9 * count // size]

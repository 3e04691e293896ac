"""Distinctive words against the plain formula, on the stored author corpora."""

import math
from collections import Counter

from folio.plans import library


def test_keywords_follow_from_counts_and_languages(spark, sf001):
    counts = {}
    for r in library.word_frequency(spark, sf001).collect():
        counts.setdefault(r.corpus, {})[r.token] = r.n
    language = {r.corpus: r.language for r in library.detect_language(spark, sf001).collect()}
    want = set()
    for corpus, words in counts.items():
        peers = [c for c in counts if language[c] == language[corpus]]
        users = Counter(t for c in peers for t in counts[c])
        scored = [(-round(n * math.log(len(peers) / users[t]), 6), t, n) for t, n in words.items() if users[t] < len(peers)]
        want |= {(corpus, i, t, n, -score) for i, (score, t, n) in enumerate(sorted(scored)[:10], 1)}
    got = library.author_keywords(spark, sf001).collect()
    assert {tuple(r)[:4] for r in got} == {w[:4] for w in want} and len(got) == len(want) > 10
    scores = {w[:2]: w[4] for w in want}
    assert all(abs(r.score - scores[r.corpus, r["rank"]]) < 2e-6 and r.score > 0 for r in got)

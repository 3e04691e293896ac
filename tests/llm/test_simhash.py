"""Fingerprints against the plain definition, and their groups against comparing all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from folio.llm import golay, simhash

SCHEMA = "doc_id long, text string, fingerprint string, key int"


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)][:len(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    """Smallest reachable key for every (key, fingerprint)."""
    prints = np.array([p for _, p in rows], np.uint64)
    label = np.array([i for i, _ in rows])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while True:
        least = np.where(near, label, label.max()).min(axis=1)
        if (least == label).all():
            return dict(zip((i for i, _ in rows), label.tolist()))
        label = least


def test_every_word_has_one_codeword_within_three_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    every = np.array([w for w in range(1 << 23) if golay._LOW[w & 4095] == golay._HIGH[w >> 12]])
    assert len(every) == 1 << 12
    codes, exists = golay.nearby(words)
    for word, row, real in zip(words, codes, exists):
        apart = np.bitwise_count(every ^ word)
        assert sorted(row[real]) == sorted(every[apart <= 4] >> 11)
        assert row[0] == every[apart.argmin()] >> 11 and apart.min() <= 3


def odd_texts():
    rnd = random.Random(2)
    texts = [None, "", " \n", "One", "one two", "ONE \t two", "é ü x 日本 z" * 3, "w" * 40 + " a b " + "v" * 70, "a b c " * 40_000]
    base = [("W%d" % rnd.randrange(10 ** rnd.randint(1, 9))) for _ in range(300)]
    for i in range(40):
        copy = list(base)
        copy[rnd.randrange(300)] = "x%d" % i
        texts.append(rnd.choice(["  ", " ", "\n"]).join(copy))
    return texts


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "_LONG", 50)
    for text in odd_texts():
        bits, n = simhash._long_text((text or "").encode(), 3)
        assert sum(1 << b for b in range(64) if 2 * bits[0, b] > n[0]) == plain_fingerprint(text)


def test_fingerprints_and_groups_of_texts(spark):
    rows = [*enumerate(odd_texts()), (3, "One")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = simhash.fingerprint_groups(table).collect()
    assert len(got) == len(rows)
    want = {i: plain_fingerprint(t) for i, t in rows}
    groups = brute_groups(list(want.items()))
    assert all((r.fingerprint, r.component_id) == (f"{want[r.doc_id]:016x}", groups[r.doc_id]) for r in got)
    assert simhash.fingerprint_groups(table.limit(0)).collect() == []


@pytest.mark.parametrize("hot", [64, 2])
def test_all_errors_of_three_bits_are_found(spark, monkeypatch, hot):
    monkeypatch.setattr(simhash, "HOT", hot)
    rnd = random.Random(9)
    prints = set()
    for _ in range(300):  # chains and stars of up to four changed bits
        last = rnd.getrandbits(64)
        for _ in range(4):
            prints.add(last)
            for bit in rnd.sample(range(64), rnd.randint(1, 4)):
                last ^= 1 << bit
    center = rnd.getrandbits(64)
    prints |= {center ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(2, 6))) for _ in range(300)}
    rows = list(enumerate(sorted(prints)))
    signed = np.array([p for _, p in rows], np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    labels = simhash.components(simhash.close_fingerprints(table), "pivot", "class").collect()
    label = {r.node: r.label for r in labels}
    groups = brute_groups(rows)
    found = {}
    for (i, _), p in zip(rows, signed):
        found.setdefault(label.get(p, p), set()).add(groups[i])
    assert all(len(g) == 1 for g in found.values()) and len(found) == len(set(groups.values()))


def test_lookups_are_never_sent_whole_to_every_task(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    links = simhash.close_fingerprints(spark.read.parquet(f"{tmp_path}/prints"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan

"""Text operators on small rows with odd cases, against plain Python, exact round trips or held-out accuracy."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from folio.llm import (decontaminate, language, mixing, neighbours, quality, rans, secrets, tokens,
                       toxicity, warc)
from folio.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, label string, row int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed, words=120, names="abcdefghij"):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(names) for _ in range(rnd.randint(2, 6))) for _ in range(words))


def odd_texts():
    """Ids and texts with nulls, blanks, repeats, copies, near copies and one long text."""
    base = prose(1)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, near, base.upper(), None, "", " \n\t", "two words", "Two  words", prose(2, 20_000), prose(3), prose(3)]
    return [*enumerate(texts), (9, prose(3))]


def table(spark, rows):
    """Columns beside the needed ones have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"src{i}", "x", 1) for i, t in rows], DOCS)


def brute_components(rows, percent=80):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) \
                        and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = dict(map(tuple, components(links, "a", "b").collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_benchmark_passages_survive_replaced_words(spark):
    item = prose(50, 30).split()
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    docs = table(spark, [(1, f"{prose(51)} {' '.join(item)} {prose(52)}"), (2, f"{prose(53)} {' '.join(changed)}"),
                         (3, prose(54)), (4, None), (5, ""), (6, " ".join(item[5:]))])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.word, r.matched) for r in decontaminate.overlaps(docs, items).collect()}
    assert found == {(1, 7): (120, 30), (2, 7): (120, 25), (6, 7): (-5, 25)}


def test_passages_of_long_benchmark_items_are_found(spark):
    item = prose(60, 90).split()
    third, changed = item[30:60], item[70:84]
    changed[6] = "other"
    docs = table(spark, [(1, f"{prose(61)} {' '.join(third)} {prose(62)}"), (2, f"{prose(63)} {' '.join(changed)}"),
                         (3, f"{prose(64)} {' '.join(item[:9])} {prose(65)}")])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.word, r.matched >= n) for r, n in
             ((r, {1: 30, 2: 13}[r.doc_id]) for r in decontaminate.overlaps(docs, items).collect())}
    assert found == {1: (90, True), 2: (50, True)}


def test_short_and_unspaced_benchmark_items_are_found(spark):
    chinese = "春眠不觉晓，处处闻啼鸟。夜来风雨声，花落知多少。"
    docs = table(spark, [(1, f"{prose(71)} Name the largest moon! {prose(72)}"), (2, f"古诗一首：{chinese}完"),
                         (3, f"{prose(73)} name the moon"), (4, "今天天气很好。")])
    items = spark.createDataFrame([(7, "name the largest moon"), (8, chinese)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.matched, r.n_words) for r in decontaminate.overlaps(docs, items).collect()}
    assert found == {(1, 7, 4, 4), (2, 8, 20, 20)}


def test_budget_goes_to_siblings_before_other_families(spark):
    children = spark.createDataFrame([("p", "a", 10.0, 1.0, 90.0), ("p", "b", 100.0, 1.0, 90.0), ("p", "c", 100.0, 3.0, 90.0),
                                      ("q", "d", 5.0, 1.0, 50.0)],
                                     "parent string, name string, supply double, weight double, budget double")
    got = {r["name"]: r["share"] for r in mixing.divide(children, ["parent"]).collect()}
    assert got == pytest.approx({"a": 10, "b": 20, "c": 60, "d": 5})


def test_mixture_meets_weights_and_keeps_rows(spark):
    rows = [(i, prose(i, 20), "en" if i % 2 else None, f"s{i % 4}", "x", 1) for i in range(400)] + [(500, None, "en", "s1", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    levels = [(F.col("lang"), {"en": 3.0}), (F.col("source"), {})]
    got = mixing.mix(docs, levels, 0.5, epochs=2)
    again = mixing.mix(docs.repartition(7), levels, 0.5, epochs=2)
    key = lambda df: sorted((r["row"]["doc_id"], r["epoch"]) for r in df.collect())
    assert key(got) == key(again)
    sizes = {r[0]: r[1] for r in got.groupBy("row.lang").agg(F.sum("n_tokens")).collect()}
    assert sizes["en"] == pytest.approx(3000, abs=60) and sizes[None] == pytest.approx(1000, abs=60)
    assert got.select("row.*").columns == docs.columns
    assert mixing.mix(docs.limit(0), levels, 0.5).count() == 0


def test_mixture_takes_the_document_that_lands_nearer(spark):
    docs = spark.createDataFrame([(i, prose(i, 100), "en", f"s{i % 20}", "x", 1) for i in range(60)], DOCS)
    got = mixing.mix(docs, [(F.col("source"), {})], 0.3)
    assert {r["source"]: r["n"] for r in got.groupBy("row.source").agg(F.sum("n_tokens").alias("n")).collect()} == \
        {f"s{i}": 100 for i in range(20)}


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    rows = odd_texts() + [(20, "Don't <|endoftext|> É é, 12ab !! ≮ x́")]
    tokens.write_tokens(table(spark, rows), TOKENIZER, f"{tmp_path}/t")
    got = sorted(tokens.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_file(TOKENIZER), 0
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    texts = dict(rows)
    for r in got:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.ids, r.ids_crc32) == (at, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    tokens.write_tokens(table(spark, []), TOKENIZER, f"{tmp_path}/none")
    assert tokens.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_coder_starts_at_checkpoints_and_notices_damage():
    ids = (np.random.default_rng(1).zipf(1.5, 1_200_000) % 5000).astype(np.uint32)
    table_ = rans.Table(rans.frequencies(ids))
    block = rans.encode(ids, table_)
    step = rans.CHECKPOINT * block["lanes"]
    assert (rans.decode(block, table_) == ids).all()
    assert (rans.decode(block, table_, 1, 2) == ids[step:2 * step]).all()
    words = bytearray(block["words"])
    words[1000] ^= 1
    with pytest.raises((ValueError, IndexError)):
        rans.decode({**block, "words": bytes(words)}, table_)


def spans(text):
    rule = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in rule.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secret_spans_and_ledger(spark, tmp_path):
    # Made up for the test; none of these is a real credential.
    texts = ["secret=token:abcdefghij", "\U0001F600 Password = 'made-up-value'", "AKIA" + "A" * 12 + " AKIA" + "B" * 9,
             "0" * 32 + "g" + "f" * 31, None, "", "token=short token='longenough1'", "token=short token='longenough1'"]
    rows = spark.createDataFrame(list(enumerate(texts)), "path long, content string")
    got = secrets.scan_versions(rows, f"{tmp_path}/ledger").collect()
    assert len(got) == len(texts)
    assert all([tuple(s) for s in r.spans] == spans(texts[r.path] or "") for r in got)
    again = secrets.scan_versions(rows, f"{tmp_path}/ledger")
    assert again.count() == len(texts)
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    assert ledger.count() == ledger.select("blob").distinct().count() == 6
    assert hashlib.sha256(b"").digest() in {bytes(r.blob) for r in ledger.collect()}


def labelled(spark, bad, good, column):
    rows = [(i, bad(i) if i % 3 == 0 else good(i)) for i in range(600)] + [(600, None), (601, "")]
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == (column == "toxic"))) for i in range(600)], f"doc_id long, {column} int")
    return table(spark, rows), labels


def accuracy(scored, labels, column, threshold=0.5):
    rows = scored.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()
    return sum((r["score"] >= threshold) == (r[column] == 1) for r in rows) / len(rows)


def test_quality_is_learned_from_passages(spark):
    noise = lambda i: prose(i, 100) + " " + " ".join(w.upper() + "!!" for w in prose(i + 1, 60).split())
    docs, labels = labelled(spark, noise, lambda i: prose(i, 160), "quality")
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels))
    assert scored.count() == 602 and scored.where("score IS NULL").count() == 0
    assert accuracy(scored.select("row.doc_id", "score"), labels, "quality", quality.THRESHOLD) > 0.95
    empty = quality.fit_quality(docs, labels.limit(0))
    assert quality.with_quality(docs.limit(0), empty).count() == 0


def test_toxicity_is_learned_from_positives_only(spark):
    docs, labels = labelled(spark, lambda i: prose(i) + " zzfoul " + prose(i + 1, 20), prose, "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where("toxic = 1"), prior=1 / 3))
    assert scored.count() == 602 and accuracy(scored, labels, "toxic") > 0.95
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).where("score >= 0.5").count() == 0


def test_languages_on_held_out_texts(spark):
    rows = [(i, prose(i, 30, "abcde" if i % 2 else "cdefg"), "aa" if i % 2 else "bb", "s", "x", 1) for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None, "aa", "s", "x", 1), (301, "12 !", None, "s", "x", 1)], DOCS)
    got = {r.doc_id: r for r in language.predict_language(docs, language.fit_language(docs)).collect()}
    assert got[300].lang_pred == got[301].lang_pred == "und"
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(got[i].lang_pred == rows[i][2] for i in held) > 0.95 * len(held)


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(i, prose(i, 30, "abcde"), "aa", "s", "x", 1) for i in range(600)]
    rows += [(i, prose(i, 30, "vwxyz"), "rare", "s", "x", 1) for i in range(600, 606)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_language(docs, limit=10)
    assert model.names == ["aa", "rare"]
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs, model).collect()}
    assert all(got[i] == "rare" for i in range(600, 606))


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(40, 16)), 15, 0) + 0.2 * rng.normal(size=(600, 16))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = np.array([x[i] @ x[q] if i != q else -np.inf for i in range(600)]).round(9)
        want = np.lexsort((np.arange(600), -score))[:10].tolist()
        mine = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(mine) == 10
        hits += len(set(mine) & set(want))
    assert hits >= 0.9 * 300
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_queries_of_a_block_are_split_over_tasks(spark):
    queries = spark.range(1000).selectExpr("if(id < 950, 1L, 2L) AS block", "id AS query_id")
    stored = spark.range(30).selectExpr("1 + id % 3 AS block", "id AS first")
    asked, blocks = neighbours.in_chunks(queries, stored, 100)
    sizes = {(r.block, r.chunk): r["count"] for r in asked.groupBy("block", "chunk").count().collect()}
    assert sum(sizes.values()) == 1000 and max(sizes.values()) < 200
    met = asked.join(blocks, ["block", "chunk"]).select("query_id", "first")
    assert met.count() == met.distinct().count() == 10_000


def test_audit_finds_only_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", prose(i)) for i in range(200)] + [(200, None, None)],
                                  "page_id long, url string, html string")
    records = warc.warc_records(pages, 50)
    kept = records.collect()
    assert sum(r.length for r in kept) == sum(len(r.record) for r in kept)
    assert warc.audit(records, records).count() == 0
    bad, lost = kept[3], kept[77]  # one record is changed and one removed on purpose
    here = lambda r: (F.col("file") == r.file) & (F.col("offset") == r.offset)
    replica = records.where(~here(lost)).withColumn("record", F.when(here(bad), F.encode(F.lit("x"), "UTF-8")).otherwise(F.col("record")))
    got = {(r.file, r.offset, r.problem) for r in warc.audit(records, replica).collect()}
    assert got == {(bad.file, bad.offset, "damaged"), (lost.file, lost.offset, "missing")}


def test_audit_finds_a_wrong_length(spark):
    records = warc.warc_records(spark.range(20).selectExpr("id AS page_id", "'http://x/' AS url", "'text' AS html"), 50)
    wrong = records.withColumn("length", F.col("length") + F.when(F.col("offset") == 0, 1).otherwise(0))
    assert [(r.offset, r.problem) for r in warc.audit(records, wrong).collect()] == [(0, "damaged")]

"""Single cases of the text operators: ties, rows without ids, other scripts, many matches and odd weights."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import decontaminate, mixing, neighbours, quality, secrets, toxicity, warc
from folio.llm.common import thinned
from tests.llm.test_operators import DOCS, prose, spans, table


def test_equal_scores_give_the_smallest_ids(spark):
    rng = np.random.default_rng(5)
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [0.5, float(a), float(b)]) for i, (a, b) in enumerate(rng.integers(-9, 9, (700, 2)), 1)]
    vectors = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 21))


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(60, 16)), 15, 0) + 0.3 * rng.normal(size=(900, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(found[q] & set(np.argsort(-scores[q])[:10].tolist())) for q in range(0, 900, 20))
    assert hits >= 0.9 * 10 * 45


def test_rows_without_ids_stay_within_the_fitting_limit(spark):
    rows = spark.range(20_000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CONCAT('text ', id) AS text")
    assert 50 < thinned(rows, ["doc_id", "text"], 100).count() < 200
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(rows.limit(3), toxicity.fit_toxicity(rows, labels)).count() == 3


def test_weightless_names_supply_nothing_and_rows_without_ids_are_chosen_one_by_one(spark):
    rows = [(None, prose(i, 10), "en", "abc"[i % 3], "x", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs, [(F.lit("all"), {}), (F.col("source"), {"a": 0.0})], 0.5)
    sizes = {r["source"]: r["n"] for r in got.groupBy("row.source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert sizes == pytest.approx({"b": 750, "c": 750}, abs=10)


def test_benchmark_text_is_found_in_capitals_of_any_script(spark):
    item = "съешь же ещё этих мягких французских булок да выпей чаю и спи спокойно дальше"
    items = spark.createDataFrame([(1, item.upper())], "item_id long, text string")
    docs = table(spark, [(1, "начало " + item + " конец"), (2, "совсем другой текст без общих слов")])
    assert [r.doc_id for r in decontaminate.overlaps(docs, items).collect()] == [1]
    assert decontaminate.overlaps(docs.limit(0), items).count() == decontaminate.overlaps(docs, items.limit(0)).count() == 0


def test_texts_with_many_secrets_and_a_second_batch(spark, tmp_path):
    rnd = random.Random(1)  # the credentials are made up for the test
    text = " ".join(rnd.choice(["token=%012d" % i, "é", "%032x" % i, "secret: no"]) for i in range(8000))
    rows = spark.createDataFrame([(1, text), (2, "plain")], "path long, content string")
    got = {r.path: [tuple(s) for s in r.spans] for r in secrets.scan_versions(rows, f"{tmp_path}/ledger").collect()}
    assert got == {1: spans(text), 2: []}
    more = rows.unionByName(spark.createDataFrame([(3, "new")], "path long, content string"))
    assert secrets.scan_versions(more, f"{tmp_path}/ledger").count() == 3
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 3
    secrets.scan_versions(more, f"{tmp_path}/ledger", {"digits": (r"[0-9]+", 0, 4)})
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 6


def test_long_runs_of_letters_are_counted_right():
    data = np.full((1 << 21) + 5, ord("a"), np.uint8)
    x, _ = quality.passages(data, np.array([0, len(data)]))
    assert x[0, 1] == 1 and x[0, [0, 2, 3, 4, 5]].sum() == 0


def test_attention_gradient_agrees_with_differences():
    rng = np.random.default_rng(2)
    model, bag, y = quality.AttentionModel(hidden=3), np.array([0, 2, 3, 7]), np.array([1.0, 0.0, 1.0])
    x = rng.normal(size=(7, quality.FEATURES))

    def loss():
        p = model.score(x, bag)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = model._gradient(x, bag, y)
    for name, values in model.p.items():
        for at in np.ndindex(values.shape):
            kept = values[at]
            values[at] = kept + 1e-5
            above = loss()
            values[at] = kept - 1e-5
            below = loss()
            values[at] = kept
            assert slopes[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_records_carry_the_required_headers(spark):
    pages = spark.createDataFrame([(1, "http://x/", "text")], "page_id long, url string, html string")
    head = bytes(warc.warc_records(pages).first().record).split(b"\r\n\r\n")[0].decode()
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields) and fields["Content-Length"] == "4"
    none = warc.warc_records(pages.limit(0))
    assert warc.audit(none, none).count() == 0

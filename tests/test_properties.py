"""Results do not depend on how the input is partitioned.

The rows are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from folio.operators import profile, ratings, text
from folio.operators.ranking import by_count, rank_spread, top_k


def _rows(seed=3):
    rnd = random.Random(seed)
    return [(f"c{rnd.randint(0, 3)}", f"w{int(rnd.paretovariate(1.2)) % 300}") for _ in range(5000)]


def _same(a, b):
    return sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_text_statistics_ignore_partitioning(spark):
    df = spark.createDataFrame(_rows(), "corpus string, token string")
    one, many = df.repartition(1), df.repartition(13, "token")
    for f in (lambda d: text.word_frequency(d, ["corpus"]),
              lambda d: text.letter_frequency(text.word_frequency(d, ["corpus"]), ["corpus"]),
              lambda d: top_k(text.word_frequency(d, ["corpus"]), ["corpus"], by_count(), 10),
              lambda d: rank_spread(text.word_frequency(d, ["corpus"]), ["corpus"], by_count(), partitions=5)):
        assert _same(f(one), f(many))


def test_pairing_and_versions_ignore_partitioning(spark):
    rnd = random.Random(8)
    rows = [(f"u{rnd.randint(0, 30)}", f"t{rnd.randint(0, 40)}", rnd.randint(1, 10)) for _ in range(600)]
    df = spark.createDataFrame(rows, "user_name string, item string, rating int") \
        .groupBy("user_name", "item").agg(F.max("rating").alias("rating"))
    one, many = df.repartition(1), df.repartition(11)
    assert _same(ratings.user_similarity(one), ratings.user_similarity(many, hot_raters=3))
    assert _same(ratings.best_match(ratings.user_similarity(one)), ratings.best_match(ratings.user_similarity(many)))
    readings = spark.createDataFrame([("S", d % 7, d, f"2020-01-{1 + d % 28:02d}") for d in range(200)],
                                     "state string, date int, positive long, f string") \
        .selectExpr("state", "date", "positive", "cast(f as timestamp) as fetched_at")
    assert _same(profile.latest_readings(readings.repartition(1)), profile.latest_readings(readings.repartition(9)))

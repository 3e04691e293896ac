"""Predictions of later ratings, and daily totals with gaps."""

import datetime as dt
import random

from pyspark.sql import functions as F

from folio.plans import evaluation as E
from folio.plans.snapshot import totals_by_day
from folio.operators import ratings as R

EVENTS = "rating_id long, user_name string, title string, rating int, rated_at timestamp"


def test_learned_ratings_beat_the_mean_on_later_ones(spark, data_root):
    got = E.recommender_evaluation(spark, f"{data_root}/sf0.01")
    assert got.columns == ["user_name", "item", "rating", "mean_rating", "neighbour_rating", "learned_rating"]
    assert got.count() == got.select("user_name", "item").distinct().count() > 500
    errors = {r.predictor: r for r in E.prediction_errors(got).collect()}
    assert errors["learned_rating"].rmse < 0.85 * errors["mean_rating"].rmse
    assert errors["learned_rating"].covered == 1 and 0 < errors["neighbour_rating"].covered < 1


def test_later_ratings_influence_no_prediction(spark):
    rnd = random.Random(2)
    early, late = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    pairs = [(f"u{u}", f"T{i} ") for u in range(12) for i in range(15) if rnd.random() < 0.6]
    rows = [(n, u, t, rnd.randint(1, 10), early) for n, (u, t) in enumerate(pairs)]
    later = [(1000, "u1", "new", 3, late), (1001, "nobody", "T1", 4, late), (1002, pairs[0][0], pairs[0][1], 9, late),
             (1003, "u2", "new", 11, late), (1004, "u2", None, 5, late)]
    first = {(r.user_name, r.item): tuple(r)[3:] for r in E.compare_predictors(spark.createDataFrame(rows + later, EVENTS)).collect()}
    changed = [(n, u, t, r and 11 - r, at) for n, u, t, r, at in later]
    again = {(r.user_name, r.item): tuple(r)[3:] for r in E.compare_predictors(spark.createDataFrame(rows + changed, EVENTS)).collect()}
    assert set(first) == {("u1", "new"), ("nobody", "t1")} and all(first[k] == again[k] for k in first)
    train, _ = E.split_by_time(spark.createDataFrame(rows, EVENTS))
    best = {r.user_name: r.other_name for r in R.best_match(R.user_similarity(train)).collect()}
    ratings = {(r.user_name, r.item): r.rating for r in train.collect()}
    assert first["u1", "new"][1] == ratings.get((best["u1"], "new"))


def test_daily_totals_carry_values_over_gaps(spark):
    rows = [("a", 1, 10, None), ("a", 2, None, None), ("a", 4, 8, None), ("b", 2, 5, None), ("b", 3, 7, None), ("c", 3, None, None)]
    latest = spark.createDataFrame(rows, "state string, date int, positive long, negative long") \
        .withColumns({"death": F.col("positive"), "totalTestResults": F.lit(None).cast("long")})
    got = {(r.metric, r.date): (r.total, r.n_regions, r.n_carried) for r in totals_by_day(latest).collect()}
    assert [got["positive", d] for d in (1, 2, 3, 4)] == [(10, 1, 0), (15, 2, 1), (17, 2, 1), (15, 2, 1)]
    assert [got["negative", d] for d in (1, 2, 3, 4)] == [(None, 0, 0)] * 4 and len(got) == 16


def test_split_ratings_are_kept_in_files_by_column(spark):
    at = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    train, test = E.split_by_time(spark.createDataFrame([(1, "u", "T", 5, at)], EVENTS))
    assert train.inputFiles() and test.inputFiles()

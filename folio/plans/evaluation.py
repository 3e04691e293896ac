"""How well recommenders predict ratings given later.

Ratings before a cut train the predictors; later ratings of titles that the user had not rated test
them. The learned model is the mean rating plus what a title and a user usually add to it, plus
latent factors (alternating least squares) for what these leave unexplained.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import ratings as R
from folio.operators.common import broadcast_if_small
from folio.operators.ranking import index_names
from folio.session import cut_lineage, read_table, store

CUT = "2022-01-01 00:00:00+00:00"
# Ratings at the mean that each title and user is given in advance, so that a few don't count for much.
PRIOR = 5
FACTORS = {"rank": 4, "maxIter": 10, "regParam": 0.2, "seed": 7}
PREDICTORS = ("mean_rating", "neighbour_rating", "learned_rating")


def split_by_time(events: DataFrame, cut: str = CUT) -> tuple[DataFrame, DataFrame]:
    """Clean ratings from events before ``cut``, and those from later events on pairs without one."""
    early = F.coalesce(F.col("rated_at") < F.to_timestamp(F.lit(cut)), F.lit(False))
    train, test = (R.clean_ratings(events.where(part)).select("user_name", "item", "rating") for part in (early, ~early))
    train = store(train, "early-ratings")
    return train, store(test.join(train, ["user_name", "item"], "left_anti"), "late-ratings")


def _usual(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How much the ratings of each ``key`` lie above what is expected of them."""
    return rows.groupBy(key).agg((F.sum("rest") / (F.count("*") + PRIOR)).alias(name))


def learned_ratings(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_name, item, learned_rating`` for the given pairs, from the ratings in ``train`` alone.

    A user or title without ratings counts as average. Without any ratings predictions are null.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        return pairs.select("user_name", "item", F.lit(None).cast("double").alias("learned_rating"))
    rows = train.withColumn("rest", F.col("rating") - mean)
    # Tables of one row a title or user are sent to the ratings while they are small, so the ratings stay where they are.
    items = broadcast_if_small(cut_lineage(_usual(rows, "item", "of_item")))
    rows = rows.join(items, "item").withColumn("rest", F.col("rest") - F.col("of_item"))
    users = broadcast_if_small(cut_lineage(_usual(rows, "user_name", "of_user")))
    rows = rows.join(users, "user_name").withColumn("rest", F.col("rest") - F.col("of_user"))
    uids, iids = (broadcast_if_small(index_names(train, name, number)) for name, number in (("user_name", "uid"), ("item", "iid")))
    model = ALS(userCol="uid", itemCol="iid", ratingCol="rest", coldStartStrategy="nan", **FACTORS).fit(
        store(rows.join(uids, "user_name").join(iids, "item").select("uid", "iid", F.col("rest").cast("float")), "rests"))
    known = (pairs.select("user_name", "item").join(items, "item", "left").join(users, "user_name", "left")
             .join(uids, "user_name", "left").join(iids, "item", "left").fillna(-1, ["uid", "iid"]))
    more = F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0)).cast("double")
    return model.transform(known).select("user_name", "item", (
        F.lit(mean) + F.coalesce("of_item", F.lit(0.0)) + F.coalesce("of_user", F.lit(0.0)) + more).alias("learned_rating"))


def compare_predictors(events: DataFrame, cut: str = CUT) -> DataFrame:
    """Every test rating with what the mean, the nearest user and the learned model predicted for it."""
    train, test = split_by_time(events, cut)
    nearest = R.nearest_users(train).select("user_name", "other_name")
    theirs = train.select(F.col("user_name").alias("other_name"), "item", F.col("rating").alias("neighbour_rating"))
    by_neighbour = test.join(nearest, "user_name").join(theirs, ["other_name", "item"]).select("user_name", "item", "neighbour_rating")
    mean = train.agg(F.avg("rating")).first()[0]
    return (test.withColumn("mean_rating", F.lit(mean).cast("double")).join(by_neighbour, ["user_name", "item"], "left")
            .join(learned_ratings(train, test), ["user_name", "item"], "left")
            .select("user_name", "item", "rating", *PREDICTORS))


def prediction_errors(compared: DataFrame) -> DataFrame:
    """``predictor, rmse, covered``: root mean square error and the share of test ratings with a prediction."""
    guesses = F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("guess")) for p in PREDICTORS])
    return compared.select("rating", F.inline(guesses)).groupBy("predictor").agg(
        F.sqrt(F.avg((F.col("guess") - F.col("rating")) ** 2)).alias("rmse"),
        F.avg(F.col("guess").isNotNull().cast("int")).alias("covered"))


def recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the panel's ratings since 2022, made from those before; logs each predictor's error."""
    compared = store(compare_predictors(read_table(spark, data_dir, "panel_ratings")), "compared-predictors")
    for row in prediction_errors(compared).collect():
        logging.getLogger(__name__).info("%s: RMSE %s, %s of the test ratings", row["predictor"], row["rmse"], row["covered"])
    return compared

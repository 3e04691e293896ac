"""Neighbour recommendation over a sparse rating matrix in coordinate form.

Clean ratings are ``(user_name, item, rating)``, one row per user and item. Two users
are compared over the items both rated: ``n_common`` items, ``ssd`` the sum of squared
rating differences, ``score = 1 / (1 + sqrt(ssd))``. A user's best match has the
smallest ssd, then the larger overlap, then the smaller name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.operators.common import BROADCAST_ROW_LIMIT, broadcast_if_small, latest_by
from folio.operators.nearest import BLOCK_USERS, meetings, nearest
from folio.operators.ranking import by_count, index_names, top_k, with_rank
from folio.session import cut_lineage

# Items rated by more users than this are split into salted sub-joins when pairing users.
HOT_ITEM_RATERS = 2000
# About as many rating events are counted in one task.
SHARE_ROWS = 250_000
# Users are first compared by their ratings of this many most rated items, a multiple of 64.
MOST_RATED = 256
# Names of the integers that hold these ratings: 64 items a row, one binary digit of the rating each.
RATING_BITS = [[f"items{word}_digit{digit}" for digit in range(4)] for word in range(MOST_RATED // 64)]


def title_key(title: str | Column) -> Column:
    """The item a title names: trimmed of surrounding white space, then lower-cased."""
    return F.lower(T.strip_white_space(title))


def valid_event(rating: str = "rating", title: str = "title", low: int = 1, high: int = 10) -> Column:
    return F.col(title).isNotNull() & F.col(rating).between(low, high)


def clean_ratings(events: DataFrame) -> DataFrame:
    """One current rating per user and item from raw rating events.

    Valid events have a title and a rating in 1-10; replayed events (same rating_id)
    count once. Columns: user_name, item, rating (the maximum), n_events (distinct
    rating_ids), last_rated_at. Partial aggregation folds a hot account map-side.
    """
    ok = events.filter(valid_event()).select("user_name", title_key("title").alias("item"),
                                            "rating", "rating_id", "rated_at")
    return ok.groupBy("user_name", "item").agg(
        F.max("rating").alias("rating"),
        F.countDistinct("rating_id").alias("n_events"),
        F.max("rated_at").alias("last_rated_at"))


def current_ratings(events: DataFrame) -> DataFrame:
    """``clean_ratings`` without counts and times: user_name, item, rating.

    Many events repeat the same names. Unless there are too many different ones to broadcast, names are
    numbered first, so that only numbers are shuffled. Both names are read twice for it.
    """
    rows = events.filter(valid_event()).select("user_name", title_key("title").alias("item"), "rating")
    names = {f"{name}_id": cut_lineage(rows.select(name).distinct().withColumn(f"{name}_id", F.monotonically_increasing_id()))
             for name in ("user_name", "item")}
    if any(table.count() > BROADCAST_ROW_LIMIT for table in names.values()):
        return rows.groupBy("user_name", "item").agg(F.max("rating").alias("rating"))
    for number, table in names.items():
        rows = rows.join(F.broadcast(table), number.removesuffix("_id"), "left")
    current = rows.groupBy(*names).agg(F.max("rating").alias("rating"))
    for number, table in names.items():
        current = current.join(F.broadcast(table), number, "left")
    return current.select("user_name", "item", "rating")


def catalog_latest(catalog: DataFrame) -> DataFrame:
    """The latest published version (greatest updated_at) of every film."""
    cols = [c for c in catalog.columns if c != "film_id"]
    return latest_by(catalog, ["film_id"], ["updated_at"], cols).select(*catalog.columns)


def user_ratings(ratings: DataFrame, users: Sequence[str]) -> DataFrame:
    return ratings.filter(F.col("user_name").isin(list(users))).select("user_name", "item", "rating")


def ratings_for_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings whose item is in ``items`` (column ``item``), once each."""
    return ratings.join(items.select("item").distinct(), "item", "left_semi").select("user_name", "item", "rating")


def other_users(ratings: DataFrame, target: str) -> DataFrame:
    return ratings.select("user_name").distinct().filter(F.col("user_name") != target)


def pair_ratings(ratings: DataFrame, u1: str, u2: str) -> DataFrame:
    """Both users' ratings side by side: item, rating_1, rating_2 (null where unrated)."""
    a = ratings.filter(F.col("user_name") == u1).select("item", F.col("rating").alias("rating_1"))
    b = ratings.filter(F.col("user_name") == u2).select("item", F.col("rating").alias("rating_2"))
    return a.join(b, "item", "full")


def common_items(ratings: DataFrame, u1: str, u2: str) -> DataFrame:
    both = pair_ratings(ratings, u1, u2)
    return both.filter(F.col("rating_1").isNotNull() & F.col("rating_2").isNotNull())


def exclusive_items(ratings: DataFrame, u1: str, u2: str) -> DataFrame:
    both = pair_ratings(ratings, u1, u2)
    return both.filter(F.col("rating_1").isNull() | F.col("rating_2").isNull()).select(
        F.when(F.col("rating_1").isNotNull(), F.lit(u1)).otherwise(F.lit(u2)).alias("user_name"),
        "item", F.coalesce("rating_1", "rating_2").alias("rating"))


def _salted_sides(ratings: DataFrame, hot_raters: int):
    """Both sides of the item self-join, with hot items split into salted blocks.

    An item with R > ``hot_raters`` raters gets S = ceil(R / hot_raters) salts; each
    rating goes to bucket hash(user) mod S on its own side and to every bucket on the
    other, so each pair of raters meets in exactly one of the S x S sub-joins. The
    ratings feed the rater counts and both sides, so they are materialised once first.
    """
    ratings = cut_lineage(ratings)
    counts = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("raters"))
    hot = counts.filter(F.col("raters") > hot_raters).select(
        "item", F.ceil(F.col("raters") / hot_raters).cast("int").alias("salts"))
    salted = ratings.join(broadcast_if_small(hot), "item", "left") \
        .withColumn("salts", F.coalesce("salts", F.lit(1)))
    bucket = F.pmod(F.xxhash64("user_name"), F.col("salts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    left = salted.select(F.col("user_name").alias("user_a"), "item", F.col("rating").alias("rating_a"),
                         bucket.alias("salt_a"), every.alias("salt_b"))
    right = salted.select(F.col("user_name").alias("user_b"), "item", F.col("rating").alias("rating_b"),
                          bucket.alias("salt_b"), every.alias("salt_a"))
    return left, right


def co_ratings(ratings: DataFrame, hot_raters: int = BLOCK_USERS) -> DataFrame:
    """Every ordered pair of different users with an item both rated, both directions.

    Users are compared in blocks of at most about ``hot_raters``, and no pair is shuffled.
    Columns: user_name, other_name, item, rating, other_rating.
    """
    return meetings(ratings, sums=False, block_users=hot_raters)


def _score(ssd: str = "ssd") -> Column:
    return (F.lit(1.0) / (F.lit(1.0) + F.sqrt(F.col(ssd).cast("double")))).alias("score")


def user_ids(ratings: DataFrame) -> DataFrame:
    """A unique 64-bit id per user name (materialised, so ids are stable): user_name, uid."""
    return cut_lineage(ratings.select("user_name").distinct().withColumn("uid", F.monotonically_increasing_id()))


def user_similarity(ratings: DataFrame, hot_raters: int = BLOCK_USERS) -> DataFrame:
    """Similarity of every ordered pair of users sharing an item.

    Users are compared in blocks of at most about ``hot_raters``. A pair is added up in one task, so
    what is shuffled are the users' ratings, not the pairs.
    Columns: user_name, other_name, n_common, ssd, score.
    """
    return meetings(ratings, sums=True, block_users=hot_raters).select("user_name", "other_name", "n_common", "ssd", _score())


def _rating_bits(ratings: DataFrame, most: DataFrame) -> DataFrame:
    """Each user's ratings of the items in ``most`` (item, place) as integers: user_name and ``RATING_BITS``.

    Every 64 items take four of them, one for each binary digit of a rating; unrated is 0.
    """
    digits = [F.expr(f"bit_or(if(floor(place / 64) = {word} AND getbit(rating, {digit}) = 1, shiftleft(1L, place % 64), 0L))")
              .alias(name) for word, names in enumerate(RATING_BITS) for digit, name in enumerate(names)]
    return ratings.join(F.broadcast(most), "item").groupBy("user_name").agg(*digits)


def _differing() -> str:
    """How many of the most rated items two users rated differently: never more than their ssd."""
    counts = []
    for names in RATING_BITS:
        a, b = ([f"rating_{side}.{name}" for name in names] for side in "ab")
        unequal = " | ".join(f"({x} ^ {y})" for x, y in zip(a, b))
        counts.append(f"bit_count(({' | '.join(a)}) & ({' | '.join(b)}) & ({unequal}))")
    return " + ".join(counts)


def near_pairs(ratings: DataFrame, hot_raters: int = HOT_ITEM_RATERS) -> DataFrame:
    """Exact n_common and ssd of all pairs whose ssd is within the first user's ``bound``, and of some others.

    ``ratings`` has the columns of ``rated_rows`` and ``bound``; users with the bound null are only
    compared with. A pair that differs in too many of the most rated items is recognised by these
    wherever the two meet in an item, so it is neither shuffled nor summed.
    """
    # Columns that can't be null keep the compiled condition short.
    known = [f"coalesce({name}, 0L) AS {name}" for name in ("rating", *(name for names in RATING_BITS for name in names))]
    rows = ratings.selectExpr("user_name", "item", "coalesce(bound, -1L) AS bound", *known)
    packed = F.struct("rating", "bound", *(name for names in RATING_BITS for name in names))
    left, right = _salted_sides(rows.select("user_name", "item", packed.alias("rating")), hot_raters)
    pairs = left.where("rating_a.bound >= 0").join(right, ["item", "salt_a", "salt_b"]).where(
        f"user_a != user_b AND {_differing()} <= rating_a.bound")
    diff = F.col("rating_a.rating") - F.col("rating_b.rating")
    return pairs.groupBy(F.col("user_a").alias("user_name"), F.col("user_b").alias("other")).agg(
        F.count(F.lit(1)).cast("long").alias("n_common"), F.sum(diff * diff).cast("long").alias("ssd"))


def rated_rows(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    """Ratings with user ids for names, each user's ``RATING_BITS``, and the ``place`` of the most rated items."""
    keyed = cut_lineage(ratings.join(ids, "user_name").select(F.col("uid").alias("user_name"), "item", "rating"))
    most = keyed.groupBy("item").agg(F.count(F.lit(1)).alias("n")).orderBy(*by_count("n", "item")).limit(MOST_RATED)
    most = cut_lineage(with_rank(most, [], by_count("n", "item"), "place").select("item", (F.col("place") - 1).alias("place")))
    return cut_lineage(keyed.join(_rating_bits(keyed, most), "user_name", "left").join(F.broadcast(most), "item", "left"))


def equal_on_most_rated(rows: DataFrame) -> DataFrame:
    """``rated_rows`` for pairs without any difference: in the most rated items only equal ratings meet."""
    return rows.withColumn("item", F.concat_ws(" ", F.when(F.col("place").isNotNull(), F.col("rating")).otherwise(0), "item"))


def nearest_users(ratings: DataFrame, hot_raters: int = BLOCK_USERS, targets: DataFrame | None = None) -> DataFrame:
    """``best_match(user_similarity(ratings))`` without a row for any other pair.

    With ``targets`` (column user_name) only for these users, each compared with all. Users are compared
    in blocks of at most about ``hot_raters``, so no item has more raters in one task.
    """
    return nearest(ratings, asked=targets, block_users=hot_raters).select(
        "user_name", "other_name", "n_common", "ssd", _score())


def item_cooccurrence(ratings: DataFrame, k: int = 5, hot_user_items: int = BLOCK_USERS) -> DataFrame:
    """For every item the ``k`` others that most users rated as well: item, rank, other_item, n_users.

    Ties go to the smaller title. It is the search for near users with the roles swapped and all
    ratings alike: items meet in their common users, at most about ``hot_user_items`` of them in a task.
    """
    swapped = ratings.select(F.col("item").alias("user_name"), F.col("user_name").alias("item"), F.lit(1).alias("rating"))
    return nearest(swapped, k, block_users=hot_user_items).select(
        F.col("user_name").alias("item"), "rank", F.col("other_name").alias("other_item"), F.col("n_common").alias("n_users"))


def target_similarity(ratings: DataFrame, target: str) -> DataFrame:
    """Similarity of one user with every other user who shares an item with them.

    The target's ratings (at most one per item) are broadcast after a size check.
    """
    mine = ratings.filter(F.col("user_name") == target).select(
        "user_name", "item", F.col("rating").alias("rating_a"))
    others = ratings.filter(F.col("user_name") != target).select(
        F.col("user_name").alias("other_name"), "item", F.col("rating").alias("rating_b"))
    pairs = others.join(broadcast_if_small(mine), "item")
    diff = (F.col("rating_a") - F.col("rating_b")).cast("long")
    agg = pairs.groupBy("user_name", "other_name").agg(F.count(F.lit(1)).cast("long").alias("n_common"),
                                                       F.sum(diff * diff).cast("long").alias("ssd"))
    return agg.select("user_name", "other_name", "n_common", "ssd", _score())


def targets_similarity(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Similarity of each user in ``targets`` (column user_name) with every other user.

    Only the targets' ratings form the left side of the item join, so the pairs
    emitted grow with the targets, not with all users squared; a title rated by very
    many users is split by adaptive skew-join handling.
    """
    mine = ratings.join(targets.select("user_name").distinct(), "user_name", "left_semi") \
        .select("user_name", "item", F.col("rating").alias("rating_a"))
    others = ratings.select(F.col("user_name").alias("other_name"), "item", F.col("rating").alias("rating_b"))
    pairs = mine.join(others, "item").filter(F.col("user_name") != F.col("other_name"))
    diff = (F.col("rating_a") - F.col("rating_b")).cast("long")
    agg = pairs.groupBy("user_name", "other_name").agg(F.count(F.lit(1)).cast("long").alias("n_common"),
                                                       F.sum(diff * diff).cast("long").alias("ssd"))
    return agg.select("user_name", "other_name", "n_common", "ssd", _score())


def best_match(similarity: DataFrame) -> DataFrame:
    """Each user's single most similar other user (an aggregate, not a per-user sort)."""
    pick = F.min(F.struct(F.col("ssd"), (-F.col("n_common")).alias("neg_common"), F.col("other_name")))
    best = similarity.groupBy("user_name").agg(pick.alias("_b"))
    return best.select("user_name", F.col("_b.other_name").alias("other_name"),
                       (-F.col("_b.neg_common")).cast("long").alias("n_common"),
                       F.col("_b.ssd").alias("ssd"), _score())


def _unseen_ids(best: DataFrame, ratings: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``unseen_items`` as integers ``uid, other, iid, rating``, and a function that puts the names back.

    Many users share a best match with many ratings, so names would be shuffled again and again.
    Titles are numbered in their order.
    """
    items = broadcast_if_small(index_names(ratings, "item", "iid"))
    users = broadcast_if_small(index_names(ratings.select("user_name").union(best.select("user_name")), "user_name", "uid"))
    others = users.select(F.col("uid").alias("other"), F.col("user_name").alias("other_name"))
    known = ratings.join(users, "user_name").join(items, "item", "left").select("uid", "iid", "rating")
    pairs = best.select("user_name", "other_name").join(users, "user_name").join(others, "other_name").select("uid", "other")
    unseen = (pairs.join(known.withColumnRenamed("uid", "other"), "other")
              .join(known.select("uid", "iid"), ["uid", "iid"], "left_anti"))
    return unseen, lambda rows: rows.join(users, "uid").join(others, "other").join(items, "iid", "left")


def unseen_items(best: DataFrame, ratings: DataFrame) -> DataFrame:
    """Items of each user's best match that the user has not rated: user_name, other_name, item, rating."""
    unseen, named = _unseen_ids(best, ratings)
    return named(unseen).select("user_name", "other_name", "item", "rating")


def recommend(best: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated unseen items of each user's best match (rating desc, item asc).

    Items without a rating are never recommended, though they count as seen.
    Columns: user_name, other_name, rank, item, rating.
    """
    unseen, named = _unseen_ids(best, ratings)
    ranked = top_k(unseen.filter(F.col("rating").isNotNull()), ["uid"], [F.col("rating").desc(), F.col("iid").asc()], k)
    return named(ranked).select("user_name", "other_name", F.col("rank").cast("int").alias("rank"), "item", "rating")


FILM_COLUMNS = ("film_id", "title", "year", "imdb_rating", "genre", "plot", "actors")


def enrich(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach every catalog film whose trimmed, lower-cased title is the item (left join)."""
    films = catalog.select(title_key("title").alias("item"), *FILM_COLUMNS)
    return recs.join(films, "item", "left")


def title_popularity(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per item: raters, their mean rating and the number of catalog films carrying the title."""
    pop = ratings.groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("n_users"),
                                      F.avg("rating").alias("mean_rating"))
    films = catalog.groupBy(title_key("title").alias("item")).agg(F.count(F.lit(1)).alias("n_films"))
    return pop.join(films, "item", "left").select(
        "item", "n_users", "mean_rating", F.coalesce("n_films", F.lit(0)).cast("long").alias("n_films"))


def genre_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: genre, n_films, n_ratings, mean_rating (users) and mean_imdb (catalog).

    A film counts in each of its comma-separated genres. A rating counts once in a genre, even if
    several of its films share the title. Ratings are summed per title before genres are joined.
    """
    names = F.array_distinct(F.transform(F.split("genre", ","), lambda g: F.trim(g)))
    imdb = F.when(F.col("imdb_rating").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("imdb_rating").cast("double"))
    films = catalog.select(title_key("title").alias("item"), F.explode(names).alias("genre"), imdb.alias("imdb")) \
        .filter(~F.col("genre").isin("", "N/A"))
    titles = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    rated = films.select("genre", "item").distinct().join(titles, "item").groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    per_genre = films.groupBy("genre").agg(F.count(F.lit(1)).alias("n_films"), F.avg("imdb").alias("mean_imdb"))
    return per_genre.join(rated, "genre", "left").select(
        "genre", "n_films", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "mean_rating", "mean_imdb")


def user_activity(events: DataFrame) -> DataFrame:
    """Per account: rows, distinct events, valid events, distinct items and the time span.

    Rows are first dealt by account and event, and by account and item. So each task drops the repeats
    of its own share only, and no task holds all events of its part of the table or of a busy account.
    """
    rows = events.select("user_name", "rating_id", "rated_at", valid_event().alias("valid"), title_key("title").alias("item"))
    shares = 1 + events.count() // SHARE_ROWS
    per_event = rows.repartition(shares, "user_name", "rating_id").groupBy("user_name", "rating_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("valid").alias("valid"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))
    known = F.col("rating_id").isNotNull()
    per_item = rows.filter("valid").select("user_name", "item").repartition(shares, "user_name", "item").distinct()
    parts = per_event.select("user_name", "n_rows", known.cast("int").alias("n_events"),
                             (known & F.coalesce("valid", F.lit(False))).cast("int").alias("n_valid"), F.lit(0).alias("n_items"),
                             "first_rated_at", "last_rated_at").unionByName(
        per_item.select("user_name", F.lit(0).cast("long").alias("n_rows"), F.lit(0).alias("n_events"), F.lit(0).alias("n_valid"),
                        F.lit(1).alias("n_items")), allowMissingColumns=True)
    return parts.groupBy("user_name").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_events", "n_valid", "n_items")),
        F.min("first_rated_at").alias("first_rated_at"), F.max("last_rated_at").alias("last_rated_at"))

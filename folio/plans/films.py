"""Film recommendation from rating events: cleaning, similarity, neighbours, suggestions.

Each public function takes ``(spark, data_dir)`` and reads ``film_ratings`` (and
``film_catalog``) from ``data_dir``. All users are handled in one job; a user is
never compared in a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import ratings as ops
from folio.session import cut_lineage, job_path, read_table, store
from folio.sources.tables import KeyedTable

DEFAULT_USER = "guest"
REPORT_COLUMNS = ("user_name", "other_name", "score", "rank", "item", "rating", *ops.FILM_COLUMNS)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def catalog_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every catalog film."""
    return ops.catalog_latest(read_table(spark, data_dir, "film_catalog"))


def ratings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings reduced to (user_name, item, rating)."""
    return ops.clean_ratings(_events(spark, data_dir)).select("user_name", "item", "rating")


def stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ratings_of``, written once for jobs that read them several times."""
    return store(ops.current_ratings(_events(spark, data_dir)), "ratings")


def _second_user(ratings: DataFrame, u1: str) -> str | None:
    row = ratings.filter(F.col("user_name") != u1).agg(F.min("user_name")).first()
    return row[0] if row else None


def clean_ratings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One current rating per user and title, upserted into a table keyed by (user_name, item)."""
    table = KeyedTable(spark, target or job_path(spark, "clean_ratings"), ["user_name", "item"])
    return table.upsert(ops.clean_ratings(_events(spark, data_dir)))


def user_ratings(spark: SparkSession, data_dir: str, users: Sequence[str] = (DEFAULT_USER,)) -> DataFrame:
    """Clean ratings of the given users."""
    return ops.user_ratings(ratings_of(spark, data_dir), users)


def ratings_for_items(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """A user's clean ratings of titles present in the film catalog."""
    items = catalog_of(spark, data_dir).select(ops.title_key("title").alias("item"))
    mine = ops.user_ratings(ratings_of(spark, data_dir), [user])
    return ops.ratings_for_items(mine, items)


def other_users(spark: SparkSession, data_dir: str, target: str = DEFAULT_USER) -> DataFrame:
    """Every user with a clean rating except ``target``."""
    return ops.other_users(ratings_of(spark, data_dir), target)


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both users' ratings on every title rated by two different users, both directions."""
    return ops.co_ratings(stored_ratings(spark, data_dir))


def common_items(spark: SparkSession, data_dir: str, u1: str = DEFAULT_USER, u2: str | None = None) -> DataFrame:
    """Titles rated by both users (u2 defaults to the smallest other user name)."""
    ratings = ratings_of(spark, data_dir)
    u2 = u2 if u2 is not None else _second_user(ratings, u1)
    return ops.common_items(ratings, u1, u2).select("item", "rating_1", "rating_2")


def exclusive_items(spark: SparkSession, data_dir: str, u1: str = DEFAULT_USER,
                    u2: str | None = None) -> DataFrame:
    """Titles rated by exactly one of the two users."""
    ratings = ratings_of(spark, data_dir)
    u2 = u2 if u2 is not None else _second_user(ratings, u1)
    return ops.exclusive_items(ratings, u1, u2)


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of every ordered pair of users sharing a title."""
    return ops.user_similarity(stored_ratings(spark, data_dir))


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most similar other user."""
    return ops.nearest_users(stored_ratings(spark, data_dir))


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles each user's best match rated that the user has not."""
    ratings = stored_ratings(spark, data_dir)
    return ops.unseen_items(ops.nearest_users(ratings), ratings)


def best_matches(similarity: DataFrame) -> DataFrame:
    """Best matches, materialised: one small row per user that several branches read."""
    return cut_lineage(ops.best_match(similarity))


def recommend_ratings(ratings: DataFrame, k: int = 5) -> DataFrame:
    """The neighbour recommender over any clean (user_name, item, rating) table."""
    best = cut_lineage(ops.nearest_users(ratings.filter(F.col("rating").isNotNull())))
    return ops.recommend(best, ratings, k)


def recommend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five best-rated unseen titles of each user's best match."""
    return recommend_ratings(stored_ratings(spark, data_dir), k)


def catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published version of every catalog film."""
    return catalog_of(spark, data_dir)


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation with the catalog films of its title (nulls when none)."""
    recs = recommend(spark, data_dir)
    return ops.enrich(recs, catalog_of(spark, data_dir)).select(
        "user_name", "rank", "item", "rating", *ops.FILM_COLUMNS)


def _report(ratings: DataFrame, best: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    recs = ops.recommend(best, ratings, k)
    scored = recs.join(best.select("user_name", "score"), "user_name")
    return ops.enrich(scored, catalog).select(*REPORT_COLUMNS)


def film_recommendation_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """End-to-end: clean events, find every user's neighbour, pick five unseen titles, add metadata.

    Clean ratings are materialised once (repeated events are reduced before any user
    pairing) and the report is written as a table, then returned from it.
    """
    ratings = stored_ratings(spark, data_dir)
    best = cut_lineage(ops.nearest_users(ratings))
    out = target or job_path(spark, "film_recommendation_report")
    _report(ratings, best, catalog_of(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def recommend_for_target(spark: SparkSession, data_dir: str, target: str = DEFAULT_USER) -> DataFrame:
    """The report rows of one user, comparing that user with all others in one job."""
    ratings = ratings_of(spark, data_dir)
    best = best_matches(ops.target_similarity(ratings, target))
    return _report(ratings, best, catalog_of(spark, data_dir))


def recommend_targets(ratings: DataFrame, targets: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Report rows for every user in ``targets`` (column user_name), each compared with all users.

    Only the targets' ratings drive the item join, so the cost follows the targets.
    """
    best = cut_lineage(ops.nearest_users(ratings, targets=targets))
    return _report(ratings, best, catalog, k)


def recommend_active_users(spark: SparkSession, data_dir: str, targets: DataFrame | None = None,
                           k: int = 5) -> DataFrame:
    """``recommend`` for the users in ``targets`` (column user_name), each compared with all users.

    Without a list it serves every account with an event in the last seven days of the table.
    """
    events = _events(spark, data_dir)
    if targets is None:
        latest = events.agg(F.max("rated_at").alias("latest"))
        targets = events.join(F.broadcast(latest), F.col("rated_at") > F.col("latest") - F.expr("INTERVAL 168 HOURS"))
    ratings = stored_ratings(spark, data_dir)
    best = cut_lineage(ops.nearest_users(ratings, targets=targets))
    return ops.recommend(best, ratings, k).select("user_name", "other_name", "rank", "item", "rating")


def title_cooccurrence(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every title the ``k`` others that most of its raters rated too."""
    return ops.item_cooccurrence(stored_ratings(spark, data_dir), k)


def title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, mean rating and catalog films per title."""
    return ops.title_popularity(ratings_of(spark, data_dir), catalog_of(spark, data_dir))


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film genre, how users rate its titles beside the catalog's own scores."""
    return ops.genre_ratings(ratings_of(spark, data_dir), catalog_of(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and validity of every account's rating events."""
    return ops.user_activity(_events(spark, data_dir))


# DuckDB statements over the tables by name, stating what the jobs above return.

CLEAN_RATINGS_SQL = """
SELECT user_name, lower(trim(title)) AS item, max(rating) AS rating,
       count(DISTINCT rating_id) AS n_events, max(rated_at) AS last_rated_at
FROM film_ratings WHERE title IS NOT NULL AND rating BETWEEN 1 AND 10 GROUP BY 1, 2
"""

_R = f"(SELECT user_name, item, rating FROM ({CLEAN_RATINGS_SQL}))"

USER_RATINGS_SQL = f"SELECT user_name, item, rating FROM {_R} WHERE user_name = 'guest'"


OTHER_USERS_SQL = f"SELECT DISTINCT user_name FROM {_R} WHERE user_name <> 'guest'"

_U2 = f"(SELECT min(user_name) FROM {_R} WHERE user_name <> 'guest')"

COMMON_ITEMS_SQL = f"""
SELECT a.item, a.rating AS rating_1, b.rating AS rating_2
FROM {_R} a JOIN {_R} b ON a.item = b.item
WHERE a.user_name = 'guest' AND b.user_name = {_U2}
"""

EXCLUSIVE_ITEMS_SQL = f"""
WITH a AS (SELECT item, rating FROM {_R} WHERE user_name = 'guest'),
     b AS (SELECT item, rating FROM {_R} WHERE user_name = {_U2})
SELECT 'guest' AS user_name, item, rating FROM a WHERE item NOT IN (SELECT item FROM b)
UNION ALL
SELECT {_U2}, item, rating FROM b WHERE item NOT IN (SELECT item FROM a)
"""

CO_RATINGS_SQL = f"""
SELECT a.user_name, b.user_name AS other_name, a.item, a.rating, b.rating AS other_rating
FROM {_R} a JOIN {_R} b ON a.item = b.item AND a.user_name <> b.user_name
"""

USER_SIMILARITY_SQL = f"""
SELECT user_name, other_name, count(*) AS n_common,
       CAST(sum((rating - other_rating) * (rating - other_rating)) AS BIGINT) AS ssd,
       1.0 / (1.0 + sqrt(CAST(sum((rating - other_rating) * (rating - other_rating)) AS DOUBLE))) AS score
FROM ({CO_RATINGS_SQL}) GROUP BY user_name, other_name
"""

BEST_MATCH_SQL = f"""
SELECT user_name, other_name, n_common, ssd, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ssd, n_common DESC, other_name) AS rn
  FROM ({USER_SIMILARITY_SQL})) WHERE rn = 1
"""

UNSEEN_ITEMS_SQL = f"""
SELECT m.user_name, m.other_name, r.item, r.rating
FROM ({BEST_MATCH_SQL}) m JOIN {_R} r ON r.user_name = m.other_name
WHERE NOT EXISTS (SELECT 1 FROM {_R} s WHERE s.user_name = m.user_name AND s.item = r.item)
"""

RECOMMEND_SQL = f"""
SELECT user_name, other_name, CAST(rank AS INTEGER) AS rank, item, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY rating DESC, item) AS rank
  FROM ({UNSEEN_ITEMS_SQL})) WHERE rank <= 5
"""

CATALOG_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY updated_at DESC) AS rn FROM film_catalog)
WHERE rn = 1
"""

RATINGS_FOR_ITEMS_SQL = f"""
SELECT user_name, item, rating FROM {_R}
WHERE user_name = 'guest' AND item IN (SELECT lower(trim(title)) FROM ({CATALOG_LATEST_SQL}))
"""

ENRICH_RECOMMENDATIONS_SQL = f"""
SELECT r.user_name, r.rank, r.item, r.rating, c.film_id, c.title, c.year, c.imdb_rating, c.genre,
       c.plot, c.actors
FROM ({RECOMMEND_SQL}) r LEFT JOIN ({CATALOG_LATEST_SQL}) c ON lower(trim(c.title)) = r.item
"""

FILM_RECOMMENDATION_REPORT_SQL = f"""
SELECT r.user_name, r.other_name, m.score, r.rank, r.item, r.rating, c.film_id, c.title, c.year,
       c.imdb_rating, c.genre, c.plot, c.actors
FROM ({RECOMMEND_SQL}) r JOIN ({BEST_MATCH_SQL}) m USING (user_name)
LEFT JOIN ({CATALOG_LATEST_SQL}) c ON lower(trim(c.title)) = r.item
"""

RECOMMEND_FOR_TARGET_SQL = f"SELECT * FROM ({FILM_RECOMMENDATION_REPORT_SQL}) WHERE user_name = 'guest'"

TITLE_POPULARITY_SQL = f"""
SELECT p.item, p.n_users, p.mean_rating, coalesce(f.n_films, 0) AS n_films FROM (
  SELECT item, count(*) AS n_users, avg(rating) AS mean_rating FROM {_R} GROUP BY item) p
LEFT JOIN (SELECT lower(trim(title)) AS item, count(*) AS n_films FROM ({CATALOG_LATEST_SQL}) GROUP BY 1) f
USING (item)
"""

USER_ACTIVITY_PROFILE_SQL = """
SELECT user_name, count(*) AS n_rows, count(DISTINCT rating_id) AS n_events,
  count(DISTINCT rating_id) FILTER (WHERE title IS NOT NULL AND rating BETWEEN 1 AND 10) AS n_valid,
  count(DISTINCT lower(trim(title))) FILTER (WHERE title IS NOT NULL AND rating BETWEEN 1 AND 10) AS n_items,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM film_ratings GROUP BY user_name
"""

TITLE_COOCCURRENCE_SQL = f"""
WITH pairs AS (
  SELECT a.item, b.item AS other_item, count(*) AS n_users
  FROM {_R} a JOIN {_R} b ON a.user_name = b.user_name AND a.item <> b.item GROUP BY 1, 2)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY n_users DESC, other_item) AS INTEGER) AS rank,
       other_item, n_users
FROM pairs QUALIFY rank <= 5
"""

RECOMMEND_ACTIVE_USERS_SQL = f"""
SELECT * FROM ({RECOMMEND_SQL}) WHERE user_name IN (
  SELECT user_name FROM film_ratings
  WHERE rated_at > (SELECT max(rated_at) FROM film_ratings) - INTERVAL 168 HOURS)
"""

GENRE_REPORT_SQL = f"""
WITH f AS (SELECT DISTINCT film_id, lower(trim(title)) AS item, trim(unnest(string_split(genre, ','))) AS genre,
                  CASE WHEN regexp_full_match(imdb_rating, '[0-9]+([.][0-9]+)?') THEN CAST(imdb_rating AS DOUBLE) END AS imdb
           FROM ({CATALOG_LATEST_SQL})),
     g AS (SELECT genre, count(*) AS n_films, avg(imdb) AS mean_imdb FROM f WHERE genre NOT IN ('', 'N/A') GROUP BY genre),
     r AS (SELECT genre, count(*) AS n, avg(rating) AS mean_rating
           FROM (SELECT DISTINCT genre, item FROM f) JOIN {_R} USING (item) GROUP BY genre)
SELECT genre, n_films, coalesce(n, 0) AS n_ratings, mean_rating, mean_imdb FROM g LEFT JOIN r USING (genre)
"""

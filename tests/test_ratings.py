"""Recommender: cleaning, pairing (with and without salting), neighbours and suggestions.

Users, titles and ratings built here are made up for the tests.
"""

import itertools
import math
import random

from pyspark.sql import functions as F

from folio.operators import ratings as ops

SCHEMA = "user_name string, item string, rating int"


def brute(rows):
    """Plain-Python similarity, best match and top-5 unseen, for comparison."""
    by_user = {}
    for u, i, r in rows:
        by_user.setdefault(u, {})[i] = r
    sim = {}
    for a, b in itertools.permutations(by_user, 2):
        common = set(by_user[a]) & set(by_user[b])
        if common:
            ssd = sum((by_user[a][i] - by_user[b][i]) ** 2 for i in common)
            sim[(a, b)] = (len(common), ssd, 1 / (1 + math.sqrt(ssd)))
    best = {}
    for (a, b), (n, ssd, _s) in sim.items():
        key = (ssd, -n, b)
        if a not in best or key < best[a]:
            best[a] = key
    recs = {}
    for a, (_ssd, _n, b) in best.items():
        unseen = sorted(((-r, i) for i, r in by_user[b].items() if i not in by_user[a]))[:5]
        recs[a] = [(i, -nr) for nr, i in unseen]
    return sim, {a: k[2] for a, k in best.items()}, recs


def random_ratings(seed, users=12, items=15):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        for i in rnd.sample(range(items), rnd.randint(0, items)):
            rows.append((f"u{u:02d}", f"t{i:02d}", rnd.randint(1, 10)))
    # a hot item rated by everyone
    seen = {(u, i) for u, i, _ in rows}
    rows += [(f"u{u:02d}", "hot", rnd.randint(1, 10)) for u in range(users) if (f"u{u:02d}", "hot") not in seen]
    return rows


def test_similarity_best_match_and_recommend_match_brute_force(spark):
    for seed in range(3):
        rows = random_ratings(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        sim, best, recs = brute(rows)
        for hot in (2000, 2):  # 2 forces every item through the salted sub-joins
            got = {(r.user_name, r.other_name): (r.n_common, r.ssd, r.score)
                   for r in ops.user_similarity(df, hot_raters=hot).collect()}
            assert got.keys() == sim.keys()
            for k, v in sim.items():
                assert got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-12
        bm = ops.best_match(ops.user_similarity(df, hot_raters=3))
        assert {r.user_name: r.other_name for r in bm.collect()} == best
        rec = ops.recommend(bm, df).collect()
        got_recs = {}
        for r in sorted(rec, key=lambda r: (r.user_name, r.rank)):
            got_recs.setdefault(r.user_name, []).append((r.item, r.rating))
        assert {a: v for a, v in recs.items() if v} == got_recs


def test_co_ratings_both_directions_and_salting(spark):
    rows = random_ratings(7, users=6, items=5)
    df = spark.createDataFrame(rows, SCHEMA)
    plain = sorted(tuple(r) for r in ops.co_ratings(df).collect())
    salted = sorted(tuple(r) for r in ops.co_ratings(df, hot_raters=1).collect())
    expect = sorted((a, b, i, ra, rb) for (a, i, ra), (b, j, rb) in itertools.product(rows, rows)
                    if i == j and a != b)
    assert plain == salted == expect


def test_duplicates_reduced_before_pairing(spark):
    events = spark.createDataFrame(
        [(1, "u1", "X", 10), (2, "u2", " x", 8), (3, "u2", "X ", 8), (3, "u2", "X ", 8), (4, "u2", None, 5),
         (5, "u3", "x", 11)],
        "rating_id long, user_name string, title string, rating int").withColumn("rated_at", F.current_timestamp())
    clean = ops.clean_ratings(events)
    got = {(r.user_name, r.item): (r.rating, r.n_events) for r in clean.collect()}
    assert got == {("u1", "x"): (10, 1), ("u2", "x"): (8, 2)}
    sim = ops.user_similarity(clean.select("user_name", "item", "rating")).filter("user_name = 'u1'").first()
    assert (sim.n_common, sim.ssd, round(sim.score, 6)) == (1, 4, round(1 / 3, 6))


def test_no_shared_item_gives_no_match(spark):
    df = spark.createDataFrame([("a", "x", 5), ("b", "y", 5)], SCHEMA)
    assert ops.best_match(ops.user_similarity(df)).count() == 0
    assert ops.target_similarity(df, "a").count() == 0


def test_target_similarity_equals_all_pairs_rows(spark):
    rows = random_ratings(11)
    df = spark.createDataFrame(rows, SCHEMA)
    every = {tuple(r) for r in ops.user_similarity(df).filter("user_name = 'u03'").collect()}
    one = {tuple(r) for r in ops.target_similarity(df, "u03").collect()}
    assert every == one


def test_exclusive_and_common(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "y", 3), ("b", "z", 4)], SCHEMA)
    assert sorted(tuple(r) for r in ops.common_items(df, "a", "b").collect()) == [("y", 2, 3)]
    assert sorted(tuple(r) for r in ops.exclusive_items(df, "a", "b").collect()) == [("a", "x", 1), ("b", "z", 4)]


def test_targets_similarity_equals_all_pairs_rows(spark):
    rows = random_ratings(13)
    df = spark.createDataFrame(rows, SCHEMA)
    targets = spark.createDataFrame([("u01",), ("u05",), ("nobody",)], "user_name string")
    every = {tuple(r) for r in ops.user_similarity(df).filter("user_name in ('u01', 'u05')").collect()}
    some = {tuple(r) for r in ops.targets_similarity(df, targets).collect()}
    assert every == some


def test_recommend_targets_equals_full_report_rows(spark):
    from folio.plans.films import _report, recommend_targets
    rows = random_ratings(17)
    df = spark.createDataFrame(rows, SCHEMA)
    catalog = spark.createDataFrame([(1, "T01", 2000, "7.0", "Drama", None, "A"), (2, "t01 ", 2001, "N/A", "N/A", "p", "B")],
                                    "film_id long, title string, year int, imdb_rating string, genre string, "
                                    "plot string, actors string")
    full = _report(df, ops.best_match(ops.user_similarity(df)), catalog).filter("user_name in ('u02', 'u07')")
    targets = spark.createDataFrame([("u02",), ("u07",)], "user_name string")
    some = recommend_targets(df, targets, catalog)
    assert sorted(tuple(r) for r in some.collect()) == sorted(tuple(r) for r in full.collect())


def test_nearest_users_equals_best_match_of_similarity(spark):
    for seed in (21, 22):
        df = spark.createDataFrame(random_ratings(seed), SCHEMA)
        a = sorted(tuple(r) for r in ops.nearest_users(df, hot_raters=3).collect())
        b = sorted(tuple(r) for r in ops.best_match(ops.user_similarity(df)).collect())
        assert a == b


def test_item_cooccurrence_counts_common_users(spark):
    rows = random_ratings(31)
    held = {}
    for user, item, _ in rows:
        held.setdefault(item, set()).add(user)
    expected = set()
    for item, users in held.items():
        others = sorted((-len(users & held[o]), o) for o in held if o != item and users & held[o])
        expected |= {(item, rank, o, -n) for rank, (n, o) in enumerate(others[:5], 1)}
    df = spark.createDataFrame(rows, SCHEMA)
    for hot in (3, 2000):
        assert {tuple(r) for r in ops.item_cooccurrence(df, hot_user_items=hot).collect()} == expected


def nearest_by_hand(rows):
    """user -> (other, n_common, ssd), by comparing every user with every other."""
    sim, best, _ = brute(rows)
    return {user: (other, *sim[user, other][:2]) for user, other in best.items()}


def found_by_search(spark, rows, **options):
    found = ops.nearest_users(spark.createDataFrame(rows, SCHEMA), **options)
    return {r.user_name: (r.other_name, r.n_common, r.ssd) for r in found.collect()}


def test_pruned_search_finds_the_nearest_user(spark):
    rnd = random.Random(4)
    rows = [(f"u{u}", f"t{i}", rnd.randint(1, 10)) for u in range(80) for i in rnd.sample(range(400), rnd.randint(2, 60))]
    rows += [("far", "t0", 1), ("alone", "unshared", 5), ("blank", "", 3), ("empty", "", 4)]
    # The only users of these items differ in all of them, by more than the first bounds allow.
    rows += [("high", f"own{i}", 10) for i in range(100)] + [("low", f"own{i}", 1) for i in range(100)]
    assert found_by_search(spark, rows) == nearest_by_hand(rows)
    assert found_by_search(spark, rows, hot_raters=5) == nearest_by_hand(rows)


def test_pruned_search_without_users(spark):
    assert found_by_search(spark, []) == {}


def test_pruned_search_scores_few_pairs(spark):
    rnd = random.Random(8)
    rows = [(f"u{u}", f"t{i}", rnd.randint(1, 10)) for u in range(150) for i in rnd.sample(range(300), rnd.randint(5, 80))]
    ratings = spark.createDataFrame(rows, SCHEMA)
    rated = ops.rated_rows(ratings, ops.user_ids(ratings)).withColumn("bound", F.lit(0).cast("long"))
    scored = ops.near_pairs(ops.equal_on_most_rated(rated)).count()
    assert 0 < scored < ops.user_similarity(ratings).count() / 5


def test_user_activity_deals_rows_before_it_counts(spark):
    rows = [("a", 1, "T ", 5), ("a", 1, "T ", 5), ("a", 2, "t", 11), ("a", None, "t", 3), ("b", 3, None, 4), (None, 4, "t", 1), (None, 4, "t", 1)]
    events = spark.createDataFrame(rows, "user_name string, rating_id long, title string, rating int") \
        .withColumn("rated_at", F.timestamp_seconds(F.coalesce("rating_id", F.lit(9))))
    profile = ops.user_activity(events)
    found = {r.user_name: (r.n_rows, r.n_events, r.n_valid, r.n_items, r.last_rated_at.timestamp()) for r in profile.collect()}
    assert found == {"a": (4, 2, 1, 1, 9), "b": (1, 1, 0, 0, 3), None: (2, 1, 1, 1, 4)}
    assert "REPARTITION_BY_NUM" in profile._jdf.queryExecution().toString()


def test_recommendations_shuffle_numbers_instead_of_names(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", "x", 1), ("b", "y", 2), ("b", None, 3)], SCHEMA)
    best = spark.createDataFrame([("a", "b"), ("new", "b")], "user_name string, other_name string")
    unseen = ops.unseen_items(best, df)
    assert sorted(map(tuple, unseen.collect()), key=str) == [
        ("a", "b", "y", 2), ("a", "b", None, 3), ("new", "b", "x", 1), ("new", "b", "y", 2), ("new", "b", None, 3)]
    plan = ops.recommend(best, df)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(uid" in plan and "hashpartitioning(user_name" not in plan and "hashpartitioning(other_name" not in plan


def test_current_ratings_shuffle_numbers_instead_of_names(spark):
    rows = [("a", 1, " T", 5), ("a", 2, "t", 7), ("a", 3, "t", 11), ("b", 4, None, 4), (None, 5, "t", 1), (None, 6, "T", 2), ("b", 7, "", 3)]
    events = spark.createDataFrame(rows, "user_name string, rating_id long, title string, rating int")
    current = ops.current_ratings(events)
    assert sorted(map(tuple, current.collect()), key=str) == [("a", "t", 7), ("b", "", 3), (None, "t", 2)]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_name_id" in plan and "hashpartitioning(user_name#" not in plan

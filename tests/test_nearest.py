"""The search for near users compares blocks of users and returns no rows for other pairs."""

import random

from folio.operators import ratings as ops

SCHEMA = "user_name string, item string, rating int"


def some_ratings(seed, users=40, items=30):
    rnd = random.Random(seed)
    return [(f"u{u:02}", f"t{i}", rnd.randint(1, 10)) for u in range(users) for i in rnd.sample(range(items), rnd.randint(1, 12))]


def by_hand(rows, k):
    rated = {}
    for user, item, rating in rows:
        rated.setdefault(user, {})[item] = rating
    found = set()
    for user, mine in rated.items():
        others = []
        for other, theirs in rated.items():
            common = mine.keys() & theirs.keys()
            if other != user and common:
                others.append((sum((mine[i] - theirs[i]) ** 2 for i in common), -len(common), other))
        found |= {(user, rank, other, -n, ssd) for rank, (ssd, n, other) in enumerate(sorted(others)[:k], 1)}
    return found


def test_nearest_users_of_some(spark):
    rows = some_ratings(2)
    ratings = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([("u03",), ("u03",), ("u11",), ("unknown",), (None,)], "user_name string")
    found = ops.nearest_users(ratings, hot_raters=9, targets=asked).collect()
    assert sorted((r.user_name, r.other_name) for r in found) == sorted(
        (user, other) for user, _, other, _, _ in by_hand(rows, 1) if user in ("u03", "u11"))


def test_cooccurrence_with_a_user_who_rated_everything(spark):
    rows = some_ratings(3) + [("everything", f"t{i}", 1 + i % 10) for i in range(30)]
    swapped = [(item, user, 1) for user, item, _ in rows]
    ratings = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in ops.item_cooccurrence(ratings, hot_user_items=8).collect()}
    assert found == {(item, rank, other, n) for item, rank, other, n, _ in by_hand(swapped, 5)}


def test_pairs_of_users_are_never_shuffled(spark):
    ratings = spark.createDataFrame(some_ratings(4), SCHEMA)
    for pairs in (ops.user_similarity(ratings), ops.co_ratings(ratings)):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        above = plan[:plan.index("FlatMapGroupsInArrow")]
        assert "hashpartitioning" not in above and "SortMergeJoin" not in above

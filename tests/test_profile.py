"""Snapshot statistics, extremes and the risk score.

The readings built here are made up for the tests.
"""

from folio.operators import profile as ops


def test_statistics_rounding_and_nulls(spark):
    df = spark.createDataFrame([("R1", 1), ("R2", 2), ("R3", 3), ("R4", 4), ("R5", None)],
                               "state string, positive long")
    r = ops.metric_statistics(df, ["positive"]).first()
    assert (r.min, r.max, r.mean, r.stddev, r.variance) == (1.0, 4.0, 2.5, 1.29, 1.67)
    assert (r.min_state, r.max_state) == ("R1", "R4")
    one = ops.metric_statistics(df.limit(1), ["positive"]).first()
    assert one.stddev is None and one.variance is None
    empty = spark.createDataFrame([("R1", None)], "state string, positive long")
    e = ops.metric_statistics(empty, ["positive"]).first()
    assert (e.n, e.min, e.mean, e.min_state) == (0, None, None, None)


def test_extreme_ties_take_smallest_state_and_exact_value(spark):
    df = spark.createDataFrame([("R2", 1.234), ("R1", 1.234), ("R3", 0.5)], "state string, positive double")
    r = ops.metric_statistics(df, ["positive"]).first()
    assert (r.max, r.max_state, r.min_state) == (1.234, "R1", "R3")


def test_half_way_rounding_uses_shortest_decimal(spark):
    df = spark.createDataFrame([("a", 2.675), ("b", 2.675)], "state string, positive double")
    assert ops.metric_statistics(df, ["positive"]).first().mean == 2.68


def test_risk_score(spark):
    df = spark.createDataFrame([("R1", 100, 5, 1000), ("R2", 100, 0, 1000), ("R3", None, 1, 10), ("R4", 0, 1, 0)],
                               "state string, positive long, death long, totalTestResults long")
    got = {r.state: r.score for r in df.select("state", ops.risk_score().alias("score")).collect()}
    assert got == {"R1": 10.0, "R2": None, "R3": None, "R4": None}
    low = ops.lowest(df.select("state", ops.risk_score().alias("score"))).collect()
    assert [(r.state, r.score) for r in low] == [("R1", 10.0)]


def test_latest_version_and_snapshot(spark):
    rows = [("S", 1, 10, "2020-01-02"), ("S", 1, 11, "2020-01-05"), ("S", 1, 11, "2020-01-05"),
            ("S", 2, None, "2020-01-03"), ("T", 1, 7, "2020-01-01")]
    df = spark.createDataFrame(rows, "state string, date int, positive long, f string") \
        .selectExpr("state", "date", "positive", "cast(f as timestamp) as fetched_at")
    latest = ops.latest_readings(df)
    assert sorted((r.state, r.date, r.positive) for r in latest.collect()) == [("S", 1, 11), ("S", 2, None), ("T", 1, 7)]
    snap = ops.current_snapshot(latest, ["state", "date", "positive"])
    assert sorted(tuple(r) for r in snap.collect()) == [("S", 2, None), ("T", 1, 7)]
    again = ops.latest_readings(latest.unionByName(df))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in latest.collect())


def test_quantiles_are_data_values_within_rank_tolerance(spark, sf001):
    from folio.plans import snapshot
    snap = snapshot.current_snapshot(spark, sf001)
    got = snapshot.approx_metric_quantiles(spark, sf001).collect()
    for r in got:
        values = sorted(x[0] for x in snap.select(r.metric).collect() if x[0] is not None)
        n = len(values)
        if n == 0:
            assert r.value is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if float(v) == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)

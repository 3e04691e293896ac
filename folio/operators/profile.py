"""Snapshot profiling: reading versions, the current snapshot, statistics, extremes and risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.common import latest_by

METRICS = ("positive", "negative", "death", "totalTestResults")
GOOD_GRADES = ("A", "A+")
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def latest_readings(readings: DataFrame, keys: Sequence[str] = ("state", "date"),
                    version_col: str = "fetched_at") -> DataFrame:
    """Keep, per (state, date), the reading with the greatest fetched_at (repeats are one row)."""
    cols = [c for c in readings.columns if c not in keys]
    return latest_by(readings, list(keys), [version_col], cols).select(*readings.columns)


def current_snapshot(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per state, its surviving reading with the greatest date."""
    cols = [c for c in columns if c != "state"]
    return latest_by(latest, ["state"], ["date"], cols).select("state", *cols)


def _stats(m: str, key: str) -> list[Column]:
    v = F.col(m).cast("double")
    holder = F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(key).alias("k")))
    negated = F.when(v.isNotNull(), F.struct((-v).alias("v"), F.col(key).alias("k")))
    return [
        F.count(v).alias(f"{m}__n"),
        F.min(v).alias(f"{m}__min"),
        F.max(v).alias(f"{m}__max"),
        F.round(F.avg(v), 2).alias(f"{m}__mean"),
        F.round(F.stddev_samp(v), 2).alias(f"{m}__stddev"),
        F.round(F.var_samp(v), 2).alias(f"{m}__variance"),
        F.min(holder)["k"].alias(f"{m}__min_state"),
        F.min(negated)["k"].alias(f"{m}__max_state"),
    ]


STAT_FIELDS = ("n", "min", "max", "mean", "stddev", "variance", "min_state", "max_state")


def metric_statistics(snapshot: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = (),
                      key: str = "state") -> DataFrame:
    """All statistics of all metrics in one aggregate, one row per metric (and group).

    Columns: by..., metric, n, min, max (exact, as double), mean, stddev, variance
    (sample statistics rounded half-up to 2 places), min_state and max_state (the
    smallest key holding the exact extreme). Nulls are ignored.
    """
    aggs = [c for m in metrics for c in _stats(m, key)]
    wide = snapshot.groupBy(*by).agg(*aggs) if by else snapshot.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("metric"),
                              *[F.col(f"{m}__{f}").alias(f) for f in STAT_FIELDS]) for m in metrics])
    return wide.select(*by, F.inline(rows))


def filter_quality(snapshot: DataFrame, grades: Sequence[str] = GOOD_GRADES,
                   grade_col: str = "dataQualityGrade") -> DataFrame:
    """Rows whose grade is exactly one of ``grades`` (null never passes)."""
    return snapshot.filter(F.col(grade_col).isin(list(grades)))


def percent(a: str | Column, b: str | Column, places: int = 4) -> Column:
    """``a / b * 100`` rounded half-up; null when either is null or ``b`` is zero."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.round(F.try_divide(a.cast("double"), b.cast("double")) * 100, places)


def risk_score(death: str = "death", tests: str = "totalTestResults", positive: str = "positive") -> Column:
    """The nested-percentage score: r(r(death, tests), r(death, positive)), each rounded to 4 places."""
    return percent(percent(death, tests), percent(death, positive))


def lowest(df: DataFrame, score: str = "score", key: str = "state") -> DataFrame:
    """The row with the smallest non-null score, ties by key; empty when no score exists."""
    return df.filter(F.col(score).isNotNull()).orderBy(F.col(score), F.col(key)).limit(1)


def metric_quantiles(snapshot: DataFrame, metrics: Sequence[str] = METRICS,
                     quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per metric: metric, q, value (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, so
    the data is never sorted or gathered.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    aggs = [F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m) for m in metrics]
    wide = snapshot.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(q).alias("q"),
                              F.element_at(F.col(m), i + 1).alias("value"))
                     for m in metrics for i, q in enumerate(quantiles)])
    return wide.select(F.inline(rows))

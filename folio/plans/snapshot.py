"""Profiling of daily regional case readings.

Readings are re-issued: for each (state, date) only the latest fetch counts. The
current snapshot is each state's latest day. Each public function takes
``(spark, data_dir)`` and reads ``state_readings`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators import profile as ops
from folio.session import job_path, read_table
from folio.sources import csv as C
from folio.sources.tables import KeyedTable

READING_COLUMNS = ("state", "date", "positive", "negative", "death", "totalTestResults",
                   "hospitalizedCurrently", "dataQualityGrade", "lastUpdateEt", "fetched_at")
SNAPSHOT_COLUMNS = ("state", "date", "positive", "negative", "death", "totalTestResults",
                    "dataQualityGrade")
STAT_COLUMNS = ("metric", "min", "max", "mean", "stddev", "variance")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_readings").select(*READING_COLUMNS)


def snapshot_of(readings: DataFrame) -> DataFrame:
    """Current snapshot; only its columns (and fetched_at) are read from the readings."""
    narrow = readings.select(*SNAPSHOT_COLUMNS, "fetched_at")
    return ops.current_snapshot(ops.latest_readings(narrow), SNAPSHOT_COLUMNS)


def latest_state_readings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge re-issued readings into a table keyed by (state, date) holding the latest version.

    The merge is an upsert; running it again with the same input leaves the table as it is.
    """
    table = KeyedTable(spark, target or job_path(spark, "latest_state_readings"), ["state", "date"])
    merged = table.upsert(ops.latest_readings(_readings(spark, data_dir)),
                          combine=lambda old, new: ops.latest_readings(old.unionByName(new)))
    return merged.select(*READING_COLUMNS)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's most recent daily reading."""
    return snapshot_of(_readings(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean, deviation and variance of the four metrics over the snapshot."""
    return ops.metric_statistics(current_snapshot(spark, data_dir)).select(*STAT_COLUMNS)


def extreme_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest state code holding each metric's exact minimum and maximum."""
    return ops.metric_statistics(current_snapshot(spark, data_dir)).select("metric", "min_state", "max_state")


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot regions graded A or A+."""
    snap = ops.filter_quality(current_snapshot(spark, data_dir))
    return snap.select("state", "positive", "negative", "death", "totalTestResults")


def risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested-percentage score of every well-graded region."""
    return filter_quality(spark, data_dir).select("state", ops.risk_score().alias("score"))


def lowest_risk_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-graded region with the lowest score."""
    return ops.lowest(risk_ratio(spark, data_dir)).select("state", "score")


def report_from(snapshot: DataFrame) -> DataFrame:
    return ops.metric_statistics(snapshot).select(*STAT_COLUMNS, "min_state", "max_state")


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the statistics together with the states holding its extremes."""
    return report_from(current_snapshot(spark, data_dir))


def state_snapshot_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage the snapshot as headed CSV, read it back typed, then report.

    The staging folder must not exist. The read checks the header and maps empty and
    NaN fields to null. Rows: one per metric, plus 'lowest_risk' holding the lowest
    score (in ``min``) and its state (in ``min_state``) when some region qualifies.
    """
    snap = current_snapshot(spark, data_dir)
    path = target or job_path(spark, "state_snapshot_report")
    schema = C.derive_schema(snap)
    C.write_csv(snap, path)
    staged = C.read_csv_typed(spark, path, schema)
    report = report_from(staged)
    good = ops.filter_quality(staged).select("state", ops.risk_score().alias("score"))
    low = ops.lowest(good).select(
        F.lit("lowest_risk").alias("metric"), F.col("score").alias("min"),
        *[F.lit(None).cast("double").alias(c) for c in ("max", "mean", "stddev", "variance")],
        F.col("state").alias("min_state"), F.lit(None).cast("string").alias("max_state"))
    return report.unionByName(low)


def daily_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the four metrics across regions for every day."""
    narrow = _readings(spark, data_dir).select("state", "date", *ops.METRICS, "fetched_at")
    stats = ops.metric_statistics(ops.latest_readings(narrow), by=["date"])
    return stats.select("date", "metric", F.col("n").cast("long").alias("n_regions"),
                        "min", "max", "mean", "stddev", "variance")


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each metric over the snapshot."""
    return ops.metric_quantiles(current_snapshot(spark, data_dir))


def write_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the merged daily readings as a headed CSV folder and return what reads back.

    Fails, leaving it untouched, if the target exists.
    """
    latest = ops.latest_readings(_readings(spark, data_dir))
    path = target or job_path(spark, "write_csv")
    C.write_csv(latest, path)
    return C.read_csv_typed(spark, path, latest.schema, null_value="\x00")


def _metric_values(latest: DataFrame) -> DataFrame:
    """One row per (state, date, metric) that has a value."""
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ops.METRICS])
    return latest.select("state", "date", F.inline(rows)).filter(F.col("value").isNotNull())


def region_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each cumulative metric per region, with falls flagged.

    Cumulative counts should never fall; a negative change marks a correction by the
    source. One row per (state, date, metric) with a value: value, previous (the
    metric's last non-null value on an earlier day), increase and is_correction. A
    region's window spans the fixed day range, so no group grows with the data.
    """
    latest = ops.latest_readings(_readings(spark, data_dir).select("state", "date", *ops.METRICS, "fetched_at"))
    w = Window.partitionBy("state", "metric").orderBy("date")
    prev = F.lag("value").over(w)
    return _metric_values(latest).select("state", "date", "metric", "value", prev.alias("previous")).select(
        "state", "date", "metric", "value", "previous", (F.col("value") - F.col("previous")).alias("increase"),
        (F.col("value") < F.col("previous")).alias("is_correction"))


def totals_by_day(latest: DataFrame) -> DataFrame:
    """Sum of every metric over all regions per day, with a region's last value carried over its gaps.

    A region adds to a day only how much its value changed since its last one, and a running sum over
    the days gives the totals. So no table of all regions and days is built, however many gaps there are.
    """
    last = F.lag("value").over(Window.partitionBy("state", "metric").orderBy("date"))
    changes = (_metric_values(latest).withColumn("last", last).groupBy("date", "metric")
               .agg(F.sum(F.col("value") - F.coalesce("last", F.lit(0))).alias("change"),
                    F.count_if(F.col("last").isNull()).alias("first"), F.count("*").alias("reported")))
    days = latest.select("date").distinct().withColumn("metric", F.explode(F.array(*map(F.lit, ops.METRICS))))
    so_far = Window.partitionBy("metric").orderBy("date")
    sums = days.join(changes, ["date", "metric"], "left").select(
        "date", "metric", F.sum("change").over(so_far).alias("total"),
        F.coalesce(F.sum("first").over(so_far), F.lit(0)).alias("n_regions"), F.coalesce("reported", F.lit(0)).alias("reported"))
    return sums.select("date", "metric", "total", "n_regions", (F.col("n_regions") - F.col("reported")).alias("n_carried"))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case totals over all regions for every reporting day.

    One row per date and metric: ``total`` (null while no region has a value), ``n_regions`` with a value so
    far, and ``n_carried``, how many of these come from an earlier day. Corrections count as they are.
    """
    return totals_by_day(ops.latest_readings(_readings(spark, data_dir).select("state", "date", *ops.METRICS, "fetched_at")))


def revisions_of(readings: DataFrame) -> DataFrame:
    """How often, how far and how late each region's published values were changed.

    A day's value is revised if its first and its latest published value differ; versions without a value
    don't count. One row per state and metric: n_days with a value, n_revised, mean_change (absolute) and
    max_delay_days between the two versions, both null if nothing was revised.
    """
    def version(pick, metric: str) -> Column:
        return pick(F.when(F.col(metric).isNotNull(), F.struct("fetched_at", F.col(metric).alias("value"))))

    days = readings.groupBy("state", "date").agg(
        *[version(pick, m).alias(f"{name}_{m}") for m in ops.METRICS for name, pick in (("first", F.min), ("last", F.max))])
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"first_{m}").alias("first"),
                                 F.col(f"last_{m}").alias("last")) for m in ops.METRICS])
    revised = F.col("first.value") != F.col("last.value")
    delay = (F.unix_micros("last.fetched_at") - F.unix_micros("first.fetched_at")) / F.lit(86_400_000_000)
    return days.select("state", F.inline(metrics)).groupBy("state", "metric").agg(
        F.count("first").alias("n_days"), F.count_if(revised).alias("n_revised"),
        F.avg(F.when(revised, F.abs(F.col("last.value") - F.col("first.value")))).alias("mean_change"),
        F.max(F.when(revised, delay)).alias("max_delay_days"))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and metric, how published values were changed later: which fresh numbers can be trusted."""
    return revisions_of(_readings(spark, data_dir))


# DuckDB statements over the tables by name, stating what the jobs above return.

LATEST_READINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY state, date ORDER BY fetched_at DESC) AS rn
  FROM state_readings) WHERE rn = 1
"""

CURRENT_SNAPSHOT_SQL = f"""
SELECT state, date, positive, negative, death, totalTestResults, dataQualityGrade FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY date DESC) AS rn2
  FROM ({LATEST_READINGS_SQL})) WHERE rn2 = 1
"""


def _metric_union(select_per_metric: str, source: str) -> str:
    parts = [select_per_metric.format(m=m, source=source) for m in ops.METRICS]
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _metric_union(
    "SELECT '{m}' AS metric, CAST(min({m}) AS DOUBLE) AS min, CAST(max({m}) AS DOUBLE) AS max, "
    "round(avg({m}), 2) AS mean, round(stddev_samp({m}), 2) AS stddev, "
    "round(var_samp({m}), 2) AS variance FROM ({source})", CURRENT_SNAPSHOT_SQL)

EXTREME_HOLDERS_SQL = _metric_union(
    "SELECT '{m}' AS metric, "
    "(SELECT min(state) FROM ({source}) s WHERE {m} = (SELECT min({m}) FROM ({source}))) AS min_state, "
    "(SELECT min(state) FROM ({source}) s WHERE {m} = (SELECT max({m}) FROM ({source}))) AS max_state",
    CURRENT_SNAPSHOT_SQL)

SNAPSHOT_REPORT_SQL = f"""
SELECT p.*, e.min_state, e.max_state FROM ({PROFILE_COLUMNS_SQL}) p JOIN ({EXTREME_HOLDERS_SQL}) e USING (metric)
"""

FILTER_QUALITY_SQL = f"""
SELECT state, positive, negative, death, totalTestResults FROM ({CURRENT_SNAPSHOT_SQL})
WHERE dataQualityGrade IN ('A', 'A+')
"""

RISK_RATIO_SQL = f"""
WITH f AS ({FILTER_QUALITY_SQL}),
r1 AS (SELECT state,
  CASE WHEN totalTestResults = 0 THEN NULL ELSE round(death / totalTestResults * 100, 4) END AS a,
  CASE WHEN positive = 0 THEN NULL ELSE round(death / positive * 100, 4) END AS b FROM f)
SELECT state, CASE WHEN b = 0 THEN NULL ELSE round(a / b * 100, 4) END AS score FROM r1
"""

LOWEST_RISK_REGION_SQL = f"""
SELECT state, score FROM ({RISK_RATIO_SQL}) WHERE score IS NOT NULL ORDER BY score, state LIMIT 1
"""

STATE_SNAPSHOT_REPORT_SQL = f"""
SELECT * FROM ({SNAPSHOT_REPORT_SQL})
UNION ALL
SELECT 'lowest_risk', score, NULL, NULL, NULL, NULL, state, NULL FROM ({LOWEST_RISK_REGION_SQL})
"""

DAILY_SNAPSHOT_PROFILE_SQL = _metric_union(
    "SELECT date, '{m}' AS metric, count({m}) AS n_regions, CAST(min({m}) AS DOUBLE) AS min, "
    "CAST(max({m}) AS DOUBLE) AS max, round(avg({m}), 2) AS mean, round(stddev_samp({m}), 2) AS stddev, "
    "round(var_samp({m}), 2) AS variance FROM ({source}) GROUP BY date", LATEST_READINGS_SQL)

WRITE_CSV_SQL = LATEST_READINGS_SQL

REGION_DAILY_INCREASE_SQL = f"""
WITH l AS ({LATEST_READINGS_SQL}),
m AS ({' UNION ALL '.join(f"SELECT state, date, '{m}' AS metric, {m} AS value FROM l WHERE {m} IS NOT NULL" for m in ops.METRICS)})
SELECT state, date, metric, value, lag(value) OVER w AS previous, value - lag(value) OVER w AS increase,
       value < lag(value) OVER w AS is_correction
FROM m WINDOW w AS (PARTITION BY state, metric ORDER BY date)
"""

DAILY_TOTALS_SQL = f"""
WITH l AS ({LATEST_READINGS_SQL}),
m AS ({' UNION ALL '.join(f"SELECT state, date, '{m}' AS metric, {m} AS value FROM l" for m in ops.METRICS)}),
v AS (SELECT * FROM m WHERE value IS NOT NULL),
grid AS (SELECT * FROM (SELECT DISTINCT date FROM l), (SELECT DISTINCT state, metric FROM m))
SELECT g.date, g.metric, CAST(sum(v.value) AS BIGINT) AS total, count(v.value) AS n_regions,
       count(*) FILTER (v.date < g.date) AS n_carried
FROM grid g ASOF LEFT JOIN v ON g.state = v.state AND g.metric = v.metric AND g.date >= v.date
GROUP BY g.date, g.metric
"""

READING_REVISIONS_SQL = _metric_union("""
SELECT state, '{m}' AS metric, count(a) AS n_days, count(*) FILTER (a <> b) AS n_revised,
       avg(abs(b - a)) FILTER (a <> b) AS mean_change,
       max(epoch_us(tb) - epoch_us(ta)) FILTER (a <> b) / 86400000000.0 AS max_delay_days
FROM (SELECT state, date, arg_min({m}, fetched_at) AS a, arg_max({m}, fetched_at) AS b,
             min(fetched_at) FILTER ({m} IS NOT NULL) AS ta, max(fetched_at) FILTER ({m} IS NOT NULL) AS tb
      FROM {source} GROUP BY state, date) GROUP BY state""", "state_readings")

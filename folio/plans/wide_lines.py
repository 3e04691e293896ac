"""Wide rating CSV files turned into long ratings, with bad lines quarantined.

Each public function takes ``(spark, data_dir)`` and reads ``rating_lines``, one row per
line of a headerless ``person, title, rating, ...`` file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import wide as ops
from folio.plans.films import recommend_ratings
from folio.session import job_path, read_table
from folio.sources import csv as C

# Header of the long ratings file: person, title, rating (in Polish, as the files use).
LONG_HEADER = ("Osoba", "Tytuł", "Ocena")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scan_ragged_csv(read_table(spark, data_dir, "rating_lines"))


def scan_ragged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of every rating line, however wide."""
    return _cells(spark, data_dir)


def unpivot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long row per rated title of every valid line."""
    return ops.unpivot_pairs(_cells(spark, data_dir))


def rating_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a title but no rating, or a rating that is not an integer."""
    return ops.line_validation(_cells(spark, data_dir))


def wide_ratings_conversion(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert every file to long rows, write them as headed CSV and quarantine bad lines.

    Writes ``<target>/ratings`` (columns Osoba, Tytuł, Ocena, overwriting) and
    ``<target>/quarantine`` (file_name, line_no, reason); returns the long rows.
    """
    cells = _cells(spark, data_dir)
    base = target or job_path(spark, "wide_ratings_conversion")
    pairs = ops.unpivot_pairs(cells)
    long = pairs.select(*[F.col(c).alias(h) for c, h in zip(("person", "title", "rating"), LONG_HEADER)])
    C.write_csv(long, f"{base}/ratings", mode="overwrite")
    ops.line_validation(cells).write.mode("overwrite").parquet(f"{base}/quarantine")
    return pairs


def recommend_from_wide_lines(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five unseen titles per person, straight from the wide files."""
    ratings = ops.long_ratings(ops.unpivot_pairs(_cells(spark, data_dir)))
    return recommend_ratings(ratings, k)


# DuckDB statements over the tables by name, stating what the jobs above return.

SCAN_RAGGED_CSV_SQL = r"""
SELECT file_name, line_no, cells, CAST(len(cells) AS INTEGER) AS n_cells FROM (
  SELECT file_name, line_no,
    list_transform(regexp_extract_all(',' || regexp_replace(line, '^\x{FEFF}', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda c: CASE WHEN regexp_matches(c, '^"(?:[^"]|"")*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
  FROM rating_lines)
"""

_CHECKED = rf"""
SELECT *, list_transform(list_filter(cells, lambda c, i: i > 1 AND i % 2 = 1),
                         lambda c: regexp_replace(c, '^[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+|[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+$', '', 'g'))
         AS ratings,
       list_filter(cells, lambda c, i: i > 1 AND i % 2 = 0) AS titles
FROM ({SCAN_RAGGED_CSV_SQL})
"""

RATING_LINE_VALIDATION_SQL = f"""
SELECT file_name, line_no, CASE WHEN (n_cells - 1) % 2 = 1 THEN 'missing_rating' ELSE 'bad_rating' END AS reason
FROM ({_CHECKED})
WHERE (n_cells - 1) % 2 = 1 OR len(list_filter(ratings, lambda r: NOT regexp_matches(r, '^[+-]?[0-9]+$'))) > 0
"""

UNPIVOT_PAIRS_SQL = f"""
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, cells[1] AS person, lower(titles[pos]) AS title,
       TRY_CAST(ratings[pos] AS INTEGER) AS rating
FROM (SELECT *, unnest(range(1, len(titles) + 1)) AS pos FROM ({_CHECKED})
      WHERE (n_cells - 1) % 2 = 0 AND len(list_filter(ratings, lambda r: NOT regexp_matches(r, '^[+-]?[0-9]+$'))) = 0)
"""

WIDE_RATINGS_CONVERSION_SQL = UNPIVOT_PAIRS_SQL

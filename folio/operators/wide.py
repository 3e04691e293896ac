"""Wide rating lines: ``person, title, rating, title, rating, ...`` as headerless CSV records.

Parsing happens in the JVM with regular expressions, so a line of any width keeps all
of its cells (a fixed CSV schema would truncate longer lines silently).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import text as T
from folio.sources.csv import csv_cells

INTEGER = r"^[+-]?[0-9]+$"


def scan_ragged_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cells of every line: file_name, line_no, cells (all fields in order), n_cells."""
    return lines.select("file_name", "line_no", csv_cells(line_col).alias("cells")) \
        .select("file_name", "line_no", "cells", F.size("cells").cast("int").alias("n_cells"))


def _titles(cells: Column) -> Column:
    """The title cells: the 2nd, 4th, ... cell."""
    return F.filter(cells, lambda c, i: (i % 2) == 1)


def _ratings(cells: Column) -> Column:
    """The rating cells: the 3rd, 5th, ... cell, trimmed."""
    return F.transform(F.filter(cells, lambda c, i: (i > 0) & ((i % 2) == 0)), T.strip_white_space)


def line_problem(cells: str | Column = "cells") -> Column:
    """Why a line cannot be unpivoted: 'missing_rating', 'bad_rating', or null when valid."""
    cells = T.col_of(cells)
    odd = ((F.size(cells) - 1) % 2) == 1
    bad = F.exists(_ratings(cells), lambda r: ~r.rlike(INTEGER))
    return F.when(odd, F.lit("missing_rating")).when(bad, F.lit("bad_rating"))


def unpivot_pairs(cells: DataFrame) -> DataFrame:
    """One row per (title, rating) pair of every valid line.

    Columns: file_name, line_no, pos (1-based pair), person (first cell), title
    (lower-cased, not trimmed), rating (integer value of the trimmed cell; null if it
    does not fit in 32 bits, rather than failing the job). Titles and
    ratings are split off whole and zipped, so a wide line is scanned a fixed number
    of times, not once per pair.
    """
    valid = cells.filter(line_problem().isNull())
    pairs = F.arrays_zip(F.transform(_titles(F.col("cells")), F.lower).alias("title"),
                         F.transform(_ratings(F.col("cells")), lambda r: r.try_cast("int")).alias("rating"))
    return (valid.select("file_name", "line_no", F.element_at("cells", 1).alias("person"),
                         F.posexplode(pairs).alias("_p", "_pair"))
            .select("file_name", "line_no", (F.col("_p") + 1).cast("int").alias("pos"), "person",
                    F.col("_pair.title").alias("title"), F.col("_pair.rating").alias("rating")))


def line_validation(cells: DataFrame) -> DataFrame:
    """Lines that cannot be unpivoted, with the reason: file_name, line_no, reason."""
    return cells.select("file_name", "line_no", line_problem().alias("reason")).filter(F.col("reason").isNotNull())


def long_ratings(pairs: DataFrame) -> DataFrame:
    """Clean ratings from unpivoted pairs: user = person, item = title, the maximum per pair."""
    return pairs.groupBy(F.col("person").alias("user_name"), F.col("title").alias("item")) \
        .agg(F.max("rating").alias("rating"))

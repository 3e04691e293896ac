"""Ragged CSV lines: parsing, validation and unpivoting.

The rating lines below, including the malformed ones, are made up for the tests.
"""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from folio.operators import wide as ops

SCHEMA = "file_name string, line_no int, line string"


def _cells(spark, lines):
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], SCHEMA)
    return ops.scan_ragged_csv(df)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"\'łX', max_size=6), min_size=1, max_size=6), min_size=1, max_size=5))
def test_cells_round_trip_python_csv(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    got = [r.cells for r in _cells(spark, lines).orderBy("line_no").collect()]
    want = [next(csv.reader([ln])) if ln else [""] for ln in lines]
    assert got == want


def test_unpivot_and_validation(spark):
    lines = ["\ufeffu1,A,1", 'u2,"B, b",2,C, 3', "u3,A", "u4", "u5,A,8.5", "u6,A,1,B,", " u7,Ż,+7,Ż,7",
             ",A,2"]
    cells = _cells(spark, lines)
    pairs = sorted((r.line_no, r.pos, r.person, r.title, r.rating) for r in ops.unpivot_pairs(cells).collect())
    assert pairs == [(1, 1, "u1", "a", 1), (2, 1, "u2", "b, b", 2), (2, 2, "u2", "c", 3),
                     (7, 1, " u7", "ż", 7), (7, 2, " u7", "ż", 7), (8, 1, "", "a", 2)]
    bad = sorted((r.line_no, r.reason) for r in ops.line_validation(cells).collect())
    assert bad == [(3, "missing_rating"), (5, "bad_rating"), (6, "bad_rating")]


def test_wide_line_keeps_every_cell(spark):
    line = "p," + ",".join(f"t{i},{i % 10}" for i in range(700))
    r = _cells(spark, [line]).first()
    assert r.n_cells == 1401
    assert ops.unpivot_pairs(_cells(spark, [line])).count() == 700


def test_oversized_rating_does_not_fail(spark):
    pairs = ops.unpivot_pairs(_cells(spark, ["p,A,99999999999,B,3"])).collect()
    assert [(r.title, r.rating) for r in pairs] == [("a", None), ("b", 3)]


def test_oversized_rating_does_not_pair_everyone(spark):
    from folio.operators import wide
    from folio.plans.films import recommend_ratings

    cells = spark.createDataFrame([("f", 1, ["a", "x", "5"]), ("f", 2, ["b", "x", "99999999999", "w", "9"]),
                                   ("f", 3, ["c", "x", "5", "y", "7"])],
                                  "file_name string, line_no int, cells array<string>")
    got = recommend_ratings(wide.long_ratings(wide.unpivot_pairs(cells))).collect()
    assert [(r.user_name, r.other_name, r["item"]) for r in got] == [("a", "c", "y")]

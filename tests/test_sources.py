"""Stored files, CSV staging and keyed tables.

Files, archives and bytes below (including the undecodable ones) are made up for the tests.
"""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as Ty

from folio.sources import csv as C
from folio.sources import files as S
from folio.sources.tables import KeyedTable

FILES = "path string, modificationTime timestamp, length long, content binary"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _files(spark, items):
    rows = [(p, None, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, FILES)


def test_text_zip_and_pages(spark):
    files = _files(spark, [
        ("file:/d/c1/a.txt", "\ufeffT\r\nb".encode()),
        ("file:/d/c1/b.zip", _zip({"c1/v1.txt": "x y", "c1/n.md": "skip", "c1/sub/": ""})),
        ("file:/d/c2/e.zip", _zip({"c2/notes.md": "only"})),
        ("file:/d/c2/p.pages", "p1\x0cp2\x0c".encode()),
        ("file:/d/c2/empty.txt", b""),
    ])
    txt = sorted((r.corpus, r.path, r.text, r.n_chars) for r in S.scan_text_corpus(files).collect())
    assert txt == [("c1", "file:/d/c1/a.txt", "\ufeffT\r\nb", 5), ("c2", "file:/d/c2/empty.txt", "", 0)]
    members = [(r.corpus, r.member, r.text) for r in S.scan_zip_members(files).collect()]
    assert members == [("c1", "c1/v1.txt", "x y")]
    pages = sorted((r.page_no, r.text) for r in S.scan_paged_documents(files).collect())
    assert pages == [(1, "p1"), (2, "p2"), (3, "")]


def test_bad_utf8_fails(spark):
    files = _files(spark, [("file:/d/c/a.txt", b"ok\xff")])
    with pytest.raises(Exception):
        S.scan_text_corpus(files).collect()


def test_typed_csv_round_trip_and_header_check(spark):
    path = tempfile.mkdtemp(prefix="folio-csv-") + "/out"
    df = spark.createDataFrame([("R1", 16777217, None, 1.5), ("R2", None, "x, \"q\"", None)],
                               "state string, positive long, grade string, ratio double")
    C.write_csv(df, path)
    with pytest.raises(Exception):
        C.write_csv(df, path)
    back = C.read_csv_typed(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.state) == sorted(df.collect(), key=lambda r: r.state)
    swapped = Ty.StructType([df.schema["positive"], df.schema["state"], df.schema["grade"], df.schema["ratio"]])
    with pytest.raises(Exception):
        C.read_csv_typed(spark, path, swapped).collect()


def test_nan_is_null(spark):
    path = tempfile.mkdtemp(prefix="folio-csv-") + "/nan"
    spark.createDataFrame([("R1", "NaN"), ("R2", "")], "state string, v string").write.csv(path, header=True)
    got = dict((r.state, r.v) for r in C.read_csv_typed(spark, path, Ty.StructType(
        [Ty.StructField("state", Ty.StringType()), Ty.StructField("v", Ty.LongType())])).collect())
    assert got == {"R1": None, "R2": None}


def test_keyed_table_upsert_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="folio-table-"), "t")
    t = KeyedTable(spark, path, ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    t.upsert(first)
    t.upsert(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"))
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]
    t.upsert(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), version=2)
    assert t.current_version() == 2
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_read_text_files_keeps_whole_text(spark):
    folder = tempfile.mkdtemp(prefix="folio-texts-")
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write("\ufeffx\r\ny".encode())
    with open(os.path.join(folder, "b.md"), "wb") as f:
        f.write(b"skip")
    rows = S.read_text_files(spark, folder).collect()
    assert [(r.path.endswith("/a.txt"), r.text) for r in rows] == [(True, "\ufeffx\r\ny")]


def test_paged_documents_with_a_decoder(spark):
    files = _files(spark, [("file:/d/c/p.pages", b"one|two||")])
    got = sorted((r.page_no, r.text) for r in S.scan_paged_documents(
        files, decoder=lambda b: b.decode().split("|")).collect())
    assert got == [(1, "one"), (2, "two"), (3, ""), (4, "")]


def test_csv_header_case_and_empty_strings(spark, tmp_path):
    import pytest
    from pyspark.sql import types as Ty

    from folio.sources import csv as C

    df = spark.createDataFrame([("", 1), (None, 2), ("x", 3)], "a string, b long")
    C.write_csv(df, f"{tmp_path}/t")
    back = C.read_csv_typed(spark, f"{tmp_path}/t", df.schema, null_value="\x00")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [("", 1), (None, 2), ("x", 3)]
    other = Ty.StructType([Ty.StructField("A", Ty.StringType()), Ty.StructField("b", Ty.LongType())])
    with pytest.raises(Exception):
        C.read_csv_typed(spark, f"{tmp_path}/t", other).collect()


def test_keyed_table_keeps_empty_versions(spark, tmp_path):
    from folio.sources.tables import KeyedTable

    table = KeyedTable(spark, f"{tmp_path}/keyed", ["k"])
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    assert table.upsert(rows.limit(0)).count() == 0
    assert table.upsert(rows).count() == 1
    assert table.commit(rows.limit(0), 3).count() == 0 and table.read().count() == 0


def test_pages_are_parsed_a_few_at_a_time():
    import pyarrow as pa

    from folio.sources import pages as P

    # The pages are made up for the test.
    html = ["<div><span>a</span>" + "x" * P.PARSED_BYTES + "</div>", None, "<div><span>b</span></div>", "<div><span>c</span></div>"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3)), pa.array([html[0], html[2], html[3]])], names=["page_id", "html"])
    found = list(P._fragment_batches("div", "span", False)(iter([batch])))
    assert [b.to_pydict() for b in found] == [{"page_id": [0], "fragments": [["a"]]}, {"page_id": [1, 2], "fragments": [["b"], ["c"]]}]
    nulls = pa.RecordBatch.from_arrays([pa.array(range(2)), pa.array([html[1], html[0]])], names=["page_id", "html"])
    assert [b.num_rows for b in P._few_pages(iter([nulls]))] == [1, 1]

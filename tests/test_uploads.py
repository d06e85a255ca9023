"""Demand uploads and combined reports against plain readings of the files."""

import csv
import io
import re
from collections import defaultdict

import pytest
from test_reports import files_table, make_xlsx

from partsmith.operators.reports import NULL_TOKENS, snake_text
from partsmith.plans import reports, uploads
from partsmith.session import read_table
from partsmith.sources.decode import unique_names


def plain_records(content):
    """Snake-cased names and the records of a CSV file, or None if it doesn't load."""
    try:
        text = bytes(content).decode().removeprefix("﻿")
    except UnicodeDecodeError:
        return None
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if any(f.strip(" ") for f in r) or len(r) > 1]
    if not rows or any(len(r) > len(rows[0]) for r in rows):
        return None
    return [snake_text(n) for n in unique_names(rows[0])], [
        [None if v in NULL_TOKENS else v for v in r + [""] * (len(rows[0]) - len(r))] for r in rows[1:]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_current_table_equals_a_plain_reading(spark, tables):
    current = {}
    for u in read_table(spark, tables, "demand_uploads").collect():
        if u.content is None or plain_records(u.content):
            current[u.path] = max(current.get(u.path, (u.modified_at, u.upload_id, u)), (u.modified_at, u.upload_id, u), key=lambda v: v[:2])
    want = []
    for path, (_, upload_id, u) in current.items():
        names, rows = plain_records(u.content) if u.content is not None else ([], [])
        for number, row in enumerate(rows, 2):
            want.append((path, number, upload_id, *(row[names.index(c)] if c in names else None for c in uploads.DEMAND_COLUMNS)))
    assert sorted(map(tuple, uploads.current_demand_uploads(spark, tables).collect()), key=str) == sorted(want, key=str)


def test_types_equal_a_plain_reading(spark, tables):
    values = defaultdict(list)
    for u in read_table(spark, tables, "demand_uploads").where("content IS NOT NULL").collect():
        names, rows = plain_records(u.content) or ([], [])
        for i, name in enumerate(names):
            values[u.path.rpartition("/")[0], name] += [r[i].strip() for r in rows if r[i] is not None]

    def data_type(found):
        whole = [re.fullmatch("[+-]?[0-9]+", v) for v in found]
        if found and all(v.lower() in ("true", "false") for v in found):
            return "BOOLEAN"
        if not found or any(re.match("[+-]?0[0-9]", v) or w and not -2 ** 63 <= int(v) < 2 ** 63 for v, w in zip(found, whole, strict=True)):
            return "STRING"
        number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        return "BIGINT" if all(whole) else "DOUBLE" if all(re.fullmatch(number, v) for v in found) else "STRING"

    want = sorted((*key, data_type(found), len(found)) for key, found in values.items())
    assert sorted(map(tuple, uploads.infer_upload_types(spark, tables).collect())) == want


def test_log_goes_on_after_a_stop_and_skips_known_files(spark, tmp_path):
    def arrive(*rows):
        table = spark.createDataFrame([(i, p, None if c is None else bytearray(c)) for i, p, c in rows], "upload_id long, path string, content binary")
        table.selectExpr("*", "timestamp_seconds(upload_id) AS modified_at").write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(uploads.UPLOAD_SCHEMA).parquet(str(tmp_path / "in"))
        return uploads.follow_uploads(stream, str(tmp_path / "log"), str(tmp_path / "checkpoint"))

    arrive((1, "a/x.csv", b"Qty\n1\n2\n"), (2, "a/y.csv", b"Qty\n3\n"), (3, "a/z.csv", b"Qty\n4\n"))
    log = arrive((4, "a/x.csv", b"Qty\n5\n"), (5, "a/y.csv", None), (6, "a/z.csv", b"Qty\n1,2\n"))
    assert log.where("row_number IS NULL").count() == 6
    assert sorted((r.path, r.row_number, r.upload_id, r.qty) for r in uploads.demand_table(log).collect()) == [
        ("a/x.csv", 2, 4, "5"), ("a/z.csv", 2, 3, "4")]
    scanned = files_table(spark, [("a/x.csv", b"Qty\n5\n"), ("a/z.csv", b"Qty\n6\n"), ("a/new.csv", b"Qty\n7\n")])
    assert {r.path for r in uploads.changed_files(scanned, log).collect()} == {"a/z.csv", "a/new.csv"}


def test_combined_reports_equal_the_long_table(spark, tables):
    wide = reports.combine_reports_by_name(spark, tables)
    got = {(r.source_file, r.row_number): {k: v for k, v in r.asDict().items() if v is not None} for r in wide.collect()}
    want = defaultdict(dict)
    for r in reports.consolidate_workbooks(spark, tables).collect():
        cells = want[r.source_file, r.row_number]
        cells.update(source_file=r.source_file, row_number=r.row_number)
        if (name := snake_text(r.column_name)) in reports.REPORT_COLUMNS:
            cells.setdefault(name, r.value)
    assert len(got) == wide.count() and got.keys() == want.keys()
    assert all(got[key] == cells for key, cells in want.items())


def test_files_with_different_headers_share_a_typed_table(spark, tmp_path):
    files = files_table(spark, [("b.xlsx", make_xlsx([[["qty ", "Site", "QTY"], ["1", "007", "x"], [None, "12", ""], ["", None, None]]])),
                                ("a.xlsx", make_xlsx([[["Row Number", "Qty", "Flag"], ["r", 2.5, "True"]]]))])
    written, _ = reports.combine_workbook_files(files, str(tmp_path / "typed"), typed=True)
    assert written.dtypes == [("source_file", "string"), ("row_number", "bigint"), ("row_number.1", "string"), ("qty", "double"),
                              ("flag", "boolean"), ("site", "string"), ("qty.1", "string")]
    assert sorted(map(tuple, written.collect())) == [("a.xlsx", 2, "r", 2.5, True, None, None), ("b.xlsx", 2, None, 1.0, None, "007", "x"),
                                                     ("b.xlsx", 3, None, None, None, "12", None)]
    records, _ = reports.one_sheet_records(files, snake_text)
    few = reports.wide_records(records, most_columns=1)
    assert few.columns == ["source_file", "row_number", "qty", "other_columns"]
    assert reports.combine_workbook_files(files.where("path = 'c'"), str(tmp_path / "none"))[0] is None

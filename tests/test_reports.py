"""Report files: decoding, headers, status, rule binding, consolidation, normalizing."""

import io
import zipfile

from pyspark.sql import functions as F

from partsmith.operators import reports as rep
from partsmith.plans import reports as jobs
from partsmith.sources.decode import unique_names

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(sheets):
    """A minimal workbook; each sheet is a list of rows of str, number or None cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                       f'Type="{RNS}/worksheet"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, rows in enumerate(sheets, start=1):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{_col(c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def files_table(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


CSV_OK = '﻿Qty,Qty,,Café No, Unit Cost (USD) \r\n"1,234",2,"say ""hi""\nthere",7,N/A\r\n\r\n5\r\n'.encode()
CSV_WIDE = b"Title only\nA,B,C\n1,2,3\n"
CSV_LATIN = "Café,B\n1,2\n".encode("latin-1")


def test_csv_headers_and_cells(spark):
    df = files_table(spark, [("r/ok.csv", CSV_OK), ("r/wide.csv", CSV_WIDE), ("r/latin.csv", CSV_LATIN)])
    snake = {(r.path, r.position): r.column_name for r in jobs.csv_headers(df, rep.snake_text).collect()}
    assert snake[("r/ok.csv", 0)] == "qty" and snake[("r/ok.csv", 1)] == "qty.1"
    assert snake[("r/ok.csv", 2)] == "unnamed:_2" and snake[("r/ok.csv", 4)] == "unit_cost_usd"
    assert ("r/latin.csv", 0) not in snake
    # A title row is the header record: later, wider records add no names.
    assert snake[("r/wide.csv", 0)] == "title_only" and ("r/wide.csv", 1) not in snake
    folded = {r.position: r.column_name for r in jobs.csv_headers(df, rep.fold_text).where("path = 'r/ok.csv'").collect()}
    assert folded[3] == "cafe no"
    rows = {(r.row_number, r.column_name): r.value for r in jobs.read_csv_cells(df).collect()}
    assert rows[(2, "Qty")] == "1,234" and rows[(2, "Unnamed: 2")] == 'say "hi"\nthere'
    assert rows[(2, " Unit Cost (USD) ")] is None and rows[(3, "Qty.1")] is None
    status = {r.path: (r.status, r.reason) for r in jobs.file_status(df).collect()}
    assert status["r/ok.csv"] == ("loaded", None)
    assert status["r/wide.csv"][0] == "failed" and "fields" in status["r/wide.csv"][1]
    assert status["r/latin.csv"][0] == "failed"


def test_workbooks_consolidate_and_header_rows(spark, tmp_path):
    one = make_xlsx([[["Part", "Qty", "", "Part"], ["A-1", 3, None, "x"], [None, None],
                      ["B-2", 1.5, "n", "", "beyond"]]])
    two = make_xlsx([[["H"], ["v"]], [["H"], ["w"]]])
    late = make_xlsx([[["Report"], [None], ["a", "b", 3], ["Part", "Qty", "Cost", 1], ["x", 1, 2]]])
    df = files_table(spark, [("w/one.xlsx", one), ("w/copy.XLSX", one), ("w/two.xlsx", two),
                             ("w/~$one.xlsx", b"\x00lock"), ("w/bad.xlsx", b"PK\x03\x04junk"),
                             ("w/late.xlsx", late)])
    written, status = jobs.consolidate_workbook_files(df, str(tmp_path / "combined"))
    got = sorted(tuple(r) for r in written.collect())
    want_one = [(2, "Part", "A-1"), (2, "Qty", "3"), (2, "Part.1", "x"), (4, "Part", "B-2"),
                (4, "Qty", "1.5"), (4, "Unnamed: 2", "n"), (4, "Unnamed: 4", "beyond")]
    assert [g for g in got if g[0] == "w/one.xlsx"] == sorted(("w/one.xlsx",) + w for w in want_one)
    assert [g for g in got if g[0] == "w/copy.XLSX"] == sorted(("w/copy.XLSX",) + w for w in want_one)
    st = {r.path: r.status for r in status.collect()}
    assert st["w/two.xlsx"] == "skipped" and st["w/~$one.xlsx"] == "skipped" and st["w/bad.xlsx"] == "failed"
    rows = {r.path: r.header_row for r in jobs.header_rows(df.withColumn("reader", F.lit("xlsx"))).collect()}
    assert rows["w/late.xlsx"] == 2 and rows["w/one.xlsx"] == 0


def test_effective_rules_and_roles(spark):
    rules = spark.createDataFrame(
        [(1, "R", "Café No", "CafeNo", "tono", "no", None, None),
         (2, "R", " cafe no ", "Cafe2", "Text", "no", None, None),
         (3, "R", "Qty", "Quantity", " whole number", "no", None, None),
         (4, "R", "Notes", "NOT USED", None, " YES ", None, None)],
        "rule_id long, report_name string, original_column_name string, desired_standard_name string, "
        "rule string, is_new_field string, derived_from string, format_notes string")
    bound = {r.source_name: (r.target_name, r.rule, r.rule_id) for r in rep.effective_rules(rules).collect()}
    assert bound == {"cafe no": ("Cafe2", "text", 2), "qty": ("Quantity", " whole number", 3),
                     "notes": ("NOT USED", None, 4)}
    cols = spark.createDataFrame([("cafe no",), ("qty",), ("other",)], "column_name string")
    roles = {r.column_name: (r.role, r.target_name) for r in rep.column_roles(cols, rep.effective_rules(rules)).collect()}
    assert roles == {"cafe no": ("processed", "Cafe2"), "qty": ("unknown_rule", "Quantity"), "other": ("ignored", None)}
    chained = {r.rule_id: r.is_new for r in rep.select_report_rules(rules).collect()}
    assert chained == {1: False, 2: False, 3: False}


def test_normalize_report_folder(spark, tmp_path):
    csv = b"Qty,Mfg Model,CIFA ID,Extra\n\"1,234.5\",AB-1 x,12.0,e1\n,,,\n"
    rules = spark.createDataFrame(
        [(1, "R", "Qty", "Quantity", "whole number", "no", None, None),
         (2, "R", "Mfg Model", "ModelNo", "modelno", "no", None, None),
         (3, "R", "CIFA ID", "ItemNo", "pad9", "no", None, None)],
        "rule_id long, report_name string, original_column_name string, desired_standard_name string, "
        "rule string, is_new_field string, derived_from string, format_notes string")
    df = files_table(spark, [("in/a.csv", csv)])
    status = jobs.normalize_report_folder(df, rules, str(tmp_path / "out"))
    assert [tuple(r)[2] for r in status.collect()] == ["loaded"]
    processed = {r.row_number: r.asDict() for r in spark.read.parquet(str(tmp_path / "out/processed")).collect()}
    assert processed[2]["Quantity"] == "1234" and processed[2]["ModelNo"] == "AB-1 x"
    assert processed[2]["ModelNo_Clean"] == "ab1x" and processed[2]["ItemNo"] == "000000012"
    assert processed[2]["INDEX"] == "ab1x\n000000012"
    assert processed[3]["Quantity"] == "0" and processed[3]["ItemNo"] == ""
    ignored = spark.read.parquet(str(tmp_path / "out/ignored")).select("column_name").distinct().collect()
    assert [r.column_name for r in ignored] == ["extra"]


RULE_SCHEMA = ("rule_id long, report_name string, original_column_name string, desired_standard_name string, "
               "rule string, is_new_field string, derived_from string, format_notes string")


def test_repeated_names_take_the_next_free_suffix():
    assert unique_names(["Qty", "Qty.1", "Qty", "", "Qty"]) == ["Qty", "Qty.1", "Qty.2", "Unnamed: 3", "Qty.3"]


def test_added_rules_apply_to_the_later_of_two_columns(spark, tmp_path):
    rules = spark.createDataFrame([(1, "R", "State", "Status", "odd", "no", None, None),
                                   (2, "R", "Status", "Status", "odd", "no", None, None)], RULE_SCHEMA)
    files = files_table(spark, [("a.csv", b"Status,State\n x ,\t OPEN \n,N/A\n"), ("b.csv", b"Status\n Shut\n"),
                                ("c.csv", b"Other\n1\n")])
    odd = {"odd": lambda value: F.lower(rep.py_strip(value))}
    got = {tuple(r) for r in jobs.ruled_values(files, rules, odd).collect()}
    assert got == {("a.csv", 2, "Status", "open"), ("a.csv", 3, "Status", None), ("b.csv", 2, "Status", "shut")}
    jobs.normalize_report_folder(files, rules, str(tmp_path / "out"), odd)
    processed = spark.read.parquet(str(tmp_path / "out/processed"))
    assert {r.Status for r in processed.collect()} == {"open", None, "shut"}


def test_named_report_keeps_raw_columns_beside_targets(spark, tmp_path):
    rules = spark.createDataFrame(
        [(1, "Parts", "Mfg Model", "ModelNo", None, "no", None, "alnum, lowercase"),
         (2, "Parts", "quantity", "Quantity", None, "no", None, "Whole Number"),
         (3, "Parts", "CIFA ID", "ItemNo", None, "no", None, "pad to 9"),
         (4, "Parts", None, "Index", None, "yes", None, None),
         (5, "Sites", "Address", "Address", None, "no", None, "text")], RULE_SCHEMA)
    files = files_table(spark, [("p/a.csv", b"ItemID,CIFA ID, Mfg Model ,QUANTITY,Note\nX-1,12,AB-1 x,7.9,n\n"),
                                ("p/b.csv", b"Address,Note\nsome road,n\n")])
    out = jobs.normalize_named_files(files, rules, "Parts", str(tmp_path / "out"))
    assert out.columns == ["row_number", "Mfg Model", "ModelNo", "Quantity", "ItemNo", "Index", "ItemID", "CIFA ID",
                           "QUANTITY_raw", "Note", "source_file"]
    assert [tuple(r) for r in out.collect()] == [
        ("2", "AB-1 x", "ab1x", "7", "000000012", "x1|000000012", "X-1", "12", "7.9", "n", "p/a.csv")]


def test_exports_use_their_own_encoding_and_separator(spark, tmp_path):
    header = "CIFA Number; Mfg Part Number ;Inventory Item Status Code;Manufacturer Name\n"
    files = [("in/a.csv", (header + "  \n1;é;Inactive;m\n2;\"a;\nb\"; Inactive\n").encode("latin-1"), "latin-1", ";"),
             ("in/b.CSV", "mfg part number,Mfg Part Number\nü,x\n".encode("utf-16"), "utf-16", None),
             ("in/c.csv", b"a\n1\n", "cp500", None), ("in/d.csv", "é".encode("latin-1"), None, None),
             ("in/sub/e.csv", b"cifa number\n5\n", None, None)]
    (spark.createDataFrame([(p, bytearray(c), e, s) for p, c, e, s in files],
                           "path string, content binary, encoding string, separator string")
     .write.parquet(str(tmp_path / "catalog_exports.parquet")))
    got = {tuple(r) for r in jobs.load_catalog_exports(spark, str(tmp_path), "in").collect()}
    assert got == {("in/a.csv", 3, "2", "a;\nb", None, None, " Inactive"), ("in/b.CSV", 2, None, "ü", None, None, None)}


def test_rule_workbooks_load_as_stored(spark, tmp_path):
    book = make_xlsx([[["Rule", "Original Cölumn Name", "RULE"], [None], [" Text ", "Qty", "x"], ["N/A", "", ""]]])
    (files_table(spark, [("r/a.xlsx", book), ("r/bad.xlsx", b"PK"), ("r/~$a.xlsx", book)])
     .write.parquet(str(tmp_path / "rule_workbooks.parquet")))
    got = {(r.path, r.row_number, r.original_column_name, r.rule, r.report_name)
           for r in jobs.load_rule_workbooks(spark, str(tmp_path)).collect()}
    assert got == {(p, n, c, rule, None) for p in ("r/a.xlsx", "r/~$a.xlsx")
                   for n, c, rule in ((3, "Qty", " Text "), (4, None, None))}


def test_dataframe_header_renaming(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Unit Cost (USD)` int, ` Item Name ` int, `Café No` int")
    assert rep.snake_case_columns(df).columns == ["unit_cost_usd", "item_name", "café_no"]
    assert rep.fold_columns(df).columns == ["unit cost (usd)", "item name", "cafe no"]

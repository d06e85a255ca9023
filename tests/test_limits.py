"""Values and files beyond the usual size or shape are read whole or refused one by one."""

import io
import random
import zipfile

import pytest

from conftest import values
from partsmith.functions import numbers
from partsmith.plans import resolution
from partsmith.session import read_table
from partsmith.sources.decode import FAILED, LOADED, decode_records


@pytest.mark.parametrize(("rule", "text", "want"), [
    (numbers.whole_part, "123456789012345678901", "123456789012345678901"),
    (numbers.whole_part, "-0.5", "0"),
    (numbers.whole_part, "1.2e3", "1200"),
    (numbers.whole_part, "12a", None),
    (numbers.whole_part, "-1.25E21", "-1250000000000000000000"),
    (numbers.whole_part, "123.9e-1", "12"),
    (numbers.whole_part, "5e-9", "0"),
    (numbers.whole_part, ".05e2", "5"),
    (numbers.whole_part, "1e99999999999", None),
    (numbers.pad_numeric_id, "1e21", "1000000000000000000000"),
    (numbers.parse_whole_number, "12.9999999999999999999", 12),
    (numbers.parse_price, "1e21", 1e21),
    (numbers.pad_numeric_id, "12345678901234567890", "12345678901234567890"),
])
def test_long_numbers(spark, rule, text, want):
    assert values(spark, rule, [text]) == [want]


def _workbook() -> bytes:
    out = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    cells = "".join(f"<row><c t='inlineStr'><is><t>cell {i}</t></is></c></row>" for i in range(300))
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f"<workbook xmlns='{ns}'><sheets><sheet name='a'/></sheets></workbook>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet xmlns='{ns}'><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


def test_damaged_workbooks_and_long_fields_leave_other_files_alone(spark):
    good, rng = _workbook(), random.Random(4)
    files = [("good.xlsx", good, "xlsx"), ("long.csv", b"a,b\n" + b"x" * 200_000 + b",1\n", "csv")]
    for i in range(60):  # deliberately corrupted for the test
        bad = bytearray(good)
        for _ in range(5):
            bad[rng.randrange(len(bad))] = rng.randrange(256)
        files.append((f"bad{i}.xlsx", bytes(bad), "xlsx"))
    table = spark.createDataFrame(files, "path string, content binary, reader string")
    status = {r["path"]: r["status"] for r in decode_records(table).where("row_number is null").collect()}
    assert len(status) == 62 and set(status.values()) == {LOADED, FAILED}
    assert status["good.xlsx"] == status["long.csv"] == LOADED


def test_cross_reference_rewrite_keeps_every_catalog_row(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    out = resolution.apply_cross_references(spark, tables)
    want = read_table(spark, tables, "catalog_items").count() + read_table(spark, tables, "unmapped_items").count()
    assert out.count() == want and out.select("row_ord").distinct().count() == want


def test_phonetic_hints_are_no_text(spark):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    cell = "<c t='inlineStr'><is><r><t>to</t></r><r><t>kyo</t></r><rPh sb='0' eb='1'><t>hint</t></rPh></is></c>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook xmlns='{ns}'><sheets><sheet name='a'/></sheets></workbook>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet xmlns='{ns}'><sheetData><row>{cell}</row></sheetData></worksheet>")
    files = spark.createDataFrame([("a.xlsx", bytearray(out.getvalue()), "xlsx", None), ("b.csv", bytearray(b"a\n"), "csv", "")],
                                  "path string, content binary, reader string, encoding string")
    rows = decode_records(files).collect()
    assert [r.cells for r in rows if r.row_number] == [["tokyo"]]
    assert [r.status for r in rows if r.path == "b.csv"] == [FAILED]

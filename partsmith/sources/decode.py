"""Decoding report files into records, on executors.

A task reads its files one after another and gives one row per record, with
the record's cells and the names of their columns as arrays, so that later
steps are plain projections.  One more row per file says whether it loaded.

CSV fields may be quoted with '"' (a doubled quote inside quotes is one
quote) and then hold line breaks; blank lines are skipped and a byte-order
mark is dropped.  Of a workbook the first sheet is read, with each cell's text
as stored.  A file is read through once before its records are given, so a
file that turns out to be damaged gives none.
"""

from __future__ import annotations

import csv
import hashlib
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = ("path string, row_number bigint, names array<string>, cells array<string>, text_cells int, "
                 "sheet_count int, status string, reason string, content_hash string")
_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("row_number", pa.int64()), ("names", pa.list_(pa.string())),
    ("cells", pa.list_(pa.string())), ("text_cells", pa.int32()), ("sheet_count", pa.int32()),
    ("status", pa.string()), ("reason", pa.string()), ("content_hash", pa.string())])

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Encodings that a file may name.
ENCODINGS = ("utf-8", "latin-1", "utf-16")
# Office writes these owner files beside open workbooks; they are not reports.
LOCK_PREFIX = "~$"
# A worksheet has no more columns than this.
MAX_SHEET_COLUMNS = 16_384

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_BATCH_CHARS = 4_000_000


class Record(NamedTuple):
    """One record: its number (the header is 1), its cells, and how many of them hold text."""

    number: int
    cells: list[str | None]
    text_cells: int


def unique_names(header: list[str | None]) -> list[str]:
    """Column names of a header: an empty field becomes ``Unnamed: N`` (N its
    zero-based position), and a repeated name gets the next free ``.1``, ``.2``."""
    names: dict[str, None] = {}
    repeats: dict[str, int] = {}
    for position, field in enumerate(header):
        base = name = field or f"Unnamed: {position}"
        while name in names:
            repeats[base] = repeats.get(base, 0) + 1
            name = f"{base}.{repeats[base]}"
        names[name] = None
    return list(names)


def csv_records(text: str | Iterable[str], separator: str = ",") -> Iterator[Record]:
    """Records of delimited text, whole or by lines; lines that are empty or only spaces don't count."""
    csv.field_size_limit(sys.maxsize)  # a field may be as long as the file
    line = ""

    def lines() -> Iterator[str]:
        nonlocal line
        for line in io.StringIO(text, newline="") if isinstance(text, str) else text:
            yield line

    number = 0
    for fields in csv.reader(lines(), delimiter=separator):
        if line.strip(" \r\n") or any(f.strip(" ") for f in fields):
            number += 1
            yield Record(number, fields, sum(f != "" for f in fields))


def _text_of(elem) -> str:
    """The text of a string and its formatted runs; phonetic hints beside them don't count."""
    parts = [part for child in elem for part in (child if child.tag == f"{_NS}r" else [child])]
    return "".join(part.text or "" for part in parts if part.tag == f"{_NS}t")


class Workbook:
    """The first sheet of an XLSX file."""

    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        parts = self._zip.namelist()
        sheets = list(ElementTree.fromstring(self._zip.read("xl/workbook.xml")).iter(f"{_NS}sheet"))
        if not sheets:
            raise ValueError("workbook has no sheets")
        self.sheet_count = len(sheets)
        target = "worksheets/sheet1.xml"
        if "xl/_rels/workbook.xml.rels" in parts:
            relations = ElementTree.fromstring(self._zip.read("xl/_rels/workbook.xml.rels"))
            for relation in relations.iter(f"{_PKG_REL_NS}Relationship"):
                if relation.get("Id") == sheets[0].get(f"{_REL_NS}id"):
                    target = relation.get("Target")
        self._part = target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
        self._shared: list[str] = []
        if "xl/sharedStrings.xml" in parts:
            strings = ElementTree.fromstring(self._zip.read("xl/sharedStrings.xml"))
            self._shared = [_text_of(item) for item in strings.iter(f"{_NS}si")]

    def records(self) -> Iterator[Record]:
        """Sheet rows that hold a cell, under their row numbers."""
        number = 0
        with self._zip.open(self._part) as sheet:
            for _event, row in ElementTree.iterparse(sheet):
                if row.tag != f"{_NS}row":
                    continue
                number = int(row.get("r") or number + 1)
                cells: list[str | None] = []
                text_cells, position = 0, -1
                for cell in row.iter(f"{_NS}c"):
                    position = self._position(cell.get("r"), position + 1)
                    value, is_text = self._value(cell)
                    if value is not None:
                        cells.extend([None] * (position + 1 - len(cells)))
                        cells[position] = value
                        text_cells += is_text and value != ""
                row.clear()
                if cells:
                    yield Record(number, cells, text_cells)

    @staticmethod
    def _position(reference: str | None, following: int) -> int:
        match = _CELL_REF.match(reference or "")
        if match:
            following = -1
            for letter in match.group(1):
                following = (following + 1) * 26 + ord(letter) - ord("A")
        if following >= MAX_SHEET_COLUMNS:
            raise ValueError(f"cell {reference} lies outside the sheet")
        return following

    def _value(self, cell) -> tuple[str | None, bool]:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(f"{_NS}is")
            return (None if inline is None else _text_of(inline)), True
        stored = cell.find(f"{_NS}v")
        value = None if stored is None else stored.text
        if kind == "s" and value is not None:
            value = self._shared[int(value)]
        return value, kind in ("s", "str")


class _Rows:
    """Output rows, given as Arrow batches of bounded size."""

    def __init__(self) -> None:
        self._rows: list[dict] = []
        self._chars = 0

    def add(self, **row) -> Iterator[pa.RecordBatch]:
        self._rows.append(row)
        self._chars += 100 + sum(len(c or "") + 20 for c in row.get("cells", ()))
        if self._chars >= _BATCH_CHARS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self._rows:
            yield pa.RecordBatch.from_pylist(self._rows, schema=_ARROW_SCHEMA)
        self._rows, self._chars = [], 0


def _opened(content: bytes, reader: str, encoding: str | None,
            separator: str | None) -> tuple[Callable[[], Iterator[Record]], int | None]:
    """A function that reads the file's records from the start, and its number of sheets."""
    if reader == "xlsx":
        book = Workbook(content)
        return book.records, book.sheet_count
    encoding = "utf-8" if encoding is None else encoding
    if encoding not in ENCODINGS:
        raise ValueError(f"unknown encoding {encoding!r}")
    text = content.decode(encoding).removeprefix("\ufeff")
    return lambda: csv_records(text, separator or ","), None


def _layout(records: Iterator[Record], reader: str) -> list[str]:
    """Names of all columns; raises an error if any record can't be read."""
    header: list[str | None] = []
    width = 0
    for record in records:
        if record.number == 1:
            header = record.cells
        elif reader == "csv" and len(record.cells) > len(header):
            raise ValueError(f"record {record.number} has {len(record.cells)} fields, header has {len(header)}")
        width = max(width, len(record.cells))
    if reader == "csv" and not header:
        raise ValueError("no header row")
    return unique_names(header + [None] * (width - len(header)))


def decode_files(files: Iterable[tuple[str, bytes | None, str, str | None, str | None]],
                 name_form: Callable[[str], str] | None = None, last_row: int | None = None) -> Iterator[pa.RecordBatch]:
    """Records and status of files given one by one as path, content, reader, encoding and separator."""
    rows = _Rows()
    for path, content, reader, encoding, separator in files:
        content = content or b""
        outcome = {"path": path, "content_hash": hashlib.sha256(content).hexdigest()}
        if reader not in ("csv", "xlsx"):
            yield from rows.add(**outcome, status=SKIPPED, reason=reader)
            continue
        try:
            read, outcome["sheet_count"] = _opened(content, reader, encoding, separator)

            def records(read=read) -> Iterator[Record]:
                return takewhile(lambda r: last_row is None or r.number <= last_row, read())

            names = _layout(records(), reader)
        except Exception as err:  # damaged files raise errors of many kinds; none may stop the others
            yield from rows.add(**outcome, status=FAILED, reason=f"{type(err).__name__}: {err}"[:300])
            continue
        if name_form:
            names = [name_form(name) for name in names]
        for number, cells, text_cells in records():
            yield from rows.add(path=path, row_number=number, names=names, text_cells=text_cells,
                                cells=cells + [None] * (len(names) - len(cells)),
                                sheet_count=outcome.get("sheet_count"))
        yield from rows.add(**outcome, status=LOADED)
    yield from rows.flush()


def decode_records(files: DataFrame, name_form: Callable[[str], str] | None = None,
                   last_row: int | None = None) -> DataFrame:
    """Records and status of report files, as ``RECORD_SCHEMA``.

    ``files`` has ``path``, ``content`` and ``reader`` ('csv' or 'xlsx'; files
    with another reader are skipped, the reader's name being the reason), and
    may have ``encoding`` (see ``ENCODINGS``) and ``separator``; null means
    UTF-8 and a comma.  Each record comes with the names of the file's columns,
    passed through ``name_form``; cells that it lacks are null.  The header is
    record 1.  Status rows have a null ``row_number``.

    With ``last_row`` only the first rows are read, and later ones are not
    checked.  Files are decoded where they were read, without a shuffle.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode_files((tuple(column[i].as_py() for column in batch.columns)
                             for batch in batches for i in range(batch.num_rows)), name_form, last_row)

    options = [F.col(c) if c in files.columns else F.lit(None).cast("string").alias(c)
               for c in ("encoding", "separator")]
    return files.select("path", "content", "reader", *options).mapInArrow(decode, RECORD_SCHEMA)

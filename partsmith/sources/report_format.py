"""Report folders as a Spark data source.

::

    spark.dataSource.register(ReportFormat)
    records = spark.read.format("reports").load("hdfs://host/uploads")

gives the records and file statuses that
:func:`~partsmith.sources.decode.decode_records` gives, for all files below
the folder, empty ones too, which Spark's ``binaryFile`` source leaves out.
Paths are relative to the folder.  Options:

``encoding``, ``separator``
    for all CSV files; UTF-8 and a comma by default.
``lastRow``
    read only rows up to this one (1 is the header).  Of a CSV file no more is
    fetched than holds them, so its status covers only that part and has no
    ``content_hash``.
``groupBytes``
    files are read in groups of about this size, one task each; 128 MB by default.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from .decode import ENCODINGS, RECORD_SCHEMA, csv_records, decode_files
from .files import reader_for

GROUP_BYTES = 128 << 20

#: What a file adds to its group beside its bytes, since opening it takes time too.
OPENING_BYTES = 1 << 20


@dataclass
class FileGroup(InputPartition):
    """Paths, relative to the folder, of files that one task reads."""

    paths: list[str]


def group_files(sizes: list[tuple[str, int]], group_bytes: int) -> list[FileGroup]:
    """Files in the order of their paths, cut into groups of about ``group_bytes``."""
    groups, filled = [], group_bytes
    for path, size in sorted(sizes):
        if filled + size + OPENING_BYTES > group_bytes:
            groups.append(FileGroup([]))
            filled = 0
        groups[-1].paths.append(path)
        filled += size + OPENING_BYTES
    return groups


def first_rows(file: io.IOBase, encoding: str, separator: str, last_row: int) -> bytes:
    """The start of a CSV file, up to the end of record ``last_row``."""
    taken = []

    def lines() -> Iterator[str]:
        for line in io.TextIOWrapper(file, encoding, newline=""):
            taken.append(line if taken else line.removeprefix("\ufeff"))
            yield taken[-1]

    for record in csv_records(lines(), separator):
        if record.number >= last_row:
            break
    return "".join(taken).encode(encoding)


class ReportReader(DataSourceReader):
    """Lists a folder's files once, then decodes each group in a task."""

    def __init__(self, options: dict[str, str]) -> None:
        if "path" not in options:
            raise ValueError("name the folder to load")
        self._folder = options["path"]
        self._encoding = options.get("encoding", "utf-8")
        self._separator = options.get("separator", ",")
        self._last_row = int(options["lastRow"]) if "lastRow" in options else None
        self._group_bytes = int(options.get("groupBytes", GROUP_BYTES))

    def _open_folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._folder)

    def partitions(self) -> list[FileGroup]:
        system, root = self._open_folder()
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        return group_files([(posixpath.relpath(f.path, root), f.size) for f in found if f.is_file], self._group_bytes)

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        system, root = self._open_folder()

        def files() -> Iterator[tuple[str, bytes, str, str, str]]:
            for path in partition.paths:
                reader = reader_for(posixpath.basename(path))
                yield path, self._content(system, posixpath.join(root, path), reader), reader, self._encoding, self._separator

        for batch in decode_files(files(), last_row=self._last_row):
            yield self._without_partial_hashes(batch)

    def _heads_only(self, reader: str) -> bool:
        return reader == "csv" and self._last_row is not None and self._encoding in ENCODINGS

    def _content(self, system: fs.FileSystem, path: str, reader: str) -> bytes:
        if self._heads_only(reader):
            try:
                with system.open_input_file(path) as file:
                    return first_rows(file, self._encoding, self._separator, self._last_row)
            except (ValueError, csv.Error):
                pass  # unreadable text: decoding all of it gives the file's status
        with system.open_input_file(path) as file:
            return file.read()

    def _without_partial_hashes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if self._last_row is None:
            return batch
        hashes = [None if self._heads_only(reader_for(posixpath.basename(path))) else known
                  for path, known in zip(batch["path"].to_pylist(), batch["content_hash"].to_pylist(), strict=True)]
        return batch.set_column(batch.schema.get_field_index("content_hash"), "content_hash", pa.array(hashes, pa.string()))


class ReportFormat(DataSource):
    """The format ``reports``."""

    @classmethod
    def name(cls) -> str:
        return "reports"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> ReportReader:
        return ReportReader(self.options)

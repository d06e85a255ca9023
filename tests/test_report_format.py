"""The data source for report folders against decoding the same files from a table."""

import io

import pytest
from partsmith.sources.report_format import ReportFormat, first_rows, group_files


@pytest.fixture(scope="module")
def folder(spark, small_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("uploads")
    stored = spark.read.parquet(f"{small_tables}/report_files.parquet").select("path", "content")
    # The last five are made up for the test: an empty file, odd names, bytes that are no UTF-8 and a quoted line break.
    made_up = [("empty.csv", b""), ("noending", b"a"), ("deep/er/~$open.xlsx", b"x"), ("latin.csv", b"a,b\n\xe9,1\n"),
               ("mark.CSV", b'\xef\xbb\xbf"a\nb",c\n\n1,2\n3,4,5\n')]
    for path, content in [*map(tuple, stored.collect()), *made_up]:
        file = root / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content or b"")
    spark.dataSource.register(ReportFormat)
    return str(root)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_only_the_start_of_a_file_is_fetched():
    file = io.BytesIO(b"a,b\n" + b"1,2\n" * 1_000_000)
    assert first_rows(file, "utf-8", ",", 2) == b"a,b\n1,2\n"


def test_groups_hold_every_file_once():
    sizes = [(f"f{i:03}", i * 100_000) for i in range(100)]
    groups = group_files(sizes, 10_000_000)
    assert [p for g in groups for p in g.paths] == [p for p, _ in sizes] and len(groups) > 40
    assert group_files([], 10) == [] and len(group_files([("big", 1 << 40)], 10)) == 1

"""Report-folder jobs: listing, decoding, headers, rule binding and normalizing.

The input is a table of files ``(path, content, ...)``, as Spark's
``binaryFile`` source gives for a folder (:func:`~partsmith.sources.files.scan_report_folder`)
or as stored in a table.  Executors decode each file once into records; every
later step is a projection over records, so a folder of many files is
normalized in one job and no file's rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, numbers, text
from ..operators import reports as rep
from ..operators.catalog import drop_inactive
from ..operators.value_types import with_types
from ..session import broadcast_if_small, cut_lineage, new_output_path, read_table
from ..sinks.tables import write_findings, write_table
from ..sources.decode import LOADED, SKIPPED, decode_records
from ..sources.files import classify_files, list_report_files as _list_files, with_readers

STATUS_COLUMNS = ("path", "sheet_count", "status", "reason")


def stored_files(spark: SparkSession, tables_dir: str, name: str = "report_files") -> DataFrame:
    """A stored table of files, spread over tasks: one part of it can hold a whole folder."""
    return read_table(spark, tables_dir, name).repartition("path")


def _of_reader(files: DataFrame, reader: str) -> DataFrame:
    return classify_files(files).where(F.col("reader") == reader)


def load_records(files: DataFrame, name_form: Callable[[str], str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of all files that load, and the status of every file; decoded once."""
    decoded = cut_lineage(decode_records(files, name_form))
    return (decoded.where("row_number IS NOT NULL").drop("status", "reason", "content_hash"),
            decoded.where("row_number IS NULL").select(*STATUS_COLUMNS))


def _report_problems(status: DataFrame, name: str) -> None:
    write_findings(status.where(F.col("status") != LOADED), f"{name}_problems", "files were skipped or failed")


def list_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report file's folder, file name and reader chosen by extension."""
    return _list_files(read_table(spark, tables_dir, "report_files"))


def file_status(files: DataFrame) -> DataFrame:
    """Per file: reader, status (loaded, skipped, failed), reason, sheet count
    and the first other path with identical bytes, if any."""
    status = cut_lineage(decode_records(with_readers(files)).where("row_number IS NULL")
                         .select(*STATUS_COLUMNS, "content_hash"))
    first = status.groupBy("content_hash").agg(F.min("path").alias("first_path"))
    return classify_files(status.join(first, "content_hash")).select(
        "path", "reader", "status", "reason", "sheet_count",
        F.when(F.col("first_path") != F.col("path"), F.col("first_path")).alias("same_bytes_as"))


def report_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which report files load, which are skipped and which fail, with a reason."""
    return file_status(stored_files(spark, tables_dir))


def csv_headers(files: DataFrame, name_form: Callable[[str], str] | None = None) -> DataFrame:
    """``(path, position, column_name)`` of every CSV file in a known encoding; only headers are parsed."""
    headers = decode_records(_of_reader(files, "csv"), name_form, last_row=1).where("row_number = 1")
    return headers.select("path", F.posexplode("names").alias("position", "column_name"))


def report_headers_snake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snake-cased header names of every decodable CSV report file."""
    return csv_headers(stored_files(spark, tables_dir), rep.snake_text)


def report_headers_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII-folded, lower-cased header names of every decodable CSV report file."""
    return csv_headers(stored_files(spark, tables_dir), rep.fold_text)


def header_rows(files: DataFrame, max_rows: int = 5) -> DataFrame:
    """Zero-based header row of each workbook that opens, among its first ``max_rows`` rows.

    A row qualifies with at least 3 filled cells, at least 2 of them text;
    the first qualifying row wins, else 0.
    """
    rows = decode_records(files, last_row=max_rows)
    filled = F.size(F.filter("cells", lambda cell: cell != ""))
    qualifying = F.when((filled >= 3) & (F.col("text_cells") >= 2), F.col("row_number") - 1)
    return (rows.groupBy("path")
            .agg(F.coalesce(F.min(qualifying), F.lit(0)).cast("int").alias("header_row"),
                 F.max("status").alias("status"))
            .where(F.col("status") == LOADED).drop("status"))


def detect_header_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row of every readable report workbook's first sheet."""
    return header_rows(_of_reader(stored_files(spark, tables_dir), "xlsx"))


def read_csv_cells(files: DataFrame) -> DataFrame:
    """Cells of loadable CSV files under their own headers, null tokens as null.

    Returns ``(path, row_number, column_name, value)`` with ``row_number`` 2
    for the first data record.
    """
    return rep.record_cells(decode_records(_of_reader(files, "csv"))).drop("position")


def read_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable CSV report file as long rows under its own header names."""
    return read_csv_cells(stored_files(spark, tables_dir))


def effective_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bound rule table: one target and rule per folded source column."""
    return rep.effective_rules(read_table(spark, tables_dir, "column_rules"))


def select_report_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained rules per report, unused targets dropped, new-field flag read."""
    return rep.select_report_rules(read_table(spark, tables_dir, "column_rules"))


def _report_unknown_rules(roles: DataFrame, name: str) -> None:
    unknown = roles.where(F.col("role") == "unknown_rule").select("column_name", "rule").distinct()
    write_findings(unknown, f"{name}_unknown_rules", "columns have an unknown rule and are dropped")


def report_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV report column as processed, ignored or dropped for an unknown rule."""
    bound = rep.effective_rules(read_table(spark, tables_dir, "column_rules"))
    roles = cut_lineage(rep.column_roles(csv_headers(stored_files(spark, tables_dir), rep.fold_text), bound))
    _report_unknown_rules(roles, "report_column_roles")
    return roles.select("path", "position", "column_name", "role", "target_name")


# --- consolidating workbooks -------------------------------------------------

def one_sheet_records(files: DataFrame, name_form: Callable[[str], str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of every valid one-sheet workbook, and the status of all workbooks.

    A workbook qualifies when its name ends in .xlsx (any case), is not an
    Office lock file, opens, and has exactly one sheet.
    """
    records, status = load_records(with_readers(_of_reader(files, "xlsx")), name_form)
    several = (F.col("status") == LOADED) & (F.col("sheet_count") != 1)
    status = status.withColumns({
        "status": F.when(several, F.lit(SKIPPED)).otherwise(F.col("status")),
        "reason": F.when(several, F.format_string("workbook has %d sheets", "sheet_count")).otherwise(F.col("reason"))})
    return records.where("sheet_count = 1"), status


def workbook_cells(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long cells of every valid one-sheet workbook, and the status of all workbooks.

    The first row is the header.  Cells are ``(source_file, row_number,
    column_name, value)``, one per non-empty cell below the header.
    """
    records, status = one_sheet_records(files)
    cells = (records.where("row_number > 1")
             .select(F.col("path").alias("source_file"), "row_number",
                     F.explode(F.arrays_zip("names", "cells")).alias("cell"))
             .select("source_file", "row_number", F.col("cell.names").alias("column_name"),
                     F.col("cell.cells").alias("value")))
    return cells.where("value != ''"), status


def consolidate_workbook_files(files: DataFrame, out_path: str) -> tuple[DataFrame | None, DataFrame]:
    """Write the combined cells of all valid workbooks to ``out_path``.

    ``out_path`` must lie outside the scanned folder, so a rerun never reads
    its own output.  Nothing is written there when no workbook qualifies.
    Skipped and failed workbooks are written to a table with their reasons.
    Returns the written table read back (or None) and the status table.
    """
    cells, status = workbook_cells(files)
    _report_problems(status, "consolidate_workbooks")
    return (None if cells.isEmpty() else write_table(cells, out_path)), status


def consolidate_workbooks(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """All valid one-sheet report workbooks as one long table with source files."""
    path = out_path or new_output_path(spark, "consolidate_workbooks")
    written, _ = consolidate_workbook_files(stored_files(spark, tables_dir), path)
    if written is None:
        return spark.createDataFrame(
            [], "source_file string, row_number bigint, column_name string, value string")
    return written


# Columns that a combined report is read back with; the written table has all.
REPORT_COLUMNS = ("mfg_model", "item_description", "qty", "unit_cost_usd", "need_by", "market", "cifa_id", "mfg_part_number",
                  "manufacturer_name", "inventory_item_status_code", "item_last_update", "itemid", "price", "effective",
                  "notes", "model", "item")
# Columns of a combined table; the cells of further ones, found in the fewest files, share a map.
MOST_COLUMNS = 2_000


def wide_records(records: DataFrame, most_columns: int = MOST_COLUMNS) -> DataFrame:
    """Records of files with different headers as one table with a column per name.

    Columns stand in the order first seen, by path and position; a record has
    nulls where its file lacks a column or the cell is empty.  Names that
    differ only in case, or equal ``source_file`` or ``row_number``, get '.1',
    '.2'.  If there are more than ``most_columns`` names, the cells of those in
    the fewest files are in the map ``other_columns``.
    """
    headers = records.groupBy("path").agg(F.any_value("names").alias("names"))
    seen = (headers.select("path", F.posexplode("names").alias("position", "name")).groupBy("name")
            .agg(F.min(F.struct("path", "position")).alias("first"), F.count(F.lit(1)).alias("files")))
    frequent = seen.orderBy(F.desc("files"), "first").limit(most_columns + 1).collect()
    others, frequent = len(frequent) > most_columns, frequent[:most_columns]
    taken, columns = {"source_file", "row_number", "other_columns"}, []
    for row in sorted(frequent, key=lambda row: row["first"]):
        name, repeat = row["name"], 0
        while name.lower() in taken:
            repeat += 1
            name = f"{row['name']}.{repeat}"
        taken.add(name.lower())
        value = F.get("cells", F.array_position("names", F.lit(row["name"])).cast("int") - 1)
        columns.append(F.nullif(value, F.lit("")).alias(name))
    if others:
        known = F.array(*[F.lit(row["name"]) for row in frequent])
        rare = F.filter(F.arrays_zip("names", "cells"), lambda cell: (cell["cells"] != "") & ~F.array_contains(known, cell["names"]))
        columns.append(F.map_from_entries(rare).alias("other_columns"))
    filled = F.exists("cells", lambda cell: F.coalesce(cell, F.lit("")) != "")
    return records.where((F.col("row_number") > 1) & filled).select(F.col("path").alias("source_file"), "row_number", *columns)


def combine_workbook_files(files: DataFrame, out_path: str, typed: bool = False) -> tuple[DataFrame | None, DataFrame]:
    """Write all valid workbooks as one wide table with snake-cased column names; see :func:`wide_records`.

    With ``typed`` every column gets the type that its values in all files
    fit; ids with leading zeros stay text.  Nothing is written when no
    workbook qualifies.  Returns the table read back (or None) and the status
    of all workbooks.
    """
    records, status = one_sheet_records(files, rep.snake_text)
    _report_problems(status, "combine_reports_by_name")
    if records.isEmpty():
        return None, status
    wide = wide_records(records.withColumn("names", rep.distinct_names("names")))
    if typed:
        wide = with_types(wide, [c for c in wide.columns if c not in ("source_file", "row_number", "other_columns")])
    return write_table(wide, out_path), status


def combine_reports_by_name(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """All valid one-sheet report workbooks as one wide table; returned with ``REPORT_COLUMNS``."""
    path = out_path or new_output_path(spark, "combine_reports_by_name")
    written, _ = combine_workbook_files(stored_files(spark, tables_dir), path)
    if written is None:
        return spark.createDataFrame([], "source_file string, row_number bigint, " + ", ".join(f"{c} string" for c in REPORT_COLUMNS))
    return written.select("source_file", "row_number", *[
        F.col(c) if c in written.columns else F.lit(None).cast("string").alias(c) for c in REPORT_COLUMNS])


# --- other file tables ---------------------------------------------------------

EXPORT_COLUMNS = ("cifa_number", "mfg_part_number", "item_description", "manufacturer_name",
                  "inventory_item_status_code")
# Headers of a rule workbook, folded, and the rule table's column for each.
RULE_HEADERS = {
    "report name": "report_name", "original column name": "original_column_name",
    "desired standard name": "desired_standard_name", "rule": "rule", "is new field?": "is_new_field",
    "derived from": "derived_from", "format rule/notes": "format_notes"}


def _first_cell(name: str) -> Column:
    """The record's value under its first column of that name; null without one."""
    return rep.null_tokens_to_null(F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1))


def load_catalog_exports(spark: SparkSession, tables_dir: str, folder: str = "exports/inbox") -> DataFrame:
    """Items of the CSV exports lying directly in ``folder``, without inactive ones.

    Each file has its own encoding and separator.  Files that don't load are
    written to a table with the reason.
    """
    exports = _of_reader(stored_files(spark, tables_dir, "catalog_exports"), "csv").where(F.col("folder") == folder)
    records, status = load_records(exports, rep.snake_text)
    _report_problems(status, "load_catalog_exports")
    return drop_inactive(records.where("row_number > 1").select(
        "path", "row_number", *[_first_cell(name).alias(name) for name in EXPORT_COLUMNS]))


def load_rule_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules of all rule workbooks as one table, each with its workbook and row.

    Workbooks that don't load are written to a table with the reason.
    """
    workbooks = stored_files(spark, tables_dir, "rule_workbooks").withColumn("reader", F.lit("xlsx"))
    records, status = load_records(workbooks, rep.fold_text)
    _report_problems(status, "load_rule_workbooks")
    filled = F.exists("cells", lambda cell: F.coalesce(cell, F.lit("")) != "")
    return records.where((F.col("row_number") > 1) & filled).select(
        "path", "row_number", *[_first_cell(header).alias(name) for header, name in RULE_HEADERS.items()])


# --- normalizing -------------------------------------------------------------

def normalize_report_folder(files: DataFrame, rules: DataFrame, out_path: str,
                            added_rules: dict[str, rep.Rule] | None = None) -> DataFrame:
    """Normalize every report file and write processed, ignored and raw outputs.

    Processed has one row per record and a column per standard name; ignored
    and raw are long cells under folded headers.  A column whose rule is
    neither built in nor among ``added_rules`` is in neither processed nor
    ignored, but listed in a table.  Each file's rows stay together, so that
    reading one file back skips the others.  Returns the status of every file,
    which is written beside them.
    """
    known = rep.EXACT_RULES | (added_rules or {})
    records, status = load_records(with_readers(files), rep.fold_text)
    bound = rep.effective_rules(rules).collect()
    headers = records.where("row_number = 1").select(F.explode("names").alias("column_name")).distinct()
    _report_unknown_rules(rep.column_roles(headers, rep.effective_rules(rules), known), "normalize_report_files")
    cells = rep.record_cells(records).withColumnRenamed("path", "source_file")
    write_table(rep.normalize_records(records.where("row_number > 1"), bound, known), f"{out_path}/processed")
    write_table(cells.where(~F.col("column_name").isin([row["source_name"] for row in bound])), f"{out_path}/ignored")
    write_table(cells, f"{out_path}/raw")
    _report_problems(status, "normalize_report_files")
    return write_table(status, f"{out_path}/status")


def normalize_report_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Normalize the report folder by the rule table; returns the per-file status."""
    path = out_path or new_output_path(spark, "normalize_report_files")
    return normalize_report_folder(stored_files(spark, tables_dir),
                                   read_table(spark, tables_dir, "column_rules"), path)


def ruled_values(files: DataFrame, rules: DataFrame, chosen: dict[str, rep.Rule]) -> DataFrame:
    """``(path, row_number, column_name, value)`` of the columns bound to the chosen rules."""
    records = decode_records(with_readers(files), rep.fold_text).where("row_number > 1")
    cells = rep.apply_rules(records, rep.effective_rules(rules).collect(), (chosen, ""))
    schema = "array<struct<column_name: string, cell: struct<position: int, value: string>>>"
    named = F.array(*[F.struct(F.lit(c), F.col(f"`{c}`")) for c in cells.columns[2:]]).cast(schema)
    return (cells.select("path", "row_number", F.inline(named)).where("cell IS NOT NULL")
            .select("path", "row_number", "column_name", "cell.value"))


def apply_added_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report columns under the rule 'odd', which is not built in: trimmed and lower-cased."""
    return ruled_values(stored_files(spark, tables_dir), read_table(spark, tables_dir, "column_rules"),
                        {"odd": lambda value: F.lower(rep.py_strip(value))})


# --- the chained (keyword) normalizer ----------------------------------------

# Steps in the order they apply; each needs all its keywords in the rule's notes.
CHAINED_STEPS: tuple[tuple[tuple[str, ...], rep.Rule], ...] = (
    (("text",), text.format_text),
    (("short date",), dates.format_short_date),
    (("whole number",), lambda value: numbers.coerce_whole_number(value).cast("string")),
    (("pad", "9"), numbers.pad_text_id),
    (("alnum",), text.keep_alnum),
    (("lowercase",), text.lowercase),
)


def report_of_files(headers: DataFrame, chained: DataFrame) -> DataFrame:
    """``(path, report_key)``: the report whose source columns the file's
    header matches most often (case and surrounding spaces ignored)."""
    src = (chained.where(~F.col("is_new") & F.col("original_column_name").isNotNull())
           .select("report_key", F.lower(rep.py_strip(F.col("original_column_name"))).alias("key"))
           .distinct())
    hits = (headers.select("path", F.lower(rep.py_strip(F.col("column_name"))).alias("key"))
            .join(broadcast_if_small(src), "key")
            .groupBy("path", "report_key").agg(F.count(F.lit(1)).alias("hits")))
    best = F.max_by("report_key", F.struct("hits", "report_key"))
    return hits.groupBy("path").agg(best.alias("report_key"))


def chained_columns(records: DataFrame, rules: list[Row], headers: list[str]) -> DataFrame:
    """One report's records under its chained rules, with ``source_file`` and ``row_number``.

    Rules bind, in rule order, to the first header equal to their source
    ignoring case, and apply every step whose keywords their notes hold.  A
    ``modelno`` or ``mfgname`` target is preceded by its raw column; a new
    ``index`` field joins the alphanumeric, lower-cased item id and the padded
    CIFA id with '|'.  The other columns follow as they are.  A raw column
    whose name equals a target's but for case is called ``<name>_raw``; one
    with exactly a target's name gives way to it.
    """
    spelled: dict[str, str] = {}
    for header in headers:
        spelled.setdefault(header.lower(), header)

    def cell(key: str) -> Column:
        return rep.null_tokens_to_null(F.get("cells", F.array_position("keys", F.lit(key)).cast("int") - 1))

    targets = {rule["desired_standard_name"].strip().lower(): rule["desired_standard_name"].strip() for rule in rules
               if rule["is_new"] or (rule["original_column_name"] or "").strip().lower() in spelled}
    values: dict[str, Column] = {}
    notes: dict[str, str] = {}

    def add_raw(key: str) -> None:
        name = spelled[key]
        if targets.get(key) != name:
            values.setdefault(f"{name}_raw" if key in targets else name, cell(key))

    for rule in rules:
        key, target = (rule["original_column_name"] or "").strip().lower(), rule["desired_standard_name"].strip()
        if rule["is_new"]:
            if target.lower() == "index":
                values[target] = F.concat(text.lowercase(text.keep_alnum(cell("itemid"))), F.lit("|"),
                                          numbers.pad_text_id(cell("cifa id")))
        elif key in spelled:
            if target.lower() in ("modelno", "mfgname"):
                add_raw(key)
            target = targets[target.lower()]
            values[target] = F.coalesce(cell(key), values[target]) if target in values else cell(key)
            notes[target] = (rule["format_notes"] or "").strip().lower()
    for key in spelled:
        add_raw(key)

    out = (records.withColumn("keys", F.transform("names", F.lower))
           .select(F.col("path").alias("source_file"), "row_number",
                   *[value.alias(f"c{i}") for i, value in enumerate(values.values())]))
    for keywords, step in CHAINED_STEPS:
        out = out.withColumns({f"c{i}": step(F.col(f"c{i}")) for i, name in enumerate(values)
                               if name in notes and all(word in notes[name] for word in keywords)})
    return out.toDF("source_file", "row_number", *values)


def normalize_named_files(files: DataFrame, rules: DataFrame, report_name: str, out_path: str) -> DataFrame:
    """Normalize the files of one report by its chained rules; one CSV folder per file.

    A file belongs to the report whose source columns its header matches
    best.  Each file is written as CSV under ``out_path`` in a
    ``source_file=...`` folder (see :func:`chained_columns`).  Returns the
    written rows read back.
    """
    records, status = load_records(with_readers(files), str.strip)
    _report_problems(status, "normalize_named_report")
    headers = records.where("row_number = 1").select("path", F.posexplode("names").alias("position", "column_name"))
    chained = rep.select_report_rules(rules)
    mine = report_of_files(headers, chained).where(F.col("report_key") == report_name.lower()).select("path")
    names = (headers.join(mine, "path", "left_semi").groupBy("column_name").agg(F.min("position").alias("position"))
             .orderBy("position", "column_name").collect())
    own_rules = chained.where(F.col("report_key") == report_name.lower()).orderBy("rule_id").collect()
    out = chained_columns(records.where("row_number > 1").join(mine, "path", "left_semi"), own_rules,
                          [row["column_name"] for row in names])
    (out.sortWithinPartitions("source_file", "row_number")
     .write.mode("errorifexists").partitionBy("source_file")
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_path))
    return (files.sparkSession.read.option("header", True).option("escape", '"').option("multiLine", True)
            .csv(out_path))


def normalize_named_report(spark: SparkSession, tables_dir: str, report_name: str = "DCA Upload",
                           out_path: str | None = None) -> DataFrame:
    """The chained normalizer over one named report's files, written as CSV."""
    path = out_path or new_output_path(spark, "normalize_named_report")
    return normalize_named_files(stored_files(spark, tables_dir),
                                 read_table(spark, tables_dir, "column_rules"), report_name, path)


# --- reference SQL (DuckDB), each stating one job's result ---------------------

LIST_REPORT_FILES_SQL = (
    "SELECT path, CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END "
    "AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name, CASE lower(regexp_extract("
    "regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1)) WHEN '.csv' THEN 'csv' WHEN '.xlsx' THEN 'xlsx' "
    "ELSE 'unsupported' END AS reader FROM report_files")
_PY_STRIP = "regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x1c-\\x1f\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x1c-\\x1f\\x{85}\\p{Z}]+$', '', 'g')"
SELECT_REPORT_RULES_SQL = (
    "SELECT rule_id, lower(report_name) AS report_key, original_column_name, desired_standard_name, "
    "coalesce(lower(" + _PY_STRIP.replace("{x}", "is_new_field") + ") = 'yes', false) AS is_new, derived_from, "
    "format_notes FROM column_rules WHERE lower(desired_standard_name) IS DISTINCT FROM 'not used'")

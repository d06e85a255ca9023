"""Report headers, rule tables and rule application on decoded records.

A record holds its cells and the names of their columns as arrays.  Rules bind
to folded column names, and all columns of all files are normalized in one
projection over the records.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions import dates, numbers, text
from ..session import broadcast_if_small
from ..sources.decode import unique_names

# Null tokens of the common spreadsheet readers: a cell equal to one of these
# (or empty) reads as missing.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")

Rule = Callable[[Column], Column]
# Rules of the exact normalizer: each turns a text value into text.
EXACT_RULES: dict[str, Rule] = {
    "text": text.format_text,
    "short date": dates.format_short_date,
    "whole number": lambda value: numbers.parse_whole_number(value).cast("string"),
    "pad9": numbers.pad_numeric_id,
    "tono": numbers.strip_float_suffix,
    "price": lambda value: numbers.parse_price(value).cast("decimal(38,2)").cast("string"),
    "modelno": lambda value: value,
    "mfgname": lambda value: value,
}
# Rules that keep the raw value under the target and add a cleaned companion.
COMPANION_RULES: dict[str, Rule] = {"modelno": text.model_key, "mfgname": text.manufacturer_key}
COMPANION_SUFFIX = "_Clean"
# Python's str.strip whitespace: Unicode white space and the ASCII separators.
_PY_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def fold_text(name: str | None) -> str | None:
    """The folded form of one name: NFKD, ASCII only, stripped, lower-cased."""
    if name is None:
        return None
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii").strip().lower()


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFKD-decompose, drop non-ASCII, strip, lower: the name rules bind to."""
    return names.map(fold_text, na_action="ignore")


def py_strip(c: Column) -> Column:
    """Strip surrounding whitespace as Python's ``str.strip`` does."""
    return F.regexp_replace(c, _PY_EDGE_SPACE, "")


def snake_text(name: str) -> str:
    """The name stripped, lower-cased, with '_' for spaces and without parentheses."""
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


@F.pandas_udf(ArrayType(StringType()))
def distinct_names(headers: pd.Series) -> pd.Series:
    """Each header with '.1', '.2' added to names that equal an earlier one of theirs."""
    return headers.map(lambda names: unique_names(list(names)))


def null_tokens_to_null(c: Column) -> Column:
    """The value, or null when it is one of the spreadsheet null tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def effective_rules(rules: DataFrame) -> DataFrame:
    """One rule per folded source column; the highest ``rule_id`` wins.

    ``rule`` is lower-cased but not trimmed, so a padded rule name binds to
    no rule function.  Returns ``(source_name, target_name, rule, rule_id)``.
    """
    latest = F.max_by(F.struct(F.col("desired_standard_name").alias("target_name"),
                               F.lower("rule").alias("rule"), "rule_id"), "rule_id")
    return (rules.where(F.col("original_column_name").isNotNull())
            .groupBy(fold_name("original_column_name").alias("source_name"))
            .agg(latest.alias("r"))
            .select("source_name", "r.target_name", "r.rule", "r.rule_id"))


def select_report_rules(rules: DataFrame) -> DataFrame:
    """Chained rules: targets named 'not used' (any case) dropped, flags read.

    ``report_key`` is the lower-cased report name; ``is_new`` is true when
    the new-field flag, stripped and lower-cased, is 'yes'.
    """
    keep = ~F.lower("desired_standard_name").eqNullSafe(F.lit("not used"))
    return rules.where(keep).select(
        "rule_id", F.lower("report_name").alias("report_key"), "original_column_name",
        "desired_standard_name",
        (F.lower(py_strip(F.col("is_new_field"))) == "yes").alias("is_new"),
        "derived_from", "format_notes")


def record_cells(records: DataFrame) -> DataFrame:
    """``(path, row_number, position, column_name, value)`` of every cell below
    the header; null tokens and cells that a record lacks are null."""
    pairs = F.posexplode(F.arrays_zip("names", "cells")).alias("position", "cell")
    return (records.where("row_number > 1").select("path", "row_number", pairs)
            .select("path", "row_number", "position", F.col("cell.names").alias("column_name"),
                    null_tokens_to_null(F.col("cell.cells")).alias("value")))


def apply_rules(records: DataFrame, bound: Iterable[Row], *rule_sets: tuple[dict[str, Rule], str]) -> DataFrame:
    """``path, row_number`` and a column ``(position, value)`` for each target.

    ``bound`` holds rows of :func:`effective_rules`.  Each rule set comes with
    a suffix for its targets.  A value is null where the file has no column
    for the target; of several such columns the later one counts.
    """
    bound = list(bound)
    sources = sorted({row["source_name"] for row in bound if any(row["rule"] in rules for rules, _ in rule_sets)})
    cells, targets = [], {}
    for i, source in enumerate(sources):
        from_end = F.array_position(F.reverse("names"), F.lit(source)).cast("int")
        value = F.get("cells", F.size("cells") - from_end)
        cells += [F.nullif(-from_end, F.lit(0)).alias(f"position{i}"), null_tokens_to_null(value).alias(f"value{i}")]
    for rules, suffix in rule_sets:
        for row in bound:
            if row["rule"] in rules:
                i = sources.index(row["source_name"])
                position = F.col(f"position{i}")
                ruled = F.struct(position.alias("position"), rules[row["rule"]](F.col(f"value{i}")).alias("value"))
                targets.setdefault(row["target_name"] + suffix, []).append(F.when(position.isNotNull(), ruled))
    last = [(F.greatest(*found) if len(found) > 1 else found[0]).alias(target) for target, found in targets.items()]
    # Cells are taken out first: rules use their value many times.
    return records.select("path", "row_number", *cells).select("path", "row_number", *last)


def normalize_records(records: DataFrame, bound: list[Row], rules: dict[str, Rule] = EXACT_RULES) -> DataFrame:
    """``source_file, row_number`` and the normalized columns of each record.

    Besides the targets these are ``<target>_Clean`` for part numbers and
    makers, and ``INDEX`` for files with both a ``modelno`` and a ``pad9``
    column: the cleaned part number, a line break and the padded id.
    Targets that differ only in case get '.1', '.2', as Spark ignores case.
    """
    named, taken = [], {"source_file", "row_number", "index"}
    for row in sorted(bound, key=lambda row: row["target_name"]):
        name, repeat = row["target_name"], 0
        same = next((other["target_name"] for other in named if other["stored_name"] == name), None)
        while same is None and name.lower() in taken:
            repeat += 1
            name = f"{row['target_name']}.{repeat}"
        taken.add((same or name).lower())
        named.append(Row(stored_name=row["target_name"], target_name=same or name,
                         source_name=row["source_name"], rule=row["rule"]))
    keys = [row.asDict() | {"target_name": f"__{row['rule']}"} for row in named if row["rule"] in ("modelno", "pad9")]
    cells = apply_rules(records, named + keys, (rules, ""), (COMPANION_RULES, COMPANION_SUFFIX))
    index = (F.concat(F.col(f"__modelno{COMPANION_SUFFIX}.value"), F.lit("\n"), F.col("__pad9.value"))
             if len({row["rule"] for row in keys}) == 2 else F.lit(None).cast("string"))
    return cells.select(F.col("path").alias("source_file"), "row_number", index.alias("INDEX"),
                        *[F.col(f"`{c}`.value").alias(c) for c in cells.columns[2:] if not c.startswith("__")])


def column_roles(columns: DataFrame, bound: DataFrame, known: Iterable[str] = EXACT_RULES) -> DataFrame:
    """Role of each folded column under the bound rules.

    ``columns`` has ``column_name`` (folded); ``bound`` is
    :func:`effective_rules`.  role is 'processed' for one of the ``known`` rules,
    'unknown_rule' for another or null rule, 'ignored' without a rule.  The
    rule table is broadcast when its counted size allows.
    """
    b = broadcast_if_small(bound.select(F.col("source_name").alias("__src"), "target_name", "rule"))
    joined = columns.join(b, columns["column_name"] == b["__src"], "left")
    role = (F.when(F.col("__src").isNull(), F.lit("ignored"))
            .when(F.col("rule").isin(*known), F.lit("processed"))
            .otherwise(F.lit("unknown_rule")))
    return (joined.withColumn("role", role)
            .withColumn("target_name", F.when(F.col("__src").isNotNull(), F.col("target_name")))
            .drop("__src"))


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column: stripped, lower-cased, spaces to '_', parentheses removed."""
    return df.toDF(*[snake_text(c) for c in df.columns])


def fold_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its folded form (NFKD, ASCII only, stripped, lower)."""
    return df.toDF(*[fold_text(c) for c in df.columns])

"""Helpers shared by the corpus operators: written intermediate tables and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.session import new_output_path
from partsmith.sinks.tables import write_table


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The written table survives lost executors, cuts the lineage, and has a
    known size, so that the planner itself decides whether a join may
    broadcast it.
    """
    return write_table(df, new_output_path(df.sparkSession, name))


def whole_text(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_place(docs: DataFrame) -> list[Column]:
    """``_file, _row``: where each row of a table read from Parquet files is stored."""
    place = docs.metadataColumn("_metadata")
    return [place["file_path"].alias("_file"), place["row_index"].alias("_row")]


def drop_rows(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows stored at a ``_file, _row`` of ``dropped``; ids may be null or repeated."""
    rows = materialize(dropped.select("_file", "_row").distinct(), name)
    place = docs.metadataColumn("_metadata")
    return docs.join(rows, (place["file_path"] == rows["_file"]) & (place["row_index"] == rows["_row"]), "left_anti")

"""Demand uploads: files that arrive over time, are corrected and withdrawn.

Every upload is decoded once and its records are appended to a log, together
with a row that says whether the file loaded.  The current table is read from
the log: of each file, the records of its latest version.  So no record is
ever changed in place, and a stop at any point leaves a table that is right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rep
from ..operators.value_types import merged_type
from ..session import new_output_path
from ..sinks.tables import write_findings
from ..sources.decode import FAILED, LOADED, decode_records
from ..sources.files import folder_of
from .reports import stored_files

UPLOAD_SCHEMA = "upload_id bigint, path string, content binary, modified_at timestamp"
# Columns of the current table, as snake-cased header names.
DEMAND_COLUMNS = ("mfg_model", "market", "site_code", "qty", "unit_cost_usd", "need_by", "urgent")
WITHDRAWN = "withdrawn"


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Records and status of uploads, each with its ``path``, ``upload_id`` and ``modified_at``.

    ``uploads`` is a table or stream of ``UPLOAD_SCHEMA``.  An upload without
    content withdraws its file.
    """
    version = F.concat_ws("/", F.unix_micros("modified_at"), "upload_id", "path")
    files = uploads.select(version.alias("path"), "content",
                           F.when(F.col("content").isNull(), F.lit(WITHDRAWN)).otherwise(F.lit("csv")).alias("reader"))
    part = F.split("path", "/", 3)
    return decode_records(files, rep.snake_text).withColumns({
        "path": part[2], "upload_id": part[1].cast("bigint"), "modified_at": F.timestamp_micros(part[0].cast("bigint"))})


def current_records(log: DataFrame) -> DataFrame:
    """The records below the header of each file's current version.

    That is the version saved last, then the one uploaded last, among those
    that loaded or withdrew the file.
    """
    versions = log.where("row_number IS NULL").where((F.col("status") == LOADED) | (F.col("reason") == WITHDRAWN))
    latest = versions.groupBy("path").agg(F.max(F.struct("modified_at", "upload_id", "status")).alias("latest"))
    current = latest.where(F.col("latest.status") == LOADED).select("path", "latest.upload_id")
    return log.where("row_number > 1").join(current, ["path", "upload_id"], "left_semi")


def follow_uploads(uploads: DataFrame, log_path: str, checkpoint_path: str) -> DataFrame:
    """Decode everything that has arrived on a stream of uploads since the last call; returns the log.

    The stream's checkpoint remembers what was decoded and the log names its
    finished files, so a call after a stop neither loses nor repeats uploads.
    """
    decoded = decode_uploads(uploads)
    query = (decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(log_path))
    query.awaitTermination()
    return uploads.sparkSession.read.schema(decoded.schema).parquet(log_path)


def changed_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """``files`` whose bytes differ from those of their last version in the log.

    For folders that are scanned again as a whole: only new and changed files
    need decoding.
    """
    known = (log.where("row_number IS NULL").groupBy("path")
             .agg(F.max_by("content_hash", F.struct("modified_at", "upload_id")).alias("known_hash")))
    same = (files["path"] == known["path"]) & (F.sha2("content", 256) == known["known_hash"])
    return files.join(known, same, "left_anti")


def demand_table(log: DataFrame) -> DataFrame:
    """``path, row_number, upload_id`` and the demand columns of all current records."""
    def first_cell(name: str) -> Column:
        return rep.null_tokens_to_null(F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1))

    return current_records(log).select("path", "row_number", "upload_id", *[first_cell(c).alias(c) for c in DEMAND_COLUMNS])


def current_demand_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand table after all uploads, read as a stream; uploads that don't load are listed with the reason."""
    # As a pattern, the path may be one file as well as a folder of files.
    uploads = spark.readStream.schema(UPLOAD_SCHEMA).parquet(f"{tables_dir}/demand_uploads[.]parquet")
    base = new_output_path(spark, "current_demand_uploads")
    log = follow_uploads(uploads, f"{base}/log", f"{base}/checkpoint")
    write_findings(log.where(F.col("status") == FAILED).select("path", "upload_id", "reason"),
                   "current_demand_uploads_problems", "uploads didn't load")
    return demand_table(log)


def column_types(files: DataFrame) -> DataFrame:
    """``folder, column_name, data_type, value_count`` over all CSV files of each folder.

    The type is the first of ``BOOLEAN``, ``BIGINT`` and ``DOUBLE`` that all
    values fit, else ``STRING``; see :mod:`partsmith.operators.value_types`.
    """
    records = decode_records(files.withColumn("reader", F.lit("csv")), rep.snake_text).where("row_number IS NOT NULL")
    cells = records.select(folder_of(F.col("path")).alias("folder"), "row_number", F.explode(F.arrays_zip("names", "cells")).alias("cell"))
    values = cells.select("folder", F.col("cell.names").alias("column_name"),
                          F.when(F.col("row_number") > 1, rep.null_tokens_to_null(F.col("cell.cells"))).alias("value"))
    return values.groupBy("folder", "column_name").agg(merged_type(F.col("value")).alias("data_type"),
                                                       F.count("value").alias("value_count"))


def infer_upload_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type of every column over all demand uploads of a folder, old versions included."""
    return column_types(stored_files(spark, tables_dir, "demand_uploads").where("content IS NOT NULL"))

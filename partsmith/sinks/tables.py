"""Table writers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ..session import new_output_path

_log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet dataset at ``path`` and return it read back.

    The default mode refuses to overwrite, so a job never clobbers an earlier
    run's output.  Reading back gives later steps a short lineage.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_findings(findings: DataFrame, name: str, what: str) -> DataFrame:
    """Write rows that someone should look at to a table of their own, and log
    their number and the table's path.  Returns the table read back."""
    path = new_output_path(findings.sparkSession, name)
    written = write_table(findings, path)
    count = written.count()
    if count:
        _log.warning("%d %s; listed in %s", count, what, path)
    return written

"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "partsmith.output.dir"


def build_session(master: str | None = None, app_name: str = "partsmith",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    ANSI mode stays on; every parse in the library uses ``try_`` forms.
    AQE is enabled so shuffle partition counts and skewed joins adapt at run
    time.  When no checkpoint folder is configured and the master is local, a
    fresh folder under the system temporary directory is used; on a cluster the
    caller must name a shared folder in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        # In local mode the driver JVM runs every task, so this is the heap.
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if unset.

    The setting is read from ``spark.checkpoint.dir`` first.  Only a local
    session without any setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="partsmith-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``partsmith.output.dir`` wins when set; otherwise a ``partsmith-output``
    folder beside the checkpoints, which is shared storage on a cluster.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark).rstrip("/")
    return ckpt.rsplit("/", 1)[0] + "/partsmith-output" if "/" in ckpt else ckpt + "-output"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder (reliable, survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def large(df: DataFrame) -> DataFrame:
    """``df`` marked to be joined by sorting, never by broadcast.

    For tables that grow with the input.  The planner estimates their size from
    the compressed files and does not know how many rows a step adds, so it may
    send gigabytes through the driver.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is taken first, so only a table of proven size is broadcast;
    a larger one is left to the planner, which shuffles it.
    """
    from pyspark.sql import functions as F
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

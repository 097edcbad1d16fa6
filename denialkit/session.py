"""Session construction and the shared working folder."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders this process created under the checkpoint folder, per application,
# so that release_work_dirs removes those and nothing else.
_OWN_DIRS: dict[str, list[str]] = {}
_OWN_LOCK = threading.Lock()

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and runtime broadcast conversion, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "denialkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the directory already set
    on the context).  When neither is set, a single-machine (``local``) session
    registers a folder under its SQL warehouse; any other session must name a
    folder on shared storage, because a machine-local folder would not survive
    the loss of the executors that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage "
                               "(HDFS, object store) for the derived tables of the jobs")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_denialkit_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder.

    The name is recorded, so ``release_work_dirs`` can remove it later.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    with _OWN_LOCK:
        _OWN_DIRS.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def record_own_dir(spark: SparkSession, path: str) -> None:
    """Record a folder that this application made outside the checkpoint folder."""
    with _OWN_LOCK:
        _OWN_DIRS.setdefault(spark.sparkContext.applicationId, []).append(path)


def delete_own_dir(spark: SparkSession, path: str) -> bool:
    """Delete one folder that ``new_work_dir`` or ``record_own_dir`` recorded.

    Refuses any other path, so a path from an argument, a setting or the data
    is never removed.  Returns whether something was deleted.
    """
    app = spark.sparkContext.applicationId
    with _OWN_LOCK:
        own = _OWN_DIRS.get(app, [])
        if path not in own:
            raise ValueError(f"{path} was not created by this application")
        own.remove(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.delete(hpath, True))


def release_work_dirs(spark: SparkSession) -> list[str]:
    """Remove every folder this application created under the checkpoint folder
    (derived tables, staging tables, default output folders).

    Call it once the results of the jobs have been consumed: a returned
    DataFrame may still read from these folders.  Returns the removed paths.
    """
    with _OWN_LOCK:
        paths = list(_OWN_DIRS.get(spark.sparkContext.applicationId, []))
    return [p for p in paths if delete_own_dir(spark, p)]


def cut_lineage(df, label: str = "stage"):
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and
    return it read back.

    Used where several passes reuse one derived table.  The table survives the
    loss of any executor (unlike cached or locally checkpointed data), is
    computed once (an RDD checkpoint computes its input twice unless cached),
    and gives the planner real sizes for the later joins.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df, label: str = "stage"):
    """``df`` stored and read back as by ``cut_lineage``, for the length of a ``with`` block.

    For large tables that only serve a next stored one.  What reads the table must have been
    computed when the block ends, since its folder is deleted then.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete_own_dir(spark, path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no DataFrame uses any more.

    It only does so once the driver's JVM has collected their handles, which can take until
    its memory fills; meanwhile the files of finished steps add up on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()

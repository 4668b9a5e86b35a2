"""Session helpers: the shared work folder and default settings.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never overridden. Only a local session without that
setting (tests, a laptop) gets a fresh private folder, created once per
application.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_LOCAL_DIRS: dict[str, str] = {}


def _configured_dir(spark: SparkSession) -> str | None:
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value.rstrip("/")
    try:
        runtime_value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        runtime_value = None
    if runtime_value:
        return runtime_value.rstrip("/")
    return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local,
    a private folder is created once per application and registered as the
    checkpoint directory. On a cluster without the setting this raises,
    because a machine-local folder would not be visible to executors.
    """
    configured = _configured_dir(spark)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured + "/rdd")
        return configured
    with _LOCK:
        app = sc.applicationId
        if app not in _LOCAL_DIRS:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="tabclass-")
            sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[app], "rdd"))
        return _LOCAL_DIRS[app]


def table_path(spark: SparkSession, name: str) -> str:
    """Path of a table this library writes, under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def input_table_path(spark: SparkSession, name: str, folder: str) -> str:
    """Path of a table written from the tables in ``folder``.

    The name carries a tag of the input folder, so jobs on different inputs
    sharing one checkpoint folder never overwrite each other's output.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return table_path(spark, f"{name}-{tag}")


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """Path of a streaming query's checkpoint, under the shared folder."""
    return f"{shared_dir(spark)}/streams/{name}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times and recomputing it would be
    expensive or non-deterministic; it survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Give a frame that will be cached and read many times at least one
    partition per core.

    Iterative trainers pass over the same rows dozens of times; a small input
    file read as one partition would run every pass in a single task. Frames
    that already have enough partitions -- any large input -- are returned
    unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

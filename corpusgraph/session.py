"""Session-level helpers: where iterative state and job output may live.

Jobs that cut lineage or keep restartable state write to the shared folder the
cluster names as its checkpoint directory (``spark.checkpoint.dir``). The folder
is read from the session; it is only set here when the session has none, which
is the case in local test sessions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_corpusgraph_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if it is unset.

    Order of preference: the SparkContext's checkpoint directory, the
    ``spark.checkpoint.dir`` setting, then a folder below the SQL warehouse
    directory (a shared file system on a cluster, never a machine-local temp dir).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run's output, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, name: str) -> str:
    """The folder in which every run of the job ``name`` finds the state of earlier ones."""
    return f"{checkpoint_root(spark).rstrip('/').rpartition('/')[0]}/state/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, the unit for sizing splits."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

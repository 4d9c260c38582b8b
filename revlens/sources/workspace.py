"""Where jobs write their tables and checkpoints.

Everything is placed under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is shared storage that every
executor can reach. When a session has none (a laptop or a test), the
session's warehouse directory is used and registered as the checkpoint
directory, so ``DataFrame.checkpoint`` works too. On a cluster the setting is
required, as other machines would not see a local folder.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering a default when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


#: Folders that ``run_folder`` has named in this process.
_named: set[str] = set()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` inside the workspace."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    folder = f"{workspace_root(spark).rstrip('/')}/revlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
    _named.add(folder)
    return folder


def delete_made(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``run_folder`` named in this process; any other is refused."""
    if folder not in _named:
        raise ValueError(f"{folder} was not made by this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _named.discard(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

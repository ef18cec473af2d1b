"""Spark session settings and shared storage locations.

Jobs that persist intermediate tables, models or reports write them under a
*work root*.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir`` (read from the running session), so that every
executor can see it and lineage can be cut with ``DataFrame.checkpoint``.  A
private folder is created only when the session names none, which is the
situation in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the library relies on: UTC for all date arithmetic, ANSI SQL so a
# bad cast fails instead of silently producing NULL, and adaptive execution
# for runtime re-planning (partition coalescing, skew splits, broadcast
# conversion by measured size).  Streams keep their state on disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "basalt", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a private one if unset.

    The folder named by ``spark.checkpoint.dir`` (or set earlier with
    ``setCheckpointDir``) wins.  Where neither exists a local session gets a
    fresh folder for the rest of its time; on a cluster, whose machines would
    not see such a folder, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    local = tempfile.mkdtemp(prefix="basalt-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables, models and reports."""
    configured = spark.conf.get("spark.basalt.work.dir", None)
    if configured:
        return configured
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "basalt-work")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of every query run inside as soon as it ends.

    Jobs of many steps that store each step would otherwise fill the executors'
    disks with files nobody reads again.  A query that is run a second time
    computes its shuffles anew.
    """
    before = spark.conf.get(_RELEASE)
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE, before)

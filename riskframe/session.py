"""Session helpers: building a session and finding the shared working folder.

Stored tables, checkpoints of streaming queries and saved models live under
one shared folder. On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir`` (a distributed file system path every executor can
reach). Only when the session has no checkpoint folder at all, as in a local
test run, a fresh folder is created under the system temporary directory and
registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "riskframe") -> SparkSession:
    """Local session with the settings the jobs assume (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured value is used as it is, so a rerun of a job finds what an
    earlier run stored. A folder set with ``SparkContext.setCheckpointDir``
    counts too (Spark adds a per-application subfolder; its parent is used).
    When neither exists, a new local folder is made once per application, but
    only if driver and executors are one process.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        local = tempfile.mkdtemp(prefix="riskframe-")
        sc.setCheckpointDir(local)
        _LOCAL_DIRS[app] = local
    return _LOCAL_DIRS[app]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_dir(spark, "tables", key)``."""
    return "/".join([shared_dir(spark), *parts])


def source_key(root: str) -> str:
    """Short stable name for a source folder, so stored tables of two inputs never mix."""
    full = root.rstrip("/") if ":/" in root else os.path.abspath(root)
    return hashlib.md5(full.encode("utf-8")).hexdigest()[:12]

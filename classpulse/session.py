"""Session settings and the shared working folder.

Jobs that write tables or keep streaming progress do so under a shared
folder: the session's ``spark.checkpoint.dir`` (on a cluster this names
storage every executor can reach). Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "classpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with this library's settings (UTC, adaptive execution, dynamic partition overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a local one only when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        ckpt = spark.sparkContext.getCheckpointDir()
        path = os.path.dirname(ckpt) if ckpt else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="classpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables this library writes."""
    base = shared_dir(spark)
    return "/".join([base.rstrip("/"), "classpulse", *parts])


def tables_path(spark: SparkSession, root: str, name: str) -> str:
    """Default location of a table this library maintains for the data under
    ``root``: one folder per source root, so tables derived from different
    roots never mix."""
    key = hashlib.sha1((root if ":/" in root else os.path.abspath(root)).encode()).hexdigest()[:12]
    return work_path(spark, "tables", key, name)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder (one per run)."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")

"""A SparkSession set up for the ingest jobs, and the shared scratch folder.

Jobs that write (the destination table, error files, stream checkpoints)
put their working files under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``; that folder is read from the session and only set
here when it is missing (as in local runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.  Local sessions that name none
    get a new one; on a cluster that would be a folder only one machine sees."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="quayside-checkpoints-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if is_local(spark) and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

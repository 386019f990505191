"""Session helpers: a tuned SparkSession and a shared work folder for outputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "textloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; if it is unset
    there, an error is raised, because executors would write to their own
    disks.  In a local session a fresh local folder is created and
    registered instead, so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder (master is {master})")
        root = tempfile.mkdtemp(prefix="textloom-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "textloom", name, uuid.uuid4().hex)

"""Spark session settings and the shared work folder.

Jobs that write tables (exports, intake, streams) put them under a folder
that every executor can reach: the one named by ``spark.checkpoint.dir``.
Only a single-machine session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "riskloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for the reports: AQE on, UI off, UTC clock.

    Pass ``master=None`` under ``spark-submit`` so the cluster's master is used,
    and ``shuffle_partitions=None`` to keep the cluster's own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and Spark runs on this machine alone, a new local folder is
    made and registered.  On a cluster a missing setting is an error: other
    machines could not read what is written to a local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="riskloom-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the shared folder; the first write creates it."""
    return f"{shared_dir(spark)}/riskloom/{job}/{uuid.uuid4().hex}"

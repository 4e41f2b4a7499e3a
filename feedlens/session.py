"""Spark session settings the feed jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every feedlens session needs.  Time arithmetic is done in UTC so a
# 24-hour window is always 24 hours long; JSON objects with a repeated key are
# accepted (the last value wins) as standard JSON parsers do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for the jobs: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime, and splits skewed partitions.
# The state of streams is kept on disk instead of in the executors' heaps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the feed's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime settings the feed's expressions depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs may write intermediate tables under.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh temporary folder of
    its own, so that single-machine runs and tests work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="feedlens-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")

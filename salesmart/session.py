"""Spark session defaults for the reports, and the shared folder used for written state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the reports rely on. Adaptive execution re-plans joins from measured sizes
# (a lookup that turns out small is broadcast, a skewed customer or product key is split)
# and coalesces the small shuffle partitions of the daily run.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "salesmart", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Written reports, landed tables and stream checkpoints default to sub-folders of it, so
    they survive the loss of any executor. A session in local mode without such a setting
    gets a fresh folder on this machine (the only machine of that session); any other
    session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no shared folder configured: set spark.checkpoint.dir or pass explicit paths")
        root = tempfile.mkdtemp(prefix="salesmart-state-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")

"""Session settings and the shared work folder for checkpoints and state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on. Adaptive execution re-plans
# joins at run time (broadcast only when the measured side is small) and
# splits skewed partitions of joins, which matters because one picture, such
# as a host's error page, can account for a large share of all ledger rows;
# the split is forced even where it costs an extra shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "true",
    "spark.speculation": "false",
}


def build_session(master: str | None = None, app_name: str = "imprint", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and intermediate tables live there so that
    every executor can read them after a restart. The setting must exist; this
    library never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

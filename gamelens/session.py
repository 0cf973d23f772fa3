"""Session settings the jobs rely on, and where jobs put intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Month boundaries and timestamp rendering are defined in UTC.
_UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    for key, value in _UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting must point at shared storage. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="gamelens-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/gamelens/{label}-{uuid.uuid4().hex[:12]}"

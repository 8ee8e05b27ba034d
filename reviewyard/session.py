"""Session settings the pipeline relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results: JSON with a repeated key keeps its last
# value, and dates and days are taken in UTC.
_RESULT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only change the physical plan.
_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Raw records are written once and typed once, so splitting their keys into columns costs more than it saves.
    "spark.sql.variant.inferShreddingSchema": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job of the package expects."""
    for key, value in {**_PLAN_SETTINGS, **_RESULT_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if directory:
        return directory
    found = spark.sparkContext.getCheckpointDir()
    return found or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, ledgers and stream checkpoints of one run.

    The cluster names its shared folder in ``spark.checkpoint.dir``; every
    run gets a fresh sub-folder there. Only a local session without that
    setting gets a private folder under the system temp directory.
    """
    base = _checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/reviewyard-" + uuid.uuid4().hex[:12]


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path

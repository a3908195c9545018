"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All times in the feeds are wall-clock values without a zone. Spark's
    timestamp arithmetic on ``timestamp_ntz`` still consults the session zone
    (a value inside a daylight-saving gap would shift), so every job runs in
    UTC, where that arithmetic is exact.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder that jobs write their tables and checkpoints to.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a private temporary folder, so that tests and
    notebooks run without configuration; a cluster session without it fails,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtrail-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/airtrail/{job}-{uuid.uuid4().hex[:12]}"

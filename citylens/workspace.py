"""Where jobs put the tables they write.

A cluster names one shared folder in ``spark.checkpoint.dir``; every table a job writes,
and every checkpoint that cuts lineage in an iterative job, lives beneath it.  Only a
single-machine session (``local`` master) without that setting gets a private temporary
folder, which is how tests run.  A multi-machine session without it is refused, because
a machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_ROOT_NAME = "citylens"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; also makes sure ``checkpoint()`` can be used."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; name a folder on shared storage for this cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citylens-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', which also works for hdfs:// and s3a:// roots."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{str(part).strip('/')}"
    return out


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for one job, beneath the shared root."""
    return join_path(shared_root(spark), _ROOT_NAME, job)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join_path(job_folder(spark, job), f"run-{stamp}-{uuid.uuid4().hex[:8]}")

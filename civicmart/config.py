"""Session settings and the shared work folder.

Jobs write their tables under the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared file system (HDFS, S3, ABFS ...).  The folder
is read from the session; only a local session without one gets a fresh
scratch folder, as tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for: UTC clock, adaptive execution with
#: skew handling and partition coalescing, ANSI casts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "civicmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the session's checkpoint folder.  A local session without one gets a
    new scratch folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    scratch = tempfile.mkdtemp(prefix="civicmart-")
    sc.setCheckpointDir(scratch)
    return (sc.getCheckpointDir() or scratch).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/civicmart/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Write ``df`` to the session's checkpoint folder and return the
    checkpointed frame, whose lineage starts at those files.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the files.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()

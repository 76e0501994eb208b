"""Where jobs keep the files they write, and how they cut long lineages.

Every job that writes a table or a stream checkpoint places it under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder must be on storage all executors and the driver can reach
(HDFS, an object store, a network mount); a machine-local folder would lose
data when an executor goes away. When the setting is missing, a local-mode
session gets a fresh temporary folder, and a cluster session is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="corvid-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/corvid-runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of any executor, unlike local ones.
    Writing a checkpoint re-runs the plan unless its rows are cached, so the
    rows are kept just long enough to be computed once.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def expansion_partitions(spark: SparkSession) -> int:
    """Partitions for a shuffle that feeds a row-multiplying step (a self-join, a window expansion).

    Adaptive execution sizes shuffles by their input bytes and would merge a
    small input into one task even when the next step multiplies its rows a
    hundredfold. Giving the count explicitly keeps that step spread over the
    session's configured shuffle parallelism.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

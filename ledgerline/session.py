"""Session settings the jobs rely on, and the shared folder for durable job state."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job assumes. Timestamps are instants rendered in UTC; adaptive execution re-plans
# joins and partition counts from the real shuffle sizes and splits skewed join partitions. Python workers
# get small batches, as each holds several copies of one and keeps the memory after its task.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session for development and tests; clusters pass their own session to the jobs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, for checkpoints and job state.

    Jobs never fall back to a machine-local folder: on a cluster that would lose state when an
    executor or the driver host goes away.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
        # The context's folder ends in a per-application id; keep job state beside it, not inside.
        if folder:
            folder = folder.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """Where a job run from the entry points keeps its tables: under the shared folder, one place
    per job and input folder, so that a rerun replaces its own earlier output."""
    tag = hashlib.sha1(inputs.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/ledgerline-jobs/{job}/{tag}"

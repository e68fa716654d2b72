"""Spark session settings and the shared work folder.

Jobs that persist tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that setting points at
shared storage; when it is unset (local runs and tests) a fresh folder is
created once per session and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every Cadence job relies on.  Instants are compared in UTC, local
# calendars are derived explicitly per row, AQE re-plans joins at runtime
# and splits skewed partitions (one habit may hold a large share of logs).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aggregates often reuse the partitioning of a join; split the join even
    # when that costs them another exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A join whose smaller side fits in memory, partition by partition, needs no
    # sort of the larger one, such as the logs.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(64 << 20),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows that hold whole texts or files are large; a batch of them must fit a
    # worker several times.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object that repeats a key is still one object; like common JSON
    # readers, keep the last value instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cadence") -> SparkSession:
    """Create (or reuse) a session configured for Cadence jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the settings Cadence relies on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``
    on a cluster).  Only when none is set is a new local folder created and
    registered, as in tests and single-machine runs.  Sessions without a
    local SparkContext (Spark Connect) use the setting alone.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            configured = tempfile.mkdtemp(prefix="cadence-")
            spark.conf.set(CHECKPOINT_CONF, configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cadence-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return os.path.join(work_dir(spark), "runs", job, uuid.uuid4().hex)

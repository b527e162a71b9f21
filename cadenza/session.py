"""Session settings and the shared working folder.

The settings below are the ones every job relies on:

* UTC session time zone, so dates and hours of ``listen_time`` are UTC dates
  and hours whatever the cluster's default is.
* Adaptive execution with skew-join splitting and partition coalescing: the
  play log has one track with a large share of all plays and some very heavy
  listeners, and the dimension sizes are only known at run time, so join
  strategy (broadcast or sort-merge) and skew handling are decided from
  runtime shuffle statistics rather than hints.
* A task's share of a shuffle stays small however large the input is: shuffles are
  split by the input's size, and adaptive execution joins small parts up to 16 MB, as
  rows take many times that in memory. A hot key's part is split from 64 MB on.
* Shuffle files go once their query has ended. Otherwise they stay until the driver
  collects garbage, and a job of several steps fills disks with the shuffles of them all.
* Dynamic partition overwrite, so a write replaces only the dates it holds.

Jobs that need to stage data (upserts, archives, streaming state) write below
the folder named by ``spark.checkpoint.dir``, which on a cluster points at
shared storage. It is read from the session and only set here when missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key even where the aggregate after the join then needs its own shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Plays take about six times their Parquet size in a shuffle.
STORED_BYTES_PER_PARTITION = 4 << 20
MOST_PARTITIONS = 8192

# Settings for large clusters (hundreds of executors, tens of terabytes per
# run). Shuffle partitions start high and adaptive execution coalesces them
# towards the advisory size, so partitions fit executor memory at any input
# size; scans split files into 256 MB tasks; a join side is broadcast only
# when its measured runtime size is under 64 MB; a partition more than five
# times the median and above 512 MB is split when joined.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(master: str | None = None, app_name: str = "cadenza",
                  extra_conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``cluster`` adds ``CLUSTER_CONF``; ``extra_conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**BASE_CONF, **(CLUSTER_CONF if cluster else {}), **(extra_conf or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, BASE_CONF[key])


def remove_ended_shuffles(spark: SparkSession) -> None:
    """Have a session, wherever it was made, remove shuffle files once their query has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark.conf.set(key, BASE_CONF[key])


def fit_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Split a session's shuffles by the stored size of its input, so that no task's share grows with it.

    Sizes that the session was given stay as they are.
    """
    for key in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, BASE_CONF[key])
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    least = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(stored_bytes // STORED_BYTES_PER_PARTITION, MOST_PARTITIONS)
    if wanted > least:
        spark.conf.set(key, str(wanted))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir``; when the session has none, a folder
    below the warehouse directory is registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            configured = jdir.get()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/cadenza/{label}-{uuid.uuid4().hex[:12]}"

"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a warehouse load wants on any cluster: adaptive execution to
# re-plan joins and partition counts from real sizes, skew-join splitting for
# hot keys (from twice the usual size on, since a key with a tenth of all rows
# is not five times as large where partitions are few), tasks of 16 MB (the
# logs' rows take ten times that once they are unpacked to be sorted), shuffles
# in many small parts that Spark joins up to that size, so that no task grows
# with the tables, tables
# compressed with zstd to write less, a fixed session zone for the few zoned
# conversions, and RocksDB for streaming state, which keeps large keyed state
# on local disk instead of the executor heap and saves what a batch changed
# rather than all of it.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "starweave", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the warehouse settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_SETTINGS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the warehouse settings to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A local session (one machine) without one gets a fresh temporary folder;
    on a cluster the setting is required, since a machine-local folder would
    not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starweave-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared folder")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark)}/starweave-runs/{label}-{uuid.uuid4().hex[:12]}"

"""Session settings and scratch locations.

The jobs are written for a large cluster: adaptive execution re-plans joins
and coalesces partitions at runtime, and its skew-join handling splits the
partitions of hot keys (one best-selling product carries a large share of all
order lines). ``recommended_conf`` lists those settings; ``build_session``
applies them for local use and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Checkpointed frames (each stream micro-batch makes a few) are deleted once
    # the driver drops them, so a long-running stream does not fill the folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (keys already alerted) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "salesmart",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them under this
    folder. On a cluster it must be set by whoever runs the job, since a
    machine-local folder would not survive the loss of an executor. Only a
    local-mode session, where driver and executors share one machine, gets a
    fresh temporary folder when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root

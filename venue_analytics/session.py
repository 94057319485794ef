"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "venue-analytics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; the
    shuffle partition count is then left to the cluster configuration and AQE
    coalesces small partitions at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Large input splits and shuffle targets: fewer, fuller tasks on big
               # inputs; AQE still coalesces small shuffles.
               .config("spark.sql.files.maxPartitionBytes", str(256 << 20))
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 << 20))
               .config("spark.sql.session.timeZone", "UTC")
               # Streaming deduplication keeps every seen id; RocksDB keeps that state
               # off the JVM heap and spills it to local disk.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the context's checkpoint directory or ``spark.checkpoint.dir``.
    When neither is set, a ``_checkpoints`` folder below the session's
    warehouse directory (which a cluster keeps on shared storage) is used and
    registered as the checkpoint directory, so ``DataFrame.checkpoint`` works
    too. Jobs that need scratch space, stream checkpoints or a written table
    to cut lineage put it below this folder, which every executor can reach;
    a machine-local temporary folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
            named = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(named)
        root = sc.getCheckpointDir() or named
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

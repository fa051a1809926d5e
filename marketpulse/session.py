"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are reported in UTC; AQE re-plans
# shuffles at runtime (partition coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Clients repeat keys; the last value counts, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (device-days, copy keys) can outgrow memory; RocksDB spills it.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the engine's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; tests pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for job output, checkpoints and cut lineage.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting falls back to a new local temporary folder; a cluster session
    without it is an error, because executors cannot share a machine-local
    path. The folder also becomes the session's checkpoint folder when none is
    set, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        base = tempfile.mkdtemp(prefix="marketpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(base, "lineage"))
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job's output and checkpoints."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")

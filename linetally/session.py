"""Session construction and the shared work folder.

Jobs that must persist intermediate state (checkpoints, streaming progress,
versioned tables, written outputs of the packaged queries) keep it under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so a lost executor never takes state with it. Only when the
session has no such folder (a local run or a test) is a fresh local one made.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for. AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions; the session
# time zone only affects display, since day boundaries are computed in UTC.
# Streaming state (running totals, open hourly windows) lives in RocksDB, off the
# JVM heap, and is checkpointed with the query.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "linetally",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A SparkSession with the library's default settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is made and set only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """``df`` saved once with a reliable checkpoint, for results read more than once.

    Used on aggregates that are much smaller than their input (word counts,
    per-key totals) and feed two branches of a plan: both branches then read
    the saved rows instead of each re-scanning and re-shuffling the input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that materialise intermediate results (checkpoints, landed day folders,
incremental tables) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes written data with it.  Only when the setting is absent
(a laptop or a test) do we create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "fareplane",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for fare jobs: AQE on, UTC clock, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; when unset, a local session makes
    a private folder and registers it, and a session on a cluster is refused.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="fareplane-")
    sc.setCheckpointDir(private)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fareplane-runs/{job}/{uuid.uuid4().hex}"

"""Session settings and shared storage locations.

All jobs assume UTC: window keys, dates and formatted times are defined in UTC,
so :func:`prepare_session` pins the session time zone before a plan is built.

Jobs that write tables or streaming checkpoints put them under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``. The setting is
read from the session; :func:`work_dir` only creates a fallback when it is unset
(local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on. AQE re-plans joins and coalesces shuffle partitions at
# run time and splits skewed join partitions. Streaming state (open windows,
# deduplication keys) lives in RocksDB, off the JVM heap and spilled to local disk,
# with changelog checkpointing so each micro-batch uploads only its changes. The
# provider is fixed by a query's checkpoint when it first starts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "geopulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Set what results depend on: window keys and dates are in UTC, and a JSON object
    that repeats a key is still an object (its last value counts)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key, None) != RECOMMENDED_CONF[key]:
            spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on first use when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        # Only where the session names no shared folder (local runs and tests).
        root = tempfile.mkdtemp(prefix="geopulse-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder name for one run of ``job`` under the shared checkpoint folder;
    Spark's writers create it on first use."""
    run = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/geopulse/{job}/{run}"
